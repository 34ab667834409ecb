"""Final QA sets and curation reports built on the dedup operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalens.functions.rates import pct
from qalens.functions.similarity import round_score, similarity_score, token_set
from qalens.functions.text import soft_text, trimmed_or_empty
from qalens.operators import dedup
from qalens.schemas import MANAGED_QA_COLUMNS, PUBLISHED_LABEL


def finalize(final_qa: DataFrame) -> DataFrame:
    """The nine managed columns (plus row_no) with trimmed question and clean answer, and is_ready."""
    trimmed = final_qa.withColumns({
        "question_raw": trimmed_or_empty("question_raw"),
        "answer_clean": trimmed_or_empty("answer_clean"),
    })
    return trimmed.select("row_no", *MANAGED_QA_COLUMNS, (F.col("answer_clean") != "").alias("is_ready"))


def readiness_counts(final_qa: DataFrame) -> DataFrame:
    ready = trimmed_or_empty("answer_clean") != ""
    return final_qa.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(ready).alias("ready_count"),
        F.count_if(~ready).alias("pending_count"),
    )


def answered_without_id(candidates: DataFrame) -> DataFrame:
    """Candidates with a clean answer but no qa_id: they cannot be tracked once published."""
    ans = trimmed_or_empty("answer_clean")
    return candidates.where(F.col("qa_id").isNull() & (ans != "")).select(
        "row_no", "qa_id", "source_id", "question_raw", ans.alias("answer_clean"))


FUNNEL = ["existing_count", "new_count", "internal_dup_rows", "empty_count", "exact_dup_count",
          "fuzzy_candidate_count", "human_dup_ids", "human_removed_rows", "final_count"]


def funnel(candidates: DataFrame, corpus: DataFrame, verdicts: DataFrame | None, fuzzy_rows: DataFrame) -> DataFrame:
    """One-row funnel of a curation run.

    The candidates are flagged once and counted in one aggregate. It and the counts of the other tables
    are stacked as (metric, value) rows and pivoted in a final global aggregate, so no cross join is needed.
    """
    flagged = dedup.flag_existing(candidates, corpus).select("qa_id", "question_norm", "existing_duplicate")
    ids = dedup.review_duplicate_ids(verdicts) if verdicts is not None else candidates.select("qa_id").limit(0)
    ids = ids.select(F.col("qa_id").alias("_id"), F.lit(True).alias("_human"))
    kept, human = ~F.col("existing_duplicate"), F.col("_human").isNotNull()
    counts = flagged.join(ids, F.col("qa_id").eqNullSafe(F.col("_id")), "left").agg(
        F.count("*").alias("new_count"),
        F.count_if(F.col("question_norm") == "").alias("empty_count"),
        F.count_if("existing_duplicate").alias("exact_dup_count"),
        F.count_if(kept & human).alias("human_removed_rows"),
        F.count_if(kept & ~human).alias("final_count"),
    )
    parts = [counts.unpivot([], counts.columns, "metric", "value")]
    others = {"existing_count": corpus, "internal_dup_rows": dedup.internal_duplicates(candidates), "fuzzy_candidate_count": fuzzy_rows, "human_dup_ids": ids}
    parts += [df.agg(F.count("*").alias("value")).select(F.lit(name).alias("metric"), "value") for name, df in others.items()]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(*[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in FUNNEL])


def threshold_report(reviewed: DataFrame) -> DataFrame:
    """What each similarity threshold from 0 to 100 would have sent to review, and missed.

    ``reviewed`` has new_question, matched_question and a person's review_result. All pairs are scored once
    and counted by whole points of similarity; the 101 counts are then added up from both ends.
    """
    judged = reviewed.where(F.col("review_result").isin("DUPLICATE", "NOT_DUPLICATE"))
    tokens = (token_set(soft_text(c)) for c in ("new_question", "matched_question"))
    points = F.floor(round_score(similarity_score(*tokens))).cast("int")
    counts = judged.select(points.alias("threshold"), (F.col("review_result") == "DUPLICATE").alias("duplicate")).groupBy("threshold").agg(
        F.count("*").alias("n"), F.count_if("duplicate").alias("duplicates"))
    thresholds = reviewed.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold"))
    rows = thresholds.join(counts, "threshold", "left").na.fill(0, ["n", "duplicates"])
    from_here = Window.orderBy("threshold").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "threshold",
        F.sum("n").over(from_here).alias("queue_count"),
        F.sum("duplicates").over(from_here).alias("duplicate_count"),
        F.coalesce(F.sum("duplicates").over(before), F.lit(0)).alias("missed_count"),
    )
    return rows.withColumn("duplicate_share", pct("duplicate_count", "queue_count"))


def publishable_pairs(final_qa: DataFrame) -> DataFrame:
    """The final new QA pairs that have an answer, as corpus rows of source QA_NEW.

    Of pairs that share a strict key the one with the lowest row_no is taken; questions without a key are left out.
    """
    pairs = final_qa.select("question_norm", "row_no", trimmed_or_empty("question_raw").alias("question"), trimmed_or_empty("answer_final").alias("answer"))
    first = pairs.where("answer <> '' and question_norm <> ''").groupBy("question_norm").agg(F.min(F.struct("row_no", "question", "answer")).alias("pair"))
    return first.select(F.lit(PUBLISHED_LABEL).alias("source_db"), "pair.*")
