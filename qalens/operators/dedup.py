"""Exact de-duplication of new QA candidates against the existing corpus.

Keys are ``strict_key`` values. Every "first row" choice is an aggregate of a struct ordered by
(source rank, row_no), never a window: a hot key (the empty key, a popular question) is then
reduced map-side instead of being pulled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.text import soft_text, strict_key
from qalens.schemas import CORPUS_LABELS

CORPUS_COLUMNS = ["source_db", "row_no", "question", "answer", "category", "updated_at"]


def union_corpora(corpus_2024: DataFrame, corpus_2025: DataFrame) -> DataFrame:
    """Both yearly files as one corpus, matched by column name, each row tagged with its file."""
    a = corpus_2024.withColumn("source_db", F.lit(CORPUS_LABELS[0]))
    b = corpus_2025.withColumn("source_db", F.lit(CORPUS_LABELS[1]))
    both = a.unionByName(b, allowMissingColumns=True)
    return both.select(*[F.col(c) if c in both.columns else F.lit(None).alias(c) for c in CORPUS_COLUMNS])


def _source_rank() -> F.Column:
    return F.when(F.col("source_db") == CORPUS_LABELS[0], 0).otherwise(1)


def keyed_corpus(corpus: DataFrame) -> DataFrame:
    """Corpus rows with their strict key and the rank of their file (0 = oldest)."""
    return corpus.select(
        "source_db", "row_no", "question", "answer",
        strict_key("question").alias("question_norm"), _source_rank().alias("source_rank"),
    )


def union_keys(corpus: DataFrame) -> DataFrame:
    """Distinct strict keys of the whole corpus."""
    return keyed_corpus(corpus).select("question_norm").distinct()


def canonical_lookup(corpus: DataFrame) -> DataFrame:
    """One representative per key: the oldest file first, then the lowest row_no."""
    first = F.min(F.struct("source_rank", "row_no", "question", "source_db")).alias("m")
    return keyed_corpus(corpus).groupBy("question_norm").agg(first).select(
        "question_norm",
        F.col("m.question").alias("matched_question"),
        F.col("m.source_db").alias("source_db"),
        F.col("m.row_no").alias("matched_row_no"),
    )


def corpus_duplicate_groups(corpus: DataFrame) -> DataFrame:
    """Keys held by two or more corpus rows, with per-file counts and distinct answers.

    Answers can run to thousands of characters; distinct answers are counted on their SHA-256
    digest so the distinct stage shuffles 32 bytes per answer instead of the text.
    """
    k = keyed_corpus(corpus)
    return (
        k.groupBy("question_norm")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("source_rank") == 0).alias("count_2024"),
            F.count_if(F.col("source_rank") == 1).alias("count_2025"),
            F.count_distinct(F.sha2(F.col("answer"), 256)).alias("distinct_answers"),
        )
        .where(F.col("row_count") >= 2)
    )


def with_keys(candidates: DataFrame) -> DataFrame:
    """Candidates with their strict key."""
    return candidates.withColumn("question_norm", strict_key("question_raw"))


def internal_duplicates(candidates: DataFrame) -> DataFrame:
    """Candidates sharing their key with another candidate, with the key's group size.

    Counts are a map-side-combined aggregate; only keys with two or more rows are joined back.
    """
    keyed = with_keys(candidates)
    sizes = keyed.groupBy("question_norm").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return keyed.join(sizes, "question_norm").select("row_no", "qa_id", "question_raw", "question_norm", "group_size")


def empty_questions(candidates: DataFrame) -> DataFrame:
    """Candidates whose strict key is empty (NULL, blank or punctuation-only questions)."""
    return with_keys(candidates).where(F.col("question_norm") == "").select("row_no", "qa_id", "question_raw")


def flag_existing(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Candidates with ``existing_duplicate``: their key is a key of the corpus (never NULL)."""
    keys = union_keys(corpus).withColumn("_hit", F.lit(True))
    keyed = with_keys(candidates)
    return keyed.join(keys, "question_norm", "left").withColumn(
        "existing_duplicate", F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def match_details(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Which corpus question (and file) each candidate's key matched; NULLs when none did."""
    lookup = canonical_lookup(corpus).drop("matched_row_no")
    return (
        with_keys(candidates)
        .join(lookup, "question_norm", "left")
        .select(
            "row_no", "qa_id", "question_norm", "matched_question", "source_db",
            F.col("matched_question").isNotNull().alias("is_existing_dup"),
        )
    )


def review_duplicate_ids(verdicts: DataFrame) -> DataFrame:
    """Distinct ids with at least one verdict exactly 'DUPLICATE' (case and spaces count)."""
    return verdicts.where(F.col("review_result") == "DUPLICATE").select("qa_id").distinct()


def curate(candidates: DataFrame, corpus: DataFrame, verdicts: DataFrame | None) -> DataFrame:
    """Final new QA: drop exact corpus matches and ids a reviewer marked DUPLICATE.

    Ids compare NULL-safe, so a DUPLICATE verdict without id removes every candidate without id.
    Candidates that repeat each other all stay; similarity scores remove nothing.
    """
    flagged = flag_existing(candidates, corpus).where(~F.col("existing_duplicate"))
    if verdicts is not None:
        ids = review_duplicate_ids(verdicts)
        flagged = flagged.join(ids, flagged["qa_id"].eqNullSafe(ids["qa_id"]), "left_anti")
    cols = [c for c in candidates.columns]
    return flagged.select(*cols, "question_norm", "existing_duplicate", soft_text("question_raw").alias("question_soft"))
