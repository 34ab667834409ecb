"""What tests tell about the QA pairs that answered them.

A few popular pairs answer a large share of all tests. So tests are counted by pair before they meet the
corpus; question and answer texts are joined to the counts, never to single tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.rates import pct
from qalens.schemas import CORPUS_LABELS

PAIR = ["source_db", "row_no"]


def tests_by_pair(tests: DataFrame, answer_sources: DataFrame) -> DataFrame:
    """``tests`` with the QA pair that gave each answer; a test with a pair in both files appears twice."""
    columns = (f"row_no_{label.removeprefix('QA')}" for label in CORPUS_LABELS)
    pairs = F.array(*(F.struct(F.lit(label).alias("source_db"), F.col(c).alias("row_no")) for label, c in zip(CORPUS_LABELS, columns)))
    sources = answer_sources.select("test_id", F.inline(pairs)).where("row_no is not null")
    return tests.join(sources, "test_id")


def stale_answers(tests: DataFrame, answer_sources: DataFrame, corpus: DataFrame) -> DataFrame:
    """QA pairs whose answer failed a test as outdated and was not updated since.

    A pair without ``updated_at`` was never updated, so all its outdated tests count. Tests are first counted
    by pair and test time; batches share their times, which leaves few rows for each pair.
    """
    outdated = tests.where("evaluation = 'FAIL' and failure_type = 'OUTDATED_ANSWER'").select("test_id", "tested_at")
    counts = tests_by_pair(outdated, answer_sources).groupBy(*PAIR, "tested_at").agg(F.count("*").alias("n"))
    since = F.col("updated_at").isNull() | (F.col("updated_at") < F.col("tested_at"))
    stale = counts.join(corpus.select(*PAIR, "updated_at"), PAIR).where(since).groupBy(*PAIR).agg(
        F.sum("n").alias("outdated_count"), F.max("tested_at").alias("last_failed_at"))
    return corpus.join(stale, PAIR).select(*PAIR, "question", "answer", "updated_at", "outdated_count", "last_failed_at")


def source_quality(tests: DataFrame, answer_sources: DataFrame, corpus: DataFrame) -> DataFrame:
    """Verdicts on the answers of every QA pair that answered a test, wrong matches apart."""
    answered = tests.where("collection_status = 'SUCCESS' and chatbot_result = 'ANSWERED'").select("test_id", "evaluation", "failure_type")
    failed = F.col("evaluation") == "FAIL"
    counts = tests_by_pair(answered, answer_sources).groupBy(*PAIR).agg(
        F.count("*").alias("test_count"),
        F.count_if(F.col("evaluation") == "PASS").alias("pass_count"),
        F.count_if(failed).alias("fail_count"),
        F.count_if(failed & (F.col("failure_type") == "WRONG_MATCH")).alias("wrong_match_count"),
    )
    rated = counts.withColumn("answer_accuracy", pct("pass_count", F.col("pass_count") + F.col("fail_count")))
    return corpus.select(*PAIR, "question").join(rated, PAIR)
