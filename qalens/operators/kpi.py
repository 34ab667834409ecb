"""Quality KPIs of stored chatbot tests, per batch (or any grouping).

Every report is one pass: a scan pruned to the columns it needs, a partial (map-side) aggregate,
one shuffle on the grouping keys and a final aggregate. The grouping output has one row per
batch (month), so it is tiny whatever the table size.

Definitions, with exact (case-sensitive) comparisons:

* S: ``collection_status = 'SUCCESS'`` (NULL is not success)
* A: ``chatbot_result = 'ANSWERED'``;  N: ``chatbot_result = 'NO_MATCH'``
* collection success = pct(S, all rows)
* coverage           = pct(S and A, S and (A or N))
* accuracy           = pct(S, A and PASS;  S, A and (PASS or FAIL))
* evaluation progress= pct(S, A and (PASS or FAIL);  S and A)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.functions.rates import pct

BY_BATCH = ("batch_id",)


def _flags() -> dict[str, Column]:
    s = F.col("collection_status") == "SUCCESS"
    a = F.col("chatbot_result") == "ANSWERED"
    n = F.col("chatbot_result") == "NO_MATCH"
    ev = F.col("evaluation")
    return {"S": s, "A": a, "N": n, "PASS": ev == "PASS", "FAIL": ev == "FAIL", "REVIEW": ev == "REVIEW"}


def evaluation_counts(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    """Rows per grouping and evaluation verdict; NULL is a group of its own."""
    return tests.groupBy(*by, "evaluation").agg(F.count(F.lit(1)).alias("cnt"))


def failure_types(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    """FAIL rows per grouping and failure type, whatever the result or collection status."""
    return (
        tests.where(F.col("evaluation") == "FAIL")
        .groupBy(*by, "failure_type")
        .agg(F.count(F.lit(1)).alias("fail_count"))
    )


def collection_success(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    f = _flags()
    return (
        tests.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("total_count"), F.count_if(f["S"]).alias("collection_success_count"))
        .withColumn("collection_success_rate", pct("collection_success_count", "total_count"))
    )


def coverage(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    f = _flags()
    return (
        tests.groupBy(*by)
        .agg(
            F.count_if(f["S"] & f["A"]).alias("answered_count"),
            F.count_if(f["S"] & f["N"]).alias("no_match_count"),
        )
        .withColumn("db_coverage_rate", pct("answered_count", F.col("answered_count") + F.col("no_match_count")))
    )


def accuracy(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    f = _flags()
    sa = f["S"] & f["A"]
    return (
        tests.groupBy(*by)
        .agg(
            F.count_if(sa & f["PASS"]).alias("pass_count"),
            F.count_if(sa & f["FAIL"]).alias("answered_fail_count"),
            F.count_if(sa & f["REVIEW"]).alias("review_count"),
        )
        .withColumn("answer_accuracy", pct("pass_count", F.col("pass_count") + F.col("answered_fail_count")))
    )


def evaluation_progress(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    """Grading progress among answered rows; groups without any successful row are absent."""
    f = _flags()
    return (
        tests.where(f["S"])
        .groupBy(*by)
        .agg(
            F.count_if(f["A"] & f["PASS"]).alias("evaluated_pass_count"),
            F.count_if(f["A"] & f["FAIL"]).alias("evaluated_fail_count"),
            F.count_if(f["A"]).alias("answer_evaluation_target_count"),
        )
        .withColumn(
            "evaluation_progress_rate",
            pct(F.col("evaluated_pass_count") + F.col("evaluated_fail_count"), "answer_evaluation_target_count"),
        )
    )


SUMMARY_COLUMNS = [
    "total_count", "collection_success_count", "answered_count", "no_match_count", "pass_count",
    "fail_count", "review_count", "collection_success_rate", "db_coverage_rate", "answer_accuracy",
    "evaluation_progress_rate",
]


def summary(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    """All counts and the four rates in one row per group, from a single aggregate.

    ``pass_count``, ``fail_count`` and ``review_count`` cover all rows of the group, while the
    accuracy and progress rates use only successfully collected, answered rows.
    """
    f = _flags()
    sa = f["S"] & f["A"]
    agg = tests.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(f["S"]).alias("collection_success_count"),
        F.count_if(sa).alias("answered_count"),
        F.count_if(f["S"] & f["N"]).alias("no_match_count"),
        F.count_if(f["PASS"]).alias("pass_count"),
        F.count_if(f["FAIL"]).alias("fail_count"),
        F.count_if(f["REVIEW"]).alias("review_count"),
        F.count_if(sa & f["PASS"]).alias("_p"),
        F.count_if(sa & f["FAIL"]).alias("_f"),
    )
    p, fl = F.col("_p"), F.col("_f")
    return agg.select(
        *by,
        "total_count", "collection_success_count", "answered_count", "no_match_count",
        "pass_count", "fail_count", "review_count",
        pct("collection_success_count", "total_count").alias("collection_success_rate"),
        pct("answered_count", F.col("answered_count") + F.col("no_match_count")).alias("db_coverage_rate"),
        pct(p, p + fl).alias("answer_accuracy"),
        pct(p + fl, "answered_count").alias("evaluation_progress_rate"),
    )


def result_by_evaluation(tests: DataFrame, by: Sequence[str] = BY_BATCH) -> DataFrame:
    """Rows per grouping, chatbot result and verdict (NULL a group in each)."""
    return tests.groupBy(*by, "chatbot_result", "evaluation").agg(F.count(F.lit(1)).alias("cnt"))


def batch_trend(summary_rows: DataFrame) -> DataFrame:
    """Month-over-month change of coverage and accuracy.

    Input is a per-batch summary (one row per batch), so the un-partitioned window below sorts a
    table whose size is the number of batches, not the number of tests.
    """
    w = Window.orderBy("batch_id")
    rows = summary_rows.where(F.col("batch_id").isNotNull()).select("batch_id", "db_coverage_rate", "answer_accuracy")
    return rows.select(
        "batch_id",
        "db_coverage_rate",
        "answer_accuracy",
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        F.round(F.col("db_coverage_rate") - F.lag("db_coverage_rate").over(w), 2).alias("coverage_change"),
        F.round(F.col("answer_accuracy") - F.lag("answer_accuracy").over(w), 2).alias("accuracy_change"),
    )


#: Rates below these are low.
LOW_COVERAGE, LOW_ACCURACY = 60, 80


def category_alerts(summary_rows: DataFrame) -> DataFrame:
    """Categories whose coverage or accuracy is low in a batch and in the batch just before it.

    ``summary_rows`` is a summary by batch and category. The window over all batches sorts one row for each
    batch. A category that the previous batch lacks raises no alert, and a NULL rate is never low.
    """
    rows = summary_rows.where("batch_id is not null").select("batch_id", "category", "db_coverage_rate", "answer_accuracy")
    batches = rows.select("batch_id").distinct().withColumn("prev_batch_id", F.lag("batch_id").over(Window.orderBy("batch_id")))
    before = Window.partitionBy("category").orderBy("batch_id")
    lagged = rows.select("*", *(F.lag(c).over(before).alias(f"prev_{c}") for c in ("db_coverage_rate", "answer_accuracy")), F.lag("batch_id").over(before).alias("prev_batch_id"))

    def low(rate: str, limit: int) -> Column:
        return F.coalesce((F.col(rate) < limit) & (F.col(f"prev_{rate}") < limit), F.lit(False))

    alerts = lagged.join(batches, ["batch_id", "prev_batch_id"]).withColumns(
        {"coverage_alert": low("db_coverage_rate", LOW_COVERAGE), "accuracy_alert": low("answer_accuracy", LOW_ACCURACY)})
    return alerts.where("coverage_alert or accuracy_alert").select(
        "batch_id", "category", "prev_batch_id", "db_coverage_rate", "prev_db_coverage_rate", "coverage_alert",
        "answer_accuracy", "prev_answer_accuracy", "accuracy_alert")
