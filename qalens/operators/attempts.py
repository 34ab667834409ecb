"""Collector attempt log: clean copies, success rates, lateness, latency and uncollected tests.

Rows delivered twice are identical and share ``attempt_id``; every report counts an attempt once.
The health-check probe is a hot ``test_id`` (about a tenth of all rows): per-test figures are
partial aggregates, so its rows are combined map-side instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.rates import pct


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id (redelivered copies are identical)."""
    return log.dropDuplicates(["attempt_id"])


def collection_success(clean: DataFrame) -> DataFrame:
    """Per batch: attempts, successes, tests, tests collected at least once, and both rates.

    Two-level aggregation: (batch, test) first, then batch, so distinct tests are counted
    without a distinct-aggregate shuffle of raw rows.
    """
    per_test = clean.groupBy("batch_id", "test_id").agg(
        F.count(F.lit(1)).alias("a"), F.count_if(F.col("outcome") == "SUCCESS").alias("s"))
    return per_test.groupBy("batch_id").agg(
        F.sum("a").cast("long").alias("attempt_count"),
        F.sum("s").cast("long").alias("success_count"),
        F.count(F.lit(1)).alias("test_count"),
        F.count_if(F.col("s") > 0).alias("collected_test_count"),
    ).select(
        "batch_id", "attempt_count", "success_count", "test_count", "collected_test_count",
        pct("success_count", "attempt_count").alias("attempt_success_rate"),
        pct("collected_test_count", "test_count").alias("test_success_rate"),
    )


def uncollected_tests(clean: DataFrame) -> DataFrame:
    """Tests none of whose attempts succeeded, with their latest attempt's outcome."""
    latest = F.max(F.struct("attempted_at", "attempt_id", "outcome"))
    per = clean.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.count_if(F.col("outcome") == "SUCCESS").alias("_s"),
        latest.alias("_l"),
    )
    return per.where(F.col("_s") == 0).select(
        "test_id", "attempt_count", F.col("_l.attempted_at").alias("last_attempted_at"),
        F.col("_l.outcome").alias("last_outcome"))


def late_attempts(clean: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per batch: attempts, attempts logged more than ``late_after_seconds`` late, largest delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("attempted_at"), F.col("logged_at"))
    return clean.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).alias("late_count"),
        F.floor(F.max(delay_us) / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


def latency_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency of successful attempts per batch (rank error <= 1/accuracy)."""
    ok = clean.where((F.col("outcome") == "SUCCESS") & F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("batch_id").agg(F.count(F.lit(1)).alias("success_count"), q.alias("q")).select(
        "batch_id", "success_count",
        F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p95_ms"),
        F.col("q")[2].cast("int").alias("p99_ms"))


def audit_collection_status(tests: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored tests whose collection status contradicts their attempts; tests without attempts aren't judged.

    NEVER_COLLECTED: stored as SUCCESS, but no attempt succeeded. COLLECTED: stored as anything else, though one did.
    """
    counts = clean.groupBy("test_id").agg(
        F.count("*").alias("attempt_count"), F.count_if(F.col("outcome") == "SUCCESS").alias("success_count"))
    stored = F.col("collection_status").eqNullSafe("SUCCESS")
    collected = F.col("success_count") > 0
    finding = F.when(stored & ~collected, "NEVER_COLLECTED").when(~stored & collected, "COLLECTED")
    judged = tests.select("test_id", "batch_id", "collection_status").join(counts, "test_id").withColumn("finding", finding)
    return judged.where("finding is not null").select("test_id", "batch_id", "collection_status", "finding", "attempt_count", "success_count")
