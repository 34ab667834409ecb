"""Batch reports over the collector attempt log (each attempt counted once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalens.operators import attempts
from qalens.sources.tables import read_table


def _clean(spark, d):
    return attempts.distinct_attempts(read_table(spark, d, "collection_attempts"))


def uncollected_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.uncollected_tests(_clean(spark, tables_dir))


def late_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.late_attempts(_clean(spark, tables_dir))


def attempt_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.latency_quantiles(_clean(spark, tables_dir))


def audit_collection_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tests whose collection status contradicts the collector's log."""
    return attempts.audit_collection_status(read_table(spark, tables_dir, "chatbot_tests"), _clean(spark, tables_dir))


_CLEAN_SQL = "(SELECT DISTINCT * FROM collection_attempts)"

UNCOLLECTED_TESTS_SQL = f"""
SELECT test_id, COUNT(*) AS attempt_count, MAX(attempted_at) AS last_attempted_at,
  arg_max(outcome, (attempted_at, attempt_id)) AS last_outcome
FROM {_CLEAN_SQL} GROUP BY test_id HAVING COUNT(*) FILTER (WHERE outcome = 'SUCCESS') = 0
"""

LATE_ATTEMPTS_SQL = f"""
SELECT batch_id, COUNT(*) AS attempt_count,
  COUNT(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(attempted_at) > 3600000000) AS late_count,
  CAST(floor(MAX(epoch_us(logged_at) - epoch_us(attempted_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM {_CLEAN_SQL} GROUP BY batch_id
"""

COLLECTION_SUCCESS_FROM_ATTEMPTS_SQL = f"""
WITH c AS (SELECT batch_id, COUNT(*) AS attempt_count, COUNT(*) FILTER (WHERE outcome = 'SUCCESS') AS success_count,
  COUNT(DISTINCT test_id) AS test_count, COUNT(DISTINCT test_id) FILTER (WHERE outcome = 'SUCCESS') AS collected_test_count
  FROM {_CLEAN_SQL} GROUP BY batch_id)
SELECT batch_id, attempt_count, success_count, test_count, collected_test_count,
  CAST((20000*success_count + attempt_count) // NULLIF(2*attempt_count, 0) AS DOUBLE) / 100 AS attempt_success_rate,
  CAST((20000*collected_test_count + test_count) // NULLIF(2*test_count, 0) AS DOUBLE) / 100 AS test_success_rate
FROM c
"""

AUDIT_COLLECTION_STATUS_SQL = f"""
WITH j AS (
  SELECT t.test_id, t.batch_id, t.collection_status, COUNT(*) AS n, COUNT(*) FILTER (WHERE outcome = 'SUCCESS') AS s
  FROM chatbot_tests t JOIN {_CLEAN_SQL} a ON a.test_id = t.test_id GROUP BY ALL)
SELECT test_id, batch_id, collection_status, CASE WHEN s = 0 THEN 'NEVER_COLLECTED' ELSE 'COLLECTED' END AS finding, n, s
FROM j WHERE (collection_status IS NOT DISTINCT FROM 'SUCCESS') = (s = 0)
"""

DEDUP_ATTEMPT_STREAM_SQL = f"SELECT * FROM {_CLEAN_SQL}"
