"""KPI reports over the stored test table ``chatbot_tests``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.operators import kpi
from qalens.operators.reports import numbered_report, sorted_report
from qalens.session import fresh_path, materialize
from qalens.sources.csv_files import write_csv
from qalens.sources.tables import read_table


def _tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chatbot_tests")


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the four quality rates, one row per batch."""
    return sorted_report(kpi.summary(_tests(spark, tables_dir)), ["batch_id"])


def kpi_evaluation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_report(kpi.evaluation_counts(_tests(spark, tables_dir)), ["batch_id", "evaluation"])


def kpi_failure_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_report(kpi.failure_types(_tests(spark, tables_dir)), ["batch_id", ("fail_count", "desc"), "failure_type"])


def kpi_collection_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_report(kpi.collection_success(_tests(spark, tables_dir)), ["batch_id"])


def kpi_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_report(kpi.coverage(_tests(spark, tables_dir)), ["batch_id"])


def kpi_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_report(kpi.accuracy(_tests(spark, tables_dir)), ["batch_id"])


def kpi_evaluation_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_report(kpi.evaluation_progress(_tests(spark, tables_dir)), ["batch_id"])


def result_by_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_report(kpi.result_by_evaluation(_tests(spark, tables_dir)), ["batch_id", "chatbot_result", "evaluation"])


def kpi_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary figures per (batch, category), to find weak subject areas."""
    return sorted_report(kpi.summary(_tests(spark, tables_dir), by=("batch_id", "category")), ["batch_id", "category"])


def kpi_batch_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.batch_trend(kpi.summary(_tests(spark, tables_dir)))


def kpi_category_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject areas whose coverage or accuracy stayed low for two batches in a row."""
    by_category = materialize(kpi.summary(_tests(spark, tables_dir), by=("batch_id", "category")))
    return sorted_report(kpi.category_alerts(by_category), ["batch_id", "category"])


# Reference SQL (DuckDB dialect) stating what the reports return; tests compare against it.
_PCT = "CAST((20000*({n}) + ({d})) // NULLIF(2*({d}), 0) AS DOUBLE) / 100"

KPI_SUMMARY_BY_SQL = """
WITH c AS (
  SELECT {keys},
    COUNT(*) AS total_count,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS') AS collection_success_count,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED') AS answered_count,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'NO_MATCH') AS no_match_count,
    COUNT(*) FILTER (WHERE evaluation = 'PASS') AS pass_count,
    COUNT(*) FILTER (WHERE evaluation = 'FAIL') AS fail_count,
    COUNT(*) FILTER (WHERE evaluation = 'REVIEW') AS review_count,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED' AND evaluation = 'PASS') AS p,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED' AND evaluation = 'FAIL') AS f
  FROM chatbot_tests GROUP BY {keys}
)
SELECT {keys}, total_count, collection_success_count, answered_count, no_match_count,
  pass_count, fail_count, review_count,
  """ + _PCT.format(n="collection_success_count", d="total_count") + """ AS collection_success_rate,
  """ + _PCT.format(n="answered_count", d="answered_count + no_match_count") + """ AS db_coverage_rate,
  """ + _PCT.format(n="p", d="p + f") + """ AS answer_accuracy,
  """ + _PCT.format(n="p + f", d="answered_count") + """ AS evaluation_progress_rate
FROM c
"""

KPI_SUMMARY_SQL = KPI_SUMMARY_BY_SQL.format(keys="batch_id")
KPI_BY_CATEGORY_SQL = KPI_SUMMARY_BY_SQL.format(keys="batch_id, category")

KPI_EVALUATION_COUNTS_SQL = """
SELECT batch_id, evaluation, COUNT(*) AS cnt FROM chatbot_tests GROUP BY batch_id, evaluation
"""

KPI_FAILURE_TYPES_SQL = """
SELECT batch_id, failure_type, COUNT(*) AS fail_count FROM chatbot_tests
WHERE evaluation = 'FAIL' GROUP BY batch_id, failure_type
"""

KPI_COLLECTION_SUCCESS_SQL = """
SELECT batch_id, COUNT(*) AS total_count,
  COUNT(*) FILTER (WHERE collection_status = 'SUCCESS') AS collection_success_count,
  """ + _PCT.format(n="COUNT(*) FILTER (WHERE collection_status = 'SUCCESS')", d="COUNT(*)") + """ AS collection_success_rate
FROM chatbot_tests GROUP BY batch_id
"""

KPI_COVERAGE_SQL = """
WITH c AS (
  SELECT batch_id,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED') AS answered_count,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'NO_MATCH') AS no_match_count
  FROM chatbot_tests GROUP BY batch_id)
SELECT batch_id, answered_count, no_match_count,
  """ + _PCT.format(n="answered_count", d="answered_count + no_match_count") + """ AS db_coverage_rate
FROM c
"""

KPI_ACCURACY_SQL = """
WITH c AS (
  SELECT batch_id,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED' AND evaluation = 'PASS') AS pass_count,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED' AND evaluation = 'FAIL') AS answered_fail_count,
    COUNT(*) FILTER (WHERE collection_status = 'SUCCESS' AND chatbot_result = 'ANSWERED' AND evaluation = 'REVIEW') AS review_count
  FROM chatbot_tests GROUP BY batch_id)
SELECT batch_id, pass_count, answered_fail_count, review_count,
  """ + _PCT.format(n="pass_count", d="pass_count + answered_fail_count") + """ AS answer_accuracy
FROM c
"""

KPI_EVALUATION_PROGRESS_SQL = """
WITH c AS (
  SELECT batch_id,
    COUNT(*) FILTER (WHERE chatbot_result = 'ANSWERED' AND evaluation = 'PASS') AS evaluated_pass_count,
    COUNT(*) FILTER (WHERE chatbot_result = 'ANSWERED' AND evaluation = 'FAIL') AS evaluated_fail_count,
    COUNT(*) FILTER (WHERE chatbot_result = 'ANSWERED') AS answer_evaluation_target_count
  FROM chatbot_tests WHERE collection_status = 'SUCCESS' GROUP BY batch_id)
SELECT batch_id, evaluated_pass_count, evaluated_fail_count, answer_evaluation_target_count,
  """ + _PCT.format(n="evaluated_pass_count + evaluated_fail_count", d="answer_evaluation_target_count") + """ AS evaluation_progress_rate
FROM c
"""

RESULT_BY_EVALUATION_SQL = """
SELECT batch_id, chatbot_result, evaluation, COUNT(*) AS cnt FROM chatbot_tests
GROUP BY batch_id, chatbot_result, evaluation
"""

KPI_BATCH_TREND_SQL = """
WITH s AS (""" + KPI_SUMMARY_SQL + """)
SELECT batch_id, db_coverage_rate, answer_accuracy,
  LAG(batch_id) OVER (ORDER BY batch_id) AS prev_batch_id,
  ROUND(db_coverage_rate - LAG(db_coverage_rate) OVER (ORDER BY batch_id), 2) AS coverage_change,
  ROUND(answer_accuracy - LAG(answer_accuracy) OVER (ORDER BY batch_id), 2) AS accuracy_change
FROM s WHERE batch_id IS NOT NULL
"""

KPI_CATEGORY_ALERTS_SQL = """
WITH s AS (""" + KPI_BY_CATEGORY_SQL + """),
b AS (SELECT batch_id, LAG(batch_id) OVER (ORDER BY batch_id) AS prev FROM (SELECT DISTINCT batch_id FROM s WHERE batch_id IS NOT NULL)),
j AS (
  SELECT s.batch_id, s.category, b.prev AS prev_batch_id, s.db_coverage_rate, p.db_coverage_rate AS prev_db_coverage_rate,
    COALESCE(s.db_coverage_rate < 60 AND p.db_coverage_rate < 60, FALSE) AS coverage_alert, s.answer_accuracy,
    p.answer_accuracy AS prev_answer_accuracy, COALESCE(s.answer_accuracy < 80 AND p.answer_accuracy < 80, FALSE) AS accuracy_alert
  FROM s JOIN b USING (batch_id) JOIN s p ON p.batch_id = b.prev AND p.category IS NOT DISTINCT FROM s.category)
SELECT * FROM j WHERE coverage_alert OR accuracy_alert
"""


RATES = ("collection_success_rate", "db_coverage_rate", "answer_accuracy", "evaluation_progress_rate")


def quality_report(tests: DataFrame) -> DataFrame:
    """Lines of the monthly quality report: report, position in it, batch_id, item and value.

    Report ``evaluation`` counts verdicts, ``failure`` the causes of failures, most frequent first, and
    ``rate`` has the four rates of each batch.
    """
    rate = F.inline(F.array(*(F.struct(F.lit(i).alias("place"), F.lit(name).alias("item"), F.col(name).alias("value")) for i, name in enumerate(RATES))))
    reports = {
        "evaluation": (kpi.evaluation_counts(tests).withColumnsRenamed({"evaluation": "item", "cnt": "value"}), ["batch_id", "item"]),
        "failure": (kpi.failure_types(tests).withColumnsRenamed({"failure_type": "item", "fail_count": "value"}), ["batch_id", ("value", "desc"), "item"]),
        "rate": (kpi.summary(tests).select("batch_id", rate), ["batch_id", "place"]),
    }
    lines = [
        numbered_report(rows, keys).select(F.lit(name).alias("report"), "position", "batch_id", "item", F.col("value").cast("double").alias("value"))
        for name, (rows, keys) in reports.items()
    ]
    return reduce(DataFrame.unionByName, lines)


def write_quality_report(tests: DataFrame, folder: str) -> DataFrame:
    """Write each report of ``quality_report`` to ``<folder>/<report>`` as CSV, lines in order; returns all lines."""
    lines = materialize(quality_report(tests))
    for name in ("evaluation", "failure", "rate"):
        write_csv(lines.where(F.col("report") == name).drop("report").orderBy("position"), f"{folder}/{name}")
    return lines


def publish_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of all stored tests, written to a new folder in the shared scratch area."""
    return write_quality_report(_tests(spark, tables_dir), fresh_path(spark, "quality-report"))
