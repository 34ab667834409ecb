"""KPI reports: known batch figures, edge cases and the equivalent SQL on the sample tables."""

import pytest

from qalens.functions.rates import pct
from qalens.operators import kpi
from qalens.plans import kpi_reports as K
from tests.helpers import assert_same_rows, df_rows, duck_rows, tables_dir

COLS = (
    "test_id string, batch_id string, collection_status string, chatbot_result string, "
    "evaluation string, category string"
)


def _expand(spark, spec):
    rows, i = [], 0
    for batch, result, evaluation, n, status in spec:
        for _ in range(n):
            rows.append((f"T{i}", batch, status, result, evaluation, "c"))
            i += 1
    return spark.createDataFrame(rows, COLS)


def golden(spark):
    return _expand(spark, [
        ("B202607", "ANSWERED", "PASS", 360, "SUCCESS"),
        ("B202607", "ANSWERED", "FAIL", 60, "SUCCESS"),
        ("B202607", "ANSWERED", "REVIEW", 57, "SUCCESS"),
        ("B202607", "NO_MATCH", "FAIL", 249, "SUCCESS"),
        ("B202608", "ANSWERED", None, 147, "SUCCESS"),
        ("B202608", "ANSWERED", "REVIEW", 1, "SUCCESS"),
        ("B202608", "NO_MATCH", "FAIL", 102, "SUCCESS"),
    ])


def test_summary_reproduces_known_batches(spark):
    rows = {r.batch_id: r for r in kpi.summary(golden(spark)).collect()}
    a, b = rows["B202607"], rows["B202608"]
    assert (a.total_count, a.answered_count, a.no_match_count, a.pass_count, a.fail_count, a.review_count) == (
        726, 477, 249, 360, 309, 57)
    assert (a.collection_success_rate, a.db_coverage_rate, a.answer_accuracy, a.evaluation_progress_rate) == (
        100.0, 65.70, 85.71, 88.05)
    assert (b.db_coverage_rate, b.answer_accuracy, b.evaluation_progress_rate) == (59.20, None, 0.0)


def test_accuracy_uses_only_answered_fail(spark):
    r = kpi.accuracy(golden(spark)).where("batch_id = 'B202607'").first()
    assert (r.pass_count, r.answered_fail_count, r.review_count, r.answer_accuracy) == (360, 60, 57, 85.71)


def test_batch_without_success_is_absent_from_progress_only(spark):
    df = _expand(spark, [("B1", "ANSWERED", "PASS", 3, "FAILED"), ("B2", "ANSWERED", "PASS", 1, "SUCCESS")])
    assert {r.batch_id for r in kpi.evaluation_progress(df).collect()} == {"B2"}
    s = {r.batch_id: r for r in kpi.summary(df).collect()}["B1"]
    assert (s.collection_success_rate, s.db_coverage_rate, s.answer_accuracy, s.evaluation_progress_rate) == (
        0.0, None, None, None)


def test_progress_counts_all_answered_rows(spark):
    df = _expand(spark, [("B", "ANSWERED", v, 1, "SUCCESS") for v in ("PASS", "PARTIAL", "REVIEW", None)])
    r = kpi.summary(df).first()
    assert (r.answer_accuracy, r.evaluation_progress_rate) == (100.0, 25.0)


def test_pct_rounds_half_up_and_null_on_zero(spark):
    df = spark.createDataFrame([(201, 20000), (1, 32), (0, 0), (1, 8), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [1.01, 3.13, None, 12.5, 66.67]


QUERIES = [
    ("kpi_summary", K.kpi_summary, K.KPI_SUMMARY_SQL),
    ("kpi_by_category", K.kpi_by_category, K.KPI_BY_CATEGORY_SQL),
    ("kpi_evaluation_counts", K.kpi_evaluation_counts, K.KPI_EVALUATION_COUNTS_SQL),
    ("kpi_failure_types", K.kpi_failure_types, K.KPI_FAILURE_TYPES_SQL),
    ("kpi_collection_success", K.kpi_collection_success, K.KPI_COLLECTION_SUCCESS_SQL),
    ("kpi_coverage", K.kpi_coverage, K.KPI_COVERAGE_SQL),
    ("kpi_accuracy", K.kpi_accuracy, K.KPI_ACCURACY_SQL),
    ("kpi_evaluation_progress", K.kpi_evaluation_progress, K.KPI_EVALUATION_PROGRESS_SQL),
    ("result_by_evaluation", K.result_by_evaluation, K.RESULT_BY_EVALUATION_SQL),
    ("kpi_batch_trend", K.kpi_batch_trend, K.KPI_BATCH_TREND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_reports_match_reference_sql(spark, folder, name, run, sql):
    d = tables_dir(folder)
    assert_same_rows(df_rows(run(spark, d)), duck_rows(sql, d))
