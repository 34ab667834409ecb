"""Reports with positions and thresholds, on made-up rows worked out by hand."""

import random

from pyspark.sql import functions as F

from qalens.operators.curation import threshold_report
from qalens.operators.reports import numbered_report
from qalens.plans.kpi_reports import write_quality_report
from qalens.schemas import CHATBOT_TESTS, REVIEWED_MATCHES


def test_positions_have_no_gap_over_many_partitions(spark):
    values = [None, *range(3000), 7, 7]
    random.Random(4).shuffle(values)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = numbered_report(spark.createDataFrame([(v,) for v in values], "v int").repartition(5), [("v", "desc")])
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
        got = sorted((r.position, r.v) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == list(enumerate([None, *sorted(values, key=lambda v: -1 if v is None else v, reverse=True)[:-1]], start=1))


def test_quality_report_lines(spark, tmp_path):
    def test(i, batch, result, evaluation, failure=None, status="SUCCESS"):
        row = dict(test_id=str(i), batch_id=batch, question="q", chatbot_result=result, evaluation=evaluation, failure_type=failure, collection_status=status)
        return tuple(row.get(c) for c in CHATBOT_TESTS.names)

    tests = spark.createDataFrame([
        test(1, "B1", "ANSWERED", "PASS"), test(2, "B1", "ANSWERED", "FAIL", "WRONG"), test(3, "B1", "NO_MATCH", "FAIL", "GAP"),
        test(4, "B1", "NO_MATCH", "FAIL", "GAP"), test(5, "B1", "ANSWERED", None, status=None), test(6, None, None, "FAIL"),
    ], CHATBOT_TESTS)
    lines = [tuple(r) for r in write_quality_report(tests, str(tmp_path)).orderBy("report", "position").collect()]
    assert lines == [
        ("evaluation", 1, "B1", "FAIL", 3.0), ("evaluation", 2, "B1", "PASS", 1.0), ("evaluation", 3, "B1", None, 1.0), ("evaluation", 4, None, "FAIL", 1.0),
        ("failure", 1, "B1", "GAP", 2.0), ("failure", 2, "B1", "WRONG", 1.0), ("failure", 3, None, None, 1.0),
        ("rate", 1, "B1", "collection_success_rate", 80.0), ("rate", 2, "B1", "db_coverage_rate", 50.0),
        ("rate", 3, "B1", "answer_accuracy", 50.0), ("rate", 4, "B1", "evaluation_progress_rate", 100.0),
        ("rate", 5, None, "collection_success_rate", 100.0), ("rate", 6, None, "db_coverage_rate", None),
        ("rate", 7, None, "answer_accuracy", None), ("rate", 8, None, "evaluation_progress_rate", None),
    ]
    written = sorted((tmp_path / "failure").glob("part-*"))
    text = "".join(p.read_text("utf-8-sig") for p in written)
    assert text.splitlines() == ["position,batch_id,item,value", "1,B1,GAP,2.0", "2,B1,WRONG,1.0", "3,,,1.0"]


def test_thresholds_add_up_from_both_ends(spark):
    pairs = [
        ("reset my password", "my password reset", "DUPLICATE"),  # 100
        ("abcdefghijklmnopqrst", "abcdefghijklmnopqxyz", "NOT_DUPLICATE"),  # 85
        ("abcdefghijklmnopqrst", "abcdefghijklmnopqxyz", "DUPLICATE"),  # 85
        (None, "x", "DUPLICATE"),  # 0
        ("a", "a", "duplicate"), ("a", "a", None), ("a", "a", "HOLD"),
    ]
    rows = spark.createDataFrame([(n, None, a, b, None, verdict, None, None) for n, (a, b, verdict) in enumerate(pairs)], REVIEWED_MATCHES)
    report = {r.threshold: tuple(r)[1:] for r in threshold_report(rows).collect()}
    assert sorted(report) == list(range(101))
    assert (report[0], report[1], report[85], report[86], report[100]) == (
        (4, 3, 0, 75.0), (3, 2, 1, 66.67), (3, 2, 1, 66.67), (1, 1, 2, 100.0), (1, 1, 2, 100.0))
    assert [tuple(r)[1:] for r in threshold_report(rows.limit(0)).distinct().collect()][0] == (0, 0, 0, None)
