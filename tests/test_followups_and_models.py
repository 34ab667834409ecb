"""Retest chains (loops, broken links), attempt reports and the models' held-out accuracy."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from qalens.operators import attempts, followups
from qalens.sources.tables import read_table
from tests.helpers import tables_dir

TESTS = "test_id string, retest_of_test_id string"


def test_chain_roots_with_loops_and_missing_links(spark):
    # made-up links: A<-B<-C chain, D->missing, E<->F loop, G->E (leads into the loop)
    rows = [("A", None), ("B", "A"), ("C", "B"), ("D", "ZZ"), ("E", "F"), ("F", "E"), ("G", "E"), ("H", "D")]
    got = {r.test_id: (r.root_test_id, r.depth, r.broken) for r in
           followups.retest_chain_roots(spark.createDataFrame(rows, TESTS)).collect()}
    assert got == {
        "A": ("A", 0, False), "B": ("A", 1, False), "C": ("A", 2, False), "D": ("D", 0, True),
        "E": (None, None, True), "F": (None, None, True), "G": (None, None, True), "H": ("D", 1, True),
    }


def test_long_chain_resolves(spark):
    rows = [("T0", None)] + [(f"T{i}", f"T{i - 1}") for i in range(1, 300)]
    got = {r.test_id: r.depth for r in followups.retest_chain_roots(spark.createDataFrame(rows, TESTS)).collect()}
    assert got["T299"] == 299 and got["T0"] == 0


def test_uncollected_and_late_attempts(spark):
    ts = "timestamp_ntz"
    log = spark.createDataFrame([
        (1, "T1", "B1", "2026-01-01 00:00:00", "2026-01-01 00:00:01", "TIMEOUT", 30000),
        (1, "T1", "B1", "2026-01-01 00:00:00", "2026-01-01 00:00:01", "TIMEOUT", 30000),
        (2, "T1", "B1", "2026-01-01 00:00:45", "2026-01-01 02:00:46", "API_ERROR", None),
        (3, "T2", "B1", "2026-01-01 00:00:00", "2026-01-01 00:00:00.5", "SUCCESS", 120),
    ], "attempt_id long, test_id string, batch_id string, a string, l string, outcome string, latency_ms int").select(
        "attempt_id", "test_id", "batch_id", F.col("a").cast(ts).alias("attempted_at"),
        F.col("l").cast(ts).alias("logged_at"), "outcome", "latency_ms")
    clean = attempts.distinct_attempts(log)
    u = {r.test_id: (r.attempt_count, r.last_outcome) for r in attempts.uncollected_tests(clean).collect()}
    assert u == {"T1": (2, "API_ERROR")}
    late = attempts.late_attempts(clean).first()
    assert (late.attempt_count, late.late_count, late.max_delay_seconds) == (3, 1, 7201)
    s = attempts.collection_success(clean).first()
    assert (s.attempt_count, s.success_count, s.test_count, s.collected_test_count) == (3, 1, 2, 1)
    assert (s.attempt_success_rate, s.test_success_rate) == (33.33, 50.0)


def test_latency_quantile_rank_error_is_small(spark):
    log = read_table(spark, tables_dir("sf0.01"), "collection_attempts")
    clean = attempts.distinct_attempts(log)
    q = {r.batch_id: r for r in attempts.latency_quantiles(clean).collect()}
    ok = clean.where("outcome = 'SUCCESS' AND latency_ms IS NOT NULL")
    for batch, r in list(q.items())[:5]:
        vals = sorted(x[0] for x in ok.where(F.col("batch_id") == batch).select("latency_ms").collect())
        n = len(vals)
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _auc(scored, label):
    return BinaryClassificationEvaluator(rawPredictionCol=label, labelCol="y").evaluate(scored)


def _made_up_matches(spark, rows):
    """Made-up matches: reviewers call a pair DUPLICATE when it shares most of its words."""
    pairs, verdicts = [], []
    for i in range(rows):
        alike = i % 2 == 0
        other = f"how do i renew permit {i}" if alike else f"permit {i} office opening hours on holidays and weekends"
        pairs.append((i, f"Q{i}", f"how do i renew my permit {i}", other, (95.0 if alike else 86.0) if i % 5 else 75.0))
        verdicts.append((f"Q{i}", "DUPLICATE" if alike else "NOT_DUPLICATE"))
    matches = spark.createDataFrame(pairs, "row_no long, qa_id string, new_question string, matched_question string, similarity double")
    return matches, spark.createDataFrame(verdicts, "qa_id string, review_result string")


def test_follow_up_reports_by_hand(spark):
    # made-up tests: (id, batch, question, evaluation, failure_type, action_required, retest_of)
    rows = [
        ("a", "B1", "q1", "FAIL", "DB_GAP", "ADD_QA", None), ("b", "B2", "q1", "FAIL", "WRONG_MATCH", None, "a"),
        ("c", "B2", "q2", "PASS", None, None, "b"), ("d", "B1", "Q2?", "FAIL", "DB_GAP", None, None),
        ("e", None, "q1", "FAIL", None, None, "c"), ("f", "B2", "q 3", "FAIL", "DB_GAP", None, "gone"), ("g", "B3", "Q3", "FAIL", "DB_GAP", None, None),
    ]
    tests = spark.createDataFrame(rows, "test_id string, batch_id string, question string, evaluation string, failure_type string, action_required string, retest_of_test_id string")
    tests = tests.withColumns({"category": F.lit("c"), "chatbot_result": F.lit("ANSWERED")})
    routes = spark.createDataFrame([("DB_GAP", "ADD", "kb"), ("WRONG_MATCH", "REVISE", "search")], "failure_type string, follow_up string, owner_team string")
    routed = followups.route_followups(tests, routes)
    assert {r.test_id: r.follow_up for r in routed.collect()} == {"a": "ADD", "b": "REVISE", "d": "ADD", "e": None, "f": "ADD", "g": "ADD"}
    assert {tuple(r) for r in followups.followup_backlog(routed).collect()} == {
        ("B1", "ADD", "kb", 2, 1), ("B2", "REVISE", "search", 1, 0), (None, None, None, 1, 0), ("B2", "ADD", "kb", 1, 0), ("B3", "ADD", "kb", 1, 0)}
    assert [tuple(r) for r in followups.recurring_failures(tests).collect()] == [("q1", 2, "B1", "B2", 1)]
    assert {r.test_id: (r.original_batch_id, r.change) for r in followups.retest_comparison(tests).collect()} == {
        "b": ("B1", "SAME"), "c": ("B2", "FIXED"), "e": ("B2", "REGRESSED")}
    corpus = spark.createDataFrame([("QA2024", 1, "q2!", None), ("QA2024", 2, None, None)], "source_db string, row_no long, question string, answer string")
    assert {tuple(r) for r in followups.db_gap_candidates(tests, corpus).collect()} == {("q1", "q1", 1, 1), ("q3", "q 3", 2, 2)}
