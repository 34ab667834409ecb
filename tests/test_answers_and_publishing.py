"""Stored answers, open failures, alerts, knowledge gaps and published pairs, on rows made up for the tests."""

from datetime import datetime

import pytest

from qalens.operators import answers, attempts, followups, kpi
from qalens.operators.dedup import union_corpora
from qalens.plans import answers as answer_plans
from qalens.plans import attempts as attempt_plans
from qalens.plans import followups as followup_plans
from qalens.plans import kpi_reports, publishing
from qalens.schemas import ANSWER_SOURCES, CHATBOT_TESTS, QA_CANDIDATES, QA_EXISTING_2024, QA_EXISTING_2025, REVIEW_VERDICTS
from qalens.sources import versions
from tests import plain_scoring
from tests.helpers import assert_same_rows, df_rows, duck_rows, tables_dir


def _rows(spark, schema, rows):
    """Rows from dicts; columns that a dict lacks are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _tests(spark, *rows):
    return _rows(spark, CHATBOT_TESTS, [{"question": "q", **r} for r in rows])


def _day(n):
    return datetime(2026, 1, n)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", [
    (answer_plans.answer_staleness, answer_plans.ANSWER_STALENESS_SQL),
    (answer_plans.answer_source_quality, answer_plans.ANSWER_SOURCE_QUALITY_SQL),
    (attempt_plans.audit_collection_status, attempt_plans.AUDIT_COLLECTION_STATUS_SQL),
    (followup_plans.retest_fix_rate, followup_plans.RETEST_FIX_RATE_SQL),
    (followup_plans.open_failures, followup_plans.OPEN_FAILURES_SQL),
    (kpi_reports.kpi_category_alerts, kpi_reports.KPI_CATEGORY_ALERTS_SQL),
    (publishing.publish_new_qa, publishing.PUBLISH_NEW_QA_SQL),
])
def test_sample_tables_equal_sql(spark, query, sql, folder):
    rows = df_rows(query(spark, tables_dir(folder)))
    assert rows or folder == "sf0.001"
    assert_same_rows(rows, duck_rows(sql, tables_dir(folder)))


@pytest.fixture
def corpus(spark):
    old = _rows(spark, QA_EXISTING_2024, [dict(row_no=1, question="old", answer="a"), dict(row_no=2)])
    new = _rows(spark, QA_EXISTING_2025, [
        dict(row_no=1, question="new", updated_at=_day(5)), dict(row_no=2, question="same", updated_at=_day(9)), dict(row_no=3, question="same")])
    return union_corpora(old, new)


@pytest.fixture
def sources(spark):
    pairs = {"T1": (1, None), "T2": (1, 1), "T3": (None, 1), "T4": (None, 2), "T5": (None, 3), "T6": (None, 99), "T7": (None, None)}
    return _rows(spark, ANSWER_SOURCES, [dict(test_id=t, row_no_2024=a, row_no_2025=b) for t, (a, b) in pairs.items()])


def test_answers_are_stale_until_updated(spark, corpus, sources):
    failed = dict(evaluation="FAIL", failure_type="OUTDATED_ANSWER")
    days = {"T1": 3, "T2": 6, "T3": 5, "T4": 8, "T5": None, "T6": 9, "T7": 9, "T8": 9}
    tests = _tests(spark, *(dict(failed, test_id=t, tested_at=d and _day(d)) for t, d in days.items()))
    found = {(r.source_db, r.row_no): (r.outdated_count, r.last_failed_at) for r in answers.stale_answers(tests, sources, corpus).collect()}
    # T3 failed at the very time of the update, T4 before it; nobody knows an update of the others
    assert found == {("QA2024", 1): (2, _day(6)), ("QA2025", 1): (1, _day(6)), ("QA2025", 3): (1, None)}


def test_quality_of_answer_sources(spark, corpus, sources):
    ok = dict(collection_status="SUCCESS", chatbot_result="ANSWERED")
    tests = _tests(
        spark, dict(ok, test_id="T1", evaluation="PASS"), dict(ok, test_id="T2", evaluation="FAIL", failure_type="WRONG_MATCH"),
        dict(ok, test_id="T3", evaluation="PARTIAL"), dict(ok, test_id="T4"), dict(ok, test_id="T5", collection_status=None), dict(ok, test_id="T6"))
    found = {(r.source_db, r.row_no): tuple(r)[3:] for r in answers.source_quality(tests, sources, corpus).collect()}
    assert found == {("QA2024", 1): (2, 1, 1, 1, 50.0), ("QA2025", 1): (2, 0, 1, 1, 0.0), ("QA2025", 2): (1, 0, 0, 0, None)}


def test_open_failures_close_with_a_pass(spark):
    verdicts = [  # question, batch, test, verdict
        ("a", "B1", "T1", "FAIL"), ("a", "B2", "T2", "PASS"), ("a", "B3", "T3", "FAIL"), ("a", "B4", "T0", "FAIL"), ("a", "B5", "T9", "REVIEW"),
        ("b", "B1", "T4", "FAIL"), ("b", "B2", "T5", "PASS"), ("b", None, "T6", "FAIL"), ("B", "B1", "T7", "FAIL")]
    tests = _tests(spark, *(dict(question=q, batch_id=b, test_id=t, evaluation=e, failure_type=t) for q, b, t, e in verdicts))
    found = {tuple(r) for r in followups.open_failures(tests).collect()}
    assert found == {("a", "B3", 2, "T0", "B4", "T0"), ("B", "B1", 1, "T7", "B1", "T7")}
    fixed = tests.unionByName(_tests(spark, dict(question="a", batch_id="B6", test_id="T10", evaluation="PASS")))
    assert [r.question for r in followups.open_failures(fixed).collect()] == ["B"]


def test_fix_rate_leaves_out_unjudged_retests(spark):
    rows = [("B2", "FAIL", "PASS"), ("B2", "FAIL", "PASS"), ("B2", "FAIL", "FAIL"), ("B2", "FAIL", None), ("B2", "PASS", "FAIL"), (None, "FAIL", "REVIEW")]
    compared = spark.createDataFrame(rows, "batch_id string, original_evaluation string, evaluation string")
    assert {tuple(r) for r in followups.retest_fix_rate(compared).collect()} == {("B2", 4, 2, 1, 66.67), (None, 1, 0, 0, None)}


def test_alerts_need_two_batches_in_a_row(spark):
    rates = [  # category c is absent from B2, so B3 raises nothing for it
        ("B1", None, 59.99, 80.0), ("B2", None, 10.0, 79.99), ("B3", None, 60.0, 0.0), ("B1", "c", 1.0, 1.0), ("B3", "c", 1.0, 1.0),
        ("B2", "d", None, 1.0), ("B3", "d", 1.0, None), (None, "d", 1.0, 1.0)]
    rows = spark.createDataFrame(rates, "batch_id string, category string, db_coverage_rate double, answer_accuracy double")
    found = {tuple(r) for r in kpi.category_alerts(rows).collect()}
    assert found == {("B2", None, "B1", 10.0, 59.99, True, 79.99, 80.0, False), ("B3", None, "B2", 60.0, 10.0, False, 0.0, 79.99, True)}


def test_statuses_that_contradict_the_log(spark):
    log = spark.createDataFrame(
        [(1, "T1", "TIMEOUT"), (1, "T1", "TIMEOUT"), (2, "T1", "success"), (3, "T2", "SUCCESS"), (4, "T3", "SUCCESS"), (5, "T4", "TIMEOUT")],
        "attempt_id long, test_id string, outcome string")
    status = {"T1": "SUCCESS", "T2": None, "T3": "SUCCESS", "T4": "FAILED", "T5": "SUCCESS"}
    tests = _tests(spark, *(dict(test_id=t, collection_status=s) for t, s in status.items()))
    found = {(r.test_id, r.finding, r.attempt_count, r.success_count) for r in attempts.audit_collection_status(tests, attempts.distinct_attempts(log)).collect()}
    assert found == {("T1", "NEVER_COLLECTED", 2, 0), ("T2", "COLLECTED", 1, 1)}


def test_gaps_match_like_all_pairs(spark):
    old = ["reset the password", "shipping time of parcels", None, "??", "refund policy", "Refund, policy!"]
    new = ["password the reset", "opening hours", "refund policy"]
    corpus = union_corpora(
        _rows(spark, QA_EXISTING_2024, [dict(row_no=n, question=q) for n, q in enumerate(old)]),
        _rows(spark, QA_EXISTING_2025, [dict(row_no=n, question=q) for n, q in enumerate(new)]))
    asked = ["the password reset", "REFUND policy", "shipping time of parcel", "opening", "nothing like it", "!!", "refundpolicy"]
    gap = dict(chatbot_result="NO_MATCH", collection_status="SUCCESS")
    tests = _tests(spark, *(dict(gap, test_id=f"{q}{i}", question=q) for q in asked for i in range(2)), dict(gap, test_id="x", question="not collected", collection_status="FAILED"))
    found = {r.question: r for r in followups.triage_knowledge_gaps(tests, corpus).collect()}
    assert set(found) == set(asked) - {"!!"} and {r.test_count for r in found.values()} == {2}
    every = [(rank, n, q, db) for rank, (db, qs) in enumerate({"QA2024": old, "QA2025": new}.items()) for n, q in enumerate(qs)]
    expected = plain_scoring.best_matches([(q, q) for q in asked if q != "refundpolicy"], every)
    for question, row in found.items():
        if question == "refundpolicy":  # equal but for white space
            assert (row.matched_question, row.similarity) == ("refund policy", 100.0)
        elif question in expected:
            score, _, _, matched, db = expected[question]
            assert (row.follow_up, row.matched_question, row.source_db, row.similarity) == ("REVISE_MATCH", matched, db, round(score, 1))
        else:
            assert (row.follow_up, row.matched_question, row.source_db, row.similarity) == ("ADD_KNOWLEDGE", None, None, None)
    assert found["the password reset"].similarity == 100.0


def test_pairs_are_published_once(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "corpus")
    publishing.start_corpus(
        _rows(spark, QA_EXISTING_2024, [dict(row_no=1, question="Known?", answer="a"), dict(row_no=2)]),
        _rows(spark, QA_EXISTING_2025, [dict(row_no=1, question="known", updated_at=_day(1))]), table)
    pairs = [(5, "A", " new one ", " yes "), (4, "B", "New one!", "first"), (3, "C", "new one", "  "), (6, "D", "KNOWN", "x"), (7, "E", "?!", "x"), (8, "F", "removed", "x"), (9, None, "no id", "x")]
    candidates = _rows(spark, QA_CANDIDATES, [dict(row_no=n, qa_id=i, question_raw=q, answer_final=a) for n, i, q, a in pairs])
    verdicts = _rows(spark, REVIEW_VERDICTS, [dict(row_no=1, qa_id="F", review_result="DUPLICATE")])
    before = {tuple(r) for r in publishing.read_corpus(spark, table).collect()}

    def fail(*args):
        raise OSError("made-up failure after the pairs were written")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "switch", fail)
        with pytest.raises(OSError):
            publishing.publish_pairs(candidates, verdicts, table)
    assert {tuple(r) for r in publishing.read_corpus(spark, table).collect()} == before
    assert publishing.publish_pairs(candidates, verdicts, table) == 2
    after = {tuple(r) for r in publishing.read_corpus(spark, table).collect()}
    assert after - before == {("QA_NEW", 4, "New one!", "first", None, None), ("QA_NEW", 9, "no id", "x", None, None)} and before < after
    assert publishing.publish_pairs(candidates, verdicts, table) == 0
    assert {tuple(r) for r in publishing.read_corpus(spark, table, 0).collect()} == before
