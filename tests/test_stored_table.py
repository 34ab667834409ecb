"""Changes of the stored test table: one step each, retest links, defaults and dated workbooks (made-up rows)."""

from datetime import datetime

import pytest

from qalens.operators.followups import retest_queue
from qalens.operators.loading import as_stored_rows
from qalens.plans import loading
from qalens.schemas import ANSWER_SOURCES, CHATBOT_TESTS, QA_EXISTING_2025, TEST_EXPORTS
from qalens.sources import versions
from tests.test_workbooks import workbook


def _tests(spark, rows):
    """Stored tests from dicts; columns that a dict lacks are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in CHATBOT_TESTS.names) for r in rows], CHATBOT_TESTS)


def _export(spark, rows):
    return spark.createDataFrame([tuple(dict(r, row_no=n).get(c) for c in TEST_EXPORTS.names) for n, r in enumerate(rows)], TEST_EXPORTS)


STORED = [
    dict(test_id="T1", batch_id="B202601", question="q", evaluation="FAIL", note="old"),
    dict(test_id="T2", batch_id="B202602", question="q", evaluation="PASS"),
    dict(test_id="T3", batch_id=None, question="q"),
    dict(test_id="T4", batch_id="B202602", question="Q"),
    dict(test_id="T5", batch_id="B202603", question="q", retest_of_test_id="gone"),
    dict(test_id="T6", batch_id="B202601", question="q"),
    dict(test_id="T7", batch_id="B202603", question="q"),
]


@pytest.fixture
def table(spark, tmp_path):
    """A plain Parquet folder, as it was before any change."""
    path = str(tmp_path / "stored")
    _tests(spark, STORED).write.partitionBy("batch_id").parquet(path)
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_failed_upsert_leaves_the_table_unchanged(spark, table, monkeypatch):
    before = _rows(loading.stored_table(spark, table))
    changed = _export(spark, [
        dict(test_id="N1", batch_id="2026-01-05", question="q", evaluation="PASS"),
        dict(test_id="N2", batch_id="2026-02-05", question="new", evaluation="PASS"),
    ])
    switch = versions.switch

    def fail(*args):
        raise OSError("made-up failure after all rows were written")

    for _ in range(2):
        monkeypatch.setattr(versions, "switch", fail)
        with pytest.raises(OSError):
            loading.upsert_test_results(spark, changed, table)
        assert _rows(loading.stored_table(spark, table)) == before
        monkeypatch.setattr(versions, "switch", switch)
        loading.append_new_tests(spark, _export(spark, [dict(test_id="N9", batch_id="2026-09-01", question="q9")]), table)
        before = _rows(loading.stored_table(spark, table))
    loading.upsert_test_results(spark, changed, table)
    after = {r.test_id: r for r in loading.stored_table(spark, table).collect()}
    assert len(after) == len(STORED) + 2
    assert (after["T1"].evaluation, after["T1"].note, after["N2"].batch_id) == ("PASS", None, "B202602")
    assert _rows(versions.read_version(spark, table, CHATBOT_TESTS, 1)) == before


def test_second_writer_fails_at_the_switch(spark, table):
    versions.switch(spark, table, 1, ["batch_id=B202601"])
    with pytest.raises(RuntimeError):
        versions.switch(spark, table, 1, [])
    assert {r.batch_id for r in loading.stored_table(spark, table).collect()} == {"B202601"}


def test_links_point_to_the_first_test_of_an_earlier_batch(spark, table):
    links = {r.test_id: (r.retest_of_test_id, r.is_new) for r in loading.link_retests(spark, table).collect()}
    assert links == {
        "T1": (None, False), "T2": ("T1", True), "T3": (None, False), "T4": (None, False),
        "T5": ("gone", False), "T6": (None, False), "T7": ("T1", True),
    }
    expected = [dict(r, retest_of_test_id=links[r["test_id"]][0]) for r in STORED]
    assert _rows(loading.stored_table(spark, table)) == _rows(_tests(spark, expected))
    again = loading.link_retests(spark, table)
    assert again.where("is_new").count() == 0 and versions.latest_version(spark, table) == 1


def test_missing_columns_take_defaults_and_nulls_stay(spark):
    rows = spark.createDataFrame([("a", "q", None), ("b", "q", "TIMEOUT")], "test_id string, question string, collection_status string")
    assert [r.collection_status for r in as_stored_rows(rows).orderBy("test_id").collect()] == [None, "TIMEOUT"]
    filled = as_stored_rows(rows.drop("collection_status"))
    assert filled.schema == CHATBOT_TESTS or filled.dtypes == _tests(spark, []).dtypes
    assert {(r.collection_status, r.retest_of_test_id) for r in filled.collect()} == {("SUCCESS", None)}


def test_workbooks_with_date_cells_load_once(spark, table, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    # made-up cells: a Korean date format, a time of day, an empty date; D holds the question
    cells = '<row r="{n}"><c r="A{n}"><v>{n}</v></c><c r="B{n}" t="inlineStr"><is><t>W{n}</t></is></c>{date}<c r="D{n}" t="inlineStr"><is><t>{q}</t></is></c></row>'
    dates = {2: '<c r="C2" s="4"><v>46204</v></c>', 3: '<c r="C3" s="2"><v>46204.25</v></c>', 4: ""}
    book = workbook("".join(cells.format(n=n, date=date, q="q" if n < 4 else "none") for n, date in dates.items()), last="question")
    (folder / "made-up.xlsx").write_bytes(book)
    added = loading.load_workbooks(spark, str(folder), table).collect()
    assert {tuple(r) for r in added} == {("W2", "B202607", datetime(2026, 7, 1), "q"), ("W4", None, None, "none")}
    assert loading.load_workbooks(spark, str(folder), table).count() == 0


def test_retest_queue_takes_the_latest_later_update(spark):
    def day(n):
        return datetime(2026, 1, n)

    tests = _tests(spark, [
        dict(test_id="gap", question="How so?", evaluation="FAIL", failure_type="DB_GAP", tested_at=day(5)),
        dict(test_id="same day", question="how SO", evaluation="FAIL", failure_type="DB_GAP", tested_at=day(9)),
        dict(test_id="wrong", question="x", evaluation="FAIL", tested_at=day(1)),
        dict(test_id="asked again", question="x", evaluation="FAIL", tested_at=day(1)),
        dict(test_id="passed", question="x", evaluation="PASS", tested_at=day(3), retest_of_test_id="asked again"),
        dict(test_id="no time", question="How so?", evaluation="FAIL", failure_type="DB_GAP"),
        dict(test_id="blank", question="?!", evaluation="FAIL", failure_type="DB_GAP", tested_at=day(1)),
    ])
    corpus = spark.createDataFrame([
        (1, "how so", None, None, day(7)), (4, "How so", None, None, day(9)), (3, "How, so", None, None, day(9)),
        (5, "how so", None, None, None), (6, None, None, None, day(20)), (7, "y", None, None, day(2)),
    ], QA_EXISTING_2025)
    sources = spark.createDataFrame([(t, None, 7, None, None) for t in ("wrong", "asked again", "passed", "gap")], ANSWER_SOURCES)
    found = {r.test_id: (r.qa_row_no, r.updated_at) for r in retest_queue(tests, sources, corpus).collect()}
    assert found == {"gap": (3, day(9)), "wrong": (7, day(2))}
