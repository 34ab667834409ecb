"""Load laws (rerun inserts nothing, gate writes nothing), upsert, stream restart and CSV round trip."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qalens.plans import loading as L
from qalens.schemas import CHATBOT_TESTS, QA_CANDIDATES, TEST_EXPORTS
from qalens.sources.csv_files import read_csv, write_csv
from qalens.sources.tables import read_table
from qalens.streaming.attempts import read_clean_log, start_clean_log
from qalens.streaming.loading import start_stream_load
from tests.helpers import tables_dir


def _scratch():
    return tempfile.mkdtemp(prefix="qalens-test-")


def _export(spark, rows):
    return spark.createDataFrame(rows, TEST_EXPORTS)


ROW = dict(source_type="FAQ", category="c", answer_raw="a", chatbot_result="ANSWERED", evaluation="PASS",
           failure_type=None, action_required=None, note=None)


def _r(n, tid, batch, q, **kw):
    d = dict(ROW, **kw)
    return (n, tid, batch, d["source_type"], d["category"], q, d["answer_raw"], d["chatbot_result"], d["evaluation"],
            d["failure_type"], d["action_required"], d["note"])


def test_load_is_idempotent_and_keeps_first(spark):
    target = os.path.join(_scratch(), "stored")
    rows = [_r(0, "T0", "2026-07-01", "q1"), _r(1, "T1", "2026/07/01", "q1"), _r(2, "T2", None, "q2"),
            _r(3, "T3", None, "q2"), _r(4, "T4", "2026-08-01 00:00:00", "q3")]
    first = L.append_new_tests(spark, _export(spark, rows), target)
    assert (first.rows_read, first.candidate_count, first.inserted_count, first.after_count) == (5, 3, 3, 3)
    again = L.append_new_tests(spark, _export(spark, rows), target)
    assert (again.inserted_count, again.skipped_count, again.after_count) == (0, 3, 3)
    stored = {r.test_id: r for r in L.stored_table(spark, target).collect()}
    assert set(stored) == {"T0", "T2", "T4"}
    assert stored["T0"].batch_id == "B202607" and stored["T2"].batch_id is None
    assert stored["T0"].collection_status == "SUCCESS" and stored["T0"].retest_of_test_id is None


@pytest.mark.parametrize("bad", [
    _r(9, None, "2026-07-01", "x"),
    _r(9, "T9", "2026-07-01", "x", evaluation="pass"),
    _r(9, "T9" * 11, "2026-07-01", "x"),
])
def test_gate_rejects_and_writes_nothing(spark, bad):
    target = os.path.join(_scratch(), "stored")
    with pytest.raises(L.LoadRejected):
        L.append_new_tests(spark, _export(spark, [_r(0, "T0", "2026-07-01", "q"), bad]), target)
    assert not os.path.exists(target)


def test_bad_batch_text_fails(spark):
    target = os.path.join(_scratch(), "stored")
    with pytest.raises(Exception):
        L.append_new_tests(spark, _export(spark, [_r(0, "T0", "July 2026", "q")]), target)
    assert not os.path.exists(target)


def test_stored_id_under_other_key_is_rejected(spark):
    target = os.path.join(_scratch(), "stored")
    L.append_new_tests(spark, _export(spark, [_r(0, "T0", "2026-07-01", "q")]), target)
    with pytest.raises(L.LoadRejected):
        L.append_new_tests(spark, _export(spark, [_r(0, "T0", "2026-07-01", "other question")]), target)


def test_upsert_updates_verdicts_and_inserts_new_keys(spark):
    target = os.path.join(_scratch(), "stored")
    L.append_new_tests(spark, _export(spark, [_r(0, "T0", "2026-07-01", "q1"), _r(1, "T1", "2026-08-01", "q2")]), target)
    changed = [_r(0, "T0b", "2026-07-01", "q1", evaluation="FAIL", failure_type="WRONG_MATCH"), _r(2, "T2", "2026-07-01", "q3")]
    out = {r.test_id: r for r in L.upsert_test_results(spark, _export(spark, changed), target).collect()}
    assert set(out) == {"T0", "T1", "T2"}
    assert (out["T0"].evaluation, out["T0"].failure_type) == ("FAIL", "WRONG_MATCH")
    again = {r.test_id: tuple(r) for r in L.upsert_test_results(spark, _export(spark, changed), target).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}


def test_stream_load_restart_equals_one_run(spark):
    src = _scratch()
    exports = read_table(spark, tables_dir("sf0.001"), "test_exports")
    hi = exports.agg(F.max("row_no")).first()[0] + 1
    step = hi // 3 + 1
    for i in range(3):  # consecutive row_no ranges, written in file order
        part = exports.where((F.col("row_no") >= i * step) & (F.col("row_no") < (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(src, f"s{i}"))
    glob = os.path.join(src, "s*", "*.parquet")
    one = os.path.join(_scratch(), "one")
    start_stream_load(spark, glob, one, one + "-ck").awaitTermination()
    two = os.path.join(_scratch(), "two")
    q = start_stream_load(spark, glob, two, two + "-ck", available_now=True, max_files_per_trigger=1)
    q.processAllAvailable() if q.isActive else None
    q.stop()
    start_stream_load(spark, glob, two, two + "-ck").awaitTermination()
    a = sorted(tuple(r) for r in L.stored_table(spark, one).collect())
    b = sorted(tuple(r) for r in L.stored_table(spark, two).collect())
    batch = sorted(tuple(r) for r in L.stored_table(spark, _batch_load(spark, exports)).collect())
    assert a == b == batch


def _batch_load(spark, exports):
    target = os.path.join(_scratch(), "batch")
    L.append_new_tests(spark, exports, target)
    return target


def test_clean_attempt_log_restart_has_no_duplicates(spark):
    src = _scratch()
    log = read_table(spark, tables_dir("odd"), "collection_attempts")
    log.where("attempt_id % 2 = 0").write.parquet(os.path.join(src, "a"))
    target = os.path.join(_scratch(), "clean")
    start_clean_log(spark, os.path.join(src, "*", "*.parquet"), target, target + "-ck").awaitTermination()
    log.write.parquet(os.path.join(src, "b"))  # a late redelivery of everything
    start_clean_log(spark, os.path.join(src, "*", "*.parquet"), target, target + "-ck").awaitTermination()
    clean = read_clean_log(spark, target)
    assert clean.count() == log.select("attempt_id").distinct().count() == clean.select("attempt_id").distinct().count()
    # a run whose progress was lost sees all files again and adds nothing
    start_clean_log(spark, os.path.join(src, "*", "*.parquet"), target, target + "-ck2").awaitTermination()
    assert read_clean_log(spark, target).count() == log.select("attempt_id").distinct().count()


def test_csv_round_trip_keeps_nulls_empties_and_odd_text(spark):
    # made-up values: quotes, line breaks, NBSP, ideographic space, zero width space, 'NA', leading zeros
    rows = [(1, "007", "NA", "None", '  "quoted" , text  ', "line\nbreak\r\nmore", "", None, " x　", "​z")]
    df = spark.createDataFrame(rows, QA_CANDIDATES)
    path = os.path.join(_scratch(), "csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, QA_CANDIDATES).collect()
    assert [tuple(r) for r in back] == rows
    part = next(f for f in os.listdir(path) if f.endswith(".csv"))
    assert open(os.path.join(path, part), "rb").read().startswith("﻿row_no".encode())
    with pytest.raises(Exception):
        write_csv(df, path, mode="errorifexists")


def test_missing_target_counts_as_empty(spark):
    assert L.stored_or_empty(spark, os.path.join(_scratch(), "none")).count() == 0
    assert L.stored_or_empty(spark, os.path.join(_scratch(), "none")).schema == CHATBOT_TESTS
