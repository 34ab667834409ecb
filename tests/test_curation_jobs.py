"""End-to-end curation and finalize jobs on made-up rows: outputs, gates and laws."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qalens.plans import curation as C
from qalens.schemas import QA_CANDIDATES, QA_EXISTING_2024, QA_EXISTING_2025, REVIEW_VERDICTS
from qalens.sources.csv_files import read_csv, write_csv


def _inputs(spark):
    # made-up candidates, corpus and verdicts
    cands = spark.createDataFrame([
        (1, "QA1", "t", "s1", "Reset password?", None, " answer ", None, None, None),
        (2, "QA2", "t", "s2", "reset  PASSWORD", None, "\t", None, None, None),
        (3, None, "t", "s3", "brand new question", None, "x", None, None, None),
        (4, None, "t", "s4", "another new one", None, None, None, None, None),
        (5, "QA5", "t", "s5", "new five", None, "ok", None, None, None),
        (6, "QA5", "t", "s6", "new six", None, None, None, None, None),
    ], QA_CANDIDATES)
    c24 = spark.createDataFrame([(0, "reset password", "a", None)], QA_EXISTING_2024)
    c25 = spark.createDataFrame([(0, None, None, None, None)], QA_EXISTING_2025)
    verdicts = spark.createDataFrame([
        (0, None, "DUPLICATE", None, "r", None), (1, "QA5", "duplicate", None, "r", None),
    ], REVIEW_VERDICTS)
    return cands, c24, c25, verdicts


def test_run_curation_writes_final_and_funnel(spark):
    cands, c24, c25, verdicts = _inputs(spark)
    out = tempfile.mkdtemp(prefix="qalens-cur-")
    final, funnel = C.run_curation(spark, cands, c24, c25, verdicts, out)
    assert sorted(r.row_no for r in final.collect()) == [5, 6]
    f = funnel.first()
    assert (f.new_count, f.exact_dup_count, f.human_removed_rows, f.final_count) == (6, 2, 2, 2)
    assert f.final_count == f.new_count - f.exact_dup_count - f.human_removed_rows
    final2, _ = C.run_curation(spark, cands, c24, c25, None, out)  # verdicts optional; output replaced
    assert sorted(r.row_no for r in final2.collect()) == [3, 4, 5, 6]
    assert sorted(r.row_no for r in read_csv(spark, f"{out}/final", final2.schema).collect()) == [3, 4, 5, 6]


def test_inputs_read_from_csv_with_declared_schemas(spark):
    cands, c24, c25, verdicts = _inputs(spark)
    d = tempfile.mkdtemp(prefix="qalens-in-")
    for name, df in (("c", cands), ("a", c24), ("b", c25), ("v", verdicts)):
        write_csv(df, f"{d}/{name}")
    got = C.read_curation_inputs(spark, f"{d}/c", f"{d}/a", f"{d}/b", None, fmt="csv")
    assert got[3] is None
    assert sorted(tuple(r) for r in got[0].collect()) == sorted(tuple(r) for r in cands.collect())


def test_finalize_gate_writes_nothing(spark):
    cands, *_ = _inputs(spark)
    bad = cands.unionByName(cands.limit(1).withColumn("row_no", F.lit(99).cast("long")).withColumn("question_raw", F.lit(" \t ")))
    out = os.path.join(tempfile.mkdtemp(prefix="qalens-fin-"), "out")
    with pytest.raises(C.BlankQuestions):
        C.run_finalize(spark, bad, out)
    assert not os.path.exists(out)


def test_finalize_splits_ready_and_pending(spark):
    cands, *_ = _inputs(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="qalens-fin-"), "out")
    counts = C.run_finalize(spark, cands, out).first()
    schema = "row_no long, qa_id string, source_type string, source_id string, question_raw string, answer_raw string, " \
             "answer_clean string, confirm_status string, answer_final string, note string"
    got = {n: {r.row_no for r in read_csv(spark, f"{out}/{n}", spark.createDataFrame([], schema).schema).collect()}
           for n in ("all", "ready", "pending")}
    assert got["ready"] | got["pending"] == got["all"] and not (got["ready"] & got["pending"])
    assert got["ready"] == {1, 3, 5}
    assert (counts.total_count, counts.ready_count, counts.pending_count) == (6, 3, 3)
    assert os.path.isdir(f"{out}/audits/duplicate_ids") and os.path.isdir(f"{out}/audits/answered_without_id")


def test_finalizing_tables_fails_on_a_blank_question(spark, tmp_path, monkeypatch):
    cands, c24, c25, verdicts = _inputs(spark)
    blank = cands.limit(1).withColumns({"row_no": F.lit(99).cast("long"), "question_raw": F.lit(" \t "), "qa_id": F.lit("QA9")})
    tables = {"qa_candidates": cands.unionByName(blank), "qa_existing_2024": c24, "qa_existing_2025": c25.limit(0), "review_verdicts": verdicts.limit(0)}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    out = tmp_path / "out"
    monkeypatch.setattr(C, "fresh_path", lambda spark, label: str(out))
    with pytest.raises(C.BlankQuestions):
        C.finalize_qa_sets(spark, str(tmp_path))
    assert not out.exists()
    assert 99 in {r.row_no for r in C.curate_new_qa(spark, str(tmp_path)).collect()}
    assert (out / "final").is_dir() and (out / "funnel").is_dir()
