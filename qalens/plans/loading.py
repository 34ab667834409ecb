"""Validated, idempotent changes of the stored test table (Parquet, by batch_id).

Order of work: validate everything -> materialise exactly what will be written -> write a new
version and switch to it in one step -> re-read and reconcile counts. Nothing is written when a
check fails, and a job that fails later leaves the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalens.operators import loading
from qalens.operators.followups import first_tests, with_retest_links
from qalens.operators.profile import with_derived_batch
from qalens.schemas import CHATBOT_TESTS, STORED_COLUMNS, TEST_EXPORTS
from qalens.session import materialize, path_exists
from qalens.sources.tables import read_stored_tests, read_table
from qalens.sources.versions import add_rows
from qalens.sources.workbooks import read_workbooks

REPORT_SCHEMA = T.StructType([T.StructField(n, T.LongType(), False) for n in (
    "rows_read", "before_count", "candidate_count", "skipped_count", "inserted_count", "after_count")])


class LoadRejected(ValueError):
    """The export failed a check; the stored table was not touched."""


@dataclass(frozen=True)
class LoadReport:
    rows_read: int
    before_count: int
    candidate_count: int
    skipped_count: int
    inserted_count: int
    after_count: int


def stored_or_empty(spark: SparkSession, target: str) -> DataFrame:
    """The stored table at ``target``; a missing target counts as an empty table."""
    if path_exists(spark, target):
        return read_stored_tests(spark, target)
    return spark.createDataFrame([], CHATBOT_TESTS)


def validate(exports: DataFrame, stored: DataFrame) -> None:
    """Raise ``LoadRejected`` naming every failed check (one job; only counts reach the driver)."""
    failed = {r["check"]: r["n"] for r in loading.gate_violations(exports, stored).collect() if r["n"] > 0}
    if failed:
        raise LoadRejected(f"export rejected, nothing written: {failed}")


def append_new_tests(spark: SparkSession, exports: DataFrame, target: str) -> LoadReport:
    """Validate, keep first per (batch_id, question), append only keys not yet stored."""
    return insert_new_tests(spark, exports, target)[0]


def insert_new_tests(spark: SparkSession, exports: DataFrame, target: str) -> tuple[LoadReport, DataFrame]:
    """``append_new_tests`` that also returns the rows it added."""
    stored = stored_or_empty(spark, target)
    before = stored.count()
    validate(exports, stored)
    kept = materialize(loading.dedup_keep_first(exports))
    # Exactly the rows to append, computed before the write changes the stored table.
    new_rows = materialize(loading.as_stored_rows(loading.new_rows_only(kept, loading.in_batches_of(stored, kept))))
    rows_read = exports.count()
    candidates = kept.count()
    inserted = new_rows.count()
    if inserted > 0:
        add_rows(new_rows, target)
    after = stored_or_empty(spark, target).count()
    if after != before + inserted:
        raise RuntimeError(f"count mismatch after load: {after} stored, expected {before} + {inserted}")
    return LoadReport(rows_read, before, candidates, candidates - inserted, inserted, after), new_rows


def load_test_results(spark: SparkSession, exports: DataFrame, target: str) -> DataFrame:
    """Run ``append_new_tests`` and return its one-row report."""
    r = append_new_tests(spark, exports, target)
    return spark.createDataFrame([(r.rows_read, r.before_count, r.candidate_count, r.skipped_count,
                                   r.inserted_count, r.after_count)], REPORT_SCHEMA)


def upsert_test_results(spark: SparkSession, exports: DataFrame, target: str) -> DataFrame:
    """Merge an export: stored keys take the export's verdict fields, new keys are inserted.

    Only the batches the export touches are written anew, and readers see all of them change at once.
    """
    stored = stored_or_empty(spark, target)
    validate(exports, stored)
    kept = materialize(loading.dedup_keep_first(exports))
    merged = materialize(loading.merge_verdicts(loading.in_batches_of(stored, kept), kept))
    add_rows(merged, target, replace_batches=True)
    return stored_or_empty(spark, target)


def link_retests(spark: SparkSession, target: str) -> DataFrame:
    """Point each later test of a question to its first test, where the stored table has no link yet.

    Returns each stored test's link and whether it is new. Only batches with new links are written.
    """
    stored = read_stored_tests(spark, target)
    firsts = materialize(first_tests(stored))
    links = materialize(with_retest_links(stored, firsts).select("test_id", "batch_id", "retest_of_test_id", "is_new"))
    new = links.where("is_new")
    if not new.isEmpty():
        changed = with_retest_links(loading.in_batches_of(stored, new), firsts)
        add_rows(changed.select(*STORED_COLUMNS), target, replace_batches=True)
    return links.drop("batch_id")


def load_workbooks(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load all export workbooks of ``folder``; returns the tests that were added."""
    exports = read_workbooks(spark, folder, TEST_EXPORTS).select(*TEST_EXPORTS.names)
    added = insert_new_tests(spark, materialize(exports), target)[1]
    return added.select("test_id", "batch_id", "tested_at", "question")


def table_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported and stored tests in the stored table's layout, missing columns filled with their defaults."""
    exports = with_derived_batch(read_table(spark, tables_dir, "test_exports"))
    inputs = {"EXPORT": exports, "STORED": read_table(spark, tables_dir, "chatbot_tests")}
    columns = ("test_id", "question", "collection_status", "retest_of_test_id")
    exported, stored = (loading.as_stored_rows(rows).select(F.lit(origin).alias("origin"), *columns) for origin, rows in inputs.items())
    return exported.unionByName(stored)


def stored_table(spark: SparkSession, target: str) -> DataFrame:
    return read_stored_tests(spark, target).select(*STORED_COLUMNS)



LINK_RETESTS_SQL = """
WITH firsts AS (
  SELECT question, batch_id AS first_batch, test_id AS first_id FROM chatbot_tests WHERE batch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY question ORDER BY batch_id, test_id) = 1)
SELECT test_id,
       CASE WHEN retest_of_test_id IS NULL AND first_batch < batch_id THEN first_id ELSE retest_of_test_id END AS retest_of_test_id,
       coalesce(retest_of_test_id IS NULL AND first_batch < batch_id, false) AS is_new
FROM chatbot_tests LEFT JOIN firsts USING (question)
"""
