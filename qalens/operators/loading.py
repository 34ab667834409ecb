"""Building blocks of the idempotent test-result load.

The load derives the batch, refuses bad input, keeps the first row per (batch_id, question),
drops keys that are already stored and appends the rest. Keys compare raw text exactly and
NULL batch equal to NULL batch, so a rerun of the same export inserts nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.operators import checks
from qalens.operators.profile import keep_first, with_derived_batch
from qalens.schemas import CHATBOT_TESTS, STORED_COLUMNS, STORED_DEFAULTS, STORED_LENGTH_LIMITS

KEY = ("batch_id", "question")

EXPORT_LIMITS = {c: n for c, n in STORED_LENGTH_LIMITS.items() if c not in ("collection_status", "retest_of_test_id")}

DEDUP_COLUMNS = [
    "row_no", "test_id", "batch_id", "tested_at", "source_type", "category", "question", "answer_raw",
    "chatbot_result", "evaluation", "failure_type", "action_required", "note",
]


def _key_match(left: DataFrame, right: DataFrame):
    return left["batch_id"].eqNullSafe(right["batch_id"]) & (left["question"] == right["question"])


def stored_keys(stored: DataFrame) -> DataFrame:
    """Only the identifying columns of the stored table (column pruning reaches the scan)."""
    return stored.select("test_id", "batch_id", "question")


def dedup_keep_first(exports: DataFrame) -> DataFrame:
    """Derived batch, then the first row in file order per (batch_id, question)."""
    return keep_first(with_derived_batch(exports), list(KEY)).select(*DEDUP_COLUMNS)


def new_rows_only(kept: DataFrame, stored: DataFrame) -> DataFrame:
    """Kept export rows whose key is not stored yet: exactly what a load inserts."""
    keys = stored_keys(stored).select(*KEY)
    return kept.join(keys, _key_match(kept, keys), "left_anti")


def in_batches_of(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """Stored rows of the batches in ``kept``; other partitions aren't read. Batches are months, so few."""
    batches = [row.batch_id for row in kept.select("batch_id").distinct().collect()]
    known = F.col("batch_id").isin([b for b in batches if b is not None])
    return stored.where(known | F.col("batch_id").isNull() if None in batches else known)


def id_conflicts(exports_derived: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming tests whose id is stored under another (batch_id, question)."""
    s = stored_keys(stored).select(F.col("test_id").alias("_id"), F.col("batch_id").alias("_b"), F.col("question").alias("_q"))
    j = exports_derived.join(s, exports_derived["test_id"] == s["_id"])
    return j.where(~(F.col("batch_id").eqNullSafe(F.col("_b")) & (F.col("question") == F.col("_q")))).select(
        "row_no", "test_id", "batch_id", "question")


def gate_violations(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Counts of every check that must pass before a load writes anything: rows (check, n).

    All checks run in one job; only this small count table reaches the driver.
    """
    derived = with_derived_batch(exports)
    parts = [
        ("required", checks.required(exports)),
        ("repeated_test_id", checks.repeated_values(exports, "test_id")),
        ("evaluation_domain", checks.domain(exports, "test_exports")),
        ("column_length", checks.lengths(derived, "test_exports", EXPORT_LIMITS)),
        ("stored_id_conflict", id_conflicts(derived, stored)),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n") for name, df in parts]
    return reduce(DataFrame.unionByName, counted)


def as_stored_rows(rows: DataFrame) -> DataFrame:
    """Rows in the stored table's layout: a column that ``rows`` lack takes its default, others stay, NULLs too."""
    return rows.select(*[
        F.col(f.name) if f.name in rows.columns else F.lit(STORED_DEFAULTS.get(f.name)).cast(f.dataType).alias(f.name)
        for f in CHATBOT_TESTS
    ])


def skip_collected(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Export rows whose test_id is not recorded in the stored table (exact comparison)."""
    ids = stored.select("test_id")
    return exports.join(ids, "test_id", "left_anti").select("row_no", "test_id", "batch_id", "question")


def merge_verdicts(stored_part: DataFrame, kept: DataFrame) -> DataFrame:
    """Stored rows updated with the export's verdict fields where keys match, plus new keys.

    evaluation, failure_type, action_required and note take the export's values (NULLs
    included); every other stored column stays.
    """
    upd_cols = ["evaluation", "failure_type", "action_required", "note"]
    k = kept.select(*[F.col(c).alias("_k_" + c) for c in (*KEY, *upd_cols)]).withColumn("_hit", F.lit(True))
    cond = stored_part["batch_id"].eqNullSafe(k["_k_batch_id"]) & (stored_part["question"] == k["_k_question"])
    merged = stored_part.join(k, cond, "left")
    updated = merged.select(*[
        F.when(F.col("_hit"), F.col("_k_" + c)).otherwise(F.col(c)).alias(c) if c in upd_cols else F.col(c)
        for c in STORED_COLUMNS
    ])
    inserted = as_stored_rows(new_rows_only(kept, stored_part))
    return updated.unionByName(inserted)
