"""Read-only profiles of a raw test export: shape, counts, frequencies, preview, repeated keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.batch import derive_batch_columns


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_cols and the column names in table order."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column: how many rows hold a non-NULL value (one scan for all columns)."""
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "n")


def null_counts(parts: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL counts of selected columns of several tables: rows (table_name, column_name, null_count)."""
    pieces = []
    for name, df, cols in parts:
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pieces.append(wide.unpivot([], list(cols), "column_name", "null_count").select(
            F.lit(name).alias("table_name"), "column_name", "null_count"))
    return reduce(DataFrame.unionByName, pieces)


def value_counts(df: DataFrame, column: str, profile: str, drop_null: bool = False) -> DataFrame:
    """Frequencies of one column: rows (profile, value, n)."""
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    return src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(profile).alias("profile"), "value", "n")


def surplus_count(df: DataFrame, column: str, skip_null: bool) -> DataFrame:
    """One row (surplus_count): rows beyond the first per value of ``column``."""
    src = df.where(F.col(column).isNotNull()) if skip_null else df
    per = src.groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    return per.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("surplus_count"))


def preview_rows(df: DataFrame, order_col: str = "row_no", n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order with their rank (a top-n, not a full sort)."""
    head = df.orderBy(order_col).limit(n)
    return head.select(F.row_number().over(_w(order_col)).cast("int").alias("rank"), *df.columns)


def _w(order_col: str):
    from pyspark.sql import Window

    return Window.orderBy(order_col)


def with_derived_batch(exports: DataFrame) -> DataFrame:
    """Export rows with ``tested_at`` and the derived ``batch_id`` (BYYYYMM) replacing the raw text."""
    ts, label = derive_batch_columns("batch_id")
    return exports.withColumn("tested_at", ts).withColumn("batch_id", label)


def key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key (NULL equal to NULL) occurs two or more times.

    A grouped count (map-side combined) finds the repeated keys; only those are joined back, so
    a hot key never travels through a window partition.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(counts[k]) for k in keys])
    return df.join(counts, cond, "left_semi")


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "row_no") -> DataFrame:
    """The row with the lowest ``order_col`` per key (NULL keys equal), all columns kept.

    ``min`` of a struct led by ``order_col`` is a partial aggregate: each task keeps one candidate
    per key before the shuffle, so a key holding a third of all rows costs no more than any other.
    """
    others = [c for c in df.columns if c not in keys]
    firsts = df.groupBy(*keys).agg(F.min(F.struct(order_col, *[c for c in others if c != order_col])).alias("_m"))
    return firsts.select(*[F.col(f"_m.{c}") if c in others else F.col(c) for c in df.columns])
