"""Validation checks. Each returns its violating rows; an empty result means the check passes.

The stored table's database constraints (primary key, unique key, domain, foreign key, column
lengths, NOT NULL) are expressed as DataFrame checks so that a load can refuse bad input before
writing anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.text import trimmed_or_empty
from qalens.schemas import EVALUATIONS


def required(df: DataFrame, id_col: str = "test_id", text_col: str = "question") -> DataFrame:
    """Rows missing the id or the text; ``violation`` names the first missing column."""
    return df.where(F.col(id_col).isNull() | F.col(text_col).isNull()).select(
        "row_no", id_col, F.when(F.col(id_col).isNull(), F.lit(id_col)).otherwise(F.lit(text_col)).alias("violation"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` (NULL included) occurring in two or more rows, with their count ``n``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def non_blank(df: DataFrame, column: str = "question_raw") -> DataFrame:
    """Rows whose text is empty after trimming white space (NULL read as empty)."""
    return df.where(trimmed_or_empty(column) == "")


def primary_key(ids: DataFrame, column: str = "test_id") -> DataFrame:
    """Id values that are NULL or repeated among ``ids``, with their count ``n``."""
    return ids.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col(column).isNull() | (F.col("n") > 1))


def unique_key(rows: DataFrame, keys: Sequence[str] = ("batch_id", "question")) -> DataFrame:
    """Keys repeated among rows; rows with a NULL first key column are exempt."""
    return (
        rows.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def domain(df: DataFrame, table_name: str, column: str = "evaluation",
           allowed: Sequence[str] = tuple(EVALUATIONS)) -> DataFrame:
    """Rows whose value is not NULL and not exactly one of ``allowed``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed)).select(
        F.lit(table_name).alias("table_name"), "test_id", column)


def foreign_key(tests: DataFrame, link: str = "retest_of_test_id", key: str = "test_id") -> DataFrame:
    """Rows whose non-NULL link names no existing key."""
    keys = tests.select(F.col(key).alias("_k")).distinct()
    links = tests.where(F.col(link).isNotNull()).select(key, link)
    return links.join(keys, links[link] == keys["_k"], "left_anti")


def lengths(df: DataFrame, table_name: str, limits: Mapping[str, int], id_col: str = "test_id") -> DataFrame:
    """Values longer than their column limit once trailing spaces are removed.

    Rows (table_name, test_id, column_name, length). One unpivot keeps it a single scan.
    """
    cols = [c for c in limits if c in df.columns]
    measured = df.select(F.col(id_col).alias("_id"), *[F.length(F.rtrim(F.col(c))).alias(c) for c in cols])
    long_form = measured.unpivot(["_id"], cols, "column_name", "length").withColumnRenamed("_id", id_col)
    limit_of = reduce(
        lambda acc, c: acc.when(F.col("column_name") == c, F.lit(limits[c])),
        cols[1:],
        F.when(F.col("column_name") == cols[0], F.lit(limits[cols[0]])),
    )
    return long_form.where(F.col("length") > limit_of).select(
        F.lit(table_name).alias("table_name"), id_col, "column_name", F.col("length").cast("int").alias("length"))
