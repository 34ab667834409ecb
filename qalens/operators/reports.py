"""Ordering of reports written for people: multi-key, mixed-direction sorts with fixed NULL placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalens.session import materialize


def sort_keys(keys: Sequence[str | tuple[str, str]]) -> list:
    """Sort expressions for ``keys``: column names (ascending) or (name, "asc" | "desc") pairs.

    Ascending keys put NULLs last (Spark's own default puts them first); descending keys put
    them first, as SQL's ``ORDER BY ... DESC`` does.
    """
    out = []
    for key in keys:
        name, direction = (key, "asc") if isinstance(key, str) else key
        if direction == "asc":
            out.append(F.col(name).asc_nulls_last())
        elif direction == "desc":
            out.append(F.col(name).desc_nulls_first())
        else:
            raise ValueError(f"sort direction must be 'asc' or 'desc', not {direction!r}")
    return out


def sorted_report(df: DataFrame, keys: Sequence[str | tuple[str, str]]) -> DataFrame:
    """``df`` in report order (see ``sort_keys``).

    The sort is a range-partitioned shuffle: Spark samples the keys to choose the ranges, so it
    needs no single task to hold the table, and part files written from it are in key order.
    """
    return df.orderBy(*sort_keys(keys))


def numbered_report(df: DataFrame, keys: Sequence[str | tuple[str, str]]) -> DataFrame:
    """``df`` with ``position``: 1, 2, 3 and so on in report order (see ``sort_keys``).

    Each partition of the distributed sort numbers its own rows; the rows in the partitions before it are
    added. Only the sizes of the partitions, a few numbers, are put in order in one place.
    """
    parts = sorted_report(df, keys).withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    parts = materialize(parts)
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    # The number of a row holds its partition above its place in it, from the 33rd bit on.
    place = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return parts.join(starts, "_part").select(*df.columns, (F.col("_before") + place + 1).alias("position"))
