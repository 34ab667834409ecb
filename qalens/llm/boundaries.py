"""Find the keys at which running totals of sizes reach given targets, without sorting the rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are whole numbers from 0 to 2**KEY_BITS - 1.
KEY_BITS = 62
#: Every round splits each open interval of keys at 2**PROBE_BITS - 1 probes.
PROBE_BITS = 8


class Target(NamedTuple):
    group: str | None
    size: float  # the total that keys below the boundary shall reach


def key_boundaries(keys: DataFrame, targets: list[Target], tolerance: float) -> list[int]:
    """For each target, the key below which the sizes of its group add up to the target.

    ``keys`` has ``group``, ``key`` and ``size`` and should be materialised, as every round reads
    it. A round counts rows and bytes between the probes of all open intervals in one aggregate,
    then keeps only the interval in which a target lies. An interval is settled when it holds at
    most ``tolerance`` or a single row, or can't be split further because its rows share one key;
    the nearer of its two ends is the boundary. The driver sees at most 2**PROBE_BITS counts for
    each target.
    """
    spark = keys.sparkSession
    found: list[int | None] = [None] * len(targets)
    below = [0] * len(targets)
    prefix = [0] * len(targets)
    bits = KEY_BITS
    while None in found:
        rows = keys
        if bits < KEY_BITS:
            inside = sorted({(t.group, prefix[i]) for i, t in enumerate(targets) if found[i] is None}, key=repr)
            inside = spark.createDataFrame(inside, "of string, prefix long")
            same = keys["group"].eqNullSafe(inside["of"]) & (F.shiftright(keys["key"], bits) == inside["prefix"])
            rows = keys.join(F.broadcast(inside), same, "left_semi")
        bits = max(0, bits - PROBE_BITS)
        counted = rows.groupBy("group", F.shiftright("key", bits).alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        bins: dict = {}
        for row in counted.collect():
            bins.setdefault((row["group"], row["bin"] >> PROBE_BITS if bits + PROBE_BITS < KEY_BITS else 0), []).append((row["bin"], row["size"], row["n"]))
        for i, target in enumerate(targets):
            if found[i] is not None:
                continue
            for at, size, n in sorted(bins.get((target.group, prefix[i]), [])):
                if below[i] + size >= target.size:
                    prefix[i] = at
                    if n == 1 or size <= tolerance or bits == 0:
                        nearer_end = target.size - below[i] > below[i] + size - target.size
                        found[i] = (at + nearer_end) << bits
                    break
                below[i] += size
            else:  # the target lies above all rows
                found[i] = 1 << KEY_BITS
    return found
