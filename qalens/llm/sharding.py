"""Cut documents into shards of nearly equal bytes with a histogram sort.

Documents are ordered by a hash of their text, so that copies lie side by side. Counting bytes
between ever closer probes finds the splitters between the shards; then every row moves once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.boundaries import Target, key_boundaries
from qalens.session import materialize
from qalens.sources.tables import read_table

SHARDS = 40
#: Bytes that a document takes beside its text.
ROW_BYTES = 16
#: Splitters may miss their place by this share of a shard.
TOLERANCE = 0.001
#: A shard is numbered in parts of about so many bytes, each by one task.
PART_BYTES = 1 << 30


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ROW_BYTES; NULL texts count as empty. Slots number
    the rows of a shard without gaps from 0. Shards differ in bytes by about one document; a large
    group of copies is split by ``doc_id``, and only rows that share text and ``doc_id`` can't
    be told apart and stay together. Columns of ``docs`` with one of the new names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(F.encode(text, "UTF-8"))
    key = F.shiftleft(crc, 30).bitwiseOR(F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1))
    sized = docs.withColumns({"size": F.octet_length(text).cast("long") + ROW_BYTES, "text_crc32": crc, "_sort_key": key})

    keys = materialize(sized.select(F.lit(None).cast("string").alias("group"), F.col("_sort_key").alias("key"), "size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [Target(None, total * i / shards) for i in range(1, shards)]
    splitters = key_boundaries(keys, targets, TOLERANCE * total / shards) if total else []

    shard = reduce(add, [(F.col("_sort_key") >= s).cast("int") for s in splitters], F.lit(0))
    parts = 1 + total // (shards * PART_BYTES)
    placed = sized.withColumns({"shard": shard, "_part": F.pmod("_sort_key", F.lit(parts)).cast("int")})
    if parts == 1:
        before = F.lit(0)
    else:
        counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
        earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
        placed, before = placed.join(counts, ["shard", "_part"]), F.col("_before")
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_sort_key", "doc_id"))
    return placed.withColumn("slot", before + place.cast("long") - 1).drop("_sort_key", "_part", "_before")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document; ``law`` names what the shards have in common."""
    placed = shard_documents(read_table(spark, tables, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
