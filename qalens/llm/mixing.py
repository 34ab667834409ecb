"""Mix sources to target weights: whole copies first, then a Pareto order sample of the rest.

A source whose target is 1.4 times its size gives one copy of each document for certain and 40%
of its words once more. Those are drawn by order sampling (Rosen 1997): each document's random
odds u / (1 - u) are divided by its inclusion odds, and the documents with the smallest quotients
are taken until the words are reached. Longer documents have somewhat higher inclusion odds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.boundaries import Target, key_boundaries
from qalens.llm.words import n_words
from qalens.session import materialize
from qalens.sources.tables import read_table

#: Weights of the sources in the order of their names, repeated; no name comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
BUDGET = 1.5
#: A source is used at most so many times over.
MAX_REPEATS = 2
#: The sample of a source may miss its words by this share.
TOLERANCE = 0.0005
SEED = 17
#: What ``mix_sources`` adds to a row.
NEW_COLUMNS = ("size", "source_size", "target", "copies")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source: shares of the budget by weight, at most ``most`` times its size.

    What a source can't take is shared out among the others by weight until no target is too high.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = {}, set(names), budget * sum(sizes.values())
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] >= most * sizes[s]}
        if not full:
            return targets | {s: each * weight[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies`` (0, 1 or 2).

    Only one row for each source passes through the driver. The draw depends on ``doc_id`` and text
    alone, so reruns agree; repeated rows are drawn together. NULL texts have no words and NULL is
    a source of its own. Columns of ``docs`` with one of the new names are replaced.
    """
    spark = docs.sparkSession
    sized = docs.withColumns({"size": n_words(F.col("text")), "_draw": F.xxhash64(F.lit(SEED), "doc_id", "text")})
    drawn = materialize(sized.select(F.col("source").alias("group"), "size", "_draw"))
    sizes = {row["group"]: row["size"] for row in drawn.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, budget)

    plan = []
    for source, size in sizes.items():
        whole = int(targets[source] / size + 1e-9) if size else 0
        rest = max(0.0, targets[source] - whole * size)
        share = min(max(rest / size, 1e-9), 1 - 1e-9) if size else 0.5
        plan.append((source, size, targets[source], whole, math.log(share / (1 - share)), rest))
    by_source = spark.createDataFrame([p[:5] for p in plan], "_source string, source_size long, target double, _whole int, _log_odds double") if plan else None
    if by_source is None:
        return sized.drop("_draw").withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "copies": F.lit(0)})

    keys = drawn.join(F.broadcast(by_source), drawn["group"].eqNullSafe(by_source["_source"])).select("group", "size", _rank_key().alias("key"))
    keys = keys.where("size > 0")
    cuts = key_boundaries(materialize(keys), [Target(p[0], p[5]) for p in plan], TOLERANCE * min((s for s in sizes.values() if s), default=1))
    cuts = spark.createDataFrame([(*p[:5], cut if p[5] else 0) for p, cut in zip(plan, cuts)], by_source.schema.add("_cut", "long"))
    mixed = sized.drop("source_size", "target", "copies").join(F.broadcast(cuts), sized["source"].eqNullSafe(cuts["_source"]))
    mixed = mixed.withColumn("copies", F.col("_whole") + (_rank_key() < F.col("_cut")).cast("int"))
    return mixed.drop("_draw", "_source", "_whole", "_log_odds", "_cut")


def _rank_key():
    """The logarithm of random odds divided by inclusion odds, as a whole number of 62 bits."""
    u = (F.shiftrightunsigned("_draw", 11) + 0.5) / float(1 << 53)
    inclusion = F.col("_log_odds") + F.log(F.log(F.col("size") + 2.0))
    quotient = F.log(u / (1 - u)) - inclusion
    return (F.greatest(F.lit(0.0), F.least(F.lit(199.0), quotient + 100)) * float(1 << 54)).cast("long")


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: ``columns`` of every document as often as ``copies`` says."""
    return mixed.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).drop("_copy")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all of their own columns and values."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in NEW_COLUMNS}
    back = {new: old for old, new in own.items()}
    renamed = docs.withColumnsRenamed(own)
    return repeat_rows(mix_sources(renamed), renamed.columns).withColumnsRenamed(back)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
