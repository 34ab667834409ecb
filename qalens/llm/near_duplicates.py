"""Link documents whose sets of word shingles are similar, with a grouped prefix join.

Two sets with a Jaccard similarity of at least t must share a shingle among the first
n - ceil(t n) + 1 shingles of each, in any order that is the same for all (prefix filtering). The
smaller set must even hold it among its first n - ceil(2t / (1 + t) n) + 1. Rare shingles come
first here, so documents that merely share a passage hardly meet. Documents with the same prefix
and size are joined as one group. Candidates are compared on their whole sets, so every link is exact.

Large groups of near copies would give a quadratic number of pairs. So the documents that share a
shingle are first linked along a line and to their first one; only those that these links leave in
different components are then compared pair by pair. No link between components is missed. The place
of the first shared shingle bounds what two sets share, as all shared ones follow it in both; this
keeps documents apart that have a long passage in common and just too much text of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.words import map_slices, mix, slices, word_hashes
from qalens.operators.components import connected_components
from qalens.session import fresh_path, materialize
from qalens.sources.tables import read_table

SHINGLE = 5
#: Least similarity of linked documents in percent.
PERCENT = 75
#: Frequencies are counted in about so many hashed places for each document, up to a fixed number.
PLACES_PER_DOC = 64
MAX_PLACE_BITS = 24
PART_BITS = 16
PART_PLACES = 1 << PART_BITS
#: Shingles are dealt out to buckets; a bucket gets those of the prefixes of about so many documents.
DOCS_PER_BUCKET = 4000
MIN_BUCKETS = 96


#: Odd numbers that tell the places of a word within a shingle apart.
FACTORS = mix(np.arange(1, SHINGLE + 1)) | np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; with fewer words the whole sequence is one."""
    h = word_hashes((text or b"").lower())
    if not len(h):
        return h
    n = max(1, len(h) - SHINGLE + 1)
    out = np.full(n, min(len(h), SHINGLE), np.uint64)
    for i in range(min(SHINGLE, len(h))):
        out += h[i : i + n] * FACTORS[i]
    out = mix(out)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def rough_frequencies(docs: DataFrame) -> np.ndarray:
    """How often shingles occur in ``docs``, in hashed places and on a logarithmic scale.

    Every task counts its rows in a table of its own; the tables are added up part by part. The
    result has at most 2**MAX_PLACE_BITS bytes. Shingles that share a place look more frequent
    than they are, which changes the order of the join but not its result.
    """
    bits = min(MAX_PLACE_BITS, max(16, int(PLACES_PER_DOC * docs.count()).bit_length()))
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint8)
        for batch in slices(batches):
            for text in batch["text"].cast(pa.binary()).to_pylist():
                places = shingle_set(text) >> shift
                total[places] += total[places] < 255
        for part, counts in enumerate(total.reshape(-1, PART_PLACES)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                total.setdefault(part, np.zeros(PART_PLACES, np.int64))[:] += np.frombuffer(counts, np.uint8)
        for part, n in total.items():
            steps = np.minimum(255, 8 * np.log2(n + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [steps.tobytes()]})

    schema = "part int, counts binary"
    added = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    frequencies = np.zeros((1 << bits - PART_BITS, PART_PLACES), np.uint8)
    for part, steps in zip(added["part"].to_pylist(), added["counts"].to_pylist()):
        frequencies[part] = np.frombuffer(steps, np.uint8)
    return frequencies.ravel()


class Order:
    """Common order of all shingles: by rough frequency, then by hash."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies, self.shift = frequencies, np.uint64(65 - len(frequencies).bit_length())

    def prefix(self, shingles: np.ndarray) -> np.ndarray:
        """The first n - ceil(t n) + 1 of the sorted ``shingles`` in the common order."""
        length = prefix_length(len(shingles))
        return shingles[np.argsort(self.frequencies[shingles >> self.shift], kind="stable")[:length]]


def prefix_length(n):
    return n + 1 + -PERCENT * n // 100


def lead_length(n: int) -> int:
    """Length of the part of a prefix that a set of ``n`` shingles must share with any set as large or larger."""
    return n + 1 + -2 * PERCENT * n // (100 + PERCENT)


def _digest(values: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(values.tobytes()) >> 1


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of about a quarter as many bins, by their last bits.

    The smaller counts of two sketches add up to at least the number of shared shingles.
    """
    bins = 1 << max(3, int(len(shingles)).bit_length() - 3)
    return np.minimum(np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _most_shared(x: bytes, y: bytes) -> int:
    """An upper bound of the shingles that two sets share, from their sketches."""
    x, y = (np.frombuffer(v, np.uint8).astype(np.int64) for v in (x, y))
    if max(x.max(), y.max()) == 255:  # a full bin may hold more
        return 1 << 60
    bins = min(len(x), len(y))
    return int(np.minimum(x.reshape(-1, bins).sum(axis=0), y.reshape(-1, bins).sum(axis=0)).sum())


def _group(shingles: np.ndarray, prefix: np.ndarray) -> int:
    return _digest(np.append(prefix, np.uint64(len(shingles))))


def _signatures_and_prefixes(docs: DataFrame, order: Broadcast, n_buckets: int) -> tuple[DataFrame, DataFrame]:
    """Signatures of all documents and their packed prefixes, from one pass over the texts.

    A signature has ``n`` shingles, digests of the ``set`` and of its group (``grp``: equal prefix
    and size) and a ``sketch``. Prefix shingles of every slice of rows are dealt out to buckets and
    packed into one row for each. Within a slice, documents of one group send their prefix once.
    ``members`` says to which groups the ``shingles`` of a row belong, as runs, and how many of a
    run are leading ones; ``places`` has each shingle's place in its prefix, in 256ths rounded down.
    """

    def build(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(text) for text in batch["text"].to_pylist()]
        prefixes, groups = {}, []
        for shingles in sets:
            prefix = order.value.prefix(shingles)
            groups.append(_group(shingles, prefix) if len(shingles) else None)
            if len(shingles):
                prefixes[groups[-1]] = len(shingles), prefix
        signed = batch["doc_id"].to_pylist(), list(map(len, sets)), list(map(_digest, sets)), groups, list(map(_sketch, sets))
        packed = _pack(prefixes, n_buckets)
        columns = [values + [None] * len(packed[0]) for values in signed] + [[None] * len(sets) + values for values in packed]
        return dict(zip(("doc_id", "n", "set", "grp", "sketch", "bucket", "shingles", "places", "members"), columns))

    schema = "doc_id long, n long, set long, grp long, sketch binary, bucket int, shingles binary, places binary, members binary"
    both = materialize(map_slices(docs.select(F.col("doc_id").cast("long"), "text"), build, schema))
    signed = both.where("bucket is null").select("doc_id", "n", "set", "grp", "sketch")
    return signed, both.where("bucket is not null").select("bucket", "shingles", "places", "members")


MEMBER = np.dtype([("grp", np.int64), ("n", np.int32), ("run", np.int32), ("lead", np.int32)])


def _pack(prefixes: dict[int, tuple[int, np.ndarray]], n_buckets: int) -> tuple[list[int], list[bytes], list[bytes], list[bytes]]:
    if not prefixes:
        return [], [], [], []
    lengths = [len(p) for _, p in prefixes.values()]
    shingles = np.concatenate([p for _, p in prefixes.values()])
    owner = np.repeat(np.arange(len(prefixes)), lengths)
    leads = np.concatenate([np.arange(len(p)) < lead_length(n) for n, p in prefixes.values()])
    places = np.concatenate([256 * np.arange(n) // n for n in lengths]).astype(np.uint8)
    bucket = (shingles % np.uint64(n_buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    shingles, owner, bucket, leads, places = (x[by_bucket] for x in (shingles, owner, bucket, leads, places))
    grp, size = np.array(list(prefixes), np.int64), np.array([n for n, _ in prefixes.values()], np.int32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    packed, placed, members = [], [], []
    for start, end in zip(starts, [*starts[1:], len(bucket)]):
        own, first, run = np.unique(owner[start:end], return_index=True, return_counts=True)  # owners ascend within a bucket
        table = np.empty(len(own), MEMBER)
        table["grp"], table["n"], table["run"] = grp[own], size[own], run
        table["lead"] = np.add.reduceat(leads[start:end], first, dtype=np.int32)  # they come first in each run
        packed.append(shingles[start:end].tobytes()), placed.append(places[start:end].tobytes()), members.append(table.tobytes())
    return bucket[starts].tolist(), packed, placed, members


def _meetings(packed: DataFrame) -> DataFrame:
    """``shingle``, ``grp``, ``n``, ``lead`` and ``rest`` of all groups that share a prefix shingle with another group.

    ``rest`` is the number of the set's shingles from this one on, or slightly more in very large sets.
    """

    def meet(table: pa.Table) -> pa.Table:
        shingles = np.concatenate([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()])
        places = np.concatenate([np.frombuffer(x, np.uint8) for x in table["places"].to_pylist()])
        members = np.concatenate([np.frombuffer(x, MEMBER) for x in table["members"].to_pylist()])
        owner = np.repeat(np.arange(len(members), dtype=np.int32), members["run"])
        begins = np.cumsum(members["run"]) - members["run"]
        lead = np.arange(len(shingles)) < (begins + members["lead"])[owner]
        order = np.argsort(shingles, kind="stable")
        shingles, owner, lead, places = shingles[order], owner[order], lead[order], places[order]
        same = shingles[1:] == shingles[:-1]
        kept = np.append(same, False) | np.append(False, same)
        who = members[owner[kept]]
        n = who["n"].astype(np.int64)
        rest = n + -places[kept].astype(np.int64) * prefix_length(n) // 256
        return pa.table({"shingle": shingles[kept].view(np.int64), "grp": np.ascontiguousarray(who["grp"]), "n": n, "lead": lead[kept], "rest": rest})

    met = packed.groupBy("bucket").applyInArrow(meet, "shingle long, grp long, n long, lead boolean, rest long")
    return met.distinct()  # a group may come from several slices


def _line_and_star(meetings: DataFrame) -> DataFrame:
    """Pairs of each group with the one before it and the first one under the same shingle.

    A quarter of the shingles line groups up by size, the others in one of three shuffled orders. So
    a large group of near copies, which share many shingles, is linked in several ways.
    """
    order = F.pmod("shingle", F.lit(4))
    line = Window.partitionBy("shingle").orderBy(F.when(order == 0, F.col("n")).otherwise(F.xxhash64(order, "grp")), "grp")
    other = F.array(F.lag(F.struct("grp", "n")).over(line), F.first(F.struct("grp", "n")).over(line))
    chained = meetings.withColumn("others", other).select(F.col("grp").alias("a"), "n", F.explode("others").alias("other"))
    fits = _sizes_fit(F.least("n", "other.n"), F.greatest("n", "other.n"))
    return _ordered(chained.where(fits).select("a", F.col("other.grp").alias("b")))


def _sizes_fit(smaller, larger):
    return smaller * 100 >= larger * PERCENT


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of sets that may be similar enough by their sketches."""

    def may_match(batch: pa.RecordBatch) -> dict:
        sizes = zip(batch["x"].to_pylist(), batch["y"].to_pylist(), batch["total"].to_pylist())
        mask = pa.array([(100 + PERCENT) * _most_shared(x, y) >= PERCENT * total for x, y, total in sizes], pa.bool_())
        return {"a": batch["a"].filter(mask), "b": batch["b"].filter(mask)}

    first = classes.select(F.col("set").alias("a"), F.col("sketch").alias("x"), F.col("n").alias("n_a"))
    second = classes.select(F.col("set").alias("b"), F.col("sketch").alias("y"), F.col("n").alias("n_b"))
    both = pairs.join(first, "a").join(second, "b").where(_sizes_fit(F.least("n_a", "n_b"), F.greatest("n_a", "n_b")))
    return map_slices(both.select("a", "b", "x", "y", (F.col("n_a") + F.col("n_b")).alias("total")), may_match, "a long, b long")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` of sets that are similar enough, compared on the whole texts of ``docs``."""
    pairs = materialize(_plausible(pairs, classes))

    def build(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(text) for text in batch["text"].to_pylist()]
        return {"set": [_digest(s) for s in sets], "shingles": [s.tobytes() for s in sets]}

    def similar(batch: pa.RecordBatch) -> dict:
        keep = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        mask = pa.array(keep, pa.bool_())
        return {"a": batch["a"].filter(mask), "b": batch["b"].filter(mask)}

    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    wanted = classes.join(wanted, "set", "left_semi").select(F.col("doc_id").alias("_id")).distinct()
    path = fresh_path(docs.sparkSession, "compared")  # as a table its size is known, so that texts needn't move if it is small
    wanted.write.parquet(path)
    wanted = docs.sparkSession.read.parquet(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").withColumn("_text", F.xxhash64("text"))
    texts = texts.dropDuplicates(["doc_id", "_text"])
    sets = materialize(map_slices(texts.select("text"), build, "set long, shingles binary"))
    first = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    return materialize(map_slices(pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y"), similar, "a long, b long"))


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest linked ``doc_id``) of every row of ``docs``.

    Rows without words are linked with nothing, not even each other. Repeated rows and equal texts
    are linked; where ids repeat, rows count as separate documents. A component whose rows all
    lack a ``doc_id`` has a NULL id.
    """
    n_buckets = max(MIN_BUCKETS, docs.count() // DOCS_PER_BUCKET)
    order = docs.sparkSession.sparkContext.broadcast(Order(rough_frequencies(docs)))
    signed, packed = _signatures_and_prefixes(docs, order, n_buckets)
    first = (F.first(name).alias(name) for name in ("grp", "n", "sketch"))
    classes = materialize(signed.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), *first))
    meetings = materialize(_meetings(packed))

    # a group is one node of the join; its first set stands for it and is paired with its others
    groups = classes.groupBy("grp").agg(F.min("set").alias("first"), F.count("*").alias("sets"))
    stars = _line_and_star(meetings)
    for end in "ab":
        stars = stars.join(groups.select(F.col("grp").alias(end), F.col("first").alias(f"{end}_set")), end)
    several = groups.where("sets > 1")
    within = classes.join(several, "grp").select(F.col("first").alias("a"), F.col("set").alias("b"))
    pairs = materialize(_ordered(stars.select(F.col("a_set").alias("a"), F.col("b_set").alias("b")).unionByName(within)))
    found = connected_components(_verified(pairs, classes, docs))

    # compare what is still apart: sets under one shingle, or in one group, in different components
    own = several.select(F.col("grp").alias("shingle"), "grp", F.lit(True).alias("lead"), F.lit(None).cast("long").alias("rest"), F.lit(True).alias("own"))
    met = meetings.select("shingle", "grp", "lead", "rest", F.lit(False).alias("own")).unionByName(own)
    met = met.join(classes.select("grp", "set", "n"), "grp").join(found.withColumnRenamed("node", "set"), "set", "left")
    met = met.select("shingle", "own", "lead", F.coalesce("rest", "n").alias("rest"), "n", "set", F.coalesce("component", "set").alias("component"))
    split = met.groupBy("shingle", "own").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.max("lead").alias("any"))
    apart = materialize(met.join(split.where("lo != hi and any"), ["shingle", "own"], "left_semi"))
    smaller = apart.where("lead").select("shingle", "own", F.col("rest").alias("rest_a"), F.col("n").alias("n_a"), F.col("set").alias("a"), F.col("component").alias("c_a"))
    larger = apart.select("shingle", "own", F.col("rest").alias("rest_b"), F.col("n").alias("n_b"), F.col("set").alias("b"), F.col("component").alias("c_b"))
    enough = F.least("rest_a", "rest_b") * (100 + PERCENT) >= (F.col("n_a") + F.col("n_b")) * PERCENT
    across = smaller.join(larger, ["shingle", "own"]).where((F.col("c_a") != F.col("c_b")) & (F.col("n_a") <= F.col("n_b")) & _sizes_fit(F.col("n_a"), F.col("n_b")) & enough)
    rest = _ordered(across).join(pairs, ["a", "b"], "left_anti")
    more = _verified(rest, classes, docs)
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    ids = classes.join(found.withColumnRenamed("node", "set"), "set", "left").select("set", "doc_id", F.coalesce("component", "set").alias("component"))
    smallest = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = ids.join(smallest, "component").select("set", "component_id")
    linked = signed.where("n > 0").join(ids, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(signed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the smallest ``doc_id`` stays.

    Of repeated rows one stays. Rows without a ``doc_id`` can't be named by a component, so only
    equal texts are dropped among them.
    """
    def stored(rows: DataFrame, label: str) -> DataFrame:  # as a table its size is known, so that texts needn't move if it is small
        path = fresh_path(docs.sparkSession, label)
        rows.write.parquet(path)
        return docs.sparkSession.read.parquet(path)

    kept = stored(link_similar(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct(), "kept")
    named = docs.where("doc_id is not null").join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
    rows = named.unionByName(docs.where("doc_id is null")).withColumn("_text", F.xxhash64("text"))
    counts = rows.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_same")).count()
    repeated = stored(counts.where("count > 1").select("_id", "_same"), "repeated")
    is_repeated = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_same"))
    once = rows.join(repeated, is_repeated, "left_anti")
    return once.unionByName(rows.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "_text"])).drop("_text")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents."""
    return link_similar(read_table(spark, tables, "documents"))
