"""How the sources of a corpus differ in their use of words, language by language.

A term counts if at least ``min_docs`` documents of its language hold it. Such frequent terms are
found by growing byte prefixes: a first pass counts the documents that hold each short prefix, the
next one looks only at longer prefixes of those that are frequent enough, and the last pass counts
whole terms. A prefix is held by at least as many documents as any term that starts with it, so no
frequent term is lost, and rare terms, which are most of a vocabulary, are neither kept nor shuffled.

Frequent prefixes reach the next pass as a bitmap of fixed size. Two prefixes that share a bit only
let a rare one live on for another pass; the last counts are exact.

NULL text, language and source count as empty text. Every row is a document, repeated rows too.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.words import slices
from qalens.session import materialize
from qalens.sources.tables import read_table

#: Documents of a language that must hold a term.
MIN_DOCS = 10
#: Bytes of the prefixes that are counted before whole terms are.
PREFIX_BYTES = (4, 8)
TOP_TERMS = 10
#: The parts of a whole in which shares are given.
WHOLE = 1_000_000_000

#: A-Z in lower case, other ASCII characters than letters as spaces.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
BITMAP_BITS = 1 << 26
#: Counters of a task are handed on when they hold this many entries.
MAX_ENTRIES = 500_000
#: Texts are cut into words in pieces of about this many bytes.
PIECE_BYTES = 4 << 20
#: Cells of a matrix of shares.
MAX_CELLS = 1 << 21


def collect_terms(text: bytes, terms: Counter | set) -> Counter | set:
    """``terms`` with all terms of one whole text: a Counter counts them, a set only holds them."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        terms.update(text[start:end].split())
        start = end
    return terms


class FrequentPrefixes(dict):
    """Whether the prefixes of one language are in the bitmap, looked up once for each."""

    def __init__(self, lang: bytes, bits: bytes):
        self.seed, self.bits = crc32(lang), bits

    def __missing__(self, prefix: bytes) -> bool:
        bit = crc32(prefix, self.seed) % BITMAP_BITS
        self[prefix] = known = bool(self.bits[bit >> 3] >> (bit & 7) & 1)
        return known


def count_terms(docs: DataFrame, length: int | None, known_length: int = 0, known=None) -> DataFrame:
    """Documents (``docs``) and occurrences (``uses``) of each term, or of its first ``length`` bytes.

    Rows are (lang, source, term) with partial sums of a task; prefixes have no source and no uses.
    Only terms whose first ``known_length`` bytes are in the bitmap ``known`` count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent: dict[bytes, FrequentPrefixes] = {}
        holders, uses, entries = defaultdict(Counter), defaultdict(Counter), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in holders.items():
                terms, times = list(found), uses.get((lang, source), {})
                columns = ([lang] * len(terms), [source] * len(terms), terms, list(found.values()), [times.get(t, 0) for t in terms])
                kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "docs", "uses"])
            for memory in (holders, uses, frequent):
                memory.clear()

        for batch in slices(batches):
            for lang, source, text in zip(*(batch[name].cast(pa.binary()).to_pylist() for name in ("lang", "source", "text"))):
                found = collect_terms(text, set() if length else Counter())
                terms = found
                if known:
                    if lang not in frequent:
                        frequent[lang] = FrequentPrefixes(lang, known.value)
                    alive = frequent[lang]
                    terms = [term for term in found if alive[term[:known_length]]]
                if length:
                    holders[lang, b""].update({term[:length] for term in terms})
                else:
                    holders[lang, source].update(list(terms))
                    uses[lang, source].update({term: found[term] for term in terms})
            entries = sum(map(len, holders.values())) + sum(map(len, frequent.values()))
            if entries > MAX_ENTRIES:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(count, "lang string, source string, term binary, docs long, uses long")


def prefix_bitmap(prefixes: DataFrame) -> bytes:
    """A bitmap of BITMAP_BITS bits with the bit of each (lang, term) set."""
    bit = F.crc32(F.concat(F.encode("lang", "UTF-8"), "term")) % BITMAP_BITS + 1
    parts = prefixes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    whole = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row.part - 1) * len(row.bits)
        whole[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def frequent_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language: lang, term, ``uses`` (array of source and n)."""
    spark, known, known_length = docs.sparkSession, None, 0
    for length in PREFIX_BYTES:
        prefixes = count_terms(docs, length, known_length, known).groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
        known = spark.sparkContext.broadcast(prefix_bitmap(prefixes.where(F.col("docs") >= min_docs)))
        known_length = length
    by_source = count_terms(docs, None, known_length, known).groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("n"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where(F.col("docs") >= min_docs).select("lang", F.decode("term", "UTF-8").alias("term"), "uses")


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * n_terms)), exact for all long numbers."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (total + 2 * n_terms).cast("decimal(20,0)"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``share`` of arrays; ``total`` includes the terms. Three digits at a time, so that nothing overflows."""
    whole, rest = np.divmod(count + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def distance(p, q):
    """Squared difference of two shares in relation to their sum; symmetric."""
    return (p - q) * (p - q) // (p + q)


def pair_distances(terms: DataFrame) -> DataFrame:
    """Sum of ``distance`` over all terms for each two sources of a language: lang, a, b (places), value.

    ``terms`` has lang, ``totals`` (one for each source of the language), ``n_terms``, and the places
    and counts of the sources that use the term. Each task adds up one small matrix for each language.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                rows = batch.take(pa.array(np.flatnonzero(langs == lang)))
                total = np.array(rows["totals"][0].as_py(), np.int64) + 2 * rows["n_terms"][0].as_py()
                total_sum = sums.setdefault(lang, np.zeros((len(total), len(total)), np.int64))
                step = max(1, MAX_CELLS // len(total))
                for start in range(0, rows.num_rows, step):
                    part = rows.slice(start, step)
                    count = np.zeros((part.num_rows, len(total)), np.int64)
                    places, uses = part["places"], part["counts"]
                    row = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
                    count[row, places.flatten().to_numpy()] = uses.flatten().to_numpy()
                    p = np.ascontiguousarray(shares(count, total).T)
                    for a in range(len(total) - 1):
                        total_sum[a, a + 1 :] += distance(p[a], p[a + 1 :]).sum(axis=1)
        for lang, values in sums.items():
            a, b = np.triu_indices(len(values), 1)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a)), pa.array(a), pa.array(b), pa.array(values[a, b])], ["lang", "a", "b", "value"])

    return terms.mapInArrow(add_up, "lang string, a long, b long, value long")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Part ``pair``: ``value`` is how far ``source`` is from the source ``item`` over all frequent terms.
    Part ``term``: the ``top_terms`` terms that ``source`` uses more than its language does.
    ``rank`` counts from 1 for each source and part, largest value first.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = materialize(frequent_terms(docs, min_docs))
    in_order = Window.partitionBy("lang").orderBy("source")
    sources = docs.select("lang", "source").distinct().withColumn("place", F.row_number().over(in_order) - 1)
    uses = terms.select("lang", "term", F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u.n).alias("all_n"), F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n_terms = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    sources = materialize(
        sources.join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left").na.fill(0, ["total", "n_terms"])
    )

    placed = uses.join(sources.select("lang", "source", "place", "total", "n_terms"), ["lang", "source"])
    by_term = placed.groupBy("lang", "term").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("counts"))
    whole = sources.groupBy("lang").agg(F.sum("total").alias("all_total"), F.array_sort(F.collect_list(F.struct("place", "total"))).alias("s"), F.max("n_terms").alias("n_terms"))
    half = pair_distances(by_term.join(whole.select("lang", "n_terms", F.col("s.total").alias("totals")), "lang").drop("term"))
    half = half.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = half.unionByName(half.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    this, other = (sources.select("lang", F.col("source").alias(name), F.col("place").alias(place)) for name, place in (("source", "a"), ("item", "b")))
    pairs = this.join(other, "lang").where("a != b").join(both, ["lang", "a", "b"], "left").na.fill(0, ["value"])

    p = share(F.col("n"), F.col("total"), F.col("n_terms"))
    q = share(F.col("all_n"), F.col("all_total"), F.col("n_terms"))
    own = placed.join(whole.select("lang", "all_total"), "lang").select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    own = own.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))

    def ranked(df: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(own, "term").where(F.col("rank") <= top_terms))


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Audit of all documents."""
    return audit_sources(read_table(spark, tables, "documents"))


#: The audit of the table ``documents`` in plain SQL, without prefixes.
SOURCE_DIFFERENCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
size AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
uses AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
used AS (
  SELECT lang, source, term, coalesce(n, 0) AS n, sum(coalesce(n, 0)) OVER (PARTITION BY lang, source) AS total
  FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)),
source_share AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2)) // (total + 2 * v) AS p FROM used JOIN size USING (lang)),
lang_uses AS (SELECT lang, term, sum(n) AS n FROM uses GROUP BY ALL),
lang_share AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q
  FROM lang_uses JOIN size USING (lang)),
apart AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM source_share a JOIN source_share b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
  FROM source_share JOIN lang_share USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
