"""Judge urls with a cascade of Bloom filters that answers exactly for every key of the corpus.

A plain Bloom filter of the listed keys also says yes to some others. As all keys that will ever
be asked are known, the first level's false positives can be found and put into a second filter,
whose own false positives among the listed keys go into a third, and so on until a level makes no
mistake. The first filter that says no then decides, without a join and without an error.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.words import map_slices
from qalens.session import materialize
from qalens.sources.tables import read_table

#: Block and allow rules as host and path; a rule holds for its host and all subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Host names that hold one of these words are listed for blocking.
UNWANTED_WORDS = ("adult", "casino", "porn", "xxx")
#: Share of the other keys that a level may let through by mistake, once the first has thinned them out.
FALSE_POSITIVES = 0.5
#: Filters are sent to every executor; a longer list than fits here must be split by its owner.
MAX_FILTER_BYTES = 256 << 20


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Level(NamedTuple):
    bits: np.ndarray  # bytes, eight bits each
    n_hashes: int


def _positions(keys: list[str], level: int, n_hashes: int, n_bits: int) -> np.ndarray:
    """Bit positions of every key, one row each."""
    both = np.array([xxhash.xxh3_128_intdigest(k, seed=level) for k in keys], dtype=object)
    a = np.array([int(x) & (1 << 64) - 1 for x in both], np.uint64)
    b = np.array([int(x) >> 64 | 1 for x in both], np.uint64)
    return (a[:, None] + b[:, None] * np.arange(n_hashes, dtype=np.uint64)) % np.uint64(n_bits)


def _contains(level: Level, number: int, keys: list[str]) -> np.ndarray:
    at = _positions(keys, number, level.n_hashes, len(level.bits) * 8).astype(np.int64)
    return (level.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)


def in_cascade(levels: list[Level], keys: list[str]) -> np.ndarray:
    """Whether each key is listed; exact for the keys that the cascade was built over."""
    listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for number, level in enumerate(levels):
        if not len(open_):
            break
        hit = _contains(level, number, [keys[i] for i in open_])
        listed[open_[~hit]] = number % 2 == 1
        open_ = open_[hit]
    listed[open_] = len(levels) % 2 == 1
    return listed


def _filter_of(keys: DataFrame, number: int, n_keys: int, rate: float) -> Level:
    """A Bloom filter of ``keys``; tasks send the bits they set, packed in words of 32 kB."""
    n_hashes = max(1, round(-math.log2(rate)))
    n_bytes = max(8, math.ceil(n_keys * n_hashes / math.log(2) / 8))
    if n_bytes > MAX_FILTER_BYTES:
        raise ValueError(f"{n_keys} listed keys need a filter of {n_bytes} bytes; split the list")

    def set_bits(batch: pa.RecordBatch) -> dict:
        at = np.unique(_positions(batch["key"].to_pylist(), number, n_hashes, n_bytes * 8))
        return {"word": (at >> np.uint64(5)).astype(np.int64), "bits": (np.uint64(1) << (at & np.uint64(31))).astype(np.int64)}

    words = map_slices(keys.select(F.col("key")), _text_keys(set_bits), "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(-(-n_bytes // 4), np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return Level(bits.view(np.uint8)[:n_bytes], n_hashes)


def _text_keys(fn):
    """Let ``fn`` see keys as text."""
    return lambda batch: fn(pa.RecordBatch.from_arrays([batch["key"].cast(pa.string())], names=["key"]))


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``listed`` from all others of ``universe`` (both: distinct ``key``).

    The first level is sized so that its false positives are about as many as the listed keys.
    All levels together so need some bits for each listed key, times the logarithm of how rare
    they are; only this grows with the corpus.
    """
    inside = materialize(universe.join(listed, "key", "left_semi"))
    outside = universe.join(listed, "key", "left_anti")
    n_inside, n_outside = inside.count(), outside.count()
    levels: list[Level] = []
    while n_inside:
        rate = min(FALSE_POSITIVES, n_inside / n_outside) if n_outside else FALSE_POSITIVES
        level, number = _filter_of(inside, len(levels), n_inside, rate), len(levels)
        levels.append(level)

        @F.pandas_udf("boolean")
        def passes(keys, level=level, number=number):
            import pandas as pd

            return pd.Series(_contains(level, number, keys.tolist()) if len(keys) else [], dtype=bool)

        # the next level lists what passed by mistake and must let none of this level's keys pass
        inside, outside = materialize(outside.where(passes("key"))), inside
        n_inside, n_outside = inside.count(), n_inside
    return levels


def lookup_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rules that could fit a url, longest host first, then longest path.

    A rule is a domain followed by the start of a path; ``path_lengths`` are those in use.
    """
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths, reverse=True)]
    return F.flatten(F.transform(domains, lambda d: F.filter(F.array(*[F.concat(d, s) for s in starts]), lambda k: k.isNotNull())))


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` of every page.

    Without a fitting rule a page is blocked if its host is in ``blocked_hosts`` (column
    ``host``). Both lists are looked up in filter cascades. Urls without ``://`` and NULL urls
    have an empty host and path; they fit no rule and are allowed. Repeated rows are judged each.
    """
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    asked = urls.select("page_id", "host", "path", lookup_keys(F.col("host"), F.col("path"), lengths).alias("keys"))

    # hosts and rules are told apart by the slash that every rule holds
    universe = materialize(asked.select(F.explode(F.concat("keys", F.array("host"))).alias("key")).distinct())
    spark = pages.sparkSession
    of = {}
    for action in ("block", "allow"):
        own = spark.createDataFrame([(rule,) for rule, what in rules.items() if what == action], "key string")
        of[action] = build_cascade(universe, own)
    hosts = build_cascade(universe, blocked_hosts.select(F.col("host").alias("key")).distinct())

    def judge(batch: pa.RecordBatch) -> dict:
        host, keys = batch["host"].cast(pa.string()).to_pylist(), batch["keys"]
        flat = keys.flatten().to_pylist()
        blocks, allows = in_cascade(of["block"], flat), in_cascade(of["allow"], flat)
        ends = np.cumsum([len(k) for k in keys])
        hits = np.flatnonzero(blocks | allows)
        bad_host = in_cascade(hosts, host)
        rule, verdict, start = [], [], 0
        for i, end in enumerate(ends):
            first = np.searchsorted(hits, start)
            found = first < len(hits) and hits[first] < end
            rule.append(max((flat[h] for h in hits[first : np.searchsorted(hits, end)]), key=len) if found else None)
            at = flat.index(rule[-1], start, end) if found else 0
            verdict.append(("block" if blocks[at] else "allow") if found else "block" if bad_host[i] else "allow")
            start = end
        return {"page_id": batch["page_id"], "host": host, "path": batch["path"].cast(pa.string()), "rule": rule, "verdict": verdict}

    return map_slices(asked, judge, "page_id long, host string, path string, rule string, verdict string")


def unwanted_hosts(pages: DataFrame) -> DataFrame:
    """Hosts of ``pages`` whose name holds one of UNWANTED_WORDS."""
    return pages.select(url_host(F.col("url")).alias("host")).where(F.col("host").rlike("|".join(UNWANTED_WORDS))).distinct()


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = read_table(spark, tables, "pages")
    return judge_urls(pages, RULES, unwanted_hosts(pages))
