"""Find documents that hold benchmark passages, also reworded ones, by latent semantic retrieval.

Windows of a document's words become TF-IDF vectors over the benchmark's vocabulary, projected on
the main directions that a distributed randomised SVD (Halko et al., 2011) finds. Windows close to
a piece of a benchmark item by cosine are candidates, and so are those that share a few words in a
row with it. A candidate counts if it holds most of the item's words in the same order, and most of
its last part, which carries the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.words import map_slices, mix, word_hashes
from qalens.session import materialize
from qalens.sources.tables import read_table

#: Words in a window; the next one begins half a window later.
WINDOW = 24
#: Directions of the latent space, and further ones that only serve its search.
RANK, EXTRA = 64, 8
POWER_STEPS = 2
#: Windows that are multiplied at once.
WINDOWS_AT_ONCE = 4096
#: Least cosine of a candidate.
COSINE = 0.35
#: Share of an item's words that a document must hold in order, and of those in its answer.
SHARED, SHARED_ANSWER = 0.7, 0.5
ANSWER = 0.3
#: Pieces of an item are searched by windows with at least this share of their weight.
LEAST_WEIGHT = 0.3
#: Words in a row that make a window a candidate, and those for items of up to SHORT words. A text
#: in which the words not SHARED are changed or left out always has such a run.
RUN, SHORT_RUN, SHORT = 3, 2, 20


class Items(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]  # hashes of each item's words
    vocabulary: np.ndarray  # all distinct ones, sorted


def benchmark_items(benchmark: DataFrame) -> Items:
    """The benchmark's items, which are few and go to every task; those without words are left out."""
    rows = [(r.item_id, word_hashes(r.text.encode().lower())) for r in benchmark.select("item_id", "text").where("text is not null").collect()]
    rows = [(i, w) for i, w in rows if len(w)]
    return Items([i for i, _ in rows], [w for _, w in rows], np.unique(np.concatenate([w for _, w in rows] or [np.zeros(0, np.uint64)])))


def places(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each word in the vocabulary; its length for other words."""
    at = np.searchsorted(vocabulary, words)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def located_words(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Where the vocabulary's words stand in ``docs``, a row for each slice of documents.

    ``places`` has the place in the vocabulary of each of its words, ``sizes`` how many of them each window of
    WINDOW words has (windows here don't overlap), and ``held`` how many documents hold each word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    size, kind = len(vocabulary), np.min_scalar_type(len(vocabulary))

    def locate(batch: pa.RecordBatch) -> dict:
        held, found, sizes = np.zeros(size, np.int64), [], []
        for text in batch["text"].to_pylist():
            at = places(shared.value, word_hashes((text or b"").lower()))
            known = np.flatnonzero(at < size)
            found.append(at[known].astype(kind))
            sizes.append(np.bincount(known // WINDOW).astype(np.uint8))
            held[np.unique(found[-1])] += 1
        sizes = np.concatenate(sizes)
        return {"places": [np.concatenate(found).tobytes()], "sizes": [sizes.tobytes()], "held": [held.tobytes()]}

    return map_slices(docs.select("text"), locate, "places binary, sizes binary, held binary")


def inverse_frequencies(located: DataFrame, size: int, n_docs: int) -> np.ndarray:
    """Weight of each of the vocabulary's ``size`` words, from its frequency in all documents."""
    held = located.select("held").rdd.treeAggregate(0, lambda total, row: total + np.frombuffer(row.held, np.int64), np.add)
    return word_weights(np.append(np.zeros(size) + held, 0), n_docs)


def word_weights(frequency: np.ndarray, n_docs: int) -> np.ndarray:
    """IDF, above 0 even for words that every document has; 0 at the end, for all other words."""
    idf = np.log1p((n_docs + 1) / (frequency + 1))
    idf[-1] = 0
    return idf.astype(np.float32)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n words in a row."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = mix(out + words[i : i + size])
    return out


def _windows(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the windows over n words; the last one ends with the text."""
    start = np.arange(0, max(1, n - WINDOW // 2), WINDOW // 2)
    return start, np.minimum(start + WINDOW, n)


def _project(at: np.ndarray, starts: np.ndarray, ends: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Sums of the words' weighted directions over each window."""
    index = np.minimum(starts[:, None] + np.arange(WINDOW), len(at) - 1)
    rows = weighted[at[index]]
    rows[index >= ends[:, None]] = 0
    short = starts[:, None] + np.arange(WINDOW) >= len(at)
    rows[short] = 0
    return rows.sum(axis=1)


def window_products(at: np.ndarray, sizes: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """The windows' vectors times ``weighted``, then times the windows' transpose.

    ``at`` has the windows' words, one window after the other, and ``sizes`` how many each has.
    """
    out = np.zeros(weighted.shape)
    sizes = sizes.astype(np.int64)
    order = np.argsort(-sizes, kind="stable")
    first, sums = (np.cumsum(sizes) - sizes)[order], np.zeros((len(sizes), weighted.shape[1]), np.float32)
    for i in range(0, len(sizes), WINDOWS_AT_ONCE):
        longest_first = -sizes[order[i : i + WINDOWS_AT_ONCE]]
        for k in range(-longest_first[0]):
            end = i + np.searchsorted(longest_first, -k)
            sums[i:end] += weighted[at[first[i:end] + k]]
    window = np.empty_like(order)
    window[order] = np.arange(len(order))
    window = np.repeat(window, sizes)[np.argsort(at, kind="stable")]
    ends = np.cumsum(np.bincount(at, minlength=len(weighted)))
    for word in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        out[word] = sums[window[ends[word - 1] if word else 0 : ends[word]]].sum(axis=0)
    return out


def latent_directions(located: DataFrame, items: Items, idf: np.ndarray) -> np.ndarray:
    """Main directions of the TF-IDF windows of all documents and items, a column each, by subspace iteration.

    Every step multiplies a thin matrix by all windows' vectors and their transpose; tasks add up
    their sums, of the benchmark's vocabulary by RANK + EXTRA numbers.
    """
    size, width = len(items.vocabulary), RANK + EXTRA
    kind = np.min_scalar_type(size)
    own = np.concatenate([places(items.vocabulary, words) for words in items.words])
    own_sizes = np.concatenate([np.bincount(np.arange(len(words)) // WINDOW) for words in items.words])

    basis = np.random.default_rng(7).standard_normal((size + 1, width)).astype(np.float32)
    for _ in range(POWER_STEPS + 1):
        weighted = basis * idf[:, None]
        shared = located.sparkSession.sparkContext.broadcast(weighted)

        def add(total, row):
            return total + window_products(np.frombuffer(row.places, kind), np.frombuffer(row.sizes, np.uint8), shared.value)

        total = window_products(own, own_sizes, weighted) + located.select("places", "sizes").rdd.treeAggregate(0, add, np.add)
        total *= idf[:, None]
        basis = np.linalg.qr(total)[0].astype(np.float32)  # a small vocabulary has fewer directions
    _, _, rotation = np.linalg.svd(total.T @ basis)
    return (basis @ rotation.T)[:, :RANK].astype(np.float32)


def common_length(a: dict[int, int], n: int, b: list[int]) -> int:
    """Length of the longest common subsequence of b and n words, given as bit masks of their places."""
    every = (1 << n) - 1
    row = every
    for word in b:
        if hit := row & a.get(word, 0):
            row = (row + hit | row - hit) & every
    return n - row.bit_count()


class Searcher:
    """Finds the items in a text; made once in each task."""

    def __init__(self, items: Items, idf: np.ndarray, directions: np.ndarray):
        self.items, self.idf = items, idf
        self.weighted = directions * idf[:, None]
        of, vectors, weights = [], [], []
        for i, words in enumerate(items.words):
            at = places(items.vocabulary, words)
            starts, ends = _windows(len(at))
            of += [i] * len(starts)
            vectors.append(_project(at, starts, ends, self.weighted))
            weights += [float((idf[at[s:e]] ** 2).sum()) for s, e in zip(starts, ends)]
        self.of = np.array(of, np.int64)
        vectors = np.concatenate(vectors)
        self.vectors = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)
        self.least = LEAST_WEIGHT * np.array(weights)
        runs: dict[int, list] = {}
        for i, words in enumerate(items.words):
            n = min(len(words), SHORT_RUN if len(words) <= SHORT else RUN)
            runs.setdefault(n, []).append((np.unique(run_hashes(words, n)), i))
        self.runs = []
        for n, own in runs.items():
            hashes, of = np.concatenate([h for h, _ in own]), np.repeat([i for _, i in own], [len(h) for h, _ in own])
            order = np.argsort(hashes, kind="stable")
            self.runs.append((n, hashes[order], of[order]))
        # distinct words of all items, one after the other, and how many of its own an item needs
        distinct = [np.unique(places(items.vocabulary, words)) for words in items.words]
        self.distinct, sizes = np.concatenate(distinct), np.array(list(map(len, distinct)))
        self.begin = np.cumsum(sizes) - sizes
        self.needed = sizes - (1 - SHARED) * np.array(list(map(len, items.words))) - 1e-9
        self.masks = []
        for words in items.words:
            words = words.tolist()
            cut = len(words) - max(1, round(ANSWER * len(words)))
            self.masks.append([(self._mask(part), len(part)) for part in (words, words[cut:])])

    @staticmethod
    def _mask(words: list[int]) -> dict[int, int]:
        mask: dict[int, int] = {}
        for i, word in enumerate(words):
            mask[word] = mask.get(word, 0) | 1 << i
        return mask

    def _possible(self, at: np.ndarray) -> np.ndarray:
        """Whether a text has enough of each item's words, in any order."""
        present = np.zeros(len(self.items.vocabulary) + 1, bool)
        present[at] = True
        return np.add.reduceat(present[self.distinct], self.begin, dtype=np.int64) >= self.needed

    def _shared_runs(self, words: np.ndarray, last: int) -> Iterator[tuple[int, int]]:
        """Windows, up to the ``last``, and items that have words in a row in common."""
        for n, hashes, of in self.runs:
            own = run_hashes(words, n)
            low = np.searchsorted(hashes, own)
            at = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == own)
            for place, a, b in zip(at.tolist(), low[at].tolist(), np.searchsorted(hashes, own[at], "right").tolist()):
                for i in of[a:b].tolist():
                    yield min(place // (WINDOW // 2), last), i

    def _close_windows(self, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, possible: np.ndarray) -> Iterator[tuple[int, int]]:
        """Windows and possible items that are close in the latent space."""
        pieces = np.flatnonzero(possible[self.of])
        of, directions, least = self.of[pieces], self.vectors[pieces].T, self.least[pieces]
        weight = np.append(0, np.cumsum(self.idf[at].astype(np.float64) ** 2))
        weight = weight[ends] - weight[starts]
        heavy = np.flatnonzero(weight >= least.min())
        for block in range(0, len(heavy), 512):
            own = heavy[block : block + 512]
            vectors = _project(at, starts[own], ends[own], self.weighted)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
            window, piece = np.nonzero((vectors @ directions >= COSINE) & (weight[own, None] >= least))
            yield from zip(own[window].tolist(), of[piece].tolist())

    def find(self, text: bytes | None) -> dict[int, float]:
        """Items that the text holds, with the share of their words found in order."""
        words = word_hashes((text or b"").lower())
        if not len(words):
            return {}
        at = places(self.items.vocabulary, words)
        possible = self._possible(at)
        if not possible.any():
            return {}
        starts, ends = _windows(len(words))
        found: dict[int, float] = {}
        for w, i in {*self._shared_runs(words, len(starts) - 1), *self._close_windows(at, starts, ends, possible)}:
            if not possible[i] or found.get(i) == 1.0:
                continue
            length = len(self.items.words[i])
            near = words[max(0, starts[w] - length) : ends[w] + length].tolist()
            (whole, n), (answer, m) = self.masks[i]
            if len(whole.keys() & near) < self.needed[i]:
                continue
            share = common_length(whole, n, near) / n
            if share >= SHARED and common_length(answer, m, near) >= SHARED_ANSWER * m:
                found[i] = max(share, found.get(i, 0))
        return {self.items.ids[i]: share for i, share in found.items()}


def fit_searcher(docs: DataFrame, benchmark: DataFrame):
    """A broadcast of what Searcher needs, or None if the benchmark has no words."""
    items = benchmark_items(benchmark)
    if not items.ids:
        return None
    located = materialize(located_words(docs, items.vocabulary))
    idf = inverse_frequencies(located, len(items.vocabulary), docs.count())
    return docs.sparkSession.sparkContext.broadcast((items, idf, latent_directions(located, items, idf)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for every benchmark item that a document holds.

    ``share`` is the part of the item's words found in order. Documents without items give no row;
    neither do NULL and empty texts. Repeated rows are searched one by one.
    """
    schema = "doc_id long, item_id long, share double"
    if (fitted := fit_searcher(docs, benchmark)) is None:
        return docs.sparkSession.createDataFrame([], schema)

    def search(batch: pa.RecordBatch, searcher: Searcher) -> dict:
        rows = [(i, item, share) for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for item, share in searcher.find(text).items()]
        return dict(zip(("doc_id", "item_id", "share"), zip(*rows) if rows else ((), (), ())))

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), search, schema, lambda: Searcher(*fitted.value))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    if (fitted := fit_searcher(docs, benchmark)) is None:
        return docs

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        searcher = Searcher(*fitted.value)
        for texts in batches:
            yield pd.Series([not searcher.find(t.encode() if t is not None else None) for t in texts], dtype=bool)

    return docs.where(clean("text"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
