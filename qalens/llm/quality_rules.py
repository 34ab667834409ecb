"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Each rule looks at one text and may reject it. On a small sample the cascade measures how long
each rule takes and how many texts it rejects, then runs the rules in the order of rejections per
second, so that most bad texts are dropped by cheap rules. The order changes the speed only: a
text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from qalens.llm.words import Ids, map_slices
from qalens.sources.tables import read_table

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Bytes that don't begin a UTF-8 character.
CONTINUATION = bytes(range(0x80, 0xC0))

MIN_WORDS = 50
#: Largest share of words that may lie in repeated three-word windows.
MAX_REPEATED = 0.5
#: Most symbols for each word; tables and markup debris have one or more.
MAX_SYMBOLS = 0.3
#: Largest share of lines that may equal an earlier line.
MAX_DUPLICATE_LINES = 0.5
#: Longest plausible mean length of a word.
MAX_MEAN_CHARS = 40
SAMPLE_ROWS = 1000


class TextFigures:
    """Counts over one whole text, each computed when it is first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, WHITE + CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by a three-word window that occurs at least twice in the text."""
        if self.n_words < 4:
            return 0
        ids = Ids()
        word = ids.of(self.words)
        pairs = word[:-1] * len(ids) + word[1:]
        if len(ids) >= 1 << 21:  # three numbers no longer fit into 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(ids) + word[2:], return_inverse=True, return_counts=True)
        again = times[window] > 1
        covered = np.zeros(self.n_words, bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        return int(covered.sum())

    @property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or self.n_repeat_words > MAX_REPEATED * self.n_words


#: Name of each rule and the test that rejects a text.
RULES: dict[str, Callable[[TextFigures], bool]] = {
    "too few words": lambda t: t.n_words < MIN_WORDS,
    "repeated phrases": lambda t: t.n_repeat_words > MAX_REPEATED * t.n_words,
    "symbols": lambda t: t.n_symbols > MAX_SYMBOLS * t.n_words,
    "duplicate lines": lambda t: t.n_dup_lines > MAX_DUPLICATE_LINES * len(t.lines),
    "overlong words": lambda t: t.word_chars > MAX_MEAN_CHARS * t.n_words,
}


def measure_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[tuple[str, float, float]]:
    """(rule, seconds, rejected texts) of each rule on ``sample_rows`` texts, measured on an executor."""

    def measure(batch: pa.RecordBatch) -> dict:
        seconds, rejected = [], []
        texts = batch["text"].to_pylist()
        for rule in RULES.values():
            began = time.thread_time()
            rejected.append(float(sum(rule(TextFigures(text)) for text in texts)))
            seconds.append(time.thread_time() - began)
        return {"rule": list(RULES), "seconds": seconds, "rejected": rejected}

    sample = docs.sparkSession.createDataFrame(docs.select("text").take(sample_rows), "text string")
    found = map_slices(sample, measure, "rule string, seconds double, rejected double")
    total = {row.rule: row for row in found.groupBy("rule").agg({"seconds": "sum", "rejected": "sum"}).collect()}
    return [(name, *(total[name][f"sum({k})"] for k in ("seconds", "rejected"))) if name in total else (name, 0.0, 0.0) for name in RULES]


def cascade_order(measured: list[tuple[str, float, float]]) -> list[str]:
    """Rules by rejections per second, best first; rules that reject nothing come last, cheapest first."""
    return [name for name, seconds, rejected in sorted(measured, key=lambda r: (-r[2] / max(r[1], 1e-9), r[1]))]


def judge_quality(docs: DataFrame, figures: bool = False) -> DataFrame:
    """``doc_id`` and ``kept`` for each row of ``docs``; NULL texts count as empty and are rejected.

    ``figures`` adds the counts that the rules are built on, which then are computed for every
    text. Only ``doc_id`` and ``text`` are read; repeated rows are judged one by one.
    """
    order = [RULES[name] for name in cascade_order(measure_rules(docs))]

    def judge(batch: pa.RecordBatch) -> dict:
        texts = [TextFigures(text) for text in batch["text"].to_pylist()]
        out = {"doc_id": batch["doc_id"], "kept": [not any(rule(t) for rule in order) for t in texts]}
        for name in FIGURES if figures else ():
            out[name] = [getattr(t, name) for t in texts]
        return out

    schema = "doc_id long, " + "".join(f"{name} {kind}, " for name, kind in FIGURES.items() if figures) + "kept boolean"
    return map_slices(docs.select("doc_id", "text"), judge, schema)


FIGURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
}


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, all columns unchanged."""
    from pyspark.sql import functions as F

    order = [RULES[name] for name in cascade_order(measure_rules(docs))]

    @F.pandas_udf("boolean")
    def passes(text):
        import pandas as pd

        figures = (TextFigures(t.encode() if t is not None else None) for t in text)
        return pd.Series([not any(rule(f) for rule in order) for f in figures], dtype=bool)

    return docs.where(passes("text"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict and figures of every document."""
    return judge_quality(read_table(spark, tables, "documents"), figures=True)
