"""Languages of a text as a mixture, inferred from its three-byte sequences.

Each language has a distribution of sequences, counted on labelled texts. A text is taken to be
drawn from several languages at once; expectation-maximisation finds their shares. A language
joins the mixture only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.words import map_slices
from qalens.sources.tables import read_table

#: Sequences are counted in so many hashed places.
PLACES = 1 << 16
#: At most about so many texts of each language are learned from, chosen by hash.
TEXTS_PER_LANGUAGE = 4000
SMOOTHING = 0.5
#: Gain in log likelihood that a further language needs, for each logarithm of the sequence count.
PENALTY = 3.0
MAX_STEPS = 25
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def sequence_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of the lower-cased text and how often each occurs."""
    b = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    code = (code * np.uint32(2654435761)) >> np.uint32(16)
    if len(code) > PLACES // 4:
        counts = np.bincount(code, minlength=PLACES)
        return (places := np.flatnonzero(counts)), counts[places]
    return np.unique(code, return_counts=True)


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Names of the languages in ``lang`` and the probability of every place in each of them.

    NULL labels and texts are left out. The sample for each language is bounded and spread over
    all rows; tasks send one row of counts for each language.
    """
    labelled = docs.select("text", "lang", F.xxhash64("text").alias("h")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return [], np.zeros((PLACES, 0), np.float32)
    share = F.create_map(*[x for row in sizes for x in (F.lit(row["lang"]), F.lit(min(1.0, texts_per_language / row["count"])))])
    chosen = labelled.where(F.pmod("h", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batch: pa.RecordBatch) -> dict:
        total: dict[bytes, np.ndarray] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            places, n = sequence_counts(text)
            total.setdefault(lang, np.zeros(PLACES, np.int64))[places] += n
        used = {lang: np.flatnonzero(n) for lang, n in total.items()}
        return {
            "lang": [lang.decode() for lang, at in used.items() for _ in at],
            "place": np.concatenate([*used.values(), np.zeros(0, np.int64)]),
            "n": np.concatenate([*(total[lang][at] for lang, at in used.items()), np.zeros(0, np.int64)]),
        }

    counted = map_slices(chosen.select("lang", "text"), count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(row["lang"] for row in sizes)
    p = np.full((PLACES, len(langs)), SMOOTHING)
    p[counted["place"], np.searchsorted(langs, counted["lang"])] += counted["n"]
    return langs, (p / p.sum(axis=0)).astype(np.float32)


def mixture(p: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Share of each language (columns of ``p``) in a text with ``counts`` of its sequences (rows)."""
    n = counts.sum()
    penalty = PENALTY * np.log(n + 1.0)
    logs = counts @ np.log(p)
    chosen = [int(np.argmax(logs))]
    shares, best = np.ones(1), logs[chosen[0]]
    while len(chosen) < p.shape[1]:
        # the slope of the likelihood tells whether any other language could raise it at all
        slope = (counts / (p[:, chosen] @ shares)) @ p - n
        slope[chosen] = 0
        more = int(np.argmax(slope))
        if slope[more] <= penalty:
            break
        q = p[:, [*chosen, more]]
        new = np.append(shares * 0.8, 0.2)
        for _ in range(MAX_STEPS):
            old, new = new, new * ((counts / (q @ new)) @ q) / n
            if np.abs(new - old).max() < 1e-3:
                break
        value = counts @ np.log(q @ new)
        if value - best <= penalty:
            break
        chosen, shares, best = [*chosen, more], new, value
    out = np.zeros(p.shape[1])
    out[chosen] = shares / shares.sum()
    return out


def identify_languages(docs: DataFrame, langs: list[str], p: np.ndarray) -> DataFrame:
    """``doc_id``, main language ``lang_pred``, its share ``score`` and all shares over 0 as ``languages``.

    Texts that are NULL, or have no letter, are ``und`` with score 0, as are all texts when no
    language was learned. Of equal shares the first language by name wins.
    """
    model = docs.sparkSession.sparkContext.broadcast(p)  # PLACES rows, one column for each language

    def identify(batch: pa.RecordBatch) -> dict:
        pred, score, shares = [], [], []
        for text in batch["text"].to_pylist():
            if text is None or not langs or not LETTER.search(text.decode()):
                pred.append(UNKNOWN), score.append(0.0), shares.append([])
                continue
            places, counts = sequence_counts(text)
            share = mixture(model.value[places], counts.astype(np.float32))
            top = int(np.argmax(share))
            pred.append(langs[top]), score.append(min(1.0, float(share[top])))
            shares.append([(lang, float(s)) for lang, s in zip(langs, share) if s > 0])
        return {"doc_id": batch["doc_id"], "lang_pred": pred, "score": score, "languages": shares}

    return map_slices(docs.select("doc_id", "text"), identify, "doc_id long, lang_pred string, score double, languages map<string,double>")


def held_out(remainders: int, remainder: int):
    """Whether a document is kept out of training: by the CRC-32 of its id as text."""
    crc = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8"))
    return F.pmod(crc, F.lit(remainders)) == remainder


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents")
    langs, p = learn_languages(docs.where(~held_out(4, 2)))
    found = identify_languages(docs, langs, p)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages")
