"""Find license notices in texts, also misspelt ones, and say where they stand.

A text is reduced to its words: lower-case letters and digits, one space between words, so that line
breaks and punctuation don't matter. A notice may differ by one character for each ten. If it has k
errors at most and is cut into k + 1 pieces, one piece is free of errors; all pieces are looked up in
one pass over the text, and only around the places found does a search with bounded errors decide.

NULL texts count as empty, and texts are searched whole however long they are. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.words import map_slices
from qalens.sources.tables import read_table

#: Names of licenses; they count only without errors for the base figures.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences that grant a license.
GRANTS = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc",
    "licensed under cc by": "cc",
}
CHARS_FOR_AN_ERROR = 10

#: A-Z in lower case, other ASCII characters than letters and digits as spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Notice(NamedTuple):
    notice: str
    label: str
    errors: int
    #: Place of the first and last word of the notice in the text, from 0.
    first_word: int
    last_word: int


def max_errors(notice: str) -> int:
    return len(notice) // CHARS_FOR_AN_ERROR


def pieces(notice: str) -> list[tuple[int, str]]:
    """(place, piece): the notice in one more piece than it may have errors."""
    n = max_errors(notice) + 1
    sizes = [len(notice) // n + (i < len(notice) % n) for i in range(n)]
    return [(end - size, notice[end - size : end]) for size, end in zip(sizes, accumulate(sizes))]


@cache
def _pieces_automaton() -> ahocorasick.Automaton:
    found: dict[str, list[tuple[str, int]]] = {}
    for notice in (*NAMES, *GRANTS):
        for start, piece in pieces(notice):
            found.setdefault(piece, []).append((notice, start + len(piece) - 1))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton


@cache
def _with_errors(notice: str) -> regex.Pattern:
    """The notice with few errors, from the start of a word to the end of one; the best match is taken."""
    return regex.compile(rf"(?b)(?<![^ ])(?:{notice}){{e<={max_errors(notice)}}}(?![^ ])")


def find_notices(words: str) -> Iterator[Notice]:
    """Notices in a text that is reduced to ``words``, in order; matches of one notice don't overlap."""
    starts: dict[str, set[int]] = {}
    for end, places in _pieces_automaton().iter(words):
        for notice, offset in places:
            starts.setdefault(notice, set()).add(end - offset)
    found = []
    for notice, near in starts.items():
        k, matches = max_errors(notice), []
        for start in near:
            match = _with_errors(notice).search(words, max(0, start - 2 * k), start + len(notice) + 2 * k + 1)
            if match and words[match.end() : match.end() + 1] in ("", " "):
                matches.append((sum(match.fuzzy_counts), *match.span()))
        for errors, start, end in _apart(matches):
            first = words.count(" ", 0, start)
            found.append(Notice(notice, NAMES.get(notice) or GRANTS[notice], errors, first, first + words.count(" ", start, end)))
    return iter(sorted(found, key=lambda n: (n.first_word, n.notice)))


def _apart(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of (errors, start, end) that overlap, the one with the fewest errors."""
    kept: list[tuple[int, int, int]] = []
    for match in sorted(set(matches), key=lambda m: (m[1], m[0])):
        if kept and match[1] < kept[-1][2]:
            kept[-1] = min(kept[-1], match)
        else:
            kept.append(match)
    return kept


def spans(text: str, notices: list[Notice]) -> list[tuple[int, int]]:
    """Start and end of each notice in the text itself, in characters."""
    wanted = {n for notice in notices for n in (notice.first_word, notice.last_word)}
    last = max(wanted, default=-1)
    places = {}
    for n, word in enumerate(_WORD.finditer(text)):
        if n in wanted:
            places[n] = word.span()
        if n >= last:
            break
    return [(places[n.first_word][0], places[n.last_word][1]) for n in notices]


NOTICES = "array<struct<notice: string, label: string, errors: int, first_word: long, last_word: long, start: long, end: long>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``notices`` in each row's text, with their errors and places.

    ``first_word`` and ``last_word`` count words from 0, ``start`` and ``end`` characters of the text.
    Only ``doc_id`` and ``text`` are read; repeated rows are scanned one by one.
    """

    def scan(batch: pa.RecordBatch) -> dict:
        n_words, found = [], []
        for text in batch["text"].to_pylist():
            words = (text or b"").translate(WORD_BYTES).split()
            n_words.append(len(words))
            notices = list(find_notices(b" ".join(words).decode()))
            places = spans(text.decode(), notices) if notices else []
            found.append([n._asdict() | {"start": start, "end": end} for n, (start, end) in zip(notices, places)])
        return {"doc_id": batch["doc_id"], "n_words": n_words, "notices": found}

    return map_slices(docs.select("doc_id", "text"), scan, f"doc_id long, n_words long, notices {NOTICES}")


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses named or granted in each document.

    Base figures count names of licenses without errors; ``labels`` has all licenses found, and
    ``score`` tells how close the best notice is to its wording: 1 if equal, 0 if there is none.
    """
    def joined(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    name = F.filter("notices", lambda n: (n.errors == 0) & n.notice.isin(list(NAMES)))
    closeness = F.transform("notices", lambda n: 1 - n.errors / F.length(n.notice))
    return scan_licenses(read_table(spark, tables, "documents")).withColumn("name", name).select(
        "doc_id",
        "n_words",
        F.size("name").cast("long").alias("n_base"),
        F.array_min("name.first_word").alias("first_word"),
        F.array_max("name.first_word").alias("last_word"),
        joined(F.col("name")).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )
