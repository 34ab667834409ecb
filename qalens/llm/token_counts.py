"""Token counts that follow edits of a text without encoding it again.

A text is cut into pre-tokens, which a byte-level BPE tokenizer encodes one by one. A segment
tree over blocks of pre-tokens keeps the characters and tokens below every node. An edit encodes
only the blocks it touches, up to the place where old and new pre-tokens begin alike again, and
then corrects the sums on the way to the root.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from qalens.llm.words import map_slices
from qalens.sources.tables import read_table

#: How the tokenizer's vocabulary expects texts to be cut into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Pre-tokens in a leaf of a new tree.
LEAF = 32
EMAIL = regex.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w")


class Edit(NamedTuple):
    """Replaces the characters from ``start`` to ``end``."""

    start: int
    end: int
    text: str


class Encoder(dict):
    """Number of tokens of each pre-token; each is encoded once."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cut = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[piece] = n = len(self.encoding.encode_ordinary(piece))
        return n

    def measure(self, pieces: list[str]) -> np.ndarray:
        """Characters and tokens of each pre-token."""
        out = np.empty((len(pieces), 2), np.int64)
        out[:, 0] = np.fromiter(map(len, pieces), np.int64, len(pieces))
        out[:, 1] = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        return out


class TokenTree:
    """Sums of characters and tokens; node i has the children 2i and 2i + 1, leaves come last."""

    def __init__(self, leaves: np.ndarray):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(leaves)] = leaves
        at = self.width
        while at > 1:
            self.sums[at // 2 : at] = self.sums[at : 2 * at].reshape(-1, 2, 2).sum(axis=1)
            at //= 2

    @classmethod
    def of(cls, text: str, encoder: Encoder) -> TokenTree:
        measured = encoder.measure(encoder.cut.findall(text))
        return cls(np.add.reduceat(measured, np.arange(0, len(measured), LEAF)) if len(measured) else np.zeros((1, 2), np.int64))

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[self.width :]

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if before + self.sums[node, 0] <= char:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def apply(self, text: str, edit: Edit, encoder: Encoder) -> str:
        """The edited text; the tree then holds its counts."""
        size = len(text)
        new = text[: edit.start] + edit.text + text[edit.end :]
        if not size:
            self.__init__(TokenTree.of(new, encoder).leaves)
            return new
        # the pre-token before the edit may grow into it, and each one is cut by what follows it
        first, begin = self.find(max(0, min(edit.start, size) - 2))
        if begin and begin >= edit.start - 2:
            first, begin = self.find(begin - 1)
        last, at = self.find(min(edit.end, size - 1))
        end = at + int(self.leaves[last, 0])
        shift = len(new) - size
        pieces, position = [], begin
        for piece in encoder.cut.finditer(new, begin):
            if position - shift >= end:  # beyond the leaf: done if an old leaf began here too
                while position - shift > end and last + 1 < self.width:
                    last += 1
                    end += int(self.leaves[last, 0])
                if position - shift == end:
                    break
            pieces.append(piece[0])
            position = piece.end()
        else:
            last = self.width - 1
        measured = encoder.measure(pieces)
        touched = np.arange(first, last + 1)
        share = np.linspace(0, len(pieces), len(touched) + 1).astype(np.int64)
        total = np.concatenate([np.zeros((1, 2), np.int64), measured.cumsum(axis=0)])
        self.leaves[touched] = total[share[1:]] - total[share[:-1]]
        nodes = touched + self.width
        while nodes[0] > 1:
            nodes = np.unique(nodes // 2)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]
        return new


def cleaning_edits(text: str) -> list[Edit]:
    """Edits that drop lines equal to an earlier one and mask e-mail addresses, the last first."""
    edits, seen, start = [], set(), 0
    for line in text.split("\n"):
        end = start + len(line)
        if line.strip() and line in seen:
            edits.append(Edit(start, min(end + 1, len(text)), ""))
        else:
            seen.add(line)
            if "@" in line:
                edits += [Edit(start + m.start(), start + m.end(), "[email]") for m in EMAIL.finditer(line)]
        start = end + 1
    return edits[::-1]


def read_vocabulary(folder: str | None = None) -> bytes:
    """The tokenizer's ranks, from ``folder`` or else the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def build_trees(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``text``, ``n_tokens`` and the leaves of each text's tree (``leaf_chars``, ``leaf_tokens``).

    Keep the result to count again after edits. NULL texts have no tokens and stay NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batch: pa.RecordBatch, encoder: Encoder) -> dict:
        trees = [TokenTree.of((text or b"").decode(), encoder) for text in batch["text"].to_pylist()]
        chars, tokens = ([t.leaves[:, i].tolist() for t in trees] for i in (0, 1))
        return {"doc_id": batch["doc_id"], "text": batch["text"].cast(pa.string()), "n_tokens": [t.n_tokens for t in trees], "leaf_chars": chars, "leaf_tokens": tokens}

    schema = "doc_id long, text string, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"
    return map_slices(docs.select("doc_id", "text"), build, schema, lambda: Encoder(shared.value))


def count_after_edits(trees: DataFrame, vocabulary: bytes, find_edits=cleaning_edits) -> DataFrame:
    """Token counts before and after the edits that ``find_edits`` names for each text of ``trees``.

    Returns ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_edited`` and ``n_chars_edited``.
    """
    shared = trees.sparkSession.sparkContext.broadcast(vocabulary)

    def recount(batch: pa.RecordBatch, encoder: Encoder) -> dict:
        edits, tokens, chars = [], [], []
        for text, a, b in zip(batch["text"].to_pylist(), batch["leaf_chars"], batch["leaf_tokens"]):
            text = (text or b"").decode()
            found = find_edits(text)
            if found:
                tree = TokenTree(np.stack([a.values.to_numpy(), b.values.to_numpy()], axis=1))
                for edit in found:
                    text = tree.apply(text, edit, encoder)
            edits.append(len(found)), chars.append(len(text)), tokens.append(tree.n_tokens if found else None)
        before = batch["n_tokens"].to_pylist()
        return {"doc_id": batch["doc_id"], "n_tokens": before, "n_edits": edits, "n_tokens_edited": [b if t is None else t for t, b in zip(tokens, before)], "n_chars_edited": chars}

    schema = "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, n_chars_edited long"
    return map_slices(trees, recount, schema, lambda: Encoder(shared.value))


def cleaned_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document before and after repeated lines and e-mail addresses are removed."""
    vocabulary = read_vocabulary()
    return count_after_edits(build_trees(read_table(spark, tables, "documents"), vocabulary), vocabulary)
