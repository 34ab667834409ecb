"""Words of a text and Arrow helpers shared by the corpus operators.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``. On UTF-8 bytes,
``bytes.split()`` cuts at exactly these characters and ``bytes.lower()`` changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: SQL pattern of a word.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows are handed on in slices of about this many bytes, so that long texts don't add up.
SLICE_BYTES = 8 << 20


def n_words(text: Column) -> Column:
    """Number of words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most about SLICE_BYTES."""
    for batch in batches:
        step = max(1, int(batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_slices(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None], schema: str, each_task: Callable | None = None) -> DataFrame:
    """Apply ``fn`` to slices of ``df`` of bounded size; it returns the output columns by name.

    ``each_task`` makes, once in each task, the object that ``fn`` then gets as a second argument.
    String columns arrive as UTF-8 bytes.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extra = (each_task(),) if each_task else ()
        for batch in slices(batches):
            batch = pa.RecordBatch.from_arrays(
                [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in batch.columns], names=batch.schema.names
            )
            if (columns := fn(batch, *extra)) is not None:
                yield pa.RecordBatch.from_arrays([as_array(columns[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


class Ids(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection, the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: White space bytes, by value.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE_VALUES = mix(np.arange(1, 257))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_PIECE = 1 << 20


class _Powers:
    """Powers of _BASE and of its inverse modulo 2**64, as far as texts have needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        while len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                old = getattr(cls, name)
                setattr(cls, name, np.append(old, old * np.uint64(pow(base, len(old), 1 << 64))))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order, for all words at once.

    The hash is a polynomial in the word's bytes: running totals over the whole text are taken at
    both ends of a word, and their difference is moved to the place where every word begins.
    """
    if len(text) > 2 * _PIECE:  # long texts go in pieces that end at white space
        out, start = [], 0
        while start < len(text):
            end = start + _PIECE
            while end < len(text) and not IS_SPACE[text[end]]:
                end += 1
            out.append(word_hashes(text[start:end]))
            start = end
        return np.concatenate(out)
    b = np.frombuffer(text, np.uint8)
    space = np.empty(len(b) + 2, bool)
    space[0] = space[-1] = True
    np.take(IS_SPACE, b, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    _Powers.reach(len(b) + 1)
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[b] * _Powers.up[: len(b)], out=total[1:])
    return mix((total[end] - total[start]) * _Powers.down[start])
