"""Texts of an Arrow column as flat byte arrays, so that numpy handles many texts in one pass."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BYTE = np.arange(256)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Bytes of words that end at ASCII white space: everything but blank and 0x09-0x0D.
NOT_BLANK = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
#: Bytes of words that end at ASCII punctuation too: digits, a-z and all of a character outside ASCII.
ALPHANUMERIC = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)

_positions = np.zeros(0, np.uint64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the offsets where each begins; NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(offsets: np.ndarray, most: int = 1 << 20, rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``most`` bytes together, which bounds memory; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), first + rows, n)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def stream(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts: start and end of every longest run of bytes that ``inside`` marks, and each text's first word.

    No run crosses from one text into the next.
    """
    mask = inside[data]
    start, end = mask.copy(), mask.copy()
    start[1:] &= ~mask[:-1]
    end[:-1] &= ~mask[1:]
    borders = offsets[:-1][np.diff(offsets) > 0]
    start[borders] = mask[borders]
    end[borders[1:] - 1] = mask[borders[1:] - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run: the sum of its bytes, each times a random factor for its place in the run."""
    global _positions
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if len(_positions) < (longest := int(lengths.max())):
        _positions = stream(max(longest, 2 * len(_positions), 64), 1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = data[place + np.repeat(starts, lengths)].astype(np.uint64)
    values += np.uint64(1)
    values *= _positions[place]
    return mix(np.add.reduceat(values, first))


def shingles(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width`` consecutive words of each text and the text of each; a shorter text is one shingle."""
    counts = np.diff(firsts)
    row = np.repeat(np.arange(len(counts)), counts)
    left = firsts[1:][row] - np.arange(len(words))
    keep = (left >= width) | ((counts[row] < width) & (left == counts[row]))
    at, total = np.flatnonzero(keep), np.zeros(int(keep.sum()), np.uint64)
    for k, factor in enumerate(stream(width, 2) | np.uint64(1)):
        there = left[at] > k
        total += np.where(there, words[np.where(there, at + k, at)], np.uint64(0)) * factor
    return mix(total), row[at]


def sets(values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each of ``n`` <= 4096 texts in ascending order, cut to 52 bits, and each text's first value."""
    key = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (values >> np.uint64(12)))
    key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
    firsts = np.searchsorted(key, np.arange(n, dtype=np.uint64) << np.uint64(52))
    return key & np.uint64((1 << 52) - 1), np.append(firsts, len(key))


def map_batches(df: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` whose workers find this package where the session has it, whatever folder they start in."""
    environment, root = df.sparkSession.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    if root not in (there := environment.get("PYTHONPATH", "")).split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, (root, there)))
    return df.mapInArrow(run, schema)


def map_texts(df: DataFrame, keep: str | list[str], text_col: str, schema: str, work: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """The columns ``keep`` and those of ``schema``, which ``work`` makes from the texts, a piece at a time.

    No other column of ``df`` is read.  A column to keep that has the name of a new one gives way to it.
    """
    added = StructType.fromDDL(schema)
    kept = [df.schema[c] for c in ([keep] if isinstance(keep, str) else keep) if c not in added.names]
    out = StructType(kept + added.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column(0))
            for first, last in pieces(offsets):
                columns = work(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                rows = [c.slice(first, last - first) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rows, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)], names=out.names)

    return map_batches(df.select(F.col(text_col).alias("\0"), *(c.name for c in kept)), run, out)


def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the values from each of ``firsts`` to the next; 64-bit integers wrap around."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]


def lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """An Arrow column of lists that begin at ``firsts``."""
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(values))
