"""Mark 64-bit keys in a bit table of fixed size, so that tasks can leave out most of what no key equals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The binary logarithm of the number of bits.
BITS = 27


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    place = keys >> np.uint64(64 - BITS)
    return ((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def marks_of(keys: DataFrame) -> np.ndarray:
    """A table of 2^27 bits, 16 MB whatever the number of ``keys``, with the bit of each one set.

    Keys may share a bit, so others can pass; that costs rows and must change no result.
    """
    place = F.shiftrightunsigned("key", 64 - BITS)
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 37) & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out
