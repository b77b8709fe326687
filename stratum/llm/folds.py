"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(id_col: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of an id in decimal, modulo ``parts``, is ``part``; false for NULL."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))
