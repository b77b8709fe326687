"""Surrogate keys for dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"
NULL_PART = "UNKNOWN"


def surrogate_key(parts: Sequence[Column | str]) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``|``, a NULL part written ``UNKNOWN``.

    The formula is deliberately simple and stable; a NULL and the literal
    ``UNKNOWN`` (or values containing the separator) can share a key, which
    ``operators.dimensional.key_collisions`` reports.
    """
    texts = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *texts))
