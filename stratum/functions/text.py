"""Text normalisation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs stay) and turn empty text into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_code(c: Column | str) -> Column:
    """``clean_text`` followed by upper-casing, for codes such as state and make."""
    return F.upper(clean_text(c))
