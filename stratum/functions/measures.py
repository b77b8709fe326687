"""Exact decimal measures: averages and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-NULL integers as ``decimal(25,6)``, rounded half up; NULL when none.

    Summing in ``decimal(21,2)`` keeps the sum exact and gives Spark's average a
    scale of 6 with half-up rounding, without any floating point.
    """
    return F.avg(_col(c).cast("decimal(21,2)")).cast("decimal(25,6)")


def share_pct(part: Column | str, total: Column | str) -> Column:
    """``part`` x 100 / ``total`` computed exactly and rounded half up to 2 decimals."""
    exact = _col(part).cast("decimal(19,0)") * F.lit(100) / _col(total).cast("decimal(19,0)")
    return F.round(exact, 2).cast("decimal(26,2)")


def round2(c: Column | str, precision: int = 22) -> Column:
    """Round half up to 2 decimals; NULL stays NULL."""
    return F.round(_col(c), 2).cast(f"decimal({precision},2)")
