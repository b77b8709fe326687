"""Profiles of raw and cleaned tables: counts, frequencies, extremes, duplicates.

Every profile is one aggregate: partial aggregation runs before the shuffle, so
a value that holds a large share of the rows never concentrates raw rows in a
single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def conditional_counts(df: DataFrame, total_alias: str, conditions: Mapping[str, Column]) -> DataFrame:
    """One row: the row count and, per name, how many rows satisfy its condition.

    Empty input gives zeros.
    """
    aggs = [F.count(F.lit(1)).alias(total_alias)]
    aggs += [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    return df.agg(*aggs)


def null_profile(df: DataFrame, columns: Sequence[str], total_alias: str = "total_rows", prefix: str = "null_") -> DataFrame:
    """One row with the row count and the number of NULLs per column."""
    return conditional_counts(df, total_alias, {f"{prefix}{c}": F.col(c).isNull() for c in columns})


def frequency(df: DataFrame, column: str, count_alias: str) -> DataFrame:
    """Rows per distinct value of ``column``; NULL is a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))


def preview(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows; with ``order`` the first ``n`` of that order, so the result is repeatable."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (planned as a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)


def numeric_profile(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Least, greatest and mean of the non-NULL values, all NULL when there are none."""
    c = F.col(column)
    return df.agg(
        F.min(c).alias(f"min_{prefix}"),
        F.max(c).alias(f"max_{prefix}"),
        F.avg(c.cast("double")).alias(f"avg_{prefix}"),
    )


def duplicate_keys(df: DataFrame, key: str, count_alias: str) -> DataFrame:
    """Key values held by more than one row, with their row count; NULL counts as a key."""
    return frequency(df, key, count_alias).where(F.col(count_alias) > 1)


def freshness(sources, now: Column, stale_after_hours: int) -> DataFrame:
    """One row per ``(name, DataFrame, timestamp column)``: latest timestamp, age in hours, stale flag.

    A source with no timestamp at all is stale.
    """
    parts = []
    for name, df, column in sources:
        latest = df.agg(F.max(column).alias("latest_timestamp"))
        age = (F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col("latest_timestamp").cast("timestamp"))) / F.lit(3_600_000_000)
        parts.append(
            latest.select(
                F.lit(name).alias("source_name"),
                "latest_timestamp",
                F.round(age, 2).cast("double").alias("age_hours"),
                F.coalesce(age > F.lit(stale_after_hours), F.lit(True)).alias("is_stale"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
