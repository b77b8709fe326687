"""Star-schema building blocks: dimensions, joins, summaries and shares.

Dimensions are deduplicated before their keys are hashed, so the hash runs once
per member.  Facts carry hashed keys computed from their own columns, so
building a fact needs no lookup join.  Joins are plain inner equi-joins: Spark
broadcasts a dimension only when its measured size is under the broadcast
threshold and otherwise shuffles both sides; adaptive execution re-plans at
run time and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.functions.keys import surrogate_key
from stratum.functions.measures import share_pct


def build_dimension(
    df: DataFrame,
    key_name: str,
    columns: Sequence[str],
    required: Sequence[str],
    ctx: RunContext,
) -> DataFrame:
    """Distinct members of ``columns`` (NULLs are values) with a hashed key and creation time.

    Rows where any ``required`` column is NULL are skipped.
    """
    members = df.dropna(subset=list(required)).select(*columns).distinct()
    return members.select(
        surrogate_key(list(columns)).alias(key_name),
        *columns,
        ctx.now_col().alias("gold_created_at"),
    )


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join the fact to each ``(dimension, key)``; a key shared by two members matches twice.

    Dimension columns that also occur on the fact (other than the key, e.g.
    creation times) are dropped from the dimension to keep names unambiguous.
    """
    out = fact
    for dim, key in dims:
        clash = [c for c in dim.columns if c != key and c in out.columns]
        out = out.join(dim.drop(*clash), key, "inner")
    return out


def key_totals(fact: DataFrame, keys: Sequence[str], averaged: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows, sums and non-NULL counts per dimension key, so that a join meets one row per key instead of every fact."""
    sums = [a for c, _ in averaged for a in (F.sum(F.col(c).cast("decimal(21,2)")).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))]
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)


def total_measures(averaged: Sequence[tuple[str, str]], count_alias: str = "total_ev_registrations") -> list[Column]:
    """Count and exact ``decimal(25,6)`` means (NULLs skipped) over joined ``key_totals``."""
    mean = lambda c: (F.sum(f"{c}_sum").cast("decimal(31,2)") / F.sum(f"{c}_n").cast("decimal(20,0)")).cast("decimal(25,6)")
    some = lambda c: F.when(F.sum(f"{c}_n") > 0, mean(c))
    return [F.sum("n").alias(count_alias)] + [some(c).alias(a) for c, a in averaged]


def with_share(df: DataFrame, count_col: str, alias: str) -> DataFrame:
    """Add ``count x 100 / total`` over all rows, exact and rounded half up to 2 decimals.

    ``df`` is an aggregate, one small row per group; its rows meet in one task for the total, so that what stands
    below is computed once.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(alias, share_pct(F.col(count_col), total))


def key_collisions(dims: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Keys held by more than one member, per ``(dimension name, dimension, key column)``."""
    parts = [
        dim.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("dimension_rows"))
        .where(F.col("dimension_rows") > 1)
        .select(F.lit(name).alias("dimension"), "key_value", "dimension_rows")
        for name, dim, key in dims
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` matches no dimension member (an anti join)."""
    return fact.join(dim.select(key), key, "left_anti")
