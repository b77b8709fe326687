"""Keeping the latest version of each business key, and accounting for the rest.

``keep_latest`` ranks rows inside each key with ``row_number``; Spark plans the
``= 1`` filter as a window group limit that also runs before the shuffle, so a
key holding a large share of the rows reaches the final sort as at most one row
per input partition.

``superseded`` returns exactly the rows ``keep_latest`` drops.  It never ranks a
whole key group in one task: the winner of each key and the number of its copies
are found with partial aggregates over the ordering columns alone, and the rows
are joined to the winners once (adaptive execution splits a hot key's partition
of that join).  Only exact copies of a winner are counted in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__dedup_key"
_RANK = "__dedup_rank"
# Copies of a row that one task expands at a time.
CHUNK = 10_000


def keep_latest(df: DataFrame, key: Column, latest_first: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by the columns ``latest_first`` (all descending).

    Rows whose key is NULL form one group.  Give enough columns for a total
    order so that the kept row does not depend on partitioning.
    """
    order = [F.col(c).desc() for c in latest_first]
    w = Window.partitionBy(_KEY).orderBy(*order)
    return (
        df.withColumn(_KEY, key)
        .withColumn(_RANK, F.row_number().over(w))
        .where(F.col(_RANK) == 1)
        .drop(_KEY, _RANK)
    )


def superseded(df: DataFrame, key: Column, latest_first: Sequence[str], narrow: int | None = None) -> DataFrame:
    """Every row ``keep_latest`` drops, as a multiset.

    ``latest_first`` must hold all of ``df``'s columns (ordering columns first)
    so that distinct rows are totally ordered; an exact copy of a kept row is
    returned once per extra copy.  Where the first ``narrow`` of these columns
    nearly always tell rows apart, winners are sought by these alone, so that wide columns
    after them are shuffled once; rows that tie there are still ordered by all.
    """
    columns = df.columns
    missing = set(columns) - set(latest_first)
    if missing:
        raise ValueError(f"latest_first must name every column; missing {sorted(missing)}")
    keyed, order = df.withColumn(_KEY, key), F.struct(*latest_first[:narrow])
    counted = keyed.groupBy(_KEY, order.alias("__order")).agg(F.count(F.lit(1)).alias("__copies"))
    best = counted.groupBy(F.col(_KEY).alias("__win_key")).agg(F.max(F.struct("__order", "__copies")).alias("__best"), F.sum("__copies").alias("__rows"))
    winners = best.where("__rows > 1").select("__win_key", F.col("__best.__order").alias("__win"), F.col("__best.__copies").alias("__copies"))
    joined = keyed.join(winners, keyed[_KEY].eqNullSafe(winners["__win_key"]), "inner")
    # Nothing exceeds a winner.  An equality would become a join key, for which the rows would be shuffled once more.
    won = order >= F.col("__win")
    tied = joined.where(won & (F.col("__copies") > 1)).select(*columns, _KEY)
    return joined.where(~won).select(*columns).unionByName(_all_but_one(tied, columns, latest_first))


def _all_but_one(tied: DataFrame, columns: Sequence[str], latest_first: Sequence[str]) -> DataFrame:
    """Rows of each key but its greatest, of which one copy is left out."""
    copies = tied.groupBy(_KEY, *columns).agg(F.count(F.lit(1)).alias("__copies")).withColumn("__order", F.struct(*latest_first))
    winners = copies.groupBy(F.col(_KEY).alias("__win_key")).agg(F.max("__order").alias("__win"))
    joined = copies.join(winners, copies[_KEY].eqNullSafe(winners["__win_key"]), "inner")
    extra = joined.select(
        *columns,
        (F.col("__copies") - F.when(F.col("__order") == F.col("__win"), 1).otherwise(0)).alias("__extra"),
    ).where(F.col("__extra") > 0)
    # A row repeated very often is cut into chunks that are dealt out before they are expanded.
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("__extra") - 1, F.lit(CHUNK).cast("bigint"))
    chunks = extra.select(*columns, "__extra", F.explode(starts).alias("__from")).hint("rebalance")
    size = F.least(F.col("__extra") - F.col("__from"), F.lit(CHUNK)).cast("int")
    return chunks.select(*columns, F.explode(F.array_repeat(F.lit(0), size)).alias("__n")).drop("__n")
