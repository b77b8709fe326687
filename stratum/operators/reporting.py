"""Ordered reports and run reconciliation.

``with_position`` numbers rows 1..n along a total order without moving the
table into one partition: rows are range-partitioned and sorted, the per
partition counts (one row per partition) give each partition's offset, and
every row's position is its offset plus its index inside its partition.  The
sorted data is checkpointed first so that both passes see identical
partitions.  Rows that tie on the whole order (for the reports here: identical
rows, such as repeats from retried appends) are spread over partitions by a
random tie-breaker, so a heavily repeated row never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column], alias: str = "position", dtype: str = "bigint") -> DataFrame:
    """``df`` with a 1-based ``alias`` column numbering its rows along ``order``; ties get adjacent positions.

    Rows come out partition by partition in position order; sort by ``alias``
    where a single ordered result is needed.
    """
    from stratum.context import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    spread = list(order) + [F.rand(17)]
    sorted_rows = (
        df.repartitionByRange(*spread)
        .sortWithinPartitions(*spread)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mid"), 33)
    sizes = sorted_rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    # One row per partition: its size is bounded by the partition count, not by the data.
    positioned = sorted_rows.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    position = F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return positioned.select(*df.columns, position.cast(dtype).alias(alias))


def limited_with_position(df: DataFrame, order: Sequence[Column], k: int, alias: str = "position", dtype: str = "int") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered 1..k (at most ``k`` rows are ranked)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(alias, F.row_number().over(w).cast(dtype))


def latest_run_id(run_headers: DataFrame) -> Column:
    """Scalar subquery: the run id of the latest header (ties: greatest run id)."""
    return run_headers.select(
        F.max_by("run_id", F.struct("run_timestamp", "run_id")).alias("run_id")
    ).scalar()


def layer_rank(layer: Column | str, order: Sequence[str] = ("BRONZE", "SILVER", "GOLD")) -> Column:
    """1, 2, 3... for the named layers (exact match), one more for anything else."""
    c = F.col(layer) if isinstance(layer, str) else layer
    expr = F.when(c == F.lit(order[0]), F.lit(1))
    for i, name in enumerate(order[1:], start=2):
        expr = expr.when(c == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(len(order) + 1))


def reconcile_one(audit: DataFrame, run_id: Column, objects: Sequence[tuple[str, str]]) -> DataFrame:
    """Always one row: per ``(object_name, column)``, the greatest count of that run's object."""
    rows = audit.where(F.col("run_id") == run_id)
    return rows.agg(
        *[F.max(F.when(F.col("object_name") == F.lit(obj), F.col("row_count"))).cast("bigint").alias(col) for obj, col in objects]
    )


def reconcile_all(audit: DataFrame, objects: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per run: per object, its greatest count (NULL when absent).

    The pivot is given its values, so no extra pass discovers them.
    """
    names = [obj for obj, _ in objects]
    pivoted = audit.groupBy("run_id").pivot("object_name", names).agg(F.max("row_count"))
    return pivoted.select("run_id", *[F.col(f"`{obj}`").cast("bigint").alias(col) for obj, col in objects])


def audit_counts(objects: Sequence[tuple[str, str, DataFrame]], run_id: str, now: Column, notes: str | None = None) -> DataFrame:
    """One audit row per ``(layer, object, table)``: its row count under ``run_id``."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(run_id).alias("run_id"),
            F.lit(layer).alias("layer_name"),
            F.lit(obj).alias("object_name"),
            "row_count",
            now.alias("audit_timestamp"),
            F.lit(notes).cast("string").alias("audit_notes"),
        )
        for layer, obj, df in objects
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
