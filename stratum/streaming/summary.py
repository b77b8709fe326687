"""Keeping make performance current while registration rows stream in.

Of each micro-batch of Bronze rows, the vehicles that it adds or changes are
stored by vehicle key (so a restatement or a late row counts once, in its winning
version).  What changed is added to stored totals, from which the make performance
table is replaced; no other vehicle is shuffled or written again.  Silver takes in
the stored vehicles when it is next merged, or by ``pipeline.store_vehicles``.
The batch's period and a heartbeat row, keyed by the batch id, are then written.
A batch replayed after a restart meets the same rows again, which changes
nothing, and finds its heartbeat partition committed.

Market share needs the total over all makes, which streaming aggregation cannot
express, so the summary is made inside ``foreachBatch``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.context import RunContext
from stratum.operators.reporting import with_position
from stratum.plans import pipeline
from stratum.plans import registrations as reg
from stratum.sources.tables import Warehouse

TASK_NAME = "TASK_EV_MAKE_PERFORMANCE"


def summary_batch(wh: Warehouse, rows: DataFrame, batch_id: int, clock: datetime | None = None) -> None:
    """Bring make performance up to date with one micro-batch of Bronze rows and log a heartbeat."""
    now = clock or datetime.now(timezone.utc).replace(tzinfo=None)
    ctx = RunContext(now=now, run_id=f"summary-batch-{batch_id}")
    rows = rows.select(*reg.BRONZE_ROW_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pipeline.update_make_performance(wh, rows, ctx)
        period = rows.agg(F.min("ingestion_timestamp").alias("first_ingestion"), F.max("ingestion_timestamp").alias("last_ingestion"), F.count("*").alias("row_count"))
        wh.append_batch(period.withColumn("batch", F.lit(f"{batch_id:012d}")), *pipeline.SUMMARY_BATCHES, "batch", f"{batch_id:012d}")
    finally:
        rows.unpersist()
    beat = wh.spark.range(1).select(
        F.lit(f"{TASK_NAME}-batch-{batch_id}").alias("task_run_id"),
        F.lit(TASK_NAME).alias("task_name"),
        ctx.now_col().alias("task_timestamp"),
        F.lit("SUCCESS").alias("task_status"),
        F.lit(f"make performance refreshed by batch {batch_id}").alias("task_notes"),
        F.lit(f"{batch_id:012d}").alias("batch"),
    )
    wh.append_batch(beat, *pipeline.HEARTBEATS, "batch", f"{batch_id:012d}")


def start_summary_stream(
    wh: Warehouse,
    rows_stream: DataFrame,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "15 minutes",
    clock: datetime | None = None,
) -> StreamingQuery:
    """Start keeping ``wh``'s make performance table current over a stream of Bronze rows."""
    writer = (
        rows_stream.writeStream.foreachBatch(lambda df, bid: summary_batch(wh, df, bid, clock))
        .option("checkpointLocation", checkpoint)
        .queryName("make_performance")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def heartbeats(wh: Warehouse) -> DataFrame:
    return wh.read(*pipeline.HEARTBEATS).drop("batch")


def heartbeat_periods(wh: Warehouse) -> DataFrame:
    """The stream's heartbeats, newest first, each with the month in which its batch was ingested."""
    beats = wh.read(*pipeline.HEARTBEATS).where(F.col("task_name") == TASK_NAME)
    month = F.trunc("first_ingestion", "month").alias("batch_month")
    periods = wh.read(*pipeline.SUMMARY_BATCHES).select("batch", month)
    found = with_position(beats.join(periods, "batch"), [F.col("task_timestamp").desc(), F.col("batch").desc()])
    return found.select("position", "batch_month", "task_run_id", "task_name", "task_timestamp", "task_status", "task_notes")
