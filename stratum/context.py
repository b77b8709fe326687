"""Run context and session helpers shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one pipeline run.

    Every timestamp a job stamps on its output (ingestion, creation, check and
    audit times) comes from ``now`` so that a run is repeatable and all of its
    tables agree.  ``now`` is a UTC wall-clock time without zone.
    """

    now: datetime
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    pipeline_name: str = "EV_LAYERED_REFRESH"
    trigger_type: str = "MANUAL"
    source_name: str = "EV_REGISTRATIONS_EXPORT"

    def now_col(self) -> Column:
        """``now`` as a ``timestamp_ntz`` literal, independent of the session zone."""
        return F.lit(self.now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

    def now_sql(self) -> str:
        return f"TIMESTAMP_NTZ '{self.now.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on: UTC wall clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session; only when it is unset, in a
    local session, a folder under the session's warehouse directory is used.  On
    a cluster such a folder could lie on one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        path = configured.rstrip("/")
    elif not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each query that has ended.

    Otherwise they stay until the driver happens to collect its garbage, so a job of many steps holds the shuffles of most
    of them at once.  A DataFrame that is made here and run twice computes its stages again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
