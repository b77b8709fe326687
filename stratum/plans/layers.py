"""Bronze -> Silver -> Gold composition over a folder of source tables.

``EvLayers`` builds each layer as a DataFrame on first use and reuses it.
Silver is the one expensive layer (every Bronze row's JSON is parsed and the
rows are shuffled by vehicle key), and a Gold query reads it several times:
once for the fact, once per dimension, again inside a share's total.  Column
pruning makes those reads differ, so Spark cannot reuse one shuffle for all of
them.  Silver is therefore written once per job as Parquet under the session's
checkpoint folder (a shared folder on a cluster) and every later layer reads
that copy, which also cuts the lineage.  Everything else stays lazy.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stratum.context import RunContext, checkpoint_dir
from stratum.plans import registrations as reg
from stratum.plans import views
from stratum.sources import documents


class EvLayers:
    def __init__(self, spark: SparkSession, tables_dir: str, ctx: RunContext, materialize: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.ctx = ctx
        self.materialize = materialize
        self._stage_root = None

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once to this job's stage folder and read it back (columnar, pruned reads)."""
        if not self.materialize:
            return df
        if self._stage_root is None:
            self._stage_root = f"{checkpoint_dir(self.spark)}/stratum-stages/{uuid.uuid4().hex}"
        path = f"{self._stage_root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables_dir}/{name}.parquet")

    @cached_property
    def bronze(self) -> DataFrame:
        return self.table("ev_bronze_rows")

    @cached_property
    def landed(self) -> DataFrame:
        return self.table("ev_landed_docs")

    @cached_property
    def landed_rows(self) -> DataFrame:
        return self._stage(documents.flatten_rows(self.landed, self.ctx, keep_doc_line=True), "landed_rows")

    @cached_property
    def bronze_projection(self) -> DataFrame:
        return reg.bronze_projection(self.bronze)

    @cached_property
    def silver(self) -> DataFrame:
        return self._stage(reg.silver(self.bronze, self.ctx), "silver")

    @cached_property
    def rejects(self) -> DataFrame:
        return reg.rejects(self.silver, self.ctx)

    @cached_property
    def fact(self) -> DataFrame:
        return reg.fact(self.silver, self.ctx)

    @cached_property
    def dim_location(self) -> DataFrame:
        return reg.dim_location(self.silver, self.ctx)

    @cached_property
    def dim_make_model(self) -> DataFrame:
        return reg.dim_make_model(self.silver, self.ctx)

    @cached_property
    def dim_ev_type(self) -> DataFrame:
        return reg.dim_ev_type(self.silver, self.ctx)

    @cached_property
    def agg_state_year(self) -> DataFrame:
        return reg.agg_state_year(self.fact, self.dim_location, self.dim_make_model, self.ctx)

    @cached_property
    def agg_make(self) -> DataFrame:
        return reg.agg_make(self.fact, self.dim_make_model, self.ctx)

    @cached_property
    def agg_type(self) -> DataFrame:
        return reg.agg_type(self.fact, self.dim_ev_type, self.ctx)

    @cached_property
    def state_performance(self) -> DataFrame:
        return reg.state_performance(self.fact, self.dim_location)

    @cached_property
    def adoption_summary(self) -> DataFrame:
        return views.adoption_summary(self.agg_state_year)

    @cached_property
    def market_share(self) -> DataFrame:
        return views.top_makes(self.agg_make)

    @cached_property
    def type_insights(self) -> DataFrame:
        return views.type_insights(self.agg_type)

    @cached_property
    def shared_adoption(self) -> DataFrame:
        return views.shared(self.adoption_summary, "adoption")

    @cached_property
    def shared_make(self) -> DataFrame:
        return views.shared(self.market_share, "make")

    @cached_property
    def shared_state(self) -> DataFrame:
        return views.shared(self.state_performance, "state")

    @cached_property
    def shared_type(self) -> DataFrame:
        return views.shared(self.type_insights, "type")

    @cached_property
    def semantic_adoption(self) -> DataFrame:
        return views.semantic_adoption(self.shared_adoption)

    @cached_property
    def semantic_make(self) -> DataFrame:
        return views.semantic_make(self.shared_make)

    @cached_property
    def semantic_state(self) -> DataFrame:
        return views.semantic_state(self.shared_state)

    @cached_property
    def semantic_type(self) -> DataFrame:
        return views.semantic_type(self.shared_type)

    @cached_property
    def make_performance(self) -> DataFrame:
        return reg.make_performance(self.fact, self.dim_make_model)
