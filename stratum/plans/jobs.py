"""Packaged jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the source tables as Parquet (``ev_bronze_rows``,
``ev_landed_docs`` and the monitoring logs).  Jobs evaluate with a fixed clock,
``EVALUATION_NOW``, so their output is repeatable; production runs build a
``RunContext`` with the real time instead and call the same functions.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import RunContext, configure_session
from stratum.operators import dimensional, profiling, reporting
from stratum.operators.quality import failure_alert, quality_trend
from stratum.plans import registrations as reg
from stratum.plans import views
from stratum.plans.layers import EvLayers
from stratum.sources import documents

# Clock of the packaged registration jobs, and of the alert job that polls the quality log.
EVALUATION_NOW = datetime(2025, 1, 8, 0, 0, 0)
ALERT_NOW = datetime(2025, 1, 1, 0, 0, 0)
# Run id the packaged jobs stamp on audit rows, so their output is repeatable.
RUN_ID = "contract-run"


def context(now: datetime = EVALUATION_NOW) -> RunContext:
    return RunContext(now=now, run_id=RUN_ID)


def layers(spark: SparkSession, tables_dir: str, store: bool = True) -> EvLayers:
    """The layers over a folder of tables; jobs that read Silver once don't ``store`` it."""
    configure_session(spark)
    return EvLayers(spark, tables_dir, context(), materialize=store)


# ------------------------------------------------------------ Gold model


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension: distinct (state, county, city, postal code) with a hashed key."""
    return layers(spark, tables_dir, store=False).dim_location


def dim_make_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make/model/year dimension with a hashed key."""
    return layers(spark, tables_dir, store=False).dim_make_model


def dim_ev_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle type and clean-fuel eligibility dimension with a hashed key."""
    return layers(spark, tables_dir, store=False).dim_ev_type


def registration_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to their location and make/model members."""
    lay = layers(spark, tables_dir)
    return reg.registration_star(lay.fact, lay.dim_location, lay.dim_make_model)


def agg_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations and averages per state and model year."""
    return layers(spark, tables_dir).agg_state_year


def agg_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations and averages per make."""
    return layers(spark, tables_dir).agg_make


def agg_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations and averages per vehicle type and eligibility."""
    return layers(spark, tables_dir).agg_type


def state_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: registrations, distinct cities and counties, averages."""
    return layers(spark, tables_dir).state_performance


def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each make's registrations, averages and share of all registrations."""
    return layers(spark, tables_dir).market_share


def top_state_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty state and model-year groups with the most registrations."""
    agg = layers(spark, tables_dir).agg_state_year
    order = [F.col("total_ev_registrations").desc(), F.col("state").asc_nulls_first(), F.col("model_year").asc_nulls_first()]
    return profiling.top_k(agg, order, 20)


def adoption_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that each state gained per month, and its running total."""
    lay = layers(spark, tables_dir, store=False)
    return reg.adoption_growth(lay.bronze, lay.silver)


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that the landed documents add to Silver or change there, with their new values."""
    lay = layers(spark, tables_dir)
    return reg.silver_changes(lay.silver, lay.landed_rows, lay.ctx)


# ------------------------------------------------------------ landed documents


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files: documents held, total UTF-8 bytes and latest landing time."""
    return documents.file_manifest(layers(spark, tables_dir).landed)


def json_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meta and data sections of every valid landed document."""
    return documents.document_sections(layers(spark, tables_dir).landed)


# ------------------------------------------------------------ raw profiling


def stage_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seventeen business positions named, numeric ones typed, invalid numbers listed."""
    return reg.stage_projection(layers(spark, tables_dir).bronze)


def bronze_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen named raw positions of every Bronze row."""
    return layers(spark, tables_dir).bronze_projection


def raw_row_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty Bronze rows in a fixed order, numbered."""
    bronze = layers(spark, tables_dir).bronze
    order = [F.col(c).asc() for c in ["source_file_name", "row_index", "ingestion_timestamp", "load_id", "raw_row"]]
    return reporting.limited_with_position(bronze.select(*reg.BRONZE_ROW_COLUMNS), order, 20)


def bronze_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose raw array is too short for each of seven business positions."""
    return reg.missing_profile(layers(spark, tables_dir).bronze)


def silver_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in Silver for the five columns the fact requires."""
    return profiling.null_profile(layers(spark, tables_dir, store=False).silver, reg.FACT_REQUIRED)


def make_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty raw make values by Bronze rows."""
    freq = profiling.frequency(layers(spark, tables_dir).bronze_projection, "make", "vehicle_count")
    return profiling.top_k(freq, [F.col("vehicle_count").desc(), F.col("make").asc_nulls_first()], 20)


def year_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per leniently read model year."""
    freq = profiling.frequency(layers(spark, tables_dir).bronze_projection, "model_year", "vehicles")
    return freq.orderBy(F.col("model_year").desc_nulls_first())


def type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per raw vehicle type value."""
    freq = profiling.frequency(layers(spark, tables_dir).bronze_projection, "ev_type", "vehicles")
    return freq.orderBy(F.col("vehicles").desc(), F.col("ev_type").asc_nulls_first())


def state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per raw state value."""
    freq = profiling.frequency(layers(spark, tables_dir).bronze_projection, "state", "vehicles")
    return freq.orderBy(F.col("vehicles").desc(), F.col("state").asc_nulls_first())


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty raw city values by Bronze rows (cities of different states merge)."""
    freq = profiling.frequency(layers(spark, tables_dir).bronze_projection, "city", "ev_count")
    return profiling.top_k(freq, [F.col("ev_count").desc(), F.col("city").asc_nulls_first()], 20)


def range_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least, greatest and mean raw electric range, zeros and negatives included."""
    return profiling.numeric_profile(layers(spark, tables_dir).bronze_projection, "electric_range", "range")


def bronze_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vehicle ids held by more than one Bronze row, the missing id included."""
    return profiling.duplicate_keys(layers(spark, tables_dir).bronze_projection, "dol_vehicle_id", "duplicates")


def silver_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids still repeated in Silver (only NULL can be)."""
    return profiling.duplicate_keys(layers(spark, tables_dir, store=False).silver, "dol_vehicle_id", "record_count")


# ------------------------------------------------------------ quality


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows breaking a completeness or validity rule, with their first reason, stored as the rejects table."""
    from stratum.plans import pipeline

    return fresh_warehouse(spark, "reject_rows").replace(layers(spark, tables_dir, store=False).rejects, *pipeline.REJECTS)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason."""
    freq = profiling.frequency(layers(spark, tables_dir, store=False).rejects, "reject_reason", "rejected_rows")
    return freq.orderBy(F.col("rejected_rows").desc(), "reject_reason")


def prededup_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine quality rules on typed rows before negatives are nulled and duplicates removed."""
    lay = layers(spark, tables_dir)
    typed = reg.typed_rows(lay.bronze, lay.ctx, null_negatives=False).drop("raw_row_hash", "doc_line")
    return reg.quality_results(typed, lay.ctx)


def dim_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys shared by more than one member."""
    lay = layers(spark, tables_dir)
    return dimensional.key_collisions(
        [
            ("location", lay.dim_location, "location_key"),
            ("make_model", lay.dim_make_model, "make_model_key"),
            ("ev_type", lay.dim_ev_type, "ev_type_key"),
        ]
    )


def layer_invariant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows = rejected rows + facts, checked in one row."""
    lay = layers(spark, tables_dir)
    parts = [("silver_rows", lay.silver), ("reject_rows", lay.rejects), ("fact_rows", lay.fact)]
    zero = F.lit(0).cast("bigint")
    counted = reduce(DataFrame.unionByName, [
        df.agg(*(F.count(F.lit(1)).alias(c) if c == name else F.max(zero).alias(c) for c, _ in parts)) for name, df in parts
    ])
    counts = counted.agg(*(F.sum(c).alias(c) for c, _ in parts))
    return counts.withColumn("balanced", F.col("silver_rows") == F.col("reject_rows") + F.col("fact_rows"))


def unmatched_type_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose vehicle-type key has no dimension member."""
    lay = layers(spark, tables_dir)
    return dimensional.unmatched(lay.fact, lay.dim_ev_type, "ev_type_key").select("vehicle_registration_id", "ev_type_key")


def dq_failure_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert row when a quality check failed in the last 15 minutes of the quality log."""
    lay = layers(spark, tables_dir)
    return failure_alert(lay.table("dq_results"), context(ALERT_NOW), 15)


def load_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and file: Bronze rows, superseded rows, Silver rows, rejected rows and facts."""
    lay = layers(spark, tables_dir, store=False)
    return reg.load_trace(lay.bronze, lay.silver, lay.ctx)


def utility_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per electric utility named on the facts, and the number of states each is in."""
    lay = layers(spark, tables_dir)
    return reg.utility_registrations(lay.fact, lay.dim_location)


# ------------------------------------------------------------ monitoring reports


# Timestamp column of each monitored source, and how old its latest row may be before it counts as stale.
FRESHNESS_SOURCES = [
    ("ev_bronze_rows", "ingestion_timestamp"),
    ("ev_landed_docs", "modified_at"),
    ("dq_results", "check_timestamp"),
    ("run_audit", "run_timestamp"),
    ("layer_audit", "audit_timestamp"),
    ("task_heartbeats", "task_timestamp"),
    ("dq_alerts", "alert_timestamp"),
]
STALE_AFTER_HOURS = 24


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source table: its latest timestamp, how many hours old it is, and whether it is stale."""
    lay = layers(spark, tables_dir)
    sources = [(name, lay.table(name), column) for name, column in FRESHNESS_SOURCES]
    return profiling.freshness(sources, lay.ctx.now_col(), STALE_AFTER_HOURS)


def dq_check_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and check: distinct logged results, failures and the worst affected-row count."""
    return quality_trend(layers(spark, tables_dir).table("dq_results"))


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality log, newest first, then category and name, numbered."""
    log = layers(spark, tables_dir).table("dq_results")
    order = [F.col("check_timestamp").desc_nulls_first(), F.col("check_category").asc_nulls_first(), F.col("check_name").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in ["layer_name", "table_name", "check_result", "affected_row_count", "total_row_count", "check_details"]]
    return reporting.with_position(log, order)


def heartbeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The task heartbeat log, newest first, numbered."""
    log = layers(spark, tables_dir).table("task_heartbeats")
    order = [F.col("task_timestamp").desc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ["task_run_id", "task_name", "task_status", "task_notes"]
    ]
    return reporting.with_position(log.select("task_run_id", "task_name", "task_timestamp", "task_status", "task_notes"), order)


def alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raised alerts, newest first, numbered."""
    log = layers(spark, tables_dir).table("dq_alerts")
    order = [F.col("alert_timestamp").desc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ["alert_name", "fail_count", "alert_message"]
    ]
    return reporting.with_position(log.select("alert_timestamp", "alert_name", "fail_count", "alert_message"), order)


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's audited counts in layer order (Bronze, Silver, Gold, other), numbered."""
    lay = layers(spark, tables_dir)
    run = reporting.latest_run_id(lay.table("run_audit"))
    rows = lay.table("layer_audit").where(F.col("run_id") == run).select(
        "run_id", "layer_name", "object_name", "row_count", "audit_timestamp", "audit_notes"
    )
    order = [reporting.layer_rank("layer_name").asc()] + [
        F.col(c).asc_nulls_first() for c in ["object_name", "audit_timestamp", "row_count", "audit_notes", "layer_name"]
    ]
    return reporting.with_position(rows, order)


# Audited objects and their reconciliation columns, in report order.
AUDITED_OBJECTS = [
    ("BRONZE", "BRONZE_EV_SOURCE_DOCUMENT", "bronze_source_document_rows"),
    ("BRONZE", "BRONZE_EV_RAW_ROWS", "bronze_raw_rows"),
    ("SILVER", "SILVER_EV_CLEAN", "silver_clean_rows"),
    ("SILVER", "SILVER_EV_REJECTS", "silver_reject_rows"),
    ("GOLD", "FACT_EV_REGISTRATIONS", "gold_fact_rows"),
    ("GOLD", "AGG_EV_BY_STATE_YEAR", "gold_agg_state_year_rows"),
    ("GOLD", "AGG_EV_BY_MAKE", "gold_agg_make_rows"),
    ("GOLD", "AGG_EV_TYPE_SUMMARY", "gold_agg_type_rows"),
]
# Gold layers that views read, and where they are stored.
GOLD_TABLES = {
    "agg_state_year": ("gold", "agg_ev_by_state_year"), "agg_make": ("gold", "agg_ev_by_make"), "agg_type": ("gold", "agg_ev_type_summary"),
    "fact": ("gold", "fact_ev_registrations"), "dim_location": ("gold", "dim_location"),
}
KEY_COUNTS = ["BRONZE_EV_RAW_ROWS", "SILVER_EV_CLEAN", "SILVER_EV_REJECTS", "FACT_EV_REGISTRATIONS"]


def reconcile_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's raw, Silver, reject and fact counts side by side (always one row)."""
    lay = layers(spark, tables_dir)
    run = reporting.latest_run_id(lay.table("run_audit"))
    objects = [(obj, col) for _, obj, col in AUDITED_OBJECTS if obj in KEY_COUNTS]
    return reporting.reconcile_one(lay.table("layer_audit"), run, objects)


def reconcile_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reconciliation row per audited run with all eight counts."""
    audit = layers(spark, tables_dir).table("layer_audit")
    return reporting.reconcile_all(audit, [(obj, col) for _, obj, col in AUDITED_OBJECTS]).orderBy(
        F.col("run_id").desc_nulls_first()
    )


# ------------------------------------------------------------ views and their readers


def adoption_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business view: registrations and averages per state and model year."""
    return layers(spark, tables_dir).adoption_summary


def type_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business view: registrations and averages per type and eligibility."""
    return layers(spark, tables_dir).type_insights


def published_view(spark: SparkSession, tables_dir: str, view: str, source: str, tables: list[str]) -> DataFrame:
    """Store the Gold ``tables`` that a shared view needs, publish it over its business view, and read it."""
    from stratum.plans import pipeline

    lay, wh = layers(spark, tables_dir), fresh_warehouse(spark, view.lower())
    for name in tables:
        wh.replace(getattr(lay, name), *GOLD_TABLES[name])
    return spark.table(pipeline.publish_views(wh, (source, view))[-1][1])


def shared_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared view of the adoption summary."""
    return published_view(spark, tables_dir, "SVW_EV_ADOPTION_SUMMARY", "VW_EV_ADOPTION_SUMMARY", ["agg_state_year"])


def shared_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared view of make market share."""
    return published_view(spark, tables_dir, "SVW_EV_TOP_MAKES", "VW_EV_TOP_MAKES", ["agg_make"])


def shared_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared view of state performance."""
    return published_view(spark, tables_dir, "SVW_EV_STATE_PERFORMANCE", "VW_EV_STATE_PERFORMANCE", ["fact", "dim_location"])


def shared_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared view of type and eligibility insights."""
    return published_view(spark, tables_dir, "SVW_EV_TYPE_INSIGHTS", "VW_EV_TYPE_INSIGHTS", ["agg_type"])


def semantic_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adoption per state and year with readable rounded averages."""
    return layers(spark, tables_dir).semantic_adoption


def semantic_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make performance and share with readable rounded figures."""
    return layers(spark, tables_dir).semantic_make


def semantic_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State performance with coverage and rounded averages."""
    return layers(spark, tables_dir).semantic_state


def semantic_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and eligibility performance with rounded averages."""
    return layers(spark, tables_dir).semantic_type


def major_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes holding more than one percent of registrations."""
    return views.major_makes(layers(spark, tables_dir).market_share)


def major_makes_semantic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes holding at least one percent, from the business-named view."""
    return views.major_makes_semantic(layers(spark, tables_dir).semantic_make)


def recent_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adoption per state for model years 2020 and later."""
    return views.recent_adoption(layers(spark, tables_dir).semantic_adoption)


def top_shared_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten makes with the most registrations in the shared make view."""
    return profiling.top_k(layers(spark, tables_dir).shared_make, [F.col("total_ev_registrations").desc(), F.col("make").asc()], 10)


def type_performance_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every type and eligibility row, most registrations first, numbered."""
    order = [
        F.col("total_ev_registrations").desc(),
        F.col("electric_vehicle_type").asc_nulls_first(),
        F.col("cafv_eligibility").asc_nulls_first(),
    ]
    return reporting.with_position(layers(spark, tables_dir).semantic_type, order, dtype="int")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every Bronze, Silver and Gold object built from the Bronze rows."""
    lay = layers(spark, tables_dir)
    objects = [
        ("BRONZE_EV_SOURCE_DOCUMENT", documents.scan_documents(lay.landed)),
        ("BRONZE_EV_RAW_ROWS", lay.bronze),
        ("SILVER_EV_CLEAN", lay.silver),
        ("SILVER_EV_REJECTS", lay.rejects),
        ("DIM_LOCATION", lay.dim_location),
        ("DIM_MAKE_MODEL", lay.dim_make_model),
        ("DIM_EV_TYPE", lay.dim_ev_type),
        ("FACT_EV_REGISTRATIONS", lay.fact),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count") for name, df in objects]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ jobs that store tables


def fresh_warehouse(spark: SparkSession, job: str):
    """A new warehouse for one job run: its own folder under the session's warehouse directory and its
    own catalog databases, so job runs sharing a session never re-point each other's tables."""
    import uuid

    from stratum.sources.tables import Warehouse

    token = uuid.uuid4().hex[:12]
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Warehouse(spark, f"{base}/stratum_jobs/{job}-{token}", database_prefix=f"ev_{token}_")


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, type and deduplicate all Bronze rows into the stored Silver table."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    return pipeline.rebuild_silver(fresh_warehouse(spark, "silver_build"), lay.bronze, lay.ctx)


def superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the Bronze rows Silver deduplication drops."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    return pipeline.quarantine_superseded(fresh_warehouse(spark, "superseded_rows"), lay.bronze)


def json_document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed documents as parsed JSON; invalid ones are quarantined with file and line."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "json_document_scan")
    bad = documents.invalid_documents(lay.landed, lay.ctx).withColumn(pipeline.RUN, F.lit(lay.ctx.run_id))
    wh.append_batch(bad, *pipeline.QUARANTINE, pipeline.RUN, lay.ctx.run_id)
    return documents.scan_documents(lay.landed)


def landed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed document: parses, holds a data array, rows and row widths; invalid ones quarantined."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "landed_file_validation")
    bad = documents.invalid_documents(lay.landed, lay.ctx).withColumn(pipeline.RUN, F.lit(lay.ctx.run_id))
    wh.append_batch(bad, *pipeline.QUARANTINE, pipeline.RUN, lay.ctx.run_id)
    return documents.validate_documents(lay.landed)


def bronze_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the Bronze documents table with every valid landed document."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "bronze_documents")
    return wh.replace(documents.bronze_documents(lay.landed, lay.ctx), *pipeline.BRONZE_DOCUMENTS)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land new documents: documents table replaced, rows appended, invalid ones quarantined."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    result = pipeline.ingest_documents(fresh_warehouse(spark, "bronze_ingest"), lay.landed, lay.ctx)
    if result.rows is None:
        return spark.createDataFrame([], "raw_row string, row_index bigint, source_file_name string, ingestion_timestamp timestamp_ntz, load_id string")
    return result.rows.select(*reg.BRONZE_ROW_COLUMNS)


def silver_upsert_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold newly landed documents into a stored Silver table by vehicle key."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "silver_upsert_landed")
    # The stored Silver and the adopted Bronze rows both come from the rows already landed.
    pipeline.concurrently(
        lambda: pipeline.bootstrap_bronze_rows(wh, lay.bronze),
        lambda: pipeline.rebuild_silver(wh, lay.bronze, lay.ctx),
    )
    ingested = pipeline.ingest_documents(wh, lay.landed, lay.ctx)
    return pipeline.upsert_silver(wh, ingested.rows, lay.ctx)


def gold_upsert_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold newly landed documents into a stored star schema by vehicle; returns the fact."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "gold_upsert_landed")
    pipeline.build_gold(wh, pipeline.rebuild_silver(wh, lay.bronze, lay.ctx), lay.ctx)
    rows = pipeline.ingest_documents(wh, lay.landed, lay.ctx).rows
    if rows is None:
        return wh.read(*pipeline.FACT)
    return pipeline.upsert_gold(wh, pipeline.fold_into_silver(wh, rows, lay.ctx), lay.ctx).fact


def ingest_ledger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after two ingestions: of the documents landed by 4 January, then of all."""
    from stratum.plans import pipeline

    landed, wh = layers(spark, tables_dir).landed, fresh_warehouse(spark, "ingest_ledger_report")
    early = datetime(2025, 1, 4)
    pipeline.ingest_documents(wh, landed.where(F.col("modified_at") < F.lit(early).cast("timestamp_ntz")), RunContext(now=early, run_id="first"))
    pipeline.ingest_documents(wh, landed, RunContext(now=EVALUATION_NOW, run_id="second"))
    return pipeline.ingest_ledger(wh)


def pipeline_heartbeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a heartbeat of scheduled work to the stored task log and return it."""
    from stratum.plans import pipeline

    wh = fresh_warehouse(spark, "pipeline_heartbeat")
    log = layers(spark, tables_dir).table("task_heartbeats").withColumn("batch", F.lit("earlier"))
    wh.append_batch(log, *pipeline.HEARTBEATS, "batch", "earlier")
    return pipeline.write_heartbeat(wh, context(ALERT_NOW))


def run_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run, newest first: its latest header, and whether all eight layer counts are there."""
    lay = layers(spark, tables_dir)
    header = F.struct("run_timestamp", "run_status", "run_trigger_type")
    headers = lay.table("run_audit").groupBy("run_id").agg(F.max(header).alias("h"))
    counts = lay.table("layer_audit").groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("object_name").isin([obj for _, obj, _ in AUDITED_OBJECTS]), F.col("object_name"))).alias("counted")
    )
    counted = F.coalesce("counted", F.lit(0).cast("bigint"))
    runs = headers.join(counts, "run_id", "full").select("run_id", "h.*", counted.alias("counted_objects"), (counted == len(AUDITED_OBJECTS)).alias("all_counted"))
    return reporting.with_position(runs, [F.col("run_timestamp").desc_nulls_first(), F.col("run_id").asc()])


def export_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents whose declared columns are not where the position mapping expects them."""
    return documents.layout_check(layers(spark, tables_dir).landed, reg.DECLARED_FIELDS)


def vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of each vehicle's registration with its period of validity."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    return fresh_warehouse(spark, "vehicle_history").replace(reg.vehicle_history(lay.bronze, lay.ctx), *pipeline.HISTORY)


def quality_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine quality rules on Silver: rejects stored, results appended to the quality log."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "quality_run")
    silver = pipeline.rebuild_silver(wh, lay.bronze, lay.ctx)
    _, results = pipeline.run_quality(wh, silver, lay.ctx)
    return results


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star schema (dimensions, fact, aggregates); returns the fact."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "gold_build")
    silver = pipeline.rebuild_silver(wh, lay.bronze, lay.ctx)
    return pipeline.build_gold(wh, silver, lay.ctx).fact


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the twelve views over stored Gold tables; one row per view with its row count."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "publish_views")
    silver = pipeline.rebuild_silver(wh, lay.bronze, lay.ctx)
    pipeline.build_gold(wh, silver, lay.ctx)
    published = pipeline.publish_views(wh)
    parts = [
        spark.table(q).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name, q in published
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def make_performance_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and store make performance (registrations, averages, share) from the fact."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "make_performance_refresh")
    wh.replace(lay.fact, *pipeline.FACT)
    wh.replace(lay.dim_make_model, *pipeline.DIM_MAKE_MODEL)
    return pipeline.refresh_make_performance(wh)


def top_make_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten makes with the most registrations in the stored make performance table."""
    stored = make_performance_refresh(spark, tables_dir)
    return profiling.top_k(stored, [F.col("total_ev_registrations").desc(), F.col("make").asc()], 10)


def interop_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the shared make view as a Parquet snapshot other engines can read; returns it read back."""
    from stratum.sources.tables import export_snapshot

    wh = fresh_warehouse(spark, "interop_export")
    return export_snapshot(layers(spark, tables_dir).shared_make, f"{wh.root}/export/ev_top_makes")


def ev_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole layered refresh from landed files to Gold, views and audit; the eight audit rows."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    wh = fresh_warehouse(spark, "ev_full_refresh")
    return pipeline.run_full_refresh(wh, lay.landed, lay.ctx, prior_rows=lay.bronze)


def dq_failure_alert_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure alert of the quality log, appended to the alert log."""
    from stratum.plans import pipeline

    lay = layers(spark, tables_dir)
    return pipeline.raise_alert(fresh_warehouse(spark, "dq_failure_alert"), lay.table("dq_results"), context(ALERT_NOW))
