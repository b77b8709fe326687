"""Stages of the layered refresh, each reading and writing warehouse tables.

A full refresh runs: ingest landed documents into Bronze, fold the new rows
into Silver, copy rejects and log the nine quality results, rebuild the star
schema and its aggregates, publish the views, refresh make performance, then
audit the eight layer counts and write the run header last.

Every stage can be repeated safely.  The ledger records which documents form a
batch before any of their rows are written; a run first settles the batches
that a stopped run left open, and skips partitions already committed.  Silver's
log names the batches merged so far, so rows of a stopped run are merged by the
next.  Logs are appended per run id.  Rebuilt tables are written as new versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.operators.dedup import keep_latest
from stratum.operators.reporting import audit_counts
from stratum.plans import registrations as reg
from stratum.plans import views
from stratum.sources import documents
from stratum.sources.tables import BUCKETS, Parts, Warehouse

# Warehouse tables: (layer, table name).
BRONZE_DOCUMENTS = ("bronze", "bronze_ev_source_document")
BRONZE_ROWS = ("bronze", "bronze_ev_raw_rows")
INGEST_LEDGER = ("bronze", "ingested_documents")
FINISHED = ("bronze", "finished_batches")
STOPPED = ("bronze", "stopped_batches")
QUARANTINE = ("bronze", "quarantined_documents")
SILVER = ("silver", "silver_ev_clean")
MERGED = ("silver", "merged_batches")
SUPERSEDED = ("silver", "superseded_rows")
HISTORY = ("silver", "vehicle_history")
REJECTS = ("silver", "silver_ev_rejects")
DIM_LOCATION = ("gold", "dim_location")
DIM_MAKE_MODEL = ("gold", "dim_make_model")
DIM_EV_TYPE = ("gold", "dim_ev_type")
FACT = ("gold", "fact_ev_registrations")
AGG_STATE_YEAR = ("gold", "agg_ev_by_state_year")
AGG_MAKE = ("gold", "agg_ev_by_make")
AGG_TYPE = ("gold", "agg_ev_type_summary")
MAKE_PERFORMANCE = ("gold", "ev_make_performance")
VEHICLES = ("silver", "summary_vehicles")
MODEL_TOTALS = ("gold", "vehicle_totals")
DQ_RESULTS = ("monitoring", "dq_results")
DQ_ALERTS = ("monitoring", "dq_alerts")
RUN_AUDIT = ("monitoring", "run_audit")
LAYER_AUDIT = ("monitoring", "layer_audit")
HEARTBEATS = ("monitoring", "task_heartbeats")
SUMMARY_BATCHES = ("monitoring", "summary_batches")

BATCH = "ingest_batch"
RUN = "run_id"
FACT_KEY = "vehicle_registration_id"
# What tells one landed document from another.
IDENTITY = ["file_name", "doc_line", "text_hash"]
BRONZE_SCHEMA = "raw_row string, row_index bigint, source_file_name string, ingestion_timestamp timestamp_ntz, load_id string"
LEDGER_SCHEMA = "file_name string, doc_line int, text_hash bigint, modified_at timestamp_ntz, valid boolean, load_id string, ingested_at timestamp_ntz, ingest_batch string"
STOPPED_SCHEMA = "file_name string, doc_line int, text_hash bigint, modified_at timestamp_ntz, gone boolean, given_up_at timestamp_ntz, ingest_batch string"


def concurrently(*tasks: Callable[[], Any]) -> list[Any]:
    """Run independent writes as concurrent Spark jobs and return their results in order.

    Each write is a separate job; submitting them together lets the scheduler
    fill the cluster when a single job's stages have few tasks.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _log_run(wh: Warehouse, df: DataFrame, table: tuple[str, str], ctx: RunContext) -> None:
    wh.append_batch(df.withColumn(RUN, F.lit(ctx.run_id)), *table, RUN, ctx.run_id)


def read_log(wh: Warehouse, table: tuple[str, str]) -> DataFrame:
    return wh.read(*table).drop(RUN, BATCH)


# ------------------------------------------------------------ Bronze


@dataclass(frozen=True)
class IngestResult:
    documents: int
    rows: DataFrame | None


def bootstrap_bronze_rows(wh: Warehouse, rows: DataFrame) -> None:
    """Adopt rows landed before this warehouse existed as its first Bronze batch (idempotent)."""
    wh.append_batch(
        rows.select(*reg.BRONZE_ROW_COLUMNS, F.lit(None).cast("int").alias("doc_line"), F.lit("bootstrap").alias(BATCH)),
        *BRONZE_ROWS,
        BATCH,
        "bootstrap",
    )


def ingest_documents(wh: Warehouse, landed: DataFrame, ctx: RunContext) -> IngestResult:
    """Land documents into Bronze.

    Replaces the Bronze documents table with every valid landed document, settles the batches that an earlier run left
    open, then lands all documents that the ledger doesn't know as one new batch.  A document is known by its file, its
    place there and its text.  So of a file that has grown or was replaced in part only the new documents land, and a file
    that was merely touched adds nothing.
    """
    # Parse every document once; the documents table, rows and ledger all derive from it.
    landed = identified(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.replace(documents.bronze_documents(landed, ctx), *BRONZE_DOCUMENTS)
        closed = {b for table in (FINISHED, STOPPED) for b in wh.batches(*table, BATCH)}
        left_open = sorted(set(wh.batches(*INGEST_LEDGER, BATCH)) - closed)
        batches = [b for b in left_open if settle_batch(wh, landed, b, ctx)]
        landed_now = sum(wh.read_batch(*INGEST_LEDGER, BATCH, b).count() for b in batches)
        batches.append(uuid.uuid4().hex)
        landed_now += land_batch(wh, landed, batches[-1], ctx)
    finally:
        landed.unpersist()
    written = [b for b in batches if wh.has_batch(*BRONZE_ROWS, BATCH, b)]
    return IngestResult(landed_now, rows_of(wh, written) if written else None)


def identified(landed: DataFrame) -> DataFrame:
    """Landed documents, parsed, with the hash of their text."""
    return documents.parsed(landed.select(*documents.DOCUMENT_COLUMNS)).withColumn("text_hash", F.xxhash64("document"))


def land_batch(wh: Warehouse, landed: DataFrame, batch: str, ctx: RunContext) -> int:
    """Land those of the ``identified`` documents that no other batch has as one batch, and return how many these are.

    A batch of this name that was begun before is settled first; what it leaves to land gets a name of its own.
    """
    if wh.has_batch(*INGEST_LEDGER, BATCH, batch):
        settle_batch(wh, landed, batch, ctx)
        batch = f"{batch}-{uuid.uuid4().hex[:8]}"
    new = landed.join(_ledger(wh).select(*IDENTITY), IDENTITY, "left_anti").select(
        *IDENTITY,
        "modified_at",
        F.col(documents.DOC).isNotNull().alias("valid"),
        documents.load_id(ctx.run_id, F.col("file_name")).alias("load_id"),
        ctx.now_col().alias("ingested_at"),
        F.lit(batch).alias(BATCH),
    )
    wh.append_batch(new, *INGEST_LEDGER, BATCH, batch)
    if not wh.has_batch(*INGEST_LEDGER, BATCH, batch):
        return 0
    entries = wh.read_batch(*INGEST_LEDGER, BATCH, batch)
    docs = landed.join(entries.select(*IDENTITY, "load_id"), IDENTITY)
    # One document can hold most of the rows; rebalancing spreads them before the write.
    rows = documents.flatten_rows(docs, ctx, keep_doc_line=True).withColumn(BATCH, F.lit(batch)).hint("rebalance")
    wh.append_batch(rows, *BRONZE_ROWS, BATCH, batch)
    _finish(wh, entries, batch, ctx)
    return entries.count()


def _finish(wh: Warehouse, entries: DataFrame, batch: str, ctx: RunContext) -> None:
    """Quarantine a batch's invalid documents, which its ledger entries name, and mark it as finished."""
    wh.append_batch(documents.quarantined(entries.where("NOT valid"), ctx).withColumn(BATCH, F.lit(batch)), *QUARANTINE, BATCH, batch)
    wh.append_batch(_mark(wh, batch, ctx), *FINISHED, BATCH, batch)


def settle_batch(wh: Warehouse, landed: DataFrame, batch: str, ctx: RunContext) -> bool:
    """Bring a batch that a stopped run left open to its end, and return whether its documents are in Bronze.

    Rows are stored first and all at once.  A batch that has some lacks at most its quarantine and its mark, for which the
    documents aren't needed.  Of any other batch nothing is stored: it is given up, so that the next one takes in
    whichever of its documents are still there.  ``gone_documents`` lists the others.
    """
    if wh.has_batch(*FINISHED, BATCH, batch) or wh.has_batch(*STOPPED, BATCH, batch):
        return wh.has_batch(*FINISHED, BATCH, batch)
    entries = wh.read_batch(*INGEST_LEDGER, BATCH, batch)
    if wh.has_batch(*BRONZE_ROWS, BATCH, batch) or wh.has_batch(*QUARANTINE, BATCH, batch):
        _finish(wh, entries, batch, ctx)
        return True
    there = landed.select(*IDENTITY).distinct().withColumn("there", F.lit(True))
    given_up = entries.join(there, IDENTITY, "left").select(
        *IDENTITY, "modified_at", F.col("there").isNull().alias("gone"), ctx.now_col().alias("given_up_at"), F.lit(batch).alias(BATCH)
    )
    wh.append_batch(given_up, *STOPPED, BATCH, batch)
    return False


def gone_documents(wh: Warehouse) -> DataFrame:
    """Documents that left the landing area after a run had found them, before any run could land them.

    One that comes back lands like any new document, and is no longer listed.
    """
    return wh.read_or_empty(*STOPPED, STOPPED_SCHEMA).where("gone").join(_ledger(wh), IDENTITY, "left_anti").select("file_name", "doc_line", "modified_at", "given_up_at")


def _mark(wh: Warehouse, batch: str, ctx: RunContext) -> DataFrame:
    return wh.spark.range(1).select(ctx.now_col().alias("marked_at"), F.lit(batch).alias(BATCH))


def rows_of(wh: Warehouse, batches: list[str]) -> DataFrame:
    """The Bronze rows of some batches; other batches' folders are not read."""
    return wh.read(*BRONZE_ROWS).where(F.col(BATCH).isin(batches)).select(*reg.BRONZE_ROW_COLUMNS, "doc_line")


def _ledger(wh: Warehouse) -> DataFrame:
    """The ledger without the batches that were given up."""
    given_up = wh.batches(*STOPPED, BATCH)
    entries = wh.read_or_empty(*INGEST_LEDGER, LEDGER_SCHEMA)
    return entries.where(~F.col(BATCH).isin(given_up)) if given_up else entries


def ingest_ledger(wh: Warehouse) -> DataFrame:
    """Which document was ingested when, in which batch, and whether it was valid."""
    return _ledger(wh).select(
        "file_name", "doc_line", "modified_at", "ingested_at", F.col(BATCH).alias("batch_id"), "valid"
    )


def bronze_rows(wh: Warehouse) -> DataFrame:
    """All Bronze rows with their lineage (and ``doc_line`` where known)."""
    return wh.read(*BRONZE_ROWS).select(*reg.BRONZE_ROW_COLUMNS, "doc_line")


# ------------------------------------------------------------ Silver and quality


def rebuild_silver(wh: Warehouse, bronze: DataFrame, ctx: RunContext) -> DataFrame:
    return wh.replace_parts(reg.silver(bronze, ctx), *SILVER, reg.silver_key()).read(wh.spark)


def refresh_silver(wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Bring Silver up to all Bronze batches, whichever run or stream landed them.

    The first run builds it; later runs merge the batches that its log doesn't name.  A stop between the merge and the log is
    harmless, as merging the same rows again changes nothing.
    """
    merged = {r[0] for r in wh.read_or_empty(*MERGED, f"{BATCH} string").select(BATCH).collect()}
    pending = sorted(set(wh.batches(*BRONZE_ROWS, BATCH)) - merged)
    if not wh.exists(*SILVER):
        silver = rebuild_silver(wh, bronze_rows(wh), ctx)
    else:
        silver = upsert_silver(wh, rows_of(wh, pending) if pending else None, ctx)
    if pending:
        merge = uuid.uuid4().hex
        marks = wh.spark.createDataFrame([(b,) for b in pending], f"{BATCH} string")
        wh.append_batch(marks.select(BATCH, ctx.now_col().alias("merged_at"), F.lit(merge).alias("merge_id")), *MERGED, "merge_id", merge)
    return silver


@dataclass(frozen=True)
class SilverChange:
    """Silver before and after a merge, and the parts that it rewrote."""

    before: Parts | None
    after: Parts
    touched: set[int]


def fold_into_silver(wh: Warehouse, new_rows: DataFrame, ctx: RunContext) -> SilverChange:
    """Fold new Bronze rows into the stored Silver table by vehicle key; only parts that hold one of their keys are read and rewritten."""
    if store_vehicles(wh, ctx):
        merged = reg.merge_silver(wh.read(*SILVER), new_rows, ctx)
        after = wh.replace_parts(merged, *SILVER, reg.silver_key())
        return SilverChange(None, after, set(after.folders))
    before = wh.parts(*SILVER)
    if before is None:
        stored = wh.read(*SILVER) if wh.exists(*SILVER) else None
        merged = reg.silver(new_rows, ctx) if stored is None else reg.merge_silver(stored, new_rows, ctx)
        after = wh.replace_parts(merged, *SILVER, reg.silver_key())
        return SilverChange(None, after, set(after.folders))
    typed = reg.typed_rows(new_rows, ctx).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One number for each part at most.
        touched = {r[0] for r in typed.select(before.of(reg.silver_key())).distinct().collect()}
        if not touched:
            return SilverChange(before, before, touched)
        merged = reg.merge_typed(before.read(wh.spark, touched), typed, ctx)
        return SilverChange(before, wh.replace_parts(merged, *SILVER, reg.silver_key(), only=touched), touched)
    finally:
        typed.unpersist()


def upsert_silver(wh: Warehouse, new_rows: DataFrame | None, ctx: RunContext) -> DataFrame:
    """The stored Silver table with new Bronze rows folded in (unchanged when there are none)."""
    if new_rows is None:
        store_vehicles(wh, ctx)
        return wh.read(*SILVER)
    return fold_into_silver(wh, new_rows, ctx).after.read(wh.spark)


# So many entries of vehicles are merged into one, and so many of these again.
MERGED_AT = 32
STATE = "entries array<struct<number int, level int>>, silver_version string, in_silver boolean"


def _summary_state(wh: Warehouse) -> Row:
    """Which entries of vehicles the totals count, which version of Silver these know, and whether Silver has them all."""
    stored = wh.read(*MODEL_TOTALS).where("entries IS NOT NULL").select("entries", "silver_version", "in_silver").first() if wh.exists(*MODEL_TOTALS) else None
    return stored or Row(entries=[], silver_version=None, in_silver=True)


def _store_totals(wh: Warehouse, totals: DataFrame, *state: Any) -> DataFrame:
    """Replace the totals together with the state that they are of, which is a row of its own."""
    row = wh.spark.createDataFrame([state], STATE)
    return wh.replace(totals.unionByName(row, allowMissingColumns=True), *MODEL_TOTALS).where("entries IS NULL")


def _vehicles(wh: Warehouse, like: DataFrame, entries: list[Row]) -> DataFrame:
    return wh.read_entries(*VEHICLES, like.schema, reg.VEHICLE, [e.number for e in entries])


def update_make_performance(wh: Warehouse, new_rows: DataFrame, ctx: RunContext) -> DataFrame:
    """Bring the stored make performance up to date with new Bronze rows, from totals per make, model and year.

    Vehicles that the rows add or change are stored as a new entry; what changed is taken out of the totals as it was and
    added as it is.  So a batch writes and shuffles no more than its own rows, however many vehicles are stored.  An entry
    counts once the totals name it, so a stopped batch can be repeated.  ``store_vehicles`` brings Silver up to date.
    """
    state, version = _summary_state(wh), wh.current_version(*SILVER)
    typed = reg.typed_rows(new_rows, ctx)
    if version != state.silver_version:
        typed = typed.unionByName(reg.typed_again(wh.read(*SILVER), ctx))
    # Dealt out as the stored vehicles are, so that neither the joins nor the write shuffle them again.
    latest = reg.latest_vehicles(typed).repartition(BUCKETS, reg.VEHICLE).persist(StorageLevel.MEMORY_AND_DISK)
    entries = list(state.entries)
    newer = reg.newer_vehicles(latest, _vehicles(wh, latest, entries) if entries else latest.limit(0)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not newer.isEmpty():
            entries = _merged(wh, latest, [*entries, Row(number=wh.append_entry(newer.select(*latest.columns), *VEHICLES, reg.VEHICLE), level=0)])
        totals = reg.model_totals(newer)
        if state.entries:
            kept = wh.read(*MODEL_TOTALS).where("entries IS NULL")
            totals = reg.changed_totals(kept, newer.where("was IS NOT NULL").select("was.*"), newer)
        totals = _store_totals(wh, totals, entries, version, state.in_silver and entries == state.entries)
    finally:
        newer.unpersist()
        latest.unpersist()
    return wh.replace(reg.performance_of(totals), *MAKE_PERFORMANCE)


def _merged(wh: Warehouse, like: DataFrame, entries: list[Row]) -> list[Row]:
    """The entries, of which the newest are merged into one when there are many of their level."""
    level = entries[-1].level
    many = [e for e in entries if e.level == level]
    if len(many) < MERGED_AT:
        return entries
    one = wh.append_entry(keep_latest(_vehicles(wh, like, many), F.col(reg.VEHICLE), reg.LATEST_FIRST).select(*like.columns), *VEHICLES, reg.VEHICLE)
    return _merged(wh, like, [*entries[: -len(many)], Row(number=one, level=level + 1)])


def store_vehicles(wh: Warehouse, ctx: RunContext) -> bool:
    """Bring the stored Silver table up to the vehicles that make performance counts; returns whether it lacked any."""
    state = _summary_state(wh)
    if state.in_silver:
        return False
    like = reg.latest_vehicles(reg.typed_rows(wh.spark.createDataFrame([], BRONZE_SCHEMA), ctx))
    rows = _vehicles(wh, like, state.entries).select(*like.columns).withColumn("silver_created_at", ctx.now_col())
    if wh.current_version(*SILVER) != state.silver_version:
        rows = rows.drop(reg.VEHICLE).unionByName(reg.typed_again(wh.read(*SILVER), ctx))
        rows = reg.latest_vehicles(rows)
    else:
        rows = keep_latest(rows, F.col(reg.VEHICLE), reg.LATEST_FIRST)
    # Buckets are dealt out by the same hash as Silver's parts, so each task writes one part.
    known = wh.replace_parts(rows.select(*reg.SILVER_COLUMNS), *SILVER, reg.silver_key()).version
    _store_totals(wh, wh.read(*MODEL_TOTALS).where("entries IS NULL").drop("entries", "silver_version", "in_silver"), state.entries, known, True)
    return True


def quarantine_superseded(wh: Warehouse, bronze: DataFrame) -> DataFrame:
    return wh.replace(reg.superseded_rows(bronze), *SUPERSEDED)


def run_quality(wh: Warehouse, silver: DataFrame, ctx: RunContext) -> tuple[DataFrame, DataFrame]:
    """Replace the rejects table and append this run's nine results to the quality log.

    A failing check is recorded, never raised: later stages still run.
    """
    results = reg.quality_results(silver, ctx)
    rejected, _ = concurrently(
        lambda: wh.replace(reg.rejects(silver, ctx), *REJECTS),
        lambda: _log_run(wh, results, DQ_RESULTS, ctx),
    )
    logged = wh.read(*DQ_RESULTS).where(F.col(RUN) == ctx.run_id).drop(RUN)
    return rejected, logged


def raise_alert(wh: Warehouse, results: DataFrame, ctx: RunContext, minutes: int = 15) -> DataFrame:
    """Append the failure alert (zero or one row) for this run to the alert log."""
    from stratum.operators.quality import failure_alert

    alert = failure_alert(results, ctx, minutes)
    _log_run(wh, alert, DQ_ALERTS, ctx)
    return alert


# ------------------------------------------------------------ Gold


@dataclass(frozen=True)
class Gold:
    dim_location: DataFrame
    dim_make_model: DataFrame
    dim_ev_type: DataFrame
    fact: DataFrame
    agg_state_year: DataFrame
    agg_make: DataFrame
    agg_type: DataFrame


def build_gold(wh: Warehouse, silver: DataFrame, ctx: RunContext) -> Gold:
    """Replace the three dimensions, the fact and the three aggregates."""
    return _gold(wh, silver, ctx, lambda: wh.replace_parts(reg.fact(silver, ctx), *FACT, FACT_KEY))


def upsert_gold(wh: Warehouse, change: SilverChange, ctx: RunContext) -> Gold:
    """Bring the stored star schema up to date after a merge into Silver.

    The fact lies in the same parts as Silver, because a fact's id is its vehicle's key there.  So the facts of rewritten
    parts are made anew and all others stay.  Dimensions and aggregates, which are far smaller, are replaced; members that
    Silver no longer has go.  After a stop, merging the same rows again touches the same parts.
    """
    stored = wh.parts(*FACT)
    whole = stored is None or change.before is None or stored.count != change.after.count
    only = None if whole else change.touched
    rows = reg.fact(change.after.read(wh.spark, only), ctx)
    return _gold(wh, change.after.read(wh.spark), ctx, lambda: wh.replace_parts(rows, *FACT, FACT_KEY, change.after.count, only))


def _gold(wh: Warehouse, silver: DataFrame, ctx: RunContext, store_fact: Callable[[], Parts]) -> Gold:
    """Aggregates are computed from the stored dimensions and fact, so each stage starts from a short plan."""
    loc, mm, et, stored = concurrently(
        lambda: wh.replace(reg.dim_location(silver, ctx), *DIM_LOCATION),
        lambda: wh.replace(reg.dim_make_model(silver, ctx), *DIM_MAKE_MODEL),
        lambda: wh.replace(reg.dim_ev_type(silver, ctx), *DIM_EV_TYPE),
        store_fact,
    )
    fact = stored.read(wh.spark)
    asy, am, at = concurrently(
        lambda: wh.replace(reg.agg_state_year(fact, loc, mm, ctx), *AGG_STATE_YEAR),
        lambda: wh.replace(reg.agg_make(fact, mm, ctx), *AGG_MAKE),
        lambda: wh.replace(reg.agg_type(fact, et, ctx), *AGG_TYPE),
    )
    return Gold(loc, mm, et, fact, asy, am, at)


def publish_views(wh: Warehouse, names: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """Publish the business, shared and semantic views over the stored Gold tables, or only those named.

    Returns ``(view name, qualified catalog name)`` in publishing order.
    """
    specs = views.view_specs(wh.database("gold"), wh.database("shared"), wh.database("semantic"))
    layer_of = {wh.database("gold"): "gold", wh.database("shared"): "shared", wh.database("semantic"): "semantic"}
    published = []
    for spec in specs:
        if names and spec.name not in names:
            continue
        layer = layer_of[spec.layer]
        wh.publish_view(layer, spec.name.lower(), spec.sql, spec.description)
        published.append((spec.name, wh.qualified(layer, spec.name.lower())))
    return published


def refresh_make_performance(wh: Warehouse) -> DataFrame:
    """Recompute make performance from the stored fact and make/model dimension and replace it."""
    return wh.replace(reg.make_performance(wh.read(*FACT), wh.read(*DIM_MAKE_MODEL)), *MAKE_PERFORMANCE)


# ------------------------------------------------------------ audit and orchestration

AUDITED = [
    ("BRONZE", "BRONZE_EV_SOURCE_DOCUMENT", BRONZE_DOCUMENTS),
    ("BRONZE", "BRONZE_EV_RAW_ROWS", BRONZE_ROWS),
    ("SILVER", "SILVER_EV_CLEAN", SILVER),
    ("SILVER", "SILVER_EV_REJECTS", REJECTS),
    ("GOLD", "FACT_EV_REGISTRATIONS", FACT),
    ("GOLD", "AGG_EV_BY_STATE_YEAR", AGG_STATE_YEAR),
    ("GOLD", "AGG_EV_BY_MAKE", AGG_MAKE),
    ("GOLD", "AGG_EV_TYPE_SUMMARY", AGG_TYPE),
]


def audit_run(wh: Warehouse, ctx: RunContext, status: str = "SUCCESS", notes: str | None = None) -> DataFrame:
    """Append the eight layer counts of this run, then its header row (written last)."""
    counts = audit_counts([(layer, obj, wh.read(*table)) for layer, obj, table in AUDITED], ctx.run_id, ctx.now_col())
    wh.append_batch(counts, *LAYER_AUDIT, RUN, ctx.run_id)
    write_header(wh, ctx, status, notes)
    stored = wh.read(*LAYER_AUDIT).where(F.col(RUN) == ctx.run_id)
    return stored.select(RUN, "layer_name", "object_name", "row_count", "audit_timestamp", "audit_notes")


def write_header(wh: Warehouse, ctx: RunContext, status: str, notes: str | None = None) -> None:
    """Append the run's header row: when it ran, why, and how it ended."""
    header = wh.spark.range(1).select(
        F.lit(ctx.pipeline_name).alias("pipeline_name"),
        ctx.now_col().alias("run_timestamp"),
        F.lit(status).alias("run_status"),
        F.lit(ctx.trigger_type).alias("run_trigger_type"),
        F.lit(ctx.source_name).alias("source_name"),
        F.lit(notes).cast("string").alias("run_notes"),
        F.lit(ctx.run_id).alias(RUN),
    )
    wh.append_batch(header, *RUN_AUDIT, RUN, ctx.run_id)


def run_outcomes(wh: Warehouse) -> DataFrame:
    """Each stored run: how it ended, and its row counts of Bronze, Silver, rejects and facts, NULL if it recorded none."""
    recorded = wh.read_or_empty(*LAYER_AUDIT, "run_id string, object_name string, row_count bigint")
    names = {"bronze_raw_rows": "BRONZE_EV_RAW_ROWS", "silver_clean_rows": "SILVER_EV_CLEAN", "silver_reject_rows": "SILVER_EV_REJECTS", "gold_fact_rows": "FACT_EV_REGISTRATIONS"}
    counts = recorded.groupBy(RUN).agg(*(F.max(F.when(F.col("object_name") == obj, F.col("row_count"))).alias(name) for name, obj in names.items()))
    return wh.read(*RUN_AUDIT).select(RUN, "run_status").join(counts, RUN, "left")


def write_heartbeat(wh: Warehouse, ctx: RunContext, task: str = "TASK_PIPELINE_HEARTBEAT") -> DataFrame:
    """Append one row to the task log, which shows that scheduled work is alive, and return it."""
    batch = uuid.uuid4().hex
    beat = wh.spark.range(1).select(
        F.lit(batch).alias("task_run_id"), F.lit(task).alias("task_name"), ctx.now_col().alias("task_timestamp"),
        F.lit("SUCCESS").alias("task_status"), F.lit("scheduled heartbeat").alias("task_notes"), F.lit(batch).alias("batch"),
    )
    wh.append_batch(beat, *HEARTBEATS, "batch", batch)
    return wh.read_batch(*HEARTBEATS, "batch", batch).drop("batch")


def run_full_refresh(wh: Warehouse, landed: DataFrame, ctx: RunContext, prior_rows: DataFrame | None = None) -> DataFrame:
    """Landed files to Gold, views and audit; returns this run's eight audit rows.

    ``prior_rows`` (Bronze rows landed before the warehouse existed) are
    adopted once.  Silver is built from all Bronze rows on the first run and
    merged with new rows afterwards.  A run that fails leaves a header with the
    status ``FAILED`` and still raises; run it again under a new run id.
    """
    try:
        return _refresh(wh, landed, ctx, prior_rows)
    except Exception as error:
        write_header(wh, ctx, "FAILED", f"{type(error).__name__}: {error}"[:500])
        raise


def _refresh(wh: Warehouse, landed: DataFrame, ctx: RunContext, prior_rows: DataFrame | None) -> DataFrame:
    if prior_rows is not None and not wh.exists(*BRONZE_ROWS):
        bootstrap_bronze_rows(wh, prior_rows)
    ingested = ingest_documents(wh, landed, ctx)
    silver = refresh_silver(wh, ctx)
    run_quality(wh, silver, ctx)
    build_gold(wh, silver, ctx)
    concurrently(lambda: publish_views(wh), lambda: refresh_make_performance(wh))
    return audit_run(wh, ctx, notes=f"ingested {ingested.documents} new documents")
