"""Stored-table pipeline: reruns, merges, audits and streaming restarts against batch results."""

import json
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.plans import jobs, pipeline
from stratum.plans import registrations as reg
from stratum.sources.tables import Warehouse
from stratum.streaming import summary

NOW = datetime(2025, 1, 8)


def _tables(spark, data_root, name):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))


def _sorted(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_full_refresh_twice_is_stable(spark, data_root, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t1_")
    landed = _tables(spark, data_root, "ev_landed_docs")
    prior = _tables(spark, data_root, "ev_bronze_rows")
    first = {r.object_name: r.row_count for r in pipeline.run_full_refresh(wh, landed, RunContext(NOW, "run-1"), prior).collect()}
    second = {r.object_name: r.row_count for r in pipeline.run_full_refresh(wh, landed, RunContext(NOW, "run-2"), prior).collect()}
    assert first == second
    assert len(first) == 8
    assert first["SILVER_EV_CLEAN"] == first["SILVER_EV_REJECTS"] + first["FACT_EV_REGISTRATIONS"]
    headers = pipeline.read_log(wh, pipeline.RUN_AUDIT)
    assert headers.count() == 2
    # The rerun of one run id replaces its own log rows.
    pipeline.run_full_refresh(wh, landed, RunContext(NOW, "run-2"), prior)
    assert pipeline.read_log(wh, pipeline.LAYER_AUDIT).count() == 16
    assert pipeline.read_log(wh, pipeline.DQ_RESULTS).count() == 18
    published = spark.table(wh.qualified("semantic", "sem_ev_make_performance"))
    assert published.count() == wh.read(*pipeline.AGG_MAKE).count()
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified('shared', 'svw_ev_top_makes')}").collect()
    assert any(r.col_name == "Comment" and r.data_type for r in described)


def test_upsert_equals_rebuild(spark, data_root, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t2_")
    ctx = RunContext(NOW, "upsert")
    bronze = _tables(spark, data_root, "ev_bronze_rows")
    pipeline.bootstrap_bronze_rows(wh, bronze)
    pipeline.rebuild_silver(wh, pipeline.bronze_rows(wh), ctx)
    ingested = pipeline.ingest_documents(wh, _tables(spark, data_root, "ev_landed_docs"), ctx)
    merged = pipeline.upsert_silver(wh, ingested.rows, ctx)
    rebuilt = reg.silver(pipeline.bronze_rows(wh), ctx)
    assert _sorted(merged) == _sorted(rebuilt)
    again = pipeline.ingest_documents(wh, _tables(spark, data_root, "ev_landed_docs"), ctx)
    assert again.rows is None
    assert _sorted(pipeline.upsert_silver(wh, again.rows, ctx)) == _sorted(merged)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_feed_turns_old_silver_into_new(spark, data_root, folder):
    lay = jobs.layers(spark, os.path.join(data_root, folder))
    business = [name for name, _, _ in reg.FIELDS]
    by_key = lambda df: {r[0]: tuple(r[1:]) for r in df.select(reg.silver_key(), *business).collect()}
    old, new = by_key(lay.silver), by_key(reg.merge_silver(lay.silver, lay.landed_rows, lay.ctx))
    feed = jobs.silver_change_feed(spark, os.path.join(data_root, folder)).collect()
    changed = {key: row for key, row in new.items() if old.get(key) != row}
    assert {r.vehicle_key: tuple(r[c] for c in business) for r in feed} == changed and len(feed) == len(changed) > 0
    for r in feed:
        before = old.get(r.vehicle_key)
        assert r.change_type == ("UPDATE" if before else "INSERT")
        assert r.changed_columns == (before and [c for c, a, b in zip(business, before, new[r.vehicle_key]) if a != b])


def _land_in_chunks(df, col, landing, chunks=3):
    times = sorted(r[0] for r in df.select(col).distinct().collect())
    cut = [times[len(times) * i // chunks] for i in range(1, chunks)]
    parts = [df.where(F.col(col) < cut[0])]
    parts += [df.where((F.col(col) >= lo) & (F.col(col) < hi)) for lo, hi in zip(cut, cut[1:])]
    parts.append(df.where(F.col(col) >= cut[-1]))
    return parts


def test_summary_stream_equals_batch(spark, data_root, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t4_")
    bronze = _tables(spark, data_root, "ev_bronze_rows")
    landing, ckpt = os.path.join(scratch, "landing2"), os.path.join(scratch, "ckpt2")
    parts = _land_in_chunks(bronze, "ingestion_timestamp", landing)
    parts[0].write.mode("append").parquet(landing)
    summary.start_summary_stream(wh, spark.readStream.schema(bronze.schema).parquet(landing), ckpt, available_now=True, clock=NOW).awaitTermination()
    beats = summary.heartbeats(wh).count()
    for p in parts[1:]:
        p.write.mode("append").parquet(landing)
    summary.start_summary_stream(wh, spark.readStream.schema(bronze.schema).option("maxFilesPerTrigger", 1).parquet(landing), ckpt, available_now=True, clock=NOW).awaitTermination()
    ctx = RunContext(NOW, "batch")
    silver = reg.silver(bronze, ctx)
    want = reg.make_performance(reg.fact(silver, ctx), reg.dim_make_model(silver, ctx))
    assert _sorted(wh.read(*pipeline.MAKE_PERFORMANCE)) == _sorted(want)
    hb = summary.heartbeats(wh)
    assert hb.count() > beats and hb.select("task_run_id").distinct().count() == hb.count()
    # Restarting with nothing new changes nothing and adds no heartbeat.
    n = hb.count()
    summary.start_summary_stream(wh, spark.readStream.schema(bronze.schema).parquet(landing), ckpt, available_now=True, clock=NOW).awaitTermination()
    assert summary.heartbeats(wh).count() == n


def test_summary_batches_of_incomplete_rows_huge_numbers_and_replays(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t5_")
    huge = 2**63 - 1

    def rows(k, *vehicles):
        # made-up registrations: vehicle id, make, range and price
        raw = [json.dumps([None] * 8 + ["V", "c", "t", "CA", "9", "2020", make, "m", "e", "y", reach, price, "1", vehicle]) for vehicle, make, reach, price in vehicles]
        schema = "raw_row string, row_index bigint, source_file_name string, ingestion_timestamp timestamp_ntz, load_id string"
        return spark.createDataFrame([(r, i, f"f{k}", datetime(2025, 1, 1 + k), f"l{k}") for i, r in enumerate(raw)], schema)

    batches = [
        rows(0, ("a", None, "1", "1"), (None, None, None, None)),
        rows(1, ("a", "X", str(2**53 + 1), str(huge)), ("b", "X", None, str(huge)), ("c", "Y", "7", None)),
        rows(2, ("b", "Y", "5", str(huge - 2)), ("c", None, "7", None)),
    ]
    seen = None
    for k, batch in enumerate(batches):
        seen = batch if seen is None else seen.union(batch)
        silver = reg.silver(seen, RunContext(NOW, "batch"))
        want = _sorted(reg.make_performance(reg.fact(silver, RunContext(NOW, "batch")), reg.dim_make_model(silver, RunContext(NOW, "batch"))))
        for _ in range(2):  # the second time as a replay
            summary.summary_batch(wh, batch, k, NOW)
            assert _sorted(wh.read(*pipeline.MAKE_PERFORMANCE)) == want
            assert summary.heartbeats(wh).count() == k + 1
    assert len(want) == 2


def test_a_merge_rewrites_only_the_parts_of_its_vehicles(spark, data_root, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "parts_")
    bronze, ctx = _tables(spark, data_root, "ev_bronze_rows"), RunContext(NOW, "parts")
    pipeline.rebuild_silver(wh, bronze, ctx)
    raw = [json.dumps([None] * 8 + ["V", "c", "t", "CA", "9", "2020", "M", "m", "e", "y", "1", "1", "1", "made-up vehicle"])]
    schema = "raw_row string, row_index bigint, source_file_name string, ingestion_timestamp timestamp_ntz, load_id string"
    new = spark.createDataFrame([(r, 0, "f", datetime(2025, 1, 7), "l") for r in raw], schema)
    change = pipeline.fold_into_silver(wh, new, ctx)
    moved = {k for k in change.after.folders if change.after.folders[k] != change.before.folders.get(k)}
    assert moved == change.touched and len(moved) == 1 < len(change.after.folders)
    want = _sorted(reg.silver(bronze.select(*new.columns).union(new), ctx))
    assert _sorted(wh.read(*pipeline.SILVER)) == want
    assert _sorted(spark.table(wh.qualified(*pipeline.SILVER)).drop("part")) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_folding_into_gold_equals_a_rebuild(spark, data_root, scratch, folder):
    lay = jobs.layers(spark, os.path.join(data_root, folder))
    one, two = (Warehouse(spark, os.path.join(scratch, name), f"gold_{name}_{folder.replace('.', '_')}_") for name in ("folded", "rebuilt"))
    pipeline.build_gold(one, pipeline.rebuild_silver(one, lay.bronze, lay.ctx), lay.ctx)
    # The newest row of one vehicle lacks its make, so it must lose its fact.
    known = one.read(*pipeline.FACT).orderBy("vehicle_registration_id").first()[0]
    raw = json.dumps([None] * 8 + ["V", "c", "t", "CA", "9", "2020", None, "m", "e", "y", "1", "1", "1", known])
    landed = lay.landed_rows.union(spark.createDataFrame([(raw, 10**6, "made-up file", NOW, "made-up load", 0)], lay.landed_rows.schema))
    folded = pipeline.upsert_gold(one, pipeline.fold_into_silver(one, landed, lay.ctx), lay.ctx)
    whole = pipeline.build_gold(two, reg.merge_silver(lay.silver, landed, lay.ctx), lay.ctx)
    for table in ("fact", "dim_location", "dim_make_model", "dim_ev_type", "agg_state_year", "agg_make", "agg_type"):
        assert _sorted(getattr(folded, table)) == _sorted(getattr(whole, table)), table
    assert folded.fact.where(F.col("vehicle_registration_id") == known).isEmpty()
    assert _sorted(spark.table(one.qualified(*pipeline.FACT)).drop("part")) == _sorted(whole.fact)


def test_a_replaced_table_is_never_missing(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "switch_")
    wh.replace(spark.range(0), "gold", "numbers")
    name, seen, done = wh.qualified("gold", "numbers"), [], threading.Event()

    def look():
        while not done.is_set():
            seen.append(spark.table(name).count())

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(look)
        for k in range(1, 11):
            wh.replace(spark.range(k), "gold", "numbers")
        done.set()
        reader.result()
    assert spark.table(name).count() == 10 and seen == sorted(seen)
    wh.replace(spark.range(3).selectExpr("id AS other"), "gold", "numbers")
    assert spark.table(name).columns == ["other"]


def test_only_expired_versions_of_this_run_are_removed(spark, scratch):
    root, table = os.path.join(scratch, "wh"), ("gold", "numbers")
    earlier, wh = Warehouse(spark, root, "expired_"), Warehouse(spark, root, "expired_")
    for day, writer in ((1, earlier), (2, wh), (3, wh), (4, wh)):
        writer.replace(spark.range(day), *table, written_at=datetime(2025, 1, day))
    clean = lambda do: [v.written_at.day for v in do(*table, now=datetime(2025, 1, 5), retention=timedelta(days=1))]
    assert clean(wh.expired_versions) == [1, 2]
    assert clean(wh.remove_expired) == [2] and clean(wh.remove_expired) == []
    assert [v.written_at.day for v in wh.versions(*table)] == [1, 3, 4]
    assert wh.read(*table).count() == spark.table(wh.qualified(*table)).count() == 4


def test_a_fixed_file_names_the_current_snapshot(spark, scratch):
    from stratum.sources.tables import export_snapshot, read_snapshot

    path = os.path.join(scratch, "export")
    export_snapshot(spark.range(3), path)
    export_snapshot(spark.range(5), path)
    with open(os.path.join(path, "current.txt")) as current:
        assert spark.read.parquet(os.path.join(path, current.read().strip())).count() == 5
    assert read_snapshot(spark, path).count() == 5


def test_committed_batches_are_skipped(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "t6_")
    df = spark.range(4).withColumn("run_id", F.lit("r1"))
    assert wh.append_batch(df, "monitoring", "log", "run_id", "r1")
    assert not wh.append_batch(df, "monitoring", "log", "run_id", "r1")
    assert wh.append_batch(spark.range(2).withColumn("run_id", F.lit("r:2")), "monitoring", "log", "run_id", "r:2")
    assert not wh.has_batch("monitoring", "log", "run_id", "r3")
    assert wh.read("monitoring", "log").count() == 6
    assert spark.table(wh.qualified("monitoring", "log")).count() == 6


def _documents(spark, names):
    # made-up export documents of two vehicles each
    row = lambda name, k: [None] * 8 + ["V", "c", "t", "CA", "9", "2020", "M", "m", "e", "y", "10", "0", "1", f"{name}-{k}", None, None, "53033005600.00"]
    docs = [(n, 0, datetime(2025, 1, 2), json.dumps({"data": [row(n, 0), row(n, 1)]})) for n in names]
    return spark.createDataFrame(docs, "file_name string, doc_line int, modified_at timestamp_ntz, document string")


@pytest.mark.parametrize("table", ["INGEST_LEDGER", "BRONZE_ROWS", "FINISHED", "SILVER", "MERGED", "FACT"])
def test_refresh_stopped_after_any_write_loses_and_repeats_nothing(spark, scratch, monkeypatch, table):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), f"stop_{table.lower()}_")
    pipeline.run_full_refresh(wh, _documents(spark, "a"), RunContext(NOW, "first"))
    stop_after = getattr(pipeline, table)
    with monkeypatch.context() as patch:
        for name in ("append_batch", "replace", "replace_parts"):
            def write(self, df, layer, table_name, *rest, original=getattr(Warehouse, name), **more):
                written = original(self, df, layer, table_name, *rest, **more)
                if (layer, table_name) == stop_after:
                    raise RuntimeError("stopped")
                return written

            patch.setattr(Warehouse, name, write)
        with pytest.raises(RuntimeError):
            pipeline.run_full_refresh(wh, _documents(spark, "ab"), RunContext(NOW, "second"))
    pipeline.run_full_refresh(wh, _documents(spark, "abc"), RunContext(NOW, "third"))
    ids = lambda df: sorted(r.dol_vehicle_id for r in df.collect())
    assert pipeline.bronze_rows(wh).count() == 6
    assert ids(wh.read(*pipeline.SILVER)) == ["a-0", "a-1", "b-0", "b-1", "c-0", "c-1"]
    headers = {r.run_id: r.run_status for r in spark.table(wh.qualified(*pipeline.RUN_AUDIT)).collect()}
    assert headers == {"first": "SUCCESS", "second": "FAILED", "third": "SUCCESS"}
    outcomes = {r.run_id: (r.bronze_raw_rows, r.silver_clean_rows, r.silver_reject_rows, r.gold_fact_rows) for r in pipeline.run_outcomes(wh).collect()}
    assert outcomes == {"first": (2, 2, 0, 2), "second": (None,) * 4, "third": (6, 6, 0, 6)}
    for stored in (pipeline.BRONZE_ROWS, pipeline.INGEST_LEDGER, pipeline.DQ_RESULTS, pipeline.LAYER_AUDIT):
        assert spark.table(wh.qualified(*stored)).count() == wh.read(*stored).count() > 0


def _landed(spark, files, day=2):
    # made-up landing files: the names of each file's documents, in order; "!" is a truncated one
    docs = [(f, i, datetime(2025, 1, day), "{" if n == "!" else json.dumps({"data": [[n, 0], [n, 1]]})) for f, names in files.items() for i, n in enumerate(names)]
    return spark.createDataFrame(docs, "file_name string, doc_line int, modified_at timestamp_ntz, document string")


def test_changed_files_land_only_what_is_new(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), "changed_")
    runs = [
        ({"f": "a", "g": "b"}, ["a", "b"], 2),
        ({"f": "ac", "g": "d"}, ["a", "b", "c", "d"], 2),  # one file has grown, the other was replaced
        ({"f": "ac", "g": "d"}, ["a", "b", "c", "d"], 0),  # both were touched
        ({"f": "ac", "g": "b!"}, ["a", "b", "c", "d"], 1),  # an earlier document is back, with a broken one
        ({"f": "ca"}, ["a", "a", "b", "c", "c", "d"], 2),  # the same documents at other places
    ]
    for k, (files, stored, new) in enumerate(runs):
        result = pipeline.ingest_documents(wh, _landed(spark, files, k + 2), RunContext(NOW, f"run-{k}"))
        rows = sorted(json.loads(r.raw_row)[0] for r in pipeline.bronze_rows(wh).collect())
        assert (result.documents, rows) == (new, sorted(stored * 2))
    assert wh.read(*pipeline.QUARANTINE).count() == 1


@pytest.mark.parametrize("table", ["INGEST_LEDGER", "BRONZE_ROWS", "QUARANTINE"])
def test_a_document_archived_after_a_stop_keeps_no_other_back(spark, scratch, monkeypatch, table):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), f"archived_{table.lower()}_")
    with monkeypatch.context() as patch:
        def write(self, df, layer, name, *rest, original=Warehouse.append_batch):
            original(self, df, layer, name, *rest)
            if (layer, name) == getattr(pipeline, table):
                raise RuntimeError("stopped")

        patch.setattr(Warehouse, "append_batch", write)
        with pytest.raises(RuntimeError):
            pipeline.ingest_documents(wh, _landed(spark, {"f": "a", "g": "b!"}), RunContext(NOW, "first"))
    names = lambda: sorted(json.loads(r.raw_row)[0] for r in pipeline.bronze_rows(wh).where("row_index = 0").collect())
    for k in range(2):
        pipeline.ingest_documents(wh, _landed(spark, {"g": "b!", "h": "c"}), RunContext(NOW, f"again-{k}"))
        lost = table == "INGEST_LEDGER"
        assert names() == (["b", "c"] if lost else ["a", "b", "c"])
        assert [r.file_name for r in pipeline.gone_documents(wh).collect()] == ["f"] * lost
        assert wh.read(*pipeline.QUARANTINE).count() == 1
    pipeline.ingest_documents(wh, _landed(spark, {"f": "a"}), RunContext(NOW, "back"))
    assert names() == ["a", "b", "c"] and pipeline.gone_documents(wh).isEmpty()
    assert pipeline.ingest_ledger(wh).count() == 4


def test_a_summary_batch_stores_only_its_own_vehicles(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(pipeline, "MERGED_AT", 3)
    wh, ctx = Warehouse(spark, os.path.join(scratch, "wh"), "own_"), RunContext(NOW, "own")
    bronze = _tables(spark, data_root, "ev_bronze_rows").select(*reg.BRONZE_ROW_COLUMNS)
    pipeline.rebuild_silver(wh, bronze.where("row_index % 2 = 0"), ctx)
    silver = wh.current_version(*pipeline.SILVER)
    summary.summary_batch(wh, bronze.where("row_index % 2 = 1"), 0, NOW)
    raw = [json.dumps([None] * 8 + ["V", "c", "t", "CA", "9", "2020", "M", "m", "e", "y", "1", "1", "1", f"made-up vehicle {k}"]) for k in range(3)]
    new = [spark.createDataFrame([(r, 0, "f", datetime(2025, 1, 7), "l")], pipeline.BRONZE_SCHEMA) for r in raw]
    summary.summary_batch(wh, new[0], 1, NOW)
    stored = spark.table(wh.qualified(*pipeline.VEHICLES))
    assert stored.where("entry = 2").count() == 1 and wh.current_version(*pipeline.SILVER) == silver
    summary.summary_batch(wh, new[1], 2, NOW)  # the third entry: all are merged into one
    assert len(pipeline._summary_state(wh).entries) == 1
    want = reg.silver(bronze.union(new[0]).union(new[1]), ctx)
    assert _sorted(wh.read(*pipeline.MAKE_PERFORMANCE)) == _sorted(reg.make_performance(reg.fact(want, ctx), reg.dim_make_model(want, ctx)))
    # The next merge into Silver takes the vehicles in.
    merged = pipeline.upsert_silver(wh, new[2], ctx)
    assert _sorted(merged) == _sorted(reg.silver(bronze.union(new[0]).union(new[1]).union(new[2]), ctx))
    assert not pipeline.store_vehicles(wh, ctx)
