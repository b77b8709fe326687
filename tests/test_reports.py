"""Published views against reference SQL, and operators' reports against plain Python."""

import json
import os
from collections import defaultdict
from datetime import datetime

import duckdb
import pytest

from stratum.plans import jobs, pipeline
from stratum.plans import registrations as reg

VIEWS = {
    "VW_EV_ADOPTION_SUMMARY": "adoption_summary", "VW_EV_TOP_MAKES": "market_share",
    "VW_EV_STATE_PERFORMANCE": "state_performance", "VW_EV_TYPE_INSIGHTS": "type_insights",
    "SVW_EV_ADOPTION_SUMMARY": "adoption_summary", "SVW_EV_TOP_MAKES": "market_share",
    "SVW_EV_STATE_PERFORMANCE": "state_performance", "SVW_EV_TYPE_INSIGHTS": "type_insights",
    "SEM_EV_ADOPTION": "semantic_adoption", "SEM_EV_MAKE_PERFORMANCE": "semantic_make",
    "SEM_EV_STATE_PERFORMANCE": "semantic_state", "SEM_EV_TYPE_PERFORMANCE": "semantic_type",
}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _documents(spark, folder):
    for r in jobs.layers(spark, folder).landed.collect():
        try:
            yield r, json.loads(r.document), True
        except ValueError:
            yield r, None, False


def test_export_layout_check(spark, folder):
    expected = {}
    for r, document, valid in _documents(spark, folder):
        if not valid:
            continue
        found = document
        for name in ("meta", "view", "columns"):
            found = found.get(name) if isinstance(found, dict) else None
        names = [c.get("fieldName") if isinstance(c, dict) else None for c in found] if isinstance(found, list) else None
        wrong = None if names is None else [v for k, v in reg.DECLARED_FIELDS.items() if k >= len(names) or names[k] != v]
        expected[r.file_name, r.doc_line] = (None if wrong is None else not wrong, wrong)
    assert {(r.file_name, r.doc_line): (r.layout_ok, r.misplaced_fields) for r in jobs.export_layout_check(spark, folder).collect()} == expected


def test_ingest_ledger_report(spark, folder):
    early, late = datetime(2025, 1, 4), datetime(2025, 1, 8)
    expected = {(r.file_name, r.doc_line): (r.modified_at, early if r.modified_at < early else late, valid) for r, _, valid in _documents(spark, folder)}
    rows = jobs.ingest_ledger_report(spark, folder).collect()
    assert {(r.file_name, r.doc_line): (r.modified_at, r.ingested_at, r.valid) for r in rows} == expected and len(rows) == len(expected)
    batches = defaultdict(set)
    for r in rows:
        batches[r.batch_id].add(r.ingested_at)
    assert None not in batches and all(len(times) == 1 for times in batches.values())


def test_run_overview(spark, folder):
    headers, counted = {}, defaultdict(set)
    least = lambda h: tuple((v is not None, v) for v in h)
    for r in spark.read.parquet(f"{folder}/run_audit.parquet").collect():
        header = (r.run_timestamp, r.run_status, r.run_trigger_type)
        headers[r.run_id] = max(headers.get(r.run_id, header), header, key=least)
    for r in spark.read.parquet(f"{folder}/layer_audit.parquet").collect():
        counted[r.run_id] |= {r.object_name} & {name for _, name, _ in pipeline.AUDITED}
    runs = [(run, *headers.get(run, (None,) * 3), len(counted[run]), len(counted[run]) == 8) for run in headers.keys() | counted.keys()]
    runs.sort(key=lambda r: r[0])
    runs.sort(key=lambda r: r[1] or datetime.max, reverse=True)
    names = ["run_id", "run_timestamp", "run_status", "run_trigger_type", "counted_objects", "all_counted"]
    found = jobs.run_overview(spark, folder).orderBy("position").collect()
    assert [tuple(r[c] for c in names) for r in found] == runs
    assert [r.position for r in found] == list(range(1, len(runs) + 1))


def test_pipeline_heartbeat(spark, folder):
    row, = jobs.pipeline_heartbeat(spark, folder).collect()
    known = {r.task_run_id for r in spark.read.parquet(f"{folder}/task_heartbeats.parquet").collect()}
    assert row.task_run_id and row.task_run_id not in known
    assert (row.task_name, row.task_timestamp, row.task_status) == ("TASK_PIPELINE_HEARTBEAT", datetime(2025, 1, 1), "SUCCESS")
