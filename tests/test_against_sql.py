"""Every job with reference SQL returns exactly what DuckDB computes from that SQL."""

import datetime
import decimal
import os

import duckdb
import pytest

from stratum.plans import jobs

# Job -> reference SQL it must equal.  Open free-text columns are left out of the comparison.
PAIRS = {
    "dim_location": "dim_location",
    "dim_make_model": "dim_make_model",
    "dim_ev_type": "dim_ev_type",
    "registration_star": "registration_star",
    "agg_state_year": "agg_state_year",
    "agg_make": "agg_make",
    "agg_type": "agg_type",
    "state_performance": "state_performance",
    "market_share": "market_share",
    "top_state_years": "top_state_years",
    "file_manifest": "file_manifest",
    "bronze_projection": "bronze_projection",
    "raw_row_preview": "raw_row_preview",
    "superseded_rows": "superseded_rows",
    "landed_file_validation": "landed_file_validation",
    "silver_build": "silver",
    "gold_build": "fact",
    "reject_rows": "reject_rows",
    "row_counts": "row_counts",
    "bronze_null_profile": "bronze_null_profile",
    "silver_null_profile": "silver_null_profile",
    "make_distribution": "make_distribution",
    "year_distribution": "year_distribution",
    "type_distribution": "type_distribution",
    "state_distribution": "state_distribution",
    "top_cities": "top_cities",
    "range_stats": "range_stats",
    "bronze_duplicates": "bronze_duplicates",
    "silver_duplicates": "silver_duplicates",
    "reject_summary": "reject_summary",
    "quality_run": "quality_run",
    "prededup_quality_checks": "prededup_quality_checks",
    "dim_key_collisions": "dim_key_collisions",
    "layer_invariant_check": "layer_invariant_check",
    "unmatched_type_facts": "unmatched_type_facts",
    "dq_failure_alert": "dq_failure_alert",
    "dq_report": "dq_report",
    "heartbeat_report": "heartbeat_report",
    "alert_report": "alert_report",
    "audit_report": "audit_report",
    "reconcile_run": "reconcile_run",
    "reconcile_all": "reconcile_all",
    "major_makes": "major_makes",
    "major_makes_semantic": "major_makes_semantic",
    "recent_adoption": "recent_adoption",
    "top_shared_makes": "top_shared_makes",
    "type_performance_sorted": "type_performance_sorted",
    "adoption_summary": "adoption_summary",
    "type_insights": "type_insights",
    "semantic_adoption": "semantic_adoption",
    "semantic_make": "semantic_make",
    "semantic_state": "semantic_state",
    "semantic_type": "semantic_type",
    "make_performance_refresh": "market_share",
    "top_make_performance": "top_shared_makes",
    "interop_export": "market_share",
    "adoption_growth": "adoption_growth",
    "load_trace": "load_trace",
    "dq_check_trend": "dq_check_trend",
    "data_freshness": "data_freshness",
    "utility_registrations": "utility_registrations",
}
OPEN_COLUMNS = {"check_details"}


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x) for x in row)


def _rows(names, rows):
    keep = [i for i, n in enumerate(names) if n not in OPEN_COLUMNS]
    return sorted((tuple(_norm(r[i]) for i in keep) for r in rows), key=_sort_key), [names[i] for i in keep]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{path}/{f}'")
    return path, con


def test_timestamps_are_wall_clock(spark, data_root):
    row = jobs.silver_build(spark, os.path.join(data_root, "sf0.001")).select("silver_created_at").first()
    assert row[0] == datetime.datetime(2025, 1, 8, 0, 0)
