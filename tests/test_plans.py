"""Physical-plan properties that keep the jobs fast at scale."""

import os
from datetime import datetime

from stratum.context import RunContext
from stratum.plans import jobs
from stratum.plans import registrations as reg

CTX = RunContext(now=datetime(2025, 1, 8), run_id="plan-test")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bronze(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "ev_bronze_rows.parquet"))


def test_silver_parses_once_and_limits_before_the_shuffle(spark, data_root):
    p = plan(reg.silver(bronze(spark, data_root), CTX))
    assert p.count("from_json(") == 2  # the two branches of one CASE, of which a row takes one
    assert p.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in p and "Partial" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_all_quality_rules_scan_once(spark, data_root):
    typed = reg.typed_rows(bronze(spark, data_root), CTX)
    p = plan(reg.quality_results(typed, CTX))
    assert p.count("FileScan parquet") == 1
    assert "partial_count" in p  # pre-aggregated before the shuffle
    assert not any(n in p for n in PYTHON_NODES)


def test_share_total_comes_from_the_aggregate(spark, data_root):
    p = plan(jobs.market_share(spark, os.path.join(data_root, "sf0.001")))
    assert p.count("FileScan parquet") == 2  # Silver for the facts and for the dimension, not again for the total
    assert p.count("from_json(") == 0  # Gold reads the materialized Silver, not the raw rows
    assert p.index("Window [") < p.index("Aggregate(")


def test_facts_are_aggregated_below_dimension_joins(spark, data_root):
    for job in (jobs.agg_state_year, jobs.agg_make, jobs.agg_type, jobs.state_performance):
        p = plan(job(spark, os.path.join(data_root, "sf0.001")))
        joins = p[p.index("Join [") :]
        assert "partial_sum(cast(electric_range" in joins
        assert "Expand" not in joins


def test_profiles_read_only_the_raw_row(spark, data_root):
    p = plan(jobs.bronze_null_profile(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<raw_row:string>" in p


def test_alert_filter_reaches_the_scan(spark, data_root):
    p = plan(jobs.dq_failure_alert(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(check_result), IsNotNull(check_timestamp), EqualTo(check_result,FAIL)" in p


def test_superseded_rows_pre_aggregate_copies(spark, data_root):
    p = plan(reg.superseded_rows(bronze(spark, data_root)))
    assert "partial_count" in p and "partial_max" in p
    assert "Window" not in p


def test_superseded_rows_are_not_grouped_by_their_text(spark, data_root):
    p = plan(reg.superseded_rows(bronze(spark, data_root)))
    # All rows but exact copies of a kept one.
    grouped = [line for line in p[p.index("Union") : p.index("Generate explode")].splitlines() if "Aggregate(" in line]
    assert grouped and not any("raw_row#" in line for line in grouped)
