"""Reference SQL (DuckDB dialect) stating what the registration jobs return.

Each ``.sql`` file here is one SELECT named for what it computes.  It may read
the source tables (``ev_bronze_rows``, ``ev_landed_docs`` and the logs) and
relations defined by other files; ``statement(name)`` prefixes the ones it
needs as CTEs.  Tests run these statements with DuckDB over the same Parquet
tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

DEPENDS: dict[str, list[str]] = {
    "typed_rows": [],
    "silver": ["typed_rows"],
    "reject_rows": ["silver"],
    "fact": ["silver"],
    "dim_location": ["silver"],
    "dim_make_model": ["silver"],
    "dim_ev_type": ["silver"],
    "registration_star": ["fact", "dim_location", "dim_make_model"],
    "agg_state_year": ["registration_star"],
    "agg_make": ["fact", "dim_make_model"],
    "agg_type": ["fact", "dim_ev_type"],
    "state_performance": ["fact", "dim_location"],
    "market_share": ["agg_make"],
    "adoption_summary": ["agg_state_year"],
    "type_insights": ["agg_type"],
    "semantic_adoption": ["adoption_summary"],
    "semantic_make": ["market_share"],
    "semantic_state": ["state_performance"],
    "semantic_type": ["type_insights"],
    "major_makes": ["market_share"],
    "major_makes_semantic": ["semantic_make"],
    "recent_adoption": ["semantic_adoption"],
    "top_shared_makes": ["market_share"],
    "type_performance_sorted": ["semantic_type"],
    "top_state_years": ["agg_state_year"],
    "bronze_projection": [],
    "make_distribution": ["bronze_projection"],
    "year_distribution": ["bronze_projection"],
    "type_distribution": ["bronze_projection"],
    "state_distribution": ["bronze_projection"],
    "top_cities": ["bronze_projection"],
    "range_stats": ["bronze_projection"],
    "bronze_duplicates": ["bronze_projection"],
    "silver_duplicates": ["silver"],
    "reject_summary": ["reject_rows"],
    "silver_null_profile": ["silver"],
    "bronze_null_profile": [],
    "quality_run": ["silver"],
    "prededup_quality_checks": ["typed_rows"],
    "dim_key_collisions": ["dim_location", "dim_make_model", "dim_ev_type"],
    "layer_invariant_check": ["silver", "reject_rows", "fact"],
    "unmatched_type_facts": ["fact", "dim_ev_type"],
    "row_counts": ["silver", "reject_rows", "fact", "dim_location", "dim_make_model", "dim_ev_type"],
    "dq_failure_alert": [],
    "dq_report": [],
    "heartbeat_report": [],
    "alert_report": [],
    "latest_run": [],
    "audit_report": ["latest_run"],
    "reconcile_run": ["latest_run"],
    "reconcile_all": [],
    "file_manifest": [],
    "landed_file_validation": [],
    "raw_row_preview": [],
    "superseded_rows": [],
    "adoption_growth": ["silver"],
    "load_trace": ["silver"],
    "dq_check_trend": [],
    "data_freshness": [],
    "utility_registrations": ["fact", "dim_location"],
}


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def statement(name: str) -> str:
    """The runnable statement for ``name``: its SELECT with every relation it reads as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in DEPENDS[n]:
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{text(n)}\n)" for n in order[:-1]]
    body = text(name)
    return (f"WITH {', '.join(ctes)}\n{body}" if ctes else body)
