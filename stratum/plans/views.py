"""Business, shared and semantic views over the Gold tables.

Business views drop bookkeeping columns; shared views are fixed column lists
handed to outside consumers (nothing is masked or filtered); semantic views
rename and round for readers and natural-language tools.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.measures import round2
from stratum.operators.dimensional import with_share

MEASURES = ["total_ev_registrations", "avg_electric_range", "avg_base_msrp"]


def adoption_summary(agg_state_year: DataFrame) -> DataFrame:
    return agg_state_year.select("state", "model_year", *MEASURES)


def top_makes(agg_make: DataFrame) -> DataFrame:
    """Every make with its share of all registrations (no limit despite the name)."""
    return with_share(agg_make.select("make", *MEASURES), "total_ev_registrations", "market_share_pct")


def type_insights(agg_type: DataFrame) -> DataFrame:
    return agg_type.select("electric_vehicle_type", "cafv_eligibility", *MEASURES)


# Column allow-lists of the shared views.
SHARED_COLUMNS = {
    "adoption": ["state", "model_year", "total_ev_registrations", "avg_electric_range", "avg_base_msrp"],
    "make": ["make", "total_ev_registrations", "avg_electric_range", "avg_base_msrp", "market_share_pct"],
    "state": ["state", "total_ev_registrations", "distinct_cities", "distinct_counties", "avg_electric_range", "avg_base_msrp"],
    "type": ["electric_vehicle_type", "cafv_eligibility", "total_ev_registrations", "avg_electric_range", "avg_base_msrp"],
}


def shared(view: DataFrame, allow: str) -> DataFrame:
    return view.select(*SHARED_COLUMNS[allow])


def _readable_averages() -> list:
    return [
        round2("avg_electric_range").alias("average_electric_range_miles"),
        round2("avg_base_msrp").alias("average_base_msrp_usd"),
    ]


def semantic_adoption(shared_adoption: DataFrame) -> DataFrame:
    return shared_adoption.select("state", "model_year", "total_ev_registrations", *_readable_averages())


def semantic_make(shared_make: DataFrame) -> DataFrame:
    return shared_make.select(
        "make",
        "total_ev_registrations",
        *_readable_averages(),
        round2("market_share_pct", 27).alias("market_share_percentage"),
    )


def semantic_state(shared_state: DataFrame) -> DataFrame:
    return shared_state.select(
        "state",
        "total_ev_registrations",
        F.col("distinct_cities").alias("total_cities_with_ev_registrations"),
        F.col("distinct_counties").alias("total_counties_with_ev_registrations"),
        *_readable_averages(),
    )


def semantic_type(shared_type: DataFrame) -> DataFrame:
    return shared_type.select("electric_vehicle_type", "cafv_eligibility", "total_ev_registrations", *_readable_averages())


def major_makes(top: DataFrame) -> DataFrame:
    """Makes whose rounded share is above 1 percent, largest share first."""
    return top.where(F.col("market_share_pct") > F.lit(1)).orderBy(F.col("market_share_pct").desc(), "make")


def major_makes_semantic(sem_make: DataFrame) -> DataFrame:
    """Makes whose rounded share is at least 1 percent, largest share first."""
    return sem_make.where(F.col("market_share_percentage") >= F.lit(1)).orderBy(
        F.col("market_share_percentage").desc(), "make"
    )


def recent_adoption(sem_adoption: DataFrame, first_year: int = 2020) -> DataFrame:
    return sem_adoption.where(F.col("model_year") >= F.lit(first_year)).orderBy(
        F.col("total_ev_registrations").desc(), "state", "model_year"
    )


@dataclass(frozen=True)
class ViewSpec:
    """A published view: its catalog name, layer, description and defining query."""

    name: str
    layer: str
    description: str
    sql: str


def view_specs(gold_db: str, shared_db: str, semantic_db: str) -> list[ViewSpec]:
    """The twelve published views, defined over the stored Gold tables so they read them at query time."""
    measures = "total_ev_registrations, avg_electric_range, avg_base_msrp"
    g = gold_db
    s = shared_db
    share = (
        "round(CAST(total_ev_registrations AS DECIMAL(19,0)) * 100 / "
        f"(SELECT sum(total_ev_registrations) FROM {g}.agg_ev_by_make), 2)"
    )
    r2 = "CAST(round({c}, 2) AS DECIMAL(22,2))"
    readable = (
        f"{r2.format(c='avg_electric_range')} AS average_electric_range_miles, "
        f"{r2.format(c='avg_base_msrp')} AS average_base_msrp_usd"
    )
    avg_range = "CAST(avg(CAST(f.electric_range AS DECIMAL(21,2))) AS DECIMAL(25,6))"
    avg_msrp = "CAST(avg(CAST(f.base_msrp AS DECIMAL(21,2))) AS DECIMAL(25,6))"
    return [
        ViewSpec("VW_EV_ADOPTION_SUMMARY", g, "Registrations and averages per state and model year",
                 f"SELECT state, model_year, {measures} FROM {g}.agg_ev_by_state_year"),
        ViewSpec("VW_EV_TOP_MAKES", g, "Registrations, averages and market share per make",
                 f"SELECT make, {measures}, CAST({share} AS DECIMAL(26,2)) AS market_share_pct FROM {g}.agg_ev_by_make"),
        ViewSpec("VW_EV_STATE_PERFORMANCE", g, "Registrations, city and county coverage and averages per state",
                 "SELECT l.state, count(*) AS total_ev_registrations, count(DISTINCT l.city) AS distinct_cities, "
                 f"count(DISTINCT l.county) AS distinct_counties, {avg_range} AS avg_electric_range, "
                 f"{avg_msrp} AS avg_base_msrp FROM {g}.fact_ev_registrations f "
                 f"JOIN {g}.dim_location l ON f.location_key = l.location_key GROUP BY l.state"),
        ViewSpec("VW_EV_TYPE_INSIGHTS", g, "Registrations and averages per vehicle type and eligibility",
                 f"SELECT electric_vehicle_type, cafv_eligibility, {measures} FROM {g}.agg_ev_type_summary"),
        ViewSpec("SVW_EV_ADOPTION_SUMMARY", s, "Shared: adoption per state and model year",
                 f"SELECT state, model_year, {measures} FROM {g}.vw_ev_adoption_summary"),
        ViewSpec("SVW_EV_TOP_MAKES", s, "Shared: make market share",
                 f"SELECT make, {measures}, market_share_pct FROM {g}.vw_ev_top_makes"),
        ViewSpec("SVW_EV_STATE_PERFORMANCE", s, "Shared: state performance",
                 "SELECT state, total_ev_registrations, distinct_cities, distinct_counties, avg_electric_range, "
                 f"avg_base_msrp FROM {g}.vw_ev_state_performance"),
        ViewSpec("SVW_EV_TYPE_INSIGHTS", s, "Shared: vehicle type and eligibility insights",
                 f"SELECT electric_vehicle_type, cafv_eligibility, {measures} FROM {g}.vw_ev_type_insights"),
        ViewSpec("SEM_EV_ADOPTION", semantic_db, "Adoption per state and model year, averages rounded",
                 f"SELECT state, model_year, total_ev_registrations, {readable} FROM {s}.svw_ev_adoption_summary"),
        ViewSpec("SEM_EV_MAKE_PERFORMANCE", semantic_db, "Make performance and market share, rounded",
                 f"SELECT make, total_ev_registrations, {readable}, "
                 f"CAST(round(market_share_pct, 2) AS DECIMAL(27,2)) AS market_share_percentage FROM {s}.svw_ev_top_makes"),
        ViewSpec("SEM_EV_STATE_PERFORMANCE", semantic_db, "State performance with city and county coverage, rounded",
                 "SELECT state, total_ev_registrations, distinct_cities AS total_cities_with_ev_registrations, "
                 f"distinct_counties AS total_counties_with_ev_registrations, {readable} FROM {s}.svw_ev_state_performance"),
        ViewSpec("SEM_EV_TYPE_PERFORMANCE", semantic_db, "Type and eligibility performance, rounded",
                 f"SELECT electric_vehicle_type, cafv_eligibility, total_ev_registrations, {readable} "
                 f"FROM {s}.svw_ev_type_insights"),
    ]
