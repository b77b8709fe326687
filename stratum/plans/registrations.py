"""Vehicle registration model: positions, cleaning, Silver, quality rules and Gold.

Export rows are positional JSON arrays.  Positions 0-7 are export bookkeeping
and never business data; positions 8-24 hold the registration.  This module is
the only place that knows those positions and the column names built on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.functions.keys import surrogate_key
from stratum.functions.text import clean_code, clean_text
from stratum.functions.values import at, lenient_integer, non_negative, parse_text_array, strict_integer
from stratum.operators.dedup import keep_latest, superseded
from stratum.operators.dimensional import build_dimension, key_totals, star_join, total_measures, with_share
from stratum.operators.quality import Rule, reject_rows, run_checks

# Business fields of an export row: (column, zero-based position, rule).
# text = trim spaces and empty to NULL; code = text upper-cased; int = lenient integer.
FIELDS = [
    ("vin_1_10", 8, "text"),
    ("county", 9, "text"),
    ("city", 10, "text"),
    ("state", 11, "code"),
    ("postal_code", 12, "text"),
    ("model_year", 13, "int"),
    ("make", 14, "code"),
    ("model", 15, "code"),
    ("electric_vehicle_type", 16, "text"),
    ("cafv_eligibility", 17, "text"),
    ("electric_range", 18, "int"),
    ("base_msrp", 19, "int"),
    ("legislative_district", 20, "int"),
    ("dol_vehicle_id", 21, "text"),
    ("vehicle_location", 22, "text"),
    ("electric_utility", 23, "text"),
    ("census_tract_2020", 24, "text"),
]
# Names by which exports declare the columns at positions 8 to 24.
DECLARED_FIELDS = {
    8: "vin_prefix", 9: "county", 10: "city", 11: "state", 12: "postal_code", 13: "model_year", 14: "make", 15: "model", 16: "ev_type",
    17: "cafv_status", 18: "electric_range", 19: "base_msrp", 20: "leg_district", 21: "dol_vehicle_id", 22: "vehicle_location",
    23: "electric_utility", 24: "census_tract_2020",
}
NON_NEGATIVE = ("electric_range", "base_msrp")
LINEAGE = ["source_row_index", "source_file_name", "ingestion_timestamp", "load_id"]
SILVER_COLUMNS = [name for name, _, _ in FIELDS] + LINEAGE + ["silver_created_at"]
BRONZE_ROW_COLUMNS = ["raw_row", "row_index", "source_file_name", "ingestion_timestamp", "load_id"]

# Raw profiling view of a row: (column, position, numeric?).  Text is kept exactly as exported.
RAW_FIELDS = [
    ("vin_1_10", 8, False),
    ("county", 9, False),
    ("city", 10, False),
    ("state", 11, False),
    ("postal_code", 12, False),
    ("model_year", 13, True),
    ("make", 14, False),
    ("model", 15, False),
    ("ev_type", 16, False),
    ("cafv_eligibility", 17, False),
    ("electric_range", 18, True),
    ("base_msrp", 19, True),
    ("dol_vehicle_id", 21, False),
]

_ARR = "__values"


def _with_values(bronze: DataFrame) -> DataFrame:
    """Parse ``raw_row`` once; later projections read positions from the parsed array."""
    return bronze.withColumn(_ARR, parse_text_array("raw_row"))


def bronze_projection(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Thirteen named raw positions per Bronze row, text untouched, for profiling.

    Numbers are read leniently by default (junk becomes NULL, negatives stay),
    so a profile never fails on dirty input; ``strict=True`` fails on junk.
    """
    parsed = _with_values(bronze)
    read = strict_integer if strict else lenient_integer
    cols = [(read(at(_ARR, pos)) if numeric else at(_ARR, pos)).alias(name) for name, pos, numeric in RAW_FIELDS]
    return parsed.select(*cols, "row_index", "source_file_name")


# Positions profiled for missing values in raw rows.
PROFILED_POSITIONS = [
    ("null_make", 14),
    ("null_model", 15),
    ("null_model_year", 13),
    ("null_state", 11),
    ("null_city", 10),
    ("null_electric_range", 18),
    ("null_base_msrp", 19),
]


def missing_profile(bronze: DataFrame, json_null: bool = False) -> DataFrame:
    """One row: all Bronze rows and, per profiled position, the rows that lack it.

    By default only a position past the end of the array counts; with
    ``json_null=True`` a JSON ``null`` there counts too.
    """
    from stratum.functions.values import lacks_position, null_at
    from stratum.operators.profiling import conditional_counts

    values = bronze.select(parse_text_array("raw_row").alias("v"))
    test = null_at if json_null else lacks_position
    return conditional_counts(values, "total_rows", {name: test("v", pos) for name, pos in PROFILED_POSITIONS})


def load_trace(bronze: DataFrame, silver_rows: DataFrame, ctx: RunContext) -> DataFrame:
    """Per load and file: Bronze rows, rows superseded by deduplication, Silver rows, rejected rows and facts.

    Accounts for every raw row of a load: bronze = superseded + silver, and
    silver = rejected + facts.  Both sides are aggregated per load before they
    are joined, so the join holds one row per load and file.
    """
    lineage = ["source_file_name", "load_id"]
    landed = bronze.groupBy(*lineage).agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.max("ingestion_timestamp").alias("ingestion_timestamp")
    )
    rules = [r for r in quality_rules(ctx) if r.reject_reason is not None]
    rejected = rules[0].violation()
    for r in rules[1:]:
        rejected = rejected | r.violation()
    complete = F.lit(True)
    for c in FACT_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    kept = silver_rows.groupBy(*lineage).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(rejected).alias("rejected_rows"),
        F.count_if(complete).alias("fact_rows"),
    )
    joined = landed.join(kept, lineage, "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *lineage,
        "ingestion_timestamp",
        "bronze_rows",
        (F.col("bronze_rows") - F.coalesce("silver_rows", zero)).alias("superseded_rows"),
        F.coalesce("silver_rows", zero).alias("silver_rows"),
        F.coalesce("rejected_rows", zero).alias("rejected_rows"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
    )


UTILITY_SEPARATOR = "||"


def utility_registrations(fact_rows: DataFrame, location: DataFrame) -> DataFrame:
    """Registrations per electric utility named on the fact, with the number of states they are in.

    A fact lists its utilities joined by ``||`` (sometimes dozens); it counts
    once for each distinct, trimmed, non-empty name.  Locations are reduced to
    distinct (key, state) pairs first, so a key shared by two members of one
    state (a hashed-key collision) does not count a vehicle twice.  The
    explode runs in the scan task and the aggregate is partial before the
    shuffle, so a utility serving a large share of vehicles does not
    concentrate rows in one task.
    """
    names = F.array_distinct(
        F.filter(
            F.transform(F.split("electric_utility", r"\|\|"), lambda n: F.trim(n)),
            lambda n: n != F.lit(""),
        )
    )
    listed = star_join(
        fact_rows.select("location_key", "electric_utility"),
        [(location.select("location_key", "state").distinct(), "location_key")],
    ).select("state", F.explode(names).alias("electric_utility"))
    return listed.groupBy("electric_utility").agg(
        F.count(F.lit(1)).alias("total_ev_registrations"), F.count_distinct("state").alias("states")
    )


def stage_projection(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """All seventeen business positions named, with numeric typing of range, price and district.

    A pre-load check of the position mapping: text is not trimmed and
    ``model_year`` stays text.  With ``strict=True`` a non-numeric value fails
    the query, as a strict load would; otherwise it becomes NULL and the
    names of the offending columns are listed in ``invalid_numbers``.
    """
    parsed = _with_values(bronze)
    numeric = {"electric_range", "base_msrp", "legislative_district"}
    cols = []
    checks = []
    for name, pos, _ in FIELDS:
        raw = at(_ARR, pos)
        if name in numeric:
            cols.append((strict_integer(raw) if strict else lenient_integer(raw)).alias(name))
            checks.append(F.when(raw.isNotNull() & lenient_integer(raw).isNull(), F.lit(name)))
        else:
            cols.append(raw.alias(name))
    return parsed.select(
        *cols,
        "row_index",
        "source_file_name",
        F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("invalid_numbers"),
    )


def typed_rows(bronze: DataFrame, ctx: RunContext, null_negatives: bool = True, keep_text: bool = False) -> DataFrame:
    """Every Bronze row cleaned and typed by the Silver rules, before deduplication.

    Columns are Silver's; with ``null_negatives=False`` negative range and
    price are kept (to check validity rules on data before they are nulled).
    ``doc_line`` (NULL when the rows do not carry it) and a 64-bit hash of
    ``raw_row`` are kept as the final tie-breakers of deduplication; the hash
    keeps the order total without shuffling the row text.  ``keep_text`` adds
    ``raw_row`` itself.
    """
    parsed = _with_values(bronze)
    cols = []
    for name, pos, rule in FIELDS:
        raw = at(_ARR, pos)
        if rule == "text":
            v = clean_text(raw)
        elif rule == "code":
            v = clean_code(raw)
        else:
            v = lenient_integer(clean_text(raw))
            if null_negatives and name in NON_NEGATIVE:
                v = non_negative(v)
        cols.append(v.alias(name))
    return parsed.select(
        *cols,
        F.col("row_index").alias("source_row_index"),
        "source_file_name",
        "ingestion_timestamp",
        "load_id",
        ctx.now_col().alias("silver_created_at"),
        F.xxhash64("raw_row").alias("raw_row_hash"),
        (F.col("doc_line") if "doc_line" in bronze.columns else F.lit(None)).cast("int").alias("doc_line"),
        *(["raw_row"] if keep_text else []),
    )


def dedup_key(vin: Column, year: Column, make: Column, model: Column, vehicle_id: Column) -> Column:
    """The vehicle id, else ``vin-year-make-model`` with NULL parts written ``UNKNOWN``.

    A NULL VIN makes the fallback NULL, so rows lacking both id and VIN form
    one group.
    """
    unknown = F.lit("UNKNOWN")
    fallback = F.concat(
        vin,
        F.lit("-"),
        F.coalesce(year.cast("string"), unknown),
        F.lit("-"),
        F.coalesce(make, unknown),
        F.lit("-"),
        F.coalesce(model, unknown),
    )
    return F.coalesce(vehicle_id, fallback)


def silver_key() -> Column:
    return dedup_key(F.col("vin_1_10"), F.col("model_year"), F.col("make"), F.col("model"), F.col("dol_vehicle_id"))


# Which version of a vehicle wins: latest load, then highest row index, then greatest file name,
# then the later document of a two-document file; load id and the row-text hash only make the order total.
LATEST_FIRST = ["ingestion_timestamp", "source_row_index", "source_file_name", "doc_line", "load_id", "raw_row_hash"]


def silver(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Clean, type and deduplicate Bronze rows: one row per vehicle key (22 columns)."""
    typed = typed_rows(bronze, ctx)
    return keep_latest(typed, silver_key(), LATEST_FIRST).select(*SILVER_COLUMNS)


def typed_again(stored: DataFrame, ctx: RunContext) -> DataFrame:
    """Stored Silver rows with the columns of ``typed_rows``."""
    return stored.select(
        *[c for c in SILVER_COLUMNS if c != "silver_created_at"],
        ctx.now_col().alias("silver_created_at"),
        F.lit(None).cast("bigint").alias("raw_row_hash"),
        F.lit(None).cast("int").alias("doc_line"),
    )


def _folded(stored: DataFrame, typed: DataFrame, ctx: RunContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored rows whose key no new row has, those whose key one has, and the winning row of each key in the new ``typed`` rows."""
    key = "__merge_key"
    fresh = typed.withColumn(key, silver_key())
    old = typed_again(stored, ctx).withColumn(key, silver_key())
    touched = fresh.select(F.col(key).alias("__touched")).distinct()
    on = old[key].eqNullSafe(touched["__touched"])
    untouched = old.join(touched, on, "left_anti").select(*SILVER_COLUMNS)
    contested = old.join(touched, on, "left_semi").drop(key)
    ranked = keep_latest(contested.unionByName(fresh.drop(key)), silver_key(), LATEST_FIRST).select(*SILVER_COLUMNS)
    return untouched, contested, ranked


def merge_silver(stored: DataFrame, new_bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Fold new Bronze rows into a stored Silver table by vehicle key.

    Equal to rebuilding Silver from the old and new rows together: the kept
    row of a key is the greatest by ``LATEST_FIRST``, and the greatest of a
    union is the greater of each part's greatest.  Only keys that occur in the
    new rows can change, so stored rows of other keys pass through an anti
    join unranked (adaptive execution broadcasts the touched keys when they
    are few, leaving the stored table unshuffled), and only the touched keys
    are ranked again together with the new rows.
    """
    return merge_typed(stored, typed_rows(new_bronze, ctx), ctx)


def merge_typed(stored: DataFrame, typed: DataFrame, ctx: RunContext) -> DataFrame:
    """``merge_silver`` for new rows that ``typed_rows`` has read."""
    untouched, _, ranked = _folded(stored, typed, ctx)
    return untouched.unionByName(ranked)


VEHICLE = "vehicle_key"


def latest_vehicles(typed: DataFrame) -> DataFrame:
    """The winning row of each vehicle with its key in a column; a NULL key is written as the empty text, which no vehicle has."""
    key = F.coalesce(silver_key(), F.lit(""))
    return keep_latest(typed.withColumn(VEHICLE, key), F.col(VEHICLE), LATEST_FIRST)


def newer_vehicles(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of the ``latest_vehicles`` that beat all ``stored`` rows of their key; ``was`` holds what counted before, if anything.

    Only stored rows of the given vehicles are ranked.
    """
    counted = list(dict.fromkeys([*MAKE_MODEL_COLUMNS, *FACT_REQUIRED, *(c for c, _ in AVERAGED)]))
    met = stored.select(VEHICLE, *LATEST_FIRST, *counted).join(latest.select(VEHICLE), VEHICLE, "left_semi")
    before = keep_latest(met, F.col(VEHICLE), LATEST_FIRST).select(VEHICLE, F.struct(*LATEST_FIRST).alias("since"), F.struct(*counted).alias("was"))
    return latest.join(before, VEHICLE, "left").where(F.col("since").isNull() | (F.struct(*LATEST_FIRST) > F.col("since"))).drop("since")


def silver_changes(stored: DataFrame, new_bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Vehicles that new Bronze rows add to a stored Silver table or change there, with their new business values.

    ``change_type`` is ``INSERT`` or ``UPDATE``; ``changed_columns`` names the business columns that differ, and is NULL
    for an insert.  A vehicle whose row is replaced by one of equal business values gives no row.  Stored rows
    of other vehicles are neither ranked nor compared.
    """
    _, contested, ranked = _folded(stored, typed_rows(new_bronze, ctx), ctx)
    business = [name for name, _, _ in FIELDS]
    before = contested.select(silver_key().alias("__key"), F.struct(*business).alias("before"))
    after = ranked.select(silver_key().alias("vehicle_key"), *business)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in business]
    changed = F.when(F.col("before").isNotNull(), F.filter(F.array(*differs), lambda c: c.isNotNull()))
    return (
        after.join(before, F.col("vehicle_key").eqNullSafe(F.col("__key")), "left")
        .select("vehicle_key", F.when(F.col("before").isNull(), "INSERT").otherwise("UPDATE").alias("change_type"), changed.alias("changed_columns"), *business)
        .where("changed_columns IS NULL OR size(changed_columns) > 0")
    )


def raw_key() -> Column:
    """The Silver deduplication key computed straight from a raw Bronze row."""
    arr = parse_text_array("raw_row")
    values = {name: at(arr, pos) for name, pos, _ in FIELDS}
    return dedup_key(
        clean_text(values["vin_1_10"]),
        lenient_integer(clean_text(values["model_year"])),
        clean_code(values["make"]),
        clean_code(values["model"]),
        clean_text(values["dol_vehicle_id"]),
    )


def superseded_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that Silver deduplication drops (the multiset difference)."""
    rows = bronze.select(*BRONZE_ROW_COLUMNS, F.xxhash64("raw_row").alias("raw_row_hash"))
    order = ["ingestion_timestamp", "row_index", "source_file_name", "load_id", "raw_row_hash", "raw_row"]
    return superseded(rows, raw_key(), order, narrow=len(order) - 1).drop("raw_row_hash")


def vehicle_history(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Every version of each vehicle's registration, with the period in which it was valid.

    Of each load one row per vehicle counts, by the order that Silver uses.  Successive rows of equal business values are one
    version; it is valid from its first load until the next version's, the last one without end.  A stale row that is
    delivered again opens a new version.  Rows without a vehicle id are left out, exact repeats change nothing.

    Rows of one load are reduced before the shuffle, so a vehicle has one row for each load at most when its versions are
    put in order.
    """
    business = [name for name, _, _ in FIELDS]
    typed = typed_rows(bronze, ctx, keep_text=True).dropna(subset="dol_vehicle_id")
    loads = keep_latest(typed, F.struct("dol_vehicle_id", "ingestion_timestamp"), ["source_row_index", "source_file_name", "raw_row"])
    in_time = Window.partitionBy("dol_vehicle_id").orderBy("ingestion_timestamp")
    values = F.struct(*(c for c in business if c != "dol_vehicle_id"))
    opened = (
        loads.select(*business, "ingestion_timestamp", F.lag(values).over(in_time).alias("before"))
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    )
    ends = F.lead("ingestion_timestamp").over(in_time)
    return opened.select(
        *business, F.row_number().over(in_time).cast("bigint").alias("version"), F.col("ingestion_timestamp").alias("valid_from"),
        ends.alias("valid_to"), ends.isNull().alias("is_current"),
    )


def quality_rules(ctx: RunContext) -> list[Rule]:
    """The nine recorded rules on Silver, in reject precedence order."""
    last_year = ctx.now.year + 1
    return [
        Rule("Null DOL Vehicle ID check", "COMPLETENESS", "not_null", "dol_vehicle_id",
             "Rows where DOL Vehicle ID is null", "Missing DOL Vehicle ID"),
        Rule("Null make check", "COMPLETENESS", "not_null", "make", "Rows where make is null", "Missing make"),
        Rule("Null model check", "COMPLETENESS", "not_null", "model", "Rows where model is null", "Missing model"),
        Rule("Null model year check", "COMPLETENESS", "not_null", "model_year",
             "Rows where model year is null", "Missing model year"),
        Rule("Null state check", "COMPLETENESS", "not_null", "state", "Rows where state is null", "Missing state"),
        Rule("Negative electric range check", "VALIDITY", "at_least", "electric_range",
             "Rows where electric range is negative", "Invalid electric range", low=0),
        Rule("Negative base MSRP check", "VALIDITY", "at_least", "base_msrp",
             "Rows where base MSRP is negative", "Invalid base MSRP", low=0),
        Rule("Model year range check", "VALIDITY", "between", "model_year",
             f"Rows where model year is outside 1990 to {last_year}", low=1990, high=last_year),
        Rule("DOL Vehicle ID uniqueness check", "UNIQUENESS", "unique", "dol_vehicle_id",
             "Distinct DOL Vehicle IDs appearing more than once"),
    ]


QUALITY_LAYER = "SILVER"
QUALITY_TABLE = "SILVER_EV_CLEAN"


def quality_results(rows: DataFrame, ctx: RunContext) -> DataFrame:
    return run_checks(rows, quality_rules(ctx), ctx, QUALITY_LAYER, QUALITY_TABLE)


def rejects(silver_rows: DataFrame, ctx: RunContext) -> DataFrame:
    return reject_rows(silver_rows, quality_rules(ctx), ctx)


# ---------------------------------------------------------------- Gold

LOCATION_COLUMNS = ["state", "county", "city", "postal_code"]
MAKE_MODEL_COLUMNS = ["make", "model", "model_year"]
EV_TYPE_COLUMNS = ["electric_vehicle_type", "cafv_eligibility"]
FACT_REQUIRED = ["dol_vehicle_id", "make", "model", "model_year", "state"]
AVERAGED = [("electric_range", "avg_electric_range"), ("base_msrp", "avg_base_msrp")]


def dim_location(silver_rows: DataFrame, ctx: RunContext) -> DataFrame:
    return build_dimension(silver_rows, "location_key", LOCATION_COLUMNS, ["state"], ctx)


def dim_make_model(silver_rows: DataFrame, ctx: RunContext) -> DataFrame:
    return build_dimension(silver_rows, "make_model_key", MAKE_MODEL_COLUMNS, MAKE_MODEL_COLUMNS, ctx)


def dim_ev_type(silver_rows: DataFrame, ctx: RunContext) -> DataFrame:
    return build_dimension(silver_rows, "ev_type_key", EV_TYPE_COLUMNS, ["electric_vehicle_type"], ctx)


def fact(silver_rows: DataFrame, ctx: RunContext) -> DataFrame:
    """One registration fact per Silver row holding id, make, model, year and state.

    Dimension keys are hashed from the fact's own columns, so no lookup join runs.
    """
    kept = silver_rows.dropna(subset=FACT_REQUIRED)
    return kept.select(
        F.col("dol_vehicle_id").alias("vehicle_registration_id"),
        surrogate_key(LOCATION_COLUMNS).alias("location_key"),
        surrogate_key(MAKE_MODEL_COLUMNS).alias("make_model_key"),
        surrogate_key(EV_TYPE_COLUMNS).alias("ev_type_key"),
        "vin_1_10",
        "legislative_district",
        "electric_range",
        "base_msrp",
        "electric_utility",
        "census_tract_2020",
        F.lit(1).cast("bigint").alias("vehicle_count"),
        "source_file_name",
        "source_row_index",
        "ingestion_timestamp",
        "load_id",
        ctx.now_col().alias("gold_created_at"),
    )


def adoption_growth(bronze: DataFrame, silver_rows: DataFrame) -> DataFrame:
    """Vehicles that each state gained per month, and its running total.

    A vehicle counts once, in its present state and in the month in which any Bronze row first named it.
    """
    position = next(pos for name, pos, _ in FIELDS if name == "dol_vehicle_id")
    named = bronze.select(clean_text(at(parse_text_array("raw_row"), position)).alias("dol_vehicle_id"), "ingestion_timestamp")
    first = named.dropna(subset="dol_vehicle_id").groupBy("dol_vehicle_id").agg(F.min("ingestion_timestamp").alias("first_named"))
    vehicles = silver_rows.dropna(subset=FACT_REQUIRED).select("dol_vehicle_id", "state")
    gained = vehicles.join(first, "dol_vehicle_id").groupBy("state", F.trunc("first_named", "month").alias("month")).agg(F.count("*").alias("new_registrations"))
    so_far = F.sum("new_registrations").over(Window.partitionBy("state").orderBy("month"))
    return gained.withColumn("total_registrations", so_far)


def registration_star(fact_rows: DataFrame, location: DataFrame, make_model: DataFrame) -> DataFrame:
    """Facts joined to their location and make/model members (one row per matching triple)."""
    joined = star_join(fact_rows, [(location, "location_key"), (make_model, "make_model_key")])
    return joined.select(
        "vehicle_registration_id", *LOCATION_COLUMNS, *MAKE_MODEL_COLUMNS, "electric_range", "base_msrp"
    )


def _per_member(fact_rows: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Totals per dimension key, joined to the members; a key that two members share counts for both."""
    return star_join(key_totals(fact_rows, [key for _, key in dims], AVERAGED), dims)


def agg_state_year(fact_rows: DataFrame, location: DataFrame, make_model: DataFrame, ctx: RunContext) -> DataFrame:
    star = _per_member(fact_rows, [(location, "location_key"), (make_model, "make_model_key")])
    return star.groupBy("state", "model_year").agg(*total_measures(AVERAGED)).withColumn("gold_created_at", ctx.now_col())


def agg_make(fact_rows: DataFrame, make_model: DataFrame, ctx: RunContext) -> DataFrame:
    star = _per_member(fact_rows, [(make_model, "make_model_key")])
    return star.groupBy("make").agg(*total_measures(AVERAGED)).withColumn("gold_created_at", ctx.now_col())


def agg_type(fact_rows: DataFrame, ev_type: DataFrame, ctx: RunContext) -> DataFrame:
    star = _per_member(fact_rows, [(ev_type, "ev_type_key")])
    return star.groupBy(*EV_TYPE_COLUMNS).agg(*total_measures(AVERAGED)).withColumn("gold_created_at", ctx.now_col())


def state_performance(fact_rows: DataFrame, location: DataFrame) -> DataFrame:
    """Per state: registrations, distinct cities and counties with registrations, averages."""
    star = _per_member(fact_rows, [(location.select("location_key", "state", "city", "county"), "location_key")])
    registrations, *averages = total_measures(AVERAGED)
    distinct = [F.count_distinct("city").alias("distinct_cities"), F.count_distinct("county").alias("distinct_counties")]
    return star.groupBy("state").agg(registrations, *distinct, *averages)


def make_performance(fact_rows: DataFrame, make_model: DataFrame) -> DataFrame:
    """Registrations, averages and market share per make, straight from the fact."""
    per_make = _per_member(fact_rows, [(make_model, "make_model_key")]).groupBy("make").agg(*total_measures(AVERAGED))
    return with_share(per_make, "total_ev_registrations", "market_share_pct")


# Additive totals of vehicles: a column for each, so that totals of old rows can be taken back.
TOTALS = ["vehicles", "n", *(f"{c}_{part}" for c, _ in AVERAGED for part in ("sum", "n"))]


def model_totals(silver_rows: DataFrame) -> DataFrame:
    """Per make, model and year: its vehicles, and of those that are facts their number, sums and non-NULL counts."""
    fact_row = reduce(Column.__and__, (F.col(c).isNotNull() for c in FACT_REQUIRED))
    measures = []
    for c, _ in AVERAGED:
        value = F.when(fact_row, F.col(c))
        measures += [F.coalesce(F.sum(value.cast("decimal(21,2)")), F.lit(0)).cast("decimal(31,2)").alias(f"{c}_sum"), F.count(value).alias(f"{c}_n")]
    known = silver_rows.dropna(subset=MAKE_MODEL_COLUMNS)
    return known.groupBy(*MAKE_MODEL_COLUMNS).agg(F.count("*").alias("vehicles"), F.count_if(fact_row).alias("n"), *measures)


def changed_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``totals`` after the vehicles ``before`` have become those ``after``: differences are added, no other vehicle is read."""
    kinds = {f.name: f.dataType for f in totals.schema.fields}
    taken = model_totals(before).select(*MAKE_MODEL_COLUMNS, *((-F.col(c)).alias(c) for c in TOTALS))
    every = totals.select(*MAKE_MODEL_COLUMNS, *TOTALS).union(taken).union(model_totals(after))
    summed = every.groupBy(*MAKE_MODEL_COLUMNS).agg(*(F.sum(c).cast(kinds[c]).alias(c) for c in TOTALS))
    return summed.where("vehicles > 0")


def performance_of(totals: DataFrame) -> DataFrame:
    """Make performance from ``model_totals``; equal to ``make_performance`` of the same vehicles."""
    keyed = totals.withColumn("make_model_key", surrogate_key(MAKE_MODEL_COLUMNS))
    facts = keyed.groupBy("make_model_key").agg(*(F.sum(c).alias(c) for c in TOTALS if c != "vehicles")).where("n > 0")
    per_make = star_join(facts, [(keyed.select("make_model_key", "make"), "make_model_key")]).groupBy("make").agg(*total_measures(AVERAGED))
    return with_share(per_make, "total_ev_registrations", "market_share_pct")
