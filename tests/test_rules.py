"""Cleaning, deduplication, quality and modelling rules on small rows built here."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.functions.keys import surrogate_key
from stratum.functions.measures import exact_avg, share_pct
from stratum.functions.text import clean_code, clean_text
from stratum.functions.values import lacks_position, lenient_integer, parse_text_array
from stratum.operators import dimensional, reporting
from stratum.operators.quality import failure_alert
from stratum.plans import registrations as reg
from stratum.plans import views

CTX = RunContext(now=datetime(2024, 6, 1), run_id="test-run")
T1 = datetime(2024, 1, 1)
T2 = datetime(2024, 1, 2)


def raw(vin="V1", county="King", city="Seattle", state="WA", postal="98101", year="2020", make="TESLA",
        model="MODEL 3", ev_type="BEV", cafv="Y", rng="200", msrp="0", vid="1"):
    """A positional export row made up for the test; positions 0-7 are bookkeeping."""
    values = [None] * 8 + [vin, county, city, state, postal, year, make, model, ev_type, cafv, rng, msrp, "43", vid,
                           "POINT (-122 47)", "UTILITY 0", "00000000001"]
    return json.dumps(values)


def bronze(spark, rows):
    """rows: (raw_row, row_index, file, ingestion time)."""
    data = [(r, i, f, t, f"load-{f}") for r, i, f, t in rows]
    return spark.createDataFrame(
        data, "raw_row string, row_index bigint, source_file_name string, ingestion_timestamp timestamp_ntz, load_id string"
    )


def test_lenient_integer_edge_cases(spark):
    cases = {"12.5": 13, "-0.4": 0, "-0.5": -1, "1e2": 100, " 7 ": 7, "": None, "1,000": None, "NaN": None,
             "1e30": None, "n/a": None, "abc": None, "212.5": 213, "2020": 2020}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", lenient_integer("s").alias("v")).collect())
    assert got == cases


def test_json_numbers_and_nulls_read_as_text(spark):
    df = spark.createDataFrame([('[null, 2020, 212.5, "x", " y\\t"]',), ("[1, 2]",)], "r string")
    out = df.select(parse_text_array("r").alias("a")).select(
        F.get("a", F.lit(0)).alias("p0"), F.get("a", F.lit(1)).alias("p1"), F.get("a", F.lit(2)).alias("p2"),
        F.get("a", F.lit(4)).alias("p4"), lacks_position("a", 4).alias("short"),
    ).collect()
    assert tuple(out[0]) == (None, "2020", "212.5", " y\t", False)
    assert tuple(out[1])[3:] == (None, True)


def test_text_rules_trim_spaces_only(spark):
    df = spark.createDataFrame([("  tesla ",), ("   ",), ("Seattle\t",), (None,)], "s string")
    got = [tuple(r) for r in df.select(clean_text("s"), clean_code("s")).collect()]
    assert got == [("tesla", "TESLA"), (None, None), ("Seattle\t", "SEATTLE\t"), (None, None)]


def test_silver_dedup_and_fallback_key(spark):
    rows = [
        (raw(vid="1", rng="200"), 0, "a.json", T1),             # loses to index 2
        (raw(vin="V2", vid="2", rng="100"), 1, "a.json", T1),   # loses to the later load
        (raw(vid=" 1 ", rng="220.5"), 2, "a.json", T1),         # trimmed id wins; rounds to 221
        (raw(vin="V6", vid=None, year="2021", make="KIA", model="NIRO"), 6, "a.json", T1),
        (raw(vin="V6", vid="", year="2021", make="kia", model="niro"), 7, "a.json", T1),  # same fallback key
        (raw(vin=None, vid=None, make="BMW"), 8, "a.json", T1),  # NULL vin and id: one group
        (raw(vin=None, vid=None, make="AUDI"), 9, "a.json", T1),
        (raw(vin="V2", state=" wa ", make=" tesla ", model="model 3", vid="2", rng="250"), 0, "b.json", T2),
    ]
    silver = {(r.dol_vehicle_id, r.vin_1_10, r.make): r for r in reg.silver(bronze(spark, rows), CTX).collect()}
    assert len(silver) == 4
    assert silver[("1", "V1", "TESLA")].electric_range == 221
    assert silver[("2", "V2", "TESLA")].electric_range == 250 and silver[("2", "V2", "TESLA")].state == "WA"
    assert silver[(None, "V6", "KIA")].source_row_index == 7
    assert silver[(None, None, "AUDI")].source_row_index == 9


def test_same_time_and_index_greater_file_wins(spark):
    rows = [(raw(vid="5", rng="1"), 3, "f1.json", T1), (raw(vid="5", rng="2"), 3, "f2.json", T1)]
    out = reg.silver(bronze(spark, rows), CTX).collect()
    assert [(r.source_file_name, r.electric_range) for r in out] == [("f2.json", 2)]


def test_superseded_is_multiset_difference(spark):
    random.seed(7)
    rows = []
    for i in range(300):
        vid = random.choice(["1", "2", "3", None, " 4 ", ""])
        vin = random.choice(["V1", "V2", None])
        t = T1 + timedelta(days=random.randint(0, 3))
        rows.append((raw(vin=vin, vid=vid, rng=str(random.randint(-5, 300))), random.randint(0, 5), random.choice(["a", "b"]), t))
    rows += rows[:40]  # exact repeats, as a retried write would leave
    df = bronze(spark, rows)
    kept = reg.silver(df, CTX)
    dropped = reg.superseded_rows(df)
    assert dropped.count() + kept.count() == len(rows)
    # Brute force: per key, rank rows in Python and drop all but the first.
    keyed = df.select("*", reg.raw_key().alias("k"), F.xxhash64("raw_row").alias("h")).collect()
    groups = {}
    for r in keyed:
        groups.setdefault(r.k, []).append(r)
    want = Counter()
    for members in groups.values():
        members.sort(key=lambda r: (r.ingestion_timestamp, r.row_index, r.source_file_name, r.load_id, r.h, r.raw_row), reverse=True)
        want.update((r.raw_row, r.row_index, r.source_file_name, r.ingestion_timestamp) for r in members[1:])
    got = Counter((r.raw_row, r.row_index, r.source_file_name, r.ingestion_timestamp) for r in dropped.collect())
    assert got == want


def test_rejects_precedence_and_law(spark):
    rows = [
        (raw(vid="6", make="  ", state=None), 0, "a", T1),   # make precedes state
        (raw(vid="7", model=None), 1, "a", T1),
        (raw(vid="8", year="n/a"), 2, "a", T1),
        (raw(vid="9", state=""), 3, "a", T1),
        (raw(vid=None, vin="V9"), 4, "a", T1),
        (raw(vid="10", year="1985"), 5, "a", T1),             # out of range year is not a rejection
        (raw(vid="11", rng="-1", msrp="-5"), 6, "a", T1),     # negatives were nulled in Silver
    ]
    silver = reg.silver(bronze(spark, rows), CTX)
    rejected = dict((r.dol_vehicle_id, r.reject_reason) for r in reg.rejects(silver, CTX).collect())
    assert rejected == {"6": "Missing make", "7": "Missing model", "8": "Missing model year", "9": "Missing state",
                        None: "Missing DOL Vehicle ID"}
    assert silver.count() == len(rejected) + reg.fact(silver, CTX).count()


def test_checks_fail_and_pass_and_empty(spark):
    rows = [(raw(vid="1", rng="-1"), 0, "a", T1), (raw(vid="1"), 1, "b", T1), (raw(vid="1"), 2, "c", T1),
            (raw(vid=None, vin="X"), 3, "a", T1), (raw(vid=None, vin="Y", year="2026"), 4, "a", T1)]
    typed = reg.typed_rows(bronze(spark, rows), CTX, null_negatives=False)
    res = {r.check_name: (r.check_result, r.affected_row_count, r.total_row_count) for r in reg.quality_results(typed, CTX).collect()}
    assert res["DOL Vehicle ID uniqueness check"] == ("FAIL", 1, 5)
    assert res["Negative electric range check"] == ("FAIL", 1, 5)
    assert res["Null DOL Vehicle ID check"] == ("FAIL", 2, 5)
    assert res["Model year range check"] == ("FAIL", 1, 5)  # the last valid year of a 2024 clock is 2025
    assert res["Null make check"] == ("PASS", 0, 5)
    empty = reg.quality_results(typed.limit(0), CTX).collect()
    assert len(empty) == 9 and all(r.check_result == "PASS" and r.affected_row_count == 0 and r.total_row_count == 0 for r in empty)


def test_year_range_bounds(spark):
    rows = [(raw(vid=str(i), year=y), i, "a", T1) for i, y in enumerate(["1989", "1990", "2025", "2026", None])]
    typed = reg.typed_rows(bronze(spark, rows), CTX)
    res = {r.check_name: r.affected_row_count for r in reg.quality_results(typed, CTX).collect()}
    assert res["Model year range check"] == 2  # 1989 and 2026 with a 2024 clock; NULL does not count


def test_alert_window_boundaries(spark):
    now = datetime(2024, 6, 1, 12, 0, 0)
    rows = [(now - timedelta(minutes=15), "FAIL"), (now - timedelta(minutes=15, seconds=1), "FAIL"),
            (now, "fail"), (None, "FAIL"), (now + timedelta(hours=1), "FAIL"), (now, "PASS")]
    df = spark.createDataFrame(rows, "check_timestamp timestamp_ntz, check_result string")
    out = failure_alert(df, RunContext(now=now), 15).collect()
    assert [(r.fail_count, r.alert_name) for r in out] == [(2, "ALERT_DQ_FAILURES")]
    assert failure_alert(df.where("check_result = 'PASS'"), RunContext(now=now), 15).count() == 0


def test_key_formula_and_collisions(spark):
    df = spark.createDataFrame([("WA", None), ("WA", "UNKNOWN"), ("WA", "Seattle")], "state string, city string")
    keys = df.select(surrogate_key(["state", "city"]).alias("k")).collect()
    assert keys[0].k == keys[1].k != keys[2].k
    import hashlib

    assert keys[2].k == hashlib.md5(b"WA|Seattle").hexdigest()
    dim = df.select(surrogate_key(["state", "city"]).alias("location_key"), "state", "city")
    coll = dimensional.key_collisions([("location", dim, "location_key")]).collect()
    assert [(r.dimension, r.dimension_rows) for r in coll] == [("location", 2)]


def test_share_and_average_rounding(spark):
    df = spark.createDataFrame([(1, 32), (1, 3)], "n long, t long")
    assert [float(r[0]) for r in df.select(share_pct("n", "t")).collect()] == [3.13, 33.33]
    vals = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x long")
    assert float(vals.agg(exact_avg("x")).first()[0]) == 1.666667


def test_share_threshold_rounded(spark):
    top = spark.createDataFrame([("A", 1.00), ("B", 1.01), ("C", 0.99)], "make string, market_share_pct double")
    top = top.withColumn("market_share_pct", F.col("market_share_pct").cast("decimal(26,2)"))
    assert [r.make for r in views.major_makes(top).collect()] == ["B"]
    sem = top.withColumnRenamed("market_share_pct", "market_share_percentage")
    assert sorted(r.make for r in views.major_makes_semantic(sem).collect()) == ["A", "B"]


def test_with_position_matches_sorted_order(spark):
    random.seed(3)
    data = [(random.choice([None, 1, 2, 3]), random.choice(["x", "y", None])) for _ in range(500)]
    df = spark.createDataFrame(data, "a int, b string").repartition(7)
    order = [F.col("a").desc_nulls_first(), F.col("b").asc_nulls_first()]
    got = sorted((r.position, r.a, r.b) for r in reporting.with_position(df, order).collect())
    want = sorted(data, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    assert [p for p, _, _ in got] == list(range(1, len(data) + 1))
    assert [(a, b) for _, a, b in got] == want


def test_reconcile_unknown_run_gives_one_null_row(spark):
    audit = spark.createDataFrame([("r1", "BRONZE_EV_RAW_ROWS", 5)], "run_id string, object_name string, row_count long")
    out = reporting.reconcile_one(audit, F.lit("nope"), [("BRONZE_EV_RAW_ROWS", "bronze_raw_rows")]).collect()
    assert [tuple(r) for r in out] == [(None,)]


@pytest.mark.parametrize("strict", [False, True])
def test_stage_projection_modes(spark, strict):
    df = bronze(spark, [(raw(rng="abc"), 0, "a", T1)])
    out = reg.stage_projection(df, strict=strict)
    if strict:
        with pytest.raises(Exception):
            out.collect()
    else:
        row = out.first()
        assert row.electric_range is None and row.invalid_numbers == ["electric_range"] and row.model_year == "2020"


def test_missing_profile_counts_short_rows_and_optionally_json_null(spark):
    full = raw()
    short = json.dumps(json.loads(full)[:12])
    with_null = json.dumps(json.loads(full)[:14] + [None] + json.loads(full)[15:])
    df = bronze(spark, [(full, 0, "a", T1), (short, 1, "a", T1), (with_null, 2, "a", T1), ("not json", 3, "a", T1)])
    default = reg.missing_profile(df).first()
    assert (default.total_rows, default.null_make, default.null_state) == (4, 2, 1)
    strict = reg.missing_profile(df, json_null=True).first()
    assert (strict.null_make, strict.null_state) == (3, 1)


def test_preview_with_order_is_repeatable(spark):
    from stratum.operators.profiling import preview

    df = spark.range(100).repartition(5)
    assert [r.id for r in preview(df, 3, [F.col("id").desc()]).collect()] == [99, 98, 97]
    assert preview(df, 3).count() == 3


def test_load_trace_balances(spark):
    rows = [(raw(vid="1"), 0, "a", T1), (raw(vid="1"), 0, "b", T2), (raw(vid="2", make=None), 1, "b", T2)]
    df = bronze(spark, rows)
    trace = {r.source_file_name: r for r in reg.load_trace(df, reg.silver(df, CTX), CTX).collect()}
    assert (trace["a"].bronze_rows, trace["a"].superseded_rows, trace["a"].silver_rows) == (1, 1, 0)
    assert (trace["b"].silver_rows, trace["b"].rejected_rows, trace["b"].fact_rows) == (2, 1, 1)


def test_bronze_projection_strict_fails_on_junk(spark):
    df = bronze(spark, [(raw(year="n/a"), 0, "a", T1)])
    assert reg.bronze_projection(df).first().model_year is None
    with pytest.raises(Exception):
        reg.bronze_projection(df, strict=True).collect()


def test_with_position_spreads_repeated_rows(spark):
    data = [(1, "same")] * 3000 + [(2, "other"), (0, "first")]
    df = spark.createDataFrame(data, "a int, b string").repartition(4)
    # Small shuffles are normally coalesced into one partition; keep them apart to see the spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = reporting.with_position(df, [F.col("a").asc(), F.col("b").asc()])
        got = sorted((r.position, r.a) for r in out.collect())
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [p for p, _ in got] == list(range(1, len(data) + 1))
    assert [a for _, a in got] == [0] + [1] * 3000 + [2]
    assert len(sizes) > 1 and max(sizes) < 3000


def test_utility_registrations_split_trim_and_count_once(spark):
    # Utility lists made up for the test: repeats, blanks and padding around names.
    facts = spark.createDataFrame(
        [("k1", "A||B|| A ||"), ("k1", "B"), ("k2", "A"), ("k2", None)], "location_key string, electric_utility string"
    )
    loc = spark.createDataFrame([("k1", "WA"), ("k1", "WA"), ("k2", "CA")], "location_key string, state string")
    got = {r.electric_utility: (r.total_ev_registrations, r.states) for r in reg.utility_registrations(facts, loc).collect()}
    assert got == {"A": (2, 2), "B": (2, 1)}


def test_freshness_flags_old_and_empty_sources(spark):
    from stratum.operators.profiling import freshness

    now = datetime(2025, 1, 8)
    recent = spark.createDataFrame([(now - timedelta(hours=2),)], "t timestamp_ntz")
    old = spark.createDataFrame([(now - timedelta(days=3),)], "t timestamp_ntz")
    empty = spark.createDataFrame([], "t timestamp_ntz")
    rows = {r.source_name: r for r in freshness([("r", recent, "t"), ("o", old, "t"), ("e", empty, "t")], RunContext(now).now_col(), 24).collect()}
    assert (rows["r"].age_hours, rows["r"].is_stale) == (2.0, False)
    assert (rows["o"].age_hours, rows["o"].is_stale) == (72.0, True)
    assert (rows["e"].latest_timestamp, rows["e"].is_stale) == (None, True)
