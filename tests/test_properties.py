"""Invariants and brute-force references for the cleaning rules."""

import os
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.functions.values import lenient_integer
from stratum.operators.dedup import keep_latest
from stratum.plans import registrations as reg

CTX = RunContext(now=datetime(2025, 1, 8), run_id="property-test")


def python_integer(text):
    """Reference reading: a decimal number rounded half away from zero, NULL if unreadable or beyond 64 bits."""
    if text is None or "_" in text:
        return None
    try:
        d = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    if d.adjusted() >= 38:
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        n = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return n if -(2**63) <= n < 2**63 and abs(n) < 10**38 else None


def _numbers(rng, count):
    parts = ["0", "1", "7", "12", "99", "2020", "31950", "9223372036854775807", "9223372036854775808", "123456789012"]
    out = []
    for _ in range(count):
        s = rng.choice(["", "-", "+"]) + rng.choice(parts)
        if rng.random() < 0.4:
            s += "." + rng.choice(["5", "49", "50", "51", "4999", "0", ""])
        if rng.random() < 0.2:
            s += rng.choice(["e2", "E-1", "e30", "e-400", "e18"])
        if rng.random() < 0.2:
            s = " " * rng.randint(1, 3) + s + " " * rng.randint(0, 2)
        if rng.random() < 0.1:
            s = rng.choice(["n/a", "N/A", "abc", "1,000", "NaN", "Infinity", "--1", "1e", ".", "", "  "])
        out.append(s)
    return out


def test_lenient_integer_matches_decimal_reference(spark):
    texts = _numbers(random.Random(11), 600)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.s, r.v) for r in df.select("s", lenient_integer("s").alias("v")).collect()]
    mismatches = [(s, v, python_integer(s)) for s, v in got if v != python_integer(s)]
    assert mismatches == []


def _silver_rows(df):
    return sorted(tuple(r) for r in df.select(*reg.SILVER_COLUMNS).fillna("~").collect())


def test_dedup_independent_of_partitioning_and_idempotent(spark, data_root):
    bronze = spark.read.parquet(os.path.join(data_root, "odd", "ev_bronze_rows.parquet"))
    one = reg.silver(bronze.repartition(1), CTX)
    many = reg.silver(bronze.repartition(7, F.rand(3)), CTX)
    assert _silver_rows(one) == _silver_rows(many)
    typed = reg.typed_rows(bronze, CTX)
    once = keep_latest(typed, reg.silver_key(), reg.LATEST_FIRST)
    twice = keep_latest(once, reg.silver_key(), reg.LATEST_FIRST)
    assert _silver_rows(once) == _silver_rows(twice)


def test_superseded_plus_silver_is_bronze(spark, data_root):
    bronze = spark.read.parquet(os.path.join(data_root, "odd", "ev_bronze_rows.parquet"))
    assert reg.superseded_rows(bronze).count() + reg.silver(bronze, CTX).count() == bronze.count()
