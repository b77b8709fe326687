"""Data-quality rules: recorded PASS/FAIL checks, rejected-row copies and alerts.

A rule is data: a name, a category, the column it tests and how.  All rules of a
run are evaluated in one pass over the table: rows are pre-aggregated by the
uniqueness column (partial aggregation before the shuffle), and a second,
global aggregate over those groups yields every count at once.  The counts are
then turned into one log row per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.context import RunContext

RESULT_COLUMNS = [
    "check_timestamp",
    "layer_name",
    "table_name",
    "check_name",
    "check_category",
    "check_result",
    "affected_row_count",
    "total_row_count",
    "check_details",
]


@dataclass(frozen=True)
class Rule:
    """One recorded check.

    ``kind`` is ``not_null``, ``at_least`` (value below ``low`` violates),
    ``between`` (value outside ``low``..``high`` violates; NULL does not) or
    ``unique`` (number of distinct non-NULL values held by more than one row).
    ``reject_reason`` names the rejects-table reason when a violating row is
    copied there; ``None`` means the rule does not reject rows.
    """

    check_name: str
    category: str
    kind: str
    column: str
    details: str
    reject_reason: str | None = None
    low: int | None = None
    high: int | None = None

    def violation(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "at_least":
            return c < F.lit(self.low)
        if self.kind == "between":
            return (c < F.lit(self.low)) | (c > F.lit(self.high))
        raise ValueError(f"rule kind {self.kind!r} has no row-level violation")


def run_checks(df: DataFrame, rules: Sequence[Rule], ctx: RunContext, layer: str, table: str) -> DataFrame:
    """Evaluate ``rules`` on ``df``; one result row per rule, in rule order.

    ``affected_row_count`` is the number of violating rows (distinct repeated
    values for ``unique``), ``check_result`` is ``PASS`` when it is zero and
    ``total_row_count`` is the number of rows checked.  Empty input passes.
    """
    unique_rules = [r for r in rules if r.kind == "unique"]
    row_rules = [r for r in rules if r.kind != "unique"]
    if len({r.column for r in unique_rules}) > 1:
        raise ValueError("run_checks supports one uniqueness column per call")

    if unique_rules:
        ucol = unique_rules[0].column
        grouped = df.groupBy(F.col(ucol).alias("__u")).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.count_if(r.violation()).alias(f"__v{i}") for i, r in enumerate(row_rules)],
        )
        counts = grouped.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("__total"),
            *[F.coalesce(F.sum(f"__v{i}"), F.lit(0)).cast("bigint").alias(f"__v{i}") for i in range(len(row_rules))],
            F.count_if(F.col("__u").isNotNull() & (F.col("__n") > 1)).cast("bigint").alias("__dup"),
        )
    else:
        counts = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("__total"),
            *[F.count_if(r.violation()).cast("bigint").alias(f"__v{i}") for i, r in enumerate(row_rules)],
        )

    entries = []
    for rule in rules:
        affected = F.col("__dup") if rule.kind == "unique" else F.col(f"__v{row_rules.index(rule)}")
        entries.append(
            F.struct(
                F.lit(rule.check_name).alias("check_name"),
                F.lit(rule.category).alias("check_category"),
                affected.alias("affected_row_count"),
                F.lit(rule.details).alias("check_details"),
            )
        )
    exploded = counts.select("__total", F.inline(F.array(*entries)))
    return exploded.select(
        ctx.now_col().alias("check_timestamp"),
        F.lit(layer).alias("layer_name"),
        F.lit(table).alias("table_name"),
        "check_name",
        "check_category",
        F.when(F.col("affected_row_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("check_result"),
        F.col("affected_row_count").cast("bigint").alias("affected_row_count"),
        F.col("__total").cast("bigint").alias("total_row_count"),
        "check_details",
    )


def reject_rows(df: DataFrame, rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """Copies of the rows breaking any rejecting rule, with the first reason they break.

    Adds ``reject_reason`` (rule order is precedence) and ``reject_timestamp``.
    The input is not changed: rejected rows stay where they are.
    """
    rejecting = [r for r in rules if r.reject_reason is not None]
    if not rejecting:
        raise ValueError("no rule rejects rows")
    reason = F.when(rejecting[0].violation(), F.lit(rejecting[0].reject_reason))
    for r in rejecting[1:]:
        reason = reason.when(r.violation(), F.lit(r.reject_reason))
    any_violation = rejecting[0].violation()
    for r in rejecting[1:]:
        any_violation = any_violation | r.violation()
    return df.where(any_violation).select("*", reason.alias("reject_reason"), ctx.now_col().alias("reject_timestamp"))


ALERT_NAME = "ALERT_DQ_FAILURES"
ALERT_MESSAGE = "New failing DQ checks detected in the last 15 minutes"


def failure_alert(results: DataFrame, ctx: RunContext, minutes: int = 15) -> DataFrame:
    """Zero or one alert row: how many results are ``FAIL`` in the last ``minutes``.

    A result counts when ``check_result`` is exactly ``FAIL`` and its timestamp
    is at or after ``now - minutes`` (no upper bound).  It counts checks, not
    bad rows; repeated log rows each count.
    """
    since = F.timestamp_add("MINUTE", F.lit(-minutes), ctx.now_col())
    recent = results.where((F.col("check_result") == F.lit("FAIL")) & (F.col("check_timestamp") >= since))
    message = ALERT_MESSAGE if minutes == 15 else f"New failing DQ checks detected in the last {minutes} minutes"
    return (
        recent.agg(F.count(F.lit(1)).alias("fail_count"))
        .where(F.col("fail_count") > 0)
        .select(
            ctx.now_col().alias("alert_timestamp"),
            F.lit(ALERT_NAME).alias("alert_name"),
            F.col("fail_count").cast("bigint").alias("fail_count"),
            F.lit(message).alias("alert_message"),
        )
    )


def quality_trend(results: DataFrame) -> DataFrame:
    """Per day and check: how many distinct results were logged, how many failed, and the worst affected count.

    Exact repeats left by retried appends count once.  A result fails when its
    status reads ``FAIL`` in any letter case; results without a timestamp form
    a day of their own (NULL).
    """
    distinct = results.select(*RESULT_COLUMNS).distinct()
    failed = F.upper(F.col("check_result")) == F.lit("FAIL")
    return distinct.groupBy(
        F.to_date("check_timestamp").alias("check_date"), "check_name", "check_category"
    ).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(failed).alias("failed_results"),
        F.max("affected_row_count").alias("max_affected_rows"),
    )
