"""Judge web addresses by domain rules and, where none fits, by what is known of the site's address patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir
from stratum.llm import quality

#: Host, start of the path, verdict.  A rule fits its host and all subdomains; the longest that fits wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, CAPITALS.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits the columns host and path, as a struct (rule, verdict), or NULL."""
    fits = None
    for name, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        there = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        rule = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(there, rule) if fits is None else fits.when(there, rule)
    return fits if fits is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def templates(urls: DataFrame, levels: int = 4, common: float = 0.05) -> DataFrame:
    """``urls`` with ``template``, the path with its variable segments as ``*``.

    A tree grows from each host's root, one segment a level.  A segment that several addresses, and at least the share ``common`` of those
    at its node, have is a branch of its own, so a node has 20 branches at most; the others, such as ids, share the branch ``*``.
    Segments below ``levels`` are not told apart.
    """
    urls = urls.withColumn("template", F.lit("")).withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/"))
    for k in range(levels):
        urls = urls.withColumn("segment", F.get("segments", F.lit(k)))
        taken = urls.where("segment IS NOT NULL").groupBy("host", "template", "segment").count()
        node = taken.groupBy("host", "template").agg(F.sum("count").alias("all"))
        branches = taken.join(node, ["host", "template"]).where((F.col("count") > 1) & (F.col("count") >= common * F.col("all"))).select("host", "template", "segment", F.lit(True).alias("branch")).checkpoint()
        name = F.when(F.col("segment").isNull(), "").when(F.col("branch"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        urls = urls.join(branches, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", name)).drop("branch")
    return urls.drop("segment", "segments")


def judged_templates(known: DataFrame, least: float = 0.3, weight: float = 4.0) -> DataFrame:
    """Host, template, purity and verdict from ``known`` (host, template, good), where good may be NULL.

    Purity is the share of good addresses among the known ones, drawn to 0.5 with the weight of ``weight`` addresses;
    a template below ``least`` is blocked, one without known addresses never.  Branches that differ in their last named segment alone
    are merged, and judged together, unless a branch's share differs from theirs by over two standard errors.
    """
    counts = known.groupBy("host", "template").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("good"))
    counts = counts.withColumn("merged", F.regexp_replace("template", r"^(.*)/[^/*]+((?:/\*)*)$", "$1/*$2"))
    together = counts.where("n > 0").groupBy("host", "merged").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    share, all_share = F.col("good") / F.col("n"), F.col("all_good") / F.col("all_n")
    error = F.sqrt(all_share * (1 - all_share) / F.col("n"))
    alike = (F.col("n") > 0) & (F.abs(share - all_share) <= 2 * error)
    n, good = F.when(alike, F.col("all_n")).otherwise(F.col("n")), F.when(alike, F.col("all_good")).otherwise(F.col("good"))
    purity = (good + weight / 2) / (n + weight)
    return counts.join(together, ["host", "merged"], "left").select("host", "template", purity.alias("purity"), F.when(purity < least, "block").otherwise("allow").alias("judged"))


def page_text(html: Column) -> Column:
    """The text of a page without scripts, styles, menus, comments and tags; blocks end with a line."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|nav|head)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"(?i)<br\b[^>]*>|</(p|div|li|tr|h[1-6]|article|section)\s*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for name, sign in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("nbsp", " "), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(sign))
    return F.trim(text)


def judged_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[tuple[str, str, str]] = RULES, good_col: str | None = None) -> DataFrame:
    """Per row: id, host, path, the rule that fits or NULL, the verdict ``allow`` or ``block``, and the template's purity.

    Templates are judged from the addresses that a rule judges and from those whose pages ``good_col`` calls good or not;
    templates decide where no rule fits.  An address that is NULL or has no ``://`` has an empty host and path, and is
    judged like any other.
    """
    checkpoint_dir(pages.sparkSession)
    good = F.lit(None).cast("boolean") if good_col is None else F.col(good_col)
    urls = pages.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"), good.alias("good")).withColumn("fits", matching_rule(rules))
    placed = templates(urls).checkpoint()
    verdicts = judged_templates(placed.select("host", "template", F.coalesce(F.col("fits.verdict") == "allow", "good").alias("good"))).checkpoint()
    return placed.join(verdicts, ["host", "template"], "left").select(
        F.col("id").alias(id_col), "host", "path", "fits.rule", F.coalesce("fits.verdict", "judged").alias("verdict"), "template", "purity"
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the address of every page; the quality of the pages' texts tells which templates are good."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", page_text(F.col("html")).alias("text"))
    pages = pages.withColumn("filled", F.coalesce(F.length("text") > 0, F.lit(False)))
    scored = quality.quality_scores(pages, quality.fit_on_tables(spark, sf_dir), ["page_id", "url", "filled"])
    return judged_urls(scored.withColumn("good", F.when(F.col("filled"), F.col("score") >= 0.3)), good_col="good")
