"""Remove passages that earlier documents, or earlier parts of a document, already hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir


def bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once a row and not once for each element that ``body`` visits."""
    return F.transform(F.array(value), body)[0]


def windows(lines: Column, width: int) -> Column:
    """Position and 128-bit hash of every ``width`` consecutive lines that hold more than white space."""
    hashed = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), F.length(F.trim(x)).alias("n")))

    def at(all_lines: Column, i: Column) -> Column:
        part = [F.element_at(all_lines, i + k + 1) for k in range(width)]
        return F.struct(
            i.alias("pos"), F.xxhash64(*(x["a"] for x in part)).alias("a"), F.xxhash64(*(x["b"] for x in part)).alias("b"),
            F.greatest(*(x["n"] for x in part)).alias("n"),
        )

    starts = lambda h: F.when(F.size(h) >= width, F.sequence(F.lit(0), F.size(h) - width)).otherwise(F.array().cast("array<int>"))
    return bound(hashed, lambda h: F.filter(F.transform(starts(h), lambda i: at(h, i)), lambda w: w["n"] > 0))


def deduplicated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``docs`` without repeated passages, and with ``n_lines`` and ``n_removed_lines`` added.

    A window is ``width`` consecutive lines.  Of each window that occurs more than once in the table, the first
    occurrence, by id and then by position, stays; all lines that later occurrences cover are removed.  One that overlaps the
    first, as in a run of four equal lines, isn't a later one.  Every distinct
    line of a removed passage survives where it stood first.  Texts of fewer lines, windows of blank lines only, empty
    texts and NULL stay as they are.  Rows equal in id and text count as one document and get the same result.
    Columns named like the two new ones give way to them.

    Window hashes are counted before the shuffle, so a passage that a third of all documents hold costs one row a
    task; only the repeated windows are joined back, by a join that adaptive execution can split.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_removed_lines")
    lines = F.split(F.col(text_col), "\n")
    version = F.xxhash64(text_col)
    found = docs.select(F.col(id_col).alias("id"), version.alias("version"), F.explode(windows(lines, width)).alias("w")).select("id", "version", "w.pos", "w.a", "w.b")
    place = F.struct("id", "version", "pos")
    repeated = found.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last").checkpoint()
    own = F.col("id").eqNullSafe(F.col("first.id"))
    later = (
        found.join(repeated, ["a", "b"]).where(~(own & F.col("version").eqNullSafe(F.col("first.version")) & (F.col("pos") < F.col("first.pos") + width)))
        .groupBy("id", "version").agg(F.sort_array(F.collect_set("pos")).alias("covered"))
    )

    def kept(row: Column) -> Column:
        ends = F.concat(F.array(F.lit(-width)), row["covered"])
        gaps = F.zip_with(ends, F.concat(row["covered"], F.array(F.size(row["lines"]))), lambda a, b: F.struct((a + width).alias("start"), (b - a - width).alias("n")))
        return F.flatten(F.transform(gaps, lambda g: F.slice(row["lines"], g["start"] + 1, F.greatest(g["n"], F.lit(0)))))

    left = F.when(F.col("covered").isNotNull(), bound(F.struct(lines.alias("lines"), F.col("covered").alias("covered")), kept))
    joined = docs.join(later, docs[id_col].eqNullSafe(later["id"]) & (version == later["version"]), "left")
    rest = [c for c in docs.columns if c != text_col]
    return joined.select(*(docs[c] for c in rest), docs[text_col].alias("text"), left.alias("left"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines")).select(
        *(F.col(c) if c != text_col else F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias(c) for c in docs.columns),
        "n_lines",
        F.when(F.col("left").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).alias("n_removed_lines"),
    )


def deduplicated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages of three or more lines that stand earlier in the table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return deduplicated_lines(docs.select("doc_id", "text"))
