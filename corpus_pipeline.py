"""Clean a corpus for training: each stage takes the documents that the one before kept and returns its own."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir
from stratum.llm import bpe, decontaminate, lines, neardup, quality


def aside(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and ``own``, all other columns in one, whose names no operator can then take for its own."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("own"))


def restored(worked: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a result for ``aside(docs)``; ``n_chars`` is that of the text as it is now."""
    now = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text").cast("bigint"), F.col("own")["n_chars"])}
    return worked.select(*(now.get(c, F.col("own")[c]).alias(c) for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of a quality score of 0.3 or more."""
    scored = quality.quality_scores(aside(docs), quality.fit_on_tables(spark, sf_dir), ["text", "own"])
    return restored(scored.where("score >= 0.3"), docs)


def documents_without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere before; one of which nothing is left goes."""
    return restored(lines.deduplicated_lines(aside(docs)).where("n_removed_lines = 0 OR trim(text) != ''"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates on five-word shingles, and one row of those equal in id and text.

    Rows without an id all stay, as nothing names them.
    """
    gone = neardup.near_duplicates(docs, width=5).where("NOT kept").select("doc_id")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    left = docs.join(gone, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def documents_without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items hold too."""
    found = decontaminate.contamination(aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return restored(found.withColumn("text", decontaminate.without_hits()), docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, by the multilingual ranks of the folder TOKENIZER_DIR."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).select("doc_id", "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line deduplication", documents_without_repeated_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", documents_without_benchmarks),
    ("byte-level BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{spark.range(1).select(F.expr('uuid()')).first()[0]}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
