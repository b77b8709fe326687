"""Score the quality of documents by boosted trees over statistics of their texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import arrays, trees
from stratum.llm.folds import in_fold

_BYTE = np.arange(256)
UPPER = (_BYTE >= 65) & (_BYTE <= 90)
DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
MARK = (_BYTE > 32) & (_BYTE < 127) & ~DIGIT & ~UPPER & ~((_BYTE >= 97) & (_BYTE <= 122))
SYMBOL = MARK & ~np.isin(_BYTE, np.frombuffer(b".,;:'\"()-?!", np.uint8))


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text: sizes, shares of kinds of characters and words, repetition, lines."""
    n_bytes = np.diff(offsets)
    starts, ends, firsts = arrays.runs(data, offsets, arrays.NOT_BLANK)
    words = np.diff(firsts)
    row = np.repeat(np.arange(len(words)), words)
    hashed = arrays.hashes(arrays.LOWER[data], starts, ends)
    length = ends - starts
    per_word = lambda flags: arrays.sums(np.asarray(flags).astype(np.int64), firsts) / np.maximum(words, 1)
    per_byte = lambda table: arrays.sums(table[data].astype(np.int64), offsets) / np.maximum(n_bytes, 1)
    again = np.concatenate(([False], (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])))[: len(row)]
    final = data[ends - 1]
    distinct = np.diff(arrays.sets(hashed, row, len(words))[1])
    alone = (length == 1) & MARK[final]
    return np.stack(
        [
            np.log1p(words), n_bytes / np.maximum(words, 1), distinct / np.maximum(words, 1) ** 0.8, per_word(again),
            per_word(length <= 3), per_word(length >= 12), per_word(np.isin(final, [33, 46, 63])), per_word(final == 44),
            per_word(SYMBOL[final]), per_word(alone), per_word(UPPER[data[starts]]), per_byte(UPPER), per_byte(DIGIT),
            per_byte(MARK), per_byte(SYMBOL), per_byte(_BYTE == 10), per_byte(_BYTE >= 128),
        ],
        1,
    )


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = 20_000) -> trees.Trees:
    """Learn from labelled documents; ``labels`` has an id and a label of 0 or 1, NULL labels are left out.

    At most about ``most`` documents are used, picked by a hash of the id: only their statistics reach the driver.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, most / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    numbers = lambda data, offsets: [arrays.lists(statistics(data, offsets).ravel(), np.arange(len(offsets)) * WIDTH)]
    table = arrays.map_texts(texts, ["id", "label"], "text", "x array<double>", numbers).toArrow()
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH) if len(table) else np.zeros((0, WIDTH))
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    return trees.fit(x[order], table["label"].to_numpy()[order])


WIDTH = statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]


def quality_scores(docs: DataFrame, model: trees.Trees, keep: str | list[str] = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1: the higher, the likelier label 1.  NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = lambda data, offsets: [shared.value.scores(statistics(data, offsets))]
    return arrays.map_texts(docs, keep, text_col, "score double", score)


def fit_on_tables(spark: SparkSession, sf_dir: str) -> trees.Trees:
    """Learn from the labelled documents of a folder that are not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    return fit_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; 0.3 is the least score that counts as good."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = quality_scores(docs, fit_on_tables(spark, sf_dir))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
