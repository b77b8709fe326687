"""Find and cut benchmark passages in training documents, with one FM-index for each shard of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.llm import arrays
from stratum.llm.fmindex import FMIndex
from stratum.llm.lines import bound

FOUND = "n_words bigint, n_hit bigint, items array<bigint>, word_from array<int>, word_to array<int>, cut_from array<int>, cut_to array<int>"


class Phrases:
    """All windows of some benchmark items as numbered words; equal windows of several items stand once."""

    def __init__(self, items: pa.Table, width: int):
        column = items.column(1).combine_chunks()
        data, offsets = arrays.flat(column if isinstance(column, pa.Array) else pa.array([], pa.string()))
        data = arrays.LOWER[data]
        starts, ends, firsts = arrays.runs(data, offsets, arrays.ALPHANUMERIC)
        self.words, numbers = np.unique(arrays.hashes(data, starts, ends), return_inverse=True)
        lines, owners = [], []
        for item, first, last in zip(items.column(0).to_pylist(), firsts[:-1], firsts[1:]):
            for k in range(first, max(last - width, first) + 1 if last > first else first):
                part = numbers[k : min(k + width, last)] + 2
                lines.append(np.concatenate((np.zeros(width - len(part), np.int64), part)))
                owners.append(item)
        table = np.array(lines, np.int64).reshape(-1, width)
        self.windows, same = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(1)
        named = np.array([x is not None for x in owners], bool)
        same = same.ravel()[named]
        order = np.argsort(same, kind="stable")
        self.items = np.array([x for x in owners if x is not None], np.int64)[order]
        self.first_item = np.searchsorted(same[order], np.arange(len(self.windows) + 1))


def known_runs(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the text to index: a line each for symbol, row, number in its text, first and last byte.

    A word that no phrase has can't lie in a hit, so it only separates: the index covers the runs of known words that
    are long enough for the shortest phrase, each after a separator, symbol 1.
    """
    least = int(phrases.lengths.min()) if len(phrases.lengths) else 1 << 30
    counts, found = np.zeros(len(offsets) - 1, np.int64), [np.zeros((5, 0), np.int64)]
    for first, last in arrays.pieces(offsets):
        part = arrays.LOWER[data[offsets[first] : offsets[last]]]
        starts, ends, firsts = arrays.runs(part, offsets[first : last + 1] - offsets[first], arrays.ALPHANUMERIC)
        counts[first:last] = np.diff(firsts)
        if not len(starts) or not len(phrases.words):
            continue
        words = arrays.hashes(part, starts, ends)
        number = np.minimum(np.searchsorted(phrases.words, words), len(phrases.words) - 1)
        known = phrases.words[number] == words
        row = np.repeat(np.arange(first, last), np.diff(firsts))
        opens = np.concatenate(([True], (known[1:] != known[:-1]) | (row[1:] != row[:-1])))
        length = np.diff(np.append(np.flatnonzero(opens), len(opens)))
        keep = np.flatnonzero(known & np.repeat(length >= least, length))
        lines = np.stack((number + 2, row, np.arange(len(row)) - firsts[row - first], starts + offsets[first], ends + offsets[first]))
        found.append(np.insert(lines[:, keep], np.flatnonzero(opens[keep]), 1, axis=1))
    return counts, np.concatenate(found, 1)


def spread(first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each of ``first``, as often as ``times`` says."""
    return np.repeat(first - np.cumsum(times) + times, times) + np.arange(int(times.sum()))


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (row, first word, last word, first byte, last byte) in order, with those that touch or overlap as one."""
    spans = spans[:, np.lexsort(spans[1::-1])]
    reach = np.maximum.accumulate((spans[0] << 32) + spans[2])
    opens = np.concatenate(([True], (spans[0, 1:] << 32) + spans[1, 1:] > reach[:-1]))[: spans.shape[1]]
    starts = np.flatnonzero(opens)
    most = np.maximum.reduceat(spans[[2, 4]], starts, axis=1) if len(starts) else spans[[2, 4]]
    return np.stack((spans[0, starts], spans[1, starts], most[0], spans[3, starts], most[1]))


def shard_hits(batch: pa.RecordBatch, phrases: Phrases) -> list[pa.Array]:
    """The columns of ``FOUND`` for the texts of one shard, joined with what earlier passes left in the batch."""
    data, offsets = arrays.flat(batch.column(0))
    n = len(batch)
    counts, text = known_runs(data, offsets, phrases)
    spans, pairs = np.zeros((5, 0), np.int64), np.zeros((2, 0), np.int64)
    if text.shape[1]:
        index = FMIndex(text[0])
        which, low, high = index.search(phrases.windows, phrases.lengths)
        at, which = index.locate(spread(low, high - low)), np.repeat(which, high - low)
        end = at + phrases.lengths[which] - 1
        row = text[1, at]
        spans = np.stack((row, text[2, at], text[2, end] + 1, text[3, at] - offsets[row], text[4, end] - offsets[row]))
        many = np.diff(phrases.first_item)[which]
        pairs = np.stack((np.repeat(row, many), phrases.items[spread(phrases.first_item[which], many)]))
    if "cut_from" in batch.schema.names:
        rows = lambda name: np.repeat(np.arange(n), np.diff(batch.column(name).offsets.to_numpy()))
        values = lambda name: batch.column(name).flatten().to_numpy().astype(np.int64)
        spans = np.concatenate((spans, [rows("word_from"), *map(values, ("word_from", "word_to", "cut_from", "cut_to"))]), 1)
        pairs = np.concatenate((pairs, [rows("items"), values("items")]), 1)
    spans, pairs = merged(spans), np.unique(pairs, axis=1)
    hits = np.bincount(spans[0], spans[2] - spans[1], n).astype(np.int64)
    edges = np.arange(n + 1)
    bounds = np.searchsorted(spans[0], edges)
    return [
        pa.array(counts), pa.array(hits), arrays.lists(pairs[1], np.searchsorted(pairs[0], edges)),
        *(arrays.lists(x.astype(np.int32), bounds) for x in spans[1:]),
    ]


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", phrase_col: str = "text", width: int = 10, block_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with the words that lie inside any occurrence of a benchmark phrase.

    A phrase is ``width`` consecutive words of an item; an item of fewer words is one phrase, one of none has no part.
    Words are runs of letters, digits and characters outside ASCII, A-Z as a-z.  Added: n_words, n_hit (words inside an
    occurrence), items (those with an occurring phrase, unless their id is NULL), the hit words as spans word_from-word_to, and the bytes
    cut_from-cut_to that they cover.  NULL and empty texts have no words.  Columns of these names give way to the new.

    The phrases go to every task in blocks of about ``block_bytes`` bytes of text, one pass for each block, so neither
    a task nor the driver holds a large benchmark whole; documents are never shuffled.
    """
    added = StructType.fromDDL(FOUND)
    docs = docs.drop(*added.names)
    phrases = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(phrase_col).alias("phrase")).where("phrase IS NOT NULL")
    size = phrases.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for k in range(blocks):
        block = Phrases(phrases.where(F.pmod(F.xxhash64("item", "phrase"), F.lit(blocks)) == k).toArrow(), width)
        docs = one_pass(docs, text_col, docs.sparkSession.sparkContext.broadcast(block), added)
    return docs


def one_pass(docs: DataFrame, text_col: str, phrases, added: StructType) -> DataFrame:
    """Search one block of phrases; a shard is an Arrow batch of documents."""
    kept = [c for c in docs.schema.fields if c.name not in added.names]
    out = StructType(kept + added.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1 : len(kept) + 1], *shard_hits(batch, phrases.value)], names=out.names)

    return arrays.map_batches(docs.select(F.col(text_col).alias("\0"), *docs.columns), run, out)


def without_hits(text_col: str = "text") -> Column:
    """The text of a result of ``contamination`` without the spans that it names."""
    whole = F.struct(F.col(text_col).cast("binary").alias("text"), F.col("cut_from").alias("ends"), F.col("cut_to").alias("starts"))

    def left(row: Column) -> Column:
        gaps = F.zip_with(F.concat(F.array(F.lit(0)), row["starts"]), F.concat(row["ends"], F.array(F.octet_length(row["text"]))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return F.array_join(F.transform(gaps, lambda g: F.substring(row["text"], g["a"] + 1, g["b"] - g["a"]).cast("string")), "")

    return F.when(F.size("cut_from") > 0, bound(whole, left)).otherwise(F.col(text_col))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of its words, of those in benchmark passages, and of the items they come from."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    found = contamination(read("documents").select("doc_id", "text"), read("benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
