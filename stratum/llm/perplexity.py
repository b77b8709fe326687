"""Learn an n-gram language model from a corpus and score texts with it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir, shuffles_removed
from stratum.llm import arrays
from stratum.llm.automaton import DISCOUNT, Automaton, find
from stratum.llm.folds import in_fold
from stratum.llm.marks import marked, marks_of
from stratum.llm.warc import new_folder

END = int(arrays.stream(1, 9)[0])

#: Stands for the suffix of a pair of frequent words, whose context is the number of the pair.
NUMBERED = np.uint64(0xFFFFFFFFFFFFFFFF)

#: The binary logarithm of the number of ranges of keys that rare words and n-grams are looked up in, one after the other.
RANGE_BITS = 2


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, with an end after each text's last, and each text's first token."""
    data = arrays.LOWER[data]
    starts, ends, firsts = arrays.runs(data, offsets, arrays.NOT_BLANK)
    return np.insert(arrays.hashes(data, starts, ends), firsts[1:], np.uint64(END)), firsts + np.arange(len(firsts))


def gram_keys(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for two 64-bit columns."""
    one, two, three, four, five = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turned = lambda x, bits: (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))
    out = np.full(len(context), 42, np.uint64)
    for part in (context, suffix):
        out = (out + (five + np.uint64(8))) ^ (turned(part * two, 31) * one)
        out = turned(out, 27) * one + four
        out = (out ^ (out >> np.uint64(33))) * two
        out = (out ^ (out >> np.uint64(29))) * three
        out ^= out >> np.uint64(32)
    return out


def grams(words: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 2 to ``order``: where the n-grams end, and a line each for their keys, contexts and suffixes.

    The context of an n-gram lacks its last word, the suffix its first; the two keys name it.  None crosses from one text
    into the next.
    """
    at, key, last = np.arange(len(words)), words, words == np.uint64(END)
    for _ in range(order - 1):
        inside = (at[1:] == at[:-1] + 1) & ~last[at[1:] - 1]
        context, suffix = key[:-1][inside], key[1:][inside]
        at, key = at[1:][inside], gram_keys(context, suffix)
        yield at, np.stack((key, context, suffix))


def tallied(docs: DataFrame, text_col: str, length: int, repeated: Broadcast | None = None, frequent: Broadcast | None = None) -> DataFrame:
    """How often each word (key, n) or each n-gram of ``length`` words (context, suffix, n) occurs.

    Each task adds up what it has read before the shuffle, in parts of bounded size.  N-grams with a word that isn't marked
    in ``repeated`` are left out.  A pair of words that are both ``frequent`` is shuffled as one small number in place of
    two hashes; ``looked_up`` turns it back.
    """
    names = ["key"] if length == 1 else ["context", "suffix"]

    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        lines = np.concatenate([x for x, _ in parts], 1)
        _, first, which = np.unique(lines[0], return_index=True, return_inverse=True)
        return lines[:, first], np.bincount(which, np.concatenate([n for _, n in parts]), len(first)).astype(np.int64)

    def batch_of(lines: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in lines[-len(names) :]), pa.array(n)], names=[*names, "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            data, offsets = arrays.flat(batch.column(0))
            for first, last in arrays.pieces(offsets, 1 << 20):
                words, _ = tokens(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                lines = words[None]
                for at, lines in grams(words, length):
                    pass
                if repeated is not None:
                    again = marked(repeated.value, words)
                    again = again[at - 1] & again[at]
                    at, lines = at[again], lines[:, again]
                if frequent is not None:
                    number = find(frequent.value[0], words)
                    before, last_word = number[at - 1], number[at]
                    both = (before >= 0) & (last_word >= 0)
                    lines[:2, both] = before[both] * len(frequent.value[0]) + last_word[both]
                    lines[2, both] = NUMBERED
                parts.append(added([(lines, np.ones(lines.shape[1], np.int64))]))
                if sum(len(n) for _, n in parts) > 1_000_000:
                    parts = [added(parts)]
                    if len(parts[0][1]) > 500_000:
                        yield batch_of(*parts.pop())
        if parts:
            yield batch_of(*added(parts))

    schema = ", ".join(f"{name} bigint" for name in [*names, "n"])
    return arrays.map_batches(docs.select(text_col), run, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def looked_up(pairs: DataFrame, frequent: Broadcast) -> DataFrame:
    """``pairs`` of words as hashes: context, suffix and n, the suffix's ``lower`` if it is frequent, and whether the context is ``often`` met."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = frequent.value
        for batch in batches:
            context, suffix, n = (column.to_numpy() for column in batch.columns)
            numbered = suffix.view(np.uint64) == NUMBERED
            before, last = (np.where(numbered, -1, find(words, x.view(np.uint64))) for x in (context, suffix))
            before[numbered], last[numbered] = np.divmod(context[numbered], max(len(words), 1))
            hashes = lambda number, x: np.where(numbered, words[number].view(np.int64), x) if len(words) else x
            lower = pa.array(logs[last] if len(words) else np.zeros(len(n)), mask=last < 0)
            yield pa.RecordBatch.from_arrays([pa.array(hashes(before, context)), pa.array(hashes(last, suffix)), pa.array(n), lower, pa.array(before >= 0)], names=names)

    names = ["context", "suffix", "n", "lower", "often"]
    return arrays.map_batches(pairs, run, "context bigint, suffix bigint, n bigint, lower double, often boolean")


def stored(df: DataFrame) -> DataFrame:
    """``df``, written once to a new folder that all executors share."""
    folder = new_folder(df.sparkSession, "grams")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fit(docs: DataFrame, text_col: str = "text", order: int = 2, word_share: float = 2e-7, share: float = 2e-7, least: int = 2) -> tuple[Automaton, DataFrame, int, np.ndarray]:
    """The automaton, the table of words and n-grams, the number of tokens in ``docs``, and the marks of the table's n-grams.

    Every word counts, and every n-gram of up to ``order`` words that occurs ``least`` times, however large the corpus.  What
    rarer ones make up of their context's occurrences goes to the backoff weight, so chances still add up to 1.

    The automaton holds the frequent part of the model, so that hot n-grams need no join: words that make up
    ``word_share`` of all tokens and longer n-grams that make up ``share``.  That bounds what the driver and the tasks hold.
    The table has a row for each of the others: key, single (for words, the log10 of the count + 1) and path, what each
    occurrence adds to the log10 probability of a text.  An n-gram adds its own probability in place of the one by its
    suffix, and its backoff weight for the word that follows.
    """
    checkpoint_dir(docs.sparkSession)
    counts = tallied(docs, text_col, 1).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unit = math.log10(total + distinct + 1)
    single, none = F.log10(F.col("n") + 1), F.lit(None).cast("bigint")
    level, levels = counts.select("key", none.alias("context"), none.alias("suffix"), "n", single.alias("single"), (single - unit).alias("log"), single.alias("gain")), []
    known = level.where(F.col("n") >= word_share * total).select("key", "log").toArrow()
    by = np.argsort(known["key"].to_numpy().view(np.uint64))
    words = docs.sparkSession.sparkContext.broadcast((known["key"].to_numpy().view(np.uint64)[by], known["log"].to_numpy()[by]))
    # An n-gram occurs no more often than any of its words.
    repeated = docs.sparkSession.sparkContext.broadcast(marks_of(counts.where(F.col("n") >= least)))
    for length in range(2, order + 1):
        again = level.where(F.col("n") >= least)  # others are in no longer n-gram that counts
        lower = again.select(F.col("key").alias("suffix"), F.col("log").alias("lower"))
        seen = tallied(docs, text_col, length, repeated, words if length == 2 else None).where(F.col("n") >= least)
        if length == 2:  # only pairs with a rare word have to be joined to their words
            seen = stored(looked_up(seen, words))
            rare = seen.where("lower IS NULL").drop("lower").join(lower, "suffix").select(*seen.columns).checkpoint()
            seen = seen.where("lower IS NOT NULL").union(rare)
        else:
            seen = stored(seen.join(lower, "suffix").withColumn("often", F.lit(False)))
        # A context is followed by a token each time, if only by the end; so its own count is that of all that follow.
        times = again.select(F.col("key").alias("context"), F.col("n").alias("times"))
        kept = seen.groupBy("context").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"), (1 - F.sum(F.pow(F.lit(10.0), "lower"))).alias("unseen"))
        left = (F.col("times") - F.col("n") + DISCOUNT * F.col("kinds")) / F.col("times")
        after = kept.join(times, "context").select("context", "times", (F.log10(left) - F.log10(F.greatest("unseen", F.lit(1e-9)))).alias("weight")).checkpoint()
        weights = again.join(after.select(F.col("context").alias("key"), "weight"), "key", "left").fillna(0.0, ["weight"])
        levels.append(stored(weights.unionByName(level.where(F.col("n") < least).withColumn("weight", F.lit(0.0)))))
        log = F.log10((F.col("n") - DISCOUNT) / F.col("times"))
        often = (F.col("times") >= word_share * total) & F.lit(length == 2)
        weighed = seen.where("often").join(F.broadcast(after.where(often)), "context").unionByName(seen.where("NOT often").join(after.where(~often), "context"))
        level = weighed.select(
            F.xxhash64("context", "suffix").alias("key"), "context", "suffix", "n", F.lit(None).cast("double").alias("single"),
            log.alias("log"), (log - F.col("lower") - F.col("weight")).alias("gain"),
        )
    levels.append(level.withColumn("weight", F.lit(0.0)))
    limits = [word_share * total, *[max(word_share, share) * total] * (order - 1)]
    frequent = [table.where(F.col("n") >= n).drop("n", "gain").toArrow() for table, n in zip(levels, limits)]
    others = [x.where(F.col("n") < n).select("key", "single", (F.col("gain") + F.col("weight")).alias("path")) for x, n in zip(levels, limits)]
    table = stored(reduce(DataFrame.union, others))
    return Automaton.of(frequent, unit, END), table, total, marks_of(table.where("single IS NULL").select("key"))


def scores(docs: DataFrame, model: tuple[Automaton, DataFrame, int, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_tokens, n_known (those that the training texts hold), train_tokens, base_score and score.

    ``base_score`` is the log10 probability by single words with add-one smoothing, ``score`` that by all n-grams.
    NULL and empty texts have one token, the end.  Words and n-grams too rare for the automaton are joined to the table;
    the others, which include all hot ones, never enter a shuffle, nor do most that the table doesn't have.  The join takes
    one range of keys at a time and removes its shuffle files before the next, so the disk holds only a part of them at once.
    """
    automaton, table, total, marks = model
    shared = docs.sparkSession.sparkContext.broadcast((automaton, marks))

    def work(data, offsets):
        a, known_grams = shared.value
        words, firsts = tokens(data, offsets)
        number = find(a.words, words)
        known = number >= 0
        single = np.where(known, a.word_logs[number] if len(a.word_logs) else 0, 0.0) - a.unit
        path = a.walk(number) - np.where(known, 0, a.unit)
        ends, rare = [np.flatnonzero(~known)], [words[~known]]
        for at, (key, _, _) in grams(words, a.order):
            missing = np.flatnonzero(marked(known_grams, key))
            missing = missing[find(a.grams, key[missing]) < 0]
            ends.append(at[missing])
            rare.append(key[missing])
        ends, rare = np.concatenate(ends), np.concatenate(rare)
        by = np.argsort(ends, kind="stable")
        bounds = np.searchsorted(ends[by], firsts)
        add = lambda x: np.add.reduceat(x, firsts[:-1])
        return [np.diff(firsts), add(known.astype(np.int64)), add(single), add(path), arrays.lists(rare[by].view(np.int64), bounds)]

    schema = "n_tokens bigint, n_frequent bigint, single double, path double, rare array<bigint>"
    in_range = lambda keys, k: keys.where(F.shiftrightunsigned("key", 64 - RANGE_BITS) == k)
    with shuffles_removed(docs.sparkSession):
        read = arrays.map_texts(docs, id_col, text_col, schema, work).withColumn("row", F.monotonically_increasing_id()).checkpoint()
        rare = read.select("row", F.explode("rare").alias("key"))
        parts = [
            in_range(rare, k).join(in_range(table, k), "key").groupBy("row")
            .agg(F.count("single").alias("found"), F.sum("single").alias("logs"), F.sum("path").alias("paths")).checkpoint()
            for k in range(1 << RANGE_BITS)
        ]
    rest = reduce(DataFrame.union, parts).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("found", "logs", "paths")))
    extra = lambda c: F.coalesce(F.col(c), F.lit(0))
    return read.drop("rare").join(rest, "row", "left").select(
        id_col, "n_tokens", (F.col("n_frequent") + extra("found")).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("single") + extra("logs")).alias("base_score"), (F.col("path") + extra("paths")).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model of those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out: Column = in_fold("doc_id", 7, 2)
    with shuffles_removed(spark):
        model = fit(docs.where(~held_out))
    return scores(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
