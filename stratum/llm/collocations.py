"""Find phrases whose words occur together more often than apart, from a weighted de Bruijn graph of word sequences.

The graph's edges are sequences of four words; each joins the node of its first three words to that of its last three.  Only
the edges are counted over the texts, and the count of any shorter sequence is what flows out of it: all edges that begin
with it, plus the places where a piece of text ends too early for an edge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.context import checkpoint_dir
from stratum.llm import arrays
from stratum.llm.links import components
from stratum.llm.marks import marked, marks_of
from stratum.llm.perplexity import stored

_BYTE = np.arange(256)
#: Bytes that end a piece of text: . , ; : ! ? and 0x0A to 0x0D.
BORDER = np.isin(_BYTE, [*b".,;:!?"]) | ((_BYTE >= 10) & (_BYTE <= 13))
WORD = ~BORDER & (_BYTE != 32) & (_BYTE != 9)
#: Longest phrase in words.
ORDER = 4


class Sequences:
    """The word sequences of some texts: ``alive[k]`` tells where one of k words begins that may be frequent."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, marks: list[np.ndarray]):
        self.data = arrays.LOWER[data]
        self.starts, self.ends, firsts = arrays.runs(self.data, offsets, WORD)
        n, self.row = len(self.starts), np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        self.words = arrays.mix(arrays.hashes(self.data, self.starts, self.ends) ^ groups[self.row])
        borders = np.concatenate(([0], np.cumsum(BORDER[self.data])))
        joined = np.zeros(n, bool)
        joined[:-1] = (borders[self.ends[:-1]] == borders[self.starts[1:]]) & (self.row[:-1] == self.row[1:])
        self.alive = [np.ones(n, bool), np.ones(n, bool), joined]
        for width in range(2, ORDER + 1):
            if width > 2:
                both = np.zeros(n, bool)
                both[:-1] = self.alive[-1][:-1] & self.alive[-1][1:]
                self.alive.append(both)
            if width - 2 < len(marks):
                at = np.flatnonzero(self.alive[-1])
                self.alive[-1][at[~marked(marks[width - 2], self.keys(at, width))]] = False
            elif width - 2 == len(marks):
                break

    def keys(self, at: np.ndarray, width: int) -> np.ndarray:
        """Hashes of the sequences of ``width`` words that begin at the words ``at``; the group is part of them."""
        total = np.zeros(len(at), np.uint64)
        for k, factor in enumerate(arrays.stream(width, 11) | np.uint64(1)):
            total += self.words[at + k] * factor
        return arrays.mix(total)

    def texts(self, at: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The ``lengths`` words from each of ``at`` on, with one blank between them."""
        before = np.cumsum(lengths) - lengths
        word = np.repeat(at - before, lengths) + np.arange(int(lengths.sum()))
        size = self.ends[word] - self.starts[word] + 1
        stop = np.cumsum(size)
        place = np.repeat(self.starts[word] - (stop - size), size) + np.arange(int(size.sum()))
        out, keep = np.append(self.data, np.uint8(32))[place], np.ones(len(place), bool)
        out[stop - 1] = 32
        last = stop[before + lengths - 1]
        keep[last - 1] = False
        offsets = np.concatenate(([0], last - np.arange(1, len(last) + 1))).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(out[keep])))


def over_texts(docs: DataFrame, work, schema: str) -> DataFrame:
    """What ``work`` makes of the texts and their groups, piece by piece: a list of Arrow columns each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flat(batch.column(0))
            names = batch.column(1)
            raw, at = arrays.flat(names)
            groups = np.zeros(len(names), np.uint64)
            filled = np.diff(at) > 0
            # Scrambled once more, or a word that is also its group's name would cancel out.
            groups[filled] = arrays.mix(arrays.hashes(raw, at[:-1][filled], at[1:][filled]) + np.uint64(1))
            for first, last in arrays.pieces(offsets, 4 << 20):
                columns = work(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], groups[first:last], names.slice(first, last - first))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[f.split()[0] for f in schema.split(", ")])

    return arrays.map_batches(docs, run, schema)


def frequent(docs: DataFrame, width: int, marks: list[np.ndarray], least: int) -> np.ndarray:
    """Marks of the sequences of ``width`` words that occur ``least`` times in a group, among those whose parts may do so."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def work(data, offsets, groups, _):
        found = Sequences(data, offsets, groups, shared.value)
        keys, n = np.unique(found.keys(np.flatnonzero(found.alive[width]), width), return_counts=True)
        return [keys.view(np.int64), n]

    counts = over_texts(docs, work, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return marks_of(counts.where(F.col("n") >= least))


def edges(docs: DataFrame, marks: list[np.ndarray]) -> DataFrame:
    """The graph: how often each sequence (group, phrase, n) is the longest that goes on from a word, four words at most.

    One of four words is an edge.  A shorter one stands where the piece ends, or where no frequent phrase goes on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def work(data, offsets, groups, names):
        found = Sequences(data, offsets, groups, shared.value)
        lengths = 1 + sum(a.astype(np.int64) for a in found.alive[2:])
        keys = np.zeros(len(lengths), np.uint64)
        for width in range(1, ORDER + 1):
            at = np.flatnonzero(lengths == width)
            keys[at] = found.keys(at, width)
        _, at, n = np.unique(keys, return_index=True, return_counts=True)
        return [names.take(pa.array(found.row[at])), found.texts(at, lengths[at]), n]

    return over_texts(docs, work, "group string, phrase string, n bigint").groupBy("group", "phrase").agg(F.sum("n").alias("n"))


#: All shorter phrases of two or more words within the words ``w`` of a phrase.
WITHIN = "flatten(transform(sequence(2, size(w) - 1), k -> transform(sequence(1, size(w) - k + 1), i -> array_join(slice(w, i, k), ' '))))"
#: The phrase and all shorter ones that it begins with.
BEGINNINGS = "transform(sequence(1, size(split(phrase, ' '))), k -> array_join(slice(split(phrase, ' '), 1, k), ' '))"


def paths(counts: DataFrame) -> DataFrame:
    """Compact the graph: edges in a row whose nodes have no other edge make up one path, a passage that is always repeated whole.

    ``counts`` holds group, phrase and count ``a`` of the frequent phrases.  The result names, for each edge on a path of
    several, the ``path``, by its least edge, and how many words that has.
    """
    words, name = F.split("phrase", " "), F.concat("group", F.lit("\n"), "phrase")
    whole = counts.where(F.size(words) == ORDER)
    node = lambda first: F.array_join(F.slice(words, first, ORDER - 1), " ").alias("node")
    into, out = whole.select("group", "a", node(2), name.alias("from")), whole.select("group", "a", node(1), name.alias("to"))
    nodes = counts.select("group", "a", F.col("phrase").alias("node"))
    on = ["group", "a", "node"]
    # All that flows through such a node comes in by one edge and leaves by one.
    links = into.join(nodes, on, "left_semi").join(out, on).select(F.col("from").alias("a"), F.col("to").alias("b")).where("a != b")
    parts = components(links).checkpoint()
    sizes = parts.groupBy("component").agg((F.count("*") + ORDER - 1).alias("path_words"))
    text = lambda c, k: F.split(F.col(c), "\n")[k]
    return parts.join(sizes, "component").select(text("id", 0).alias("group"), text("id", 1).alias("phrase"), text("component", 1).alias("path"), "path_words")


def scored_phrases(counts: DataFrame, least: int) -> DataFrame:
    """Phrases of two or more words that occur ``least`` times: a, and l, r and the score of their weakest cut.

    A cut splits a phrase in two; its score is 2,000,000 a / (l + r), rounded down, with the counts l and r of both parts.  Of
    equal scores the first cut counts.
    """
    words, k = F.split("phrase", " "), F.col("k")
    cuts = (
        counts.where(F.col("a") >= least)
        .select("group", "phrase", "a", words.alias("words"), F.explode(F.expr("slice(array(1, 2, 3), 1, size(split(phrase, ' ')) - 1)")).alias("k"))
        .select("group", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), k), " ").alias("first"), F.array_join(F.slice("words", k + 1, F.lit(ORDER)), " ").alias("rest"))
    )
    part = lambda name, n: counts.select("group", F.col("phrase").alias(name), F.col("a").alias(n))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    return (
        cuts.join(part("first", "l"), ["group", "first"]).join(part("rest", "r"), ["group", "rest"])
        .groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, share: int = 80, group_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each group: group, rank, phrase, a, l, r, n, score, path and path_words.

    Phrases lie within pieces of text, which end at ``.,;:!?`` and line breaks, and count in lower case (A-Z only).  ``a`` is
    how often one occurs, at least ``least`` times; l, r and score are explained at ``scored_phrases``; ``n`` counts the
    group's words.  A phrase gives way to any longer one that holds it and has ``share`` percent of its occurrences or more.
    Phrases of four words from a longer passage that is always repeated whole have the same ``path``, and its length in words.

    NULL in the group column is the group ``und``; NULL texts have no words.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(group_col), F.lit("und")).alias("group"))
    marks: list[np.ndarray] = []
    for width in range(2, ORDER):
        marks.append(frequent(docs, width, marks, least))
    graph = stored(edges(docs, marks))
    flows = graph.select("group", "n", F.explode(F.expr(BEGINNINGS)).alias("phrase"))
    counts = flows.groupBy("group", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least).checkpoint()
    phrases = counts.where("instr(phrase, ' ') > 0")
    longer = (
        phrases.select("group", "a", F.split("phrase", " ").alias("w")).where("size(w) > 2")
        .select("group", "a", F.explode(F.array_distinct(F.expr(WITHIN))).alias("phrase"))
        .groupBy("group", "phrase").agg(F.max("a").alias("within"))
    )
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = (
        scored_phrases(counts, least).join(longer, ["group", "phrase"], "left")
        .where(F.expr(f"within IS NULL OR cast(100 as decimal(3, 0)) * cast(within as decimal(19, 0)) < cast({share} as decimal(3, 0)) * cast(a as decimal(19, 0))"))
        .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    )
    words = graph.groupBy("group").agg(F.sum("n").alias("n"))
    return kept.join(words, "group").join(paths(counts), ["group", "phrase"], "left").select(
        F.col("group").alias(group_col), "rank", "phrase", "a", "l", "r", "n", "score", "path", "path_words"
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
