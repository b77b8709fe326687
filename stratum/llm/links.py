"""Links between similar documents: star-shaped candidate pairs, exact checks on full sets, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir
from stratum.llm import arrays


#: The most that a list of ids may hold, as text, to be sent to every executor.
BROADCAST_BYTES = 64 << 20


def only(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose id is in ``ids``; ``df`` is shuffled only if the ids, which are measured, are too many to broadcast."""
    ids = ids.select("id").distinct().checkpoint()
    size = ids.select(F.sum(F.octet_length(F.col("id").cast("string")) + 8)).first()[0] or 0
    return df.join(F.broadcast(ids) if size <= BROADCAST_BYTES else ids, "id", "left_semi")


def meetings(members: DataFrame) -> DataFrame:
    """``members`` (id, size, bucket) of buckets with company, with the bucket's size ``n`` and its two ``centres``.

    The centres are the smallest id and one further member, which a hash picks anew for every bucket.  Similar documents
    share many buckets, so the picks differ while the smallest, often the original of its copies, stays.
    """
    one = F.struct("id", "size")
    centres = (
        members.groupBy("bucket")
        .agg(F.min(one).alias("least"), F.min_by(one, F.xxhash64("id", "bucket")).alias("pick"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", "n", F.array("least", "pick").alias("centres"))
        .checkpoint()
    )
    return members.join(centres, "bucket").checkpoint()


def star_pairs(met: DataFrame) -> DataFrame:
    """Candidate pairs (a, b), a < b, of each member with the centres of its buckets.

    A bucket of n members gives fewer than 2n pairs, not n squared.  Pairs whose sizes rule out a similarity of 0.8 are
    left out.
    """
    return (
        met.select("id", "size", F.explode("centres").alias("c"))
        .where("id != c.id AND 10 * least(size, c.size) >= 8 * greatest(size, c.size)")
        .select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b"))
        .distinct()
    )


def shingle_sets(met: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """The full sets of ``width``-word shingles of the documents that met another: id, shingles."""
    texts = only(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), met)

    def full_sets(data, offsets):
        data = arrays.LOWER[data]
        starts, ends, firsts = arrays.runs(data, offsets, arrays.NOT_BLANK)
        values, rows = arrays.shingles(arrays.hashes(data, starts, ends), firsts, width)
        values, firsts = arrays.sets(values, rows, len(offsets) - 1)
        return [arrays.lists(values.astype("int64"), firsts)]

    return arrays.map_texts(texts, "id", "text", "shingles array<bigint>", full_sets).checkpoint()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose full sets have a Jaccard similarity of 0.8 or more."""
    pairs = pairs.checkpoint()
    sets = only(sets, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        .where("100L * common >= 80L * (sizes - common)")
        .select("a", "b", (F.col("common") / (F.col("sizes") - F.col("common"))).alias("similarity"))
    )


def remaining_pairs(met: DataFrame, reached: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate pairs between components that share a bucket, where a link may exist that no centre took part in.

    ``reached`` holds the components (id, component) that the centres' links give.  In a fixed order of all shingles, two
    sets of similarity 0.8 share one early in both: with c shingles in common, none can be further back than c places
    from the end.  The order begins with shingles of a single component, which give no pair, then takes rare ones first, so
    that documents which merely share a common part seldom meet.  No possible link is left out.
    """
    labelled = met.where("n > 2").join(reached, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = labelled.join(mixed, "bucket", "left_semi").select("id", "component").distinct().checkpoint()
    each = only(sets, rest).join(rest, "id").select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).checkpoint()
    shared = (
        each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high").select("shingle", "n")
    )
    early = (
        each.join(shared, "shingle")
        .groupBy("id", "component", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
        .select("id", "component", "size", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("pos", "s"))
        .select("id", "component", "size", (F.col("n_shared") - F.col("pos")).alias("left"), "s.shingle")
        .where("5 * left >= 4 * size")
        .checkpoint()
    )
    x, y = early.alias("x"), early.alias("y")
    near = "x.component < y.component AND 9 * least(x.left, y.left) >= 4 * (x.size + y.size)"
    return (
        x.join(y, F.expr(f"x.shingle = y.shingle AND {near}"))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): each linked id with the smallest id that it reaches.

    Every round, each node moves to its neighbour of the least hash, or stays if its own is less, and the edges move
    along.  Hashes make long chains shrink by a constant factor.  Links and groups of any size stay in Spark; each
    round's result is a checkpoint, so a lost executor costs no earlier round.
    """
    checkpoint_dir(edges.sparkSession)
    rank = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("id"))
    edges = edges.select("a", "b").checkpoint()
    label = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = (
            both.groupBy("a").agg(F.min(rank("b")).alias("other"))
            .select("a", F.least(rank("a"), "other")["id"].alias("to"))
            .checkpoint()
        )
        label = parent.select(F.col("a").alias("id"), F.col("to").alias("root")) if label is None else (
            label.join(parent, F.col("root") == F.col("a"), "left").select("id", F.coalesce("to", "root").alias("root"))
        ).checkpoint()
        edges = (
            edges.join(parent, "a").select(F.col("to").alias("from"), "b")
            .join(parent.withColumnRenamed("a", "b"), "b")
            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
    if label is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return label.join(label.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")


def merged(reached: DataFrame, more: DataFrame) -> DataFrame:
    """The components ``reached`` (id, component) after further links (a, b); only components that these touch are worked on."""
    label = lambda x: reached.select(F.col("id").alias(x), F.col("component").alias(f"of_{x}"))
    between = more.join(label("a"), "a", "left").join(label("b"), "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = components(between).select(F.col("id").alias("old"), F.col("component").alias("new")).checkpoint()
    moved = reached.join(joined, F.col("component") == F.col("old"), "left").select("id", F.coalesce("new", "component").alias("component"))
    alone = joined.join(reached, F.col("old") == F.col("id"), "left_anti").select(F.col("old").alias("id"), F.col("new").alias("component"))
    return moved.union(alone)
