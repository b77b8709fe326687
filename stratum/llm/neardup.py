"""Near-duplicate documents by one-permutation hashing: one hash a shingle, optimal densification, banded buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir
from stratum.llm import arrays, links

#: A pair of similarity 0.8 shares at least one of 42 bands of 6 bins with a chance of 0.999997.
BINS, BANDS, ROWS = 256, 42, 6


def densified(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` minima for each set of 52-bit hashes; sets may be empty, then so is their row (all 0).

    The upper bits of a hash pick its bin, so a bin's least hash is its first in ascending order.  An empty bin copies
    a filled one: bins are tried in an order that depends on the empty bin alone, the same for all documents, which
    keeps the chance of equal values at the Jaccard similarity.
    """
    n = len(firsts) - 1
    row, place = np.repeat(np.arange(n), np.diff(firsts)), (values >> np.uint64(44)).astype(np.int64)
    slot = row * BINS + place
    new = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1]))) if len(slot) else np.zeros(0, np.int64)
    out, filled = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    out[slot[new]], filled[slot[new]] = values[new], True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(firsts) > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        donor = arrays.mix((empty % BINS + BINS * attempt).astype(np.uint64)).astype(np.int64) % BINS + empty // BINS * BINS
        found = filled[donor]
        out[empty[found]] = out[donor[found]]
        empty = empty[~found]
    return out.reshape(n, BINS)


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """Per document the number of its distinct shingles, a 128-bit key of the whole set, and its band hashes."""
    factors = arrays.stream(ROWS, 3) | np.uint64(1)
    salts = arrays.stream(BANDS, 4)

    def work(data, offsets):
        n, data = len(offsets) - 1, arrays.LOWER[data]
        starts, ends, firsts = arrays.runs(data, offsets, arrays.NOT_BLANK)
        values, rows = arrays.shingles(arrays.hashes(data, starts, ends), firsts, width)
        values, firsts = arrays.sets(values, rows, n)
        sizes = np.diff(firsts)
        keys = [arrays.sums(arrays.mix(values ^ salt), firsts).astype(np.int64) for salt in arrays.stream(2, 5)]
        bins = densified(values, firsts)[:, : BANDS * ROWS].reshape(n, BANDS, ROWS)
        bands = arrays.mix((bins * factors).sum(2, dtype=np.uint64) + salts).astype(np.int64)
        full = np.where(sizes > 0, BANDS, 0)
        return [sizes, *keys, arrays.lists(bands[sizes > 0].ravel(), np.concatenate(([0], np.cumsum(full))))]

    return arrays.map_texts(docs, id_col, text_col, "n_shingles bigint, key_1 bigint, key_2 bigint, bands array<bigint>", work)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """Per document: id, n_shingles, component_id and whether it is the one document of its component to keep.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is 0.8 or more.  Words
    end at ASCII white space, A-Z count as a-z, a shorter text is one shingle.  ``component_id`` is the smallest id
    that links reach.  A document without words, NULL included, is linked with nothing and kept.  Rows that repeat an
    id are each returned.  An empty table gives an empty result.

    Documents with equal sets are one class from the start, however many they are; only classes meet in buckets.  There
    each is compared with two centres; links that no centre takes part in are then looked for between the components found.
    """
    checkpoint_dir(docs.sparkSession)
    found = sketches(docs, id_col, text_col, width).checkpoint()
    by_set = ["key_1", "key_2", "n_shingles"]
    classes = (
        found.where(F.col("n_shingles") > 0).groupBy(*by_set)
        .agg(F.min(id_col).alias("id"), F.first("bands").alias("bands"))
        .where("id IS NOT NULL")
        .checkpoint()
    )
    members = classes.select("id", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    met = links.meetings(members)
    sets = links.shingle_sets(met, docs, id_col, text_col, width)
    reached = links.components(links.confirmed(links.star_pairs(met), sets)).checkpoint()
    more = links.confirmed(links.remaining_pairs(met, reached, sets), sets)
    reached = links.merged(reached, more)
    labels = classes.join(reached, "id", "left").select(*by_set, F.coalesce("component", "id").alias("component_id"))
    own = F.coalesce("component_id", F.col(id_col))
    return found.drop("bands").join(labels, by_set, "left").select(
        id_col, "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col(id_col)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicates among all documents and mark the one of each group to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
