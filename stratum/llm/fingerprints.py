"""MinHash fingerprints of whole texts, how alike two of them are, and the documents whose fingerprints meet."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stratum.context import checkpoint_dir, shuffles_removed
from stratum.llm import arrays, links

#: Hash permutations, each kept as 8 bits; 25 bands of 5 find a similarity of 0.8 with a chance of 0.9999.
PERMUTATIONS, BANDS, ROWS = 128, 25, 5


def signatures(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> np.ndarray:
    """For each text the least value of every permutation over its ``width``-word shingles, as one byte.

    A permutation is x -> ax + b modulo 2^32 with an odd a, over hashed shingles.  A text without words has all 255.
    """
    data = arrays.LOWER[data]
    starts, ends, firsts = arrays.runs(data, offsets, arrays.NOT_BLANK)
    values, rows = arrays.shingles(arrays.hashes(data, starts, ends), firsts, width)
    values, bounds = (values >> np.uint64(32)).astype(np.uint32), np.searchsorted(rows, np.arange(len(offsets)))
    a, b = arrays.stream(2 * PERMUTATIONS, 7).astype(np.uint32).reshape(2, -1, 1)
    a |= np.uint32(1)
    out = np.full((len(offsets) - 1, PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for k, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
        for at in range(first, last, 2048):
            np.minimum(out[k], (values[at : min(at + 2048, last)] * a + b).min(1), out=out[k])
    mixed = arrays.mix(out.astype(np.uint64)).astype(np.uint8)
    mixed[np.diff(bounds) == 0] = 255
    return mixed


def fingerprints(df: DataFrame, keep: list[str], texts: dict[str, str], width: int = 5) -> DataFrame:
    """The columns ``keep`` and a fingerprint, 256 hexadecimal digits, for each text column that ``texts`` maps to a name.

    Equal texts have equal fingerprints.  NULL counts as an empty text.  Other columns are not read.
    """
    kept = [df.schema[c] for c in keep if c not in texts.values()]
    out = StructType(kept + [StructField(name, StringType()) for name in texts.values()])

    def prints(column: pa.Array) -> pa.Array:
        data, offsets = arrays.flat(column)
        lines = [signatures(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width) for a, b in arrays.pieces(offsets)]
        return pa.array([line.tobytes().hex() for piece in lines for line in piece], pa.string())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[len(texts) :], *map(prints, batch.columns[: len(texts)])], names=out.names)

    read = df.select(*(F.col(c).alias(f"\0{k}") for k, c in enumerate(texts)), *(f.name for f in kept))
    return arrays.map_batches(read, run, out)


def likeness(left: str, right: str) -> Column:
    """The Jaccard similarity that two fingerprint columns suggest: the share of equal bytes, less those equal by chance."""
    part = lambda c, k: F.substring(F.col(c), 2 * k + 1, F.lit(2))
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(PERMUTATIONS - 1)), lambda k: part(left, k) == part(right, k))) / PERMUTATIONS
    return F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))


def bands(fingerprint: Column) -> Column:
    """A hash for each band of a fingerprint; documents that share one are worth a comparison."""
    return F.array(*(F.xxhash64(F.lit(k), F.substring(fingerprint, 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)))


def linked(prints: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The smallest id of each fingerprint, the links (a, b, similarity) between these, and the components they form.

    Bands are joined in Spark.  Within a bucket all meet two centres rather than each other; links that no centre takes
    part in are then looked for between the components found.  Texts without words are linked with nothing.
    """
    checkpoint_dir(docs.sparkSession)
    with shuffles_removed(docs.sparkSession):
        prints = prints.where(F.col(id_col).isNotNull() & (F.col("fingerprint") != "ff" * PERMUTATIONS))
        first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("id")).checkpoint()
        met = links.meetings(first.select("id", F.lit(1).alias("size"), F.explode(bands(F.col("fingerprint"))).alias("bucket")))
        sets = links.shingle_sets(met, docs, id_col, text_col, width)
        found = links.confirmed(links.star_pairs(met), sets).checkpoint()
        reached = links.components(found).checkpoint()
        more = links.confirmed(links.remaining_pairs(met, reached, sets), sets).checkpoint()
        return first, found.union(more), links.merged(reached, more)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """Pairs a < b of documents with different fingerprints, and their exact similarity, 0.8 or more, on full shingle sets.

    Documents with one fingerprint are represented by the smallest id; ``with_classes`` names them all.  Two members of a
    bucket may be linked through others alone.
    """
    prints = fingerprints(docs, [id_col], {text_col: "fingerprint"}, width)
    return linked(prints, docs, id_col, text_col, width)[1]


def with_classes(prints: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """``prints``, which has the id and the ``fingerprint`` of each of ``docs``, with ``class_id``.

    That is the smallest id that equal fingerprints and links between similar documents reach; a document without words is
    a class of its own.
    """
    first, _, reached = linked(prints, docs, id_col, text_col, width)
    classes = first.join(reached, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("class_id"))
    return prints.join(classes, "fingerprint", "left").select(*prints.columns, F.coalesce("class_id", id_col).alias("class_id"))
