"""Pack token ids into sequences of equal length: best fit among a few open windows, leftovers merged at the end."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratum.llm import arrays, bpe
from stratum.llm.perplexity import stored

PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
#: Sequence numbers of a task begin at its partition's number times this; those of merged leftovers lie above all others.
TASK, MERGED = 1 << 32, 1 << 62
#: Tasks whose open windows are merged together.
NEIGHBOURS = 64


class Windows:
    """A fixed number of open windows, each a sequence that still has room."""

    def __init__(self, length: int, most: int, first: int):
        self.length, self.most, self.next = length, most, first
        self.rooms: list[tuple[int, int]] = []  # (room, sequence), the fullest first
        self.held: dict[int, list[tuple]] = {}

    def place(self, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Where ``n`` ids go: start, length, sequence and offset of each piece.

        They go whole into the window that they fill best, else into a new one.  If none may be opened, the fullest window
        takes as many as it has room for, which ends it, and the rest is placed anew.
        """
        start = 0
        while start < n:
            left = min(n - start, self.length)
            k = bisect_left(self.rooms, (left,))
            if k < len(self.rooms):
                room, sequence = self.rooms.pop(k)
            elif left == self.length or len(self.rooms) < self.most:
                room, sequence = self.length, self.next
                self.next += 1
            else:
                room, sequence = self.rooms.pop(0)
            taken = min(left, room)
            if taken < room:
                insort(self.rooms, (room - taken, sequence))
            yield start, taken, sequence, self.length - room
            start += taken

    def hold(self, piece: tuple, full: bool) -> list[tuple]:
        """Keep a piece until its sequence is full, then give back all pieces of that."""
        sequence = piece[5]
        self.held.setdefault(sequence, []).append(piece)
        return self.held.pop(sequence) if full else []


def packed(docs: DataFrame, ranks: str, end: int, length: int = 2048, windows: int = 64, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents, each followed by the id ``end``, into sequences of at most ``length`` token ids.

    ``ranks`` is the path of a rank file.  The result has a row for each piece of a document: the document's id,
    ``start`` (its ids before the piece), ``length``, ``ids_crc32``, ``doc_tokens`` (all its ids, the end included),
    ``sequence_id``, ``offset`` (the piece's place there) and ``ids``, unsigned 32-bit numbers in little-endian order, or
    NULL without ``with_ids``.  A document is cut only where it fills a sequence.

    Every sequence is full except for the last few of each group of tasks, whose lengths are powers of two.  NULL and empty
    texts are the end alone; rows that repeat an id are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe.read_ranks(docs.sparkSession, ranks))
    schema = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(PIECE + ", open boolean").fields])

    def batch_of(names: pa.Array, rows: list[tuple], is_open: bool) -> pa.RecordBatch:
        columns = [*zip(*rows)] or [()] * 8
        values = [pa.array(c, pa.int64()) for c in columns[1:7]]
        ids = pa.array(columns[7] if with_ids or is_open else [None] * len(rows), pa.binary())
        return pa.RecordBatch.from_arrays([names, *values, ids, pa.array([is_open] * len(rows), pa.bool_())], names=schema.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, w = bpe.tokenizer(shared.value), Windows(length, windows, TaskContext.get().partitionId() * TASK)
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            data, offsets = arrays.flat(batch.column(1))
            names = batch.column(0).to_pylist()
            for first, last in arrays.pieces(offsets):
                ids, firsts = tokenizer.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                raw = np.insert(ids, firsts[1:], end).astype("<u4").tobytes()
                at, done = firsts + np.arange(len(firsts)), []
                for name, begin, stop in zip(names[first:last], at[:-1].tolist(), at[1:].tolist()):
                    for start, n, sequence, offset in w.place(stop - begin):
                        part = raw[4 * (begin + start) : 4 * (begin + start + n)]
                        done += w.hold((name, start, n, zlib.crc32(part), stop - begin, sequence, offset, part), offset + n == length)
                yield batch_of(pa.array([r[0] for r in done], kind), done, False)
        rest = [piece for pieces in w.held.values() for piece in pieces]
        if rest:
            yield batch_of(pa.array([r[0] for r in rest], kind), rest, True)

    pieces = stored(arrays.map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run, schema))
    leftovers = pieces.where("open").withColumn("group", F.expr(f"sequence_id div {TASK * NEIGHBOURS}"))

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        kind, first = table["id"].type, MERGED + table["group"][0].as_py() * TASK
        rows = []
        for row, start, n, sequence, offset in chained(table["length"].to_pylist(), length):
            name, before, total, ids = (table[c][row].as_py() for c in ("id", "start", "doc_tokens", "ids"))
            part = ids[4 * start : 4 * (start + n)]
            rows.append((name, before + start, n, zlib.crc32(part), total, first + sequence, offset, part))
        return pa.Table.from_batches([batch_of(pa.array([r[0] for r in rows], kind), rows, False)])

    merged = leftovers.groupBy("group").applyInArrow(merge, schema)
    ids = F.col("ids") if with_ids else F.lit(None).cast("binary").alias("ids")
    return pieces.where("NOT open").union(merged).select(F.col("id").alias(id_col), *(f.name for f in schema.fields[1:-2]), ids)


def chained(lengths: list[int], length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Put pieces one after the other into sequences: row, start in the piece, length, sequence and offset of each part.

    The last ids, too few for a full sequence, make up sequences whose lengths are powers of two, the longest first.
    """
    left, sequence, offset = sum(lengths), 0, 0
    size = length if left >= length else 1 << max(left.bit_length() - 1, 0)
    for row, n in enumerate(lengths):
        start = 0
        while start < n:
            taken = min(n - start, size - offset)
            yield row, start, taken, sequence, offset
            start, offset, left = start + taken, offset + taken, left - taken
            if offset == size and left:
                sequence, offset, size = sequence + 1, 0, length if left >= length else 1 << (left.bit_length() - 1)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids by the ranks ``byte_bpe_50k.tiktoken`` of the folder TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks, end=1, with_ids=False).drop("ids")
