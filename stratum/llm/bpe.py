"""Byte-level BPE: texts to token ids and back, with the ranks and the split rules of byte-level tokenizers."""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm import arrays

# What the split rules see in a character, with a look at its neighbours.
LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, SHORT, LONG, START = range(9)
# What is open after a character: a word, number or symbol run, blanks, a space that the next run takes, nothing, or
# a contraction that still lacks one or two letters.
WORD, DIGITS, SYMBOLS, BLANKS, SPACE, NOTHING, LACKS_1, LACKS_2 = range(8)
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")  # letters after an apostrophe that make a contraction


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state for each character class and state, and whether the character begins a piece."""
    step, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for state in range(8):
        for kind, run in ((LETTER, WORD), (NUMBER, DIGITS), (OTHER, SYMBOLS), (SHORT, SYMBOLS), (LONG, SYMBOLS)):
            step[kind, state], begins[kind, state] = run, state not in (run, SPACE)
        step[BLANK, state], begins[BLANK, state] = BLANKS, state != BLANKS
        step[LAST_SPACE, state], step[LAST_BLANK, state], step[START, state] = SPACE, NOTHING, NOTHING
        if state not in (SYMBOLS, SPACE):
            step[SHORT, state], step[LONG, state] = LACKS_1, LACKS_2
    step[LETTER, LACKS_1], step[LETTER, LACKS_2] = NOTHING, LACKS_1
    begins[LETTER, [LACKS_1, LACKS_2]] = False
    return step, begins


STEP, BEGINS = _automaton()


@functools.cache
def character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    blanks = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]  # Unicode's White_Space
    table[blanks] = BLANK
    return table


def states(kinds: np.ndarray, width: int = 128) -> np.ndarray:
    """The automaton's state before each character, by a scan over transition functions.

    Each line of ``width`` characters is composed to one function from states to states, for all lines at once; these
    functions are composed in log(lines) steps, which is valid as composition is associative; then every line runs
    from its now known first state.
    """
    lines = -(-len(kinds) // width)
    padded = np.full(lines * width, START, np.uint8)
    padded[: len(kinds)] = kinds
    grid = np.ascontiguousarray(padded.reshape(lines, width).T).astype(np.int64) * 8
    flat, whole = STEP.ravel(), np.tile(np.arange(8, dtype=np.uint8), (lines, 1))
    for row in grid:
        whole = flat[row[:, None] + whole]
    reach = 1
    while reach < lines:
        whole[reach:] = np.take_along_axis(whole[reach:], whole[:-reach].astype(np.int64), 1)
        reach *= 2
    state = np.concatenate(([NOTHING], whole[:-1, NOTHING])).astype(np.uint8)
    out = np.empty((width, lines), np.uint8)
    for k, row in enumerate(grid):
        out[k], state = state, flat[row + state]
    return out.T.ravel()[: len(kinds)]


def split(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece that is encoded on its own, over all texts."""
    if not len(data):
        return np.zeros(0, np.int64)
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kinds = character_classes()[points]
    text_starts = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
    following = np.append(kinds[1:], START)
    following[text_starts[1:] - 1] = START
    last = (kinds == BLANK) & (following != BLANK) & (following != START)
    mark = np.flatnonzero((points == 0x27) & (following == LETTER))
    padded = np.append(points, [0, 0])
    first, second = padded[mark + 1], np.where(np.append(following, START)[mark + 1] == LETTER, padded[mark + 2], 0)
    kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    for suffix in SUFFIXES:
        fits = first == ord(suffix[0])
        if len(suffix) == 2:
            fits &= second == ord(suffix[1])
        kinds[mark[fits]] = SHORT if len(suffix) == 1 else LONG
    fresh = np.insert(kinds, text_starts, START)
    before = np.delete(states(fresh), text_starts + np.arange(len(text_starts)))
    return at[BEGINS[kinds, before]]


class Tokenizer:
    """Ranks of a tiktoken file: each line has a token's bytes in base 64 and its id, which is also its merge rank."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.names = np.array([str(k) for k in range(size)], object)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.never = size
        self.single = np.array([self.ranks[bytes([k])] for k in range(256)])
        joined = [(self.ranks[t[:k]] * size + self.ranks[t[k:]], rank) for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self.pair_keys, self.pair_tokens = np.array(sorted(joined)).T.copy()

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins to, which is also its rank; ``never`` if there is none."""
        key = left * self.never + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_tokens[at], self.never)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """In each piece join the adjacent pair of the lowest rank, the left one on a tie, until no pair is a token.

        All pieces take one step together; those without a pair left drop out.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), lengths)
        symbols = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.append(np.where(owner[1:] == owner[:-1], self.pairs(symbols[:-1], symbols[1:]), self.never), self.never)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            open_ = least < self.never
            done.append((owner[~open_], symbols[~open_]))
            owner, symbols, rank, least = owner[open_], symbols[open_], rank[open_], least[open_]
            at = np.flatnonzero(rank == least)
            at = at[np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))] if len(at) else at
            symbols[at] = rank[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            owner, symbols, rank = owner[keep], symbols[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                together = (owner[left] == owner[right]) & (left < right)
                rank[left] = np.where(together, self.pairs(symbols[left], symbols[right]), self.never)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        ids, firsts = symbols[order].tolist(), np.searchsorted(owner[order], np.arange(len(pieces) + 1)).tolist()
        return [tuple(ids[a:b]) for a, b in zip(firsts, firsts[1:])]

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same for one piece with a heap, so that a text without any border takes n log n steps."""
        ends, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        heap = []

        def offer(k: int) -> None:
            if k >= 0 and (end := ends[k]) < len(piece) and (rank := self.ranks.get(piece[k : ends[end]])) is not None:
                heapq.heappush(heap, (rank, k, ends[end]))

        for k in range(len(piece)):
            offer(k)
        while heap:
            _, k, end = heapq.heappop(heap)
            middle = ends[k]
            if middle and middle < len(piece) and ends[middle] == end:
                ends[k], ends[middle] = end, 0
                if end < len(piece):
                    before[end] = k
                offer(before[k])
                offer(k)
        out, k = [], 0
        while k < len(piece):
            out.append(self.ranks[piece[k : ends[k]]])
            k = ends[k]
        return tuple(out)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and each text's first id.  Equal pieces are merged once, and kept for later calls."""
        starts = split(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        _, sample, which = np.unique(arrays.hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > 400_000:
            self.known.clear()
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        new = [p for p in pieces if p not in self.known]
        whole = {p: (self.ranks[p],) if p in self.ranks else self.merge_long(p) for p in new if len(p) > 64 or p in self.ranks}
        short = [p for p in new if p not in whole]
        whole |= zip(short, self.merge(short)) if short else ()
        merged = [whole[p] if p in whole else self.known[p] for p in pieces]
        self.known |= {p: ids for p, ids in whole.items() if len(p) <= 64}
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        ids = np.fromiter((x for m in merged for x in m), np.int32, int(sizes.sum()))
        first, many = (np.cumsum(sizes) - sizes)[which], sizes[which]
        total = np.concatenate(([0], np.cumsum(many)))
        place = np.repeat(first - total[:-1], many) + np.arange(total[-1])
        return ids[place], total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and each text's first byte."""
        many = self.lengths[ids]
        total = np.concatenate(([0], np.cumsum(many)))
        place = np.repeat(self.starts[ids] - total[:-1], many) + np.arange(total[-1])
        return self.bytes[place], total[firsts]


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file, a few MB at most, through Spark, so that any file system will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@functools.lru_cache(1)
def tokenizer(lines: bytes) -> Tokenizer:
    """One tokenizer for a worker process, which keeps the pieces that it has merged."""
    return Tokenizer(lines)


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, token ``ids`` and ``starts``, the byte of the text at which each token begins.

    ``ranks`` is the path of a rank file.  NULL and empty texts have no tokens.  Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks))

    def work(data, offsets):
        t = tokenizer(shared.value)
        ids, firsts = t.encode(data, offsets)
        total = np.cumsum(t.lengths[ids]) - t.lengths[ids]
        starts = total - np.repeat(offsets[:-1], np.diff(firsts))
        return [arrays.lists(ids, firsts), arrays.lists(starts.astype(np.int32), firsts)]

    return arrays.map_texts(docs, id_col, text_col, "ids array<int>, starts array<int>", work)


def decode(tokens: DataFrame, ranks: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per document: id and the ``text`` of its token ids; NULL ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(tokens.sparkSession, ranks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
            firsts = column.offsets.to_numpy().astype(np.int64)
            data, offsets = tokenizer(shared.value).decode(column.flatten().to_numpy(), firsts - firsts[0])
            text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([batch.column(0), text.cast(pa.string())], names=[id_col, "text"])

    kind = tokens.schema[id_col].dataType.simpleString()
    return arrays.map_batches(tokens.select(id_col, ids_col), run, f"`{id_col}` {kind}, text string")


def round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and keep digests only: n_tokens, and SHA-256 of the ids and of the decoded bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks))

    def work(data, offsets):
        t = tokenizer(shared.value)
        ids, firsts = t.encode(data, offsets)
        decoded, at = t.decode(ids, firsts)
        names, sha = t.names[ids].tolist(), lambda x: hashlib.sha256(x).hexdigest()
        return [
            np.diff(firsts),
            [sha(",".join(names[a:b]).encode()) for a, b in zip(firsts[:-1], firsts[1:])],
            [sha(decoded[a:b]) for a, b in zip(at[:-1], at[1:])],
        ]

    return arrays.map_texts(docs, id_col, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", work)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with the multilingual ranks of the folder TOKENIZER_DIR and decode them again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
