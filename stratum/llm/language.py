"""Identify the language of texts with Bloom filters of n-grams that answer for all languages at once."""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir
from stratum.llm import arrays
from stratum.llm.folds import in_fold

UNKNOWN = "und"


@functools.cache
def folded_letters() -> np.ndarray:
    """The lower-case form of every letter's code point, 0 for all other characters."""
    fold = lambda c: ord(low) if len(low := c.lower()) == 1 else ord(c)
    return np.fromiter((fold(chr(c)) if unicodedata.category(chr(c))[0] == "L" else 0 for c in range(0x110000)), np.uint32, 0x110000)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of three neighbouring characters around each letter, and the text of each; a non-letter is a border."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    letters = folded_letters()[points].astype(np.uint64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(at, offsets)))
    middle = np.flatnonzero(letters)
    padded, rows = np.concatenate(([0], letters, [0])).astype(np.uint64), np.concatenate(([-1], row, [-1]))
    side = lambda k: np.where(rows[middle + 1 + k] == row[middle], padded[middle + 1 + k], np.uint64(0))
    return arrays.mix((side(-1) << np.uint64(42)) | (side(0) << np.uint64(21)) | side(1)), row[middle]


@dataclass
class LanguageFilters:
    """Bit k of a slot belongs to the Bloom filter of language k, so one look answers for 64 languages."""

    languages: list[str]
    slots: np.ndarray  # one line for each 64 languages
    rates: np.ndarray  # per language the chance that an n-gram it lacks seems to be there
    hashes: int = 3

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray, bits: int = 18) -> LanguageFilters:
        """Filters of the n-grams ``grams``, each frequent in the language ``owners``."""
        slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)
        for place in cls.places(grams, bits, cls.hashes):
            np.bitwise_or.at(slots, (owners // 64, place), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = [((slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** cls.hashes)

    @staticmethod
    def places(grams: np.ndarray, bits: int, hashes: int) -> list[np.ndarray]:
        return [((grams >> np.uint64(k * (64 // hashes))) & np.uint64((1 << bits) - 1)).astype(np.int64) for k in range(hashes)]

    def shares(self, grams: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Per text and language the share of n-grams that the language has, less those expected by false positives."""
        firsts, places = np.searchsorted(rows, np.arange(n + 1)), self.places(grams, int(np.log2(self.slots.shape[1])), self.hashes)
        out = np.zeros((n, len(self.languages)))
        for line, slots in enumerate(self.slots):
            has = functools.reduce(np.bitwise_and, (slots[p] for p in places))
            for k in range(64 * line, min(64 * line + 64, len(self.languages))):
                out[:, k] = arrays.sums(((has >> np.uint64(k % 64)) & np.uint64(1)).astype(np.int64), firsts)
        out /= np.maximum(np.diff(firsts), 1)[:, None]
        return np.clip((out - self.rates) / (1 - self.rates), 0, 1)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = 3000, frequent: float = 2e-4) -> LanguageFilters:
    """Learn the n-grams that make up at least the share ``frequent`` of a language's.

    Rows without a language are left out.  About ``most`` documents of each language are used, picked by a hash of
    their ids.  Spark counts the n-grams; at most 1 / ``frequent`` of each language reach the driver.
    """
    checkpoint_dir(docs.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters.of([], np.zeros(0, np.uint64), np.zeros(0, np.int64))
    limits = F.create_map(*(F.lit(x) for lang in languages for x in (lang, int(min(1, most / sizes[lang]) * (1 << 20)))))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < limits[F.col("lang")])

    def counted(data, offsets):
        grams, rows = ngrams(data, offsets)
        firsts = np.searchsorted(rows, np.arange(len(offsets)))
        return [arrays.lists(grams.astype(np.int64), firsts)]

    grams = arrays.map_texts(picked, "lang", "text", "grams array<bigint>", counted).select("lang", F.explode("grams").alias("gram")).groupBy("lang", "gram").count().checkpoint()
    totals = grams.groupBy("lang").agg(F.sum("count").alias("total"))
    found = grams.join(F.broadcast(totals), "lang").where(F.col("count") >= frequent * F.col("total")).select("lang", "gram").toArrow()
    owners = np.searchsorted(languages, found["lang"].to_pylist())
    return LanguageFilters.of(languages, found["gram"].to_numpy().astype(np.uint64), owners)


def languages(docs: DataFrame, filters: LanguageFilters, keep: str | list[str] = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score``, the language's part of all languages' corrected shares.

    A text that is NULL or has no letter is ``und`` with score 0.  A text whose n-grams no language has gets the first
    language with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def work(data, offsets):
        grams, rows = ngrams(data, offsets)
        n, names = len(offsets) - 1, np.array([*shared.value.languages, UNKNOWN], object)
        letters = np.bincount(rows, minlength=n) > 0
        shares = shared.value.shares(grams, rows, n) if len(names) > 1 else np.zeros((n, 1))
        best = np.where(letters, shares.argmax(1), len(names) - 1) if len(names) > 1 else np.zeros(n, np.int64)
        return [pa.array(names[best], pa.string()), np.where(letters, shares.max(1) / np.maximum(shares.sum(1), 1e-9), 0.0)]

    return arrays.map_texts(docs, keep, text_col, "lang_pred string, score double", work)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    filters = fit_languages(docs.where(~in_fold("doc_id", 5, 0)))
    return languages(docs, filters).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
