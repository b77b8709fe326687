"""Group spelling variants: words one edit apart, found by pivotal grams, each led back to its most common form."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.context import checkpoint_dir
from stratum.llm import arrays

#: Bytes of letters: A-Z, a-z, and the first byte of U+00C0 to U+00FF.
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), 0xC3])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of letters (A-Z, a-z, U+00C0 to U+00FF): starts, ends, code points, and each text's first run."""
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    starts, ends, firsts = arrays.runs(inside.view(np.uint8), offsets, np.array([False, True]))
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return starts, ends, points[ends] - points[starts], firsts


def word_counts(docs: DataFrame, shortest: int, text_col: str = "text") -> DataFrame:
    """How often each run of at least ``shortest`` letters occurs, A-Z as a-z: word and n."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, offsets = arrays.flat(batch.column(0))
            for first, last in arrays.pieces(offsets, 4 << 20):
                data = arrays.LOWER[texts[offsets[first] : offsets[last]]]
                starts, ends, points, _ = letter_runs(data, offsets[first : last + 1] - offsets[first])
                starts, ends = starts[points >= shortest], ends[points >= shortest]
                _, at, n = np.unique(arrays.hashes(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.binary()).cast(pa.string()), pa.array(n)], names=["word", "n"])

    return arrays.map_batches(docs.select(text_col), run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def gram_prefix(word: str, rarity: dict[str, int]) -> list[int]:
    """Where the word's three rarest bigrams begin, and others as rare as the third.

    If two words are one edit apart, a bigram that the edit leaves whole is in the prefix of the word whose prefix reaches
    further in the order of rarity, provided that the other word's prefix has it.
    """
    ranks = [rarity[word[i : i + 2]] for i in range(len(word) - 1)]
    limit = sorted(ranks)[min(2, len(ranks) - 1)]
    return [i for i, rank in enumerate(ranks) if rank <= limit]


def pivots(word: str, prefix: list[int], rarity: dict[str, int]) -> tuple[int, int]:
    """Two bigrams of the prefix that don't overlap, with the fewest words to compare by estimate.

    An edit leaves all up to the end of the first pivot as it is, or else all from the second on.  So a pivot costs less the
    rarer it is, and the more letters lie on the side that must agree.  One pass keeps the best first pivot so far.
    """
    last, best, first = len(word) - 2, None, None
    cost = lambda i, letters: rarity[word[i : i + 2]] * 0.125**letters
    waiting = []
    for i in prefix:
        while waiting and waiting[0] <= i - 2:
            k = waiting.pop(0)
            if first is None or cost(k, k) < cost(first, first):
                first = k
        if first is not None and (best is None or cost(first, first) + cost(i, last - i) < best[0]):
            best = (cost(first, first) + cost(i, last - i), first, i)
        waiting.append(i)
    return best[1:]


def near_words(counts: DataFrame) -> DataFrame:
    """All ordered pairs (word, near) of words that differ by one inserted, deleted or replaced letter; words of four letters or more.

    A pivot matches a bigram at the same distance from the same end of the other word, with equal letters up to that end.
    What lies on its other side differs by one edit, so one half of it agrees, too; that half is part of the key.
    """
    grams = counts.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    # Words have 90 different letters, so there are 8,100 bigrams at most.
    ranked = sorted((r["n"], r["gram"]) for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect())
    rarity = {gram: k + 1 for k, (_, gram) in enumerate(ranked)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            probes, entries = [], []
            for word in words:
                prefix, n = gram_prefix(word, rarity), len(word)
                one, two = pivots(word, prefix, rarity)
                left, right = one + 2, two
                # The rest behind the first pivot, or before the second, in two halves.
                half = (n - left) // 2
                keys = [f"{left}>{word[:left + half]}", f"{left}<{word[:left]} {word[left + half:]}"]
                half = right // 2
                probes.append([*keys, f"{n - right}>{word[:half]} {word[right:]}", f"{n - right}<{word[half:]}"])
                found = set()
                for i in prefix:
                    left, right = i + 2, i
                    for rest in (n - left - 1, n - left, n - left + 1):
                        if rest >= 0:
                            half = rest // 2
                            found |= {f"{left}>{word[:left + half]}", f"{left}<{word[:left]} {word[n - rest + half:] if rest > half else ''}"}
                    for rest in (right - 1, right, right + 1):
                        if rest >= 0:
                            half = rest // 2
                            found |= {f"{n - right}>{word[:half]} {word[right:]}", f"{n - right}<{word[max(right - rest + half, 0):]}"}
                entries.append(list(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probes, pa.list_(pa.string())), pa.array(entries, pa.list_(pa.string()))], names=["word", "probes", "entries"])

    keyed = arrays.map_batches(counts.select("word"), run, "word string, probes array<string>, entries array<string>")
    side = lambda name, keys: keyed.select(F.col("word").alias(name), F.explode(keys).alias("text")).select(name, F.xxhash64("text").alias("key"))
    met = side("a", "probes").join(side("b", "entries"), "key").where("abs(length(a) - length(b)) <= 1 AND levenshtein(a, b, 1) = 1")
    return met.select(F.explode(F.expr("array(struct(a as word, b as near), struct(b as word, a as near))")).alias("p")).select("p.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """From each word with a form (word, form), the last word that following forms leads to: word, root.

    Every round looks twice as far ahead.  A form is far more common than its word, so chains end.
    """
    found, moved = forms.select("word", F.col("form").alias("root")).checkpoint(), True
    while moved:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = not found.where("moved").isEmpty()
        found = found.drop("moved")
    return found


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10, text_col: str = "text") -> DataFrame:
    """Every word of the texts with its more common spelling: word, form, root, n, n_near and form_n.

    Words are runs of at least ``shortest`` letters (4 or more) that occur ``least`` times, in lower case (A-Z only).  ``n_near``
    is how many of them differ by one inserted, deleted or replaced letter.  The most common of those is the ``form``, if it
    occurs ``times`` as often as the word; the first in code-point order if several do equally.  ``root`` is where
    following forms ends, the word itself without one.  NULL texts have no words; repeated rows count each time.
    """
    if shortest < 4:
        raise ValueError("words need four letters for two bigrams that don't overlap")
    checkpoint_dir(docs.sparkSession)
    counts = word_counts(docs, shortest, text_col).where(F.col("n") >= least).checkpoint()
    other = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = (
        near_words(counts).join(other, "near").groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    known = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best"),
    ).select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")).checkpoint()
    led = known.join(roots(known.dropna(subset="form")), "word", "left")
    return led.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
