import dataclasses
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from rows import ODD, prose, shuffle_files_left, words

from stratum.llm import automaton, bpe, decontaminate, language, perplexity, quality

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_bpe_equals_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.Tokenizer(file.read()).ranks
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    pieces = [*"ab1² \n\t é漢٣!-😀\u3000'", "'s", "'re", "'ll", "  ", "\r\n"]
    texts = [*ODD, *("".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(2000)), "ab" * 4000 + "!" * 3000]
    docs = documents(spark, texts)
    tokens = bpe.encode(docs, path)
    out = {r.doc_id: r for r in tokens.collect()}
    for k, text in enumerate(texts):
        assert out[k].ids == known.encode_ordinary(text or "")
        assert out[k].starts[:1] == [0] * bool(text)
    assert {r.doc_id: r.text for r in bpe.decode(tokens, path).collect()} == {k: t or "" for k, t in enumerate(texts)}
    digests = {r.doc_id: r for r in bpe.round_trip(docs, path).collect()}
    assert all(digests[k].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(texts))


@pytest.mark.parametrize("block_bytes", [64 << 20, 300])
def test_benchmark_passages_equal_brute_force(spark, block_bytes):
    pattern, items = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", [prose(k, 25) for k in range(5)] + ["short item", "short item", "!!", None, ""]
    part = " ".join(items[0].split()[3:16])
    texts = [*ODD, f"{prose(9, 30)} {part.upper()}, {prose(10, 30)}", items[1] + " " + items[2], "a short-item b", " ".join(items[3].split()[:9]), part + " " + part]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.contamination(docs, benchmark, block_bytes=block_bytes)
    out = {r.doc_id: r for r in found.withColumn("left", decontaminate.without_hits()).collect()}
    for k, text in enumerate(texts):
        w, hit, names = words(text, pattern), set(), set()
        for name, item in enumerate(items):
            v = words(item, pattern)
            for i in range(max(1, len(v) - 9) if v else 0):
                window = v[i : i + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        assert (out[k].n_words, out[k].n_hit, sorted(out[k]["items"])) == (len(w), len(hit), sorted(names))
        assert words(out[k].left, pattern) == [x for i, x in enumerate(w) if i not in hit]


@pytest.mark.parametrize("block_bytes", [64 << 20, 60])
def test_passages_of_benchmark_items_without_id_are_found(spark, block_bytes):
    items = [(None, "one two three"), (None, "four five six"), (7, "one two three"), (8, "seven eight")]
    docs = documents(spark, ["x one two three y", "four five six", "seven", None])
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block_bytes)
    out = {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()}
    assert out == {0: (3, [7]), 1: (3, []), 2: (0, []), 3: (0, [])}


def test_quality_on_held_out_rows(spark):
    good = [prose(k, 60) + "." for k in range(300)]
    bad = [" | ".join(prose(k + 1000, 40).split()) for k in range(100)] + [("spam " * 50) for _ in range(50)]
    texts = [*good, *bad, *ODD]
    docs = documents(spark, texts)
    labels = [(k, int(k < len(good))) for k in range(len(good) + len(bad))] + [(None, 1), (5000, None)]
    train = spark.createDataFrame([x for x in labels if x[0] is None or x[0] % 3], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, quality.fit_quality(docs, train)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held = [k for k in range(len(good) + len(bad)) if k % 3 == 0]
    assert sum((scores[k] >= 0.5) == (k < len(good)) for k in held) >= 0.95 * len(held)
    nothing = quality.fit_quality(docs, train.limit(0))
    assert {r.score for r in quality.quality_scores(docs, nothing).collect()} == {0.5}


def test_languages_on_held_out_rows(spark):
    speech = {"aa": ["kalo", "mira", "tasu"], "bb": ["zych", "wrzk", "szcz"]}
    rng = random.Random(1)
    texts = [(k, " ".join(rng.choices(speech[lang], k=20)).title(), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    texts += [(100, None, None), (101, "12 !?", "aa"), (102, "ΩΨ", None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    filters = language.fit_languages(docs.where("doc_id % 4 > 0"))
    out = {r.doc_id: r for r in language.languages(docs, filters).collect()}
    assert all(out[k].lang_pred == lang for k, _, lang in texts[:80])
    assert [out[k].lang_pred for k in (100, 101)] == ["und", "und"] and out[102].score == 0
    assert all(0 <= r.score <= 1 for r in out.values())
    empty = language.languages(docs, language.fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in empty.collect()} == {"und"}


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_scores(spark, order):
    texts = [*ODD, *("the cat sat on the mat", "the cat ate the rat", "a rat sat on the cat") * 5, "the dog sat"]
    docs = documents(spark, texts)
    train = docs.where("doc_id != 9")
    model = perplexity.fit(train, order=order)
    counts = Counter(w for k, t in enumerate(texts) if k != 9 for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in perplexity.scores(docs, model).collect():
        own = [*words(texts[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        if r.doc_id in (10, 11):
            assert r.score > r.base_score
    # after any words, the chances of all words and of one unseen word add up to 1
    a = model[0]
    for context in ([], [0], [1, 2], [3, 0], [5, 4]):
        chance = sum(10 ** a.walk(np.array([*context, w]))[-1] for w in range(len(a.words)))
        unseen = 10 ** (a.walk(np.array([*context, -1]))[-1] - a.unit)
        assert chance + unseen == pytest.approx(1, abs=1e-6)
    assert (automaton.find(np.zeros(0), np.ones(2)) == -1).all()
    # arcs of the root, where most words of a text are looked up, need no search
    word = np.arange(-1, len(a.words))
    log, state = dataclasses.replace(a, arcs=np.zeros(0, np.int64)).step(np.zeros(len(word), np.int64), word)
    assert log.tolist() == [0, *a.logs[: len(a.words)]] and state.tolist() == [0, *a.targets[: len(a.words)]]


@pytest.mark.parametrize("order", [2, 3])
def test_rare_word_sequences_count_like_frequent_ones(spark, order):
    texts = [*ODD, *(prose(k % 7, 12) for k in range(20)), "the cat sat on the mat", "the cat sat", "on the cat sat a rat"]
    docs = documents(spark, texts)
    train = docs.where("doc_id % 5 > 0")
    whole, part, none = (
        {r.doc_id: r for r in perplexity.scores(docs, perplexity.fit(train, order=order, word_share=w, share=s)).collect()}
        for w, s in ((0, 0), (0.01, 0.02), (2, 2))
    )
    for k in range(len(texts)):
        for other in (part, none):
            assert other[k].n_known == whole[k].n_known
            assert other[k].base_score == pytest.approx(whole[k].base_score)
            assert other[k].score == pytest.approx(whole[k].score)


@pytest.mark.parametrize("order, least", [(2, 2), (3, 2), (3, 3)])
def test_model_scores_equal_a_plain_backoff_model(spark, order, least):
    texts = [*ODD, *(prose(k % 7, 12) for k in range(20)), *["the cat sat on the mat", "the cat sat", "on the cat sat a rat"] * 2]
    docs = documents(spark, texts)
    counts, total = Counter(), 0
    for k, text in enumerate(texts):
        if k % 5:
            own = [*words(text), None]
            total += len(own)
            for size in range(1, order + 1):
                counts.update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    vocabulary = [key[0] for key in counts if len(key) == 1]

    def chance(context, word):
        if not context:
            return (counts[(word,)] + 1) / (total + len(vocabulary) + 1)
        kept = {w: counts[(*context, w)] for w in vocabulary if counts[(*context, w)] >= least}
        if word in kept:
            return (kept[word] - automaton.DISCOUNT) / counts[context]
        shorter = chance(context[1:], word)
        if not kept or len(context) > 1 and counts[context] < least:
            return shorter
        left = (counts[context] - sum(kept.values()) + automaton.DISCOUNT * len(kept)) / counts[context]
        return shorter * left / (1 - sum(chance(context[1:], w) for w in kept))

    model = perplexity.fit(docs.where("doc_id % 5 > 0"), order=order, word_share=0.01, share=0.02, least=least)
    for r in perplexity.scores(docs, model).collect():
        own = [*words(texts[r.doc_id]), None]
        expected = sum(math.log10(chance(tuple(own[max(0, i - order + 1) : i]), w)) for i, w in enumerate(own))
        assert r.score == pytest.approx(expected, abs=1e-6)


def test_model_scores_leave_no_shuffle_files(spark, scratch):
    documents(spark, [prose(k % 9, 30) for k in range(40)]).write.parquet(f"{scratch}/documents.parquet")
    assert not shuffle_files_left(spark, lambda: perplexity.document_scores(spark, scratch))


def test_sequence_keys_are_those_of_spark(spark):
    pairs = [(1, 2), (-5, 7), (2**62, -(2**63)), (0, 0)]
    keys = spark.createDataFrame(pairs, "a bigint, b bigint").selectExpr("xxhash64(a, b)").collect()
    context, suffix = np.array(pairs, np.int64).T.copy().view(np.uint64)
    assert perplexity.gram_keys(context, suffix).view(np.int64).tolist() == [r[0] for r in keys]
