import random
import re
from collections import Counter

import pytest
from rows import LOWER, ODD

from stratum.llm import variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :])


def brute_force(texts, shortest, least):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    forms, out = {}, {}
    for word, n in counts.items():
        others = [(-counts[w], w) for w in counts if near(word, w)]
        if others and -min(others)[0] >= 10 * n:
            forms[word] = min(others)[1]
        out[word] = [forms.get(word), None, n, len(others), counts.get(forms.get(word))]
    for word in out:
        root = word
        while root in forms:
            root = forms[root]
        out[word][1] = root
    return {w: tuple(v) for w, v in out.items()}


@pytest.mark.parametrize("alphabet, shortest", [("abÀ", 7), ("aé", 4), ("abcdefghÿ", 7)])
def test_variants_equal_brute_force(spark, alphabet, shortest):
    rng = random.Random(shortest)
    words = ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(60)]
    for w in words[:]:
        for _ in range(4):
            k = rng.randrange(len(w) + 1)
            words.append(w[:k] + rng.choice(["", rng.choice(alphabet)]) + w[k + rng.randint(0, 1) :])
    texts = [*ODD, "a" * 5000 + "b", "a" * 5000 + "b" + "A" * 5001]
    for k, w in enumerate(words):
        texts.append(rng.choice([" ", "-1", "'", "Ā"]).join([w, w.upper() if w.isascii() else w] * rng.choice([1, 1, 12, 150])))
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.spelling_variants(docs, shortest).collect()}
    assert found == brute_force(texts, shortest, 2)
    assert any(v[0] for v in found.values())


def test_chains_of_forms_end_at_the_last(spark):
    forms = spark.createDataFrame([(f"{k:03}", f"{k + 1:03}") for k in range(37)], "word string, form string")
    assert {r.root for r in variants.roots(forms).collect()} == {"037"}


def test_no_texts_have_no_words(spark):
    docs = spark.createDataFrame([(None,), ("short words only",)], "text string")
    assert variants.spelling_variants(docs).isEmpty()
    assert variants.spelling_variants(docs.limit(0)).isEmpty()
