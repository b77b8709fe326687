import random
import re
from collections import Counter

import pytest
from rows import LOWER, ODD

from stratum.llm import collocations


def brute_force(rows, least, top, share):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts.update((lang, *found[i : i + size]) for i in range(len(found) - size + 1))
    out = {}
    for lang in words:
        phrases = {key[1:]: n for key, n in counts.items() if key[0] == lang and len(key) > 2 and n >= least}
        kept = []
        for phrase, a in phrases.items():
            cuts = []
            for k in range(1, len(phrase)):
                left, right = counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            longer = (n for p, n in phrases.items() if len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p))))
            if not any(100 * n >= share * a for n in longer):
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        out[lang] = [(k + 1, p.decode(), -a, left, right, words[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return {lang: found for lang, found in out.items() if found}


@pytest.mark.parametrize("least, top", [(2, 25), (5, 10_000)])
def test_collocations_equal_brute_force(spark, least, top):
    rng = random.Random(5)
    known = ["Ka", "lo", "é", "É", "su", "ta", "ne", "x" * 40, "und"]
    borders = [" "] * 30 + ["\t ", ", ", ".", "\n", " ; ", "\r\n"]
    passage = "This Licence is granted to all who read every word of it"
    rows = [(None, t) for t in ODD] + [("de", None), ("", "ka lo ka lo")] * 3
    for _ in range(150):
        text = "".join(w + rng.choice(borders) for w in rng.choices(known, range(9, 0, -1), k=rng.randint(0, 60)))
        rows.append((rng.choice(["de", "fr", None]), text + passage * (rng.random() < 0.2)))
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, phrase int").repartition(3)
    found = collocations.collocations(docs, least, top).orderBy("lang", "rank").collect()
    out = {}
    for r in found:
        out.setdefault(r.lang, []).append((r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score))
    expected = brute_force(rows, least, top, 80)
    assert out == expected
    if top > 1000:
        assert {r.path_words for r in found if r.phrase in passage.lower() and r.phrase.count(" ") == 3} == {12}


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("de", "")], "lang string, text string")
    assert collocations.collocations(docs).isEmpty()
    assert collocations.collocations(docs.limit(0)).isEmpty()
