import random

from pyspark.sql import functions as F
from rows import ODD, edited, prose, shuffle_files_left, words

from stratum.llm import fingerprints, lines, links, neardup


def shingles(text, width):
    w = words(text)
    return {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def components(texts, width):
    sets = [shingles(t, width) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return sets, label


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(k, 120) for k in range(12)]
    texts = base + ODD + base[:3] + [edited(base[k % 4], 50, k) for k in range(40)] + [t.upper() for t in base[5:7]] + ["one", "two words"]
    # columns whose names the operator uses itself
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size int, bands string")
    for width in (4, 5):
        sets, label = components(texts, width)
        out = {r.doc_id: r for r in neardup.near_duplicates(docs, width=width).collect()}
        assert [out[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
        assert [out[k].component_id for k in range(len(texts))] == label
        assert all(r.kept == (r.doc_id == r.component_id) for r in out.values())


def test_links_that_no_centre_takes_part_in(spark):
    # made-up families of sets in one bucket: a common part, and parts that only some members share
    draw = random.Random(5)
    sets = {}
    for k in range(60):
        common = range(1000 * (k % 3), 1000 * (k % 3) + 60)
        sets[k] = sorted({*common, *draw.sample(range(1000 * (k % 3) + 100, 1000 * (k % 3) + 124), draw.choice([6, 12, 14]))})
    links_of = lambda pairs: {(a, b) for a, b in pairs if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})}
    full = spark.createDataFrame(list(sets.items()), "id bigint, shingles array<bigint>")
    met = links.meetings(full.select("id", F.size("shingles").alias("size"), F.lit(1).alias("bucket")))
    found = links.confirmed(links.star_pairs(met), full)
    reached = links.components(found)
    component = {k: k for k in sets} | {r.id: r.component for r in reached.collect()}
    want = {(a, b) for a, b in links_of((a, b) for b in sets for a in range(b)) if component[a] != component[b]}
    more = links.confirmed(links.remaining_pairs(met, reached, full), full)
    assert want and {(r.a, r.b) for r in more.collect()} == want


def test_near_duplicates_of_no_rows_and_null_ids(spark):
    schema = "doc_id bigint, text string"
    assert neardup.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    out = neardup.near_duplicates(spark.createDataFrame([(None, "a b"), (None, None), (4, "a b"), (4, "a b")], schema)).collect()
    assert len(out) == 4
    assert [r.component_id for r in out if r.doc_id == 4] == [4, 4]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    out = links.components(chain.union(spark.createDataFrame([(900, 901), (901, 950)], "a bigint, b bigint"))).collect()
    assert {r.component for r in out if r.id <= 300} == {0}
    assert {(r.id, r.component) for r in out if r.id > 300} == {(900, 900), (901, 900), (950, 900)}


def test_repeated_lines_equal_brute_force(spark):
    passage = "\n".join(prose(k, 8) for k in range(4))
    texts = [*ODD, f"a\n{passage}\nb", passage, f"{passage}\n{passage}", "r\nr\nr\nr\nr", "\n\n\n\n", "x\n\n\n\ny", f"c\n{passage}", "p\nq", "p\nq", None, "code" + "\n}" * 4, "more" + "\n)" * 6]
    docs = spark.createDataFrame([(k, t, 5, "z") for k, t in enumerate(texts)], "doc_id bigint, text string, n_lines int, pos string")
    out = {r.doc_id: r for r in lines.deduplicated_lines(docs).collect()}
    assert out[len(texts) - 2].text == texts[-2] and out[len(texts) - 1].text == "more" + "\n)" * 3
    seen = {}
    for k, text in enumerate(texts):
        if text is None:
            assert out[k].text is None and out[k].n_removed_lines == 0
            continue
        parts, covered = text.split("\n"), set()
        for i in range(len(parts) - 2):
            window = tuple(parts[i : i + 3])
            if any(x.strip(" ") for x in window):
                first = seen.setdefault(window, (k, i))
                covered |= {i, i + 1, i + 2} if first[0] != k or i >= first[1] + 3 else set()
        assert out[k].text == "\n".join(x for i, x in enumerate(parts) if i not in covered)
        assert (out[k].n_lines, out[k].n_removed_lines) == (len(parts), len(covered))
        assert out[k].pos == "z"


def test_fingerprints_and_similar_documents(spark):
    base = prose(1, 200)
    texts = [base, base, edited(base, 100), prose(2, 200), *ODD, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, ["doc_id"], {"text": "fingerprint"}).collect()}
    assert prints[0] == prints[1] != prints[2] and all(len(p) == 256 for p in prints.values())
    assert prints[4] == prints[5] == prints[len(texts) - 1]  # NULL and empty
    pair = spark.createDataFrame([(prints[0], prints[k]) for k in (1, 2, 3)], "a string, b string")
    same, near, far = (r[0] for r in pair.select(fingerprints.likeness("a", "b")).collect())
    a, b = shingles(texts[0], 5), shingles(texts[2], 5)
    assert same == 1 and abs(near - len(a & b) / len(a | b)) < 0.15 and far < 0.1
    assert {(r.a, r.b) for r in fingerprints.similar_documents(docs).collect()} == {(0, 2)}


def test_classes_name_every_similar_document(spark):
    long = prose(3, 4000)
    changed = [" ".join("new" if i == k else w for i, w in enumerate(long.split())) for k in range(100, 3000, 400)]
    base = [prose(k + 20, 120) for k in range(4)]
    texts = [long, *changed, *base, *ODD, *(edited(base[k % 4], 50, k) for k in range(16)), base[2], "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = fingerprints.fingerprints(docs, ["doc_id"], {"text": "fingerprint"}).checkpoint()
    assert prints.where(F.col("doc_id") <= len(changed)).select("fingerprint").distinct().count() <= len(changed)  # different texts share one
    out = {r.doc_id: r.class_id for r in fingerprints.with_classes(prints, docs).collect()}
    assert [out[k] for k in range(len(texts))] == components(texts, 5)[1]


def test_search_leaves_no_shuffle_files(spark):
    docs = spark.createDataFrame([(k, prose(k % 9, 30) + " end" * (k % 2)) for k in range(40)], "doc_id bigint, text string")
    assert not shuffle_files_left(spark, lambda: fingerprints.similar_documents(docs))
