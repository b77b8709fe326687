import corpus_pipeline
from rows import ODD, prose


def test_stages_keep_clean_documents_and_cut_the_rest(spark, scratch):
    clean = [prose(k, 80) + "." for k in range(60)]
    passage = "\n".join(prose(k + 500, 20) for k in range(3))
    item = prose(900, 30)
    texts = [*clean, f"{prose(70, 60)}\n{passage}", f"{prose(71, 60)}\n{passage}", clean[0], f"{prose(72, 60)} {item}.", *([("spam " * 60)] * 20), *ODD]
    # the last three columns have names that operators use themselves
    rows = [(k, t, "aa", "s", len(t or ""), float(k), -k, "x") for k, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, n_lines bigint, items string"
    table = spark.createDataFrame([*rows, rows[5]], schema)
    labels = [(k, int(k < 64), 0) for k in range(84)]
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        found = docs.collect()
        kept[name] = {r.doc_id: r for r in found}
        assert k < 2 or len(found) == len(kept[name])
        assert k == 4 or all((r.score, r.n_lines, r["items"], r.n_chars) == (r.doc_id, -r.doc_id, "x", len(r.text or "")) for r in found if r.text)
        assert set(range(60)) <= set(kept[name])
        assert k == 4 or docs.columns == table.columns
    first, second, third, fourth, last = kept.values()
    assert not set(range(64, 84)) & set(first)
    assert passage in second[60].text and passage not in second[61].text
    assert 62 in second and 62 not in third
    assert item in third[63].text and item not in fourth[63].text
    assert all(len(r.ids) > 0 for r in last.values() if fourth[r.doc_id].text)
    assert corpus_pipeline.run(spark, scratch).count() == len(last)
