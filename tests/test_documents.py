"""Landed documents: validation, sections, flattening and reading files from a landing folder."""

import gzip
import json
import os
from datetime import datetime

from stratum.context import RunContext
from stratum.functions.values import parse_text_array
from stratum.sources import documents

CTX = RunContext(now=datetime(2025, 1, 8), run_id="doc-test")
ROW = [None] * 8 + ["V1", "King", "Seattle", "WA", "98101", "2020", "TESLA", "MODEL 3", "BEV", "Y", "200", "0", "43", "1"]


def landed(spark, docs):
    rows = [(name, line, datetime(2025, 1, 2), text) for name, line, text in docs]
    return spark.createDataFrame(rows, "file_name string, doc_line int, modified_at timestamp_ntz, document string")


# Documents made up for the test: valid, pretty-printed, truncated, object data, empty data, absent data.
DOCS = [
    ("a.json", 0, json.dumps({"meta": {"v": 1}, "data": [ROW, ROW[:10], ["junk"]]})),
    ("b c+d.json", 0, json.dumps({"meta": {"v": 2}, "data": [ROW]}, indent=2)),
    ("t.json", 0, json.dumps({"meta": {}, "data": [ROW]})[:-10]),
    ("o.json", 0, json.dumps({"meta": {}, "data": {"0": ROW}})),
    ("e.json", 0, json.dumps({"meta": {}, "data": []})),
    ("n.json", 0, json.dumps({"meta": {}})),
    ("two.json", 0, json.dumps({"data": [ROW]})),
    ("two.json", 1, json.dumps({"data": [ROW, ROW]})),
]


def test_validation(spark):
    out = {(r.file_name, r.doc_line): r for r in documents.validate_documents(landed(spark, DOCS)).collect()}
    assert tuple(out[("a.json", 0)])[2:] == (True, True, 3, 1, len(ROW))
    assert tuple(out[("b c+d.json", 0)])[2:] == (True, True, 1, len(ROW), len(ROW))
    assert tuple(out[("t.json", 0)])[2:] == (False, False, 0, None, None)
    assert tuple(out[("o.json", 0)])[2:] == (True, False, 0, None, None)
    assert tuple(out[("e.json", 0)])[2:] == (True, True, 0, None, None)
    assert tuple(out[("n.json", 0)])[2:] == (True, False, 0, None, None)


def test_sections_and_invalid(spark):
    docs = landed(spark, DOCS)
    sec = {r.file_name + str(r.doc_line): r for r in documents.document_sections(docs).collect()}
    assert "t.json0" not in sec
    assert json.loads(sec["o.json0"].data_section) == {"0": ROW}
    assert sec["n.json0"].data_section is None and json.loads(sec["n.json0"].meta_section) == {}
    bad = documents.invalid_documents(docs, CTX).collect()
    assert [(r.file_name, r.doc_line) for r in bad] == [("t.json", 0)]


def test_flatten_rows(spark):
    rows = documents.flatten_rows(landed(spark, DOCS), CTX, keep_doc_line=True).collect()
    got = sorted((r.source_file_name, r.doc_line, r.row_index) for r in rows)
    assert got == sorted([("a.json", 0, 0), ("a.json", 0, 1), ("a.json", 0, 2), ("b c+d.json", 0, 0),
                          ("two.json", 0, 0), ("two.json", 1, 0), ("two.json", 1, 1)])
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file_name, set()).add(r.load_id)
    assert all(len(v) == 1 for v in by_file.values()) and len({min(v) for v in by_file.values()}) == len(by_file)
    a0 = [r for r in rows if r.source_file_name == "a.json" and r.row_index == 0][0]
    assert json.loads(a0.raw_row) == ROW and a0.ingestion_timestamp == datetime(2025, 1, 8)


def test_manifest_counts_bytes(spark):
    out = {r.file_name: r for r in documents.file_manifest(landed(spark, DOCS)).collect()}
    assert out["two.json"].documents == 2
    assert out["b c+d.json"].total_bytes == len(DOCS[1][2].encode("utf-8"))


def test_read_landed_files(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "2025-01-03"))
    pretty = json.dumps({"meta": {"v": 1}, "data": [ROW]}, indent=2)
    with open(os.path.join(root, "2025-01-03", "ev s00+fix.json"), "w") as f:
        f.write(pretty)
    with gzip.open(os.path.join(root, "2025-01-03", "ev_0002.json.gz"), "wt") as f:
        f.write(json.dumps({"meta": {}, "data": [ROW, ROW]}))
    docs = documents.read_landed_files(spark, root, layout="document")
    got = {r.file_name: r for r in docs.collect()}
    assert set(got) == {"2025-01-03/ev s00+fix.json", "2025-01-03/ev_0002.json.gz"}
    rows = documents.flatten_rows(docs, CTX).collect()
    assert len(rows) == 3

    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "two.json"), "w") as f:
        f.write(json.dumps({"data": [ROW]}) + "\n" + json.dumps({"data": [ROW, ROW]}) + "\n")
    docs = documents.read_landed_files(spark, lines, layout="lines").collect()
    assert sorted((r.file_name, r.doc_line) for r in docs) == [("two.json", 0), ("two.json", 1)]


def test_split_documents_mixed_layouts():
    # Documents made up for the test, including a deliberately truncated one.
    one = json.dumps({"data": [ROW]})
    pretty = json.dumps({"data": [ROW]}, indent=2)
    truncated = one[:-5]
    assert documents.split_documents(one + "\n" + one + "\n") == [one, one]
    assert documents.split_documents(pretty) == [pretty]
    assert documents.split_documents(pretty + "\n" + pretty) == [pretty, pretty]
    assert documents.split_documents(truncated + "\n" + one) == [truncated + "\n", one]
    assert documents.split_documents(json.dumps({"a": 1}, indent=2)[:-3]) == [json.dumps({"a": 1}, indent=2)[:-3]]
    assert documents.split_documents("  \n") == []
    rows_on_lines = '{"meta": {},\n"data": [\n' + json.dumps(ROW) + ',\n' + json.dumps(ROW)  # truncated, rows at column 0
    assert documents.split_documents(rows_on_lines + "\n" + one) == [rows_on_lines + "\n", one]


def test_read_landed_files_auto(spark, scratch):
    root = os.path.join(scratch, "auto")
    os.makedirs(root)
    one = json.dumps({"meta": {}, "data": [ROW]})
    with open(os.path.join(root, "two docs.json"), "w") as f:
        f.write(one + "\n" + json.dumps({"meta": {}, "data": [ROW, ROW]}, indent=1) + "\n")
    with gzip.open(os.path.join(root, "cut+1.json.gz"), "wt") as f:
        f.write(one[:-7])  # deliberately truncated, made up for the test
    docs = documents.read_landed_files(spark, root)
    got = sorted((r.file_name, r.doc_line) for r in docs.collect())
    assert got == [("cut+1.json.gz", 0), ("two docs.json", 0), ("two docs.json", 1)]
    checks = {(r.file_name, r.doc_line): (r.parse_ok, r.data_rows) for r in documents.validate_documents(docs).collect()}
    assert checks == {("cut+1.json.gz", 0): (False, 0), ("two docs.json", 0): (True, 1), ("two docs.json", 1): (True, 2)}


def test_plain_exports_are_read_without_python_workers(spark, scratch):
    one, row = json.dumps({"meta": {}, "data": [ROW]}), json.dumps(ROW)
    # made-up exports; those of the second folder are damaged or laid out loosely on purpose
    plain = {"compact": one, "pretty": json.dumps({"data": [ROW, {"a": {}}]}, indent=2), "lines": f"{one}\n\n{one}\r\n", "rows": f'{{"data": [\n{row},\n{row}\n]}}\n', "blank": " \n"}
    loose = {"twice": one + one, "cut": one[:-9], "cut line": f"{one[:-9]}\n{one}", "pretty twice": f"{plain['pretty']}\n{plain['pretty']}", "objects": '{"data": [\n{"a": 1}\n]}', "text": '{"a": "} {"}', "more": one + " x"}
    for name, files in {"plain": plain, "loose": loose | plain}.items():
        root = os.path.join(scratch, name)
        os.makedirs(root)
        for file, text in files.items():
            with open(os.path.join(root, file), "w", newline="") as f:
                f.write(text)
        docs = documents.read_landed_files(spark, root)
        assert ("MapInPandas" in docs._jdf.queryExecution().toString()) == (name == "loose")
        found = sorted((r.file_name, r.doc_line, r.document.strip()) for r in docs.collect())
        assert found == sorted((f, k, d.strip()) for f, text in files.items() for k, d in enumerate(documents.split_documents(text)))


def test_list_files_reads_no_content(spark, scratch):
    root = os.path.join(scratch, "listing")
    os.makedirs(os.path.join(root, "2025-01-02"))
    for name, text in [("a.json", "{}"), ("2025-01-02/b c+d.json.gz", "x" * 100)]:
        with open(os.path.join(root, name), "w") as f:
            f.write(text)
    listed = documents.list_files(spark, root)
    assert "content" not in listed.columns
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.size_bytes) for r in listed.collect())
    assert got == [("a.json", 2), ("b c+d.json.gz", 100)]


def test_documents_and_rows_of_a_file_share_the_load_id(spark):
    docs = landed(spark, DOCS)
    doc_ids = {r.source_file_name: r.load_id for r in documents.bronze_documents(docs, CTX).collect()}
    row_ids = {r.source_file_name: r.load_id for r in documents.flatten_rows(docs, CTX).collect()}
    assert row_ids and all(doc_ids[f] == i for f, i in row_ids.items())
    other_run = documents.flatten_rows(docs, RunContext(now=CTX.now, run_id="another-run")).first()
    assert other_run.load_id != row_ids[other_run.source_file_name]


def test_numbers_repeated_names_and_broken_text(spark):
    # made-up documents: exact numbers, a member that occurs twice, and text that is no JSON document
    digits = "1" * 45
    texts = [
        '{"data": [[10.50, 53033005600.00, "1.50, 2.0", ' + digits + ', {"a": [1.0]}, null]]}', '{"a": 1, "a": 2, "data": [[1]]}',
        '{"data": [[1]', '{"data": [[1]]} x', '{"data": []}{"data": []}', '{"data": [[01]]}', '{"data": {"x": 1.10}}', "",
    ]
    docs = landed(spark, [(f"f{k}", 0, t) for k, t in enumerate(texts)])
    checks = {r.file_name: (r.parse_ok, r.data_is_array, r.data_rows) for r in documents.validate_documents(docs).collect()}
    assert [checks[f"f{k}"] for k in range(8)] == [(True, True, 1), (True, True, 1), *[(False, False, 0)] * 4, (True, False, 0), (False, False, 0)]
    rows = {r.source_file_name: r.raw_row for r in documents.flatten_rows(docs, CTX).collect()}
    assert rows == {"f0": '[10.50,53033005600.00,"1.50, 2.0",' + digits + ',{"a":[1.0]},null]', "f1": "[1]"}
    values = spark.createDataFrame([(rows["f0"],)], "raw_row string").select(parse_text_array("raw_row")).first()[0]
    assert values == ["10.50", "53033005600.00", "1.50, 2.0", digits, '{"a":[1.0]}', None]
