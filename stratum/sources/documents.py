"""Landed JSON export documents: listing, validation, sections and flattening.

A landed document is one row ``(file_name, doc_line, modified_at, document)``
where ``document`` is the JSON text as the file held it (decompressed).
``read_landed_files`` builds that shape from a landing folder; everything else
here works on the rows, so a table of already-extracted documents and a folder
of files are handled alike.

Each document is checked by one full parse, whatever its size: an invalid (for
example truncated) document becomes NULL and is reported instead of failing the
job.  Its text is kept with numbers in marked quotes, so no digit is lost, and
the ``data`` member is flattened only when it really is an array.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.context import RunContext
from stratum.functions.values import quote_numbers, unquote_numbers

DOC = "__doc"
DOCUMENT_COLUMNS = ["file_name", "doc_line", "modified_at", "document"]


def parsed(docs: DataFrame) -> DataFrame:
    """Add the document as compact JSON with marked numbers (NULL when it is not valid JSON).

    Rows that already carry the parsed column are returned as they are, so a
    caller can parse once and derive several outputs from the same rows.
    """
    if DOC in docs.columns:
        return docs
    # As the one element of an array any document parses; truncated, trailing or repeated text does not.
    whole = F.from_json(F.concat(F.lit("["), quote_numbers("document"), F.lit("]")), "array<string>")
    valid = F.filter(F.array(whole), lambda x: F.size(x) == 1)
    return docs.withColumn(DOC, F.get(F.transform(valid, lambda x: F.coalesce(x[0], F.lit("null"))), F.lit(0)))


def _data_array() -> Column:
    """The elements of ``data`` as JSON with marked numbers; NULL when it is absent or no array."""
    return F.from_json(DOC, "struct<data: array<string>>")["data"]


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per valid document: ``file_name``, ``doc_line`` and ``doc`` (the document as JSON)."""
    return parsed(docs).where(F.col(DOC).isNotNull()).select("file_name", "doc_line", unquote_numbers(DOC).alias("doc"))


def invalid_documents(docs: DataFrame, ctx: RunContext) -> DataFrame:
    """Documents that are not valid JSON, for quarantine: where they came from and when seen."""
    return quarantined(parsed(docs).where(F.col(DOC).isNull()), ctx)


def quarantined(invalid: DataFrame, ctx: RunContext) -> DataFrame:
    """The quarantine's rows for documents known to be invalid."""
    return invalid.select(
        "file_name",
        "doc_line",
        "modified_at",
        F.lit("document is not valid JSON").alias("quarantine_reason"),
        ctx.now_col().alias("quarantined_at"),
    )


def document_sections(docs: DataFrame) -> DataFrame:
    """Per valid document its ``meta`` and ``data`` members as JSON, NULL when absent."""
    sections = F.from_json(DOC, "struct<meta: string, data: string>")
    return parsed(docs).where(F.col(DOC).isNotNull()).select("file_name", "doc_line", sections.alias("s")).select(
        "file_name",
        "doc_line",
        unquote_numbers("s.meta").alias("meta_section"),
        unquote_numbers("s.data").alias("data_section"),
    )


def validate_documents(docs: DataFrame) -> DataFrame:
    """One check row per document: parses, holds a ``data`` array, row count and row widths.

    Row widths are taken over the elements that are arrays; NULL when none is.
    """
    rows = parsed(docs).select("file_name", "doc_line", F.col(DOC).isNotNull().alias("parse_ok"), _data_array().alias("data"))
    data = F.col("data")
    widths = F.filter(
        F.transform(data, lambda e: F.when(e.startswith("["), F.size(F.from_json(e, "array<string>")))),
        lambda n: n.isNotNull() & (n >= 0),
    )
    return rows.select(
        "file_name",
        "doc_line",
        "parse_ok",
        data.isNotNull().alias("data_is_array"),
        F.when(data.isNull(), 0).otherwise(F.size(data)).cast("bigint").alias("data_rows"),
        F.array_min(widths).cast("int").alias("min_row_length"),
        F.array_max(widths).cast("int").alias("max_row_length"),
    )


def layout_check(docs: DataFrame, expected: dict[int, str]) -> DataFrame:
    """Per valid document the ``expected`` columns that its ``meta.view.columns`` does not declare at their positions.

    Both results are NULL when the document declares no columns.
    """
    declared = F.from_json(DOC, "struct<meta: struct<view: struct<columns: array<string>>>>")["meta"]["view"]["columns"]
    rows = parsed(docs).where(F.col(DOC).isNotNull()).select("file_name", "doc_line", declared.alias("declared"))
    name = lambda k: F.get_json_object(F.get("declared", F.lit(k)), "$.fieldName")
    misplaced = F.filter(F.array(*(F.when(~name(k).eqNullSafe(F.lit(v)), v) for k, v in expected.items())), lambda x: x.isNotNull())
    rows = rows.withColumn("misplaced_fields", F.when(F.col("declared").isNotNull(), misplaced))
    return rows.select("file_name", "doc_line", (F.size("misplaced_fields") == 0).alias("layout_ok"), "misplaced_fields")


def load_id(run_id: str, file_name: Column) -> Column:
    """A load id per (run, file): stable across task retries and reruns of the same run, uuid-shaped."""
    h = F.sha2(F.concat(F.lit(run_id + "\u0000"), file_name), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def _load_id(docs: DataFrame, ctx: RunContext) -> Column:
    """The load id that the documents carry from an interrupted run, else this run's."""
    return F.col("load_id") if "load_id" in docs.columns else load_id(ctx.run_id, F.col("file_name"))


def bronze_documents(docs: DataFrame, ctx: RunContext) -> DataFrame:
    """Each valid document kept whole with its file name, ingestion time and load id."""
    return parsed(docs).where(F.col(DOC).isNotNull()).select(
        unquote_numbers(DOC).alias("source_document"),
        F.col("file_name").alias("source_file_name"),
        ctx.now_col().alias("ingestion_timestamp"),
        load_id(ctx.run_id, F.col("file_name")).alias("load_id"),
    )


def flatten_rows(docs: DataFrame, ctx: RunContext, keep_doc_line: bool = False) -> DataFrame:
    """One Bronze row per element of each valid document's ``data`` array.

    ``raw_row`` is the element as JSON and ``row_index`` its zero-based
    position; every document restarts at 0.  A missing, empty or non-array
    ``data`` gives no rows.  Elements are kept as they are, whatever their
    width.  Flattening runs inside the scan task (a generator), so no
    shuffle is involved.
    """
    exploded = parsed(docs).select(
        "file_name", "doc_line", _load_id(docs, ctx).alias("load_id"), F.posexplode(_data_array()).alias("__pos", "__elem")
    )
    cols = [
        unquote_numbers("__elem").alias("raw_row"),
        F.col("__pos").cast("bigint").alias("row_index"),
        F.col("file_name").alias("source_file_name"),
        ctx.now_col().alias("ingestion_timestamp"),
        "load_id",
    ]
    if keep_doc_line:
        cols.append("doc_line")
    return exploded.select(*cols)


def file_manifest(docs: DataFrame) -> DataFrame:
    """One row per landed file: documents it holds, their UTF-8 size and the latest landing time."""
    return docs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.octet_length("document")).cast("bigint").alias("total_bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a landing folder as a table (name, size, modification time); contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )


def _splitter():
    """Build the document splitter (a nested function, so Spark ships it by value to Python workers)."""

    def split(text: str) -> list[str]:
        decoder = json.JSONDecoder()
        docs: list[str] = []
        i, n = 0, len(text)
        while True:
            while i < n and text[i] in " \t\r\n":
                i += 1
            if i >= n:
                return docs
            try:
                _, end = decoder.raw_decode(text, i)
            except json.JSONDecodeError:
                # A document is a JSON object; pretty-printers indent everything nested, so only a line
                # starting with "{" can begin the next document (rows may start lines with "[").
                nxt = text.find("\n{", i)
                end = n if nxt < 0 else nxt + 1
            docs.append(text[i:end])
            i = end

    return split


def split_documents(text: str) -> list[str]:
    """Split the text of one file into the JSON documents it holds, in order.

    Documents may be compact or pretty-printed and follow each other directly
    or on separate lines.  Text that does not parse is kept as one document
    (so it is reported invalid later) up to the next line that starts a new
    top-level object, or to the end of the file.
    """
    return _splitter()(text)


def _split_files_function():
    """The per-partition splitter, built here so Spark ships it by value to Python workers."""
    split = _splitter()

    def split_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"file_name": [], "doc_line": [], "modified_at": [], "document": []}
            for name, mtime, text in zip(pdf["file_name"], pdf["modified_at"], pdf["value"]):
                for line, doc in enumerate(split(text)):
                    out["file_name"].append(name)
                    out["doc_line"].append(line)
                    out["modified_at"].append(mtime)
                    out["document"].append(doc)
            yield pd.DataFrame(out)

    return split_files


def _plain_documents(text: str) -> Column:
    """The documents of a file's text, if they can be told apart without parsing it: one in all, or one on each line; else NULL.

    In JSON a ``{`` follows a ``}`` or begins a line at the margin only where a document begins, or in a string or loose
    layout; such files, and text that doesn't begin and end like an object, are for the splitter to decide.
    """
    whole = F.col(text)
    single = whole.rlike(r"^\s*\{") & whole.rlike(r"\}\s*$") & ~whole.rlike(r"\}\s*\{|\n\{")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    each_line = F.forall(lines, lambda line: line.startswith("{") & line.rlike(r"\}\s*$") & ~line.rlike(r"\}\s*\{"))
    return F.when(single, F.array(whole)).when(each_line, lines)


def read_landed_files(spark: SparkSession, path: str, layout: str = "auto") -> DataFrame:
    """Read a landing folder into landed-document rows; compressed files are decompressed by extension.

    ``layout="auto"``: a file holds one or more JSON documents, compact or
    pretty-printed.  Spark reads files of one document and files with a document
    on each line by itself; only what may be laid out in another way goes through
    ``split_documents``, one file per task, in Arrow batches.  To see whether there is
    any such file, the folder is read once when this is called.
    ``layout="document"``: each file is exactly one document.
    ``layout="lines"``: each non-blank line is one document.  Documents are
    numbered by ``doc_line`` from 0 within their file.  File names are
    relative to ``path`` and decoded, so spaces and ``+`` are kept as they are.
    """
    if layout not in ("auto", "document", "lines"):
        raise ValueError("layout must be 'auto', 'document' or 'lines'")
    raw = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_modification_time").alias("__mtime"),
        )
    )
    root = path.rstrip("/") + "/"
    decoded = F.url_decode(F.regexp_replace(F.col("__path"), r"\+", "%2B"))
    rel = F.regexp_replace(decoded, r"^file:", "")
    rel = F.when(F.locate(root.replace("file:", ""), rel) > 0,
                 F.substring_index(rel, root.replace("file:", ""), -1)).otherwise(rel)
    if layout == "auto":
        files = raw.select(rel.alias("file_name"), F.col("__mtime").cast("timestamp_ntz").alias("modified_at"), "value")
        plain = files.select("file_name", "modified_at", F.posexplode(_plain_documents("value")).alias("doc_line", "document")).select(*DOCUMENT_COLUMNS)
        other = files.where(_plain_documents("value").isNull())
        if other.isEmpty():
            return plain
        return plain.union(
            other.mapInPandas(_split_files_function(), "file_name string, doc_line int, modified_at timestamp_ntz, document string")
        )
    if layout == "document":
        docs = raw.select(rel.alias("file_name"), F.lit(0).alias("doc_line"), "__mtime", F.col("value").alias("document"))
    else:
        lines = raw.select(rel.alias("file_name"), "__mtime", F.split("value", "\n").alias("__lines"))
        docs = lines.select(
            "file_name",
            "__mtime",
            F.posexplode(F.filter("__lines", lambda s: F.trim(s) != "")).alias("doc_line", "document"),
        )
    return docs.select(
        "file_name",
        F.col("doc_line").cast("int").alias("doc_line"),
        F.col("__mtime").cast("timestamp_ntz").alias("modified_at"),
        "document",
    )
