"""Write web pages to WARC archives and read them back, whatever their payloads hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.context import checkpoint_dir

MAGIC, BREAK = "WARC/1.1\r\n", "\r\n\r\n"
FIELDS = {"type": "WARC-Type", "id": "WARC-Record-ID", "uri": "WARC-Target-URI", "digest": "WARC-Payload-Digest", "refers": "WARC-Refers-To", "payload_bytes": "X-Payload-Length", "content": "Content-Length"}


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing has, in the folder that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{spark.range(1).select(F.expr('uuid()')).first()[0]}"


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least: int = 1000) -> None:
    """Write one record for each row to gzipped archives in the new ``folder``.

    Of the records with equal payloads of at least ``least`` bytes, that with the largest id is a response; the others
    are revisits, which name it and hold no payload.  NULL is an empty payload.  Ids are unique numbers.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n"))
    copies = rows.where(F.col("n") >= least).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").select("digest", "kept").checkpoint()
    rows = rows.join(copies, "digest", "left")
    again = F.col("kept").isNotNull() & (F.col("kept") != F.col("id"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]", "%20")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    values = {
        "type": F.when(again, "revisit").otherwise("response"), "id": name("id"), "uri": url,
        "digest": F.concat(F.lit("sha1:"), "digest"), "refers": F.when(again, name("kept")), "payload_bytes": F.col("n").cast("string"),
        "content": F.when(again, 0).otherwise(F.col("n")).cast("string"),
    }
    head = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *(F.concat(F.lit(f"{FIELDS[k]}: "), v) for k, v in values.items())), F.lit(BREAK))
    record = F.concat(head.cast("binary"), F.when(~again, F.col("payload")).otherwise(F.lit("").cast("binary")))
    rows.select(record.cast("string").alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that follows a record's magic up to the next: file, its order there, header fields and body.

    A payload may hold the magic too, so a candidate may begin inside another record.
    """
    text = spark.read.option("lineSep", BREAK + MAGIC).text(folder)
    value = F.when(F.col("value").startswith(MAGIC), F.substring(F.col("value").cast("binary"), len(MAGIC) + 1, 1 << 30).cast("string")).otherwise(F.col("value"))
    parts = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("nth"), value.alias("value"))
    head = F.substring_index("value", BREAK, 1)
    field = lambda name: F.regexp_extract(F.concat(F.lit("\r\n"), "head"), rf"(?i)\r\n{name}: *([^\r\n]*)", 1)
    return parts.select("*", head.alias("head")).select(
        "file", "block", "nth", F.octet_length("head").alias("head_bytes"), F.octet_length("value").alias("size"),
        *(field(name).alias(k) for k, name in FIELDS.items()), F.col("value").cast("binary").alias("value"),
    )


def reachable(links: DataFrame) -> DataFrame:
    """The rows of ``links`` (file, at, next) on the chain from each file's first byte, as (file, at).

    Each round doubles the length of all jumps, so a chain of n records takes log n rounds.
    """
    found = links.select("file", F.lit(0).cast("bigint").alias("at")).distinct()
    jumps = links
    while True:
        onward = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        found = found.union(onward).distinct().checkpoint()
        further = jumps.select("file", F.col("at").alias("to"), F.col("next").alias("then"))
        jumps = jumps.withColumnRenamed("next", "to").join(further, ["file", "to"]).select("file", "at", F.col("then").alias("next")).checkpoint()
        if jumps.isEmpty():
            return found.join(links, ["file", "at"], "left_semi")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record: its header fields (see ``FIELDS``) and ``payload``.

    Every candidate names the byte where the next record must begin.  Only candidates on the chain of these links from
    the start of a file are records; the others lie in payloads and are put back there.
    """
    store = new_folder(spark, "warc-parts")
    candidates(spark, folder).write.option("compression", "zstd").parquet(store)
    parts = spark.read.parquet(store)
    order = Window.partitionBy("file").orderBy("block", "nth")
    span = F.col("size") + len(BREAK + MAGIC)
    at = F.coalesce(F.sum(span).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = F.col("at") + len(MAGIC) + F.col("head_bytes") + 2 * len(BREAK) + F.coalesce(F.expr("try_cast(content AS bigint)"), F.lit(0))
    links = parts.select("file", "block", "nth", "size", "head_bytes", "content", at.alias("at")).withColumn("next", ends).checkpoint()
    true = reachable(links.select("file", "at", "next")).withColumn("true", F.lit(True))
    owner = F.last(F.when(F.col("true"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    inner = links.join(true, ["file", "at"], "left").select("file", "block", "nth", "at", owner.alias("owner")).checkpoint()
    split = inner.where("at != owner").select("file", "owner").distinct()
    pieces = inner.join(split, ["file", "owner"], "left_semi").checkpoint()
    if pieces.limit(100_001).count() <= 100_000:  # seldom does a payload hold the magic
        pieces = F.broadcast(pieces)
    whole = parts.join(pieces, ["file", "block", "nth"], "left_anti")
    body = lambda value: F.substring(value, F.col("head_bytes") + len(BREAK) + 1, F.col("content").cast("int"))
    names = [*FIELDS]
    rest = parts.join(pieces, ["file", "block", "nth"]).groupBy("file", "owner").agg(
        F.min_by(F.struct("head_bytes", *names), "at").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", F.col("value").cast("string").alias("value")))), lambda x: x["value"]), BREAK + MAGIC).cast("binary").alias("value"),
    ).select("first.*", "value")
    return whole.select(*names, body("value").alias("payload")).union(rest.select(*names, body("value").alias("payload")))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    folder = new_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    number = lambda c: F.regexp_extract(c, "([0-9-]+)>", 1)
    again = F.col("type") == "revisit"
    return read_archive(spark, folder).select(
        number("id").cast("bigint").alias("page_id"),
        F.when(again, F.col("payload_bytes").cast("bigint")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(again, F.substring_index("digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(again, number("refers").cast("bigint")).alias("refers_to"),
    )
