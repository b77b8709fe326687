"""Layer tables on a shared file system, registered in the session catalog.

* ``replace`` writes a new version folder and then points the catalog table at
  it, so a job may rebuild a table from that table's own current contents;
  readers never see a half-written folder.
* ``replace_parts`` stores a table in folders by a hash of its key.  A merge then
  writes only the folders whose keys it touches.
* ``append_entry`` adds rows to a table bucketed by a key.  Joins by that key read
  the stored rows without shuffling them, and nothing stored is written again.
* ``append_batch`` appends one batch as a partition (for example one run or
  one ingested file set).  The partition is staged and moved to its folder in
  one step when the job commits, so a batch whose folder exists is complete, and
  repeating the batch after a failure skips it instead of duplicating rows.
  The catalog table is created once and gains one partition for each batch.
* Catalog tables are external Parquet tables, one database per layer, so views
  defined over them read the current version at query time.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _new_version(written_at: datetime | None = None) -> str:
    since = (written_at - EPOCH) // timedelta(microseconds=1) * 1000 if written_at else time.time_ns()
    return f"{since:020d}-{uuid.uuid4().hex[:8]}"


EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Version:
    """A stored version of a replaced table; the current one has no ``replaced_at``.  Times are UTC."""

    folder: str
    written_at: datetime
    replaced_at: datetime | None


PART = "part"
ENTRY = "entry"
# Of every bucketed table; fixed, as the names of its files hold the bucket.
BUCKETS = 32


@dataclass(frozen=True)
class Parts:
    """One version of a table stored by key: its schema, the number of parts, and the folder of each part that has rows."""

    version: str
    schema: T.StructType
    count: int
    folders: dict[int, str]

    def of(self, key: Column | str) -> Column:
        """The part in which a key's rows lie.  Spark deals rows out by the same hash, so a task writes few parts."""
        return F.pmod(F.hash(key), F.lit(self.count))

    def read(self, spark: SparkSession, only: set[int] | None = None) -> DataFrame:
        """The rows of all parts, or of some; other folders aren't even listed."""
        folders = [f for part, f in sorted(self.folders.items()) if only is None or part in only]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)


class Warehouse:
    """Tables under ``root``; layer ``x`` is the catalog database ``{prefix}x``."""

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = "ev_"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = database_prefix
        self._dbs: set[str] = set()
        self._written: set[str] = set()

    # ------------------------------------------------------------ naming

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{_quote(self.database(layer))}.{_quote(name)}"

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _ensure_database(self, layer: str) -> None:
        db = self.database(layer)
        if db not in self._dbs:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{self.root}/{layer}/_catalog'")
            self._dbs.add(db)

    def _register(self, layer: str, name: str, location: str, schema: T.StructType) -> None:
        """Point the catalog table at ``location``; one of the same columns is switched in place and never missing."""
        self._ensure_database(layer)
        q = self.qualified(layer, name)
        if self.spark.catalog.tableExists(q):
            shape = lambda s: [(f.name.lower(), f.dataType.simpleString()) for f in s.fields]
            if shape(self.spark.table(q).schema) == shape(schema):
                self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
                return
            self.spark.sql(f"DROP TABLE {q}")
        self.spark.sql(f"CREATE TABLE {q} ({_columns(schema)}) USING parquet LOCATION '{location}'")

    # ------------------------------------------------------------ files

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return fs.exists(hpath)

    def _latest_version(self, layer: str, name: str) -> str | None:
        """The newest committed version folder of a replaced table, found by listing."""
        fs, hpath = self._fs(self.folder(layer, name))
        if not fs.exists(hpath):
            return None
        versions = sorted(
            s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith("v=")
        )
        for v in reversed(versions):
            if self._exists(f"{self.folder(layer, name)}/{v}/_SUCCESS"):
                return f"{self.folder(layer, name)}/{v}"
        return None

    # ------------------------------------------------------------ tables

    def replace(self, df: DataFrame, layer: str, name: str, written_at: datetime | None = None) -> DataFrame:
        """Store ``df`` as the new version of the table and return the stored table.

        ``written_at`` is the version's time, by default the present; the latest version is the current one.
        """
        location = f"{self.folder(layer, name)}/v={_new_version(written_at)}"
        df.write.mode("errorifexists").parquet(location)
        self._written.add(location)
        # Parquet stores every column as nullable; reading with that schema skips inferring it from the files.
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
        self._register(layer, name, location, schema)
        return self.spark.read.schema(schema).parquet(location)

    def versions(self, layer: str, name: str) -> list[Version]:
        """The complete versions of a replaced table that are stored, oldest first."""
        fs, hpath = self._fs(self.folder(layer, name))
        names = sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []
        folders = [f"{self.folder(layer, name)}/{n}" for n in names if n.startswith("v=")]
        folders = [f for f in folders if self._exists(f"{f}/_SUCCESS")]
        times = [EPOCH + timedelta(microseconds=int(f.rsplit("v=", 1)[1].split("-")[0]) // 1000) for f in folders]
        return [Version(*v) for v in zip(folders, times, [*times[1:], None])]

    def expired_versions(self, layer: str, name: str, now: datetime, retention: timedelta) -> list[Version]:
        """Versions that were replaced more than ``retention`` ago; never the current one."""
        return [v for v in self.versions(layer, name) if v.replaced_at is not None and now - v.replaced_at > retention]

    def remove_expired(self, layer: str, name: str, now: datetime, retention: timedelta) -> list[Version]:
        """Delete the expired versions that this object has written and return them.

        Those of earlier runs stay: ``expired_versions`` lists them for whoever owns the storage.
        """
        removed = [v for v in self.expired_versions(layer, name, now, retention) if v.folder in self._written]
        for version in removed:
            fs, hpath = self._fs(version.folder)
            fs.delete(hpath, True)
            self._written.discard(version.folder)
        return removed

    def parts(self, layer: str, name: str) -> Parts | None:
        """The current version of a table stored by key, or None if the table isn't stored so."""
        fs, hpath = self._fs(self.folder(layer, name))
        lists = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        newest = max((n for n in lists if n.startswith("list=")), default=None)
        if newest is None:
            return None
        said = json.loads(self.spark.read.text(f"{self.folder(layer, name)}/{newest}").first()[0])
        return Parts(newest, T.StructType.fromJson(said["schema"]), said["count"], {int(k): v for k, v in said["folders"].items()})

    def replace_parts(self, df: DataFrame, layer: str, name: str, key: Column | str, count: int = 16, only: set[int] | None = None) -> Parts:
        """Store ``df`` by a hash of ``key`` in ``count`` folders and return the table's new version.

        With ``only``, ``df`` holds the rows of these parts, whose folders alone are replaced; the others stay as they are.
        The number of parts is fixed when a table is first stored.  A version is a small file that lists the folders, and is
        there at once, after all of its rows.
        """
        old = self.parts(layer, name) if only is not None else None
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
        root, version = self.folder(layer, name), _new_version()
        new = Parts(f"list={version}", schema, old.count if old else count, {})
        df.withColumn(PART, new.of(key)).write.mode("errorifexists").partitionBy(PART).parquet(f"{root}/d={version}")
        written = {int(part): f"{root}/d={version}/{folder}" for part, folder in self._batch_folders(layer, f"{name}/d={version}", PART).items()}
        new.folders.update({k: v for k, v in (old.folders if old else {}).items() if k not in only} | written)
        fs, draft = self._fs(f"{root}/.{version}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "count": new.count, "folders": new.folders}), "utf-8"))
        out.close()
        fs.rename(draft, self._fs(f"{root}/{new.version}")[1])
        self._register_parts(layer, name, new, old)
        return new

    def _register_parts(self, layer: str, name: str, new: Parts, old: Parts | None) -> None:
        """Point the catalog table's partitions at the folders that changed."""
        self._ensure_database(layer)
        q = self.qualified(layer, name)
        if old is None or not self.spark.catalog.tableExists(q):
            self.spark.sql(f"DROP TABLE IF EXISTS {q}")
            columns = _columns(T.StructType([*new.schema.fields, T.StructField(PART, T.IntegerType())]))
            self.spark.sql(f"CREATE TABLE {q} ({columns}) USING parquet PARTITIONED BY ({PART}) LOCATION '{self.folder(layer, name)}'")
            old = None
        known = old.folders if old else {}
        for part in known.keys() - new.folders.keys():
            self.spark.sql(f"ALTER TABLE {q} DROP IF EXISTS PARTITION ({PART} = {part})")
        for part in (p for p in known.keys() & new.folders.keys() if known[p] != new.folders[p]):
            self.spark.sql(f"ALTER TABLE {q} PARTITION ({PART} = {part}) SET LOCATION '{new.folders[part]}'")
        added = " ".join(f"PARTITION ({PART} = {p}) LOCATION '{new.folders[p]}'" for p in sorted(new.folders.keys() - known.keys()))
        if added:
            self.spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS {added}")

    def append_entry(self, df: DataFrame, layer: str, name: str, key: str) -> int:
        """Add ``df`` to a table bucketed by the column ``key`` and return the entry's number.

        Rows are written where they are: deal them out by ``key`` into ``BUCKETS`` partitions before, so that a task writes one file.
        What a stopped write left behind keeps a number of its own, so the caller has to remember which entries count.
        """
        entry = max((int(n) for n in self.batches(layer, name, ENTRY)), default=0) + 1
        q = self._bucketed(layer, name, df.schema, key)
        df.withColumn(ENTRY, F.lit(entry)).write.insertInto(q)
        return entry

    def read_entries(self, layer: str, name: str, schema: T.StructType, key: str, entries: list[int]) -> DataFrame:
        return self.spark.table(self._bucketed(layer, name, schema, key)).where(F.col(ENTRY).isin(entries)).drop(ENTRY)

    def _bucketed(self, layer: str, name: str, schema: T.StructType, key: str) -> str:
        """The catalog name of a bucketed table; one new to this catalog looks for earlier entries."""
        self._ensure_database(layer)
        q = self.qualified(layer, name)
        if not self.spark.catalog.tableExists(q):
            how = f"PARTITIONED BY ({ENTRY}) CLUSTERED BY ({_quote(key)}) INTO {BUCKETS} BUCKETS LOCATION '{self.folder(layer, name)}'"
            self.spark.sql(f"CREATE TABLE {q} ({_columns(schema)}, {ENTRY} int) USING parquet {how}")
            if self._exists(self.folder(layer, name)):
                self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")
        return q

    def _batch_folders(self, layer: str, name: str, batch_column: str) -> dict[str, str]:
        """Committed batch values of an appended table and their folder names (a listing, no data read)."""
        fs, hpath = self._fs(self.folder(layer, name))
        if not fs.exists(hpath):
            return {}
        prefix = f"{batch_column}="
        return {
            unquote(s.getPath().getName()[len(prefix):]): s.getPath().getName()
            for s in fs.listStatus(hpath)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
        }

    def batches(self, layer: str, name: str, batch_column: str) -> list[str]:
        return sorted(self._batch_folders(layer, name, batch_column))

    def has_batch(self, layer: str, name: str, batch_column: str, batch_value: object) -> bool:
        """Whether the batch's partition has been committed; no other batch is looked at."""
        escape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        return self._exists(f"{self.folder(layer, name)}/{batch_column}={escape(str(batch_value))}")

    def read_batch(self, layer: str, name: str, batch_column: str, batch_value: object) -> DataFrame:
        """One committed batch, read from its own folder so the other batches are not even listed."""
        folder = self._batch_folders(layer, name, batch_column)[str(batch_value)]
        base = self.folder(layer, name)
        return self.spark.read.option("basePath", base).parquet(f"{base}/{folder}")

    def append_batch(self, df: DataFrame, layer: str, name: str, batch_column: str, batch_value: object) -> bool:
        """Append ``df`` (whose ``batch_column`` holds ``batch_value``) unless that batch is already committed.

        Returns whether the batch was written.
        """
        if self.has_batch(layer, name, batch_column, batch_value):
            return False
        location = self.folder(layer, name)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_column).parquet(location)
        self._add_partition(layer, name, location, df.schema, batch_column, batch_value)
        return True

    def _add_partition(self, layer: str, name: str, location: str, schema: T.StructType, batch_column: str, batch_value: object) -> None:
        """Make a written batch part of the catalog table; only a table new to this catalog looks for earlier batches."""
        self._ensure_database(layer)
        q = self.qualified(layer, name)
        if not self.spark.catalog.tableExists(q):
            self.spark.sql(f"CREATE TABLE {q} ({_columns(schema)}) USING parquet PARTITIONED BY ({_quote(batch_column)}) LOCATION '{location}'")
            self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")
        elif self.has_batch(layer, name, batch_column, batch_value):
            value = str(batch_value).replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS PARTITION ({_quote(batch_column)} = '{value}')")

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table holds a committed version or any appended batch."""
        if self._latest_version(layer, name) is not None or self.parts(layer, name) is not None:
            return True
        fs, hpath = self._fs(self.folder(layer, name))
        if not fs.exists(hpath):
            return False
        return any(not s.getPath().getName().startswith(("_", ".", "v=", "d=")) for s in fs.listStatus(hpath))

    def current_version(self, layer: str, name: str) -> str | None:
        """What names the current version of a table that is replaced or stored by key; None if there is none."""
        parts, latest = self.parts(layer, name), self._latest_version(layer, name)
        names = [parts.version] if parts else []
        return max([*names, *([latest.rsplit("/", 1)[1]] if latest else [])], key=lambda v: v.rsplit("=", 1)[1], default=None)

    def read(self, layer: str, name: str) -> DataFrame:
        """The current contents of a table (stored by key, replaced or appended), without needing the catalog."""
        parts, latest = self.parts(layer, name), self._latest_version(layer, name)
        written = lambda version: version.rsplit("=", 1)[1]
        if parts is not None and (latest is None or written(parts.version) > written(latest)):
            return parts.read(self.spark)
        if latest is not None:
            return self.spark.read.parquet(latest)
        return self.spark.read.parquet(self.folder(layer, name))

    def read_or_empty(self, layer: str, name: str, schema: str) -> DataFrame:
        try:
            if self.exists(layer, name):
                return self.read(layer, name)
        except AnalysisException:
            pass
        return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ views and exports

    def publish_view(self, layer: str, name: str, query: str, description: str) -> None:
        """Create or replace a catalog view with a description; it is evaluated at query time."""
        self._ensure_database(layer)
        comment = description.replace("'", "''")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} COMMENT '{comment}' AS {query}")
        self.spark.sql(f"ALTER DATABASE {_quote(self.database(layer))} SET DBPROPERTIES ('comment' = '{layer} layer views')")


CURRENT = "current.txt"


def export_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current plain Parquet snapshot under ``path`` and read it back.

    Each export is a complete folder of its own.  The file ``current.txt`` always stands in the same place and names the folder
    that readers should use; it changes only after the new folder is complete.  Any engine that reads Parquet can
    read a snapshot; no catalog is needed.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    folder = f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{root}/{folder}")
    jvm = spark.sparkContext._jvm
    manifest = jvm.org.apache.hadoop.fs.Path(f"{root}/{CURRENT}")
    out = manifest.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(manifest, True)
    out.write(bytearray(f"{folder}\n", "utf-8"))
    out.close()
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    return spark.read.schema(schema).parquet(f"{root}/{folder}")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current snapshot under ``path``."""
    root = path.rstrip("/")
    return spark.read.parquet(f"{root}/{spark.read.text(f'{root}/{CURRENT}').first()[0]}")
