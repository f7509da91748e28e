"""Versioned Parquet tables with an append-only catalog.

Plain Parquet has no ``MERGE`` and cannot overwrite a path that is being read,
so every write goes to a fresh folder, and a table's current contents are the
latest *published* version recorded in the catalog. Nothing is ever deleted:
replacing a table means publishing a newer version. This gives

* atomic publication: readers switch versions only after a gate passes,
* untouched published tables when a later gate fails,
* idempotent reruns: a version already written is found and reused,
* restart after a stop: finished stages are found in the catalog.

The catalog itself is a small Parquet table of one row per write or
publication, appended to with Spark, so the warehouse works on any file
system Spark can write to.

A table can be stored in buckets of one column: rows with equal values lie in
the same file, and joins and aggregates on that column read bucket by bucket
instead of shuffling the table again.

Counts over a table's rows can be taken while it is written. They are kept in
its catalog entry, so no later check has to read the table for them.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Mapping
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.souk.warehouse"
#: Tables written at the same time.
WRITERS = 4

_CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("bucket_column", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
])


class Buckets(NamedTuple):
    """Into how many files a table is dealt, by a hash of which column."""

    column: str
    number: int


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._catalog_path = f"{self.root}/_catalog"
        self._cache: list[dict] | None = None

    @classmethod
    def from_session(cls, spark: SparkSession, name: str = "souk") -> "Warehouse":
        """The warehouse named by ``spark.souk.warehouse``. A session without
        that setting gets one under its SQL warehouse folder
        (``spark.sql.warehouse.dir``), which the machines of a cluster share
        for all saved tables."""
        root = spark.conf.get(WAREHOUSE_CONF, None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name)
        return cls(spark, root)

    # -- catalog -------------------------------------------------------------
    def _entries(self) -> list[dict]:
        if self._cache is None:
            try:
                rows = self.spark.read.schema(_CATALOG_SCHEMA).option("recursiveFileLookup", True).parquet(self._catalog_path).collect()
            except AnalysisException:
                rows = []
            self._cache = sorted((r.asDict() for r in rows), key=lambda e: (e["recorded_at"], e["seq"]))
        return self._cache

    def _record(self, table: str, version: str, path: str, status: str, buckets: Buckets | None = None) -> None:
        self._record_all([(table, version, path, status, buckets)])

    def _record_all(self, items: list[tuple[str, str, str, str, Buckets | None]],
                    counts: Mapping[str, Mapping[str, int]] | None = None) -> None:
        """Append catalog rows as one file, so they appear together or not at all. ``counts`` has those of each table."""
        entries = self._entries()
        seq = (entries[-1]["seq"] + 1) if entries else 0
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, v, p, st, now, seq + i, *(buckets or (None, None)), dict((counts or {}).get(t, {}))) for i, (t, v, p, st, buckets) in enumerate(items)]
        # A folder of its own: appends to one folder share Spark's temporary files, which the first to end removes.
        folder = f"{self._catalog_path}/{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, _CATALOG_SCHEMA).coalesce(1).write.parquet(folder)
        if not self.spark.read.schema(_CATALOG_SCHEMA).parquet(folder).inputFiles():
            raise ValueError(f"what executors write to {self.root} doesn't arrive there: set {WAREHOUSE_CONF} to a folder that all of them share")
        entries.extend(dict(zip(_CATALOG_SCHEMA.names, r)) for r in rows)

    def _written(self, table: str, version: str) -> dict | None:
        """The catalog entry of a completed write of ``table`` at ``version``, if any."""
        found = [e for e in self._entries() if e["table_name"] == table and e["version"] == version
                 and e["status"] == "written"]
        return found[-1] if found else None

    def written_path(self, table: str, version: str) -> str | None:
        """Folder of a completed write of ``table`` at ``version``, if any."""
        found = self._written(table, version)
        return found and found["path"]

    def is_published(self, table: str, version: str) -> bool:
        return any(e["table_name"] == table and e["version"] == version and e["status"] == "published"
                   for e in self._entries())

    def published_versions(self, table: str) -> set[str]:
        """All versions of ``table`` that have been published, also by other writers."""
        self._cache = None
        return {e["version"] for e in self._entries() if e["table_name"] == table and e["status"] == "published"}

    def current_version(self, table: str) -> str | None:
        pub = [e for e in self._entries() if e["table_name"] == table and e["status"] == "published"]
        return pub[-1]["version"] if pub else None

    # -- data ----------------------------------------------------------------
    def _put(self, df: DataFrame, table: str, version: str, buckets: Buckets | None,
             counts: Mapping[str, Column] | None = None) -> tuple[str, dict[str, int]]:
        """Write ``df`` to a folder of its own; return that, and the counts taken meanwhile."""
        path = f"{self.root}/{table}/version={version}/attempt={uuid.uuid4().hex}"
        if buckets is not None:  # rows already dealt out this way, as by a join of such tables, are not shuffled again
            df = df.repartition(buckets.number, buckets.column)
        seen = Observation() if counts else None
        if seen is not None:  # in the tasks that write: if one is lost and run again, its rows count once
            df = df.observe(seen, *(c.cast("bigint").alias(name) for name, c in counts.items()))
        if buckets is None:
            df.write.parquet(path)
        else:
            name = f"souk_{uuid.uuid4().hex}"
            df.write.bucketBy(buckets.number, buckets.column).sortBy(buckets.column).format("parquet").option("path", path).saveAsTable(name)
            self.spark.sql(f"DROP TABLE {name}")  # only the session's name for it: the files stay
        return path, {} if seen is None else seen.get

    def _open(self, path: str, buckets: Buckets | None, schema: T.StructType | None = None) -> DataFrame:
        """The rows in ``path``. Spark learns of buckets only through a named table, so the session has one for a moment."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if buckets is None:
            return reader.parquet(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema or reader.parquet(path).schema)
        name = f"souk_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{buckets.column}`) "
                       f"SORTED BY (`{buckets.column}`) INTO {buckets.number} BUCKETS LOCATION '{path}'")
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def write(self, df: DataFrame, table: str, version: str | None = None,
              reuse: bool = True, buckets: Buckets | None = None, publish: bool = False,
              counts: Mapping[str, Column] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``table`` and return it read back.

        With ``publish``, it becomes the table's current version at once.
        ``counts`` are aggregates to take on the way (see ``counts``).

        With ``reuse``, a version already written is returned instead of
        written again, which makes reruns of a job idempotent.
        """
        version = version or uuid.uuid4().hex
        self._cache = None  # other writers may have added entries
        existing = self._written(table, version) if reuse else None
        if existing is not None:
            return self._open(existing["path"], _buckets(existing), df.schema)
        path, taken = self._put(df, table, version, buckets, counts)
        self._record_all([(table, version, path, status, buckets) for status in (("written", "published") if publish else ("written",))], {table: taken})
        return self._open(path, buckets, df.schema)

    def write_all(self, frames: dict[str, DataFrame], version: str,
                  buckets: Mapping[str, Buckets] | None = None,
                  counts: Mapping[str, Mapping[str, Column]] | None = None) -> dict[str, DataFrame]:
        """Write several tables at one version and record them in one catalog
        append; tables already written at that version are reused. ``buckets``
        says which of them are stored in buckets, and ``counts`` what to count
        in which while it is written."""
        if any(self._written(t, version) is None for t in frames):
            self._cache = None  # other writers may have added entries
        missing = [t for t in frames if self._written(t, version) is None]
        if missing:
            own = [(buckets or {}).get(t) for t in missing]
            with ThreadPool(min(len(missing), WRITERS)) as pool:  # small tables don't wait for large ones
                put = pool.starmap(lambda t, b: self._put(frames[t], t, version, b, (counts or {}).get(t)), zip(missing, own))
            self._record_all([(t, version, path, "written", b) for t, (path, _), b in zip(missing, put, own)], {t: taken for t, (_, taken) in zip(missing, put)})
        found = {t: self._written(t, version) for t in frames}
        return {t: self._open(e["path"], _buckets(e), frames[t].schema) for t, e in found.items()}

    def counts(self, table: str, version: str) -> dict[str, int]:
        """What was counted while ``table`` was written at ``version``."""
        found = self._written(table, version)
        return (found and found["counts"]) or {}

    def publish(self, table: str, version: str) -> None:
        """Make a written version the table's current contents."""
        self._cache = None
        if self.written_path(table, version) is None:
            raise ValueError(f"{table} has no written version {version}")
        if self.current_version(table) != version:
            self._record(table, version, self.written_path(table, version), "published")

    def publish_all(self, tables: list[str], version: str) -> None:
        """Publish the written ``version`` of several tables in one catalog append."""
        self._cache = None
        items = []
        for table in tables:
            path = self.written_path(table, version)
            if path is None:
                raise ValueError(f"{table} has no written version {version}")
            if self.current_version(table) != version:
                items.append((table, version, path, "published", None))
        if items:
            self._record_all(items)

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """The current published version of ``table``, or a given written one."""
        version = version or self.current_version(table)
        found = self._written(table, version) if version else None
        if found is None:
            raise KeyError(f"{table} has no published version")
        return self._open(found["path"], _buckets(found))

    def has(self, table: str) -> bool:
        return self.current_version(table) is not None


def _buckets(entry: dict) -> Buckets | None:
    return Buckets(entry["bucket_column"], entry["buckets"]) if entry["buckets"] else None


def materialize(df: DataFrame, name: str, kind: str = "table", warehouse: Warehouse | None = None,
                version: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name``: as a session view (``kind='view'``, lazy,
    nothing stored) or as a new published warehouse table version
    (``kind='table'``), returning what later readers will scan."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    wh = warehouse or Warehouse.from_session(df.sparkSession)
    version = version or uuid.uuid4().hex
    stored = wh.write(df, name, version)
    wh.publish(name, version)
    return stored
