"""A Type 2 history kept in parts, with a version of its own for every run.

The history is dealt into parts by a hash of its key. Applying a run first
finds the parts with a key that is new, gone or changed. Only these are
written again; the new version is a list of parts that names the old files of
all others. So a run that changes one seller rewrites one part, and the
history after any earlier run can still be read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.history import RejectedRun, empty_history, extract_run_times, scd2_snapshot
from souk.sources.warehouse import Warehouse

_VERSION = "%Y%m%dT%H%M%S.%f"


class HistoryStore:
    def __init__(self, warehouse: Warehouse, table: str, key: str = "seller_id",
                 check_cols: Sequence[str] = ("zip_code", "city", "state"), parts: int = 16):
        self.warehouse = warehouse
        self.table = table
        self.key = key
        self.check_cols = list(check_cols)
        self.parts = parts  # of a new history; an old one keeps its number

    # -- reading -----------------------------------------------------------------
    def runs(self) -> list[_dt.datetime]:
        """The run times applied so far, oldest first."""
        return sorted(_dt.datetime.strptime(v, _VERSION) for v in self.warehouse.published_versions(self.table))

    def part_paths(self, run_ts: _dt.datetime | None = None) -> dict[int, str]:
        """Where each part of the history after ``run_ts`` lies; of the latest run, unless given."""
        runs = self.runs()
        if not runs:
            return {}
        found = self.warehouse.read(self.table, (run_ts or runs[-1]).strftime(_VERSION))
        return {r["part"]: r["path"] for r in found.collect()}  # one row for each part

    def read(self, run_ts: _dt.datetime | None = None) -> DataFrame:
        """The history after ``run_ts``, or after the latest run."""
        paths = self.part_paths(run_ts)
        if not paths:
            raise KeyError(f"no run has been applied to {self.table}")
        return self._rows(paths.values())

    def _rows(self, paths) -> DataFrame:
        return self.warehouse.spark.read.parquet(*sorted(paths))

    # -- writing -----------------------------------------------------------------
    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")

    def _touched(self, history: DataFrame, source: DataFrame, run_ts: _dt.datetime, parts: int) -> list[int]:
        """The parts that the run changes. One aggregate by key also finds keys with two different rows."""
        values = F.struct(*self.check_cols)
        both = history.where("valid_to IS NULL").select(self.key, values.alias("old"), F.lit(None).cast(source.select(values).schema[0].dataType).alias("new"))
        both = both.unionByName(source.select(self.key, F.lit(None).cast(both.schema["old"].dataType).alias("old"), values.alias("new")))
        by_key = both.groupBy(self.key).agg(F.max("old").alias("old"), F.max("new").alias("new"), F.count("new").alias("rows"))
        found = by_key.groupBy(self._part(parts).alias("part")).agg(F.max("rows").alias("rows"), F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("touched")).collect()
        if any(r["rows"] > 1 for r in found):
            raise RejectedRun(f"extract at {run_ts} has several different rows for one {self.key}")
        return [r["part"] for r in found if r["touched"]]

    def apply(self, source: DataFrame, run_ts: _dt.datetime) -> bool:
        """Fold one full extract into the history; False if its run was applied before.

        ``source`` holds each different row once. Raises ``RejectedRun`` for
        two rows with one key, and for a run earlier than the latest.
        """
        runs = self.runs()
        if run_ts in runs:
            return False
        if runs and run_ts < runs[-1]:
            raise RejectedRun(f"run time {run_ts} precedes the history's latest run {runs[-1]}")
        self._apply(source, run_ts, self.part_paths())
        return True

    def _apply(self, source: DataFrame, run_ts: _dt.datetime, paths: dict[int, str]) -> dict[int, str]:
        """Fold a new run into the history whose parts lie at ``paths``; return where they lie then."""
        parts = int(next(iter(paths.values())).rpartition("/of=")[2].partition("/")[0]) if paths else self.parts
        source = source.select(self.key, *self.check_cols)
        history = self._rows(paths.values()) if paths else empty_history(source, self.key, self.check_cols)
        touched = self._touched(history, source, run_ts, parts)
        if touched or not paths:
            old = self._rows(p for k, p in paths.items() if k in touched) if paths.keys() & set(touched) else None
            mine = source.where(self._part(parts).isin(touched))
            folded = scd2_snapshot(old, mine, self.key, self.check_cols, run_ts, validate=False)
            cores = self.warehouse.spark.sparkContext.defaultParallelism
            folder = f"{self.warehouse.root}/{self.table}/parts/{uuid.uuid4().hex}/of={parts}"
            folded.withColumn("part", self._part(parts)).repartition(max(1, min(len(touched), cores)), "part").write.partitionBy("part").parquet(folder)
            paths = paths | {k: f"{folder}/part={k}" for k in touched}
        listed = self.warehouse.spark.createDataFrame(sorted(paths.items()), "part int, path string").coalesce(1)
        self.warehouse.write(listed, self.table, run_ts.strftime(_VERSION), publish=True)
        return paths

    def fold(self, staged: DataFrame, ts_col: str = "extracted_at") -> DataFrame:
        """Apply every run in ``staged`` that isn't yet, oldest first, and return the history after the last of them.

        A rejected run leaves the versions of the runs before it.
        """
        times, applied = extract_run_times(staged, ts_col), self.runs()
        if not times:
            return empty_history(staged.drop(ts_col), self.key, self.check_cols)
        new = [t for t in times if t not in applied]
        if new and applied and new[0] < applied[-1]:
            raise RejectedRun(f"run time {new[0]} precedes the history's latest run {applied[-1]}")
        paths = self.part_paths(None if new else times[-1])
        for t in new:
            paths = self._apply(staged.where(F.col(ts_col) == F.lit(t).cast("timestamp_ntz")).drop(ts_col), t, paths)
        return self._rows(paths.values())
