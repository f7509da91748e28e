"""The gated nightly refresh and the dashboard payload.

``warehouse_refresh`` runs four stages in order, each as Spark jobs writing
new table versions to the warehouse:

1. raw_validation: the 44 raw expectations (the anomaly report is written
   too, but never fails the stage);
2. staging: the eight staging tables, then their 52 tests;
3. snapshot: each seller extract run not yet applied is folded into the
   seller history, which gets a version of its own for it;
4. marts: dimensions, facts and marts built from the stored staging tables
   and history, then their 103 tests.

A stage publishes its tables only after its gate passes, so a failed gate
leaves the previously published tables untouched, and every later stage is
skipped. Versions are named by the run time and a digest of the inputs and
bounds, so a rerun with the same ones reuses what is already written and publishes nothing new, and
a restart resumes at the first stage not yet recorded as passed.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import reports as R
from souk.operators.anomalies import anomaly_report
from souk.operators.history import RejectedRun, stage_extracts
from souk.operators.quality import counts_to_take
from souk.operators.suites import mart_checks, mart_suite, raw_suite, raw_summary, staging_checks, staging_suite
from souk.plans.history_store import HistoryStore
from souk.plans.model import BY_ORDER, DIMENSIONS, FACTS, MARTS, STAGING, Model, order_buckets
from souk.sources.raw import RawTables
from souk.sources.warehouse import Warehouse

STAGES = ("raw_validation", "staging", "snapshot", "marts")
HISTORY_TABLE = "seller_history"


class _Stored:
    """Tables of one run read back from the warehouse, by attribute."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self.__dict__.update(frames)


def _failed(results: DataFrame) -> int:
    return results.filter(~F.col("success")).count()


def _stage_row(wh: Warehouse, stage: str, version: str) -> tuple[str, str, int] | None:
    if not wh.is_published(f"stage_{stage}", version):
        return None
    row = wh.read(f"stage_{stage}", version).first()
    return (row["stage"], row["status"], row["checks_failed"])


def _record_stage(spark: SparkSession, wh: Warehouse, stage: str, version: str, status: str,
                  failed: int) -> tuple[str, str, int]:
    row = (stage, status, failed)
    df = spark.createDataFrame([row], "stage string, status string, checks_failed long")
    wh.write(df, f"stage_{stage}", version)
    if status == "passed":
        wh.publish(f"stage_{stage}", version)
    return row


def run_version(raw: RawTables, run_ts: _dt.datetime, as_of: _dt.datetime | None = None,
                bounds: Mapping[str, tuple[int, int]] | None = None) -> str:
    """The version of all tables that a refresh with these inputs writes."""
    inputs = hashlib.md5(repr((raw.fingerprint(), sorted((bounds or {}).items()))).encode()).hexdigest()
    return run_ts.strftime("%Y%m%dT%H%M%S") + f"-{inputs}" + ("" if as_of is None else as_of.strftime("-asof%Y%m%dT%H%M%S"))


def warehouse_refresh(raw: RawTables, warehouse: Warehouse, run_ts: _dt.datetime,
                      as_of: _dt.datetime | None = None,
                      bounds: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Run the gated refresh; one row per stage: ``stage, status, checks_failed``."""
    spark = raw.spark
    wh = warehouse
    version = run_version(raw, run_ts, as_of, bounds)
    rows: list[tuple[str, str, int]] = []

    def done(stage: str) -> bool:
        found = _stage_row(wh, stage, version)
        if found is not None:
            rows.append(found)
        return found is not None

    def gate(stage: str, results: DataFrame, publish: list[str]) -> bool:
        results = wh.write(results, f"checks_{stage}", version)
        failed = _failed(results)
        if failed == 0 and publish:
            wh.publish_all(publish, version)
        rows.append(_record_stage(spark, wh, stage, version, "passed" if failed == 0 else "failed", failed))
        return failed == 0

    ok = True
    # 1. raw validation (the anomaly report and the summary are published whatever the gate says)
    if not done("raw_validation"):
        wh.write(anomaly_report(raw), "anomaly_report", version)
        ok = gate("raw_validation", raw_suite(raw, bounds), [])
        wh.write(raw_summary(raw, wh.read("checks_raw_validation", version)), "raw_validation_summary", version)
        wh.publish_all(["anomaly_report", "raw_validation_summary"], version)
    else:
        ok = rows[-1][1] == "passed"

    # 2. staging
    staged: dict[str, DataFrame] = {}
    if ok:
        base = Model(raw)
        staged = wh.write_all({t: getattr(base, t) for t in STAGING}, version, dict.fromkeys(BY_ORDER, order_buckets(raw)), counts_to_take(staging_checks()))
        if not done("staging"):
            ok = gate("staging", staging_suite(_Stored(staged), {t: wh.counts(t, version) for t in STAGING}), list(STAGING))
        else:
            ok = rows[-1][1] == "passed"

    # 3. seller history
    history, sellers = None, HistoryStore(wh, HISTORY_TABLE)
    if ok:
        if not done("snapshot"):
            try:
                history = sellers.fold(stage_extracts(raw["seller_extracts"]))
                rows.append(_record_stage(spark, wh, "snapshot", version, "passed", 0))
            except RejectedRun:
                rows.append(_record_stage(spark, wh, "snapshot", version, "failed", 1))
                ok = False
        else:
            ok = rows[-1][1] == "passed"
            history = sellers.fold(stage_extracts(raw["seller_extracts"]))  # finds all its runs applied

    # 4. marts
    if ok and not done("marts"):
        stored_raw = raw.replace()
        m = Model(stored_raw, as_of=as_of, warehouse=wh, materialize=(*DIMENSIONS, *FACTS, *MARTS),
                  version=version, snapshot=history, counts=counts_to_take(mart_checks()))
        for t in STAGING:
            m.__dict__[t] = staged[t]
        built = {t: getattr(m, t) for t in (*DIMENSIONS, *FACTS, *MARTS)}
        gate("marts", mart_suite(_Stored(built), {t: wh.counts(t, version) for t in built}), list(built))

    for stage in STAGES[len(rows):]:
        rows.append((stage, "skipped", 0))
    return spark.createDataFrame(rows, "stage string, status string, checks_failed long")


# Dataset name and builder of each of the fourteen dashboard datasets.
DASHBOARD_DATASETS = (
    ("kpi_overview", R.kpi_overview),
    ("repeat_purchase_rate", R.repeat_purchase_rate),
    ("state_scorecard", R.state_scorecard),
    ("rfm_by_state", R.rfm_by_state),
    ("seller_tiers_by_state", R.seller_tiers_by_state),
    ("monthly_sales", R.monthly_sales),
    ("rfm_segment_summary", R.rfm_segment_summary),
    ("campaign_summary", R.campaign_summary),
    ("cohort_matrix", R.cohort_matrix),
    ("category_repeat_rate", R.category_repeat_rate),
    ("health_scores", lambda m: m.seller_health.select("health_score")),
    ("seller_health_summary", R.seller_health_summary),
    ("seller_intervention_list", R.seller_intervention_list),
    ("campaign_customer_list", R.campaign_customer_list),
)


def dashboard_datasets(m: Model, warehouse: Warehouse, version: str) -> DataFrame:
    """Write the fourteen dashboard datasets as one payload version, then
    publish them together; one row per dataset with its row count."""
    written = warehouse.write_all({f"dashboard_{name}": build(m) for name, build in DASHBOARD_DATASETS}, version)
    warehouse.publish_all(list(written), version)
    counts = [df.agg(F.lit(name.removeprefix("dashboard_")).alias("dataset"), F.count(F.lit(1)).alias("rows"))
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def payload_manifest(warehouse: Warehouse) -> DataFrame:
    """The published dashboard datasets as a reader finds them: ``dataset,
    payload_version, rows``, with the rows counted in the stored tables."""
    tables = {name: f"dashboard_{name}" for name, _ in DASHBOARD_DATASETS}
    found = [warehouse.read(table).agg(F.lit(name).alias("dataset"), F.lit(warehouse.current_version(table)).alias("payload_version"),
                                       F.count(F.lit(1)).alias("rows")) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, found)
