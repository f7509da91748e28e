"""The gated refresh: stages in order, idempotent reruns, untouched tables
after a failed gate, and the dashboard payload."""

import datetime as dt
import os
import tempfile

from souk.plans.model import Model
from souk.plans.refresh import DASHBOARD_DATASETS, dashboard_datasets, payload_manifest, warehouse_refresh
from souk.sources.raw import RawTables
from souk.sources.warehouse import Warehouse
from souk.operators.suites import DEFAULT_ROW_COUNT_BOUNDS
from tests.conftest import data_dir

WIDE = {t: (1, 10 ** 9) for t in DEFAULT_ROW_COUNT_BOUNDS}
RUN = dt.datetime(2018, 10, 20, 18, 0)


def _statuses(df):
    return [(r.stage, r.status) for r in df.collect()]


def test_refresh_passes_reruns_and_keeps_tables_on_failure(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="souk-wh-", dir="/tmp"))
    raw = RawTables(spark, data_dir("sf0.001"))
    first = warehouse_refresh(raw, wh, RUN, bounds=WIDE)
    assert _statuses(first) == [("raw_validation", "passed"), ("staging", "passed"), ("snapshot", "passed"),
                                ("marts", "passed")]
    published = {t: wh.current_version(t) for t in ("fact_orders", "seller_health", "stg_orders")}
    assert all(published.values())
    entries = len(Warehouse(spark, wh.root)._entries())
    again = warehouse_refresh(raw, Warehouse(spark, wh.root), RUN, bounds=WIDE)
    assert _statuses(again) == _statuses(first)
    assert len(Warehouse(spark, wh.root)._entries()) == entries

    later = Warehouse(spark, wh.root)
    failed = warehouse_refresh(raw, later, RUN + dt.timedelta(days=1))
    assert _statuses(failed) == [("raw_validation", "failed"), ("staging", "skipped"), ("snapshot", "skipped"),
                                 ("marts", "skipped")]
    assert {t: later.current_version(t) for t in published} == published
    summary = later.read("raw_validation_summary").collect()
    assert len(summary) == 7 and sum(r.passed + r.failed for r in summary) == 44
    assert {r.failed_checks for r in summary if not r.success} == {"row_count"}
    assert later.read("fact_orders").count() == Model(raw).fact_orders.count()
    mended = warehouse_refresh(raw, later, RUN + dt.timedelta(days=1), bounds=WIDE)
    assert _statuses(mended) == _statuses(first)


def test_dashboard_payload_has_fourteen_datasets(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="souk-wh-", dir="/tmp"))
    m = Model(RawTables(spark, data_dir("sf0.001")))
    out = {r.dataset: r.rows for r in dashboard_datasets(m, wh, "v1").collect()}
    assert len(out) == len(DASHBOARD_DATASETS) == 14
    assert out["kpi_overview"] == 1 and out["health_scores"] == m.seller_health.count()
    assert {tuple(r) for r in payload_manifest(wh).collect()} == {(name, "v1", rows) for name, rows in out.items()}
    assert all(wh.current_version(f"dashboard_{n}") == "v1" for n in out)
