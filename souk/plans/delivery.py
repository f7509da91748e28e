"""What follows a successful refresh: the dashboard payload and the seller alerts."""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from souk.operators.reports import seller_alerts
from souk.plans.refresh import DASHBOARD_DATASETS, dashboard_datasets, run_version, warehouse_refresh
from souk.sources.raw import RawTables
from souk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)
SCHEMA = "delivery string, status string, items long"


class StoredModel:
    """The tables that one refresh stored, as attributes."""

    def __init__(self, warehouse: Warehouse, version: str):
        self.spark, self.warehouse, self.version = warehouse.spark, warehouse, version

    def __getattr__(self, table: str) -> DataFrame:
        return self.warehouse.read(table, self.version)


def refresh_and_deliver(raw: RawTables, warehouse: Warehouse, run_ts: _dt.datetime, notify: Callable[[DataFrame], None],
                        as_of: _dt.datetime | None = None, bounds: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Refresh the warehouse, then publish the dashboard and hand over the alerts.

    ``notify`` gets all sellers to warn about as one DataFrame, and is not
    called when there are none. One row per delivery: ``delivery, status,
    items``; status is 'skipped' if the marts did not pass, 'failed' after an
    error (logged; the other delivery goes on), 'nothing_to_send' or
    'delivered'. A repeated run hands no alert over again.
    """
    spark = raw.spark
    stages = {r.stage: r.status for r in warehouse_refresh(raw, warehouse, run_ts, as_of, bounds).collect()}
    version = run_version(raw, run_ts, as_of, bounds)
    marts = StoredModel(warehouse, version)

    def dashboard() -> int:
        dashboard_datasets(marts, warehouse, version)
        return len(DASHBOARD_DATASETS)

    def alerts() -> int:
        if warehouse.written_path("delivered_alerts", version):
            return warehouse.read("delivered_alerts", version).first()["items"]
        sellers = seller_alerts(marts)
        count = sellers.count()
        if count:
            notify(sellers)
            warehouse.write(spark.createDataFrame([("seller_alerts", "delivered", count)], SCHEMA), "delivered_alerts", version)
        return count

    rows = []
    for name, deliver in (("dashboard", dashboard), ("seller_alerts", alerts)):
        if stages["marts"] != "passed":
            rows.append((name, "skipped", 0))
            continue
        try:
            items = deliver()
        except Exception:
            log.exception("delivery %s failed", name)
            rows.append((name, "failed", 0))
        else:
            rows.append((name, "delivered" if items else "nothing_to_send", items))
    return spark.createDataFrame(rows, SCHEMA)
