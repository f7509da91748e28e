"""Deliveries after a refresh: independent of each other, and alerts go out once."""

import datetime as dt
import tempfile

from souk.operators.reports import seller_alerts
from souk.operators.suites import DEFAULT_ROW_COUNT_BOUNDS
from souk.plans.delivery import refresh_and_deliver
from souk.plans.model import Model
from souk.sources.raw import RawTables
from souk.sources.warehouse import Warehouse
from tests.conftest import data_dir

WIDE = {t: (1, 10 ** 9) for t in DEFAULT_ROW_COUNT_BOUNDS}
RUN = dt.datetime(2018, 10, 20, 18, 0)


def test_deliveries(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="souk-wh-", dir="/tmp"))
    raw = RawTables(spark, data_dir("sf0.001"))
    sent = []

    def broken(alerts):
        raise OSError("made-up outage of the mail server")

    def run(notify, **kw):
        return {r.delivery: (r.status, r["items"]) for r in refresh_and_deliver(raw, wh, RUN, notify, **kw).collect()}

    assert run(sent.append) == {"dashboard": ("skipped", 0), "seller_alerts": ("skipped", 0)}
    assert run(broken, bounds=WIDE) == {"dashboard": ("delivered", 14), "seller_alerts": ("failed", 0)}
    expected = [tuple(r) for r in seller_alerts(Model(raw)).collect()]
    for _ in range(2):
        assert run(lambda alerts: sent.extend(map(tuple, alerts.collect())), bounds=WIDE)["seller_alerts"] == ("delivered", len(expected))
    assert sent == expected
    assert wh.current_version("dashboard_kpi_overview") == wh.current_version("seller_health")
