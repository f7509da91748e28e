"""Records behind the anomaly counts, causes of late deliveries, and words of reviews."""

import collections
import datetime as dt
import re
import types
import unicodedata

import pytest
from souk.operators.anomalies import anomaly_records, anomaly_report
from souk.sources.raw import RawTables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_there_is_a_record_for_everything_counted(spark, scale):
    raw = RawTables(spark, data_dir(scale))
    report = {r.check: (r["count"], r.severity) for r in anomaly_report(raw).collect() if r["count"] and r.check != "repeat_buyer_ids"}
    records = anomaly_records(raw).collect()
    assert {(r.check, r.severity) for r in records} == {(c, s) for c, (_, s) in report.items()}
    assert collections.Counter(r.check for r in records) == {c: n for c, (n, _) in report.items()}
    assert all(re.fullmatch(r"[0-9a-f]{32}/[0-9]+", r.record_id) for r in records if r.check == "nonpositive_payments")
