"""Row-level checks answered by counts that were taken while the tables were written."""

import pytest

from souk.operators.quality import counts_to_take, expect_between, expect_in_set, expect_not_null, expect_unique, run_checks
from souk.operators.suites import STAGING_VIEWS, staging_checks, staging_suite
from souk.plans.model import Model
from souk.sources.raw import RawTables
from souk.sources.warehouse import Buckets, Warehouse
from tests.conftest import data_dir

CHECKS = [expect_not_null("t", "k"), expect_between("t", "n", 0, 5), expect_in_set("t", "s", ["a", "b"]), expect_in_set("t", "k", ["x"]), expect_unique("t", "n")]
ROWS = [("x", 1, "a"), ("x", 9, "b"), (None, 9, "z"), ("x", None, "z"), ("x", -1, None), (None, 3, "y")]


def results(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("buckets", [None, Buckets("k", 3)])
def test_counted_checks_read_no_table(spark, tmp_path, buckets):
    wh = Warehouse(spark, str(tmp_path))
    made = spark.createDataFrame(ROWS, "k string, n int, s string")
    kept = wh.write(made, "t", "v", buckets=buckets, counts=counts_to_take(CHECKS)["t"])
    counts = {"t": Warehouse(spark, str(tmp_path)).counts("t", "v")}
    assert counts == {"t": {"not_null:k": 2, "range:n": 3, "accepted_values:s": 3, "accepted_values:k": 0}}
    assert results(run_checks(CHECKS, {"t": kept}, counts)) == results(run_checks(CHECKS, {"t": made}))
    sound = [c for c in CHECKS if c.test in ("not_null", "range")]
    plan = run_checks(sound, {"t": kept}, counts)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "FileScan" in run_checks(sound, {"t": kept})._jdf.queryExecution().executedPlan().toString()


def test_an_empty_table_is_counted_too(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.createDataFrame([], "k string, n int, s string"), "t", "v", counts=counts_to_take(CHECKS)["t"])
    assert set(wh.counts("t", "v").values()) == {0} and wh.counts("t", "none") == {}


def test_the_staging_suite_gives_the_same_results(spark, tmp_path):
    wh, model = Warehouse(spark, str(tmp_path)), Model(RawTables(spark, data_dir("odd")))
    wh.write_all({t: getattr(model, t) for t in STAGING_VIEWS}, "v", counts=counts_to_take(staging_checks()))
    assert results(staging_suite(model, {t: wh.counts(t, "v") for t in STAGING_VIEWS})) == results(staging_suite(model))
