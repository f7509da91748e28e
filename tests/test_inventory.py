"""Display formatting, per-check anomaly rows, the combined model suite and
publishing by name."""

import tempfile

import pytest
from pyspark.sql import functions as F

from souk.functions.columns import title_case
from souk.operators import anomalies as A
from souk.operators import reports as R
from souk.operators.suites import model_suite
from souk.plans import jobs
from souk.sources.raw import RawTables
from souk.sources.warehouse import Warehouse, materialize
from tests.conftest import data_dir


def test_title_case_matches_python(spark):
    # Made-up place names with accents, apostrophes, hyphens and digits.
    texts = ["são paulo", "SANTA BÁRBARA D'OESTE", "  rio  claro ", "estrela-do-norte", "3rd street",
             "o'neil-ábc", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == [t.title() for t in texts]


def test_display_lists(spark):
    m = jobs.model(spark, data_dir("sf0.001"))
    sellers = R.seller_intervention_list(m, display=True).collect()
    assert all(len(r.seller_id) == 13 and r.seller_id.endswith("…") for r in sellers)
    assert all(r.city == r.city.title() or r.city == "—" for r in sellers)
    customers = R.campaign_customer_list(m, display=True).collect()
    assert all(r.zip_code and r.city for r in customers)
    cats = R.category_repeat_rate(m, display=True).collect()
    assert all("_" not in r.category for r in cats)


ROW_CHECKS = [
    "nonpositive_payments", "large_payments", "long_installments", "orders_without_payment",
    "many_payment_methods", "payment_mismatch", "delivered_without_timestamp", "delivery_before_purchase",
    "estimate_before_purchase", "null_review_scores", "review_before_purchase", "multi_review_orders",
    "weightless_products", "zero_dimension_products", "orphan_sellers", "single_order_sellers",
    "orphan_customers", "customer_zips_without_geo", "seller_zips_without_geo",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_offending_rows_match_report_counts(spark, scale):
    raw = RawTables(spark, data_dir(scale))
    report = {r.check: r["count"] for r in A.anomaly_report(raw).collect()}
    assert len(report) == 21
    for name in ROW_CHECKS:
        assert getattr(A, name)(raw).count() == report[name], name
    assert A.duplicate_orders(raw).agg(F.coalesce(F.sum("extra_rows"), F.lit(0))).first()[0] == \
        report["duplicate_orders"]
    assert A.repeat_buyer_ids(raw).first()[0] == report["repeat_buyer_ids"]


def test_model_suite_has_all_tests(spark):
    rows = model_suite(jobs.model(spark, data_dir("sf0.001"))).collect()
    assert len(rows) == 155


def test_materialize_view_and_table(spark):
    df = spark.range(5)
    assert materialize(df, "souk_test_view", "view").count() == 5
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="souk-wh-", dir="/tmp"))
    stored = materialize(df, "numbers", "table", wh, "v1")
    assert stored.count() == 5 and wh.current_version("numbers") == "v1"
    with pytest.raises(ValueError):
        materialize(df, "x", "index")
