"""Properties that hold whatever the data: partitioning does not change
results, marts agree with each other, and retention laws hold."""

from pyspark.sql import functions as F

from souk.operators import marts as M
from souk.plans import jobs
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rfm_scores_do_not_depend_on_the_sample(spark):
    m = jobs.model(spark, data_dir("sf0.01"))
    a = M.rfm_scores(m.fact_orders, m.dim_customers, m.clock, sample=20)
    b = M.rfm_scores(m.fact_orders, m.dim_customers, m.clock, sample=10_000)
    assert _rows(a) == _rows(b)


def test_spend_equals_monetary_and_frequency_equals_orders(spark):
    m = jobs.model(spark, data_dir("sf0.01"))
    j = m.customer_summary.join(m.rfm_scores, "customer_unique_id", "full_outer")
    bad = j.filter(~F.col("total_spend").eqNullSafe(F.col("monetary"))
                   | ~F.col("total_orders").eqNullSafe(F.col("frequency"))
                   | ~F.col("days_since_last_order").eqNullSafe(F.col("recency_days")))
    assert bad.count() == 0


def test_retention_laws(spark):
    for scale in ("sf0.01", "odd"):
        cr = jobs.model(spark, data_dir(scale)).cohort_retention
        assert cr.filter((F.col("months_since_first") == 0)
                         & ((F.col("retention_rate_pct") != 100.0)
                            | (F.col("customers_retained") != F.col("cohort_size")))).count() == 0
        assert cr.filter(F.col("customers_retained") > F.col("cohort_size")).count() == 0
        assert cr.filter(F.col("months_since_first") < 0).count() == 0


def test_seller_history_has_one_open_version_and_no_overlaps(spark):
    h = jobs.model(spark, data_dir("odd")).seller_snapshot
    assert h.filter(F.col("valid_to").isNull()).groupBy("seller_id").count().filter("count > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(b, (F.col("a.seller_id") == F.col("b.seller_id")) & (F.col("a.scd_id") != F.col("b.scd_id"))
                      & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit("9999-12-31").cast("timestamp_ntz")))
                      & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit("9999-12-31").cast("timestamp_ntz"))))
    assert overlaps.count() == 0
