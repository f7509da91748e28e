"""Hand-computed cases for thresholds, rounding and the deliberate quirks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk.functions.columns import half_up, parse_source_ts, severity, whole_days, zip5
from souk.operators import marts as M
from souk.operators import reports as R
from souk.operators import star as D
from souk.operators.quality import expect_between, run_checks

T0 = dt.datetime(2018, 1, 1, 10, 0, 0)


def test_zip_and_timestamp_parsing(spark):
    df = spark.createDataFrame(
        [(1037, "2018-01-01T10:00:00-03:00"), (123456, "n/a"), (None, "0000-00-00 00:00:00"),
         (99999, "2017-03-01 09:10:00"), (5, "31/12/2017 10:00"), (6, "")],
        "zip long, t string")
    rows = df.select(zip5("zip").alias("z"), parse_source_ts("t").alias("ts")).collect()
    assert [r.z for r in rows] == ["01037", "123456", None, "99999", "00005", "00006"]
    assert [r.ts for r in rows] == [dt.datetime(2018, 1, 1, 13), None, None, dt.datetime(2017, 3, 1, 9, 10), None, None]


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)),
         (dt.datetime(2018, 1, 2, 10), dt.datetime(2018, 1, 1, 9))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, -1]


def test_half_up_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (1, 8), (2, 3), (5, 0)], "n long, d long")
    assert [r[0] for r in df.select(half_up("n", "d", 2)).collect()] == [1.01, 0.13, 0.67, None]


def test_severity_boundaries(spark):
    df = spark.createDataFrame([(50,), (51,), (1000,), (1001,)], "c long")
    assert [r[0] for r in df.select(severity("c")).collect()] == ["Low", "Medium", "Medium", "High"]


def test_centroid_over_distinct_points(spark):
    from souk.operators.staging import stg_geolocation
    geo = spark.createDataFrame(
        [(1037, 0.0, 0.0, "x", "SP"), (1037, 3.0, 0.0, "x", "SP"), (1037, 3.0, 0.0, "x", "SP")],
        "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string")
    c = D.geo_centroids(stg_geolocation(geo)).collect()
    assert [(r.zip_code, r.latitude) for r in c] == [("01037", 1.5)]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
                                       "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                                       "order_delivered_carrier_date timestamp_ntz, "
                                       "order_delivered_customer_date timestamp_ntz, "
                                       "order_estimated_delivery_date timestamp_ntz")


def _items(spark, rows):
    return spark.createDataFrame(rows, "order_id string, order_item_id long, product_id string, seller_id string, "
                                       "shipping_limit_date timestamp_ntz, price decimal(18,2), "
                                       "freight_value decimal(18,2)")


def test_fact_orders_durations_lateness_and_payment_totals(spark):
    night = dt.datetime(2018, 1, 1, 23)
    orders = _orders(spark, [
        ("o1", "c1", "delivered", night, None, None, dt.datetime(2018, 1, 2, 1), dt.datetime(2018, 1, 2, 1)),
        ("o2", "c2", "delivered", T0, None, None, None, T0),
        ("o3", "c3", "delivered", T0, None, None, dt.datetime(2018, 1, 5), dt.datetime(2018, 1, 4)),
    ])
    items = _items(spark, [("o1", 1, "p", "s", T0, Decimal("10"), Decimal("1")),
                           ("o1", 2, "p", "s", T0, Decimal("10"), Decimal("1")),
                           ("o2", 1, "p", "s", T0, Decimal("10"), Decimal("1")),
                           ("o3", 1, "p", "s", T0, Decimal("10"), Decimal("1"))])
    pays = spark.createDataFrame([("o1", 1, "voucher", 1, Decimal("60")), ("o1", 2, "credit_card", 1, Decimal("40"))],
                                 "order_id string, payment_sequential long, payment_type string, "
                                 "payment_installments long, payment_value decimal(18,2)")
    f = D.fact_orders(items, orders, D.order_payment_totals(pays)).orderBy("order_id", "order_item_id").collect()
    assert [r.delivery_days for r in f] == [0, 0, None, 3]
    assert [r.is_late for r in f] == [False, False, False, True]
    assert [r.total_payment_value for r in f] == [Decimal("100.00"), Decimal("100.00"), None, None]


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(4,), (3,), (2,), (None,)], "s long")
    assert [r[0] for r in df.select(D.sentiment(F.col("s"))).collect()] == [
        "positive", "neutral", "negative", "negative"]


def _model_for(spark, orders, items, reviews=None, sellers=None):
    class Mini:
        pass
    m = Mini()
    m.fact_orders = D.fact_orders(items, orders, spark.createDataFrame(
        [], "order_id string, total_payment_value decimal(18,2), max_installments long"))
    m.fact_reviews = reviews if reviews is not None else spark.createDataFrame(
        [], "review_id string, order_id string, customer_id string, review_score long, sentiment string, "
            "review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz, "
            "review_answer_timestamp timestamp_ntz")
    m.dim_customers = orders.select("customer_id", F.concat(F.lit("p"), "customer_id").alias("customer_unique_id"),
                                    F.lit("01000").alias("zip_code"), F.lit("city").alias("city"),
                                    F.lit("SP").alias("state"), F.lit(None).cast("double").alias("latitude"),
                                    F.lit(None).cast("double").alias("longitude"))
    m.dim_sellers = sellers if sellers is not None else spark.createDataFrame(
        [("s", "01000", "city", "SP", None, None)],
        "seller_id string, zip_code string, city string, state string, latitude double, longitude double")
    return m


def test_customer_segments_at_boundaries(spark):
    clock = dt.datetime(2019, 1, 1, 12)
    ages = [90, 91, 180, 181, 365, 366]
    orders = _orders(spark, [(f"o{a}", f"c{a}", "delivered", clock - dt.timedelta(days=a), None, None, None,
                              clock) for a in ages])
    items = _items(spark, [(f"o{a}", 1, "p", "s", T0, Decimal("1"), Decimal("1")) for a in ages])
    m = _model_for(spark, orders, items)
    cs = M.customer_summary(m.fact_orders, m.fact_reviews, m.dim_customers, F.lit(clock))
    got = {r.customer_unique_id: r.customer_segment for r in cs.collect()}
    assert [got[f"pc{a}"] for a in ages] == ["new", "active", "active", "at_risk", "at_risk", "churned"]


def test_second_purchase_window(spark):
    clock = dt.datetime(2019, 1, 1, 12)
    ages = [29, 30, 60, 61]
    orders = _orders(spark, [(f"o{a}", f"c{a}", "delivered", clock - dt.timedelta(days=a), None, None, None,
                              clock) for a in ages])
    items = _items(spark, [(f"o{a}", 1, "p", "s", T0, Decimal("1"), Decimal("1")) for a in ages])
    m = _model_for(spark, orders, items)
    r = M.rfm_scores(m.fact_orders, m.dim_customers, F.lit(clock))
    got = {x.customer_unique_id: x.campaign_type for x in r.collect()}
    assert [got[f"pc{a}"] == "second_purchase" for a in ages] == [False, True, True, False]


def test_cohort_retention_example(spark):
    jan, mar = dt.datetime(2018, 1, 10), dt.datetime(2018, 3, 10)
    orders = _orders(spark, [("o1", "c1", "delivered", jan, None, None, None, jan),
                             ("o2", "c2", "delivered", jan, None, None, None, jan),
                             ("o3", "c1", "delivered", mar, None, None, None, mar)])
    items = _items(spark, [(o, 1, "p", "s", T0, Decimal("1"), Decimal("1")) for o in ("o1", "o2", "o3")])
    m = _model_for(spark, orders, items)
    cr = M.cohort_retention(m.fact_orders, m.dim_customers).orderBy("months_since_first").collect()
    assert [(r.months_since_first, r.cohort_size, r.customers_retained, r.retention_rate_pct) for r in cr] == [
        (0, 2, 2, 100.0), (2, 2, 1, 50.0)]


def test_seller_health_inactive_defaults(spark):
    clock = dt.datetime(2019, 1, 1)
    old = clock - dt.timedelta(days=200)
    orders = _orders(spark, [("o1", "c1", "delivered", old, None, None, old, old + dt.timedelta(days=5))])
    items = _items(spark, [("o1", 1, "p", "s", T0, Decimal("1"), Decimal("1"))])
    m = _model_for(spark, orders, items)
    sh = M.seller_health(m.fact_orders, m.fact_reviews, m.dim_sellers, F.lit(clock)).collect()[0]
    assert (sh.health_score, sh.recent_health_score, sh.score_delta, sh.trend_status) == (84.0, 24.0, -60.0, "inactive")
    assert sh.health_tier == "excellent" and sh.intervention_reason.startswith("No orders")


def test_health_score_weights_and_tiers(spark):
    review = F.lit(400)
    assert spark.range(1).select(M.health_tenths(review, F.lit(667), F.lit(750))).first()[0] == 741
    assert spark.range(1).select(M.health_tenths(F.lit(250), F.lit(1000), F.lit(1000))).first()[0] == 800
    tiers = spark.createDataFrame([(741,), (800,), (399,)], "h long").select(M.health_tier(F.col("h"))).collect()
    assert [t[0] for t in tiers] == ["good", "excellent", "critical"]


def test_recent_window_and_cancelled_statuses(spark):
    clock = dt.datetime(2019, 1, 1, 12)
    orders = _orders(spark, [
        ("o1", "c1", "canceled", clock - dt.timedelta(days=90, hours=23), None, None, None, clock),
        ("o2", "c2", "unavailable", clock - dt.timedelta(days=91), None, None, None, clock),
    ])
    items = _items(spark, [("o1", 1, "p", "s", T0, Decimal("1"), Decimal("1")),
                           ("o2", 1, "p", "s", T0, Decimal("1"), Decimal("1"))])
    m = _model_for(spark, orders, items)
    sh = M.seller_health(m.fact_orders, m.fact_reviews, m.dim_sellers, F.lit(clock)).collect()[0]
    assert sh.cancelled_orders == 1 and sh.recent_total_orders == 1


def test_declining_needs_more_than_ten_points(spark):
    df = spark.createDataFrame([(700, 600), (700, 599)], "_h long, _rh long")
    trend = F.when(F.col("_rh") < F.col("_h") - 100, "declining").otherwise("stable")
    assert [r[0] for r in df.select(trend).collect()] == ["stable", "declining"]


def test_mostly_share_in_between_checks(spark):
    one_bad = spark.createDataFrame([(float(v),) for v in [1] * 99 + [50]] + [(None,)], "v double")
    two_bad = spark.createDataFrame([(float(v),) for v in [1] * 98 + [50, 60]] + [(None,)], "v double")
    check = [expect_between("t", "v", 0, 10, 0.99, "between")]
    assert run_checks(check, {"t": one_bad}).first().success is True
    assert run_checks(check, {"t": two_bad}).first().success is False


def test_kpi_repeats_lines_per_valid_review(spark):
    orders = _orders(spark, [("o1", "c1", "delivered", T0, None, None, None, T0)])
    items = _items(spark, [("o1", 1, "p", "s", T0, Decimal("10"), Decimal("1"))])
    reviews = spark.createDataFrame(
        [("r1", "o1", "c1", 5, "positive", None, None, dt.datetime(2018, 1, 1), None),
         ("r2", "o1", "c1", 3, "neutral", None, None, dt.datetime(2018, 1, 2), None),
         ("r3", "o1", "c1", 1, "negative", None, None, dt.datetime(2017, 12, 31), None)],
        "review_id string, order_id string, customer_id string, review_score long, sentiment string, "
        "review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz")
    m = _model_for(spark, orders, items, reviews)
    k = R.kpi_overview(m).first()
    assert (k.total_orders, k.total_revenue, k.avg_review_score) == (1, 20.0, 4.0)


def test_histogram_bins(spark):
    class H:
        seller_health = spark.createDataFrame([(0.0,), (5.0,), (100.0,), (None,)], "health_score double")
    rows = R.health_histogram(H).collect()
    assert len(rows) == 20
    assert {r.bin: r.sellers for r in rows if r.sellers} == {0: 1, 1: 1, 19: 1}
