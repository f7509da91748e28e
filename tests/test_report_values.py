"""Reports over small made-up tables, with figures worked out by hand."""

import datetime as dt
import types
from decimal import Decimal

import pytest

from souk.operators import reports as R


@pytest.fixture(scope="module")
def m(spark):
    day = lambda d: dt.datetime(2018, 1, d, 12)
    table = lambda schema, *rows: spark.createDataFrame(list(rows), schema)
    return types.SimpleNamespace(
        dim_customers=table(
            "customer_id string, customer_unique_id string, state string, zip_code string, city string",
            ("c1", "p1", "SP", "01000", "santos"), ("c2", "p1", "SP", "01001", "santos"), ("c3", "p2", "SP", None, None),
            ("c4", "p3", "RJ", "20000", "rio"), ("c5", "p4", "RJ", "20000", "rio"), ("c6", "p5", "MG", "30000", "ouro")),
        dim_sellers=table("seller_id string, state string", ("s1", "SP"), ("s2", "SP"), ("s3", "RJ"), ("s5", "BA")),
        seller_health=table(
            "seller_id string, health_tier string, health_score double",
            ("s1", "critical", 50.0), ("s2", "healthy", 60.1), ("s3", "at_risk", 10.0), ("gone", "critical", 1.0)),
        customer_summary=table("customer_unique_id string, state string, total_orders bigint", ("p1", "SP", 2), ("p2", "SP", 1), ("p6", "SP", 1)),
        rfm_scores=table(
            "customer_unique_id string, rfm_segment string, monetary decimal(18,2), recency_days bigint, rfm_score double, campaign_type string, "
            "frequency bigint, recency_score int, frequency_score int, monetary_score int, cohort_month date",
            *[(p, segment, Decimal(spend), days, score, campaign, 1, 2, 3, 4, dt.date(2017, 3, 1)) for p, segment, spend, days, score, campaign in [
                ("p1", "at_risk", "10.00", 100, 2.33, "win"), ("p2", "champions", "20.05", 3, 5.0, None),
                ("p3", "lost", "10.01", 201, 1.0, "win"), ("p4", "at_risk", "5.00", 101, 2.0, "vip")]]),
        fact_orders=table(
            "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, delivery_days bigint, freight_value decimal(18,2), is_late boolean",
            ("o1", "c1", "delivered", day(5), 10, Decimal("5.00"), True), ("o1", "c1", "delivered", day(5), 10, Decimal("6.01"), True),
            ("o2", "c3", "delivered", day(5), 3, Decimal("1.00"), False), ("o3", "c3", "delivered", day(5), None, Decimal("9.00"), True),
            ("o4", "c4", "shipped", day(5), 1, Decimal("9.00"), True)),
        fact_reviews=table(
            "order_id string, review_creation_date timestamp_ntz, review_score bigint",
            ("o1", dt.datetime(2018, 1, 5), 5), ("o1", day(6), 2), ("o1", day(4), 1)),
        cohort_retention=table(
            "cohort_month date, months_since_first bigint, retention_rate_pct double",
            (dt.date(2017, 1, 1), 0, 100.0), (dt.date(2017, 1, 1), 2, 6.25), (dt.date(2017, 2, 1), 0, 100.0), (dt.date(2017, 2, 1), 1, 3.04)),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_state_scorecard(m):
    # SP: order o1 has two lines and two reviews that are not older than it, so it counts four times beside o2.
    got = rows(R.state_scorecard(m, min_customers=2, state_lookup={"SP": ("São Paulo", -23.5, -46.6), "XX": ("Nowhere", 1.0, 1.0)}))
    assert got == [
        ("RJ", "RJ", 0.0, 0.0, 2, 1, 2.0, None, None, None, None, None, 10.0, None),
        ("SP", "São Paulo", -23.5, -46.6, 2, 2, 1.0, 2, 8.6, 4.6, 80.0, 3.5, 55.1, 66.7),
    ]
    assert rows(R.state_scorecard(m, min_customers=2).select("name", "lat", "lng")) == [("RJ", 0.0, 0.0), ("SP", 0.0, 0.0)]
    alone = rows(R.state_scorecard(m, min_customers=1, excluded_orders=["o1"]).select("state", "sellers", "customer_per_seller", "orders", "avg_delivery_days"))
    assert alone == [("RJ", 1, 2.0, None, None), ("SP", 2, 1.0, 1, 3.0), ("MG", 0, None, None, None)]


def test_state_supply_gap(m):
    got = rows(R.state_supply_gap(m, min_customers=2).drop("region"))
    assert got == [("RJ", 2, 1, 2.0, None, None), ("SP", 2, 2, 1.0, 7.7, 4.0)]
    assert [r[0] for r in rows(R.state_supply_gap(m, min_customers=1, top=1))] == ["RJ"]


def test_segments_and_tiers_by_state(m):
    assert sorted(rows(R.rfm_by_state(m))) == [
        ("RJ", "at_risk", 1, 2, 50.0, 100.0), ("RJ", "lost", 1, 2, 50.0, 100.0),
        ("SP", "at_risk", 2, 3, 66.7, 66.7), ("SP", "champions", 1, 3, 33.3, 66.7)]
    assert sorted(rows(R.seller_tiers_by_state(m))) == [("RJ", "at_risk", 1, 1, 100.0), ("SP", "critical", 1, 2, 50.0), ("SP", "healthy", 1, 2, 50.0)]


def test_segments_and_campaigns(m):
    assert rows(R.rfm_segment_summary(m)) == [("champions", 1, 20.05, 3.0, 5.0, 0), ("at_risk", 2, 7.5, 101.0, 2.17, 2), ("lost", 1, 10.01, 201.0, 1.0, 1)]
    assert rows(R.campaign_summary(m)) == [("win", 2, 10.01), ("vip", 1, 5.0)]
    assert rows(R.winback_share(m)) == [(3, 4, 75.0)]
    assert rows(R.winback_share(types.SimpleNamespace(rfm_scores=m.rfm_scores.where("false")))) == [(0, 0, None)]


def test_campaign_customers(m):
    people = R.campaign_customer_list(m)
    assert [(r.customer_unique_id, r.zip_code, r.monetary, r.cohort_month) for r in people.collect() if r.customer_unique_id != "p1"] == [
        ("p4", "20000", 5.0, "2017-03"), ("p3", "20000", 10.01, "2017-03")]
    assert sorted(r.zip_code for r in people.collect() if r.customer_unique_id == "p1") == ["01000", "01001"]
    assert [r.customer_unique_id for r in R.filter_customers(people, "at_risk", "RJ").collect()] == ["p4"]
    assert [r.customer_unique_id for r in R.filter_customers(people).collect()] == ["p1", "p1", "p4"]


def test_repeat_purchases_round_half_up(spark):
    orders = spark.createDataFrame([(1,)] * 15 + [(2,)], "total_orders bigint")
    assert rows(R.repeat_purchase_rate(types.SimpleNamespace(customer_summary=orders))) == [(6.3,)]
    assert rows(R.repeat_purchase_rate(types.SimpleNamespace(customer_summary=orders.where("false")))) == [(None,)]


def test_cohorts(m):
    assert rows(R.cohort_matrix(m)) == [
        ("2017-01", 0, 100.0), ("2017-01", 1, None), ("2017-01", 2, 6.3), ("2017-02", 0, 100.0), ("2017-02", 1, 3.0), ("2017-02", 2, None)]
    assert rows(R.retention_drop(m)) == [pytest.approx((3.04, 6.25, -3.21))]
