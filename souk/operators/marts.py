"""Analytical marts: customer summary, RFM scores, cohort retention and seller
health.

Each mart first reduces order lines to distinct orders (the facts repeat an
order's payment total and lateness on every line) and then aggregates. All
per-person and per-seller figures are partial aggregates, so a person or
seller holding a large share of all orders is combined map-side instead of
landing whole on one reducer. Rounded figures are computed exactly, half up,
and thresholds compare those exact values held as integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import (
    half_up, half_up_decimal, half_up_units, latest_first_key, month_index, month_start, whole_days,
)
from souk.functions.constants import (
    CANCELLED_STATUSES, REASON_AT_RISK, REASON_AT_RISK_WORSENING, REASON_CRITICAL,
    REASON_CRITICAL_DROPPING, REASON_INACTIVE,
)
from souk.operators.ranking import SAMPLE, with_ntiles
from souk.sources.scratch import stored

DELIVERED = "delivered"


def delivered_orders(fact_orders: DataFrame, *cols: str) -> DataFrame:
    """Distinct delivered orders with the given order-level columns."""
    return (
        fact_orders.filter(F.col("order_status") == DELIVERED)
        .select("order_id", "customer_id", *cols)
        .distinct()
    )


# -- customer summary ---------------------------------------------------------

def customer_segment(days: Column, orders: Column) -> Column:
    return (
        F.when((days <= 90) & (orders == 1), "new")
        .when(days <= 180, "active")
        .when(days <= 365, "at_risk")
        .otherwise("churned")
    )


def customer_summary(fact_orders: DataFrame, fact_reviews: DataFrame, dim_customers: DataFrame,
                     clock: Column) -> DataFrame:
    """One row per person with a delivered order.

    Spend sums each distinct order's payment total once (NULL as 0). The
    address is that of the latest delivered order, ties to the smaller order
    id. The review mean covers all of the person's reviews, whatever the
    order's status or review date.
    """
    od = delivered_orders(fact_orders, "order_purchase_timestamp", "order_status",
                          "total_payment_value", "is_late")
    dc = dim_customers.select("customer_id", "customer_unique_id", "state", "city", "latitude", "longitude")
    co = od.join(dc, "customer_id")
    ts = F.col("order_purchase_timestamp")
    agg = co.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min(ts).alias("first_order_date"),
        F.max(ts).alias("last_order_date"),
        F.sum(F.coalesce("total_payment_value", F.lit(0))).alias("_spend"),
        F.count_if(F.col("is_late")).alias("late_orders"),
        F.min(F.struct(latest_first_key(ts).alias("k"), F.col("order_id").alias("o"),
                       "state", "city", "latitude", "longitude")).alias("_latest"),
    )
    reviews = (
        fact_reviews.select("customer_id", "review_score")
        .join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("review_score").alias("_rsum"), F.count("review_score").alias("_rn"))
    )
    days = whole_days("last_order_date", clock)
    return agg.join(reviews, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.col("_latest.state").alias("state"),
        F.col("_latest.city").alias("city"),
        F.col("_latest.latitude").alias("latitude"),
        F.col("_latest.longitude").alias("longitude"),
        "total_orders",
        "first_order_date",
        "last_order_date",
        days.alias("days_since_last_order"),
        F.col("_spend").cast("decimal(18,2)").alias("total_spend"),
        half_up_decimal(F.col("_spend") * 100, F.col("total_orders") * 100, 2).alias("avg_order_value"),
        half_up("_rsum", "_rn", 2).alias("avg_review_score"),
        "late_orders",
        half_up(F.col("late_orders") * 100, "total_orders", 1).alias("pct_late_orders"),
        customer_segment(days, F.col("total_orders")).alias("customer_segment"),
    )


# -- RFM ----------------------------------------------------------------------

def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((r >= 3) & (f >= 3), "loyal_customers")
        .when((r >= 4) & (f <= 2), "promising")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (f <= 2), "lost")
        .otherwise("potential_loyalists")
    )


def campaign_type(frequency: Column, recency: Column, segment: Column) -> Column:
    return (
        F.when((frequency == 1) & recency.between(30, 60), "second_purchase")
        .when(segment == "at_risk", "winback")
        .when(segment == "lost", "reactivation")
        .when(segment.isin("promising", "potential_loyalists"), "nurture")
        .when(segment.isin("champions", "loyal_customers"), "loyalty_reward")
    )


def rfm_base(fact_orders: DataFrame, dim_customers: DataFrame, clock: Column) -> DataFrame:
    """Per person: cohort month, recency, frequency and monetary value."""
    od = delivered_orders(fact_orders, "order_purchase_timestamp", "total_payment_value")
    cm = od.join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy(
        "customer_unique_id"
    ).agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(F.coalesce("total_payment_value", F.lit(0))).alias("_monetary"),
    )
    return cm.select(
        "customer_unique_id",
        month_start("_first").alias("cohort_month"),
        whole_days("_last", clock).alias("recency_days"),
        "frequency",
        F.col("_monetary").cast("decimal(18,2)").alias("monetary"),
    )


def rfm_quintiles(base: DataFrame, group: str | None = None, sample: int = SAMPLE) -> DataFrame:
    """``base`` with its recency, frequency and monetary scores: exact NTILE(5)
    over all persons (of each ``group``), ties broken by person id."""
    latest_last = F.struct(F.col("recency_days").isNull(), -F.col("recency_days"))
    return with_ntiles(stored(base), {
        "recency_score": latest_last, "frequency_score": F.col("frequency"), "monetary_score": F.col("monetary"),
    }, "customer_unique_id", 5, group, sample)


def rfm_scores(fact_orders: DataFrame, dim_customers: DataFrame, clock: Column,
               sample: int = SAMPLE) -> DataFrame:
    """Recency, frequency and monetary quintiles, segment and campaign per person."""
    scored = rfm_quintiles(rfm_base(fact_orders, dim_customers, clock), sample=sample)
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    seg = rfm_segment(r, f, m)
    return scored.select(
        "customer_unique_id",
        "cohort_month",
        (month_index(F.to_date(clock)) - month_index("cohort_month")).alias("months_since_first_order"),
        "recency_days",
        "frequency",
        "monetary",
        "recency_score",
        "frequency_score",
        "monetary_score",
        half_up(r + f + m, F.lit(3), 2).alias("rfm_score"),
        seg.alias("rfm_segment"),
        campaign_type(F.col("frequency"), F.col("recency_days"), seg).alias("campaign_type"),
    )


# -- cohort retention ------------------------------------------------------------

def cohort_retention(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Share of each first-purchase month's persons active in each later month.

    Person-months are made distinct first (at most one row per person and
    month), so the per-person cohort window never holds more than a person's
    active months, however many orders they placed.
    """
    od = delivered_orders(fact_orders, "order_purchase_timestamp")
    pm = (
        od.join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("order_month"))
        .distinct()
    )
    with_cohort = pm.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_unique_id"))
    )
    cells = with_cohort.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("customers_retained")
    )
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("customers_retained"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month",
        (month_index("order_month") - month_index("cohort_month")).alias("months_since_first"),
        "order_month",
        size.alias("cohort_size"),
        "customers_retained",
    ).withColumn(
        "retention_rate_pct", half_up(F.col("customers_retained") * 100, "cohort_size", 2)
    )


# -- seller health ---------------------------------------------------------------

def health_tenths(review_hundredths: Column, on_time_tenths: Column, delivery_tenths: Column) -> Column:
    """round(100 * (0.40 * review / 5 + 0.35 * on_time / 100 + 0.25 * delivery / 100), 1)
    in tenths, exactly: (80 R + 35 O + 25 D) / 100 rounded half up."""
    return half_up_units(
        review_hundredths * 80 + F.coalesce(on_time_tenths, F.lit(0)) * 35
        + F.coalesce(delivery_tenths, F.lit(0)) * 25,
        F.lit(100),
    )


def health_tier(score_tenths: Column) -> Column:
    return (
        F.when(score_tenths >= 800, "excellent")
        .when(score_tenths >= 600, "good")
        .when(score_tenths >= 400, "at_risk")
        .otherwise("critical")
    )


def intervention_reason(trend: Column, tier: Column) -> Column:
    return (
        F.when(trend == "inactive", REASON_INACTIVE)
        .when((trend == "declining") & (tier == "critical"), REASON_CRITICAL_DROPPING)
        .when((trend == "declining") & (tier == "at_risk"), REASON_AT_RISK_WORSENING)
        .when(tier == "critical", REASON_CRITICAL)
        .when(tier == "at_risk", REASON_AT_RISK)
    )


def health_figures(orders: DataFrame, reviews: DataFrame, clock: Column, by: Sequence[str] = ("seller_id",),
                   window_days: int = 90, cancelled_statuses: Sequence[str] = CANCELLED_STATUSES) -> DataFrame:
    """Counts, scores, tier and trend per ``by``, from distinct seller orders
    and their distinct review scores. Scores are whole tenths or hundredths."""
    by = list(by)
    recent = whole_days("order_purchase_timestamp", clock) <= window_days
    delivered = F.col("order_status") == DELIVERED
    on_time = delivered & ~F.col("is_late")
    counts = orders.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(F.col("order_status").isin(*cancelled_statuses)).alias("cancelled_orders"),
        F.count_if(delivered & F.col("is_late")).alias("late_orders"),
        F.count_if(on_time).alias("_on_time"),
        F.count_if(recent).alias("_r_total"),
        F.count_if(recent & delivered).alias("_r_delivered"),
        F.count_if(recent & on_time).alias("_r_on_time"),
    )
    scores = reviews.groupBy(by).agg(
        F.sum("review_score").alias("_rsum"),
        F.count("review_score").alias("_rn"),
        F.sum(F.when(recent, F.col("review_score"))).alias("_r_rsum"),
        F.count(F.when(recent, F.col("review_score"))).alias("_r_rn"),
    )
    review_h = F.coalesce(half_up_units(F.col("_rsum") * 100, "_rn"), F.lit(300))
    delivery_t = half_up_units(F.col("delivered_orders") * 1000, "total_orders")
    on_time_t = half_up_units(F.col("_on_time") * 1000, "delivered_orders")
    r_review_h = F.coalesce(half_up_units(F.col("_r_rsum") * 100, "_r_rn"), F.lit(300))
    r_delivery_t = half_up_units(F.col("_r_delivered") * 1000, "_r_total")
    r_on_time_t = half_up_units(F.col("_r_on_time") * 1000, "_r_delivered")
    trend = (
        F.when(F.col("recent_total_orders").isNull(), "inactive")
        .when(F.col("_rh") < F.col("_h") - 100, "declining")
        .otherwise("stable")
    )
    return counts.join(scores, by, "left").select(
        *by, "total_orders", "delivered_orders", "cancelled_orders", "late_orders",
        delivery_t.alias("_d"), on_time_t.alias("_o"), review_h.alias("_r"),
        health_tenths(review_h, on_time_t, delivery_t).alias("_h"),
        F.when(F.col("_r_total") > 0, F.col("_r_total")).alias("recent_total_orders"),
        health_tenths(r_review_h, r_on_time_t, r_delivery_t).alias("_rh"),
    ).withColumns({"health_tier": health_tier(F.col("_h")), "trend_status": trend})


def seller_reviews(fact_orders: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Reviews of each seller's orders, created on or after the purchase's day."""
    seller_order = fact_orders.select("seller_id", "order_id", "order_purchase_timestamp").distinct()
    return (
        fact_reviews.select("order_id", "review_score", "review_creation_date")
        .join(seller_order, "order_id")
        .filter(F.to_date("review_creation_date") >= F.to_date("order_purchase_timestamp"))
    )


def seller_health(fact_orders: DataFrame, fact_reviews: DataFrame, dim_sellers: DataFrame,
                  clock: Column, window_days: int = 90,
                  cancelled_statuses: Sequence[str] = CANCELLED_STATUSES) -> DataFrame:
    """Per seller: delivery and punctuality rates, review mean, weighted health
    score and tier, the same over the last ``window_days`` (by purchase time),
    the trend and an intervention reason.

    All-time and recent figures are fused into one conditional aggregate per
    input. A missing review mean counts as 3.0 and a missing rate as 0; with
    no recent orders the recent score is therefore 24.0 and the seller is
    'inactive'. Orders purchased after the clock count as recent.
    """
    orders = fact_orders.select("seller_id", "order_id", "order_status", "is_late",
                                "order_purchase_timestamp").distinct()
    reviews = seller_reviews(fact_orders, fact_reviews).select(
        "seller_id", "order_id", "review_score", "order_purchase_timestamp").distinct()
    s = health_figures(orders, reviews, clock, ("seller_id",), window_days, cancelled_statuses)
    return s.join(dim_sellers.select("seller_id", "state", "city"), "seller_id", "left").select(
        "seller_id", "state", "city", "total_orders", "delivered_orders", "cancelled_orders",
        "late_orders",
        (F.col("_d") / 10).alias("delivery_rate_pct"),
        (F.col("_o") / 10).alias("on_time_rate_pct"),
        (F.col("_r") / 100).alias("avg_review_score"),
        (F.col("_h") / 10).alias("health_score"),
        "health_tier",
        "recent_total_orders",
        (F.col("_rh") / 10).alias("recent_health_score"),
        ((F.col("_rh") - F.col("_h")) / 10).alias("score_delta"),
        "trend_status",
        intervention_reason(F.col("trend_status"), F.col("health_tier")).alias("intervention_reason"),
    )
