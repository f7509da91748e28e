"""Star schema: zip centroids, dimensions, facts, the analysis clock and the
point-in-time seller join.

Aggregations that set a join's grain (payment totals, centroids) run before
the join, so each join is one-to-one on its key and never multiplies rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import ntz_literal, surrogate_key, whole_days


def geo_centroids(stg_geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip code over the distinct points.

    The mean is a partial (map-side) aggregate, so a zip holding a large share
    of all points costs one partial row per task, not one hot reducer.
    """
    return stg_geolocation.groupBy("zip_code").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )


def _with_centroid(df: DataFrame, centroids: DataFrame) -> DataFrame:
    c = centroids.select(F.col("zip_code").alias("_zip"), "latitude", "longitude")
    return df.join(c, df["zip_code"] == c["_zip"], "left").drop("_zip")


def dim_customers(stg_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Staged customers plus their zip centroid (NULL for an unknown zip)."""
    return _with_centroid(stg_customers, centroids).select(
        "customer_id", "customer_unique_id", "zip_code", "city", "state", "latitude", "longitude"
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Product id, English category, photo count, weight and three dimensions."""
    return stg_products.select(
        "product_id", "product_category_name_english", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    )


def dim_sellers(snapshot: DataFrame, centroids: DataFrame) -> DataFrame:
    """Open seller versions (``valid_to`` NULL) with zip centroid coordinates."""
    open_versions = snapshot.filter(F.col("valid_to").isNull()).select("seller_id", "zip_code", "city", "state")
    return _with_centroid(open_versions, centroids).select(
        "seller_id", "zip_code", "city", "state", "latitude", "longitude"
    )


def dim_sellers_history(snapshot: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every seller version with validity, coordinates and an active flag."""
    return _with_centroid(snapshot, centroids).select(
        "scd_id", "seller_id", "zip_code", "city", "state", "latitude", "longitude",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_active"),
    )


def order_payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Per order: exact decimal total paid and the largest instalment count."""
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(18,2)").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
    )


def fact_orders(stg_items: DataFrame, stg_orders: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Order-line facts: lines left-joined to their order and payment totals.

    Both joins are on ``order_id``; the lines are shuffled once and the second
    join reuses that partitioning. The order's payment total repeats on each
    of its lines, so consumers reduce to orders before summing it.
    """
    o = stg_orders
    t = payment_totals
    joined = stg_items.join(o, "order_id", "left").join(t, "order_id", "left")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return joined.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_sk"),
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        "shipping_limit_date", "price", "freight_value", "total_payment_value", "max_installments",
        whole_days(purchase, delivered).alias("delivery_days"),
        whole_days(purchase, estimate).alias("estimated_delivery_days"),
        F.coalesce(delivered > estimate, F.lit(False)).alias("is_late"),
    )


def sentiment(score: Column) -> Column:
    """'positive' for 4 or more, 'neutral' for 3, 'negative' otherwise (NULL too)."""
    return F.when(score >= 4, "positive").when(score == 3, "neutral").otherwise("negative")


def fact_reviews(stg_reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Distinct reviews with the ordering customer and a sentiment label."""
    o = stg_orders.select("order_id", "customer_id")
    return stg_reviews.join(o, "order_id", "left").select(
        "review_id", "order_id", "customer_id", "review_score",
        sentiment(F.col("review_score")).alias("sentiment"),
        "review_comment_title", "review_comment_message", "review_creation_date",
        "review_answer_timestamp",
    )


def analysis_date(fact_orders: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One row: the override ``as_of``, else the latest purchase of any status
    among order lines plus exactly 24 hours."""
    if as_of is not None:
        return fact_orders.sparkSession.range(1).select(
            ntz_literal(as_of).alias("analysis_date")
        )
    return fact_orders.agg(
        F.timestamp_add("HOUR", F.lit(24), F.max("order_purchase_timestamp")).alias("analysis_date")
    )


def clock_column(clock: DataFrame) -> Column:
    """The analysis clock as an uncorrelated scalar subquery."""
    return clock.select("analysis_date").scalar()


def clock_literal(clock: DataFrame) -> Column:
    """The analysis clock computed once (a one-row aggregate) and folded into
    every plan that uses it as a constant."""
    value = clock.first()["analysis_date"]
    return ntz_literal(value) if value is not None else F.lit(None).cast("timestamp_ntz")


def join_versions(facts: DataFrame, history: DataFrame, key: str = "seller_id",
                  ts: str = "order_purchase_timestamp", how: str = "inner") -> DataFrame:
    """``facts`` with the columns of the version of their ``key`` valid at ``ts``.

    A version matches when ``valid_from <= ts < valid_to`` (an open version
    has no end), so a purchase exactly at a change gets only the new version,
    and no row gets two.

    One seller can own a large share of all lines. The join is a plain
    equi-join on the key with the lines on its left, so adaptive execution
    broadcasts a small history and splits an oversized partition of lines into
    as many tasks as its measured size asks for.
    """
    versions = history.select(
        F.col(key).alias("_k"), "scd_id", "zip_code", "city", "state", "valid_from", "valid_to")
    valid = (F.col(key) == F.col("_k")) & (F.col("valid_from") <= F.col(ts)) & (
        F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))
    return facts.join(versions, valid, how).drop("_k", "valid_from", "valid_to")


def point_in_time_join(facts: DataFrame, history: DataFrame, key: str = "seller_id",
                       ts: str = "order_purchase_timestamp") -> DataFrame:
    """The fact rows that have a version of their ``key`` valid at ``ts``, with that version."""
    return join_versions(facts, history, key, ts).select(
        "order_item_sk", "order_id", "order_item_id", key, ts, "scd_id", "zip_code", "city", "state")
