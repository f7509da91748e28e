"""Staging: typed, renamed and (where the model says so) de-duplicated raw rows.

Every cast yields NULL on failure instead of raising, so dirty extracts reach
the quality checks rather than killing the job. Staging is lazy: each function
only adds projections (and a ``distinct`` where stated) to the raw scan, and
Catalyst fuses them with whatever reads the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import parse_source_ts, zip5

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _ts(df: DataFrame, name: str):
    return parse_source_ts(F.col(name), df.schema[name].dataType).alias(name)


def _long(name: str, alias: str | None = None):
    return F.col(name).try_cast("bigint").alias(alias or name)


def _money(name: str):
    return F.col(name).try_cast("decimal(18,2)").alias(name)


def stg_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer rows with a five-character zip code; text kept as is."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        zip5("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    ).distinct()


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct seller rows with a five-character zip code; text kept as is."""
    return sellers.select(
        "seller_id",
        zip5("seller_zip_code_prefix").alias("zip_code"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    ).distinct()


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """Distinct geolocation points; many points per zip code remain."""
    return geolocation.select(
        zip5("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_lat").try_cast("double").alias("latitude"),
        F.col("geolocation_lng").try_cast("double").alias("longitude"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).distinct()


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with their five lifecycle times parsed into UTC timestamps.

    One row per input row: repeated order ids are kept for the checks to find.
    """
    return orders.select(
        "order_id", "customer_id", "order_status", *[_ts(orders, c) for c in ORDER_TIME_COLUMNS]
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Order lines with typed shipping limit, price and freight; no de-duplication."""
    return items.select(
        "order_id",
        _long("order_item_id"),
        "product_id",
        "seller_id",
        _ts(items, "shipping_limit_date"),
        _money("price"),
        _money("freight_value"),
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payment rows with typed sequence, instalments and value; no filter."""
    return payments.select(
        "order_id",
        _long("payment_sequential"),
        "payment_type",
        _long("payment_installments"),
        _money("payment_value"),
    )


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct typed reviews: exact repeated rows collapse, text is untouched."""
    return reviews.select(
        "review_id",
        "order_id",
        _long("review_score"),
        "review_comment_title",
        "review_comment_message",
        _ts(reviews, "review_creation_date"),
        _ts(reviews, "review_answer_timestamp"),
    ).distinct()


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with an English category (falling back to the original name)
    and correctly spelt 64-bit measure columns.

    The translation is a fixed lookup of a few dozen rows; its file size
    statistics let the planner broadcast it without a hint.
    """
    t = translation.select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_cat_en"),
    )
    return (
        products.join(t, products["product_category_name"] == t["_cat"], "left")
        .select(
            "product_id",
            F.coalesce("_cat_en", "product_category_name").alias("product_category_name_english"),
            _long("product_name_lenght", "product_name_length"),
            _long("product_description_lenght", "product_description_length"),
            _long("product_photos_qty"),
            _long("product_weight_g"),
            _long("product_length_cm"),
            _long("product_height_cm"),
            _long("product_width_cm"),
        )
        .distinct()
    )
