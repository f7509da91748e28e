"""The concrete check suites gating each stage of the nightly refresh.

* ``raw_suite``: 44 blocking expectations over seven raw tables;
* ``staging_suite``: 52 tests over the eight staging views;
* ``mart_suite``: 103 tests over the dimensions, facts and marts;
* ``fact_key_checks``: the fact tables' key and relationship tests.

Thresholds are arguments; the defaults are those of the production data
(about 100,000 orders), so smaller or larger extracts pass their own bounds.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.constants import (
    CUSTOMER_SEGMENTS, HEALTH_TIERS, INTERVENTION_REASONS, ORDER_STATUSES, PAYMENT_TYPES, RFM_SEGMENTS,
    CAMPAIGN_TYPES, SENTIMENTS, STATE_CODES, TREND_STATUSES,
)
from souk.operators import staging as S
from souk.operators.quality import (
    Check, expect_between, expect_in_set, expect_mean_between, expect_not_null, expect_relationship,
    expect_row_count, expect_unique, expect_unique_combination, run_checks, suite_summary,
)

# Inclusive row-count bounds of each raw table in the production extract.
DEFAULT_ROW_COUNT_BOUNDS: dict[str, tuple[int, int]] = {
    "order_headers": (90_000, 110_000),
    "order_payments": (100_000, 120_000),
    "order_reviews": (90_000, 110_000),
    "order_items": (100_000, 130_000),
    "customers": (90_000, 110_000),
    "sellers": (2_000, 5_000),
    "products": (30_000, 40_000),
}

REVIEW_SCORES = (1, 2, 3, 4, 5)


def raw_checks(bounds: Mapping[str, tuple[int, int]] | None = None) -> list[Check]:
    b = {**DEFAULT_ROW_COUNT_BOUNDS, **(bounds or {})}
    nn, rc = expect_not_null, expect_row_count
    return [
        rc("order_headers", *b["order_headers"]),
        nn("order_headers", "order_id"),
        expect_unique("order_headers", "order_id", fused=True),
        nn("order_headers", "customer_id"),
        nn("order_headers", "order_status"),
        expect_in_set("order_headers", "order_status", ORDER_STATUSES, "in_set"),
        nn("order_headers", "order_purchase_timestamp"),
        nn("order_headers", "order_estimated_delivery_date"),

        rc("order_payments", *b["order_payments"]),
        nn("order_payments", "order_id"),
        nn("order_payments", "payment_type"),
        expect_in_set("order_payments", "payment_type", PAYMENT_TYPES, "in_set"),
        nn("order_payments", "payment_value"),
        expect_between("order_payments", "payment_value", 0, 15_000, 0.99, "between"),
        expect_between("order_payments", "payment_installments", 0, 24, 0.99, "between"),

        rc("order_reviews", *b["order_reviews"]),
        nn("order_reviews", "review_id"),
        nn("order_reviews", "order_id"),
        nn("order_reviews", "review_score"),
        expect_in_set("order_reviews", "review_score", REVIEW_SCORES, "in_set"),
        expect_mean_between("order_reviews", "review_score", 3.5, 5.0),

        rc("order_items", *b["order_items"]),
        nn("order_items", "order_id"),
        nn("order_items", "product_id"),
        nn("order_items", "seller_id"),
        nn("order_items", "price"),
        expect_between("order_items", "price", 0.01, 7_000, 0.99, "between"),
        nn("order_items", "freight_value"),
        expect_between("order_items", "freight_value", 0, 500, 0.99, "between"),

        rc("customers", *b["customers"]),
        nn("customers", "customer_id"),
        expect_unique("customers", "customer_id", fused=True),
        nn("customers", "customer_zip_code_prefix"),
        nn("customers", "customer_state"),
        expect_in_set("customers", "customer_state", STATE_CODES, "in_set"),

        rc("sellers", *b["sellers"]),
        nn("sellers", "seller_id"),
        expect_unique("sellers", "seller_id", fused=True),
        nn("sellers", "seller_state"),
        expect_in_set("sellers", "seller_state", STATE_CODES, "in_set"),

        rc("products", *b["products"]),
        nn("products", "product_id"),
        expect_unique("products", "product_id", fused=True),
        expect_between("products", "product_weight_g", 1, 40_000, 0.95, "between"),
    ]


def raw_suite(raw, bounds: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """The 44 raw expectations: ``table_name, check_name, column_name, success``.

    Order times are parsed as staging parses them before the checks, so junk
    text counts as missing.
    """
    tables = {t: raw[t] for t in DEFAULT_ROW_COUNT_BOUNDS}
    tables["order_headers"] = S.stg_orders(raw["order_headers"])
    res = run_checks(raw_checks(bounds), tables)
    return res.select(
        F.col("model").alias("table_name"), F.col("test").alias("check_name"), "column_name", "success",
    )


def raw_summary(raw, results: DataFrame) -> DataFrame:
    """Per checked raw table: its rows, and which of its ``raw_suite`` results failed."""
    sizes = [raw[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in DEFAULT_ROW_COUNT_BOUNDS]
    return reduce(DataFrame.unionByName, sizes).join(suite_summary(results, "table_name", "check_name"), "table_name")


def staging_checks() -> list[Check]:
    nn = expect_not_null
    checks: list[Check] = []
    for c in ("customer_id", "customer_unique_id", "zip_code", "city", "state"):
        checks.append(nn("stg_customers", c))
    checks.append(expect_unique("stg_customers", "customer_id"))
    for c in ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
              "order_estimated_delivery_date"):
        checks.append(nn("stg_orders", c))
    checks += [
        expect_unique("stg_orders", "order_id"),
        expect_in_set("stg_orders", "order_status", ORDER_STATUSES),
        expect_relationship("stg_orders", "customer_id", "stg_customers"),
    ]
    for c in ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
              "freight_value"):
        checks.append(nn("stg_order_items", c))
    checks += [
        expect_unique_combination("stg_order_items", ("order_id", "order_item_id")),
        expect_between("stg_order_items", "price", 0, None),
        expect_between("stg_order_items", "freight_value", 0, None),
    ]
    for c in ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"):
        checks.append(nn("stg_order_payments", c))
    checks += [
        expect_unique_combination("stg_order_payments", ("order_id", "payment_sequential")),
        expect_in_set("stg_order_payments", "payment_type", PAYMENT_TYPES),
        expect_between("stg_order_payments", "payment_value", 0, None),
    ]
    for c in ("review_id", "order_id", "review_score", "review_creation_date"):
        checks.append(nn("stg_order_reviews", c))
    checks += [
        expect_unique_combination("stg_order_reviews", ("review_id", "order_id")),
        expect_in_set("stg_order_reviews", "review_score", REVIEW_SCORES),
        nn("stg_products", "product_id"),
        expect_unique("stg_products", "product_id"),
    ]
    for c in ("seller_id", "zip_code", "city", "state"):
        checks.append(nn("stg_sellers", c))
    checks.append(expect_unique("stg_sellers", "seller_id"))
    for c in ("zip_code", "latitude", "longitude", "city", "state"):
        checks.append(nn("stg_geolocation", c))
    checks += [
        expect_between("stg_geolocation", "latitude", -90, 90),
        expect_between("stg_geolocation", "longitude", -180, 180),
    ]
    return checks


STAGING_VIEWS = ("stg_customers", "stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews",
                 "stg_products", "stg_sellers", "stg_geolocation")


def staging_suite(m, counts=None) -> DataFrame:
    """The 52 staging tests: ``model, test, column_name, failures, success``."""
    return run_checks(staging_checks(), {v: getattr(m, v) for v in STAGING_VIEWS}, counts)


def _coordinates(model: str) -> list[Check]:
    return [expect_between(model, "latitude", -90, 90), expect_between(model, "longitude", -180, 180)]


def fact_key_check_list() -> list[Check]:
    return [
        expect_relationship("fact_orders", "customer_id", "dim_customers"),
        expect_relationship("fact_orders", "product_id", "dim_products"),
        expect_relationship("fact_orders", "seller_id", "dim_sellers"),
        expect_unique("fact_orders", "order_item_sk"),
        expect_unique_combination("fact_reviews", ("review_id", "order_id")),
    ]


def mart_checks() -> list[Check]:
    nn = expect_not_null
    c: list[Check] = []
    for col in ("customer_id", "customer_unique_id", "zip_code", "city", "state"):
        c.append(nn("dim_customers", col))
    c += [expect_unique("dim_customers", "customer_id"), *_coordinates("dim_customers")]
    c += [nn("dim_products", "product_id"), expect_unique("dim_products", "product_id")]
    for col in ("seller_id", "zip_code", "city", "state"):
        c.append(nn("dim_sellers", col))
    c += [expect_unique("dim_sellers", "seller_id"), *_coordinates("dim_sellers")]
    for col in ("scd_id", "seller_id", "zip_code", "city", "state", "valid_from", "is_active"):
        c.append(nn("dim_sellers_history", col))
    c += [expect_unique("dim_sellers_history", "scd_id"), *_coordinates("dim_sellers_history")]
    for col in ("order_item_sk", "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
                "order_status", "order_purchase_timestamp", "order_estimated_delivery_date",
                "shipping_limit_date", "price", "freight_value", "is_late"):
        c.append(nn("fact_orders", col))
    c += [
        expect_unique("fact_orders", "order_item_sk"),
        expect_relationship("fact_orders", "customer_id", "dim_customers"),
        expect_relationship("fact_orders", "product_id", "dim_products"),
        expect_relationship("fact_orders", "seller_id", "dim_sellers"),
        expect_in_set("fact_orders", "order_status", ORDER_STATUSES),
        expect_in_set("fact_orders", "is_late", (True, False)),
        expect_between("fact_orders", "price", 0, None),
        expect_between("fact_orders", "freight_value", 0, None),
    ]
    for col in ("review_id", "order_id", "review_score", "sentiment", "review_creation_date"):
        c.append(nn("fact_reviews", col))
    c += [
        expect_unique_combination("fact_reviews", ("review_id", "order_id")),
        expect_in_set("fact_reviews", "review_score", REVIEW_SCORES),
        expect_in_set("fact_reviews", "sentiment", SENTIMENTS),
    ]
    for col in ("customer_unique_id", "state", "city", "total_orders", "first_order_date", "last_order_date",
                "days_since_last_order", "customer_segment"):
        c.append(nn("customer_summary", col))
    c += [expect_unique("customer_summary", "customer_unique_id"),
          expect_in_set("customer_summary", "customer_segment", CUSTOMER_SEGMENTS)]
    for col in ("cohort_month", "months_since_first", "order_month", "cohort_size", "customers_retained",
                "retention_rate_pct"):
        c.append(nn("cohort_retention", col))
    for col in ("seller_id", "state", "city", "total_orders", "delivered_orders", "cancelled_orders",
                "late_orders", "avg_review_score", "health_score", "health_tier", "score_delta",
                "trend_status"):
        c.append(nn("seller_health", col))
    c += [
        expect_unique("seller_health", "seller_id"),
        expect_between("seller_health", "health_score", 0, 100),
        expect_in_set("seller_health", "health_tier", HEALTH_TIERS),
        expect_in_set("seller_health", "trend_status", TREND_STATUSES),
        expect_in_set("seller_health", "intervention_reason", INTERVENTION_REASONS),
    ]
    for col in ("customer_unique_id", "cohort_month", "months_since_first_order", "recency_days", "frequency",
                "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score", "rfm_segment"):
        c.append(nn("rfm_scores", col))
    c += [
        expect_unique("rfm_scores", "customer_unique_id"),
        expect_in_set("rfm_scores", "rfm_segment", RFM_SEGMENTS),
        expect_in_set("rfm_scores", "campaign_type", CAMPAIGN_TYPES),
    ]
    return c


MART_TABLES = ("dim_customers", "dim_products", "dim_sellers", "dim_sellers_history", "fact_orders",
               "fact_reviews", "customer_summary", "cohort_retention", "seller_health", "rfm_scores")


def mart_suite(m, counts=None) -> DataFrame:
    """The 103 mart tests: ``model, test, column_name, failures, success``."""
    return run_checks(mart_checks(), {t: getattr(m, t) for t in MART_TABLES}, counts)


def fact_key_checks(m) -> DataFrame:
    """Fact relationships to the dimensions and fact key uniqueness (5 rows)."""
    tables = {t: getattr(m, t) for t in ("fact_orders", "fact_reviews", "dim_customers", "dim_products",
                                         "dim_sellers")}
    return run_checks(fact_key_check_list(), tables)


def model_suite(m) -> DataFrame:
    """All 155 model tests: the 52 staging tests followed by the 103 mart tests."""
    return staging_suite(m).unionByName(mart_suite(m))
