"""Informational anomaly counts over the raw tables (21 checks in six groups).

Counts never close a gate; they feed the data-quality report with a severity
(above 1000 'High', above 50 'Medium', else 'Low') and a category. Row-level
conditions on one table are fused into one aggregate per table; key-set
differences are anti-joins of distinct keys; per-order and per-seller
figures are grouped aggregates. A comparison with NULL never counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import parse_source_ts, severity, zip5
from souk.operators import staging as S
from souk.sources.scratch import stored


def _rows(category: str, wide: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (check, count, severity, category) rows."""
    long = wide.select(*[F.col(c).cast("long").alias(c) for c in checks]).unpivot(
        [], checks, "check", "count")
    return long.select("check", "count", severity("count").alias("severity"),
                       F.lit(category).alias("category"))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _side_by_side(first: DataFrame, *others: DataFrame) -> DataFrame:
    """The one-row frame ``first`` widened by the single value of each other
    one-row frame, taken as a scalar subquery."""
    return first.select("*", *[o.scalar().alias(o.columns[0]) for o in others])


def _missing_keys(child: DataFrame, parent: DataFrame, name: str) -> DataFrame:
    """Distinct non-NULL child keys with no equal parent key."""
    c = child.filter(F.col("_k").isNotNull()).distinct()
    return _count(c.join(parent.select("_k"), "_k", "left_anti"), name)


# -- payments -------------------------------------------------------------------

def payment_anomalies(raw) -> DataFrame:
    p = raw["order_payments"]
    value, inst = F.col("payment_value"), F.col("payment_installments")
    row_level = p.agg(
        F.count_if(value <= 0).alias("nonpositive_payments"),
        F.count_if(value > 5000).alias("large_payments"),
        F.count_if(inst > 12).alias("long_installments"),
    )
    orders = raw["order_headers"].select(F.col("order_id").alias("_k"))
    without = _missing_keys(orders, p.select(F.col("order_id").alias("_k")), "orders_without_payment")
    many = _count(p.groupBy("order_id").agg(F.max("payment_sequential").alias("m"))
                  .filter(F.col("m") > 5), "many_payment_methods")
    paid = p.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    items = raw["order_items"]
    billed = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("_billed"))
    mismatch = _count(
        paid.join(billed, "order_id").filter(F.abs(F.col("_paid") - F.col("_billed")) > 1), "payment_mismatch")
    wide = _side_by_side(row_level, without, many, mismatch)
    return _rows("payment", wide, ["nonpositive_payments", "large_payments", "long_installments",
                                   "orders_without_payment", "many_payment_methods", "payment_mismatch"])


# -- orders ---------------------------------------------------------------------

def order_anomalies(raw) -> DataFrame:
    o = S.stg_orders(raw["order_headers"])
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    wide = o.agg(
        F.count_if((F.col("order_status") == "delivered") & delivered.isNull()).alias("delivered_without_timestamp"),
        F.count_if(delivered < purchase).alias("delivery_before_purchase"),
        F.count_if(F.col("order_estimated_delivery_date") < purchase).alias("estimate_before_purchase"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_orders"),
    )
    return _rows("order", wide, ["delivered_without_timestamp", "delivery_before_purchase",
                                 "estimate_before_purchase", "duplicate_orders"])


# -- reviews --------------------------------------------------------------------

def review_anomalies(raw) -> DataFrame:
    reviews = raw["order_reviews"]
    r = reviews.select(
        "review_id", "order_id", "review_score",
        parse_source_ts("review_creation_date", reviews.schema["review_creation_date"].dataType)
        .alias("review_creation_date"),
    )
    nulls = r.agg(F.count_if(F.col("review_score").isNull()).alias("null_review_scores"))
    o = S.stg_orders(raw["order_headers"]).select("order_id", "order_purchase_timestamp")
    before = _count(r.select("order_id", "review_creation_date").join(o, "order_id").filter(
        F.col("review_creation_date") < F.col("order_purchase_timestamp")), "review_before_purchase")
    multi = _count(r.filter(F.col("review_id").isNotNull()).groupBy("order_id")
                   .agg(F.count_distinct("review_id").alias("n")).filter(F.col("n") > 1), "multi_review_orders")
    wide = _side_by_side(nulls, before, multi)
    return _rows("review", wide, ["null_review_scores", "review_before_purchase", "multi_review_orders"])


# -- products -------------------------------------------------------------------

def product_anomalies(raw) -> DataFrame:
    p = raw["products"]
    w = F.col("product_weight_g")
    zero = (F.col("product_length_cm") == 0) | (F.col("product_height_cm") == 0) | (F.col("product_width_cm") == 0)
    wide = p.agg(
        F.count_if(w.isNull() | (w == 0)).alias("weightless_products"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("zero_dimension_products"),
    )
    return _rows("product", wide, ["weightless_products", "zero_dimension_products"])


# -- sellers --------------------------------------------------------------------

def seller_anomalies(raw) -> DataFrame:
    items = raw["order_items"]
    orphans = _missing_keys(items.select(F.col("seller_id").alias("_k")),
                            raw["sellers"].select(F.col("seller_id").alias("_k")), "orphan_sellers")
    single = _count(
        items.filter(F.col("seller_id").isNotNull()).groupBy("seller_id")
        .agg(F.count_distinct("order_id").alias("n")).filter(F.col("n") == 1), "single_order_sellers")
    return _rows("seller", _side_by_side(orphans, single), ["orphan_sellers", "single_order_sellers"])


# -- customers and geolocation --------------------------------------------------------

def customer_geo_anomalies(raw) -> DataFrame:
    customers = raw["customers"]
    orphans = _missing_keys(raw["order_headers"].select(F.col("customer_id").alias("_k")),
                            customers.select(F.col("customer_id").alias("_k")), "orphan_customers")
    surplus = customers.agg(
        (F.count_distinct("customer_id") - F.count_distinct("customer_unique_id")).alias("repeat_buyer_ids"))
    geo = raw["geolocation"].select(zip5("geolocation_zip_code_prefix").alias("_k"))
    cz = _missing_keys(customers.select(zip5("customer_zip_code_prefix").alias("_k")), geo,
                       "customer_zips_without_geo")
    sz = _missing_keys(raw["sellers"].select(zip5("seller_zip_code_prefix").alias("_k")), geo,
                       "seller_zips_without_geo")
    wide = _side_by_side(orphans, surplus, cz, sz)
    customer = _rows("customer", wide, ["orphan_customers", "repeat_buyer_ids"])
    geolocation = _rows("geolocation", wide, ["customer_zips_without_geo", "seller_zips_without_geo"])
    return customer.unionByName(geolocation)


def anomaly_report(raw) -> DataFrame:
    """All 21 anomaly counts with severity and category; never a gate."""
    parts = [payment_anomalies(raw), order_anomalies(raw), review_anomalies(raw), product_anomalies(raw),
             seller_anomalies(raw), customer_geo_anomalies(raw)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- the offending rows or keys behind each count -----------------------------------
# Each function returns what its check counts, for investigation; the report
# above counts the same conditions with fused aggregates instead.

def nonpositive_payments(raw) -> DataFrame:
    return raw["order_payments"].filter(F.col("payment_value") <= 0)


def large_payments(raw) -> DataFrame:
    return raw["order_payments"].filter(F.col("payment_value") > 5000)


def long_installments(raw) -> DataFrame:
    return raw["order_payments"].filter(F.col("payment_installments") > 12)


def orders_without_payment(raw) -> DataFrame:
    ids = raw["order_headers"].select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return ids.join(raw["order_payments"].select("order_id"), "order_id", "left_anti")


def many_payment_methods(raw) -> DataFrame:
    return raw["order_payments"].groupBy("order_id").agg(
        F.max("payment_sequential").alias("max_sequential")).filter(F.col("max_sequential") > 5)


def payment_mismatch(raw) -> DataFrame:
    paid = raw["order_payments"].groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    billed = raw["order_items"].groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("billed"))
    return paid.join(billed, "order_id").filter(F.abs(F.col("paid") - F.col("billed")) > 1)


def delivered_without_timestamp(raw) -> DataFrame:
    return S.stg_orders(raw["order_headers"]).filter(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())


def delivery_before_purchase(raw) -> DataFrame:
    return S.stg_orders(raw["order_headers"]).filter(
        F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))


def estimate_before_purchase(raw) -> DataFrame:
    return S.stg_orders(raw["order_headers"]).filter(
        F.col("order_estimated_delivery_date") < F.col("order_purchase_timestamp"))


def duplicate_orders(raw) -> DataFrame:
    """Order ids with more than one row, and how many rows beyond the first."""
    return raw["order_headers"].groupBy("order_id").count().filter(F.col("count") > 1).select(
        "order_id", (F.col("count") - 1).alias("extra_rows"))


def null_review_scores(raw) -> DataFrame:
    return raw["order_reviews"].filter(F.col("review_score").isNull())


def review_before_purchase(raw) -> DataFrame:
    reviews = raw["order_reviews"]
    created = parse_source_ts("review_creation_date", reviews.schema["review_creation_date"].dataType)
    o = S.stg_orders(raw["order_headers"]).select("order_id", "order_purchase_timestamp")
    return reviews.withColumn("_created", created).join(o, "order_id").filter(
        F.col("_created") < F.col("order_purchase_timestamp")).drop("_created")


def multi_review_orders(raw) -> DataFrame:
    return raw["order_reviews"].filter(F.col("review_id").isNotNull()).groupBy("order_id").agg(
        F.count_distinct("review_id").alias("reviews")).filter(F.col("reviews") > 1)


def weightless_products(raw) -> DataFrame:
    w = F.col("product_weight_g")
    return raw["products"].filter(w.isNull() | (w == 0))


def zero_dimension_products(raw) -> DataFrame:
    return raw["products"].filter(
        (F.col("product_length_cm") == 0) | (F.col("product_height_cm") == 0) | (F.col("product_width_cm") == 0))


def orphan_sellers(raw) -> DataFrame:
    ids = raw["order_items"].select("seller_id").filter(F.col("seller_id").isNotNull()).distinct()
    return ids.join(raw["sellers"].select("seller_id"), "seller_id", "left_anti")


def single_order_sellers(raw) -> DataFrame:
    return raw["order_items"].filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders")).filter(F.col("orders") == 1)


def orphan_customers(raw) -> DataFrame:
    ids = raw["order_headers"].select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return ids.join(raw["customers"].select("customer_id"), "customer_id", "left_anti")


def repeat_buyer_ids(raw) -> DataFrame:
    """One row: surplus customer ids (distinct ids minus distinct persons)."""
    return raw["customers"].agg(
        (F.count_distinct("customer_id") - F.count_distinct("customer_unique_id")).alias("surplus_ids"))


def _zips_without_geo(raw, table: str, column: str) -> DataFrame:
    zips = raw[table].select(zip5(column).alias("zip_code")).filter(F.col("zip_code").isNotNull()).distinct()
    geo = raw["geolocation"].select(zip5("geolocation_zip_code_prefix").alias("zip_code"))
    return zips.join(geo, "zip_code", "left_anti")


def customer_zips_without_geo(raw) -> DataFrame:
    return _zips_without_geo(raw, "customers", "customer_zip_code_prefix")


def seller_zips_without_geo(raw) -> DataFrame:
    return _zips_without_geo(raw, "sellers", "seller_zip_code_prefix")


# What names a record of each check: columns of its rows above, joined by '/'.
RECORD_KEYS = {
    nonpositive_payments: ("order_id", "payment_sequential"),
    large_payments: ("order_id", "payment_sequential"),
    long_installments: ("order_id", "payment_sequential"),
    orders_without_payment: ("order_id",),
    many_payment_methods: ("order_id",),
    payment_mismatch: ("order_id",),
    delivered_without_timestamp: ("order_id",),
    delivery_before_purchase: ("order_id",),
    estimate_before_purchase: ("order_id",),
    duplicate_orders: ("order_id",),
    null_review_scores: ("review_id", "order_id"),
    review_before_purchase: ("review_id", "order_id"),
    multi_review_orders: ("order_id",),
    weightless_products: ("product_id",),
    zero_dimension_products: ("product_id",),
    orphan_sellers: ("seller_id",),
    single_order_sellers: ("seller_id",),
    orphan_customers: ("customer_id",),
    customer_zips_without_geo: ("zip_code",),
    seller_zips_without_geo: ("zip_code",),
}


def anomaly_records(raw) -> DataFrame:
    """Every record behind the counts of ``anomaly_report``: ``check, severity, record_id``.

    There is one row for each thing that a check counts, so a repeated order id
    comes once for every row beyond its first. Surplus ids of repeat buyers are
    no single records and left out.
    """
    parts = []
    for check, keys in RECORD_KEYS.items():
        rows = check(raw)
        if check is duplicate_orders:
            rows = rows.select(F.explode(F.array_repeat("order_id", F.col("extra_rows").cast("int"))).alias("order_id"))
        parts.append(rows.select(F.lit(check.__name__).alias("check"), F.concat_ws("/", *keys).alias("record_id")))
    found = stored(reduce(DataFrame.unionByName, parts))
    levels = found.groupBy("check").agg(severity(F.count(F.lit(1))).alias("severity"))
    return found.join(F.broadcast(levels), "check").select("check", "severity", "record_id")  # one row for each check
