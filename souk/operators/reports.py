"""Report datasets built on the marts: dashboard tiles, grids, benchmarks and
the notebook's analyses.

Every function takes a model ``m`` (anything with the star-schema and mart
tables as attributes, such as ``souk.plans.model.Model``) and returns one
flat DataFrame. Per-row work is a grouped aggregate; windows only run over
results that are already aggregated to states, segments, tiers, months or
categories, whose size does not grow with the order history.

Two deliberate repetitions follow the dashboards they feed:

* joining valid reviews repeats a sold line once per valid review of its
  order, so revenue and means computed over those rows are weighted by the
  review count, and the "order value" there is a mean line price;
* joining RFM scores to customers on the person repeats a person once per
  customer id they used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import (
    MISSING_MARK, half_up, money_mean, month_start, region_of, shown_or_mark, title_case, to_units,
)
from souk.functions.constants import HEALTH_TIERS, SALES_BUCKETS, TREND_STATUSES

DELIVERED = "delivered"


# -- shared row sets ----------------------------------------------------------

def sold_rows(fact_orders: DataFrame, excluded_orders: Sequence[str] = ()) -> DataFrame:
    """Delivered order lines whose order is not in ``excluded_orders``."""
    sold = fact_orders.filter(F.col("order_status") == DELIVERED)
    if excluded_orders:
        sold = sold.filter(~F.col("order_id").isin(*excluded_orders))
    return sold


def with_valid_reviews(rows: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Left-join each row to the reviews of its order created on or after the
    purchase's calendar day (adds ``review_score``; NULL without one)."""
    r = fact_reviews.select(
        F.col("order_id").alias("_r_order"),
        F.to_date("review_creation_date").alias("_r_day"),
        "review_score",
    )
    cond = (rows["order_id"] == r["_r_order"]) & (r["_r_day"] >= F.to_date(rows["order_purchase_timestamp"]))
    return rows.join(r, cond, "left").drop("_r_order", "_r_day")


def _sum_price(c: str = "price") -> Column:
    return F.sum(c)


def _round0(total: Column) -> Column:
    """A decimal total rounded half up to a whole number, as a double."""
    return F.round(total, 0).cast("double")


def _mean_tenths(c: str) -> Column:
    """Exact mean of a one-place figure, rounded half up to one place."""
    return half_up(F.sum(to_units(c, 1)), F.count(c) * 10, 1)


def _customers_per_state(m) -> DataFrame:
    return m.dim_customers.groupBy("state").agg(F.count_distinct("customer_unique_id").alias("customers"))


def _sellers_per_state(m) -> DataFrame:
    return m.dim_sellers.groupBy("state").agg(F.count_distinct("seller_id").alias("sellers"))


def _supply(m, min_customers: int) -> DataFrame:
    """Persons, sellers and persons per seller for states with enough persons."""
    c = _customers_per_state(m).filter(F.col("customers") >= min_customers)
    s = _sellers_per_state(m)
    return c.join(s, "state", "left").select(
        "state", "customers",
        F.coalesce("sellers", F.lit(0)).cast("long").alias("sellers"),
        half_up("customers", F.col("sellers"), 0).alias("customer_per_seller"),
    )


def _ols(y: str, x: str) -> tuple[Column, Column]:
    """Least-squares slope and intercept; NULL with fewer than two distinct x."""
    ok = F.count_distinct(x) >= 2
    return (F.when(ok, F.regr_slope(y, x)), F.when(ok, F.regr_intercept(y, x)))


# -- headline figures ---------------------------------------------------------

def kpi_overview(m, excluded_orders: Sequence[str] = ()) -> DataFrame:
    """Orders, persons, revenue, mean line price, late % and mean review over
    sold lines joined to customers, repeated once per valid review.

    Lines and reviews are summed up per order first and then weighted by each
    other's number, so no line is really repeated.
    """
    day = F.to_date("order_purchase_timestamp")
    orders = sold_rows(m.fact_orders, excluded_orders).join(
        m.dim_customers.select("customer_id", "customer_unique_id"), "customer_id",
    ).groupBy("order_id", "customer_unique_id", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if("is_late").alias("_late"),
        F.sum("price").alias("_price"), F.count("price").alias("_prices"))
    reviews = m.fact_reviews.groupBy("order_id", F.to_date("review_creation_date").alias("_created")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_score"), F.count("review_score").alias("_scores"))
    valid = orders.select("order_id", "_day").distinct().join(reviews, "order_id").where("_created >= _day").groupBy("order_id", "_day").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_score", "_scores")])
    times = F.coalesce("_n", F.lit(1))
    price, prices = F.sum(F.col("_price") * times), F.sum(F.col("_prices") * times)
    return orders.join(valid, ["order_id", "_day"], "left").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        _round0(price).alias("total_revenue"),
        money_mean(price, prices, 2).alias("avg_order_value"),
        half_up(F.sum(F.col("_late") * times) * 100, F.sum(F.col("_lines") * times), 1).alias("late_pct"),
        half_up(F.sum(F.col("_score") * F.col("_lines")), F.sum(F.col("_scores") * F.col("_lines")), 2).alias("avg_review_score"),
    )


def approx_kpi_distinct_counts(m, excluded_orders: Sequence[str] = (), rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct sold orders and persons.

    Each estimate is a fixed-size sketch merged across tasks, so the figures
    cost one pass with no distinct shuffle; ``rsd`` 0.005 keeps the standard
    error near 0.5%.
    """
    sold = sold_rows(m.fact_orders, excluded_orders).join(
        m.dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
    return sold.agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("total_orders_est"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("unique_customers_est"),
    )


def repeat_purchase_rate(m) -> DataFrame:
    """Share of summarised persons with more than one delivered order."""
    return m.customer_summary.agg(
        half_up(F.count_if(F.col("total_orders") > 1) * 100, F.count(F.lit(1)), 1).alias("repeat_purchase_pct")
    )


def monthly_sales(m, excluded_orders: Sequence[str] = ()) -> DataFrame:
    """Per purchase month ('yyyy-MM'): orders, line revenue and mean review."""
    rows = with_valid_reviews(sold_rows(m.fact_orders, excluded_orders), m.fact_reviews)
    return rows.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        _round0(F.sum("price")).alias("revenue"),
        half_up(F.sum("review_score"), F.count("review_score"), 2).alias("avg_review"),
    ).orderBy("month")


def monthly_seller_activity(m, excluded_orders: Sequence[str] = ()) -> DataFrame:
    """Per purchase month: active sellers, mean review and late share."""
    rows = with_valid_reviews(sold_rows(m.fact_orders, excluded_orders), m.fact_reviews)
    return rows.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count_distinct("seller_id").alias("active_sellers"),
        half_up(F.sum("review_score"), F.count("review_score"), 2).alias("avg_review_score"),
        half_up(F.count_if("is_late") * 100, F.count(F.lit(1)), 1).alias("late_delivery_pct"),
    ).orderBy("month")


# -- states -------------------------------------------------------------------

def state_scorecard(m, min_customers: int = 100, excluded_orders: Sequence[str] = (),
                    state_lookup: Mapping[str, tuple[str, float, float]] | None = None) -> DataFrame:
    """Per customer state with at least ``min_customers`` persons: demand,
    seller supply, delivery, freight, lateness, reviews, seller health and
    one-order churn. ``state_lookup`` gives states, by code, their name and
    their latitude and longitude on a map; others show their code and zeros."""
    supply = _supply(m, min_customers)
    dc = m.dim_customers.select("customer_id", F.col("state").alias("_state"))
    sold = sold_rows(m.fact_orders, excluded_orders).filter(F.col("delivery_days").isNotNull()).join(
        dc, "customer_id")
    rows = with_valid_reviews(sold, m.fact_reviews)
    delivery = rows.groupBy(F.col("_state").alias("state")).agg(
        F.count_distinct("order_id").alias("orders"),
        half_up(F.sum("delivery_days"), F.count("delivery_days"), 1).alias("avg_delivery_days"),
        money_mean(F.sum("freight_value"), F.count("freight_value"), 2).alias("avg_freight"),
        half_up(F.count_if("is_late") * 100, F.count(F.lit(1)), 1).alias("late_pct"),
        half_up(F.sum("review_score"), F.count("review_score"), 2).alias("avg_review_score"),
    )
    health = (
        m.seller_health.select("seller_id", "health_score")
        .join(m.dim_sellers.select("seller_id", "state"), "seller_id")
        .groupBy("state").agg(_mean_tenths("health_score").alias("avg_health_score"))
    )
    churn = m.customer_summary.groupBy("state").agg(
        half_up(F.count_if(F.col("total_orders") == 1) * 100, F.count(F.lit(1)), 1).alias("churn_rate_pct")
    )
    out = supply.join(delivery, "state", "left").join(health, "state", "left").join(churn, "state", "left")
    places = m.fact_orders.sparkSession.createDataFrame(
        [(code, *place) for code, place in (state_lookup or {}).items()], "state string, _name string, _lat double, _lng double")
    out = out.join(F.broadcast(places), "state", "left")
    return out.select(
        "state",
        F.coalesce("_name", "state").alias("name"),
        F.coalesce("_lat", F.lit(0.0)).alias("lat"),
        F.coalesce("_lng", F.lit(0.0)).alias("lng"),
        "customers", "sellers", "customer_per_seller", "orders", "avg_delivery_days", "avg_freight",
        "late_pct", "avg_review_score", "avg_health_score", "churn_rate_pct",
    ).orderBy(F.col("customers").desc(), "state")


def state_supply_gap(m, min_customers: int = 100, top: int | None = None,
                     excluded_orders: Sequence[str] = ()) -> DataFrame:
    """Persons per seller, delivery days and freight per state (no review
    join), with the region; highest ratio first."""
    supply = _supply(m, min_customers)
    dc = m.dim_customers.select("customer_id", F.col("state").alias("_state"))
    sold = sold_rows(m.fact_orders, excluded_orders).filter(F.col("delivery_days").isNotNull()).join(
        dc, "customer_id")
    delivery = sold.groupBy(F.col("_state").alias("state")).agg(
        half_up(F.sum("delivery_days"), F.count("delivery_days"), 1).alias("avg_delivery_days"),
        money_mean(F.sum("freight_value"), F.count("freight_value"), 2).alias("avg_freight"),
    )
    out = supply.join(delivery, "state", "left").select(
        "state", region_of("state").alias("region"), "customers", "sellers", "customer_per_seller",
        "avg_delivery_days", "avg_freight",
    ).orderBy(F.col("customer_per_seller").desc_nulls_last(), "state")
    return out.limit(top) if top is not None else out


def supply_gap_trend(m) -> DataFrame:
    """Least-squares lines of freight and of delivery days on persons per
    seller, over states with every figure present."""
    g = state_supply_gap(m).dropna(subset=["customer_per_seller", "avg_freight", "avg_delivery_days", "region"])
    rows = []
    for metric in ("avg_freight", "avg_delivery_days"):
        slope, intercept = _ols(metric, "customer_per_seller")
        rows.append(g.agg(
            F.lit(metric).alias("metric"), slope.alias("slope"), intercept.alias("intercept"),
            F.count(F.lit(1)).alias("n"),
        ))
    return rows[0].unionByName(rows[1])


def rfm_by_state(m) -> DataFrame:
    """RFM segment counts and shares per state (a person counts once per
    customer id used) with the state's at-risk-or-lost share."""
    j = m.rfm_scores.select("customer_unique_id", "rfm_segment").join(
        m.dim_customers.select("customer_unique_id", "state"), "customer_unique_id")
    cells = j.groupBy("state", "rfm_segment").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("state")
    total = F.sum("customers").over(w)
    at_risk = F.sum(F.when(F.col("rfm_segment").isin("at_risk", "lost"), F.col("customers")).otherwise(0)).over(w)
    return cells.select(
        "state", "rfm_segment", "customers", total.alias("state_total"), at_risk.alias("_at_risk"),
    ).select(
        "state", "rfm_segment", "customers", "state_total",
        half_up(F.col("customers") * 100, "state_total", 1).alias("share_pct"),
        half_up(F.col("_at_risk") * 100, "state_total", 1).alias("at_risk_pct"),
    )


def seller_tiers_by_state(m) -> DataFrame:
    """Health tier counts per seller state with the critical-or-at-risk share."""
    j = m.seller_health.select("seller_id", "health_tier").join(
        m.dim_sellers.select("seller_id", "state"), "seller_id")
    cells = j.groupBy("state", "health_tier").agg(F.count(F.lit(1)).alias("sellers"))
    w = Window.partitionBy("state")
    total = F.sum("sellers").over(w)
    bad = F.sum(F.when(F.col("health_tier").isin("critical", "at_risk"), F.col("sellers")).otherwise(0)).over(w)
    return cells.select("state", "health_tier", "sellers", total.alias("state_total"), bad.alias("_bad")).select(
        "state", "health_tier", "sellers", "state_total",
        half_up(F.col("_bad") * 100, "state_total", 1).alias("critical_pct"),
    )


def state_metric_index(m) -> DataFrame:
    """Min-max scaled state metrics (0..1; 0.5 when all values are equal)."""
    sc = state_scorecard(m)
    at_risk = rfm_by_state(m).groupBy("state").agg(F.first("at_risk_pct").alias("rfm_at_risk_pct"))
    wide = sc.join(at_risk, "state", "left").select(
        "state",
        F.col("customers").cast("double").alias("customers"),
        "late_pct", "avg_review_score", "customer_per_seller", "rfm_at_risk_pct", "avg_health_score",
    )
    long = wide.unpivot("state", ["customers", "late_pct", "avg_review_score", "customer_per_seller",
                                  "rfm_at_risk_pct", "avg_health_score"], "metric", "value").filter(
        F.col("value").isNotNull())
    w = Window.partitionBy("metric")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    return long.select(
        "state", "metric", "value",
        F.when(hi == lo, F.lit(0.5)).otherwise((F.col("value") - lo) / (hi - lo)).alias("scaled"),
    )


# -- RFM and campaigns -------------------------------------------------------------

def rfm_segment_summary(m) -> DataFrame:
    """Per RFM segment: persons, mean spend, recency and score, and how many
    have a campaign; best mean score first."""
    r = m.rfm_scores
    return r.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_mean(F.sum("monetary"), F.count("monetary"), 2).alias("avg_spend"),
        half_up(F.sum("recency_days"), F.count("recency_days"), 0).alias("avg_recency_days"),
        half_up(F.sum(to_units("rfm_score", 2)), F.count("rfm_score") * 100, 2).alias("avg_rfm_score"),
        F.count("campaign_type").alias("actionable"),
        F.avg(to_units("rfm_score", 2)).alias("_exact_score"),
    ).orderBy(F.col("_exact_score").desc(), "rfm_segment").drop("_exact_score")


def campaign_summary(m) -> DataFrame:
    """Persons and mean spend per campaign type; largest first."""
    return m.rfm_scores.filter(F.col("campaign_type").isNotNull()).groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("customers"),
        money_mean(F.sum("monetary"), F.count("monetary"), 2).alias("avg_spend"),
    ).orderBy(F.col("customers").desc(), "campaign_type")


def winback_share(m) -> DataFrame:
    """Persons in the at-risk or lost segments, and their share."""
    return m.rfm_scores.agg(
        F.count_if(F.col("rfm_segment").isin("at_risk", "lost")).alias("winback_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    ).withColumn("winback_pct", half_up(F.col("winback_customers") * 100, "total_customers", 1))


CAMPAIGN_LIST_COLUMNS = (
    "customer_unique_id", "zip_code", "city", "state", "rfm_segment", "campaign_type", "recency_days",
    "frequency", "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score",
    "cohort_month",
)


def campaign_customer_list(m, segments: Sequence[str] = ("at_risk", "lost"), display: bool = False) -> DataFrame:
    """Address and RFM values of persons in ``segments``, once per customer id
    they used; by segment, then spend descending. With ``display``, cities are
    title-cased and a missing zip or city shows as a dash."""
    r = m.rfm_scores.filter(F.col("rfm_segment").isin(*segments))
    j = r.join(m.dim_customers.select("customer_unique_id", "zip_code", "city", "state"), "customer_unique_id")
    zip_code, city = F.col("zip_code"), F.col("city")
    if display:
        zip_code = shown_or_mark("zip_code")
        city = F.when(F.col("city").isNull() | (F.col("city") == ""), F.lit(MISSING_MARK)).otherwise(
            title_case("city"))
    return j.select(
        "customer_unique_id", zip_code.alias("zip_code"), city.alias("city"), "state", "rfm_segment",
        "campaign_type", "recency_days",
        "frequency", F.col("monetary").cast("double").alias("monetary"), "recency_score", "frequency_score",
        "monetary_score", "rfm_score", F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
    ).orderBy("rfm_segment", F.col("monetary").desc(), "customer_unique_id")


def filter_customers(customer_list: DataFrame, segment: str = "at_risk", state: str | None = None) -> DataFrame:
    """One segment of the campaign list, optionally one state (exact match)."""
    out = customer_list.filter(F.col("rfm_segment") == segment)
    if state is not None:
        out = out.filter(F.col("state") == state)
    return out


# -- cohorts ------------------------------------------------------------------------

def cohort_matrix(m) -> DataFrame:
    """Cohort × month-offset grid of retention (1 place); missing cells NULL."""
    cr = m.cohort_retention
    max_offset = cr.agg(F.max("months_since_first")).scalar()
    grid = cr.select("cohort_month").distinct().select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0).cast("long"), max_offset.cast("long"))).alias("months_since_first"),
    )
    cells = cr.select("cohort_month", "months_since_first", "retention_rate_pct")
    return grid.join(cells, ["cohort_month", "months_since_first"], "left").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
        "months_since_first",
        half_up(to_units("retention_rate_pct", 2), F.lit(100), 1).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since_first")


def retention_drop(m) -> DataFrame:
    """Plain mean retention at offsets 1 and 2, and the drop between them."""
    cr = m.cohort_retention
    off = F.col("months_since_first")
    return cr.agg(
        F.avg(F.when(off == 1, F.col("retention_rate_pct"))).alias("month1_avg"),
        F.avg(F.when(off == 2, F.col("retention_rate_pct"))).alias("month2_avg"),
    ).withColumn("drop_pp", F.col("month1_avg") - F.col("month2_avg"))


# -- categories ---------------------------------------------------------------------

def first_sold_row(rows: DataFrame, *payload: str) -> DataFrame:
    """Per person, the payload of their first row by purchase time, order id
    and line number, as one partial aggregate (no per-person sort)."""
    first = F.min(F.struct(
        F.col("order_purchase_timestamp").alias("_t"), F.col("order_id").alias("_o"),
        F.col("order_item_id").alias("_i"), *[F.col(p) for p in payload],
    )).alias("_first")
    return rows.groupBy("customer_unique_id").agg(first).select(
        "customer_unique_id", *[F.col(f"_first.{p}").alias(p) for p in payload])


def category_repeat_rate(m, min_cohort: int = 50, top: int | None = None,
                         excluded_orders: Sequence[str] = (), display: bool = False) -> DataFrame:
    """Repeat-purchase rate of persons grouped by the category of their first
    sold line that has a category. With ``display``, category names show
    underscores as spaces, title-cased."""
    sold = (
        sold_rows(m.fact_orders, excluded_orders)
        .join(m.dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(m.dim_products.select("product_id", F.col("product_category_name_english").alias("category"))
              .filter(F.col("category").isNotNull()), "product_id")
    )
    first = first_sold_row(sold, "category")
    cs = m.customer_summary.select("customer_unique_id", "total_orders")
    out = first.join(cs, "customer_unique_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("total_orders") > 1).alias("returned"),
    ).filter(F.col("cohort_size") >= min_cohort).withColumn(
        "return_rate_pct", half_up(F.col("returned") * 100, "cohort_size", 1)
    ).orderBy(F.col("return_rate_pct").desc(), "category")
    out = out.limit(top) if top is not None else out
    if display:
        out = out.withColumn("category", title_case(F.regexp_replace("category", "_", " ")))
    return out


def category_repeat_benchmark(m, top_n: int = 20) -> DataFrame:
    """Each category's return rate against the pooled rate and the plain mean
    of the top ``top_n`` rates."""
    c = category_repeat_rate(m)
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("return_rate_pct").desc(), "category"))
    ranked = c.select("category", "return_rate_pct", "returned", "cohort_size", rank.alias("_rank"))
    pooled = 100.0 * F.sum("returned").over(everything) / F.sum("cohort_size").over(everything)
    top_mean = F.avg(F.when(F.col("_rank") <= top_n, F.col("return_rate_pct"))).over(everything)
    return ranked.select(
        "category", "return_rate_pct", pooled.alias("pooled_rate_pct"), top_mean.alias("top20_mean_pct"),
    ).withColumn("above_pooled", F.col("return_rate_pct") > F.col("pooled_rate_pct"))


def category_revenue(m, excluded_orders: Sequence[str] = ()) -> DataFrame:
    """Distinct sold orders and line revenue per category; largest first."""
    sold = sold_rows(m.fact_orders, excluded_orders).join(
        m.dim_products.select("product_id", F.col("product_category_name_english").alias("category"))
        .filter(F.col("category").isNotNull()), "product_id")
    return sold.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count"),
        _round0(F.sum("price")).alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc(), "category")


def category_opportunity(m) -> DataFrame:
    """Categories earning above the median category and retaining buyers
    above the pooled rate, both strictly."""
    rev = category_revenue(m)
    rate = category_repeat_rate(m)
    pooled = rate.agg(100.0 * F.sum("returned") / F.sum("cohort_size")).scalar()
    everything = Window.partitionBy()
    j = rev.join(rate, "category").select(
        "category", "total_revenue", "order_count", "cohort_size", "return_rate_pct",
        F.median("total_revenue").over(everything).alias("median_revenue"),
    )
    return j.select(
        "category", "total_revenue", "order_count", "cohort_size", "return_rate_pct", "median_revenue",
        ((F.col("total_revenue") > F.col("median_revenue"))
         & (F.col("return_rate_pct") > pooled)).alias("opportunity"),
    )


# -- first orders and churn -----------------------------------------------------------

def first_order_churn(m, min_customers: int = 100, excluded_orders: Sequence[str] = ()) -> DataFrame:
    """Per state of each person's first sold line: persons, late %, mean
    freight and one-order churn %, with the region."""
    sold = sold_rows(m.fact_orders, excluded_orders).join(
        m.dim_customers.select("customer_id", "customer_unique_id", "state"), "customer_id")
    first = first_sold_row(sold, "state", "is_late", "freight_value")
    cs = m.customer_summary.select("customer_unique_id", "total_orders")
    return first.join(cs, "customer_unique_id").groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("is_late").alias("_late"),
        F.sum("freight_value").alias("_freight"),
        F.count("freight_value").alias("_nf"),
        F.count_if(F.col("total_orders") == 1).alias("_one"),
    ).filter(F.col("customers") >= min_customers).select(
        "state", region_of("state").alias("region"), "customers",
        half_up(F.col("_late") * 100, "customers", 1).alias("late_rate_pct"),
        money_mean("_freight", "_nf", 2).alias("avg_freight_first_order"),
        half_up(F.col("_one") * 100, "customers", 1).alias("churn_rate_pct"),
    ).orderBy(F.col("late_rate_pct").desc(), "state")


def churn_driver_trend(m, weak_below: float = 0.1) -> DataFrame:
    """Lines of churn on first-order lateness and on first-order freight,
    labelled 'weak/no' when the absolute slope is below ``weak_below``."""
    f = first_order_churn(m)
    rows = []
    for driver in ("late_rate_pct", "avg_freight_first_order"):
        slope, intercept = _ols("churn_rate_pct", driver)
        rows.append(f.agg(F.lit(driver).alias("driver"), slope.alias("slope"), intercept.alias("intercept"),
                          F.count(F.lit(1)).alias("n")))
    out = rows[0].unionByName(rows[1])
    return out.withColumn(
        "strength",
        F.when(F.col("slope").isNull(), F.lit(None).cast("string"))
        .when(F.abs("slope") < weak_below, "weak/no").otherwise("meaningful"),
    )


# -- sellers --------------------------------------------------------------------------

SELLER_LIST_COLUMNS = (
    "seller_id", "zip_code", "state", "city", "total_orders", "avg_review_score", "on_time_rate_pct",
    "health_score", "health_tier", "recent_health_score", "score_delta", "trend_status",
    "intervention_reason",
)


def seller_intervention_list(m, display: bool = False) -> DataFrame:
    """Every current seller with its health figures: declining first, then
    inactive, then the rest; lowest score first within each. With
    ``display``, ids are cut to 12 characters and an ellipsis, cities are
    title-cased, and a missing zip or city shows as a dash."""
    j = m.seller_health.join(m.dim_sellers.select("seller_id", "zip_code"), "seller_id")
    order = F.when(F.col("trend_status") == "declining", 0).when(F.col("trend_status") == "inactive", 1).otherwise(2)
    out = j.select(*SELLER_LIST_COLUMNS).orderBy(order, "health_score", "seller_id")
    if display:
        out = out.withColumns({
            "seller_id": F.concat(F.substring("seller_id", 1, 12), F.lit("…")),
            "zip_code": shown_or_mark("zip_code"),
            "city": F.when(F.col("city").isNull() | (F.col("city") == ""), F.lit(MISSING_MARK)).otherwise(
                title_case("city")),
        })
    return out


def filter_sellers(seller_list: DataFrame, mode: str = "interventions", state: str | None = None,
                   intervention_trend: str = "all", tier: str | None = None, trend: str | None = None,
                   score_min: float | None = None, score_max: float | None = None) -> DataFrame:
    """The dashboard's seller cross-filters (exact, case-sensitive matching)."""
    out = seller_list
    if mode == "all" and state is not None:
        out = out.filter(F.col("state") == state)
    else:
        out = out.filter(F.col("intervention_reason").isNotNull())
        if state is not None:
            out = out.filter(F.col("state") == state)
        if intervention_trend != "all":
            out = out.filter(F.col("trend_status") == intervention_trend)
    if tier is not None:
        out = out.filter(F.col("health_tier") == tier)
    if trend is not None:
        out = out.filter(F.col("trend_status") == trend)
    if score_min is not None:
        out = out.filter(F.col("health_score") >= score_min)
    if score_max is not None:
        out = out.filter(F.col("health_score") <= score_max)
    return out


def seller_health_summary(m) -> DataFrame:
    """Sellers, mean score and mean order count per tier and trend."""
    return m.seller_health.groupBy("health_tier", "trend_status").agg(
        F.count(F.lit(1)).alias("sellers"),
        _mean_tenths("health_score").alias("avg_score"),
        half_up(F.sum("total_orders"), F.count("total_orders"), 1).alias("avg_orders"),
    ).orderBy(F.col("avg_score").desc(), "trend_status", "health_tier")


def seller_status_shares(m) -> DataFrame:
    """Counts and shares for every tier and trend label, absent labels as 0."""
    sh = m.seller_health
    spark = sh.sparkSession
    labels = spark.createDataFrame(
        [("tier", t, i) for i, t in enumerate(HEALTH_TIERS)]
        + [("trend", t, 10 + i) for i, t in enumerate(TREND_STATUSES)],
        "dimension string, label string, _pos int",
    )
    long = sh.select(
        F.col("health_tier").alias("tier"), F.col("trend_status").alias("trend")
    ).unpivot([], ["tier", "trend"], "dimension", "label")
    counts = long.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("_n"))
    total = sh.agg(F.count(F.lit(1))).scalar()
    return F.broadcast(labels).join(counts, ["dimension", "label"], "left").select(
        "dimension", "label", "_pos",
        F.coalesce("_n", F.lit(0)).cast("long").alias("sellers"),
    ).select(
        "dimension", "label", "sellers",
        F.coalesce(half_up(F.col("sellers") * 100, total, 1), F.lit(0.0)).alias("share_pct"), "_pos",
    ).orderBy("_pos").drop("_pos")


def seller_kpis(m) -> DataFrame:
    """Sellers, mean score, sellers with a reason and sellers not stable."""
    sh = m.seller_health
    return sh.agg(
        F.count(F.lit(1)).alias("total_sellers"),
        _mean_tenths("health_score").alias("avg_health_score"),
        F.count("intervention_reason").alias("need_intervention"),
        F.count_if(F.col("trend_status") != "stable").alias("not_stable"),
    ).withColumn("not_stable_pct", half_up(F.col("not_stable") * 100, "total_sellers", 1))


def health_histogram(m, bins: int = 20, bounds: tuple[float, float] | None = (0.0, 100.0)) -> DataFrame:
    """Seller health scores in ``bins`` equal bins, empty bins kept. With
    ``bounds=None`` the bins span the observed range."""
    sh = m.seller_health.filter(F.col("health_score").isNotNull())
    spark = sh.sparkSession
    if bounds is not None:
        lo, hi = F.lit(float(bounds[0])), F.lit(float(bounds[1]))
    else:
        lo = sh.agg(F.min("health_score")).scalar()
        hi = sh.agg(F.max("health_score")).scalar()
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("health_score") - lo) / F.when(width > 0, width).otherwise(F.lit(1.0))),
                F.lit(bins - 1)).cast("long")
    counts = sh.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.range(bins).select(F.col("id").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).cast("double").alias("lower"),
        (lo + (F.col("bin") + 1) * width).cast("double").alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("sellers"),
    ).orderBy("bin")


def top_declining_sellers(m, k: int = 10) -> DataFrame:
    """The ``k`` declining sellers with the lowest score delta, ranked."""
    top = (
        m.seller_health.filter(F.col("trend_status") == "declining")
        .select("seller_id", "health_score", "recent_health_score", "score_delta", "total_orders")
        .orderBy("score_delta", "seller_id")
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy("score_delta", "seller_id")).cast("long")
    return top.select(rank.alias("rank"), "seller_id", "health_score", "recent_health_score",
                      "score_delta", "total_orders")


def seller_alerts(m) -> DataFrame:
    """Sellers whose trend is not stable; an empty result means no alert."""
    return m.seller_health.filter(F.col("trend_status") != "stable").select(
        "seller_id", "trend_status").orderBy("trend_status", "seller_id")


def seller_order_buckets(m) -> DataFrame:
    """Sellers by delivered order count (1, 2–5, 6–20, 21+) with shares."""
    n = m.fact_orders.filter(F.col("order_status") == DELIVERED).groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("n"))
    bucket = None
    pos = None
    for i, (label, lo, hi) in enumerate(SALES_BUCKETS):
        cond = (F.col("n") >= lo) if hi is None else F.col("n").between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
        pos = F.when(cond, i) if pos is None else pos.when(cond, i)
    cells = n.groupBy(bucket.alias("sales_bucket"), pos.alias("_pos")).agg(
        F.count(F.lit(1)).alias("seller_count"))
    total = F.sum("seller_count").over(Window.partitionBy())
    return cells.select(
        "sales_bucket", "seller_count", half_up(F.col("seller_count") * 100, total, 1).alias("pct"), "_pos",
    ).orderBy("_pos").drop("_pos")
