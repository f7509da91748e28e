"""Reference SQL for the datasets, written independently of the DataFrame
code, for tests that compare both over the same raw tables.

The statements target DuckDB with each raw table registered as a view under
its own name (``order_headers``, ``order_items``, ...). Rounding is done on
integers (half up, exact), timestamps are parsed from the source text with
the same rules as staging, and day differences count whole 24-hour periods.
"""

from __future__ import annotations


def _hu(num: str, den: str, places: int) -> str:
    """Exact half-up rounding of non-negative num/den to ``places``, as a double."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
            f"CAST((2 * CAST(({num}) AS HUGEINT) * {scale} + CAST(({den}) AS HUGEINT)) "
            f"// (2 * CAST(({den}) AS HUGEINT)) AS DOUBLE) / {scale} END)")


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def _zip(c: str) -> str:
    return (f"(CASE WHEN length(CAST({c} AS VARCHAR)) < 5 THEN lpad(CAST({c} AS VARCHAR), 5, '0') "
            f"ELSE CAST({c} AS VARCHAR) END)")


def _ts(c: str) -> str:
    return (
        f"COALESCE(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CAST("
        f"(CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({c}, 21, 2) AS INTEGER) * 60 + CAST(substr({c}, 24, 2) AS INTEGER)) AS BIGINT)) END)"
    )


_ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date")

STG = {
    "stg_orders": "SELECT order_id, customer_id, order_status, "
                  + ", ".join(f"{_ts(c)} AS {c}" for c in _ORDER_TIMES) + " FROM order_headers",
    "stg_order_items": "SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id, "
                       "CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date, "
                       "CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value "
                       "FROM order_items",
    "stg_order_payments": "SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type, "
                          "CAST(payment_installments AS BIGINT) AS payment_installments, "
                          "CAST(payment_value AS DECIMAL(18,2)) AS payment_value FROM order_payments",
    "stg_order_reviews": "SELECT DISTINCT review_id, order_id, CAST(review_score AS BIGINT) AS review_score, "
                         "review_comment_title, review_comment_message, "
                         "CAST(review_creation_date AS TIMESTAMP) AS review_creation_date, "
                         "CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp FROM order_reviews",
    "stg_customers": f"SELECT DISTINCT customer_id, customer_unique_id, {_zip('customer_zip_code_prefix')} AS zip_code, "
                     "customer_city AS city, customer_state AS state FROM customers",
    "stg_sellers": f"SELECT DISTINCT seller_id, {_zip('seller_zip_code_prefix')} AS zip_code, seller_city AS city, "
                   "seller_state AS state FROM sellers",
    "stg_geolocation": f"SELECT DISTINCT {_zip('geolocation_zip_code_prefix')} AS zip_code, "
                       "CAST(geolocation_lat AS DOUBLE) AS latitude, CAST(geolocation_lng AS DOUBLE) AS longitude, "
                       "geolocation_city AS city, geolocation_state AS state FROM geolocation",
    "stg_products": "SELECT DISTINCT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name) "
                    "AS product_category_name_english, CAST(product_name_lenght AS BIGINT) AS product_name_length, "
                    "CAST(product_description_lenght AS BIGINT) AS product_description_length, "
                    "CAST(product_photos_qty AS BIGINT) AS product_photos_qty, "
                    "CAST(product_weight_g AS BIGINT) AS product_weight_g, "
                    "CAST(product_length_cm AS BIGINT) AS product_length_cm, "
                    "CAST(product_height_cm AS BIGINT) AS product_height_cm, "
                    "CAST(product_width_cm AS BIGINT) AS product_width_cm "
                    "FROM products p LEFT JOIN category_translation t "
                    "ON p.product_category_name = t.product_category_name",
}

MODEL = {
    "geo_centroids": "SELECT zip_code, avg(latitude) AS latitude, avg(longitude) AS longitude "
                     "FROM stg_geolocation GROUP BY zip_code",
    "dim_customers": "SELECT c.customer_id, c.customer_unique_id, c.zip_code, c.city, c.state, g.latitude, g.longitude "
                     "FROM stg_customers c LEFT JOIN geo_centroids g ON c.zip_code = g.zip_code",
    "dim_products": "SELECT product_id, product_category_name_english, product_photos_qty, product_weight_g, "
                    "product_length_cm, product_height_cm, product_width_cm FROM stg_products",
    # Open seller versions are exactly the sellers of the latest extract.
    "dim_sellers": "SELECT e.seller_id, e.zip_code, e.city, e.state, g.latitude, g.longitude FROM ("
                   f"SELECT DISTINCT seller_id, {_zip('seller_zip_code_prefix')} AS zip_code, seller_city AS city, "
                   "seller_state AS state FROM seller_extracts "
                   "WHERE extracted_at = (SELECT max(extracted_at) FROM seller_extracts)) e "
                   "LEFT JOIN geo_centroids g ON e.zip_code = g.zip_code",
    "order_payment_totals": "SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_payment_value, "
                            "max(payment_installments) AS max_installments FROM stg_order_payments GROUP BY order_id",
    "fact_orders": "SELECT md5(i.order_id || '-' || CAST(i.order_item_id AS VARCHAR)) AS order_item_sk, "
                   "i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, o.order_status, "
                   "o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date, "
                   "o.order_delivered_customer_date, o.order_estimated_delivery_date, i.shipping_limit_date, "
                   "i.price, i.freight_value, t.total_payment_value, t.max_installments, "
                   "date_sub('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS delivery_days, "
                   "date_sub('day', o.order_purchase_timestamp, o.order_estimated_delivery_date) "
                   "AS estimated_delivery_days, "
                   "COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late "
                   "FROM stg_order_items i LEFT JOIN stg_orders o ON i.order_id = o.order_id "
                   "LEFT JOIN order_payment_totals t ON i.order_id = t.order_id",
    "fact_reviews": "SELECT r.review_id, r.order_id, o.customer_id, r.review_score, "
                    "CASE WHEN r.review_score >= 4 THEN 'positive' WHEN r.review_score = 3 THEN 'neutral' "
                    "ELSE 'negative' END AS sentiment, r.review_comment_title, r.review_comment_message, "
                    "r.review_creation_date, r.review_answer_timestamp "
                    "FROM stg_order_reviews r LEFT JOIN (SELECT order_id, customer_id FROM stg_orders) o "
                    "ON r.order_id = o.order_id",
    "analysis_date": "SELECT max(order_purchase_timestamp) + INTERVAL 24 HOUR AS analysis_date FROM fact_orders",
}


def _with(*names: str) -> str:
    """A WITH clause defining the staging and model layers in dependency order."""
    order = list(STG) + list(MODEL)
    parts = [f"{n} AS ({STG.get(n) or MODEL[n]})" for n in order if n in names]
    return "WITH " + ",\n".join(parts) + "\n"


_ALL_LAYERS = tuple(STG) + tuple(MODEL)


_SOLD_VALID = """,
sold AS (SELECT * FROM fact_orders WHERE order_status = 'delivered'),
rv AS (SELECT f.*, r.review_score AS rscore FROM sold f LEFT JOIN fact_reviews r
       ON f.order_id = r.order_id AND CAST(r.review_creation_date AS DATE) >= CAST(f.order_purchase_timestamp AS DATE))
"""

KPI_OVERVIEW_SQL = _with(*_ALL_LAYERS) + _SOLD_VALID + f""",
j AS (SELECT rv.*, c.customer_unique_id FROM rv JOIN dim_customers c ON rv.customer_id = c.customer_id)
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
       CAST(round(sum(price), 0) AS DOUBLE) AS total_revenue,
       {_hu(_cents('sum(price)'), 'count(price) * 100', 2)} AS avg_order_value,
       {_hu('count(*) FILTER (WHERE is_late) * 100', 'count(*)', 1)} AS late_pct,
       {_hu('sum(rscore)', 'count(rscore)', 2)} AS avg_review_score
FROM j
"""

MONTHLY_SALES_SQL = _with(*_ALL_LAYERS) + _SOLD_VALID + f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS orders,
       CAST(round(sum(price), 0) AS DOUBLE) AS revenue, {_hu('sum(rscore)', 'count(rscore)', 2)} AS avg_review
FROM rv GROUP BY 1 ORDER BY 1
"""

MONTHLY_SELLER_ACTIVITY_SQL = _with(*_ALL_LAYERS) + _SOLD_VALID + f"""
SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS month,
       count(DISTINCT seller_id) AS active_sellers, {_hu('sum(rscore)', 'count(rscore)', 2)} AS avg_review_score,
       {_hu('count(*) FILTER (WHERE is_late) * 100', 'count(*)', 1)} AS late_delivery_pct
FROM rv GROUP BY 1 ORDER BY 1
"""

CATEGORY_REVENUE_SQL = _with(*_ALL_LAYERS) + """
SELECT p.product_category_name_english AS category, count(DISTINCT f.order_id) AS order_count,
       CAST(round(sum(f.price), 0) AS DOUBLE) AS total_revenue
FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.order_status = 'delivered' AND p.product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC, category
"""

SELLER_ORDER_BUCKETS_SQL = _with(*_ALL_LAYERS) + f""",
n AS (SELECT seller_id, count(DISTINCT order_id) AS n FROM fact_orders WHERE order_status = 'delivered' GROUP BY 1),
b AS (SELECT CASE WHEN n = 1 THEN '1 (one-and-done)' WHEN n <= 5 THEN '2–5' WHEN n <= 20 THEN '6–20'
                  ELSE '21+' END AS sales_bucket, min(n) AS lo, count(*) AS seller_count FROM n GROUP BY 1)
SELECT sales_bucket, seller_count, {_hu('seller_count * 100', '(SELECT sum(seller_count) FROM b)', 1)} AS pct
FROM b ORDER BY lo
"""


def _sev(c: str) -> str:
    return f"CASE WHEN {c} > 1000 THEN 'High' WHEN {c} > 50 THEN 'Medium' ELSE 'Low' END"


def _anomaly_rows(category: str, pairs: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", CAST(({expr}) AS BIGINT) AS count, {_sev('(' + expr + ')')} AS severity, "
        f"'{category}' AS category" for name, expr in pairs)


PAYMENT_ANOMALIES_SQL = _anomaly_rows("payment", [
    ("nonpositive_payments", "SELECT count(*) FROM order_payments WHERE payment_value <= 0"),
    ("large_payments", "SELECT count(*) FROM order_payments WHERE payment_value > 5000"),
    ("long_installments", "SELECT count(*) FROM order_payments WHERE payment_installments > 12"),
    ("orders_without_payment", "SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers "
                               "WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_payments)"),
    ("many_payment_methods", "SELECT count(*) FROM (SELECT order_id FROM order_payments GROUP BY order_id "
                             "HAVING max(payment_sequential) > 5)"),
    ("payment_mismatch", "SELECT count(*) FROM (SELECT order_id, sum(payment_value) AS p FROM order_payments "
                         "GROUP BY 1) a JOIN (SELECT order_id, sum(price + freight_value) AS b FROM order_items "
                         "GROUP BY 1) b USING (order_id) WHERE abs(p - b) > 1"),
])

_OH = "(" + STG["stg_orders"] + ")"

ORDER_ANOMALIES_SQL = _anomaly_rows("order", [
    ("delivered_without_timestamp", f"SELECT count(*) FROM {_OH} WHERE order_status = 'delivered' "
                                    "AND order_delivered_customer_date IS NULL"),
    ("delivery_before_purchase", f"SELECT count(*) FROM {_OH} "
                                 "WHERE order_delivered_customer_date < order_purchase_timestamp"),
    ("estimate_before_purchase", f"SELECT count(*) FROM {_OH} "
                                 "WHERE order_estimated_delivery_date < order_purchase_timestamp"),
    ("duplicate_orders", "SELECT count(*) - count(DISTINCT order_id) FROM order_headers"),
])

REVIEW_ANOMALIES_SQL = _anomaly_rows("review", [
    ("null_review_scores", "SELECT count(*) FROM order_reviews WHERE review_score IS NULL"),
    ("review_before_purchase", f"SELECT count(*) FROM order_reviews r JOIN {_OH} o ON r.order_id = o.order_id "
                               "WHERE r.review_creation_date < o.order_purchase_timestamp"),
    ("multi_review_orders", "SELECT count(*) FROM (SELECT order_id FROM order_reviews GROUP BY order_id "
                            "HAVING count(DISTINCT review_id) > 1)"),
])

PRODUCT_ANOMALIES_SQL = _anomaly_rows("product", [
    ("weightless_products", "SELECT count(*) FROM products WHERE product_weight_g IS NULL OR product_weight_g = 0"),
    ("zero_dimension_products", "SELECT count(*) FROM products WHERE product_length_cm = 0 "
                                "OR product_height_cm = 0 OR product_width_cm = 0"),
])

SELLER_ANOMALIES_SQL = _anomaly_rows("seller", [
    ("orphan_sellers", "SELECT count(*) FROM (SELECT DISTINCT seller_id FROM order_items WHERE seller_id IS NOT NULL "
                       "EXCEPT SELECT seller_id FROM sellers)"),
    ("single_order_sellers", "SELECT count(*) FROM (SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL "
                             "GROUP BY 1 HAVING count(DISTINCT order_id) = 1)"),
])

CUSTOMER_GEO_ANOMALIES_SQL = _anomaly_rows("customer", [
    ("orphan_customers", "SELECT count(*) FROM (SELECT DISTINCT customer_id FROM order_headers "
                         "WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customers)"),
    ("repeat_buyer_ids", "SELECT count(DISTINCT customer_id) - count(DISTINCT customer_unique_id) FROM customers"),
]) + " UNION ALL " + _anomaly_rows("geolocation", [
    ("customer_zips_without_geo", f"SELECT count(*) FROM (SELECT DISTINCT {_zip('customer_zip_code_prefix')} "
                                  f"FROM customers EXCEPT SELECT {_zip('geolocation_zip_code_prefix')} FROM geolocation)"),
    ("seller_zips_without_geo", f"SELECT count(*) FROM (SELECT DISTINCT {_zip('seller_zip_code_prefix')} "
                                f"FROM sellers EXCEPT SELECT {_zip('geolocation_zip_code_prefix')} FROM geolocation)"),
])

ANOMALY_REPORT_SQL = " UNION ALL ".join([
    PAYMENT_ANOMALIES_SQL, ORDER_ANOMALIES_SQL, REVIEW_ANOMALIES_SQL, PRODUCT_ANOMALIES_SQL,
    SELLER_ANOMALIES_SQL, CUSTOMER_GEO_ANOMALIES_SQL,
])


def layer_sql(name: str) -> str:
    """A staging or model layer as a standalone statement."""
    deps = list(STG) + list(MODEL)
    upto = deps[: deps.index(name) + 1]
    return _with(*upto) + f"SELECT * FROM {name}"


# Named statements for each dataset that has one.
DATASET_SQL: dict[str, str] = {
    **{n: layer_sql(n) for n in list(STG) + list(MODEL)},
    "kpi_overview": KPI_OVERVIEW_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "monthly_seller_activity": MONTHLY_SELLER_ACTIVITY_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "seller_order_buckets": SELLER_ORDER_BUCKETS_SQL,
    "payment_anomalies": PAYMENT_ANOMALIES_SQL,
    "order_anomalies": ORDER_ANOMALIES_SQL,
    "review_anomalies": REVIEW_ANOMALIES_SQL,
    "product_anomalies": PRODUCT_ANOMALIES_SQL,
    "seller_anomalies": SELLER_ANOMALIES_SQL,
    "customer_geo_anomalies": CUSTOMER_GEO_ANOMALIES_SQL,
    "anomaly_report": ANOMALY_REPORT_SQL,
}


FACT_KEY_CHECKS_SQL = _with(*_ALL_LAYERS) + """,
r AS (
SELECT 'fact_orders' AS model, 'relationships' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM fact_orders f WHERE f.customer_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)) AS failures
UNION ALL SELECT 'fact_orders', 'relationships', 'product_id',
       (SELECT count(*) FROM fact_orders f WHERE f.product_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id))
UNION ALL SELECT 'fact_orders', 'relationships', 'seller_id',
       (SELECT count(*) FROM fact_orders f WHERE f.seller_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM dim_sellers d WHERE d.seller_id = f.seller_id))
UNION ALL SELECT 'fact_orders', 'unique', 'order_item_sk',
       (SELECT count(*) FROM (SELECT order_item_sk FROM fact_orders WHERE order_item_sk IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_reviews', 'unique_combination', 'review_id+order_id',
       (SELECT count(*) FROM (SELECT review_id, order_id FROM fact_reviews GROUP BY 1, 2 HAVING count(*) > 1)))
SELECT model, test, column_name, failures, failures = 0 AS success FROM r
"""

DATASET_SQL.update({
    "fact_key_checks": FACT_KEY_CHECKS_SQL,
})


# -- seller history: consecutive runs with equal watched values form one version --

SELLER_HISTORY_SQL = f"""
WITH runs AS (SELECT DISTINCT extracted_at AS t FROM seller_extracts),
rn AS (SELECT t, row_number() OVER (ORDER BY t) AS i FROM runs),
st AS (SELECT DISTINCT extracted_at AS t, seller_id, {_zip('seller_zip_code_prefix')} AS zip_code,
              seller_city AS city, seller_state AS state FROM seller_extracts),
x AS (SELECT st.*, rn.i FROM st JOIN rn USING (t)),
w AS (SELECT x.*, lag(i) OVER p AS pi, lag(zip_code) OVER p AS pz, lag(city) OVER p AS pc,
             lag(state) OVER p AS ps FROM x WINDOW p AS (PARTITION BY seller_id ORDER BY i)),
s AS (SELECT *, CASE WHEN pi = i - 1 AND pz IS NOT DISTINCT FROM zip_code AND pc IS NOT DISTINCT FROM city
                      AND ps IS NOT DISTINCT FROM state THEN 0 ELSE 1 END AS starts FROM w),
g AS (SELECT *, sum(starts) OVER (PARTITION BY seller_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS grp FROM s),
v AS (SELECT seller_id, grp, min(i) AS first_i, max(i) AS last_i, any_value(zip_code) AS zip_code,
             any_value(city) AS city, any_value(state) AS state FROM g GROUP BY seller_id, grp)
SELECT md5(v.seller_id || '-' || CAST(f.t AS VARCHAR)) AS scd_id, v.seller_id, v.zip_code, v.city, v.state,
       f.t AS valid_from, nx.t AS valid_to
FROM v JOIN rn f ON f.i = v.first_i LEFT JOIN rn nx ON nx.i = v.last_i + 1
"""

DIM_SELLERS_HISTORY_SQL = _with("stg_geolocation", "geo_centroids") + f""",
h AS ({SELLER_HISTORY_SQL})
SELECT h.scd_id, h.seller_id, h.zip_code, h.city, h.state, g.latitude, g.longitude, h.valid_from, h.valid_to,
       h.valid_to IS NULL AS is_active
FROM h LEFT JOIN geo_centroids g ON h.zip_code = g.zip_code
"""

POINT_IN_TIME_SELLER_JOIN_SQL = _with(*_ALL_LAYERS) + f""",
h AS ({SELLER_HISTORY_SQL})
SELECT f.order_item_sk, f.order_id, f.order_item_id, f.seller_id, f.order_purchase_timestamp, h.scd_id,
       h.zip_code, h.city, h.state
FROM fact_orders f JOIN h ON f.seller_id = h.seller_id AND h.valid_from <= f.order_purchase_timestamp
 AND (h.valid_to IS NULL OR f.order_purchase_timestamp < h.valid_to)
"""

DATASET_SQL.update({
    "seller_history_snapshot": SELLER_HISTORY_SQL,
    "dim_sellers_history": DIM_SELLERS_HISTORY_SQL,
    "point_in_time_seller_join": POINT_IN_TIME_SELLER_JOIN_SQL,
})


# -- check suites: every check as its own SELECT over the checked table -------------

def _literal(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("'", "''") + "'"


def _check_select(check, source: str, sources: dict[str, str]) -> str:
    """One result row of ``check`` over the table statement ``source``."""
    col = check.columns[0] if check.columns else None
    name = "NULL" if check.column_name is None else _literal(check.column_name)
    head = f"SELECT {check.position} AS position, '{check.model}' AS model, '{check.test}' AS test, " \
           f"CAST({name} AS VARCHAR) AS column_name"

    def inside(c: str) -> str:
        parts = []
        if check.lo is not None:
            parts.append(f"{c} >= {check.lo!r}")
        if check.hi is not None:
            parts.append(f"{c} <= {check.hi!r}")
        return " AND ".join(parts) or "true"

    def share(bad: str) -> str:
        return (f"(count({col}) = 0 OR CAST(count({col}) - ({bad}) AS DECIMAL(38,6)) "
                f">= CAST({check.mostly!r} AS DECIMAL(38,6)) * count({col}))")

    if check.test == "row_count":
        ok = f"({inside('count(*)')})"
        return f"{head}, CASE WHEN {ok} THEN 0 ELSE 1 END AS failures, {ok} AS success FROM ({source})"
    if check.test == "not_null":
        f = f"count(*) FILTER (WHERE {col} IS NULL)"
        return f"{head}, {f} AS failures, {f} = 0 AS success FROM ({source})"
    if check.test == "unique" and check.fused:
        f = f"count({col}) - count(DISTINCT {col})"
        return f"{head}, {f} AS failures, {f} = 0 AS success FROM ({source})"
    if check.test in ("unique", "unique_combination"):
        keys = ", ".join(check.columns)
        where = f"WHERE {col} IS NOT NULL" if check.test == "unique" else ""
        inner = f"SELECT {keys} FROM ({source}) {where} GROUP BY {keys} HAVING count(*) > 1"
        return f"{head}, count(*) AS failures, count(*) = 0 AS success FROM ({inner})"
    if check.test in ("accepted_values", "in_set"):
        values = ", ".join(_literal(v) for v in check.values)
        bad = f"{col} IS NOT NULL AND {col} NOT IN ({values})"
        if check.mostly >= 1.0:
            f = f"count(DISTINCT {col}) FILTER (WHERE {bad})"
            return f"{head}, {f} AS failures, {f} = 0 AS success FROM ({source})"
        f = f"count(*) FILTER (WHERE {bad})"
        return f"{head}, {f} AS failures, {share(f)} AS success FROM ({source})"
    if check.test in ("range", "between"):
        f = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({inside(col)}))"
        ok = f"{f} = 0" if check.mostly >= 1.0 else share(f)
        return f"{head}, {f} AS failures, {ok} AS success FROM ({source})"
    if check.test == "mean_between":
        ok = f"COALESCE({inside(f'avg({col})')}, false)"
        return f"{head}, CASE WHEN {ok} THEN 0 ELSE 1 END AS failures, {ok} AS success FROM ({source})"
    if check.test == "relationships":
        parent = sources[check.parent]
        inner = (f"SELECT c.{col} FROM ({source}) c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                 f"(SELECT 1 FROM ({parent}) p WHERE p.{check.parent_column} = c.{col})")
        return f"{head}, count(*) AS failures, count(*) = 0 AS success FROM ({inner})"
    raise ValueError(check.test)


def _suite_sql(checks, sources: dict[str, str]) -> str:
    numbered = [type(c)(**{**c.__dict__, "position": i}) for i, c in enumerate(checks)]
    return " UNION ALL ".join(_check_select(c, sources[c.model], sources) for c in numbered)


def _raw_validation_sql() -> str:
    from souk.operators.suites import DEFAULT_ROW_COUNT_BOUNDS, raw_checks

    sources = {t: f"SELECT * FROM {t}" for t in DEFAULT_ROW_COUNT_BOUNDS}
    sources["order_headers"] = STG["stg_orders"]
    body = _suite_sql(raw_checks(), sources)
    return (f"SELECT model AS table_name, test AS check_name, column_name, success FROM ({body})")


def _staging_suite_sql() -> str:
    from souk.operators.suites import staging_checks

    sources = {n: layer_sql(n) for n in STG}
    body = _suite_sql(staging_checks(), sources)
    return f"SELECT model, test, column_name, failures, success FROM ({body})"


RAW_VALIDATION_GATE_SQL = _raw_validation_sql()
STAGING_SUITE_CHECKS_SQL = _staging_suite_sql()

DATASET_SQL.update({
    "raw_validation_gate": RAW_VALIDATION_GATE_SQL,
    "staging_suite_checks": STAGING_SUITE_CHECKS_SQL,
})
