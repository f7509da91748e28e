"""One job per published dataset: ``job(spark, extract_dir) -> DataFrame``.

Each job reads the raw tables of one nightly extract folder (one Parquet
file per table), builds only the layers it needs through ``Model`` and
returns the dataset. Facts, dimensions and marts are tables of the warehouse
(``spark.souk.warehouse``): the first job that needs one stores it, and all
later jobs, of this session or another, scan the stored rows.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from souk.functions import columns, constants
from souk.operators import analyses as A
from souk.operators import history, marts, ranking, staging, star
from souk.operators import reports as R
from souk.operators import star as D
from souk.plans import model as model_graph
from souk.plans.model import SHARED_LAYERS, Model
from souk.sources.raw import RawTables, read_raw
from souk.sources.warehouse import Warehouse


def raw_tables(spark: SparkSession, extract_dir: str) -> RawTables:
    return RawTables(spark, extract_dir)


def model(spark: SparkSession, extract_dir: str) -> Model:
    """The model over one extract folder, with its shared layers in the warehouse.

    Their version names the extract's files and the code that computes the
    layers, so replaced files or changed rules give new tables.
    """
    raw = RawTables(spark, extract_dir)
    modules = (columns, constants, history, marts, model_graph, ranking, staging, star)
    code = hashlib.md5("".join(map(inspect.getsource, modules)).encode()).hexdigest()
    return Model(raw, warehouse=Warehouse.from_session(spark), materialize=SHARED_LAYERS,
                 version=f"{raw.files_digest()}-{code}")


# -- staging ------------------------------------------------------------------

def stg_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_customers


def stg_sellers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_sellers


def stg_geolocation(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_geolocation


def stg_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_orders


def stg_order_items(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_order_items


def stg_order_payments(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_order_reviews


def stg_products(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).stg_products


# -- star schema --------------------------------------------------------------

def geo_centroids(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).geo_centroids


def dim_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).dim_customers


def dim_products(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).dim_products


def seller_history_snapshot(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Every seller extract folded into one Type 2 history, and stored."""
    return model(spark, extract_dir).seller_snapshot


def seller_history_changes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per delivered seller extract, whether it is applied and what it changes in the history."""
    from souk.operators.history import fold_changes, stage_extracts

    return fold_changes(stage_extracts(read_raw(spark, extract_dir, "seller_deliveries"), "received_at", "extracted_at"))


def dim_sellers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).dim_sellers


def dim_sellers_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).dim_sellers_history


def order_payment_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).order_payment_totals


def fact_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build and store the order-line fact table."""
    return model(spark, extract_dir).fact_orders


def fact_reviews(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).fact_reviews


def analysis_date(spark: SparkSession, extract_dir: str) -> DataFrame:
    return model(spark, extract_dir).analysis_date


def point_in_time_seller_join(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Order lines with the seller address version valid at their purchase."""
    m = model(spark, extract_dir)
    return D.point_in_time_join(m.fact_orders, m.seller_snapshot)


# -- marts ---------------------------------------------------------------------

def customer_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build and store the customer summary mart."""
    return model(spark, extract_dir).customer_summary


def rfm_scores(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build and store the RFM scores mart."""
    return model(spark, extract_dir).rfm_scores


def cohort_retention(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build and store the cohort retention mart."""
    return model(spark, extract_dir).cohort_retention


def seller_health(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build and store the seller health mart."""
    return model(spark, extract_dir).seller_health


# -- reports ---------------------------------------------------------------------

def kpi_overview(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.kpi_overview(model(spark, extract_dir))


def approx_kpi_distinct_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.approx_kpi_distinct_counts(model(spark, extract_dir))


def repeat_purchase_rate(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.repeat_purchase_rate(model(spark, extract_dir))


def state_scorecard(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.state_scorecard(model(spark, extract_dir))


def rfm_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.rfm_by_state(model(spark, extract_dir))


def seller_tiers_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.seller_tiers_by_state(model(spark, extract_dir))


def monthly_sales(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.monthly_sales(model(spark, extract_dir))


def rfm_segment_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.rfm_segment_summary(model(spark, extract_dir))


def campaign_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.campaign_summary(model(spark, extract_dir))


def cohort_matrix(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.cohort_matrix(model(spark, extract_dir))


def category_repeat_rate(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.category_repeat_rate(model(spark, extract_dir))


def category_repeat_benchmark(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.category_repeat_benchmark(model(spark, extract_dir))


def category_revenue(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.category_revenue(model(spark, extract_dir))


def category_opportunity(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.category_opportunity(model(spark, extract_dir))


def state_supply_gap(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.state_supply_gap(model(spark, extract_dir))


def supply_gap_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.supply_gap_trend(model(spark, extract_dir))


def seller_intervention_list(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.seller_intervention_list(model(spark, extract_dir))


def campaign_customer_list(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.campaign_customer_list(model(spark, extract_dir))


def filter_sellers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.filter_sellers(R.seller_intervention_list(model(spark, extract_dir)))


def filter_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.filter_customers(R.campaign_customer_list(model(spark, extract_dir)))


def seller_health_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.seller_health_summary(model(spark, extract_dir))


def seller_status_shares(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.seller_status_shares(model(spark, extract_dir))


def seller_kpis(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.seller_kpis(model(spark, extract_dir))


def health_histogram(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.health_histogram(model(spark, extract_dir))


def top_declining_sellers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.top_declining_sellers(model(spark, extract_dir))


def seller_alerts(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.seller_alerts(model(spark, extract_dir))


def seller_order_buckets(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.seller_order_buckets(model(spark, extract_dir))


def monthly_seller_activity(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.monthly_seller_activity(model(spark, extract_dir))


def first_order_churn(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.first_order_churn(model(spark, extract_dir))


def churn_driver_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.churn_driver_trend(model(spark, extract_dir))


def retention_drop(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.retention_drop(model(spark, extract_dir))


def winback_share(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.winback_share(model(spark, extract_dir))


def state_metric_index(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.state_metric_index(model(spark, extract_dir))


# -- analyses ------------------------------------------------------------------------

def product_performance(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.product_performance(model(spark, extract_dir))


def late_delivery_causes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per seller, late orders split into late handovers and slow transport."""
    return A.late_delivery_causes(model(spark, extract_dir))


def review_words(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per word, how many negative, neutral and positive reviews use it."""
    return A.review_words(model(spark, extract_dir))


def shipping_lanes(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.shipping_lanes(model(spark, extract_dir))


def churn_factors(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.churn_factors(model(spark, extract_dir))


def rfm_segment_migration(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.rfm_segment_migration(model(spark, extract_dir))


def seller_warning_backtest(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.seller_warning_backtest(model(spark, extract_dir))


# -- data quality -----------------------------------------------------------------

def raw_validation_gate(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The 44 raw expectations under the production row-count bounds."""
    from souk.operators.suites import raw_suite

    return raw_suite(raw_tables(spark, extract_dir))


def raw_validation_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per raw table, how many of the gate's checks failed, and which."""
    from souk.operators.suites import raw_suite, raw_summary

    raw = raw_tables(spark, extract_dir)
    return raw_summary(raw, raw_suite(raw))


def staging_suite_checks(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.suites import staging_suite

    return staging_suite(model(spark, extract_dir))


def mart_suite_checks(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The 103 mart tests over the stored dimensions, facts and marts."""
    from souk.operators.suites import mart_suite

    return mart_suite(model(spark, extract_dir))


def fact_key_checks(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.suites import fact_key_checks as checks

    return checks(model(spark, extract_dir))


def payment_anomalies(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.anomalies import payment_anomalies as run

    return run(raw_tables(spark, extract_dir))


def order_anomalies(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.anomalies import order_anomalies as run

    return run(raw_tables(spark, extract_dir))


def review_anomalies(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.anomalies import review_anomalies as run

    return run(raw_tables(spark, extract_dir))


def product_anomalies(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.anomalies import product_anomalies as run

    return run(raw_tables(spark, extract_dir))


def seller_anomalies(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.anomalies import seller_anomalies as run

    return run(raw_tables(spark, extract_dir))


def customer_geo_anomalies(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.anomalies import customer_geo_anomalies as run

    return run(raw_tables(spark, extract_dir))


def anomaly_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    from souk.operators.anomalies import anomaly_report as run

    return run(raw_tables(spark, extract_dir))


def anomaly_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The records behind each anomaly count, to repair or leave out."""
    from souk.operators.anomalies import anomaly_records as run

    return run(raw_tables(spark, extract_dir))


# -- exports -------------------------------------------------------------------------

def export_campaign_json(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the win-back campaign list as JSON Lines and return the written rows."""
    from souk.sources.files import export_folder, export_json

    wh = Warehouse.from_session(spark)
    return export_json(R.campaign_customer_list(model(spark, extract_dir)),
                       export_folder(wh, "campaign_customers"))


def export_seller_csv(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the sellers needing intervention as CSV and return the written rows."""
    from souk.sources.files import export_csv, export_folder

    wh = Warehouse.from_session(spark)
    sellers = R.filter_sellers(R.seller_intervention_list(model(spark, extract_dir)))
    return export_csv(sellers, export_folder(wh, "seller_interventions"), R.SELLER_LIST_COLUMNS)


# -- pipeline --------------------------------------------------------------------------

def _refresh_inputs(spark: SparkSession, extract_dir: str) -> dict:
    """The inputs to refresh one extract of any size (no table may be empty) at its analysis time."""
    from souk.operators.suites import DEFAULT_ROW_COUNT_BOUNDS

    raw = RawTables(spark, extract_dir)
    return {"raw": raw, "warehouse": Warehouse.from_session(spark),
            "run_ts": Model(raw).analysis_date.first()["analysis_date"],
            "bounds": dict.fromkeys(DEFAULT_ROW_COUNT_BOUNDS, (1, 2**63 - 1))}


def warehouse_refresh(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The gated refresh of one extract, run at the extract's analysis time."""
    from souk.plans.refresh import warehouse_refresh as refresh

    return refresh(**_refresh_inputs(spark, extract_dir))


def post_refresh_delivery(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Refresh, then publish the dashboard and hand over the seller alerts, here to a notifier that sends nothing."""
    from souk.plans.delivery import refresh_and_deliver

    return refresh_and_deliver(notify=lambda alerts: None, **_refresh_inputs(spark, extract_dir))


def dashboard_datasets(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the fourteen dashboard datasets from the stored marts and
    publish them together as one payload version."""
    from souk.plans.refresh import dashboard_datasets as build

    m = model(spark, extract_dir)
    return build(m, m.warehouse, m.version)


def dashboard_payload_manifest(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publish the dashboard payload and list it as read back from the warehouse."""
    from souk.plans.refresh import payload_manifest

    dashboard_datasets(spark, extract_dir)
    return payload_manifest(Warehouse.from_session(spark))
