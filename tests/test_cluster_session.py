"""Datasets on a cluster's session that names no warehouse of its own."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from souk.plans import jobs
from souk.sources.warehouse import Warehouse
from tests.conftest import data_dir

DATASETS = [
    "analysis_date",
    "campaign_customer_list",
    "approx_kpi_distinct_counts",
    "category_repeat_rate",
    "category_opportunity",
    "category_repeat_benchmark",
    "campaign_summary",
    "churn_driver_trend",
    "churn_factors",
    "category_revenue",
    "cohort_retention",
    "cohort_matrix",
    "customer_summary",
    "dim_products",
    "dashboard_payload_manifest",
    "dashboard_datasets",
    "dim_customers",
    "dim_sellers",
    "export_campaign_json",
    "dim_sellers_history",
    "export_seller_csv",
    "fact_orders",
    "fact_reviews",
    "fact_key_checks",
]


@pytest.mark.parametrize("name", DATASETS)
def test_dataset_is_built_under_the_sql_warehouse(spark, monkeypatch, name):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    assert getattr(jobs, name)(spark, data_dir("sf0.001")).count() > 0


def test_folder_that_executors_do_not_share_is_refused(spark, tmp_path, monkeypatch):
    # As if another machine had written the rows to its own disk: here, only the folder appears.
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: os.makedirs(path))
    with pytest.raises(ValueError, match="spark.souk.warehouse"):
        Warehouse(spark, str(tmp_path)).write(spark.range(3), "numbers")
