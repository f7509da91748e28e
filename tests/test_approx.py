"""Approximate distinct counts stay within 2% of the exact counts."""

import pytest
from pyspark.sql import functions as F

from souk.operators import reports as R
from souk.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_estimates_within_two_percent(spark, scale):
    m = jobs.model(spark, data_dir(scale))
    est = R.approx_kpi_distinct_counts(m).first()
    sold = R.sold_rows(m.fact_orders).join(m.dim_customers.select("customer_id", "customer_unique_id"),
                                           "customer_id")
    exact = sold.agg(F.count_distinct("order_id"), F.count_distinct("customer_unique_id")).first()
    for e, x in ((est.total_orders_est, exact[0]), (est.unique_customers_est, exact[1])):
        assert e == int(e) and e >= 0
        assert abs(e - x) <= 0.02 * x
