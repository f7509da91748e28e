"""Physical plans: no Python UDFs, and no single-partition exchange over rows
whose number grows with the data (orders, lines, persons, sellers)."""

import pytest

from souk.operators import reports as R
from souk.operators import star as D
from souk.plans.model import Model
from souk.sources.raw import RawTables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_gathers(plan: str) -> list[str]:
    """Single-partition exchanges not fed by an aggregate. An aggregate below
    the exchange sends one partial row per task (or one row per group of a
    bounded key such as a partition id), so only those gathers are allowed."""
    lines = plan.splitlines()
    return [lines[i] for i, line in enumerate(lines)
            if "Exchange SinglePartition" in line
            and not (i + 1 < len(lines) and "HashAggregate" in lines[i + 1])]


@pytest.fixture(scope="module")
def m(spark):
    return Model(RawTables(spark, data_dir("sf0.001")))


ROW_LEVEL = {
    "fact_orders": lambda m: m.fact_orders,
    "fact_reviews": lambda m: m.fact_reviews,
    "customer_summary": lambda m: m.customer_summary,
    "rfm_scores": lambda m: m.rfm_scores,
    "cohort_retention": lambda m: m.cohort_retention,
    "seller_health": lambda m: m.seller_health,
    "point_in_time": lambda m: D.point_in_time_join(R.sold_rows(m.fact_orders), m.seller_snapshot),
    "campaign_customer_list": R.campaign_customer_list,
    "seller_intervention_list": R.seller_intervention_list,
}


@pytest.mark.parametrize("name", sorted(ROW_LEVEL))
def test_no_python_and_no_single_partition(m, name):
    plan = _plan(ROW_LEVEL[name](m))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not _unbounded_gathers(plan), plan


def test_ranking_moves_and_sorts_no_rows(m):
    from pyspark.sql import functions as F

    from souk.operators.ranking import global_ntile
    plan = _plan(global_ntile(m.stg_orders, F.col("order_purchase_timestamp"), "order_id"))
    assert "Sort" not in plan and "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan, plan
    assert not _unbounded_gathers(plan), plan
