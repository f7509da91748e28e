"""Tables stored by order: what is joined from them must not be shuffled by order again."""

import re

import pytest

from souk.operators import star
from souk.plans.model import BY_ORDER, SHARED_LAYERS, Model
from souk.sources.raw import RawTables
from souk.sources.warehouse import Buckets, Warehouse
from tests.compare import same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def large_joins(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df):
    return re.findall(r"Exchange (\w+)\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_rows_come_back_from_their_buckets(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    made = spark.createDataFrame([(f"o{k % 40}", k, [k]) for k in range(200)] + [(None, -1, None)], "order_id string, n bigint, `more words` array<int>")
    got = wh.write(made, "t", "v1", buckets=Buckets("order_id", 4))
    files = {r[0] for r in got.selectExpr("input_file_name()").distinct().collect()}
    assert same_rows(got, made) and len(files) == 4
    again = Warehouse(spark, str(tmp_path))  # another session knows the layout from the catalog
    again.publish("t", "v1")
    assert same_rows(again.read("t"), made) and not shuffles(again.read("t").groupBy("order_id").count())
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("souk_")]


def test_facts_are_joined_bucket_by_bucket(spark, tmp_path, large_joins):
    raw = RawTables(spark, data_dir("sf0.001"))
    model = Model(raw, warehouse=Warehouse(spark, str(tmp_path)), materialize=SHARED_LAYERS, version="v")
    assert not shuffles(star.fact_orders(model.stg_order_items, model.stg_orders, model.order_payment_totals))
    assert not shuffles(star.fact_reviews(model.stg_order_reviews, model.stg_orders))
    assert not shuffles(model.fact_orders.join(model.fact_reviews, "order_id"))
    plain = Model(raw)
    for table in BY_ORDER:
        assert same_rows(getattr(model, table), getattr(plain, table)), table
