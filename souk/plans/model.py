"""The model graph: raw tables → staging → star schema → marts.

``Model`` builds each layer lazily, once, from the layers it depends on, so
every consumer of, say, ``fact_orders`` shares one DataFrame and Spark reuses
its exchanges within a plan. With a ``Warehouse``, the layers named in
``materialize`` are written as new table versions and read back, which cuts
the plan's lineage between layers. A layer already stored at the model's
version is scanned, and nothing below it is planned or computed again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import ntz_literal
from souk.operators import history as H
from souk.operators import marts as M
from souk.operators import staging as S
from souk.operators import star as D
from souk.plans.history_store import HistoryStore
from souk.sources.raw import RawTables
from souk.sources.warehouse import Buckets, Warehouse

STAGING = ("stg_customers", "stg_sellers", "stg_geolocation", "stg_orders", "stg_order_items",
           "stg_order_payments", "stg_order_reviews", "stg_products")
DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers", "dim_sellers_history")
FACTS = ("fact_orders", "fact_reviews")
MARTS = ("customer_summary", "rfm_scores", "cohort_retention", "seller_health")
# Tables with an order_id. Stored in as many buckets of it each, they are joined without a shuffle.
BY_ORDER = ("stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews", *FACTS)
# Layers that many reports read, and what the facts are joined from.
SHARED_LAYERS = (*BY_ORDER, "seller_snapshot", *DIMENSIONS, *MARTS)


# Bytes of an extract for each bucket. It takes all order-level tables of a bucket to join it.
BUCKET_BYTES = 256 << 20


def order_buckets(raw: RawTables) -> Buckets:
    """Buckets for tables of ``BY_ORDER``: ``spark.souk.buckets`` if set, else by the extract's size, at least one a core."""
    fixed = raw.spark.conf.get("spark.souk.buckets", None)
    return Buckets("order_id", int(fixed) if fixed else max(raw.spark.sparkContext.defaultParallelism, -(-raw.size() // BUCKET_BYTES)))


class Model:
    def __init__(self, raw: RawTables, as_of: _dt.datetime | None = None,
                 warehouse: Warehouse | None = None, materialize: Iterable[str] = (),
                 version: str | None = None, snapshot: DataFrame | None = None,
                 counts: Mapping[str, Mapping[str, Column]] | None = None):
        self.raw = raw
        self.spark = raw.spark
        self.as_of = as_of
        self.warehouse = warehouse
        self.materialize = set(materialize)
        self.version = version
        self._snapshot = snapshot
        self._counts = counts or {}  # what to count in which table while it is stored

    def _store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.warehouse is None or name not in self.materialize:
            return build()
        if self.version is not None and self.warehouse.written_path(name, self.version):
            return self.warehouse.read(name, self.version)
        return self.warehouse.write(build(), name, self.version, buckets=order_buckets(self.raw) if name in BY_ORDER else None, counts=self._counts.get(name))

    @cached_property
    def _order_tables(self) -> dict[str, DataFrame]:
        """The order-level staging tables. If they are kept, all four are stored at once."""
        tables = {"stg_orders": S.stg_orders(self.raw.order_headers), "stg_order_items": S.stg_order_items(self.raw.order_items),
                  "stg_order_payments": S.stg_order_payments(self.raw.order_payments), "stg_order_reviews": S.stg_order_reviews(self.raw.order_reviews)}
        if self.warehouse is None or not self.materialize.issuperset(tables):
            return tables
        return self.warehouse.write_all(tables, self.version or uuid.uuid4().hex, dict.fromkeys(tables, order_buckets(self.raw)))

    # -- staging -------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw.customers)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return S.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return S.stg_geolocation(self.raw.geolocation)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._order_tables["stg_orders"]

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._order_tables["stg_order_items"]

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return self._order_tables["stg_order_payments"]

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return self._order_tables["stg_order_reviews"]

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.raw.products, self.raw.category_translation)

    # -- dimensions and history ---------------------------------------------
    @cached_property
    def geo_centroids(self) -> DataFrame:
        return D.geo_centroids(self.stg_geolocation)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._store("dim_customers", lambda: D.dim_customers(self.stg_customers, self.geo_centroids))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._store("dim_products", lambda: D.dim_products(self.stg_products))

    @cached_property
    def seller_snapshot(self) -> DataFrame:
        """Seller history after folding every extract run, oldest first. A kept one has a version for each run."""
        if self._snapshot is not None:
            return self._snapshot
        staged = H.stage_extracts(self.raw.seller_extracts)
        if self.warehouse is None or self.version is None or "seller_snapshot" not in self.materialize:
            return H.fold_extracts(staged)
        return HistoryStore(self.warehouse, f"seller_snapshot/{self.version}").fold(staged)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self._store("dim_sellers", lambda: D.dim_sellers(self.seller_snapshot, self.geo_centroids))

    @cached_property
    def dim_sellers_history(self) -> DataFrame:
        return self._store("dim_sellers_history",
                           lambda: D.dim_sellers_history(self.seller_snapshot, self.geo_centroids))

    # -- facts and clock -------------------------------------------------------
    @cached_property
    def order_payment_totals(self) -> DataFrame:
        return D.order_payment_totals(self.stg_order_payments)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._store("fact_orders", lambda: D.fact_orders(
            self.stg_order_items, self.stg_orders, self.order_payment_totals))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._store("fact_reviews", lambda: D.fact_reviews(self.stg_order_reviews, self.stg_orders))

    @cached_property
    def analysis_date(self) -> DataFrame:
        return D.analysis_date(self.fact_orders, self.as_of)

    @cached_property
    def clock(self) -> Column:
        if self.as_of is not None:
            return ntz_literal(self.as_of)
        return D.clock_literal(self.analysis_date)

    # -- marts -------------------------------------------------------------------
    @cached_property
    def customer_summary(self) -> DataFrame:
        return self._store("customer_summary", lambda: M.customer_summary(
            self.fact_orders, self.fact_reviews, self.dim_customers, self.clock))

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return self._store("rfm_scores", lambda: M.rfm_scores(
            self.fact_orders, self.dim_customers, self.clock))

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return self._store("cohort_retention", lambda: M.cohort_retention(self.fact_orders, self.dim_customers))

    @cached_property
    def seller_health(self) -> DataFrame:
        return self._store("seller_health", lambda: M.seller_health(
            self.fact_orders, self.fact_reviews, self.dim_sellers, self.clock))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
