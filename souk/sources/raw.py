"""The ten raw marketplace tables: names, declared schemas and readers.

A nightly full extract delivers one Parquet (or CSV) file per table. Every
column is declared nullable, since finding violations is the job of the
quality checks, not of the reader.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _S), ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S), ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S),
    ),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _L), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _L), ("payment_type", _S),
        ("payment_installments", _L), ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _L),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS),
    ),
    "customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _L),
        ("customer_city", _S), ("customer_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _L), ("seller_city", _S), ("seller_state", _S),
    ),
    "seller_extracts": _schema(
        ("extracted_at", _TS), ("seller_id", _S), ("seller_zip_code_prefix", _L),
        ("seller_city", _S), ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _L),
        ("product_description_lenght", _L), ("product_photos_qty", _L), ("product_weight_g", _L),
        ("product_length_cm", _L), ("product_height_cm", _L), ("product_width_cm", _L),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _L), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S),
    ),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def read_raw(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """Read one raw table stored as ``<directory>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(directory, f"{table}.parquet"))


class RawTables:
    """Lazily read raw tables of one extract folder, each read at most once.

    Catalyst prunes columns and pushes filters into each scan, so handing the
    whole set to a model costs nothing for the tables it does not touch.
    """

    def __init__(self, spark: SparkSession, directory: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.directory = directory
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.directory is None:
                raise KeyError(table)
            self._frames[table] = read_raw(self.spark, self.directory, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as exc:
            raise AttributeError(table) from exc

    def fingerprint(self) -> str:
        """A digest of all tables' rows, whatever their order."""
        def rows(table: str) -> DataFrame:
            df = self[table]
            parts = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
            return df.agg(F.lit(table).alias("t"), F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*parts).cast("decimal(38,0)")).alias("s"))

        found = reduce(DataFrame.unionByName, map(rows, RAW_TABLES)).collect()  # one row per table
        return hashlib.md5(repr(sorted(map(tuple, found))).encode()).hexdigest()

    @cached_property
    def _files(self) -> tuple[str, int]:
        """A digest of the extract's file names, sizes and times, and the sum of the sizes; the files themselves are not opened."""
        if self.directory is None:
            return "", 0
        paths = [os.path.join(self.directory, f"{t}.parquet") for t in RAW_TABLES]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        row = F.xxhash64("path", "length", F.col("modificationTime").cast("double")).cast("decimal(38,0)")
        number, names, size = files.agg(F.count(F.lit(1)), F.sum(row), F.sum("length")).first()
        return hashlib.md5(repr((number, names)).encode()).hexdigest(), size or 0

    def files_digest(self) -> str:
        """What changes whenever a file of the extract does."""
        return self._files[0]

    def size(self) -> int:
        """Bytes of the extract's files; 0 for tables that are not read from a folder."""
        return self._files[1]

    def replace(self, **frames: DataFrame) -> "RawTables":
        out = RawTables(self.spark, self.directory, **self._frames)
        out._frames.update(frames)
        return out
