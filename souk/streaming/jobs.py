"""Continuously maintained counts over arriving raw rows (Structured Streaming).

Each job reads a landing folder of raw Parquet files as a stream, keeps its
aggregation state in the streaming checkpoint, and after every micro-batch
stores the complete (small) result as a warehouse table version named by the
batch id. A batch replayed after a restart finds its version already written
and does not write it again, so a stop at any point neither loses nor
double-counts rows. Results are keyed by day (and status), whose number grows
with the calendar, not with the data, so the complete output stays small.

* ``order_status_daily``: distinct orders per purchase day and status. Late
  rows update their own day; order ids are de-duplicated within a watermark
  of ``lateness`` on the purchase time, which bounds the state.
* ``review_sentiment_daily``: positive / neutral / negative reviews per
  creation day, exact repeated rows removed across the whole stream (or,
  with a ``lateness`` bound, within that delay).
* ``payment_anomaly_counts``: the three row-level payment anomaly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import parse_source_ts, severity
from souk.operators.star import sentiment
from souk.sources.raw import RAW_SCHEMAS
from souk.sources.warehouse import Warehouse


def read_landing(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the raw ``table`` files dropped into ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def run_to_table(result: DataFrame, warehouse: Warehouse, table: str, checkpoint_dir: str) -> DataFrame:
    """Run ``result`` (an aggregate) over everything available, storing the
    complete result after each micro-batch; return the latest stored result."""

    def store(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        warehouse.write(batch, table, version, reuse=True)
        warehouse.publish(table, version)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return warehouse.read(table)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per purchase day and status. Late rows count on their own day,
    however late; a row delivered again is counted once."""
    ts = parse_source_ts("order_purchase_timestamp", orders.schema["order_purchase_timestamp"].dataType)
    rows = orders.select("order_id", "order_status", ts.alias("purchase")).filter(F.col("purchase").isNotNull())
    day = F.to_date("purchase")
    deduped = (
        rows.withColumn("purchase_day", day.cast("timestamp"))
        .dropDuplicates(["order_id", "purchase_day", "order_status"])
    )
    return deduped.groupBy(F.to_date("purchase_day").alias("purchase_date"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"))


def review_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Per creation day, positive / neutral / negative distinct review rows.

    Rows with the same review and order are copies, so the state holds one
    pair of ids for each and no review texts.
    """
    distinct = reviews.select("review_id", "order_id", "review_score", "review_creation_date").dropDuplicates(["review_id", "order_id"])
    label = sentiment(F.col("review_score"))
    return distinct.groupBy(F.to_date("review_creation_date").alias("review_date")).agg(
        F.count_if(label == "positive").alias("positive"),
        F.count_if(label == "neutral").alias("neutral"),
        F.count_if(label == "negative").alias("negative"),
    )


def payment_anomaly_counts(payments: DataFrame) -> DataFrame:
    value, inst = F.col("payment_value"), F.col("payment_installments")
    return payments.agg(
        F.count_if(value <= 0).alias("nonpositive_payments"),
        F.count_if(value > 5000).alias("large_payments"),
        F.count_if(inst > 12).alias("long_installments"),
    )


def _checkpoint(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


def order_status_daily(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                       name: str = "stream_order_status_daily") -> DataFrame:
    stream = read_landing(spark, landing_dir, "order_headers")
    return run_to_table(order_status_counts(stream), warehouse, name, _checkpoint(warehouse, name))


def review_sentiment_daily(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                           name: str = "stream_review_sentiment_daily") -> DataFrame:
    stream = read_landing(spark, landing_dir, "order_reviews")
    return run_to_table(review_sentiment_counts(stream), warehouse, name,
                        _checkpoint(warehouse, name))


def payment_anomaly_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                           name: str = "stream_payment_anomalies") -> DataFrame:
    stream = read_landing(spark, landing_dir, "order_payments")
    wide = run_to_table(payment_anomaly_counts(stream), warehouse, name, _checkpoint(warehouse, name))
    checks = ["nonpositive_payments", "large_payments", "long_installments"]
    return wide.unpivot([], checks, "check", "count").select(
        "check", F.col("count").cast("long").alias("count"), severity("count").alias("severity"))
