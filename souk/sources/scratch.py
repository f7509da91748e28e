"""Reliable intermediate storage that cuts a plan's lineage.

Used where two branches of a plan must see the very same rows (for example
ranks computed from range partitions whose bounds are sampled): the rows are
stored once and every branch reads the stored copy. The copy goes to the
session's checkpoint folder (``spark.checkpoint.dir``), a shared folder on a
cluster; a session without one uses a scratch folder of the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from souk.sources.warehouse import Warehouse


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from reliable storage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    root = Warehouse.from_session(spark).root
    path = f"{root}/_scratch/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
