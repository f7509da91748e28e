"""Full-table extracts from the operational database over JDBC.

Each table is read by many tasks at once: a numeric column is split into
ranges (``column``, bounds and ``num_partitions``), and a string key is split
by hash predicates, one per task, so no single connection reads a whole large
table. The extract is a full copy; incremental loading is not offered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def hash_predicates(column: str, parts: int) -> list[str]:
    """Disjoint predicates covering every row (NULL keys go to the first)."""
    preds = [f"MOD(ABS({_hash(column)}), {parts}) = {i}" for i in range(parts)]
    preds[0] = f"({preds[0]}) OR {column} IS NULL"
    return preds


def _hash(column: str) -> str:
    # Portable: the sum of character codes of the first and last characters
    # and the length spreads hexadecimal ids evenly enough for splitting.
    return (f"(ASCII(SUBSTR({column}, 1, 1)) * 31 + ASCII(SUBSTR({column}, LENGTH({column}), 1)) * 17 "
            f"+ LENGTH({column}))")


def extract_jdbc(spark: SparkSession, url: str, table: str, schema: str | None = None,
                 split_column: str | None = None, lower: int | None = None, upper: int | None = None,
                 num_partitions: int = 8, predicates: Sequence[str] | None = None,
                 properties: Mapping[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``schema.table`` in parallel.

    With ``split_column`` and bounds, the numeric range is cut into
    ``num_partitions`` strides; with ``predicates``, each predicate is one
    task; otherwise a single task reads the table.
    """
    name = f"{schema}.{table}" if schema else table
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, name, predicates=list(predicates), properties=props)
    if split_column is not None and lower is not None and upper is not None:
        return spark.read.jdbc(url, name, column=split_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, name, properties=props)


def extract_schema(spark: SparkSession, url: str, tables: Mapping[str, str | None], schema: str | None = None,
                   parts: int = 8, properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Extract several tables, splitting each by hash predicates on its key
    column (given per table; ``None`` reads the table in one task)."""
    out = {}
    for table, key in tables.items():
        preds = hash_predicates(key, parts) if key else None
        out[table] = extract_jdbc(spark, url, table, schema, predicates=preds, properties=properties)
    return out
