"""Drop lines that many documents share: menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that doesn't count at either end of a line.
SPACE = " \t\n\u000b\f\r"


def line_keys(text: Column) -> Column:
    """A 64-bit hash of each line's key: the line without outer white space and with A-Z in lower case. Null if no character is left."""
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = F.transform(F.split(low, "\n"), lambda line: F.btrim(line, F.lit(SPACE)))
    return F.transform(keys, lambda key: F.when(key != "", F.xxhash64(key)))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, keep_one: bool = False) -> DataFrame:
    """Remove every line whose key is found in at least ``min_documents`` documents.

    Returns the rows of ``docs`` with all their columns; text holds the lines
    that stay, joined by line feeds, and n_lines and n_dropped are added (they
    replace columns of those names). A null or empty text is one empty line,
    which always stays; a text that loses all its lines becomes empty. Each
    row counts as a document, so repeated rows share all their lines.

    With ``keep_one``, no line is lost everywhere: of the documents that share
    a line, one keeps its whole text, and so does every document that would be
    left without any text.

    Only hashes are exploded and counted. A line that is in many documents
    leaves each task once, as a sum. The shared keys are then gathered by
    document, and the texts are joined with them once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.xxhash64("doc_id", "text")
    keyed = docs.select(row.alias("row"), F.explode(F.array_compact(F.array_distinct(line_keys(text)))).alias("key"))
    if keep_one:
        shared = keyed.groupBy("key").agg(F.count("*").alias("count"), F.min("row").alias("keeper")).where(F.col("count") >= min_documents).select("key", "keeper")
        per_row = keyed.join(shared, "key").groupBy(F.col("row").alias("_row")).agg(F.collect_set("key").alias("_shared"), F.max(F.col("row") == F.col("keeper")).alias("keeps"))
        per_row = per_row.where("NOT keeps").drop("keeps")
    else:
        shared = keyed.groupBy("key").count().where(F.col("count") >= min_documents).select("key")
        per_row = keyed.join(shared, "key", "left_semi").groupBy(F.col("row").alias("_row")).agg(F.collect_set("key").alias("_shared"))
    parts = F.arrays_zip(F.split(text, "\n").alias("line"), line_keys(text).alias("key"))
    stays = F.filter(parts, lambda p: ~F.coalesce(F.array_contains(F.col("_shared"), p["key"]), F.lit(False)))
    changes = F.col("_shared").isNotNull()
    if keep_one:
        changes &= F.exists(stays, lambda p: p["key"].isNotNull())
    return (
        docs.join(per_row, row == F.col("_row"), "left")
        .withColumn("_stays", F.when(changes, F.transform(stays, lambda p: p["line"])))
        .withColumn("n_lines", F.length(text).cast("bigint") - F.length(F.translate(text, "\n", "")) + 1)
        .withColumn("n_dropped", F.when(F.col("_stays").isNull(), 0).otherwise(F.col("n_lines") - F.size("_stays")).cast("bigint"))
        .withColumn("text", F.when(F.col("_stays").isNull(), text).otherwise(F.array_join("_stays", "\n")))
        .drop("_row", "_shared", "_stays")
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its lines, those dropped, and a digest of the text that stays."""
    kept = drop_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
