"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all that the one before it
kept, and returns documents again; the last returns the sequences' pieces.
``sf_dir`` holds the labels and benchmark tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.benchmark_matches import find_passages
from souk.llm.line_dedup import drop_shared_lines
from souk.llm.near_duplicates import group_near_duplicates
from souk.llm.packing import pack_documents
from souk.llm.quality_classifier import score_quality
from souk.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all, if none has a label to learn from."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality IS NOT NULL")
    if docs.join(labels, "doc_id", "left_semi").isEmpty():
        return docs
    return docs.join(score_quality(docs, labels, F.lit(False)).where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the lowest doc_id, of each distinct text, without lines that ten or more of them share.

    Copies of a text would otherwise make all its lines look like boilerplate.
    A text that has no other lines stays whole, and of near copies one does.
    """
    text = F.xxhash64("text").alias("text_key")
    repeated = docs.groupBy(text).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = docs.select("doc_id", text).join(repeated, "text_key").where("doc_id > first").select("doc_id")
    kept = drop_shared_lines(docs.join(copies, "doc_id", "left_anti"), keep_one=True)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the lowest doc_id, of each group of near copies."""
    copies = group_near_duplicates(docs, percent=80).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.join(find_passages(docs, items).where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All token ids with their places in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality classifier", keep_good), ("line dedup", drop_boilerplate), ("near duplicates", drop_near_copies), ("benchmark passages", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
