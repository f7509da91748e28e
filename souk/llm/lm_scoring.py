"""How likely each document is under a language model of the rest of the corpus.

The model is a word bigram model with Kneser-Ney smoothing (``ngram_model``).
A document's perplexity is ``10 ** (-score / n_tokens)``.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.hash_arrays import HashArrays
from souk.llm.ngram_model import events, train
from souk.llm.shared import shared_folder
from souk.llm.text_arrays import lowered, slices, sums, words

_END_WORD = np.zeros(1, np.uint64)


def score_documents(docs: DataFrame, held_out: Column, order: int = 2, ranges: int | None = None) -> DataFrame:
    """Score every text of ``docs`` by a model of those for which ``held_out`` isn't true.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score and score. Both scores are
    log10 probabilities of the whole text; the base is a unigram model with
    one added to every count. A null or empty text is the end alone. Repeated
    rows count and are scored as often as they come. Without training rows,
    every token is unknown and the base has one outcome only. ``docs`` may
    have further columns, which are not returned.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/ngrams-{uuid.uuid4().hex}"
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def seen(batches):
        for batch, texts in slices(batches):
            w = words(lowered(texts))
            yield {"event": events(w.code, w.offset, order)[0], "word": np.concatenate([w.code, np.repeat(_END_WORD, len(texts))])}

    model, found = train(rows.where(~F.col("held_out")).select("text"), seen, order, folder, ranges, ("word",))
    total, distinct = found["word"]["total"], found["word"]["keys"]

    def scored(batches):
        vocabulary = HashArrays(folder, "word", ranges)
        for batch, texts in slices(batches):
            w = words(lowered(texts))
            names, back = np.unique(np.concatenate([_END_WORD, w.code]), return_inverse=True)
            (count,) = vocabulary.find(names, "count")
            base = np.log10((count + 1) / (total + distinct + 1))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "held_out": batch.column("held_out"),
                "n_tokens": np.diff(w.offset) + 1,
                "n_known": sums((count > 0)[back[1:]], w.offset) + (count[back[0]] > 0),
                "train_tokens": np.full(len(texts), total),
                "base_score": sums(base[back[1:]], w.offset) + base[back[0]],
                "score": model.score(w.code, w.offset),
            })

    types = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return rows.mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {types}")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document scored by a model of six sevenths of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
