"""Rules that drop documents which don't read like text.

Simple counts find very short and repetitive documents. What is left is held
against a character model of other documents: those whose perplexity lies
far above or below what is usual in their language are dropped as well. High
values mean garbled text, low ones generated filler.
"""

from __future__ import annotations

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.ngram_model import events, train
from souk.llm.shared import shared_folder, stored
from souk.llm.text_arrays import byte_class, lines, repeats, run_hashes, slices, sums, windows, words, byte_values

SYMBOLS = byte_class(b"#*$%&|<>")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _counts(texts) -> dict[str, np.ndarray]:
    w = words(texts)
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[w.start] += 1
    np.subtract.at(inside, w.end, 1)
    starts_char = (texts.data & 0xC0) != 0x80
    start, end, first = lines(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    full = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    _, new_line = repeats(run_hashes(texts.data, start[full], end[full]), row[full])
    of = w.text
    three = np.flatnonzero(of[2:] == of[:-2]) if len(of) > 2 else np.zeros(0, np.int64)
    often = three[repeats(windows(w.code, 3)[three], of[three])[0] > 1]
    again = np.zeros(len(w.code), bool)
    for k in range(3):
        again[often + k] = True
    return {
        "n_words": np.diff(w.offset),
        "word_chars": texts.per_text(starts_char & (np.cumsum(inside[:-1], dtype=np.int8) > 0)),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(row[full][~new_line], minlength=len(texts)),
        "n_repeat_words": sums(again, w.offset),
    }


def judge_documents(docs: DataFrame, order: int = 5, width: float = 6.0, ranges: int | None = None) -> DataFrame:
    """Count, measure and judge every text of ``docs`` (doc_id, text, lang; more columns are ignored).

    Columns: doc_id, lang, the counts, base_failed (under 50 words, or over
    half of them in repeated three-word windows), log_perplexity (natural, a
    character byte), low and high (its language's band) and kept. The band
    lies ``width`` times the usual spread around the median of the documents
    that pass the counts; the usual spread is half the range of the middle
    half, at least 0.01. A null language is one of its own. A null text has no
    words and fails; repeated rows are judged alike.

    Texts are dealt into two halves by their hash, and each half is measured by
    the model of the other, so that neither a text nor its exact copies make it
    look likely.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/characters-{uuid.uuid4().hex}"
    rows = docs.select("doc_id", "text", "lang")
    halves = [rows.where(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2)) == k) for k in (0, 1)]

    def seen(batches):
        for _, texts in slices(batches):
            yield {"event": events(byte_values()[texts.data], texts.offset, order)[0]}

    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    models = [train(half.select("text"), seen, order, f"{folder}/{k}", ranges)[0] for k, half in enumerate(halves)]

    def measured(model, batches):
        for batch, texts in slices(batches):
            score = model.score(byte_values()[texts.data], texts.offset)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang": batch.column("lang")} | {k: v.astype(np.int64) for k, v in _counts(texts).items()}
                                  | {"log_perplexity": -score * np.log(10) / (np.diff(texts.offset) + 1)})

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang")]
    columns = ", ".join([*kinds, *(f"{c} bigint" for c in COUNTS), "log_perplexity double"])
    first, second = (half.mapInArrow(partial(measured, model), columns) for half, model in zip(halves, reversed(models)))
    found = stored(first.union(second), "measured")
    found = found.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    q = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75])
    spread = width * F.greatest((F.col("q")[2] - F.col("q")[0]) / 2, F.lit(0.01))
    bands = found.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(q.alias("q")).select("of", (F.col("q")[1] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return found.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of").withColumn("kept", ~F.col("base_failed") & inside)


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its counts, its perplexity and whether the rules keep it."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
