"""Judge documents by their passages, weighted by how much each one tells.

A document is a bag of passages of which only the whole has a label. Each
passage is encoded; a gated attention learns from the labels how much each
encoding counts; the weighted mean of the encodings gives the score. So a bad
passage in a long text can decide, though no passage was ever labelled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.text_arrays import Texts, byte_class, repeats, slices, sums, words

PASSAGE_WORDS = 64
#: Kinds of bytes whose shares describe a passage.
KINDS = [byte_class(k) for k in (range(0x41, 0x5B), range(0x30, 0x3A), b"|", b"#$%&*<>@^~_=+\\/{}[]", b"!?", b".", b",;:", b"\n", range(0x80, 0x100))]
N_FEATURES = len(KINDS) + 6


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's begin. A text without words is one passage."""
    w = words(texts)
    n = np.diff(w.offset)
    count = np.maximum(1, -(-n // PASSAGE_WORDS))
    first = np.append(0, np.cumsum(count))
    place = np.arange(first[-1]) - np.repeat(first[:-1], count)
    word = np.append(np.repeat(w.offset[:-1], count) + place * PASSAGE_WORDS, len(w.code))
    byte = np.append(w.start, len(texts.data))[word]
    byte[first[:-1]] = texts.offset[:-1]
    byte[-1] = len(texts.data)
    size, filled = np.maximum(1, np.diff(byte)), np.maximum(1, np.diff(word))
    length = w.end - w.start
    of = np.repeat(np.arange(len(size)), np.diff(word))
    _, new = repeats(w.code, of)
    again = np.zeros(len(w.code), bool)
    again[1:] = (w.code[1:] == w.code[:-1]) & (of[1:] == of[:-1])
    mean = sums(length, word) / filled
    columns = [*(sums(k[texts.data], byte) / size for k in KINDS), mean / 10, sums(length**2, word) / filled / 100, sums(~new, word) / filled, sums(again, word) / filled,
               np.diff(word) / PASSAGE_WORDS, np.log1p(np.repeat(n, count)) / 10]
    return np.stack(columns, 1), first


class AttentionModel:
    """Encoder, gated attention and score, fitted by gradient steps."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        r = np.random.default_rng(seed)
        self.shift, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)
        shapes = {"encode": (N_FEATURES + 1, hidden), "tanh": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,), "score": (hidden + 1,)}
        self.w = {k: r.normal(0, 0.3, s) for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.w, {}
        f["x"] = np.column_stack([np.clip((x - self.shift) / self.scale, -6, 6), np.ones(len(x))])
        f["h"] = np.tanh(f["x"] @ w["encode"])
        f["t"], f["g"] = np.tanh(f["h"] @ w["tanh"]), 1 / (1 + np.exp(-(f["h"] @ w["gate"])))
        e = (f["t"] * f["g"]) @ w["attend"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        e = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
        f["a"], f["bag"] = e / np.add.reduceat(e, first[:-1])[bag], bag
        f["z"] = np.add.reduceat(f["a"][:, None] * f["h"], first[:-1])
        f["p"] = 1 / (1 + np.exp(-np.clip(f["z"] @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return f

    def predict(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)["p"]

    def _gradient(self, f: dict[str, np.ndarray], y: np.ndarray) -> dict[str, np.ndarray]:
        w, d = self.w, (f["p"] - y) / len(y)
        dz = (d[:, None] * w["score"][:-1])[f["bag"]]
        da = (dz * f["h"]).sum(1)
        de = f["a"] * (da - np.bincount(f["bag"], f["a"] * da)[f["bag"]])
        dtg = de[:, None] * w["attend"]
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T
        return {"encode": f["x"].T @ (dh * (1 - f["h"] ** 2)), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ de, "score": np.append(f["z"].T @ d, d.sum())}

    def fit(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.02) -> AttentionModel:
        if not len(y):
            self.w["score"][:] = 0
            return self
        self.shift, self.scale = x.mean(0), x.std(0) + 1e-3
        m, v = ({k: np.zeros_like(a) for k, a in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in self._gradient(self._forward(x, first), y).items():
                g = g + 1e-4 * self.w[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                self.w[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
        return self


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7, max_examples: int = 4000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of ``labels`` (doc_id, quality).

    The model is fitted on at most ``max_examples`` labelled documents for
    which ``held_out`` isn't true, picked by a hash of their id; all their
    passages count. Returns doc_id, held_out, score (how likely the label is
    1) and predicted (score at least ``threshold``). An empty or null text is
    one passage without words; without labels all scores are 0.5. Null labels
    are ignored; repeated rows score alike; more columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    picked = labels.where("quality IS NOT NULL").join(rows.where(~F.col("held_out")).select("doc_id"), "doc_id", "left_semi")
    picked = picked.groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def described(batches):
        for batch, texts in slices(batches):
            x, first = passages(texts)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "x": pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())})

    found = rows.join(picked, "doc_id").select("doc_id", "text", "quality").mapInArrow(described, "doc_id bigint, quality double, x binary").toPandas()
    found = found.drop_duplicates("doc_id").sort_values("doc_id")
    bags = [np.frombuffer(b).reshape(-1, N_FEATURES) for b in found["x"]]
    model = AttentionModel().fit(np.concatenate([np.zeros((0, N_FEATURES)), *bags]), np.append(0, np.cumsum([len(b) for b in bags])).astype(np.int64), found["quality"].to_numpy())

    def scored(batches):
        for batch, texts in slices(batches):
            score = model.predict(*passages(texts))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": score, "predicted": (score >= threshold).astype(np.int32)})

    return rows.mapInArrow(scored, "doc_id bigint, held_out boolean, score double, predicted int")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document scored by a model of labels from three quarters of the documents."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
