"""Score texts for toxicity by the labelled examples that are most like them.

Texts are compared by the cosine of their TF-IDF vectors over all words of the
examples. A word that toxic examples use far more often than others weighs
more, so that insults aren't drowned by a long text's other words. Each word
lists the examples that have it, so a text is compared only where it shares a
word. The few words that many examples have would make these lists long; their
weights lie in a matrix instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.text_arrays import ALPHANUMERIC, lowered, slices, spread, words

#: Texts that are looked up together, and at most how many entries of their words' lists, unless one text has more.
QUERIES = 128
ENTRIES = 1 << 19
#: Words that more than one in so many examples have are common.
COMMON = 32


def counted_words(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of each different word of each text, in order of texts."""
    w = words(lowered(texts), ALPHANUMERIC)
    order = np.lexsort((w.code, w.text))
    text, code = w.text[order], w.code[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (code[1:] != code[:-1]))[: len(text)])
    return text[first], code[first], np.diff(np.append(first, len(text)))


def known_words(names: np.ndarray, row: np.ndarray, code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counted words that ``names`` holds, by their place in it."""
    at = np.searchsorted(names, code)
    known = np.append(names, np.uint64(0))[at] == code
    known &= at < len(names)
    return row[known], at[known], n[known]


def leaning(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, terms: int) -> np.ndarray:
    """How much each word counts for its use in toxic examples: twice the standard errors by which it exceeds the usual share, at least 1.

    One example less and one unit of variance more keep rare words from standing out by chance.
    """
    share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6) if len(toxic) else 0.5
    n, bad = np.bincount(term, minlength=terms), np.bincount(term, toxic[row], terms)
    return np.maximum(1, 2 * (bad - 1 - n * share) / np.sqrt(1 + n * share * (1 - share)))


def weighted(row: np.ndarray, term: np.ndarray, n: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every entry of the rows' unit vectors; ``n`` says how often a row has the term."""
    weight = (1 + np.log(n)) * weights[term]
    norm = np.sqrt(np.bincount(row, weight**2)) if len(row) else weight
    return row, term, weight / norm[row]


def alike_together(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, terms: int) -> np.ndarray:
    """An order of the examples that puts those of one language and label side by side, by the most widespread word of each.

    What a text has in common with them then lies close together in memory.
    """
    place = np.zeros(terms, np.int64)
    place[np.argsort(-np.bincount(term, minlength=terms), kind="stable")] = np.arange(terms)
    first = np.full(len(toxic), terms)
    np.minimum.at(first, row, place[term])
    return np.lexsort((toxic, first))


@dataclass
class Examples:
    """An inverted index of labelled examples."""

    toxic: np.ndarray
    terms: int
    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def __post_init__(self):
        # Words of many examples: a full row of weights each, one for every example.
        often = np.flatnonzero(np.bincount(self.term, minlength=self.terms) * COMMON > len(self.toxic))
        self.common = np.full(self.terms, -1, np.int32)
        self.common[often] = np.arange(len(often))
        self.full = np.zeros((len(often), len(self.toxic)), np.float32)
        rare = self.common[self.term] < 0
        self.full[self.common[self.term[~rare]], self.row[~rare]] = self.weight[~rare]
        # The others: a list of the examples that have the word, and its weights there.
        order = np.flatnonzero(rare)[np.lexsort((self.row[rare], self.term[rare]))]
        self.lists = np.searchsorted(self.term[order], np.arange(self.terms + 1)).astype(np.int32)
        self.row, self.weight = self.row[order].astype(np.int32), self.weight[order].astype(np.float32)
        self.term = None

    def nearest(self, texts: int, row, term, weight, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples of each text and their similarities; -1 and 0 where fewer share a term. ``row`` ascends."""
        near, close = np.full((texts, k), -1), np.zeros((texts, k))
        edge = np.searchsorted(row, np.arange(texts + 1))
        work = np.append(0, np.cumsum(self.lists[term + 1] - self.lists[term]))[edge]
        low, most = 0, min(k, len(self.toxic))
        while low < texts and len(self.toxic):
            high = max(low + 1, min(low + QUERIES, texts, int(np.searchsorted(work, work[low] + ENTRIES, "right")) - 1))
            a, b = edge[low], edge[high]
            near[low:high, :most], close[low:high, :most] = self._nearest(high - low, row[a:b] - low, term[a:b], weight[a:b], most)
            low = high
        return near, close

    def _nearest(self, texts: int, row, term, weight, k: int) -> tuple[np.ndarray, np.ndarray]:
        common = self.common[term]
        own = np.zeros((texts, len(self.full)), np.float32)
        own[row[common >= 0], common[common >= 0]] = weight[common >= 0]
        found = own @ self.full  # similarity by common words alone
        size = self.lists[term + 1] - self.lists[term]
        entry = spread(self.lists[term], self.lists[term + 1])
        place = np.repeat(row * len(self.toxic), size) + self.row[entry]
        found += np.bincount(place, np.repeat(weight, size) * self.weight[entry], found.size).reshape(found.shape)
        least = np.partition(found, -k, 1)[:, -k, None]
        query, example = np.divmod(np.flatnonzero((found > 0) & (found >= least)), len(self.toxic))
        order = np.lexsort((example, -found[query, example], query))
        query, example = query[order], example[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, example, rank = query[rank < k], example[rank < k], rank[rank < k]
        near, close = np.full((texts, k), -1), np.zeros((texts, k))
        near[query, rank], close[query, rank] = example, found[query, example]
        return near, close

    def evidence(self, near: np.ndarray, close: np.ndarray) -> np.ndarray:
        """What the neighbours say: votes weighted by nearness, for and against, as features of a score."""
        weight = np.where(near >= 0, close**2, 0)
        bad = np.where(near >= 0, self.toxic[near], 0) if len(self.toxic) else weight * 0
        return np.stack([np.ones(len(near)), (weight * bad).sum(1) / (weight.sum(1) + 1e-3), np.log1p((weight * bad).sum(1)), np.log1p((weight * (1 - bad)).sum(1)), near[:, 0] < 0], 1)


def _calibrated(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic score, by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3, k: int = 16, max_examples: int = 8000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by examples from ``labels`` (doc_id, toxic).

    Examples are at most ``max_examples`` labelled documents for which
    ``held_out`` isn't true, picked by a hash of their id. How many documents
    use a word is counted over all of ``docs``. The neighbours' votes are
    turned into probabilities by how they fit each example when it is left
    out. Returns doc_id, held_out, score, predicted (score at least
    ``threshold``), evidence (doc_ids of the three nearest examples) and
    similarity (theirs). Texts that share no word with an example, empty and
    null ones among them, get one score, fitted to such examples; without
    labels all scores are 0.5. Null labels are ignored; repeated rows score
    alike; ids may have any type; more columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    picked = labels.where("toxic IS NOT NULL").join(rows.where(~F.col("held_out")).select("doc_id"), "doc_id", "left_semi")
    picked = picked.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def used(batches):
        for batch, texts in slices(batches):
            row, code, n = counted_words(texts)
            edges = np.searchsorted(row, np.arange(len(texts) + 1))
            codes, counts = (pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in (code, n.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), codes, counts], names=["doc_id", "toxic", "words", "counts"])

    shape = f"doc_id {id_type}, toxic double, words binary, counts binary"
    found = rows.join(picked, "doc_id").select("doc_id", "text", "toxic").mapInArrow(used, shape).groupBy("doc_id").agg(
        F.min(F.struct("words", "counts", "toxic")).alias("own")).select("doc_id", "own.*").orderBy("doc_id").toArrow().combine_chunks()
    ids, toxic = pa.concat_arrays(found["doc_id"].chunks) if len(found) else pa.array([], found.schema.field("doc_id").type), found["toxic"].to_numpy()
    lists = [np.frombuffer(w, np.uint64) for w in found["words"].to_pylist()]
    row = np.repeat(np.arange(len(lists)), [len(w) for w in lists]).astype(np.int64)
    names, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *lists]), return_inverse=True)
    n = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(c, np.int32) for c in found["counts"].to_pylist())])
    del found, lists  # the driver has no more use for them
    order = alike_together(row, term, toxic, len(names))
    ids, toxic, row = ids.take(pa.array(order)), toxic[order], np.argsort(order)[row]
    order = np.argsort(row, kind="stable")
    row, term, n = row[order], term[order], n[order]

    def counted(batches):
        often = np.zeros(len(names) + 1, np.int64)
        for _, texts in slices(batches):
            often[:-1] += np.bincount(known_words(names, *counted_words(texts))[1], minlength=len(names))
            often[-1] += len(texts)
        seen = np.flatnonzero(often)
        yield pa.record_batch({"term": seen, "n": often[seen]})

    often = np.zeros(len(names) + 1)
    sums = rows.select("text").mapInArrow(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    often[sums["term"].to_numpy()] = sums["n"].to_numpy()
    weights = (np.log((often[-1] + 1) / (often[:-1] + 1)) + 1e-3) * leaning(row, term, toxic, len(names))
    vectors = weighted(row, term, n, weights)
    examples = Examples(toxic, len(names), *vectors)
    near, close = examples.nearest(len(toxic), *vectors, k + 1)
    self_last = np.argsort(near == np.arange(len(toxic))[:, None], 1, kind="stable")[:, :k]
    fit = _calibrated(examples.evidence(np.take_along_axis(near, self_last, 1), np.take_along_axis(close, self_last, 1)), toxic)

    def scored(batches):
        for batch, texts in slices(batches):
            near, close = examples.nearest(len(texts), *weighted(*known_words(names, *counted_words(texts)), weights), k)
            score = 1 / (1 + np.exp(-np.clip(examples.evidence(near, close) @ fit, -30, 30)))
            shown = near[:, :3] >= 0
            edge = pa.array(np.append(0, np.cumsum(shown.sum(1))), pa.int32())
            evidence, similarity = (pa.ListArray.from_arrays(edge, x) for x in (ids.take(pa.array(near[:, :3][shown])), pa.array(close[:, :3][shown])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32)), evidence, similarity],
                                             names=["doc_id", "held_out", "score", "predicted", "evidence", "similarity"])

    return rows.mapInArrow(scored, f"doc_id {id_type}, held_out boolean, score double, predicted int, evidence array<{id_type}>, similarity array<double>")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document scored by labelled examples from three quarters of the documents."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
