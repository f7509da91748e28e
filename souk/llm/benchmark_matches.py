"""Find passages of benchmark items in a corpus, by an index of word positions.

The index holds, for each part of the corpus, every word's positions. A phrase
is looked up from its word that is rarest in that part: its positions, moved
by the word's place in the phrase, are the only places where the phrase can
start, and the lists of the next rarest words thin them out. Parts are
searched where they lie, so neither the corpus nor its index is shuffled.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.hash_arrays import read_arrays, write_arrays
from souk.llm.shared import shared_folder, stored
from souk.llm.text_arrays import ALPHANUMERIC, lowered, slices, spread, words

#: Benchmark items that are looked up together.
BLOCK_ITEMS = 50_000
_PLACE = np.uint64(32)


def position_index(docs: DataFrame) -> DataFrame:
    """Store the positions of all words of ``docs`` (doc_id, text; more columns are ignored).

    A row is a part of about 2 MB of text: its documents, where the words of
    each begin, its different words (as hashes) in order, where the list of
    each begins, and the lists. Words are runs of ASCII letters, digits and
    non-ASCII characters, without regard to the case of A-Z.
    """

    def indexed(batches):
        for batch, texts in slices(batches):
            w = words(lowered(texts), ALPHANUMERIC)
            terms, term, size = np.unique(w.code, return_inverse=True, return_counts=True)
            posting = np.sort((term.astype(np.uint64) << _PLACE) | np.arange(len(term), dtype=np.uint64))
            arrays = (w.offset.astype(np.int32), terms, np.append(0, np.cumsum(size)).astype(np.int32), posting.astype(np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.schema.field("doc_id").type)), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], names=["doc_ids", "first", "terms", "lists", "positions"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(indexed, f"doc_ids array<{kind}>, first binary, terms binary, lists binary, positions binary"), "positions")


def _write_phrases(items: DataFrame, folder: str, size: int) -> int:
    """Write the phrases of blocks of items as arrays; returns the number of blocks."""
    blocks = -(-items.count() // BLOCK_ITEMS)

    def written(batches):
        names, code, item, length = [], [], [], []
        for batch, texts in slices(batches):
            w = words(lowered(texts), ALPHANUMERIC)
            n = np.diff(w.offset)
            count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
            start = spread(w.offset[:-1], w.offset[:-1] + count)
            own = np.repeat(np.minimum(n, size), count)
            padded = np.zeros((len(start), size), np.uint64)
            for k in range(size):
                padded[own > k, k] = w.code[start[own > k] + k]
            item.append(np.repeat(np.arange(len(texts)) + len(names), count))
            names += [n or "" for n in batch.column("item_id").to_pylist()]
            code.append(padded)
            length.append(own)
        if names:
            block = f"{folder}/{TaskContext.get().partitionId()}"
            write_arrays(f"{block}.names", {"name": np.array(names, object)})
            write_arrays(f"{block}.phrases", {"item": np.concatenate(item), "length": np.concatenate(length)} | {f"w{k}": np.concatenate(code)[:, k] for k in range(size)})
        yield pa.record_batch({"items": pa.array([len(names)])})

    if blocks:
        items.select(F.col("item_id").cast("string"), "text").repartition(blocks).mapInArrow(written, "items bigint").agg(F.sum("items")).collect()
    return blocks


@lru_cache(1)
def _phrases(block: str, size: int) -> tuple:
    """A block's item names, item and length of each phrase, its different words, and each phrase's as numbers of these."""
    try:
        names, found = read_arrays(f"{block}.names")["name"], read_arrays(f"{block}.phrases")
    except FileNotFoundError:  # no item was dealt to this block
        return np.zeros(0, object), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, size), np.int64)
    terms, word = np.unique(np.stack([found[f"w{k}"] for k in range(size)], 1), return_inverse=True)
    return names, found["item"], found["length"], terms, word.reshape(-1, size)


def _search(first: np.ndarray, terms: np.ndarray, lists: np.ndarray, positions: np.ndarray, phrases: tuple, slop: int) -> tuple[np.ndarray, ...]:
    """Phrase, first position and exactness of every match in one part of the index."""
    _, _, length, wanted, word = phrases
    at = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
    there = terms[at] == wanted if len(terms) else np.zeros(len(wanted), bool)
    often = np.where(there, np.diff(lists)[at], 0) if len(terms) else np.zeros(len(wanted), np.int64)
    size = word.shape[1]
    used = np.arange(size) < length[:, None]
    count = np.where(used, often[word], np.iinfo(np.int64).max)
    able = np.flatnonzero(count.min(1, initial=1) > 0)
    rank = np.argsort(count[able], 1, kind="stable")
    lead = at[word[able, rank[:, 0]]]
    phrase = np.repeat(np.arange(len(able)), lists[lead + 1] - lists[lead])
    anchor = positions[spread(lists[lead], lists[lead + 1])].astype(np.int64)
    keys = (np.repeat(np.arange(len(terms), dtype=np.uint64), np.diff(lists)) << _PLACE) | positions
    doc = np.searchsorted(first, anchor, "right") - 1
    low, high, own = first[doc], first[doc + 1], length[able]

    def has(some, k, least, most):
        """Whether the k-th rarest word of each phrase has a position in the range."""
        term = at[word[able[phrase[some]], rank[phrase[some], k]]].astype(np.uint64) << _PLACE
        found = np.searchsorted(keys, term | np.maximum(least, 0).astype(np.uint64))
        return (found < len(keys)) & (keys[np.minimum(found, len(keys) - 1)] <= (term | most.astype(np.uint64)))

    start = anchor - rank[phrase, 0]
    exact = np.flatnonzero((start >= low) & (start + own[phrase] <= high))
    near = np.arange(len(anchor))
    for k in range(1, size):
        more = own[phrase[exact]] > k
        place = start[exact] + rank[phrase[exact], k]
        exact = exact[~more | has(exact, k, place, place)]
        reach = own[phrase[near]] + slop
        more = own[phrase[near]] > k
        near = near[~more | has(near, k, np.maximum(low[near], anchor[near] - reach), np.minimum(high[near] - 1, anchor[near] + reach))]
    return able[phrase[exact]], start[exact], able[phrase[near]], anchor[near]


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 5) -> DataFrame:
    """Look up every phrase of ``items`` (item_id, text) in every text of ``docs`` (doc_id, text).

    A phrase is ``size`` words on end; an item of fewer words is one phrase,
    an item without words none. Returns a row for each document: doc_id,
    n_words, n_hit (words inside any phrase), items (ids with a phrase there,
    as sorted distinct strings) and near_items (ids of which all words of a
    phrase lie within its length and ``slop`` words of its rarest one, in any
    order; these hold the exact ones too). A null text has no words, a null
    item_id reads as an empty string, repeated rows are looked up alike, and
    more columns are ignored.
    """
    folder = f"{shared_folder(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    blocks = _write_phrases(items, folder, size)

    def matched(batches):
        for batch in batches:
            for row in range(len(batch)):
                first, terms, lists, positions = (np.frombuffer(batch.column(i)[row].as_py(), t) for i, t in zip(range(1, 5), (np.int32, np.uint64, np.int32, np.uint32)))
                first, lists = first.astype(np.int64), lists.astype(np.int64)
                inside = np.zeros(len(positions) + 1, np.int64)
                found: tuple[dict, dict] = {}, {}
                for block in range(blocks):
                    names, item, length, *_ = phrases = _phrases(f"{folder}/{block}", size)
                    exact, start, near, anchor = _search(first, terms, lists, positions, phrases, slop)
                    np.add.at(inside, start, 1)
                    np.subtract.at(inside, start + length[exact], 1)
                    for into, which, where in ((found[0], exact, start), (found[1], near, anchor)):
                        pairs = np.unique(np.stack([np.searchsorted(first, where, "right") - 1, item[which]]), axis=1)
                        for doc, k in pairs.T.tolist():
                            into.setdefault(doc, set()).add(names[k])
                hit = np.append(0, np.cumsum(np.cumsum(inside) > 0))
                ids = batch.column(0)[row].values
                lists_of = [pa.array([sorted(f.get(d, ())) for d in range(len(ids))], pa.list_(pa.string())) for f in found]
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), pa.array(hit[first[1:]] - hit[first[:-1]]), *lists_of], names=["doc_id", "n_words", "n_hit", "items", "near_items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return position_index(docs).mapInArrow(matched, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>, near_items array<string>")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words inside benchmark passages and a digest of the items they come from."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    digest = F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256)
    return find_passages(docs, items).select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("bigint").alias("n_near_items"))
