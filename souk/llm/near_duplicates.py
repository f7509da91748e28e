"""Group documents whose sets of word shingles are nearly equal.

A document's signature is a row of min-hashes cut to 16 bits; two documents
differ in about as many of its places as their sets differ in share. The
places form chunks. If two signatures differ in fewer places than twice the
number of chunks, some chunk has one error at most, so the two agree on that
chunk with one place left out. Looking up every chunk with each place left out
once thus finds all pairs below that distance. Pairs are then confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.shared import stored
from souk.llm.text_arrays import Texts, lowered, mixed, slices, spread, sums, windows, words

#: Places of a chunk. A pair at similarity 0.85 has two errors or more in a chunk with probability 0.11.
CHUNK = 4
#: Documents of one group that are compared with each other in one step.
BLOCK = 1024
#: Bits that mark documents with possible partners: at most 2^18 rows of 64 bits are sent to every task.
MARKS = 1 << 24


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text as ordered 48-bit hashes, and where each text's begin."""
    w = words(lowered(texts))
    n = np.diff(w.offset)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    row = np.repeat(np.arange(len(texts)), count)
    code = np.zeros(len(row), np.uint64)
    full = windows(w.code, size)
    whole = (n >= size)[row]
    code[whole] = full[spread(w.offset[:-1][n >= size], w.offset[:-1][n >= size] + count[n >= size])]
    for k in np.flatnonzero((n > 0) & (n < size)):
        code[np.searchsorted(row, k)] = windows(w.code[w.offset[k] : w.offset[k + 1]], int(n[k]))[0] ^ np.uint64(n[k])
    placed = np.sort((row.astype(np.uint64) << np.uint64(48)) | (code >> np.uint64(16)))
    placed = placed[np.concatenate(([True], placed[1:] != placed[:-1]))] if len(placed) else placed
    return placed << np.uint64(16), np.searchsorted(placed >> np.uint64(48), np.arange(len(texts) + 1).astype(np.uint64))


def _signatures(sets: np.ndarray, offset: np.ndarray, places: int) -> np.ndarray:
    """The lowest of each place's hashes over each set, cut to 16 bits; sets must not be empty."""
    base = mixed(sets)
    out = np.empty((len(offset) - 1, places), np.uint64)
    for k, by in enumerate(mixed(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)):
        out[:, k] = np.minimum.reduceat(base * by ^ (base >> np.uint64(32)), offset[:-1])
    return mixed(out) & np.uint64(0xFFFF)


def _chunk_keys(signature: np.ndarray) -> np.ndarray:
    """A key for each chunk and place left out, one row for each signature."""
    chunks = signature.reshape(len(signature), -1, CHUNK)
    keys = [(chunks[:, c, [p for p in range(CHUNK) if p != out]] << np.array([0, 16, 32], np.uint64)).sum(1, dtype=np.uint64) ^ np.uint64((c * CHUNK + out) << 48)
            for c in range(chunks.shape[1]) for out in range(CHUNK)]
    return mixed(np.stack(keys, 1))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, which the batches are sorted by."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([batch.column(i).to_numpy() for i in range(keys)], 1)
        edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), len(batch)]
        if held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(edges, edges[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest number of a set that chains of links lead to."""
    n, size = len(sets), np.array([len(s) for s in sets])
    row = np.repeat(np.arange(n), size)
    code, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(often > 1) - 1
    row, column = row[often[column] > 1], rank[column[often[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float32)
    step = max(64, (4 << 20) // n)
    for low in range(0, int((often > 1).sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        part = np.zeros((n, step), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        both += part @ part.T
    linked = 100 * both.astype(np.int64) >= percent * (size[:, None] + size - both.astype(np.int64))
    label, a_b = np.arange(n), np.nonzero(linked)
    while True:
        lowest = label.copy()
        np.minimum.at(lowest, a_b[0], label[a_b[1]])
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def components(edges: DataFrame) -> DataFrame:
    """The lowest id that each id of ``edges`` (a, b) is connected with, as (id, component).

    Each round joins every id to its lowest neighbour and goes on with the
    edges between the joined ids, until none are left.
    """
    joined = None
    while True:
        both = edges.union(edges.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("parent"))
        parent = stored(parent, "parents")
        joined = parent if joined is None else joined.join(parent.select(F.col("id").alias("parent"), F.col("parent").alias("next")), "parent", "left").select("id", F.coalesce("next", "parent").alias("parent"))
        of = lambda end: parent.select(F.col("id").alias(end), F.col("parent").alias(f"{end}_"))
        edges = stored(edges.join(of("a"), "a").join(of("b"), "b").select(F.col("a_").alias("a"), F.col("b_").alias("b")).where("a != b").distinct(), "edges")
        if edges.isEmpty():
            return joined.withColumnRenamed("parent", "component")


def group_near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5, chunks: int = 6) -> DataFrame:
    """Link documents whose sets share at least ``percent`` of all their shingles.

    ``docs`` has doc_id and text; more columns are ignored. A shingle is
    ``size`` words on end, without regard to the case of A-Z; a text of fewer
    words is one shingle, and one without words (or null) has none and no
    links. Returns doc_id, n_shingles and component_id, the lowest doc_id that
    links lead to. Repeated rows have one component.

    Documents with equal sets are one from the start, so any number of copies
    costs one row. Those that share a key are gathered at the lowest of them;
    large groups are dealt out as pairs of blocks. A group returns at most one
    link for each of its members.
    """

    def described(batches):
        for batch, texts in slices(batches):
            sets, offset = shingles(texts, size)
            n, spot = np.diff(offset), mixed(sets)
            full = np.flatnonzero(n)
            signature = np.zeros((len(n), chunks * CHUNK), np.uint64)
            if len(full):
                signature[full] = _signatures(sets, np.append(offset[:-1][full], len(sets)), chunks * CHUNK)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spot)))
            total2 = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(spot))))
            one, two = ((t[offset[1:]] - t[offset[:-1]]).view(np.int64) for t in (total, total2))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": n, "one": one, "two": two, "signature": pa.array([s.tobytes() for s in signature.astype(np.uint16)], pa.binary())})

    rows = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(described, f"doc_id {kind}, n_shingles bigint, one bigint, two bigint, signature binary"), "signatures")
    same = ["n_shingles", "one", "two"]
    classes = stored(found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")

    def looked_up(batches):
        for batch in batches:
            signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(len(batch), -1)
            keys = _chunk_keys(signature.astype(np.uint64))
            yield pa.record_batch({"key": keys.view(np.int64).ravel(), "id": np.repeat(batch.column("id").to_numpy(), keys.shape[1])})

    keyed = classes.select("id", "signature").mapInArrow(looked_up, "key bigint, id bigint")
    lowest = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(keyed.join(lowest, "key").select("hub", "id").distinct(), "members")

    def as_sets(batches):
        for batch, texts in slices(batches):
            sets, offset = shingles(texts, size)
            yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array([sets[a:b].tobytes() for a, b in zip(offset, offset[1:])], pa.binary())})

    # Most documents have no partner. A bitmap of fixed size keeps most of their texts from being read into sets.
    spot = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    marks = members.select(F.floor(spot / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {MARKS}) % 64 AS int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    texts = rows.withColumnRenamed("doc_id", "id").withColumn("word", F.floor(spot / 64)).join(F.broadcast(marks), "word")
    texts = texts.where(F.expr(f"getbit(bits, cast(pmod(xxhash64(id), {MARKS}) % 64 AS int)) = 1")).select("id", "text")
    sets = texts.mapInArrow(as_sets, "id bigint, shingles binary")
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = members.join(blocks, "hub").select("hub", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = cells.select("hub", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "id")

    def confirmed(batches):
        for group in _groups(batches, 3):
            ids = group.column("id").to_numpy()
            label = _links([np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()], percent)
            far = label != np.arange(len(ids))
            yield pa.record_batch({"a": ids[far], "b": ids[label[far]]})

    cell = ["hub", "row", "column"]
    dealt = cells.join(sets, "id").select(*cell, "id", "shingles").repartition(*cell).sortWithinPartitions(*cell)
    links = stored(dealt.mapInArrow(confirmed, "a bigint, b bigint").where("a != b").distinct(), "links")
    merged = classes.select(*same, "id").join(components(links), "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    return found.select("doc_id", *same).join(merged, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group; the lowest document of each group is kept."""
    grouped = group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
