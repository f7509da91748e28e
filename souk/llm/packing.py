"""Pack tokenised documents into training sequences of one length.

How full sequences get depends only on how many pieces there are of each
length, and there are no more lengths than a sequence has tokens. So the whole
corpus is packed at once from a small table of counts; each piece then finds
its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.shared import stored
from souk.llm.text_arrays import slices
from souk.llm.tokens import encoder


class _Bins:
    """Runs of sequences that are filled alike, by the tokens they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.gaps: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.placed: dict[int, int] = defaultdict(int)

    def add(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if not self.runs[gap]:
                insort(self.gaps, gap)
            self.runs[gap].append((first, count))

    def open(self, count: int) -> int:
        self.opened += count
        return self.opened - count

    def put(self, length: int, first: int, count: int, gap: int) -> None:
        """The next ``count`` pieces of a length, one into each of as many sequences that have ``gap`` left."""
        self.places.append((length, self.placed[length], first, self.capacity - gap, count))
        self.placed[length] += count

    def best_fit(self, length: int, count: int) -> None:
        """Fill the smallest gaps that suffice, each as far as it goes, then open sequences."""
        while count:
            at = bisect_left(self.gaps, length)
            if at < len(self.gaps):
                gap = self.gaps[at]
                first, size = self.runs[gap].pop()
                if not self.runs[gap]:
                    self.gaps.pop(at)
            else:
                gap, size = self.capacity, -(-count // (self.capacity // length))
                first = self.open(size)
            each = gap // length
            full = min(size, count // each)
            for k in range(each if full else 0):
                self.put(length, first, full, gap - k * length)
            self.add(gap - each * length, first, full)
            count -= full * each
            if full < size:
                rest = min(count, each)
                for k in range(rest):
                    self.put(length, first + full, 1, gap - k * length)
                self.add(gap - rest * length, first + full, 1)
                self.add(gap, first + full + 1, size - full - 1)
                count -= rest


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first number, first sequence, offset, how many.

    Pieces above a third of the capacity can share a sequence with one other
    such piece at most. They are matched first, the longest with the longest
    that fits beside it, which gives the most pairs. The shorter ones then
    fill the gaps, longest first, each in the smallest gap that holds it.
    """
    bins, left = _Bins(capacity), dict(counts)
    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        for other in reversed(large[: bisect_left(large, capacity - length + 1)]):
            pairs = left[length] // 2 if other == length else min(left[length], left[other])
            if pairs and other <= length:
                first = bins.open(pairs)
                for n, gap in ((length, capacity), (other, capacity - length)):
                    bins.put(n, first, pairs, gap)
                    left[n] -= pairs
                bins.add(capacity - length - other, first, pairs)
        bins.add(capacity - length, first := bins.open(left[length]), left[length])
        if left[length]:
            bins.put(length, first, left[length], capacity)
        left[length] = 0
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        bins.best_fit(length, left[length])
    return np.array(sorted(bins.places), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, keep: tuple[str, Callable[[bytes], object]] = ("ids binary", bytes)) -> DataFrame:
    """Tokenise every text of ``docs`` (doc_id, text; more columns are ignored) and pack all of them.

    ``tokenizer`` is the path of a vocabulary file on the machine that calls
    this. Each document ends with the id ``end``; a null or empty text is that
    id alone. Documents above the capacity are cut into full pieces, of which
    the first may be shorter. Returns a row for each piece: doc_id, piece,
    start (ids before it), length, what ``keep`` makes of its ids (as
    little-endian unsigned 32-bit numbers; by default the ids), sequence_id
    and offset. Sequences are filled from offset 0 without gaps. Repeated rows
    are packed as often as they come.
    """
    with open(tokenizer, encoding="utf-8") as f:
        file = f.read()
    kept, make = keep
    last_id = np.array([end], "<u4").tobytes()

    def pieces(batches):
        of_length, task = defaultdict(int), TaskContext.get().partitionId()
        for batch, texts in slices(batches, limit=3 << 20):
            ids, offset = encoder(file).encode(texts)
            out = []
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), offset.tolist(), offset[1:].tolist()):
                own, n, start = ids[first:last].tobytes() + last_id, last - first + 1, 0
                for piece in range(-(-n // capacity)):
                    stop = n - (-(-n // capacity) - 1 - piece) * capacity
                    out.append((doc_id, piece, start, stop - start, make(own[4 * start : 4 * stop]), task, of_length[stop - start]))
                    of_length[stop - start] += 1
                    start = stop
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, {kept}, task int, nth bigint"
    empty = docs.sparkSession.createDataFrame([], schema)
    types, names = [f.type for f in empty.toArrow().schema], empty.columns
    cut = stored(docs.select("doc_id", "text").mapInArrow(pieces, schema), "pieces")

    by_task = cut.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    earlier = by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    plan = plan_sequences({r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}, capacity)
    length, number, sequence, offset, _ = plan.T
    order = (length << 44) + number

    def placed(batches):
        for batch in batches:
            rank = batch.column("nth").to_numpy() + batch.column("before").to_numpy()
            at = np.searchsorted(order, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:5]), pa.array(sequence[at] + rank - number[at]), pa.array(offset[at])], names=[*names[:5], "sequence_id", "offset"])

    return cut.join(earlier, ["length", "task"]).mapInArrow(placed, schema.partition(", task")[0] + ", sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place, and a checksum of its ids."""
    from zlib import crc32

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), file, keep=("ids_crc32 bigint", crc32))
