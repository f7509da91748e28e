"""Counts of 64-bit keys over a whole table, kept as sorted arrays in files.

Tasks sort and add up the keys of their own rows, so a frequent key leaves a
task once. The sums are then dealt by key range; each range becomes one Arrow
file in the shared folder: a column of sorted keys and columns of values.
Workers map the files into memory and search them. Ranges are narrower the
more of them there are, so tasks and files keep their size as the input grows.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a task gathers before it sorts and sends them.
HELD_KEYS = 4 << 20


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def write_arrays(uri: str, columns: dict[str, np.ndarray]) -> None:
    """Write one file, which appears whole or not at all; a repeated task writes the same again."""
    where, path = _opened(uri)
    where.create_dir(path.rpartition("/")[0], recursive=True)
    batch = pa.record_batch([pa.array(v) for v in columns.values()], names=list(columns))
    own = f"{path}.{uuid.uuid4().hex}"
    with where.open_output_stream(own) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    where.move(own, path)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Map one file into memory. A file in a remote store is first copied to an unnamed local file."""
    where, path = _opened(uri)
    if isinstance(where, fs.LocalFileSystem):
        source = pa.memory_map(path)
    else:
        with tempfile.NamedTemporaryFile() as copy, where.open_input_stream(path) as remote:
            shutil.copyfileobj(remote, copy)
            copy.flush()
            source = pa.memory_map(copy.name)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}


class HashArrays:
    """The files of one counted table, opened as they are needed."""

    def __init__(self, folder: str, table: str, ranges: int):
        self.folder, self.table, self.ranges = folder, table, ranges
        self._open: dict[int, dict[str, np.ndarray]] = {}

    def find(self, keys: np.ndarray, *names: str) -> tuple[np.ndarray, ...]:
        """The values of each of the sorted ``keys``; 0 for a key that isn't there."""
        found = tuple(np.zeros(len(keys), np.int64) for _ in names)
        of = key_range(keys, self.ranges)
        edges = [0, *(np.flatnonzero(np.diff(of)) + 1), len(keys)] if len(keys) else []
        for a, b in zip(edges, edges[1:]):
            k = int(of[a])
            if k not in self._open:
                self._open[k] = read_arrays(f"{self.folder}/{self.table}-{k}.arrow")
            columns = self._open[k]
            at = np.searchsorted(columns["key"], keys[a:b])
            at[at == len(columns["key"])] = 0
            hit = columns["key"][at] == keys[a:b] if len(columns["key"]) else np.zeros(b - a, bool)
            for out, name in zip(found, names):
                out[a:b][hit] = columns[name][at[hit]]
        return found


def key_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal parts of all 64-bit values holds each key."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _added(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(first, append=len(keys)) if counts is None else np.add.reduceat(counts, first) if len(keys) else counts
    return keys[first], sizes.astype(np.int64)


def _packed(keys: np.ndarray) -> bytes:
    """Bytes of equal weight lie together: those of sorted keys then compress."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def count_keys(
    rows: DataFrame,
    keys_of: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, np.ndarray]]],
    tables: list[str],
    folder: str,
    ranges: int,
    derive: Callable[[str, np.ndarray, np.ndarray], dict[str, dict[str, np.ndarray]]] = lambda *_: {},
) -> dict[str, dict[str, int]]:
    """Count the keys that ``keys_of`` finds in ``rows``, for several tables in one pass.

    Writes ``<folder>/<table>-<range>.arrow`` with columns key and count, and
    what ``derive(table, keys, counts)`` makes of each range. Returns for each
    table how many keys there are, the sum of their counts, and how many keys
    were counted once, twice, three and four times.
    """

    def sent(batches):
        held, size = {t: [] for t in tables}, 0

        def out():
            for number, table in enumerate(tables):
                keys, counts = _added(np.concatenate([np.zeros(0, np.uint64), *held[table]]))
                edges = np.searchsorted(key_range(keys, ranges), np.arange(ranges + 1))
                yield pa.record_batch({
                    "part": pa.array(np.arange(ranges) + number * ranges, pa.int32()),
                    "keys": pa.array([_packed(keys[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()),
                    "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                })
                held[table] = []

        for found in keys_of(batches):
            for table, keys in found.items():
                held[table].append(keys)
                size += len(keys)
            if size >= HELD_KEYS:
                yield from out()
                size = 0
        yield from out()

    def merged(batches):
        parts: dict[int, list] = {}
        for batch in batches:
            for part, keys, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                parts.setdefault(part, []).append((_unpacked(keys), np.frombuffer(counts, np.uint32).astype(np.int64)))
        for part, found in parts.items():
            table, k = tables[part // ranges], part % ranges
            keys, counts = _added(*map(np.concatenate, zip(*found)))
            write_arrays(f"{folder}/{table}-{k}.arrow", {"key": keys, "count": counts.astype(np.uint32)})
            for name, columns in derive(table, keys, counts).items():
                write_arrays(f"{folder}/{name}-{k}.arrow", columns)
            yield pa.record_batch({"table": pa.array([table]), "keys": pa.array([len(keys)]), "total": pa.array([int(counts.sum())])}
                                  | {f"n{i}": pa.array([int((counts == i).sum())]) for i in range(1, 5)})

    every = rows.sparkSession.range(ranges * len(tables)).selectExpr("cast(id AS int) AS part", "X'' AS keys", "X'' AS counts")  # so that no range lacks a file
    dealt = rows.mapInArrow(sent, "part int, keys binary, counts binary").union(every).repartitionById(ranges * len(tables), "part")
    names = ["keys", "total", "n1", "n2", "n3", "n4"]
    done = dealt.mapInArrow(merged, "table string, " + ", ".join(f"{n} bigint" for n in names))
    return {r["table"]: {n: r[n] for n in names} for r in done.groupBy("table").agg(*(F.sum(n).alias(n) for n in names)).collect()}
