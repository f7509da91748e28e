"""An interpolated modified Kneser-Ney model over any sequence of symbols.

The probability of a symbol after its context joins two levels. The upper one
discounts how often the symbol followed the context, by three amounts that the
corpus' own counts of rare events set. What the discounts free goes to the
lower one: in how many different contexts the symbol was seen, discounted in
the same way and joined with an even share for every symbol. Of order 2, this
is the usual bigram model.

Symbols and contexts are named by 32-bit hashes, so that an event is one
64-bit key. The events are counted in Spark (see ``hash_arrays``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from souk.llm.hash_arrays import HashArrays, count_keys, read_arrays
from souk.llm.text_arrays import mixed, sums, windows

_LOW = np.uint64(0xFFFFFFFF)
_START, _END = mixed(np.array([101, 102], np.uint64))


def events(code: np.ndarray, offset: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all events of each text, one for each symbol and one for the end, and where each text's begin."""
    texts = len(offset) - 1
    row = np.repeat(np.arange(texts), np.diff(offset))
    padded = np.full(len(code) + texts * order, _START, np.uint64)
    padded[np.arange(len(code)) + row * order + order - 1] = code
    last = offset[1:] + np.arange(texts) * order + order - 1
    padded[last] = _END
    is_event = np.ones(len(padded), bool)
    for k in range(order - 1):
        is_event[offset[:-1] + np.arange(texts) * order + k] = False
    at = np.flatnonzero(is_event)
    context = windows(padded, order - 1)[at - order + 1]
    return (context & ~_LOW) | (padded[at] >> np.uint64(32)), offset + np.arange(texts + 1)


def followers(table: str, keys: np.ndarray, counts: np.ndarray) -> dict[str, dict[str, np.ndarray]]:
    """For each context among the event keys: its events, and how many symbols followed once, twice and more often."""
    if table != "event":
        return {}
    context = keys & ~_LOW
    first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1]))) if len(keys) else np.zeros(0, np.int64)
    of = lambda x: np.add.reduceat(x.astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    return {"context": {"key": context[first], "total": of(counts)} | {f"n{i}": of(counts == i if i < 3 else counts > 2).astype(np.uint32) for i in (1, 2, 3)}}


def discounts(n: dict[str, int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more; half of the usual step where a small corpus can't tell."""
    n1, n2, n3, n4 = (n[f"n{i}"] for i in range(1, 5))
    if not all((n1, n2, n3, n4)):
        return np.array([0, 0.5, 1, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])
    return found if found[1:].all() else np.array([0, 0.5, 1, 1.5])  # without a discount, nothing is left for unseen symbols


@dataclass
class NgramModel:
    """Where a model's arrays lie, and its few numbers."""

    folder: str
    ranges: int
    order: int
    event: dict[str, int]
    symbol: dict[str, int]

    def __post_init__(self):
        self._tables = [HashArrays(self.folder, t, self.ranges) for t in ("event", "context", "symbol")]

    def __reduce__(self):
        return NgramModel, (self.folder, self.ranges, self.order, self.event, self.symbol)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The probability of each of the sorted event keys, as a logarithm."""
        event, context, symbol = self._tables
        (count,) = event.find(keys, "count")
        total, *rare = context.find(keys & ~_LOW, "total", "n1", "n2", "n3")
        names, back = np.unique(keys << np.uint64(32), return_inverse=True)
        (seen_after,) = symbol.find(names, "count")
        low, high = discounts(self.symbol), discounts(self.event)
        n = self.symbol
        spare = low[1] * n["n1"] + low[2] * n["n2"] + low[3] * (n["keys"] - n["n1"] - n["n2"])
        below = (seen_after - low[np.minimum(seen_after, 3)] + spare / (n["keys"] + 1)) / max(1, n["total"])
        freed = sum(high[i + 1] * x for i, x in enumerate(rare))
        known = np.maximum(total, 1)
        p = np.where(total > 0, (count - high[np.minimum(count, 3)] + freed * below[back]) / known, below[back])
        return np.log10(np.maximum(p, 1e-300))

    def score(self, code: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """The logarithm of each text's probability, its end included."""
        keys, first = events(code, offset, self.order)
        names, back = np.unique(keys, return_inverse=True)
        return sums(self.log10(names)[back], first)


def train(rows: DataFrame, keys_of, order: int, folder: str, ranges: int, more: tuple[str, ...] = ()) -> tuple[NgramModel, dict]:
    """Count the events that ``keys_of`` yields as table "event"; ``more`` names further tables it yields.

    Returns the model and the sums of every table.
    """
    found = count_keys(rows, keys_of, ["event", *more], folder, ranges, followers)

    def symbols(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                yield {"symbol": read_arrays(f"{folder}/event-{k}.arrow")["key"] << np.uint64(32)}

    shards = rows.sparkSession.range(0, ranges, 1, min(ranges, 256))
    found |= count_keys(shards, symbols, ["symbol"], folder, ranges)
    return NgramModel(folder, ranges, order, found["event"], found["symbol"]), found
