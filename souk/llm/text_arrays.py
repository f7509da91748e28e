"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a longest run of bytes of one class. All classes used here hold
every byte above 0x7F, so a run of bytes is also a run of code points. Words
are named by 64-bit hashes; two different words agree with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text handled at once; a longer single text is still taken whole.
CHUNK_BYTES = 2 << 20
#: Texts handled at once.
CHUNK_TEXTS = 50_000
_ODD = 0x9E3779B97F4A7C15


def byte_class(members: Iterable[int]) -> np.ndarray:
    """A table of 256 flags, set for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(SPACE)
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number and of its inverse, modulo 2^64."""
    out = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return tuple(out)


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each ``[start, end)``, wherever they lie."""
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * up[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Texts:
    """Bytes of consecutive texts; ``offset`` holds where each begins, and the end."""

    data: np.ndarray
    offset: np.ndarray

    def __len__(self) -> int:
        return len(self.offset) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flags are set among each text's bytes."""
        return sums(flags, self.offset)


def sums(values: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive offsets."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offset[1:]] - total[offset[:-1]]


def spread(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of each range ``[start, end)``, range after range."""
    size = end - start
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


@dataclass
class Words:
    """Words in text order: byte range, hash, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    offset: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.offset) - 1), np.diff(self.offset))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batches cut to about ``limit`` bytes of text each, with the text's bytes; null counts as empty."""
    for batch in batches:
        column = batch.column(text)
        column = (pc.fill_null(column, "") if column.null_count else column).cast(pa.large_string())
        _, where, data = column.buffers()
        where = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, min(first + CHUNK_TEXTS, int(np.searchsorted(where, where[first] + limit, "right")) - 1))
            yield batch.slice(first, last - first), Texts(data[where[first] : where[last]], where[first : last + 1] - where[first])
            first = last


def lowered(texts: Texts) -> Texts:
    """The texts with A-Z in lower case."""
    return Texts(_LOWER[texts.data], texts.offset)


def words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The words of each text, in order."""
    n = len(texts.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[texts.data]
    edge = np.zeros(n + 1, bool)
    edge[texts.offset] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(start, end, run_hashes(texts.data, start, end), np.searchsorted(start, texts.offset))


def windows(code: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` codes from each position on; the last ``size - 1`` positions have none."""
    n = max(0, len(code) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out + code[k : k + n]) * np.uint64(_ODD)
        out ^= out >> np.uint64(29)
    return mixed(out)


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line of the texts, split at line feeds, starts and ends, and where each text's lines begin."""
    feed = np.flatnonzero(texts.data == 0x0A)
    before = np.searchsorted(feed, texts.offset)
    first = before + np.arange(len(texts.offset))
    start, end = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    own = np.searchsorted(texts.offset[1:], feed, "right")
    start[first[:-1]], end[first[1:] - 1] = texts.offset[:-1], texts.offset[1:]
    start[np.arange(len(feed)) + own + 1], end[np.arange(len(feed)) + own] = feed + 1, feed
    return start, end, first


def repeats(code: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each code comes in its own text, and which of them are the first of their kind there."""
    _, first, back, count = np.unique(mixed(code + text.astype(np.uint64) * np.uint64(_ODD)), return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(code), bool)
    is_first[first] = True
    return count[back], is_first
