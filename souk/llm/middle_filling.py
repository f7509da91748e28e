"""Turn documents into fill-in-the-middle examples, and back.

A text is cut into prefix, middle and suffix. A mark goes before each part,
and the parts change places inside the text's own bytes: two neighbours are
exchanged by reversing each of them and then both together. The same three
steps undo the exchange, so the text can be rebuilt from its example alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from souk.llm.text_arrays import slices


@dataclass(frozen=True)
class Marks:
    """What stands before the prefix, the suffix and the middle. No mark may end as another begins."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def all(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def _reverse(data: np.ndarray, start: int, end: int) -> None:
    data[start:end] = data[start:end][::-1].copy()


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the neighbours ``[start, cut)`` and ``[cut, end)`` in place."""
    view = np.frombuffer(data, np.uint8)
    _reverse(view, start, cut)
    _reverse(view, cut, end)
    _reverse(view, start, end)


def rearranged(text: bytes, first: int, second: int, suffix_first: bool, marks: Marks) -> bytearray:
    """The example of a text that is cut at two byte positions."""
    prefix, suffix, middle = marks.all
    out = bytearray(text)
    out[second:second] = suffix
    out[first:first] = middle
    out[0:0] = prefix
    middle_at = len(prefix) + first
    suffix_at = middle_at + len(middle) + second - first
    exchange(out, 0 if suffix_first else middle_at, suffix_at, len(out))
    return out


def rebuilt(example: bytes, form: str, marks: Marks) -> bytes:
    """The text that an example was made of."""
    if form == "plain":
        return example
    prefix, suffix, middle = marks.all
    out = bytearray(example)
    if form == "spm":  # suffix, prefix, middle
        moved = example.index(prefix)
        exchange(out, 0, moved, len(out))
        suffix_at, middle_at = len(out) - moved, example.index(middle) - moved
    else:  # prefix, suffix, middle
        start, moved = example.index(suffix), example.index(middle)
        exchange(out, start, moved, len(out))
        suffix_at, middle_at = start + len(out) - moved, start
    del out[suffix_at : suffix_at + len(suffix)]
    del out[middle_at : middle_at + len(middle)]
    del out[: len(prefix)]
    return bytes(out)


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1, marks: Marks = Marks()) -> DataFrame:
    """Make an example of every text of ``docs`` (doc_id, text; more columns are ignored).

    Both cuts, and whether and in which order the parts are rearranged, follow
    from a SHA-256 of ``seed`` and doc_id, so a repeated run or row gives the
    same. ``percent`` of the texts are rearranged, ``suffix_first_percent`` of
    these with the suffix before the prefix. Returns doc_id, n (code points),
    form (psm, spm or plain), prefix_chars, middle_chars (null if plain) and
    example. A null text counts as empty. Empty texts, and those that hold a
    mark already, stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]

    def made(batches):
        for batch, texts in slices(batches):
            draw = [batch.column(f"draw{k}").to_pylist() for k in range(4)]
            first_bytes = np.flatnonzero((texts.data & 0xC0) != 0x80)
            chars = np.searchsorted(first_bytes, texts.offset)
            n, rows = np.diff(chars), []
            for k, size in enumerate(n.tolist()):
                start, end = texts.offset[k], texts.offset[k + 1]
                text = texts.data[start:end].tobytes()
                if not size or draw[2][k] % 100 >= percent or any(m in text for m in marks.all):
                    rows.append(("plain", None, None, text))
                    continue
                a, b = sorted((draw[0][k] % (size + 1), draw[1][k] % (size + 1)))
                at = [int(first_bytes[chars[k] + c] - start) if c < size else len(text) for c in (a, b)]
                suffix_first = draw[3][k] % 100 < suffix_first_percent
                rows.append(("spm" if suffix_first else "psm", a, b - a, bytes(rearranged(text, *at, suffix_first, marks))))
            form, prefix, middle, example = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(example, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "example"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(made, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, example string")


def restore_texts(examples: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """``examples`` with a further column ``text``, rebuilt from example and form alone; it replaces one of that name."""
    examples = examples.drop("text")

    def undone(batches):
        for batch in batches:
            for part, texts in slices([batch], "example"):
                form = part.column("form").to_pylist()
                edges = zip(form, texts.offset, texts.offset[1:])
                text = pa.array([rebuilt(texts.data[a:b].tobytes(), f, marks) for f, a, b in edges], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=[*part.schema.names, "text"])

    return examples.mapInArrow(undone, StructType([*examples.schema, StructField("text", StringType())]))


def middle_filling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's cuts, with digests of its example and of the text rebuilt from it."""
    both = restore_texts(fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    digest = lambda text: F.sha2(F.col(text).cast("binary"), 256)
    return both.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("example").alias("output_sha256"), digest("text").alias("restored_sha256"))
