"""Exact NTILE over all rows by selection instead of sorting.

``ntile(n) OVER (ORDER BY ...)`` with no ``PARTITION BY`` makes Spark gather
every row into a single task. But a row's tile only depends on the last row of
each tile, so these few rows are looked for and every row is compared with them.

To find a row by its place, a sample of the sort keys, taken by a hash, serves
as a quantile sketch: two of its keys enclose the row with near certainty. One
pass over all rows counts those before and between the two, which tells for
certain, and samples again between them. After each pass about a twenty-fifth
of the rows is left between, until all of them fit the sample: then the row is
at hand. A sketch that missed is dropped for the wider one before it. Sort keys
end in a unique id, so a value shared by most rows (such as a frequency of one)
is enclosed like any other. No row is stored, shuffled or sorted but the samples.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sort keys that a sample aims at, for each row looked for.
SAMPLE = 10_000
_HASHES = 1 << 30


def _tile_end(size: Column, tile: int, n: int) -> Column:
    """The place of the last row of ``tile``: the first ``size mod n`` tiles hold one row more than the rest."""
    rest = F.pmod(size, F.lit(n))
    return (tile * (size - rest) / n).cast("long") + F.least(rest, F.lit(tile))


def _enclose(found: Column, place: Column, whole: bool) -> Column:
    """A narrower bracket around the row at ``place``, from what one pass found in the bracket before.

    ``whole`` says that the sample holds all rows of the bracket.
    """
    sample, rank = found["sample"], place - found["before"]
    hit = (rank >= 1) & (rank <= found["inside"])
    if whole:
        low = high = F.try_element_at(sample, rank.cast("int"))
        left = F.lit(0.0)
    else:
        taken = F.size(sample)
        spot, margin = rank * taken / F.greatest(found["inside"], F.lit(1)), 2 * F.sqrt(taken) + 2  # four standard deviations
        inner = lambda at, outer: F.when(at.between(1, taken), F.try_element_at(sample, F.greatest(at, F.lit(1)).cast("int"))).otherwise(outer)
        low, high = inner(F.floor(spot - margin), found["low"]), inner(F.ceil(spot + margin), found["high"])
        left = found["inside"] * F.least(F.lit(1.0), (2 * margin + 2) / F.greatest(taken, F.lit(1)))
    bracket = lambda low, high, left: F.struct(low.alias("low"), high.alias("high"), found["low"].alias("outer_low"), found["high"].alias("outer_high"), left.alias("left"), hit.alias("hit"))
    missed = F.struct(found["outer_low"].alias("low"), found["outer_high"].alias("high"), found["outer_low"].alias("outer_low"),
                      found["outer_high"].alias("outer_high"), (25.0 * found["inside"] + SAMPLE).alias("left"), hit.alias("hit"))
    return F.when(hit, bracket(low, high, left)).otherwise(missed)


def tile_ends(rows: DataFrame, keys: Mapping[str, Column], n: int, sample: int = SAMPLE) -> DataFrame:
    """The keys of the last row of every tile but the last, for each value of ``_g``, as one array per entry of ``keys``.

    All keys and tiles are looked for in the same passes over ``rows``. Only
    brackets reach the driver, n - 1 for each key and value of ``_g``.
    """
    state, seed, edges = None, 0, ("low", "high", "outer_low", "outer_high")
    share = min(1.0, sample / max(1, rows.count()))
    while True:
        seen = rows if state is None else rows.join(F.broadcast(state), F.col("_g").eqNullSafe(F.col("_of")))
        sampled = F.pmod(F.xxhash64(F.lit(seed), *keys.values()), F.lit(_HASHES)) < int(share * _HASHES)
        parts = []
        for name, key in keys.items():
            for tile in range(1, n):
                before = F.lit(False) if state is None else F.coalesce(key < F.col(f"_in_{name}")[tile - 1]["low"], F.lit(False))
                inside = F.lit(True) if state is None else ~before & F.coalesce(key <= F.col(f"_in_{name}")[tile - 1]["high"], F.lit(True))
                parts += [F.count_if(before).alias(f"_before_{name}_{tile}"), F.count_if(inside).alias(f"_inside_{name}_{tile}"),
                          F.sort_array(F.collect_list(F.when(inside & sampled, key))).alias(f"_sample_{name}_{tile}")]
        counted = seen.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"), *parts)
        if state is not None:
            counted = counted.join(F.broadcast(state), F.col("_g").eqNullSafe(F.col("_of")))
        narrower = []
        for name, key in keys.items():
            kind = rows.select(key).schema[0].dataType
            found = F.array(*(F.struct(
                _tile_end(F.col("_size"), tile, n).alias("place"), *(F.col(f"_{part}_{name}_{tile}").alias(part) for part in ("before", "inside", "sample")),
                *((F.lit(None).cast(kind) if state is None else F.col(f"_in_{name}")[tile - 1][e]).alias(e) for e in edges)) for tile in range(1, n)))
            narrower.append(F.transform(found, lambda f: F.when(f["place"] < F.col("_size"), _enclose(f, f["place"], share == 1))).alias(f"_in_{name}"))
        narrower = counted.select(F.col("_g").alias("_of"), *narrower)
        brackets = narrower.collect()  # one row for each value of _g
        state = rows.sparkSession.createDataFrame(brackets, narrower.schema)
        open_ = [b for row in brackets for found in row[1:] for b in found if b is not None]
        if share == 1 and all(b.hit for b in open_):
            return state.select(F.col("_of").alias("_g"), *(F.transform(F.array_compact(f"_in_{name}"), lambda b: b["low"]).alias(name) for name in keys))
        sample, seed = 2 * sample, seed + 1  # so that the passes end, however small the first sample
        share = min(1.0, sample / max(1.0, *(b.left for b in open_)))


def with_ntiles(df: DataFrame, scores: Mapping[str, Column], unique: str, n: int = 5,
                group: str | None = None, sample: int = SAMPLE) -> DataFrame:
    """Add one NTILE per entry of ``scores``: its name, and the value to order
    by, ascending, ties by ``unique``. With ``group``, each of its values is
    ranked on its own; their number must stay small (months, not persons).

    ``df`` is read once for each pass: pass stored rows.
    """
    keys = {name: F.struct(value.alias("v"), F.col(unique).alias("u")) for name, value in scores.items()}
    rows = df.select("*", (F.lit(0) if group is None else F.col(group)).alias("_g"), *(key.alias(f"_key_{name}") for name, key in keys.items()))
    own = {name: F.col(f"_key_{name}") for name in keys}
    cuts = tile_ends(rows.select("_g", *own.values()), own, n, sample).select(F.col("_g").alias("_of"), *(F.col(name).alias(f"_cuts_{name}") for name in keys))
    passed = lambda name: F.size(F.filter(f"_cuts_{name}", lambda cut: cut < own[name])).cast("long")
    return rows.join(F.broadcast(cuts), F.col("_g").eqNullSafe(F.col("_of"))).select(*df.columns, *((passed(name) + 1).alias(name) for name in keys))


def global_ntile(df: DataFrame, order: Column, unique: str, n: int = 5, out: str = "ntile", sample: int = SAMPLE) -> DataFrame:
    """Add ``out``: the same value as ``ntile(n) OVER (ORDER BY order, unique)``."""
    return with_ntiles(df, {out: order}, unique, n, sample=sample)
