"""Data-quality expectations and gates, evaluated as Spark aggregates.

A check is declared as data (``Check``) and evaluated in bulk by
``run_checks``: all row-level checks on one table (not-null, accepted
values, ranges, means, row counts) are fused into a single aggregate, so each
table is scanned once however many checks it has. Uniqueness checks add one
grouped count each, and relationship checks one anti-join each. Only the
one-row results reach the driver, and only when a gate asks for them.

Result rows: ``model, test, column_name, failures, success``.

* not_null: NULL rows;
* unique: distinct non-NULL values occurring twice or more;
* unique_combination: distinct key combinations occurring twice or more;
* accepted_values / in_set: distinct disallowed non-NULL values (with
  ``mostly`` below 1, rows outside the set, and success when the share of
  non-NULL rows inside reaches ``mostly``);
* range / between: non-NULL rows outside the inclusive bounds, success when
  the share inside reaches ``mostly``;
* mean_between: 1 when the mean of non-NULL values lies outside, else 0;
* row_count: 1 when the row count lies outside, else 0;
* relationships: rows whose non-NULL key has no parent row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("success", T.BooleanType()),
])

ROW_LEVEL = ("not_null", "accepted_values", "in_set", "range", "between", "mean_between", "row_count")


@dataclass(frozen=True)
class Check:
    model: str
    test: str
    columns: tuple[str, ...] = ()
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None
    mostly: float = 1.0
    parent: str | None = None
    parent_column: str | None = None
    fused: bool = False
    position: int = field(default=0, compare=False)

    @property
    def column_name(self) -> str | None:
        return "+".join(self.columns) if self.columns else None


# -- constructors -------------------------------------------------------------

def expect_not_null(model: str, column: str) -> Check:
    return Check(model, "not_null", (column,))


def expect_unique(model: str, column: str, fused: bool = False) -> Check:
    """With ``fused``, the check runs inside the table's single aggregate as
    an exact distinct count, and ``failures`` is the number of surplus rows."""
    return Check(model, "unique", (column,), fused=fused)


def expect_unique_combination(model: str, columns: Sequence[str]) -> Check:
    return Check(model, "unique_combination", tuple(columns))


def expect_in_set(model: str, column: str, values: Iterable, test: str = "accepted_values",
                  mostly: float = 1.0) -> Check:
    return Check(model, test, (column,), tuple(values), mostly=mostly)


def expect_between(model: str, column: str, lo: float | None, hi: float | None, mostly: float = 1.0,
                   test: str = "range") -> Check:
    return Check(model, test, (column,), lo=lo, hi=hi, mostly=mostly)


def expect_mean_between(model: str, column: str, lo: float | None, hi: float | None) -> Check:
    return Check(model, "mean_between", (column,), lo=lo, hi=hi)


def expect_row_count(model: str, lo: int | None, hi: int | None) -> Check:
    return Check(model, "row_count", (), lo=lo, hi=hi)


def expect_relationship(model: str, column: str, parent: str, parent_column: str | None = None) -> Check:
    return Check(model, "relationships", (column,), parent=parent, parent_column=parent_column or column)


# -- evaluation -------------------------------------------------------------------

def _inside(c: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def _share_ok(inside: Column, nonnull: Column, mostly: float) -> Column:
    # inside / nonnull >= mostly, exactly: inside >= mostly * nonnull
    return (nonnull == 0) | (inside.cast("decimal(38,6)") >= F.lit(mostly).cast("decimal(38,6)") * nonnull)


def _row_level(check: Check) -> tuple[Column, Column]:
    """(failures, success) aggregate expressions of one row-level check."""
    if check.test == "row_count":
        n = F.count(F.lit(1))
        ok = _inside(n, check.lo, check.hi)
        return F.when(ok, 0).otherwise(1).cast("long"), ok
    c = F.col(check.columns[0])
    if check.test == "unique":
        f = F.count(c) - F.count_distinct(c)
        return f, f == 0
    if check.test == "not_null":
        f = F.count_if(c.isNull())
        return f, f == 0
    if check.test in ("accepted_values", "in_set"):
        bad = c.isNotNull() & ~c.isin(*check.values)
        if check.test == "accepted_values":  # failures are values; for 'in_set' they are rows, which one pass counts
            f = F.count_distinct(F.when(bad, c))
            return f, f == 0
        f = F.count_if(bad)
        return f, _share_ok(F.count(c) - f, F.count(c), check.mostly)
    if check.test in ("range", "between"):
        bad = c.isNotNull() & ~_inside(c, check.lo, check.hi)
        f = F.count_if(bad)
        if check.mostly >= 1.0:
            return f, f == 0
        return f, _share_ok(F.count(c) - f, F.count(c), check.mostly)
    if check.test == "mean_between":
        ok = F.coalesce(_inside(F.avg(c), check.lo, check.hi), F.lit(False))
        return F.when(ok, 0).otherwise(1).cast("long"), ok
    raise ValueError(f"unknown row-level test {check.test}")


def _fused(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    exprs = []
    for ch in checks:
        f, ok = _row_level(ch)
        exprs.append(F.struct(
            F.lit(ch.position).alias("position"), F.lit(ch.model).alias("model"), F.lit(ch.test).alias("test"),
            F.lit(ch.column_name).cast("string").alias("column_name"),
            f.cast("long").alias("failures"), ok.alias("success"),
        ))
    return table.agg(F.array(*exprs).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def _one(ch: Check, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(ch.position).alias("position"), F.lit(ch.model).alias("model"), F.lit(ch.test).alias("test"),
        F.lit(ch.column_name).cast("string").alias("column_name"),
        F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("success"),
    )


def _unique(table: DataFrame, ch: Check) -> DataFrame:
    keyed = table.select(*ch.columns)
    if ch.test == "unique":
        keyed = keyed.filter(F.col(ch.columns[0]).isNotNull())
    dup = keyed.groupBy(*ch.columns).count().filter(F.col("count") > 1)
    return _one(ch, dup.agg(F.count(F.lit(1)).alias("failures")))


def _relationship(table: DataFrame, parent: DataFrame, ch: Check) -> DataFrame:
    key = ch.columns[0]
    # Rows are counted per key before the join, so a frequent key is one row there.
    child = table.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("_rows"))
    par = parent.select(F.col(ch.parent_column).alias("_k"))
    orphans = child.join(par, "_k", "left_anti")
    return _one(ch, orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures")))


def _count_name(check: Check) -> str:
    return f"{check.test}:{check.column_name}"


def counts_to_take(checks: Sequence[Check]) -> dict[str, dict[str, Column]]:
    """For each table, the rows that break its row-level checks, to be counted while it is written."""
    out: dict[str, dict[str, Column]] = {}
    for ch in checks:
        if ch.mostly < 1 or ch.test not in ("not_null", "accepted_values", "range"):
            continue
        c = F.col(ch.columns[0])
        bad = c.isNull() if ch.test == "not_null" else c.isNotNull() & ~(c.isin(*ch.values) if ch.test == "accepted_values" else _inside(c, ch.lo, ch.hi))
        out.setdefault(ch.model, {})[_count_name(ch)] = F.count_if(bad)
    return out


def _known(check: Check, counts: Mapping[str, int]) -> bool:
    """Whether the counts answer the check. Wrong values are reported by kind, which a count of rows only tells if there are none."""
    found = counts.get(_count_name(check))
    return found is not None and (found == 0 or check.test != "accepted_values")


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame],
               counts: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """Evaluate every check (all run, whatever fails) into one result frame,
    in declaration order. Checks that ``counts`` answers (taken as
    ``counts_to_take`` says, by table) do not read their table."""
    checks = [Check(**{**c.__dict__, "position": i}) for i, c in enumerate(checks)]
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    counts = counts or {}
    known = [ch for ch in checks if _known(ch, counts.get(ch.model, {}))]
    if known:
        rows = [(ch.position, ch.model, ch.test, ch.column_name, n, n == 0) for ch in known for n in [counts[ch.model][_count_name(ch)]]]
        parts.append(next(iter(tables.values())).sparkSession.createDataFrame(
            rows, "position int, model string, test string, column_name string, failures bigint, success boolean"))
    for ch in checks:
        if ch in known:
            continue
        if ch.test in ROW_LEVEL or (ch.test == "unique" and ch.fused):
            by_model.setdefault(ch.model, []).append(ch)
    for model, group in by_model.items():
        parts.append(_fused(tables[model], group))
    for ch in checks:
        if ch.test in ("unique", "unique_combination") and not ch.fused:
            parts.append(_unique(tables[ch.model], ch))
        elif ch.test == "relationships":
            parts.append(_relationship(tables[ch.model], tables[ch.parent], ch))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One row per check: a single sorted partition is enough.
    return out.coalesce(1).sortWithinPartitions("position").drop("position")


def suite_summary(results: DataFrame, by: str = "model", test: str = "test") -> DataFrame:
    """Per suite: checks passed and failed, the failed ones by name, and success."""
    failed = F.when(~F.col("success"), F.concat_ws(":", test, "column_name"))
    return results.groupBy(by).agg(
        F.count_if("success").alias("passed"),
        F.count_if(~F.col("success")).alias("failed"),
        F.array_join(F.sort_array(F.collect_list(failed)), ", ").alias("failed_checks"),
        F.bool_and("success").alias("success"),
    )


def gate_passes(results: DataFrame) -> bool:
    """True when every check succeeded (the gate stays open)."""
    return results.filter(~F.col("success")).isEmpty()
