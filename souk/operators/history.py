"""Type 2 slowly changing history (seller address versions).

``scd2_snapshot`` folds one full extract into the history as one full outer
join on the business key: unchanged keys keep their open version, changed
keys get their open version closed and a new one opened, vanished keys get
closed, and new or returning keys get a fresh version. Closed versions pass
through untouched, so folding the same run twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import ntz_literal, surrogate_key


class RejectedRun(ValueError):
    """An extract that may not be folded into the history."""


def _differs(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}"))
    return cond


def empty_history(source: DataFrame, key: str, check_cols: Sequence[str]) -> DataFrame:
    return source.limit(0).select(
        F.lit(None).cast("string").alias("scd_id"), key, *check_cols,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def check_run(history: DataFrame | None, source: DataFrame, key: str, run_ts: _dt.datetime) -> None:
    """Reject a run with two different rows for one key, or a run time
    earlier than anything already in the history."""
    dup = source.groupBy(key).count().filter(F.col("count") > 1)
    if not dup.isEmpty():
        raise RejectedRun(f"extract at {run_ts} has several different rows for one {key}")
    if history is not None:
        latest = history.select(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("t")).first()["t"]
        if latest is not None and latest > run_ts:
            raise RejectedRun(f"run time {run_ts} precedes the history's latest change {latest}")


def scd2_snapshot(history: DataFrame | None, source: DataFrame, key: str,
                  check_cols: Sequence[str], run_ts: _dt.datetime,
                  close_deleted: bool = True, validate: bool = True) -> DataFrame:
    """Fold a full extract ``source`` (one row per key) into ``history``.

    Watched columns compare NULL-safely. ``scd_id`` is an MD5 of the key and
    the version's start, so it is stable across reruns.
    """
    check_cols = list(check_cols)
    src = source.select(key, *check_cols)
    if validate:
        check_run(history, src, key, run_ts)
    if history is None:
        history = empty_history(src, key, check_cols)
    t = ntz_literal(run_ts)
    # Only open versions can match a source row; closed ones come through
    # the outer join unmatched and are kept as they are.
    j = history.alias("h").join(
        src.alias("s"),
        (F.col(f"h.{key}") == F.col(f"s.{key}")) & F.col("h.valid_to").isNull(),
        "full_outer",
    )
    has_row = F.col(f"h.{key}").isNotNull()
    has_open = has_row & F.col("h.valid_to").isNull()
    in_source = F.col(f"s.{key}").isNotNull()
    changed = has_open & in_source & _differs(check_cols)
    close = changed | ((has_open & ~in_source) if close_deleted else F.lit(False))

    fields = ["scd_id", key, *check_cols, "valid_from", "valid_to"]
    kept = F.struct(
        F.col("h.scd_id").alias("scd_id"), *[F.col(f"h.{c}").alias(c) for c in [key, *check_cols]],
        F.col("h.valid_from").alias("valid_from"),
        F.when(close, t).otherwise(F.col("h.valid_to")).alias("valid_to"),
    )
    new = F.struct(
        surrogate_key(F.col(f"s.{key}"), t).alias("scd_id"),
        *[F.col(f"s.{c}").alias(c) for c in [key, *check_cols]],
        t.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    versions = F.filter(
        F.array(F.when(has_row, kept), F.when(in_source & (~has_open | changed), new)),
        lambda v: v.isNotNull(),
    )
    return j.select(F.explode(versions).alias("v")).select(*[F.col(f"v.{c}").alias(c) for c in fields])


def extract_run_times(extracts: DataFrame, ts_col: str = "extracted_at") -> list[_dt.datetime]:
    """Distinct extract times, oldest first (one per run: a handful of values)."""
    return [r[0] for r in extracts.select(ts_col).distinct().orderBy(ts_col).collect() if r[0] is not None]


def stage_extracts(extracts: DataFrame, *ts_cols: str) -> DataFrame:
    """Seller extracts staged like the seller table; exact repeats collapse.

    ``ts_cols`` tell the runs apart (``extracted_at`` unless given).
    """
    from souk.functions.columns import zip5

    return extracts.select(
        *(ts_cols or ("extracted_at",)),
        "seller_id",
        zip5("seller_zip_code_prefix").alias("zip_code"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    ).distinct()


def fold_extracts(staged: DataFrame, key: str = "seller_id",
                  check_cols: Sequence[str] = ("zip_code", "city", "state"),
                  ts_col: str = "extracted_at", history: DataFrame | None = None,
                  applied: Collection[_dt.datetime] | None = None) -> DataFrame:
    """Fold every extract run in ``staged`` (oldest first) into ``history``.

    Runs whose times are in ``applied`` are skipped, and any other run that is
    older than the history's latest change is rejected. Without ``applied``,
    all runs up to that change count as applied. All runs are validated with one aggregate before any is
    folded.

    The result is that of one ``scd2_snapshot`` per run, but one window per
    key does it for any number of runs. The open versions take part as a run
    before the first; a version lasts while the key is in every run with the
    same values, and ends at the first run where it is not.
    """
    runs = extract_run_times(staged, ts_col)
    if history is not None:
        latest = history.select(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("t")).first()["t"]
        if applied is not None:
            runs = [t for t in runs if t not in applied]
            newest = max((t for t in (latest, *applied) if t is not None), default=None)
            if runs and newest is not None and runs[0] < newest:
                raise RejectedRun(f"run time {runs[0]} precedes the history's latest run {newest}")
        elif latest is not None:
            runs = [t for t in runs if t > latest]
    if not runs:
        return history if history is not None else empty_history(
            staged.drop(ts_col), key, list(check_cols))
    dup = staged.filter(F.col(ts_col).isin(*[ntz_literal(t) for t in runs])).groupBy(ts_col, key).count().filter(F.col("count") > 1)
    if not dup.isEmpty():
        bad = dup.orderBy(ts_col).first()[ts_col]
        raise RejectedRun(f"extract at {bad} has several different rows for one {key}")
    times = staged.sparkSession.createDataFrame(  # one row per run
        [(t, i + 1, after) for i, (t, after) in enumerate(zip(runs, [*runs[1:], None]))],
        f"{ts_col} timestamp_ntz, _run int, _next timestamp_ntz")
    rows = staged.join(F.broadcast(times), ts_col).select(key, *check_cols, F.col(ts_col).alias("_from"), "_run", "_next")
    if history is not None:
        before = history.where("valid_to IS NULL").select(
            key, *check_cols, F.col("valid_from").alias("_from"), F.lit(0).alias("_run"), ntz_literal(runs[0]).alias("_next"))
        rows = before.unionByName(rows)
    by_key = Window.partitionBy(key).orderBy("_run")
    values = F.struct(*check_cols)
    lasts = (F.lag("_run").over(by_key) == F.col("_run") - 1) & F.lag(values).over(by_key).eqNullSafe(values)
    starts = rows.withColumn("_new", F.when(lasts, 0).otherwise(1))
    versions = starts.withColumn("_version", F.sum("_new").over(by_key)).groupBy(key, "_version").agg(
        F.min(F.struct("_run", "_from", *check_cols)).alias("_first"), F.max(F.struct("_run", "_next")).alias("_last"))
    folded = versions.select(
        surrogate_key(key, "_first._from").alias("scd_id"), key, *[F.col(f"_first.{c}").alias(c) for c in check_cols],
        F.col("_first._from").alias("valid_from"), F.col("_last._next").alias("valid_to"))
    return folded if history is None else history.where("valid_to IS NOT NULL").select(folded.columns).unionByName(folded)


def _run_outcomes(staged: DataFrame, key: str) -> list[tuple]:
    """Per delivery, in order of arrival: its two times, what becomes of it,
    its number if applied, and the number of the last run applied by then."""
    per_key = staged.groupBy("received_at", "extracted_at", key).agg((F.count(F.lit(1)) > 1).alias("twice"))
    runs = per_key.groupBy("received_at", "extracted_at").agg(F.bool_or("twice").alias("conflict"))
    applied: list[_dt.datetime] = []
    out = []
    for r in runs.orderBy("received_at", "extracted_at").collect():  # one row per delivery
        if r.extracted_at in applied:
            outcome = "repeated"
        elif applied and applied[-1] > r.extracted_at:
            outcome = "late"
        elif r.conflict:
            outcome = "conflict"
        else:
            outcome = "applied"
            applied.append(r.extracted_at)
        out.append((r.received_at, r.extracted_at, outcome, len(applied) if outcome == "applied" else None, len(applied)))
    return out


def fold_changes(deliveries: DataFrame, key: str = "seller_id",
                 check_cols: Sequence[str] = ("zip_code", "city", "state")) -> DataFrame:
    """What each delivered extract changes in the history, for an audit.

    ``deliveries`` holds staged extracts with ``received_at`` and
    ``extracted_at``, without a missing time. A delivery is not applied if its
    run was applied before (repeated), a later run was (late), or a key has
    two different rows (conflict). One window per key over the applied runs
    replaces the folds: a key's place among the runs tells whether it is new,
    came back, moved, stayed as it was, or is gone in the run after.
    """
    outcomes = _run_outcomes(deliveries, key)
    runs = F.broadcast(deliveries.sparkSession.createDataFrame(
        outcomes, "received_at timestamp_ntz, extracted_at timestamp_ntz, outcome string, run int, last_run int"))
    by_key = Window.partitionBy(key).orderBy("run")
    values = F.struct(*check_cols)
    before = F.lag("run").over(by_key)
    change = (F.when(before.isNull(), "inserted").when(before < F.col("run") - 1, "returned")
              .when(F.lag(values).over(by_key).eqNullSafe(values), "unchanged").otherwise("moved"))
    stays = F.coalesce(F.lead("run").over(by_key) == F.col("run") + 1, F.lit(False))
    seen = deliveries.join(runs.where("run IS NOT NULL"), ["received_at", "extracted_at"]).select(
        "run", change.alias("change"), stays.alias("stays"))
    events = seen.select(F.explode(F.array(
        F.struct("run", "change"),
        F.struct((F.col("run") + 1).alias("run"), F.when(~F.col("stays"), "closed").alias("change")),
    )).alias("e")).select("e.run", "e.change").where("change IS NOT NULL")
    kinds = ("inserted", "returned", "moved", "unchanged", "closed")
    counts = events.groupBy(F.col("run").alias("last_run")).agg(
        *[F.count_if(F.col("change") == k).alias(k) for k in kinds],
        F.count_if(F.col("change") != "closed").alias("open_after"))
    own = F.col("outcome") == "applied"
    return runs.join(counts, "last_run", "left").select(
        "received_at", "extracted_at", "outcome",
        *[F.when(own, F.coalesce(k, F.lit(0))).otherwise(0).cast("long").alias(k) for k in kinds],
        F.coalesce("open_after", F.lit(0)).cast("long").alias("open_after"),
    ).orderBy("received_at", "extracted_at")
