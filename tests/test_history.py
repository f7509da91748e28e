"""Type 2 history: every rule, idempotent reruns and rejected runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from souk.operators.history import RejectedRun, fold_changes, fold_extracts, scd2_snapshot, stage_extracts
from souk.sources.raw import read_raw
from tests.conftest import data_dir

T1, T2, T3 = dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1), dt.datetime(2019, 1, 1)
COLS = ("zip_code", "city", "state")
T4 = dt.datetime(2020, 1, 1)
SCHEMA = "seller_id string, zip_code string, city string, state string"


def _run(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_history_rules_and_rerun(spark):
    first = _run(spark, [("same", "1", "a", "SP"), ("moved", "1", "a", "SP"), ("gone", "1", "a", "SP"),
                         ("nullzip", None, "a", "SP")])
    h1 = scd2_snapshot(None, first, "seller_id", COLS, T1)
    second = _run(spark, [("same", "1", "a", "SP"), ("moved", "2", "a", "SP"), ("nullzip", "5", "a", "SP"),
                          ("new", "1", "a", "SP")])
    h2 = scd2_snapshot(h1, second, "seller_id", COLS, T2)
    third = _run(spark, [("same", "1", "a", "SP"), ("moved", "2", "a", "SP"), ("nullzip", "5", "a", "SP"),
                         ("new", "1", "a", "SP"), ("gone", "1", "a", "SP")])
    h3 = scd2_snapshot(h2, third, "seller_id", COLS, T3)
    rows = sorted(((r.seller_id, r.zip_code, r.valid_from, r.valid_to) for r in h3.collect()), key=repr)
    assert rows == sorted([
        ("same", "1", T1, None),
        ("moved", "1", T1, T2), ("moved", "2", T2, None),
        ("gone", "1", T1, T2), ("gone", "1", T3, None),
        ("nullzip", None, T1, T2), ("nullzip", "5", T2, None),
        ("new", "1", T2, None),
    ], key=repr)
    again = scd2_snapshot(h3, third, "seller_id", COLS, T3)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, h3.collect()), key=repr)
    assert h3.select("scd_id").distinct().count() == h3.count()


def test_rejects_duplicate_keys_and_earlier_runs(spark):
    h = scd2_snapshot(None, _run(spark, [("s", "1", "a", "SP")]), "seller_id", COLS, T2)
    with pytest.raises(RejectedRun):
        scd2_snapshot(h, _run(spark, [("s", "1", "a", "SP"), ("s", "2", "a", "SP")]), "seller_id", COLS, T3)
    with pytest.raises(RejectedRun):
        scd2_snapshot(h, _run(spark, [("s", "1", "a", "SP")]), "seller_id", COLS, T1)


def test_fold_skips_applied_runs(spark):
    staged = spark.createDataFrame(
        [(T1, "s", "1", "a", "SP"), (T2, "s", "2", "a", "SP"), (T2, "s", "2", "a", "SP")],
        "extracted_at timestamp_ntz, " + SCHEMA).distinct()
    h = fold_extracts(staged)
    assert h.count() == 2
    again = fold_extracts(staged, history=h)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, h.collect()), key=repr)


def test_fold_rejects_a_late_run_that_was_never_applied(spark):
    staged = spark.createDataFrame([(T1, "s", "1", "a", "SP"), (T3, "s", "2", "a", "SP")], "extracted_at timestamp_ntz, " + SCHEMA)
    h = fold_extracts(staged)
    more = staged.union(staged.where("zip_code = '1'").withColumn("extracted_at", F.lit(T2).cast("timestamp_ntz")))
    with pytest.raises(RejectedRun):
        fold_extracts(more, history=h, applied={T1, T3})
    assert fold_extracts(staged, history=h, applied={T1, T3}).count() == 2


def test_changes_of_each_delivery(spark):
    # Made up for the test: (arrival, run, sellers with their zip codes).
    deliveries = [
        (1, T1, [("a", "1"), ("b", "1"), ("c", None), ("c", None)]),
        (2, T1, [("a", "9")]),
        (3, T2, [("a", "1"), ("a", "2")]),
        (4, T2, [("a", "2"), ("c", None), ("d", "1")]),
        (5, T4, [("a", "2"), ("b", "1"), ("c", "3")]),
        (6, T3, [("a", "2")]),
    ]
    rows = [(dt.datetime(2021, 1, day), run, s, z, "x", "SP") for day, run, sellers in deliveries for s, z in sellers]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, extracted_at timestamp_ntz, " + SCHEMA).distinct()
    assert [tuple(r)[2:] for r in fold_changes(df).collect()] == [
        ("applied", 3, 0, 0, 0, 0, 3), ("repeated", 0, 0, 0, 0, 0, 3), ("conflict", 0, 0, 0, 0, 0, 3),
        ("applied", 1, 0, 1, 1, 1, 3), ("applied", 0, 1, 1, 1, 1, 3), ("late", 0, 0, 0, 0, 0, 3),
    ]
    assert fold_changes(df.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_agree_with_the_folded_history(spark, scale):
    staged = stage_extracts(read_raw(spark, data_dir(scale), "seller_deliveries"), "received_at", "extracted_at")
    changes = fold_changes(staged).collect()
    applied = spark.createDataFrame([(r.received_at, r.extracted_at) for r in changes if r.outcome == "applied"], "received_at timestamp_ntz, extracted_at timestamp_ntz")
    history = fold_extracts(staged.join(applied, ["received_at", "extracted_at"]).drop("received_at"))
    started = {r[0]: r[1] for r in history.groupBy("valid_from").count().collect()}
    ended = {r[0]: r[1] for r in history.groupBy("valid_to").count().collect()}
    for r in changes:
        if r.outcome == "applied":
            assert r.inserted + r.returned + r.moved == started.get(r.extracted_at, 0)
            assert r.moved + r.closed == ended.get(r.extracted_at, 0)
    assert changes[-1].open_after == ended[None]


def test_one_window_equals_run_by_run_folds(spark):
    """Made-up sellers that move, vanish, come back, and lose a city."""
    runs = [dt.datetime(2018, 1, day) for day in range(1, 7)]
    seen = {"a": "xxyyxx", "b": "x.x.xx", "c": "..xxx.", "d": "x-x--y", "e": ".....x"}
    rows = [(t, k, None if v[i] == "-" else v[i]) for k, v in seen.items() for i, t in enumerate(runs) if v[i] != "."]
    staged = spark.createDataFrame(rows, "extracted_at timestamp_ntz, seller_id string, city string")
    stepwise = None
    for t in runs:
        stepwise = scd2_snapshot(stepwise, staged.where(F.col("extracted_at") == F.lit(t).cast("timestamp_ntz")), "seller_id", ["city"], t)
    want = sorted(map(tuple, stepwise.collect()), key=repr)
    assert sorted(map(tuple, fold_extracts(staged, check_cols=["city"]).collect()), key=repr) == want
    half = fold_extracts(staged.where("extracted_at < '2018-01-04'"), check_cols=["city"])
    later = fold_extracts(staged, check_cols=["city"], history=half, applied=set(runs[:3]))
    assert sorted(map(tuple, later.collect()), key=repr) == want
