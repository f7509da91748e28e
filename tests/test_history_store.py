"""The stored seller history: one version a run, and unchanged parts stay where they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from souk.operators.history import RejectedRun, fold_extracts, stage_extracts
from souk.plans.history_store import HistoryStore
from souk.sources.raw import read_raw
from souk.sources.warehouse import Warehouse
from tests.compare import same_rows
from tests.conftest import data_dir

RUNS = [dt.datetime(2018, 1, day) for day in (1, 2, 3)]
SCHEMA = "seller_id string, zip_code string, city string, state string"


@pytest.fixture
def store(spark, tmp_path):
    return HistoryStore(Warehouse(spark, str(tmp_path)), "sellers", parts=8)


def sellers(spark, **moved):
    return spark.createDataFrame([(f"s{k}", moved.get(f"s{k}", "1"), None, "SP") for k in range(60) if moved.get(f"s{k}") != "gone"], SCHEMA)


def test_one_changed_seller_rewrites_one_part(spark, store):
    assert store.apply(sellers(spark), RUNS[0])
    before = store.part_paths()
    assert store.apply(sellers(spark, s7="2"), RUNS[1]) and store.apply(sellers(spark, s7="2"), RUNS[2])
    assert sum(store.part_paths(RUNS[1])[k] != path for k, path in before.items()) == 1
    assert store.part_paths(RUNS[2]) == store.part_paths(RUNS[1]) and store.part_paths(RUNS[0]) == before
    assert store.read(RUNS[0]).count() == 60 and store.read().count() == 61 and store.runs() == RUNS
    moved = store.read().where("seller_id = 's7'").orderBy("valid_from").collect()
    assert [(r.zip_code, r.valid_from, r.valid_to) for r in moved] == [("1", RUNS[0], RUNS[1]), ("2", RUNS[1], None)]


def test_runs_are_applied_once_and_in_order(spark, store):
    store.apply(sellers(spark), RUNS[0])
    store.apply(sellers(spark, s3="gone"), RUNS[2])
    paths = store.part_paths()
    other = HistoryStore(Warehouse(spark, store.warehouse.root), "sellers", parts=99)  # as after a restart
    assert not other.apply(sellers(spark, s5="9"), RUNS[2]) and other.part_paths() == paths
    with pytest.raises(RejectedRun):
        other.apply(sellers(spark), RUNS[1])
    with pytest.raises(RejectedRun):
        other.apply(sellers(spark).union(sellers(spark, s1="5")).distinct(), RUNS[2] + dt.timedelta(days=1))
    assert other.part_paths() == paths


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_runs_equal_one_fold(spark, store, scale):
    staged = stage_extracts(read_raw(spark, data_dir(scale), "seller_extracts"))
    want = fold_extracts(staged)
    assert same_rows(store.fold(staged).select(want.columns), want)
    first = store.runs()[0]
    assert same_rows(store.read(first).select(want.columns), fold_extracts(staged.where(F.col("extracted_at") == F.lit(first).cast("timestamp_ntz"))))
