"""NTILE by selection equals Spark's ``ntile``, which sorts all rows in one partition."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators import ranking
from souk.operators.ranking import global_ntile, with_ntiles


@pytest.mark.parametrize("n_rows", [0, 1, 3, 7, 10, 1003])
@pytest.mark.parametrize("sample", [5, 100_000])
def test_global_ntile_matches_builtin(spark, n_rows, sample):
    rnd = random.Random(n_rows)
    rows = [(f"id{i:05d}", rnd.choice([None, 1, 1, 1, 2, 3])) for i in range(n_rows)]
    df = spark.createDataFrame(rows, "id string, v long").repartition(4)
    ours = global_ntile(df, F.col("v"), "id", 5, "t", sample)
    builtin = df.withColumn("b", F.ntile(5).over(Window.orderBy("v", "id")))
    assert {r.id: r.t for r in ours.collect()} == {r.id: r.b for r in builtin.collect()}


def test_small_tiles(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "v long")
    got = [r.t for r in global_ntile(df, F.col("v"), "v", 5, "t").orderBy("v").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_groups_are_ranked_on_their_own_in_few_passes(spark, monkeypatch):
    df = spark.range(40_000).select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") % 50 == 0, F.lit("small")).when(F.col("id") > 5, F.lit("large")).alias("month"),
        F.when(F.col("id") % 20 == 0, F.col("id") % 7).otherwise(1).alias("often"), F.struct(F.col("id") % 3 == 0, -F.col("id")).alias("late"))
    passes, share = [], F.collect_list
    monkeypatch.setattr(ranking.F, "collect_list", lambda c: passes.append(1) or share(c))
    got = with_ntiles(df, {"a": F.col("often"), "b": F.col("late")}, "id", 4, "month", sample=2000)
    for name, value in (("a", "often"), ("b", "late")):
        got = got.withColumn(f"want_{name}", F.ntile(4).over(Window.partitionBy("month").orderBy(value, "id")))
    assert got.where("a != want_a OR b != want_b").isEmpty() and got.count() == 40_000
    assert len(passes) // 6 <= 3


def test_a_sketch_that_misses_is_dropped(spark, monkeypatch):
    # Without a margin, every second bracket misses its row.
    monkeypatch.setattr(ranking.F, "sqrt", lambda c: F.lit(-0.9))
    df = spark.range(5000).select("id", (F.hash("id") % 50).alias("v"))
    got = global_ntile(df, F.col("v"), "id", 3, "t", sample=400).withColumn("want", F.ntile(3).over(Window.orderBy("v", "id")))
    assert got.where("t != want").isEmpty()
