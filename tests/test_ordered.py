"""Skew-safe row numbers and predecessors agree with plain window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ordered import number_within_groups, previous_within_groups


def _skewed(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        # One group holds about a third of the rows, a NULL group some more.
        group = "hot" if r < 0.35 else (None if r < 0.4 else f"g{rng.randint(0, 40)}")
        order_key = None if rng.random() < 0.02 else f"k{rng.randint(0, 500):04d}"
        rows.append((group, order_key, f"id{i:05d}", f"v{rng.randint(0, 3)}"))
    return spark.createDataFrame(rows, "g string, k string, id string, v string")


def test_row_numbers_match_window(spark):
    df = _skewed(spark)
    got = number_within_groups(df, ["g"], ["k", "id"], F.substring("k", 1, 3), "rn")
    w = Window.partitionBy("g").orderBy(F.col("k").asc_nulls_first(), F.col("id").asc_nulls_first())
    expected = df.withColumn("rn", F.row_number().over(w))
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_row_numbers_with_ties_are_consecutive(spark):
    rows = [("a", "x")] * 5 + [("a", "y")] * 3 + [("b", "x")] * 4
    df = spark.createDataFrame(rows, "g string, k string")
    got = sorted(tuple(r) for r in number_within_groups(df, ["g"], ["k"], F.col("k"), "rn").collect())
    assert got == [("a", "x", i) for i in range(1, 6)] + [("a", "y", i) for i in range(6, 9)] + [
        ("b", "x", i) for i in range(1, 5)
    ]


def test_previous_matches_lag(spark):
    df = _skewed(spark, seed=11)
    got = previous_within_groups(df, ["g"], ["k", "id"], F.substring("k", 1, 3), "v", "prev")
    w = Window.partitionBy("g").orderBy(F.col("k").asc_nulls_first(), F.col("id").asc_nulls_first())
    expected = df.withColumn("prev", F.lag("v").over(w))
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
