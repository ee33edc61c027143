"""Approximate operators stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from orderlens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    rows = []
    shares = {"big": 0.30, "mid": 0.06, "edge": 0.045, "small": 0.035}
    for i in range(20000):
        r = rng.random()
        acc = 0.0
        key = f"tail{rng.randint(0, 5000)}"
        for k, s in shares.items():
            acc += s
            if r < acc:
                key = k
                break
        rows.append((None if rng.random() < 0.05 else key,))
    df = spark.createDataFrame(rows, "company_id string").repartition(6)
    exact = {r.company_id: r.n / 20000 for r in df.groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.company_id: r.share for r in heavy_hitters(df, "company_id", 0.05).collect()}
    for k, s in exact.items():
        if k is not None and s >= 0.05:
            assert k in got
        if k is not None and s < 0.04:
            assert k not in got
    for k, s in got.items():
        assert abs(s - exact[k]) <= 0.005


def test_approx_distinct_within_error(spark):
    rows = [(f"g{i % 3}", f"v{i % (1000 * (1 + i % 3))}") for i in range(30000)]
    df = spark.createDataFrame(rows, "g string, v string")
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("v").alias("n")).collect()}
    got = {r.g: r.approx for r in approx_distinct(df, ["g"], "v", 0.01, "approx").collect()}
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(5)
    values = [rng.randint(-1000, 100000) for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in values], "g string, x long")
    row = approx_quantiles(df, ["g"], "x", {"p50": 0.5, "p95": 0.95}).first()
    ordered = sorted(values)
    n = len(values)
    for q, got in ((0.5, row.p50), (0.95, row.p95)):
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
