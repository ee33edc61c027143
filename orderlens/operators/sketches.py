"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna style ``percentile_approx``; both merge per-task partial
states, so a hot key costs a fixed sketch per task. Heavy hitters use Spark's
frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_cols: list[str], value: str | Column, rsd: float = 0.01, out: str = "approx") -> DataFrame:
    """Approximate number of distinct values per group (HyperLogLog++, relative std. error ``rsd``)."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_quantiles(
    df: DataFrame, group_cols: list[str], value: str | Column, probs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group; the rank error is at most n / accuracy."""
    names = list(probs)
    pct = F.percentile_approx(value, [probs[n] for n in names], accuracy)
    agg = df.groupBy(*group_cols).agg(pct.alias("_q"))
    return agg.select(*group_cols, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.05, tracked: int = 10_000) -> DataFrame:
    """Values that make up at least ``min_share`` of all rows, with their estimated share.

    One aggregation counts the rows and keeps a frequent-items sketch of ``tracked`` values per task; with
    thousands of counters its error is far below a thousandth of the rows. Null is never reported.
    """
    most = int(1 / min_share) + 2
    found = df.agg(F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows"))
    listed = found.select(F.explode("top").alias("top"), "rows")
    share = F.col("top.count") / F.col("rows")
    return listed.where(F.col("top.item").isNotNull() & (share >= min_share)).select(F.col("top.item").alias(column), share.alias("share"))
