"""Row numbers and predecessors within groups, safe for very large groups.

A window over a whole group sends all its rows to one task. Here a group is first cut
into parts along its order: ``part`` is a column that never decreases in that order, such
as a month or the first characters of an id. A window numbers the rows of each part, and a
second one runs over a table with one row per part, which carries counts and last values from
part to part. The rows are written once and read twice, so pass only the columns needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stored


def _ordered(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _with_parts(df: DataFrame, parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join the table of parts; null is a group and a part like any other."""
    renamed = parts.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(renamed, same).drop(*[f"_of_{k}" for k in keys], "_part")


def number_within_groups(df: DataFrame, group: list[str], order: list[str], part: Column, out: str) -> DataFrame:
    """Add ``out``: 1 to n within each group, by ``order`` with nulls first."""
    rows, keys = stored(df.withColumn("_part", part), "ordered-rows"), [*group, "_part"]
    earlier = Window.partitionBy(*group).orderBy(*_ordered(["_part"]))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select(*keys, (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"))
    numbered = rows.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*_ordered(order))))
    placed = _with_parts(numbered, before, keys)
    return placed.withColumn(out, (F.col(out) + F.col("_before")).cast("int")).drop("_before")


def previous_within_groups(
    df: DataFrame, group: list[str], order: list[str], part: Column, value: str, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the row before in the group, by ``order`` with nulls first; null for the first."""
    rows, keys = stored(df.withColumn("_part", part), "ordered-rows"), [*group, "_part"]
    last = F.max_by(F.struct(value), F.struct(*order)).alias("_last")
    earlier = Window.partitionBy(*group).orderBy(*_ordered(["_part"]))
    before = rows.groupBy(*keys).agg(last).select(*keys, F.lag("_last").over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*_ordered(order))
    near = rows.withColumn("_near", F.lag(F.struct(value)).over(inside))
    return _with_parts(near, before, keys).withColumn(out, F.coalesce("_near", "_before")[value]).drop("_near", "_before")
