"""Read the corpus tables and join small lookup tables to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A lookup table of at most so many rows of a few dozen bytes is sent to every task.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lookup(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored ``table`` for broadcast when its counted rows are few; else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= most_rows else table
