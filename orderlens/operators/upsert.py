"""Merge delivered order files into a current-orders table, resumably.

A run takes the files that no earlier run has recorded, whenever they arrived, and
merges their lines with the current table: the latest (received_at, source_file) of
an order wins, so the outcome is that of merging file by file in arrival
order. The new table is written under a name of its own; only then are its files
recorded under the same name. A run that stops in between leaves both unrecorded,
and the next run merges those files again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.versions import ORDER_COLUMNS, latest_versions


def recorded_runs(spark: SparkSession, state_dir: str) -> list[str]:
    """Names of the finished runs in ``state_dir``, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(state_dir, "files", "*", "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().getName() for f in found or [])


def merge_order_files(orders: DataFrame, state_dir: str) -> DataFrame:
    """Merge the files of ``orders`` that are new into the table kept in ``state_dir``, and return that table."""
    spark = orders.sparkSession
    lines, runs = orders.select(*ORDER_COLUMNS), recorded_runs(spark, state_dir)
    new = lines
    if runs:
        known = spark.read.parquet(*[os.path.join(state_dir, "files", r) for r in runs])
        new = lines.join(known, "source_file", "left_anti").select(*ORDER_COLUMNS)
        current = spark.read.schema(lines.schema).parquet(os.path.join(state_dir, "current", runs[-1]))
        if new.isEmpty():
            return current
        lines = current.unionByName(new)
    run = f"{len(runs) + 1:08d}-{uuid.uuid4().hex[:8]}"
    table = os.path.join(state_dir, "current", run)
    latest_versions(lines).write.parquet(table)
    new.select("source_file").distinct().write.parquet(os.path.join(state_dir, "files", run))
    return spark.read.schema(lines.schema).parquet(table)
