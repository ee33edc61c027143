"""Writers for reports and the clean order table.

All writes go through Spark's commit protocol: files appear in the target
only when a job commits, so a stopped job leaves no half-written report
behind, and a rerun with overwrite rebuilds the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


# Values keep their white space; a quote inside a value is doubled. Empty text reads back as NULL.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header row, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_partitioned_parquet(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions written."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
