"""File stream sources of the two feeds.

A micro-batch takes files up to a size, not a number of files: a backlog of
small deliveries is then worked off in few batches, each of which has a
fixed cost, and a batch stays small enough for its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas

BATCH_BYTES = 1 << 30


def _reader(spark: SparkSession, schema, files_per_trigger: int | None):
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        return r.option("maxFilesPerTrigger", files_per_trigger)
    return r.option("maxBytesPerTrigger", BATCH_BYTES)


def order_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Order lines as Parquet files land, oldest file first."""
    return _reader(spark, schemas.CRATE_ORDERS, files_per_trigger).parquet(landing_dir)


def invoice_doc_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Invoice documents as Parquet files land, oldest file first."""
    return _reader(spark, schemas.INVOICE_DOCS, files_per_trigger).parquet(landing_dir)
