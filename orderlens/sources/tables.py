"""Read the three raw feeds from a folder of Parquet tables.

Each feed is one table named after it (``crate_orders``, ``invoice_docs``,
``deliveries``) inside ``data_dir``. Schemas are declared, so the scan reads
only the footer and the columns a query keeps (Parquet column pruning and
filter pushdown apply as usual).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_crate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as delivered, one row per line of an order file."""
    return spark.read.schema(schemas.CRATE_ORDERS).parquet(table_path(data_dir, "crate_orders"))


def read_invoice_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice documents as delivered, one row per JSON document."""
    return spark.read.schema(schemas.INVOICE_DOCS).parquet(table_path(data_dir, "invoice_docs"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of announced files."""
    return spark.read.schema(schemas.DELIVERIES).parquet(table_path(data_dir, "deliveries"))
