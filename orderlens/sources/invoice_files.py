"""Read a folder of invoice JSON documents, one document per file.

A document may span many lines, so each file is read whole as one binary
record (empty files included) and decoded as UTF-8 text (files are the unit of parallelism, and a delivered document is
small); the text is then parsed with the declared document schema like any
other column. Unreadable files become rows flagged as such, never errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.invoices import flatten_invoices, invoice_counts


def read_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: file_name and body (the whole text, '' for an empty file, NULL if it is not UTF-8).

    Spark lists empty files but its scans skip them, so the listed files that no scan returns are added.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    text = F.col("content").cast("string")
    docs = raw.select(
        F.col("_metadata.file_name").alias("file_name"), F.when(F.is_valid_utf8(text), text).alias("body")
    )

    def path(c: str):
        # The listing writes file:///x where a scan writes file:/x.
        return F.regexp_replace(c, "^([^:/]+):///", "$1:/").alias("path")

    listed = spark.createDataFrame([(p,) for p in raw.inputFiles()], "listed string").select(path("listed"))
    skipped = listed.join(raw.select(path("_metadata.file_path")), "path", "left_anti")
    # Paths are listed percent-encoded; a plus sign stands for itself.
    name = F.url_decode(F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")))
    return docs.unionByName(skipped.select(name.alias("file_name"), F.lit("").alias("body")))


def scan_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: whether it is one valid JSON object and how many invoices it holds."""
    docs = read_invoice_files(spark, folder).withColumn("doc_id", F.lit(None).cast("long"))
    return invoice_counts(docs).select("file_name", "readable", "invoice_count")


def invoices_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened invoices of every readable document file, with its file name."""
    docs = read_invoice_files(spark, folder)
    return flatten_invoices(docs, keep=["file_name"])
