"""Loading the two feeds: clean orders, flattened invoices and the load audit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_orders, contact_checks, with_contact_array
from orderlens.operators.invoices import flatten_invoices, flatten_parsed, invoice_counts, parse_documents
from orderlens.plans.sql_common import CLEAN_ORDERS_CTE, INVOICES_CTE
from orderlens.session import new_work_dir
from orderlens.sources.sinks import write_table
from orderlens.sources.tables import read_crate_orders, read_invoice_docs


def load_clean_orders(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Clean order rows of every delivered line, repeats and corrections included."""
    return clean_orders(read_crate_orders(spark, data_dir), extra=extra)


def load_invoices(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """One row per invoice element of every readable document."""
    return flatten_invoices(read_invoice_docs(spark, data_dir), keep=keep)


def orders_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean order table and return it.

    Validated, defaulted contact columns, one row per delivered line and
    contact. The table goes to ``out_dir``, or to a fresh folder in the
    shared checkpoint folder.
    """
    out_dir = out_dir or new_work_dir(spark, "clean-orders")
    return write_table(load_clean_orders(spark, data_dir), out_dir)


ORDERS_CLEAN_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, date, company_id, company_name, crate_type, salesowners, contact_data_2,
       right_format, bad_format_reason, contact_name, contact_surname, city, cp
FROM clean_orders
"""


def invoices_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the invoice table and the set-aside unreadable documents; return the invoices.

    Every element of data.invoices of every readable document goes to
    ``out_dir/invoices``; the doc_id and file_name of documents that are
    empty or not valid JSON go to ``out_dir/unreadable_documents``.
    """
    out_dir = out_dir or new_work_dir(spark, "invoices")
    parsed = parse_documents(read_invoice_docs(spark, data_dir))
    unreadable = parsed.where(~F.col("readable")).select("doc_id", "file_name")
    write_table(unreadable, os.path.join(out_dir, "unreadable_documents"))
    return write_table(flatten_parsed(parsed), os.path.join(out_dir, "invoices"))


INVOICES_LOAD_SQL = f"""
WITH {INVOICES_CTE}
SELECT id, orderId, companyId, grossValue, vat FROM invoices
"""


def _stages(counts: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    """Turn one row of counts into one (stage, row_count) row per named count."""
    rows = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(c).cast("long").alias("row_count")) for stage, c in names])
    return counts.select(F.inline(rows))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each load stage: raw lines, clean rows, documents, invoices.

    Each feed is scanned once: a line contributes the number of clean rows it
    becomes (contacts of a readable array, one for any other line) and a
    document the number of invoices it holds, so no row is exploded just to
    be counted.
    """
    lines = with_contact_array(contact_checks(read_crate_orders(spark, data_dir), keep=["contact_data"]))
    clean_rows = F.when(F.col("right_format") == 1, F.coalesce(F.size("contacts"), F.lit(0))).otherwise(F.lit(1))
    order_counts = lines.agg(F.count(F.lit(1)).alias("raw"), F.sum(clean_rows).alias("clean"))
    docs = invoice_counts(read_invoice_docs(spark, data_dir))
    doc_counts = docs.agg(F.count(F.lit(1)).alias("docs"), F.sum(F.coalesce("invoice_count", F.lit(0))).alias("invoices"))
    return _stages(order_counts, [("orders_raw", "raw"), ("orders_clean", "clean")]).unionByName(
        _stages(doc_counts, [("invoice_documents", "docs"), ("invoices", "invoices")])
    )


LOAD_AUDIT_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {INVOICES_CTE}
SELECT 'orders_raw' AS stage, count(*) AS row_count FROM crate_orders
UNION ALL SELECT 'orders_clean', count(*) FROM clean_orders
UNION ALL SELECT 'invoice_documents', count(*) FROM invoice_docs
UNION ALL SELECT 'invoices', count(*) FROM invoices
"""
