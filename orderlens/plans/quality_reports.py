"""Validation and arrival reports: quarantines, manifest reconciliation, late lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import quality
from orderlens.operators.invoices import parse_documents
from orderlens.plans.sql_common import CLEAN_ORDERS_CTE, INVOICES_CTE, amount_sql, order_date_sql
from orderlens.session import new_work_dir, stored
from orderlens.sources.sinks import write_table
from orderlens.sources.tables import read_crate_orders, read_deliveries, read_invoice_docs


def orders_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside failing order lines with each rule they break; return the quarantine table.

    The quarantine goes to ``out_dir/quarantine`` and the lines that break no
    rule, unchanged, to ``out_dir/passed``.
    """
    out_dir = out_dir or new_work_dir(spark, "orders-quarantine")
    # Each output checks the lines as it scans them: that costs less than keeping a copy of the whole feed.
    flagged = quality.flag_order_lines(read_crate_orders(spark, data_dir))
    write_table(quality.passed_lines(flagged), os.path.join(out_dir, "passed"))
    return write_table(quality.quarantined_lines(flagged), os.path.join(out_dir, "quarantine"))


ORDERS_QUARANTINE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, rules AS (
    SELECT order_id, source_file, received_at, unnest([
        CASE WHEN {order_date_sql('date')} IS NULL THEN 'bad_date' END,
        CASE WHEN crate_type IS NULL OR crate_type NOT IN ('Plastic', 'Wood', 'Metal') THEN 'bad_crate_type' END,
        CASE WHEN company_id IS NULL OR company_name IS NULL THEN 'missing_company' END,
        CASE WHEN salesowners IS NULL OR regexp_full_match(salesowners, '\\s*') THEN 'missing_owners' END,
        CASE WHEN bad_format_reason = 'Bad format' THEN 'bad_contact' END]) AS rule
    FROM contact_checked
)
SELECT * FROM rules WHERE rule IS NOT NULL
"""


def invoices_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside unreadable documents and failing invoices with their rule; return the quarantine table.

    The quarantine goes to ``out_dir/quarantine`` and the invoices of
    readable documents that break no rule, unchanged, to ``out_dir/passed``.
    """
    out_dir = out_dir or new_work_dir(spark, "invoices-quarantine")
    docs = read_invoice_docs(spark, data_dir)
    orders = read_crate_orders(spark, data_dir)
    parsed = parse_documents(docs)
    # Looking up the orders is a shuffle, so checked invoices are written once and both outputs come from that.
    checked = stored(quality.check_invoices(parsed, orders), "checked-invoices")
    write_table(quality.passed_invoices(checked), os.path.join(out_dir, "passed"))
    quarantine = quality.unreadable_rows(parsed).unionByName(quality.failed_invoices(checked))
    return write_table(quarantine, os.path.join(out_dir, "quarantine"))


INVOICES_QUARANTINE_SQL = f"""
WITH {INVOICES_CTE}, known AS (SELECT DISTINCT order_id FROM crate_orders),
rules AS (
    SELECT doc_id, id AS invoice_id, unnest([
        CASE WHEN orderId IS NULL THEN 'missing_order_id' END,
        CASE WHEN orderId IS NOT NULL AND orderId NOT IN (SELECT order_id FROM known) THEN 'unknown_order' END,
        CASE WHEN {amount_sql('grossValue')} IS NULL THEN 'bad_amount' END,
        CASE WHEN vat IS NULL OR vat NOT IN ('0', '19', '21', '34') THEN 'bad_vat' END]) AS rule
    FROM invoices
)
SELECT doc_id, NULL::VARCHAR AS invoice_id, 'unreadable_document' AS rule FROM invoice_docs
WHERE NOT (coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false))
UNION ALL
SELECT * FROM rules WHERE rule IS NOT NULL
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest announcement checked against the files received, plus unannounced files."""
    return quality.delivery_reconciliation(
        read_deliveries(spark, data_dir), read_crate_orders(spark, data_dir), read_invoice_docs(spark, data_dir)
    )


DELIVERY_RECONCILIATION_SQL = """
WITH docs AS (
    SELECT file_name, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS readable,
        CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN
            coalesce(CASE WHEN json_type(json_extract(body, '$.data.invoices')) = 'ARRAY'
                THEN json_array_length(json_extract(body, '$.data.invoices')) END, 0) END AS n
    FROM invoice_docs
),
found AS (
    SELECT 'orders' AS kind, source_file AS file_name, count(*) AS found_rows, true AS readable
    FROM crate_orders GROUP BY source_file
    UNION ALL
    SELECT 'invoices', file_name, CASE WHEN bool_and(readable) THEN CAST(sum(n) AS BIGINT) END, bool_and(readable)
    FROM docs GROUP BY file_name
)
SELECT d.delivery_id, d.file_name, d.kind, d.declared_rows, f.found_rows,
    CASE WHEN f.file_name IS NULL THEN 'missing' WHEN NOT f.readable THEN 'unreadable'
         WHEN d.declared_rows IS NULL THEN 'undeclared' WHEN f.found_rows = d.declared_rows THEN 'match'
         ELSE 'mismatch' END AS status
FROM deliveries d LEFT JOIN found f ON d.kind = f.kind AND d.file_name = f.file_name
UNION ALL
SELECT NULL, f.file_name, f.kind, NULL, f.found_rows, 'unannounced' FROM found f
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.kind = f.kind AND d.file_name = f.file_name)
"""


def late_orders(spark: SparkSession, data_dir: str, max_delay_days: int = 7) -> DataFrame:
    """Order lines that arrived more than a week after their order date."""
    return quality.late_orders(read_crate_orders(spark, data_dir), max_delay_days)


LATE_ORDERS_SQL = f"""
WITH dated AS (
    SELECT order_id, source_file, {order_date_sql('date')} AS order_date, received_at FROM crate_orders
)
SELECT order_id, source_file, order_date, received_at,
    CAST(CAST(received_at AS DATE) - order_date AS INTEGER) AS delay_days
FROM dated WHERE order_date IS NOT NULL AND CAST(received_at AS DATE) - order_date > 7
"""


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of arrival: lines, dated lines, late lines and the longest delay."""
    return quality.late_arrival_summary(read_crate_orders(spark, data_dir))


LATE_ARRIVAL_SUMMARY_SQL = f"""
WITH dated AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS received_month,
        CAST(CAST(received_at AS DATE) - {order_date_sql('date')} AS INTEGER) AS delay
    FROM crate_orders
)
SELECT received_month, count(*) AS line_count, count(delay) AS dated_lines,
    count(*) FILTER (WHERE delay > 7) AS late_lines, max(delay) AS max_delay_days
FROM dated GROUP BY received_month
"""
