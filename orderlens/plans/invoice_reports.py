"""Invoice reports: per company and VAT rate, orphans, unbilled orders, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import billed_versions
from orderlens.operators import invoice_reports as R
from orderlens.operators.versions import DATA_COLUMNS, latest_versions
from orderlens.plans.loading import load_invoices
from orderlens.plans.sql_common import INVOICES_CTE, amount_sql
from orderlens.sources.tables import read_crate_orders, read_invoice_docs


def company_invoiced_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, unreadable amounts and gross euros per company id on the invoice."""
    return R.company_invoiced_gross(load_invoices(spark, data_dir))


COMPANY_INVOICED_GROSS_SQL = f"""
WITH {INVOICES_CTE}, amounts AS (SELECT companyId, {amount_sql('grossValue')} AS amount FROM invoices)
SELECT companyId, count(*) AS invoice_count, count(*) FILTER (WHERE amount IS NULL) AS unreadable_count,
    coalesce(CAST(sum(amount) * 0.01 AS DOUBLE), 0.0) AS gross_euros
FROM amounts GROUP BY companyId
"""


def vat_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and gross euros per VAT rate text."""
    return R.vat_breakdown(load_invoices(spark, data_dir))


VAT_BREAKDOWN_SQL = f"""
WITH {INVOICES_CTE}, amounts AS (SELECT vat, {amount_sql('grossValue')} AS amount FROM invoices)
SELECT vat, count(*) AS invoice_count, coalesce(CAST(sum(amount) * 0.01 AS DOUBLE), 0.0) AS gross_euros
FROM amounts GROUP BY vat
"""


def orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose order id matches no delivered order line."""
    return R.orphan_invoices(load_invoices(spark, data_dir), read_crate_orders(spark, data_dir))


ORPHAN_INVOICES_SQL = f"""
WITH {INVOICES_CTE}
SELECT id, orderId, grossValue FROM invoices i
WHERE orderId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crate_orders o WHERE o.order_id = i.orderId)
"""


def uninvoiced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that no invoice refers to."""
    return R.uninvoiced_orders(read_crate_orders(spark, data_dir), load_invoices(spark, data_dir))


UNINVOICED_ORDERS_SQL = f"""
WITH {INVOICES_CTE}
SELECT DISTINCT order_id FROM crate_orders o
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.orderId = o.order_id)
"""


def repeated_invoices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders billed by several invoice rows, with distinct ids and amounts."""
    return R.repeated_invoices(load_invoices(spark, data_dir))


REPEATED_INVOICES_REPORT_SQL = f"""
WITH {INVOICES_CTE}
SELECT orderId, count(*) AS invoice_rows, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT {amount_sql('grossValue')}) AS distinct_amounts
FROM invoices WHERE orderId IS NOT NULL GROUP BY orderId HAVING count(*) >= 2
"""


def invoices_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice id from the earliest document carrying it."""
    return R.unique_invoices(read_invoice_docs(spark, data_dir))


INVOICES_UNIQUE_SQL = f"""
WITH {INVOICES_CTE}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, doc_id, position) AS _rn FROM invoices
)
SELECT id, orderId, companyId, grossValue, vat, doc_id FROM ranked WHERE id IS NULL OR _rn = 1
"""


def invoices_before_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose document arrived before any line of their order."""
    return R.invoices_before_orders(read_invoice_docs(spark, data_dir), read_crate_orders(spark, data_dir))


INVOICES_BEFORE_ORDERS_SQL = f"""
WITH {INVOICES_CTE}, first_seen AS (
    SELECT order_id, min(received_at) AS order_received_at FROM crate_orders GROUP BY order_id
)
SELECT i.id AS invoice_id, i.orderId, i.doc_id, i.received_at AS doc_received_at, f.order_received_at
FROM invoices i JOIN first_seen f ON i.orderId = f.order_id WHERE i.received_at < f.order_received_at
"""


def invoice_company_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices billed to a company other than the one on their order's current version."""
    return R.invoice_company_mismatch(read_invoice_docs(spark, data_dir), latest_versions(read_crate_orders(spark, data_dir), ["company_id"]))


INVOICE_COMPANY_MISMATCH_SQL = f"""
WITH {INVOICES_CTE},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) AS _rn
        FROM crate_orders) WHERE _rn = 1
)
SELECT i.id AS invoice_id, i.orderId, i.doc_id, i.companyId AS invoice_company_id, l.company_id AS order_company_id
FROM invoices i JOIN latest l ON i.orderId = l.order_id
WHERE i.companyId IS NOT NULL AND l.company_id IS NOT NULL AND i.companyId <> l.company_id
"""


def invoice_order_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version of its order that each invoice was billed on, and the fields corrected since."""
    return billed_versions.invoice_order_as_of(read_invoice_docs(spark, data_dir), read_crate_orders(spark, data_dir))


_CHANGED = ", ".join(f"CASE WHEN v.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in DATA_COLUMNS)

INVOICE_ORDER_AS_OF_SQL = f"""
WITH {INVOICES_CTE},
single_invoices AS (
    SELECT *, row_number() OVER () AS n FROM invoices
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY received_at, doc_id, position) = 1
),
versions AS (SELECT DISTINCT * FROM crate_orders),
latest AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) = 1),
in_force AS (
    SELECT i.n, v.* FROM single_invoices i JOIN versions v ON i.orderId = v.order_id AND v.received_at <= i.received_at
    QUALIFY row_number() OVER (PARTITION BY i.n ORDER BY v.received_at DESC, v.source_file DESC) = 1
)
SELECT i.id AS invoice_id, l.order_id, i.doc_id, v.source_file,
    CASE WHEN v.source_file IS NOT NULL THEN concat_ws(',', {_CHANGED}) END AS changed_columns
FROM single_invoices i JOIN latest l ON i.orderId = l.order_id LEFT JOIN in_force v ON i.n = v.n
"""
