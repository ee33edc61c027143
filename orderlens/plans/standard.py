"""The six standard reports and the steps they are built from.

Every report reads the clean order rows (and, for commissions, the invoice
rows) and is one lazy plan; nothing is cached or collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.operators import cleaning, commissions, companies, contact_reports, owners
from orderlens.operators.ordered import number_within_groups
from orderlens.plans.loading import load_clean_orders, load_invoices
from orderlens.plans.sql_common import CLEAN_ORDERS_CTE, INVOICES_CTE, amount_sql, order_date_sql, owners_cte
from orderlens.sources.tables import read_crate_orders


def crate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per company name and crate type, sorted by name then crate type."""
    return companies.crate_distribution(load_clean_orders(spark, data_dir))


CRATE_DISTRIBUTION_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT company_name, crate_type, count(*) AS order_count FROM clean_orders
GROUP BY ALL ORDER BY company_name NULLS FIRST, crate_type NULLS FIRST
"""


def contact_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's contact full name, 'John Doe' when a part is missing."""
    return cleaning.contact_full_names(load_clean_orders(spark, data_dir))


CONTACT_FULL_NAME_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, CASE WHEN contact_name IS NOT NULL AND contact_surname IS NOT NULL
    THEN contact_name || ' ' || contact_surname ELSE 'John Doe' END AS contact_full_name
FROM clean_orders
"""


def contact_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's contact address: city, a space, postal code."""
    return cleaning.contact_addresses(load_clean_orders(spark, data_dir))


CONTACT_ADDRESS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, coalesce(city, 'Unknown') || ' ' || coalesce(cp, 'UNK00') AS contact_address FROM clean_orders
"""


def _commission_lines(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return commissions.commission_lines(load_clean_orders(spark, data_dir), load_invoices(spark, data_dir), keep)


def sales_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission earned by each sales owner over all invoiced clean rows, highest first."""
    return commissions.sales_commissions(_commission_lines(spark, data_dir))


COMMISSION_LINES_CTE = (
    CLEAN_ORDERS_CTE
    + ", "
    + INVOICES_CTE
    + r""",
paired AS (
    SELECT o.order_id, i.id AS invoice_id, i.grossValue, o.salesowners, o.date, o.company_id
    FROM clean_orders o JOIN invoices i ON o.order_id = i.orderId
),"""
    + owners_cte("paired", "paired_owners")
    + f""",
commission_lines AS (
    SELECT order_id, invoice_id, salesowner, rank, date, company_id,
        CAST(round({amount_sql('grossValue')} * (CASE rank WHEN 1 THEN 0.06 WHEN 2 THEN 0.025 WHEN 3 THEN 0.0095
            ELSE 0 END) * 0.01, 2) AS DECIMAL(20,2)) AS commission
    FROM paired_owners
)"""
)

SALES_COMMISSIONS_SQL = f"""
WITH {COMMISSION_LINES_CTE}
SELECT salesowner, CAST(sum(commission) AS DOUBLE) AS total_commission FROM commission_lines
GROUP BY salesowner ORDER BY total_commission DESC NULLS LAST
"""


def company_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name: canonical id and its sorted distinct sales owners."""
    return companies.company_owners(load_clean_orders(spark, data_dir))


COMPANY_OWNERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {owners_cte("clean_orders")},
canon AS (
    SELECT company_name, CASE WHEN count(*) FILTER (WHERE company_id IS NULL) > 0 THEN NULL
        ELSE min(company_id) END AS company_id
    FROM clean_orders GROUP BY company_name
),
owner_lists AS (
    SELECT company_name, string_agg(DISTINCT salesowner, ', ' ORDER BY salesowner) AS list_salesowners
    FROM owner_rows GROUP BY company_name
)
SELECT c.company_id, l.company_name, l.list_salesowners
FROM owner_lists l JOIN canon c ON l.company_name IS NOT DISTINCT FROM c.company_name
"""


def owner_plastic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plastic-crate clean rows per owner over all validly dated orders."""
    return owners.plastic_counts(load_clean_orders(spark, data_dir))


OWNER_PLASTIC_COUNTS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, plastic AS (
    SELECT * FROM clean_orders WHERE crate_type = 'Plastic' AND {order_date_sql('date')} IS NOT NULL
), {owners_cte("plastic")}
SELECT salesowner, count(*) AS plastic_order_count FROM owner_rows GROUP BY salesowner
"""


# Steps of the standard reports, each exposed as its own query.


def contact_quote_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored contact field with its CSV quoting undone."""
    return contact_reports.quote_repair(read_crate_orders(spark, data_dir))


CONTACT_QUOTE_REPAIR_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, source_file, contact_data_2 FROM contact_checked
"""


def contact_format_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array-shape flag and reject reason of each line's contact text."""
    return contact_reports.format_flags(read_crate_orders(spark, data_dir))


CONTACT_FORMAT_FLAGS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, source_file, right_format, bad_format_reason FROM contact_checked
"""


def contact_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of contacts and of named contacts in each readable contact array."""
    return contact_reports.json_parse(read_crate_orders(spark, data_dir))


CONTACT_JSON_PARSE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, source_file,
    CAST(json_array_length(contacts_json) AS INTEGER) AS contact_count,
    CAST(CASE WHEN contacts_json IS NOT NULL THEN
        (SELECT count(*) FROM json_each(contacts_json) e WHERE json_extract_string(e.value, '$.contact_name') IS NOT NULL)
    END AS INTEGER) AS named_contacts
FROM contact_checked
"""


def owner_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed owner of each line, with list position and commission rank."""
    occ = owners.owner_occurrences(read_crate_orders(spark, data_dir), ["order_id", "source_file"])
    return occ.select("order_id", "source_file", "position", "salesowner", "rank")


OWNER_POSITIONS_SQL = f"""
WITH {owners_cte("crate_orders")}
SELECT order_id, source_file, position, salesowner, rank FROM owner_rows
"""


def orders_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's dd.MM.yy text as a calendar date, NULL when not a real day."""
    orders = read_crate_orders(spark, data_dir)
    return orders.select("order_id", "source_file", "date", parse_order_date("date").alias("order_date"))


ORDERS_DATE_PARSE_SQL = f"""
SELECT order_id, source_file, date, {order_date_sql('date')} AS order_date FROM crate_orders
"""


def orders_invoices_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row paired with every invoice of its order."""
    return commissions.orders_invoices(load_clean_orders(spark, data_dir), load_invoices(spark, data_dir))


ORDERS_INVOICES_JOIN_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {INVOICES_CTE}
SELECT o.order_id, i.id AS invoice_id, i.grossValue FROM clean_orders o JOIN invoices i ON o.order_id = i.orderId
"""


def commission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission of each invoiced clean row and listed owner, by the owner's rank."""
    return _commission_lines(spark, data_dir)


COMMISSION_LINES_SQL = f"""
WITH {COMMISSION_LINES_CTE}
SELECT order_id, invoice_id, salesowner, rank, commission FROM commission_lines
"""


def company_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of each company name numbered by company id, then order id."""
    clean = load_clean_orders(spark, data_dir).select("company_name", "company_id", "order_id")
    part = F.struct("company_id", F.substring("order_id", 1, 2))
    return number_within_groups(clean, ["company_name"], ["company_id", "order_id"], part, "row_number")


def company_canonical_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (company_name, company_id) with the smallest id seen with that name."""
    return companies.company_canonical_id(load_clean_orders(spark, data_dir))


COMPANY_CANONICAL_ID_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
canon AS (
    SELECT company_name, CASE WHEN count(*) FILTER (WHERE company_id IS NULL) > 0 THEN NULL
        ELSE min(company_id) END AS normalized_company_id
    FROM clean_orders GROUP BY company_name
)
SELECT DISTINCT o.company_name, o.company_id, c.normalized_company_id
FROM clean_orders o JOIN canon c ON o.company_name IS NOT DISTINCT FROM c.company_name
"""


def company_owner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (company name, owner) pairs with the name's canonical id."""
    return companies.company_owner_pairs(load_clean_orders(spark, data_dir))


COMPANY_OWNER_PAIRS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {owners_cte("clean_orders")},
canon AS (
    SELECT company_name, CASE WHEN count(*) FILTER (WHERE company_id IS NULL) > 0 THEN NULL
        ELSE min(company_id) END AS company_id
    FROM clean_orders GROUP BY company_name
),
pairs AS (SELECT DISTINCT company_name, salesowner FROM owner_rows)
SELECT c.company_id, p.company_name, p.salesowner
FROM pairs p JOIN canon c ON p.company_name IS NOT DISTINCT FROM c.company_name
"""


COMPANY_ROW_NUMBER_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT company_name, company_id, order_id, CAST(row_number() OVER (PARTITION BY company_name
    ORDER BY company_id NULLS FIRST, order_id NULLS FIRST) AS INTEGER) AS row_number
FROM clean_orders
"""
