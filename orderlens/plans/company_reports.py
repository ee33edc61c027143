"""Company and contact-coverage reports over the clean order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import companies, contact_reports
from orderlens.operators.versions import latest_versions
from orderlens.plans.loading import load_clean_orders
from orderlens.plans.owner_reports import _LATEST_CTE
from orderlens.plans.sql_common import CLEAN_ORDERS_CTE, CONTACT_CHECKS_CTE, order_date_sql
from orderlens.sources.tables import read_crate_orders


def crate_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name, clean rows of each crate type in its own column."""
    return companies.crate_mix_pivot(load_clean_orders(spark, data_dir))


CRATE_MIX_PIVOT_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT company_name,
    count(*) FILTER (WHERE crate_type = 'Plastic') AS plastic_count,
    count(*) FILTER (WHERE crate_type = 'Wood') AS wood_count,
    count(*) FILTER (WHERE crate_type = 'Metal') AS metal_count,
    count(*) FILTER (WHERE crate_type IS NULL OR crate_type NOT IN ('Plastic', 'Wood', 'Metal')) AS other_count
FROM clean_orders GROUP BY company_name
"""


def crate_share_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each crate type in its company name's clean rows."""
    return companies.crate_share_by_company(companies.crate_distribution(load_clean_orders(spark, data_dir)))


CRATE_SHARE_BY_COMPANY_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, dist AS (
    SELECT company_name, crate_type, count(*) AS order_count FROM clean_orders GROUP BY ALL
)
SELECT company_name, crate_type, order_count / sum(order_count) OVER (PARTITION BY company_name) AS share FROM dist
"""


def crate_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per exact crate type over all companies."""
    return companies.crate_popularity(load_clean_orders(spark, data_dir))


CRATE_POPULARITY_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT crate_type, count(*) AS order_count FROM clean_orders GROUP BY crate_type
"""


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids delivered under two or more spellings of their name."""
    return companies.company_name_variants(read_crate_orders(spark, data_dir))


COMPANY_NAME_VARIANTS_SQL = """
WITH names AS (
    SELECT DISTINCT company_id, company_name FROM crate_orders
    WHERE company_id IS NOT NULL AND company_name IS NOT NULL
)
SELECT company_id, count(*) AS name_count, string_agg(company_name, ' | ' ORDER BY company_name) AS names
FROM names GROUP BY company_id HAVING count(*) >= 2
"""


def contact_completeness_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name: lines, lines with a parsed contact, contacts, complete contacts."""
    return contact_reports.completeness_by_company(read_crate_orders(spark, data_dir))


CONTACT_COMPLETENESS_BY_COMPANY_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, per_line AS (
    SELECT company_name, coalesce(json_array_length(contacts_json), 0) AS n,
        coalesce((SELECT count(*) FROM json_each(contacts_json) e
            WHERE json_extract_string(e.value, '$.contact_name') IS NOT NULL
              AND json_extract_string(e.value, '$.contact_surname') IS NOT NULL
              AND json_extract_string(e.value, '$.city') IS NOT NULL
              AND json_extract_string(e.value, '$.cp') IS NOT NULL), 0) AS complete
    FROM contact_checked
)
SELECT company_name, count(*) AS line_count, count(*) FILTER (WHERE n > 0) AS lines_with_contact,
    CAST(sum(n) AS BIGINT) AS contact_count, CAST(sum(complete) AS BIGINT) AS complete_contact_count
FROM per_line GROUP BY company_name
"""


def bad_contact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and resulting clean rows per contact shape flag and reject reason."""
    return contact_reports.bad_contact_summary(read_crate_orders(spark, data_dir))


BAD_CONTACT_SUMMARY_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT right_format, bad_format_reason, count(*) AS raw_rows,
    CAST(sum(CASE WHEN right_format = 1 THEN coalesce(json_array_length(contacts_json), 0) ELSE 1 END) AS BIGINT)
        AS clean_rows
FROM contact_checked GROUP BY ALL
"""


def city_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and distinct orders per contact city."""
    return contact_reports.city_order_counts(load_clean_orders(spark, data_dir))


CITY_ORDER_COUNTS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT city, count(*) AS clean_rows, count(DISTINCT order_id) AS distinct_orders FROM clean_orders GROUP BY city
"""


def company_current_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to call at each company: the contact on its latest order that names one."""
    columns = ["date", "company_id", "contact_data", "received_at"]
    return contact_reports.current_contacts(latest_versions(read_crate_orders(spark, data_dir), columns))


COMPANY_CURRENT_CONTACT_SQL = f"""
WITH {CONTACT_CHECKS_CTE}, {_LATEST_CTE},
named AS (
    SELECT c.company_id, c.order_id, {order_date_sql('c.date')} AS order_date, c.received_at, CAST(e.key AS BIGINT) AS place,
        json_extract_string(e.value, '$.contact_name') AS name, json_extract_string(e.value, '$.contact_surname') AS surname,
        json_extract_string(e.value, '$.city') AS city, json_extract_string(e.value, '$.cp') AS cp
    FROM contact_checked c SEMI JOIN latest USING (order_id, source_file), json_each(c.contacts_json) e
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY company_id
        ORDER BY order_date DESC NULLS LAST, received_at DESC, order_id DESC, place) AS n
    FROM named WHERE company_id IS NOT NULL AND name IS NOT NULL AND surname IS NOT NULL
)
SELECT company_id, name || ' ' || surname AS contact_full_name,
    coalesce(city, 'Unknown') || ' ' || coalesce(cp, 'UNK00') AS contact_address, order_id, order_date
FROM ranked WHERE n = 1
"""
