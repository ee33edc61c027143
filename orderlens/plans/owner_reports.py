"""Sales owner reports: plastic counts, training candidates, top owners, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import owners, training_need
from orderlens.operators.ordered import previous_within_groups
from orderlens.operators.versions import latest_versions
from orderlens.plans.loading import load_clean_orders
from orderlens.plans.sql_common import CLEAN_ORDERS_CTE, order_date_sql, owners_cte
from orderlens.sources.tables import read_crate_orders

# What the owner reports need of an order's current version.
OWNER_COLUMNS = ["date", "company_id", "salesowners"]


def owner_plastic_counts_12m(spark: SparkSession, data_dir: str, as_of=None, days: int = 365) -> DataFrame:
    """Plastic-crate clean rows per owner in the trailing year up to the latest order date."""
    return owners.plastic_counts_trailing(load_clean_orders(spark, data_dir), as_of, days)


_DATED_CTE = f"""{CLEAN_ORDERS_CTE},
dated AS (SELECT *, {order_date_sql('date')} AS order_date FROM clean_orders),
bounds AS (SELECT max(order_date) AS as_of, max(order_date) - INTERVAL 365 DAY AS since FROM dated),
in_window AS (SELECT d.* FROM dated d, bounds b WHERE d.order_date BETWEEN b.since AND b.as_of)"""

OWNER_PLASTIC_COUNTS_12M_SQL = f"""
WITH {_DATED_CTE}, plastic AS (SELECT * FROM in_window WHERE crate_type = 'Plastic'), {owners_cte("plastic")}
SELECT salesowner, count(*) AS plastic_order_count FROM owner_rows GROUP BY salesowner
"""


def training_candidates(spark: SparkSession, data_dir: str, as_of=None, days: int = 365, n: int = 5) -> DataFrame:
    """The owners active in the trailing year with the fewest plastic-crate rows."""
    return owners.training_candidates(load_clean_orders(spark, data_dir), as_of, days, n)


TRAINING_CANDIDATES_SQL = f"""
WITH {_DATED_CTE}, {owners_cte("in_window")}
SELECT salesowner, count(*) FILTER (WHERE crate_type = 'Plastic') AS plastic_order_count
FROM owner_rows GROUP BY salesowner ORDER BY plastic_order_count, salesowner LIMIT 5
"""


def owner_training_priority(spark: SparkSession, data_dir: str, as_of=None, days: int = 365) -> DataFrame:
    """Each owner's expected share of plastic crates in the trailing year; the lowest needs training first.

    An owner with few orders is expected to be much like the others, so a handful of orders is no weakness.
    """
    latest = latest_versions(read_crate_orders(spark, data_dir), ["date", "crate_type", "salesowners"])
    return training_need.training_priority(latest, as_of, days)


def top_owners_by_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k owners with most plastic-crate rows in each month of order date."""
    return owners.top_owners_by_month(load_clean_orders(spark, data_dir), k)


TOP_OWNERS_BY_MONTH_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
plastic AS (
    SELECT *, {order_date_sql('date')} AS order_date FROM clean_orders WHERE crate_type = 'Plastic'
), {owners_cte("plastic")},
counts AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, salesowner, count(*) AS plastic_order_count
    FROM owner_rows WHERE order_date IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY plastic_order_count DESC, salesowner) AS INTEGER)
        AS rank FROM counts
)
SELECT month, salesowner, plastic_order_count, rank FROM ranked WHERE rank <= 5
"""


_LATEST_CTE = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) AS _rn
        FROM crate_orders) WHERE _rn = 1
)"""


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner over current order versions: orders, main orders, companies, first and last date."""
    return owners.owner_activity(latest_versions(read_crate_orders(spark, data_dir), OWNER_COLUMNS))


OWNER_ACTIVITY_SQL = f"""
WITH {_LATEST_CTE}, dated AS (SELECT *, {order_date_sql('date')} AS order_date FROM latest),
{owners_cte("dated")}
SELECT salesowner, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (WHERE position = 1) AS main_order_count,
    count(DISTINCT company_id) AS company_count, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM owner_rows GROUP BY salesowner
"""


def owner_coselling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shared by each pair of different sales owners, over current versions."""
    return owners.owner_pairs(latest_versions(read_crate_orders(spark, data_dir), OWNER_COLUMNS))


OWNER_COSELLING_PAIRS_SQL = f"""
WITH {_LATEST_CTE}, {owners_cte("latest")},
names AS (SELECT DISTINCT order_id, salesowner FROM owner_rows)
SELECT a.salesowner AS owner_a, b.salesowner AS owner_b, count(*) AS order_count
FROM names a JOIN names b ON a.order_id = b.order_id AND a.salesowner < b.salesowner
GROUP BY ALL
"""


def main_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at which a company's main owner differs from that of its previous order."""
    rows = owners.main_owner_rows(latest_versions(read_crate_orders(spark, data_dir), OWNER_COLUMNS))
    with_prev = previous_within_groups(
        rows, ["company_id"], ["order_date", "order_id"], F.trunc("order_date", "month"), "main_owner", "previous_owner"
    )
    changed = with_prev.where(F.col("previous_owner").isNotNull() & (F.col("previous_owner") != F.col("main_owner")))
    return changed.select("company_id", "order_id", "order_date", "previous_owner", "main_owner")


MAIN_OWNER_CHANGES_SQL = f"""
WITH {_LATEST_CTE},
rows AS (
    SELECT company_id, order_id, {order_date_sql('date')} AS order_date,
        string_split(salesowners, ', ')[1] AS main_owner
    FROM latest WHERE company_id IS NOT NULL AND salesowners IS NOT NULL
),
seq AS (
    SELECT *, lag(main_owner) OVER (PARTITION BY company_id ORDER BY order_date, order_id) AS previous_owner,
        row_number() OVER (PARTITION BY company_id ORDER BY order_date, order_id) AS n
    FROM rows WHERE order_date IS NOT NULL
)
SELECT company_id, order_id, order_date, previous_owner, main_owner FROM seq
WHERE n > 1 AND previous_owner <> main_owner
"""


def owner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner names that differ only in Unicode composition or surrounding blanks."""
    return owners.owner_name_variants(read_crate_orders(spark, data_dir))


OWNER_NAME_VARIANTS_SQL = f"""
WITH {owners_cte("crate_orders")},
names AS (SELECT DISTINCT salesowner AS name FROM owner_rows),
canon AS (SELECT name, regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g') AS canonical_name FROM names)
SELECT canonical_name, count(*) AS variant_count, string_agg(name, ' | ' ORDER BY name) AS variants
FROM canon GROUP BY canonical_name HAVING count(*) >= 2
"""
