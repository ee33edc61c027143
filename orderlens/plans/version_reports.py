"""Current order versions and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start, parse_order_date
from orderlens.operators import demand, demand_levels, next_order
from orderlens.operators.upsert import merge_order_files
from orderlens.operators.versions import change_log, latest_versions
from orderlens.plans.owner_reports import _LATEST_CTE
from orderlens.plans.sql_common import order_date_sql
from orderlens.session import new_work_dir, stored
from orderlens.sources.tables import read_crate_orders


def orders_latest_version(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current line of every order, kept as a table upserted by order id.

    Delivered lines are merged into the current-orders table in ``state_dir``
    (a fresh folder in the shared checkpoint folder by default): new orders
    are inserted, a later delivery replaces an older one, and an older
    re-delivery never overwrites a newer line.
    """
    state_dir = state_dir or new_work_dir(spark, "latest-orders")
    return merge_order_files(read_crate_orders(spark, data_dir), state_dir)


ORDERS_LATEST_VERSION_SQL = f"""
WITH {_LATEST_CTE}
SELECT order_id, date, company_id, company_name, crate_type, contact_data, salesowners, received_at, source_file
FROM latest
"""


def orders_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each re-sent order version, the data fields changed from the previous version."""
    return change_log(read_crate_orders(spark, data_dir))


ORDERS_CHANGE_LOG_SQL = """
WITH versions AS (
    SELECT DISTINCT order_id, source_file, received_at, date, company_id, company_name, crate_type,
        contact_data, salesowners FROM crate_orders
),
seq AS (
    SELECT *, row_number() OVER w AS n,
        lag(date) OVER w AS p_date, lag(company_id) OVER w AS p_company_id,
        lag(company_name) OVER w AS p_company_name, lag(crate_type) OVER w AS p_crate_type,
        lag(contact_data) OVER w AS p_contact_data, lag(salesowners) OVER w AS p_salesowners
    FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY received_at, source_file)
),
changes AS (
    SELECT order_id, source_file, received_at, concat_ws(',',
        CASE WHEN date IS DISTINCT FROM p_date THEN 'date' END,
        CASE WHEN company_id IS DISTINCT FROM p_company_id THEN 'company_id' END,
        CASE WHEN company_name IS DISTINCT FROM p_company_name THEN 'company_name' END,
        CASE WHEN crate_type IS DISTINCT FROM p_crate_type THEN 'crate_type' END,
        CASE WHEN contact_data IS DISTINCT FROM p_contact_data THEN 'contact_data' END,
        CASE WHEN salesowners IS DISTINCT FROM p_salesowners THEN 'salesowners' END) AS changed_columns
    FROM seq WHERE n > 1
)
SELECT * FROM changes WHERE changed_columns <> ''
"""


def company_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and plastic-crate orders per company and month, over current versions."""
    latest = latest_versions(read_crate_orders(spark, data_dir), ["date", "company_id", "crate_type"])
    dated = latest.select("company_id", "crate_type", parse_order_date("date").alias("d")).where("d IS NOT NULL")
    return dated.groupBy("company_id", month_start("d").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(F.col("crate_type") == "Plastic").alias("plastic_count")
    )


COMPANY_MONTHLY_ORDERS_SQL = f"""
WITH {_LATEST_CTE}, dated AS (SELECT *, {order_date_sql('date')} AS d FROM latest)
SELECT company_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS order_count,
    count(*) FILTER (WHERE crate_type = 'Plastic') AS plastic_count
FROM dated WHERE d IS NOT NULL GROUP BY ALL
"""


def daily_orders_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per crate type and day with the trailing seven-day total, over current versions.

    Orders are first reduced to one row per (crate type, day); the rolling
    window then runs on that small relation.
    """
    latest = latest_versions(read_crate_orders(spark, data_dir), ["date", "company_id", "crate_type"])
    dated = latest.select("crate_type", parse_order_date("date").alias("order_date")).where("order_date IS NOT NULL")
    days = dated.groupBy("crate_type", "order_date").agg(F.count(F.lit(1)).alias("day_count"))
    day_no = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("crate_type").orderBy(day_no).rangeBetween(-6, 0)
    return days.select("crate_type", "order_date", "day_count", F.sum("day_count").over(w).alias("rolling_7d"))


DAILY_ORDERS_ROLLING_7D_SQL = f"""
WITH {_LATEST_CTE}, dated AS (SELECT crate_type, {order_date_sql('date')} AS order_date FROM latest),
days AS (SELECT crate_type, order_date, count(*) AS day_count FROM dated WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT crate_type, order_date, day_count,
    CAST(sum(day_count) OVER (PARTITION BY crate_type ORDER BY order_date
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM days
"""


def company_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the companies that first ordered in a month, how many order in each later month."""
    return demand.retention_cohorts(company_monthly_orders(spark, data_dir))


COMPANY_RETENTION_COHORTS_SQL = f"""
WITH monthly AS ({COMPANY_MONTHLY_ORDERS_SQL}),
firsts AS (SELECT company_id, min(month) AS cohort_month FROM monthly WHERE company_id IS NOT NULL GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
    count(DISTINCT company_id) AS active_companies, count(DISTINCT company_id) / cohort_size AS retention
FROM monthly JOIN firsts USING (company_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""


def crate_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per crate type forecast for the next six months, and for the last six to show how well that works.

    Demand counts current order versions by the month of a valid order date.
    """
    latest = latest_versions(read_crate_orders(spark, data_dir), ["date", "crate_type"])
    dated = latest.select("crate_type", month_start(parse_order_date("date")).alias("month"))
    dated = dated.where(F.col("month").isNotNull() & F.col("crate_type").isin(*demand.CRATE_TYPES))
    counts = dated.groupBy("month", "crate_type").agg(F.count(F.lit(1)).alias("orders"))
    return demand.demand_forecast(stored(counts, "monthly-demand"))


def company_demand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose monthly orders moved to a new level, since when, and both levels."""
    return demand_levels.demand_changes(company_monthly_orders(spark, data_dir))


def company_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is to order within 90 days, now and, as a test, 90 days ago."""
    return next_order.next_orders(latest_versions(read_crate_orders(spark, data_dir), ["date", "company_id"]))
