"""Commission reports per month, company and rank tier, top earners, and the monthly settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import commissions, holds, payouts
from orderlens.operators.invoice_reports import unique_invoices
from orderlens.operators.versions import latest_versions
from orderlens.plans.loading import load_clean_orders, load_invoices
from orderlens.plans.sql_common import INVOICES_CTE, amount_sql, order_date_sql, owners_cte
from orderlens.plans.standard import COMMISSION_LINES_CTE
from orderlens.session import new_work_dir, stored
from orderlens.sources.sinks import write_table
from orderlens.sources.tables import read_crate_orders, read_invoice_docs


def _lines_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return commissions.commission_lines(load_clean_orders(spark, data_dir), load_invoices(spark, data_dir), ["date"])


def commissions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission per owner and calendar month of the order date."""
    return commissions.commissions_by_month(_lines_with_date(spark, data_dir))


COMMISSIONS_BY_MONTH_SQL = f"""
WITH {COMMISSION_LINES_CTE}
SELECT salesowner, CAST(date_trunc('month', {order_date_sql('date')}) AS DATE) AS month,
    CAST(sum(commission) AS DOUBLE) AS total_commission
FROM commission_lines GROUP BY ALL
"""


def commissions_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission per customer company and month, to set sales cost against each customer."""
    clean, invoices = load_clean_orders(spark, data_dir), load_invoices(spark, data_dir)
    return commissions.commissions_by_company(commissions.commission_lines(clean, invoices, ["company_id", "date"]))


COMMISSIONS_BY_COMPANY_SQL = f"""
WITH {COMMISSION_LINES_CTE}
SELECT company_id, CAST(date_trunc('month', {order_date_sql('date')}) AS DATE) AS month,
    CAST(sum(commission) AS DOUBLE) AS total_commission
FROM commission_lines GROUP BY ALL
"""


def owner_commission_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's share of a month's commission, to track how concentrated sales are."""
    return commissions.owner_commission_share(commissions_by_month(spark, data_dir))


OWNER_COMMISSION_SHARE_SQL = f"""
WITH {COMMISSION_LINES_CTE},
by_month AS (
    SELECT CAST(date_trunc('month', {order_date_sql('date')}) AS DATE) AS month, salesowner, sum(commission) AS total
    FROM commission_lines GROUP BY ALL
)
SELECT month, salesowner, CAST(total AS DOUBLE) AS total_commission,
    CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM by_month
"""


def commission_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission lines and commission paid per owner rank tier (4 = rank 4 or later)."""
    return commissions.commission_by_rank(_lines_with_date(spark, data_dir))


COMMISSION_BY_RANK_SQL = f"""
WITH {COMMISSION_LINES_CTE}
SELECT CAST(least(rank, 4) AS INTEGER) AS rank_tier, count(*) AS line_count,
    CAST(sum(commission) AS DOUBLE) AS total_commission
FROM commission_lines GROUP BY ALL
"""


def top_commission_owners_by_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k owners earning most commission in each month of order date."""
    by_month = commissions.commissions_by_month(_lines_with_date(spark, data_dir))
    return commissions.top_commission_owners_by_month(by_month, k)


TOP_COMMISSION_OWNERS_BY_MONTH_SQL = f"""
WITH {COMMISSION_LINES_CTE},
by_month AS (
    SELECT salesowner, CAST(date_trunc('month', {order_date_sql('date')}) AS DATE) AS month,
        CAST(sum(commission) AS DOUBLE) AS total_commission
    FROM commission_lines GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_commission DESC, salesowner) AS INTEGER)
        AS rank
    FROM by_month WHERE month IS NOT NULL AND total_commission IS NOT NULL
)
SELECT month, salesowner, total_commission, rank FROM ranked WHERE rank <= 5
"""


def commission_payouts(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """What each owner is paid, or pays back, for each month's deliveries, kept in a ledger.

    Every order counts once, in its current version, and every invoice id once. A rerun over the ledger in ``ledger_dir``
    (a fresh folder in the shared checkpoint folder by default) leaves settled months unchanged.
    """
    found = payouts.monthly_payouts(read_crate_orders(spark, data_dir), read_invoice_docs(spark, data_dir))
    return payouts.settle(found, ledger_dir or new_work_dir(spark, "payouts"))


# States the total due at the end of every month in full, then takes differences.
PAYOUTS_CTE = f"""
months AS (
    SELECT unnest(generate_series(date_trunc('month', least(o.low, i.low)), greatest(o.high, i.high), INTERVAL 1 MONTH)) AS month
    FROM (SELECT min(received_at) AS low, max(received_at) AS high FROM crate_orders) o,
        (SELECT min(received_at) AS low, max(received_at) AS high FROM invoice_docs) i
),
in_force AS (
    SELECT m.month, o.order_id, o.salesowners FROM months m JOIN crate_orders o ON o.received_at < m.month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.received_at DESC, o.source_file DESC) = 1
),
single_invoices AS (
    SELECT * FROM invoices QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY received_at, doc_id, position) = 1
),
billed AS (
    SELECT f.month, f.salesowners, i.grossValue FROM in_force f
    JOIN single_invoices i ON f.order_id = i.orderId AND i.received_at < f.month + INTERVAL 1 MONTH
),
{owners_cte("billed", "billed_owners")},
due AS (
    SELECT month, salesowner, sum(CAST(round({amount_sql('grossValue')} * (CASE rank WHEN 1 THEN 0.06 WHEN 2 THEN 0.025
        WHEN 3 THEN 0.0095 ELSE 0 END) * 0.01, 2) AS DECIMAL(20,2))) AS total
    FROM billed_owners GROUP BY ALL
),
payouts AS (
    SELECT CAST(month AS DATE) AS month, salesowner, CAST(sum(total) AS DECIMAL(20,2)) AS payout FROM (
        SELECT month, salesowner, total FROM due
        UNION ALL SELECT month + INTERVAL 1 MONTH, salesowner, -total FROM due WHERE month < (SELECT max(month) FROM months)
    ) GROUP BY ALL HAVING sum(total) <> 0
)"""

COMMISSION_PAYOUTS_SQL = f"""
WITH {INVOICES_CTE}, {PAYOUTS_CTE}
SELECT month, salesowner, payout FROM payouts
"""


def commission_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's total in the commission report against the amount due when each order and invoice counts once."""
    lines = commissions.commission_lines(load_clean_orders(spark, data_dir), load_invoices(spark, data_dir))
    due = payouts.monthly_payouts(read_crate_orders(spark, data_dir), read_invoice_docs(spark, data_dir))
    return payouts.report_audit(lines, due)


COMMISSION_REPORT_AUDIT_SQL = f"""
WITH {COMMISSION_LINES_CTE}, {PAYOUTS_CTE},
reported AS (SELECT salesowner, coalesce(sum(commission), 0) AS total FROM commission_lines GROUP BY ALL),
paid AS (SELECT salesowner, sum(payout) AS total FROM payouts GROUP BY ALL)
SELECT salesowner, coalesce(r.total, 0) AS reported_commission, coalesce(p.total, 0) AS due_commission,
    coalesce(r.total, 0) - coalesce(p.total, 0) AS difference
FROM reported r FULL JOIN paid p USING (salesowner)
"""


def commission_holds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each owner can be paid now, and what is held back until doubtful invoices are checked.

    The doubtful invoices, with the reasons, are written to ``out_dir`` (a fresh folder in the shared checkpoint folder by default).
    """
    invoices = stored(unique_invoices(read_invoice_docs(spark, data_dir)), "unique-invoices")
    latest = latest_versions(read_crate_orders(spark, data_dir), ["company_id", "salesowners"])
    judged = stored(holds.doubtful_invoices(invoices, latest), "judged-invoices")
    write_table(judged.where(F.col("reasons") != "").drop("salesowners"), out_dir or new_work_dir(spark, "doubtful-invoices"))
    return holds.commission_holds(judged)


COMMISSION_HOLDS_SQL = f"""
WITH {INVOICES_CTE},
single_invoices AS (
    SELECT *, {amount_sql('grossValue')} AS amount FROM invoices
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY received_at, doc_id, position) = 1
),
of_company AS (
    SELECT companyId, median(abs(amount)) AS usual FROM single_invoices WHERE amount <> 0 AND companyId IS NOT NULL
    GROUP BY companyId HAVING count(*) >= 10
),
current_lines AS (
    SELECT * FROM crate_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) = 1
),
judged AS (
    SELECT o.salesowners, i.amount, coalesce(i.companyId <> o.company_id, false) OR coalesce(abs(i.amount) >= 100 * coalesce(c.usual,
        (SELECT median(abs(amount)) FROM single_invoices WHERE amount <> 0)), false) AS doubtful
    FROM single_invoices i JOIN current_lines o ON i.orderId = o.order_id LEFT JOIN of_company c ON i.companyId = c.companyId
),
{owners_cte("judged", "judged_owners")},
paid AS (
    SELECT salesowner, doubtful, CAST(round(amount * (CASE rank WHEN 1 THEN 0.06 WHEN 2 THEN 0.025 WHEN 3 THEN 0.0095 ELSE 0 END) * 0.01, 2)
        AS DECIMAL(20,2)) AS commission
    FROM judged_owners
),
totals AS (
    SELECT salesowner, coalesce(sum(commission) FILTER (WHERE NOT doubtful), 0) AS payable_commission,
        coalesce(sum(commission) FILTER (WHERE doubtful), 0) AS held_commission
    FROM paid GROUP BY salesowner
)
SELECT * FROM totals WHERE payable_commission <> 0 OR held_commission <> 0
"""
