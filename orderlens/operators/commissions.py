"""Tiered sales commissions on invoiced orders.

Clean order rows are paired with every invoice of their order by an inner
equi-join on the order id (Spark chooses broadcast or sort-merge from the
sizes at run time; invoices grow with orders, so no side is forced). Each
listed owner then earns a rate by the rank of the name's first occurrence,
on the gross amount, rounded to the cent per line before any sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start, parse_order_date
from orderlens.functions.money import COMMISSION_RATES, amount_cents, commission_euros
from orderlens.functions.owners import owner_rank, split_owners


def orders_invoices(clean: DataFrame, invoices: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every clean row paired with every invoice of its order (exact id match).

    Columns: order_id, invoice_id, grossValue, then ``keep`` columns of the
    clean rows.
    """
    keep = keep or []
    left = clean.select("order_id", *keep)
    right = invoices.select("orderId", F.col("id").alias("invoice_id"), "grossValue")
    return left.join(right, left["order_id"] == right["orderId"], "inner").select("order_id", "invoice_id", "grossValue", *keep)


def commission_lines(clean: DataFrame, invoices: DataFrame, keep: list[str] | None = None, rates=COMMISSION_RATES) -> DataFrame:
    """One row per invoiced clean row and listed owner with its commission in euros."""
    keep = keep or []
    left = clean.select("order_id", split_owners("salesowners").alias("_owners"), *keep)
    # Amounts are read once per invoice, before the join repeats them.
    right = invoices.select("orderId", F.col("id").alias("invoice_id"), amount_cents("grossValue").alias("_amount"))
    paired = left.join(right, left["order_id"] == right["orderId"], "inner")
    exploded = paired.select("order_id", "invoice_id", "_amount", *keep, "_owners", F.explode("_owners").alias("salesowner"))
    ranked = exploded.withColumn("rank", owner_rank("_owners", "salesowner"))
    commission = commission_euros("_amount", "rank", rates).alias("commission")
    return ranked.select("order_id", "invoice_id", "salesowner", "rank", commission, *keep)


def _total(col: str = "commission"):
    """Exact decimal sum as a double; NULL when every line is NULL."""
    return F.sum(col).cast("double")


def sales_commissions(lines: DataFrame) -> DataFrame:
    """Total commission per owner, highest first, NULL totals last."""
    totals = lines.groupBy("salesowner").agg(_total().alias("total_commission"))
    return totals.orderBy(F.col("total_commission").desc_nulls_last(), F.col("salesowner"))


def commissions_by_month(lines_with_date: DataFrame) -> DataFrame:
    """Total commission per owner and month of the order date (NULL month for invalid dates)."""
    dated = lines_with_date.withColumn("month", month_start(parse_order_date("date")))
    return dated.groupBy("salesowner", "month").agg(_total().alias("total_commission"))


def commissions_by_company(lines: DataFrame) -> DataFrame:
    """Total commission per company id and month of the order date; null is a company and a month of its own.

    ``lines`` carry ``company_id`` and ``date``.
    """
    dated = lines.withColumn("month", month_start(parse_order_date("date")))
    return dated.groupBy("company_id", "month").agg(_total().alias("total_commission"))


def owner_commission_share(by_month: DataFrame) -> DataFrame:
    """Each owner's fraction of all commission of the month; null where the month's total is 0."""
    amount = F.sum(F.col("total_commission").cast("decimal(28,2)")).over(Window.partitionBy("month")).cast("double")
    share = F.when(amount != 0, F.col("total_commission") / amount)
    return by_month.select("month", "salesowner", "total_commission", share.alias("share"))


def commission_by_rank(lines: DataFrame, tiers: int = len(COMMISSION_RATES) + 1) -> DataFrame:
    """Lines and commission per rank tier; the last tier gathers all later ranks."""
    tier = F.least(F.col("rank"), F.lit(tiers)).cast("int")
    return lines.groupBy(tier.alias("rank_tier")).agg(
        F.count(F.lit(1)).alias("line_count"), _total().alias("total_commission")
    )


def top_commission_owners_by_month(by_month: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the k owners with the highest commission; ties by name."""
    known = by_month.where(F.col("month").isNotNull() & F.col("total_commission").isNotNull())
    w = Window.partitionBy("month").orderBy(F.desc("total_commission"), F.asc("salesowner"))
    ranked = known.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("month", "salesowner", "total_commission", "rank")
