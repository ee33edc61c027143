"""Fast approximate overviews and heavy-hitter detection for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import amount_cents
from orderlens.functions.owners import split_owners
from orderlens.operators import sketches
from orderlens.plans.loading import load_clean_orders, load_invoices
from orderlens.sources.tables import read_crate_orders


def owners_per_company_approx(spark: SparkSession, data_dir: str, registers_log2: int = 14) -> DataFrame:
    """Approximate distinct sales owners per company name.

    Most companies have a handful of owners. Their sketches list the values seen and are
    exact; only large sets fill ``2 ** registers_log2`` registers (standard error below 1%).
    """
    clean = load_clean_orders(spark, data_dir)
    owners = clean.select("company_name", F.explode(split_owners("salesowners")).alias("salesowner"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("salesowner", F.lit(registers_log2)))
    return owners.groupBy("company_name").agg(estimate.alias("approx_owner_count"))


def invoice_amount_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of invoice amounts in cents per VAT text."""
    inv = load_invoices(spark, data_dir).select("vat", amount_cents("grossValue").alias("amount"))
    inv = inv.where(F.col("amount").isNotNull())
    return sketches.approx_quantiles(inv, ["vat"], "amount", {"p50_cents": 0.5, "p95_cents": 0.95}, accuracy)


def distinct_orders_per_month_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders received per month of arrival."""
    orders = read_crate_orders(spark, data_dir).select(
        month_start(F.to_date("received_at")).alias("received_month"), "order_id"
    )
    return sketches.approx_distinct(orders, ["received_month"], "order_id", rsd, "approx_orders")


def heavy_hitter_companies(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Company ids carrying at least ``min_share`` of all order lines, in one bounded-memory pass."""
    return sketches.heavy_hitters(read_crate_orders(spark, data_dir), "company_id", min_share)
