"""Monthly commission settlement: every order and invoice pays once, and settled months stay as they are.

An order's line is in force from the month it arrives until the month in which a later file replaces it. An invoice pays
the owners of the line in force, from the month in which both are known; when the line is replaced, its
owners pay that back and those of the new line are paid. Months thus need no pass over all earlier data each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import COMMISSION_TYPE, amount_cents, commission_euros
from orderlens.functions.owners import owner_rank, split_owners
from orderlens.operators.invoice_reports import unique_invoices
from orderlens.session import stored
from orderlens.sources.sinks import write_partitioned_parquet

LEDGER = f"salesowner string, payout {COMMISSION_TYPE}, month date"


def _per_owner(changes: DataFrame) -> DataFrame:
    return changes.groupBy("month", "salesowner").agg(F.sum("payout").cast(COMMISSION_TYPE).alias("payout"))


def monthly_payouts(orders: DataFrame, docs: DataFrame) -> DataFrame:
    """By how much the deliveries of each month change what is due to each owner; 0 where changes cancel out."""
    arrived = month_start(F.to_date("received_at"))
    versions = Window.partitionBy("order_id").orderBy("received_at", "source_file")
    lines = orders.select("order_id", "salesowners", arrived.alias("since"), F.lead(arrived).over(versions).alias("until"))
    lines = lines.where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    invoices = unique_invoices(docs, ["received_at"]).where(F.col("orderId").isNotNull())
    invoices = invoices.select("orderId", "grossValue", arrived.alias("billed"))

    paired = lines.join(invoices, F.col("order_id") == F.col("orderId"))
    paired = paired.where(F.col("until").isNull() | (F.col("billed") < F.col("until")))
    listed = paired.withColumn("owners", split_owners("salesowners")).withColumn("salesowner", F.explode("owners"))
    euros = commission_euros(amount_cents("grossValue"), owner_rank("owners", "salesowner"))
    paid = listed.withColumn("euros", F.coalesce(euros, F.lit(0).cast(COMMISSION_TYPE)))
    changes = F.array(
        F.struct(F.greatest("since", "billed").alias("month"), F.col("euros").alias("payout")),
        F.struct(F.col("until").alias("month"), (-F.col("euros")).alias("payout")),
    )
    return _per_owner(paid.select("salesowner", F.inline(changes)).where(F.col("month").isNotNull()))


def settle(payouts: DataFrame, ledger_dir: str) -> DataFrame:
    """Write ``payouts`` to the ledger in ``ledger_dir``, one folder per month, and return the ledger.

    Months before the latest one in the ledger are settled and never written again. What later runs find different about
    them, such as a file delivered with an old arrival time, is paid in that latest month.
    """
    spark = payouts.sparkSession
    # The first run finds no folder yet.
    spark.createDataFrame([], LEDGER).write.mode("append").partitionBy("month").parquet(ledger_dir)
    ledger = spark.read.schema(LEDGER).parquet(ledger_dir)
    latest = ledger.agg(F.max("month")).first()[0]
    if latest is not None:
        month = F.lit(latest)
        settled = F.when(F.col("month") < month, -F.col("payout")).otherwise(F.lit(0)).cast(COMMISSION_TYPE)
        open_months = payouts.withColumn("month", F.greatest("month", month))
        payouts = _per_owner(open_months.unionByName(ledger.select(month.alias("month"), "salesowner", settled.alias("payout"))))
    write_partitioned_parquet(stored(payouts, "payouts"), ledger_dir, ["month"])
    written = spark.read.schema(LEDGER).parquet(ledger_dir)
    return written.where(F.col("payout") != 0).select("month", "salesowner", "payout")


def report_audit(lines: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per owner, the total of the commission report (over ``lines``) against the sum of all ``payouts``."""
    none = F.lit(0).cast(COMMISSION_TYPE)
    reported = lines.select("salesowner", F.col("commission").alias("reported"), none.alias("due"))
    due = payouts.where(F.col("payout") != 0).select("salesowner", none.alias("reported"), F.col("payout").alias("due"))
    totals = reported.unionByName(due).groupBy("salesowner").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(COMMISSION_TYPE).alias(f"{c}_commission") for c in ("reported", "due")]
    )
    difference = F.col("reported_commission") - F.col("due_commission")
    return totals.select("*", difference.cast(COMMISSION_TYPE).alias("difference"))
