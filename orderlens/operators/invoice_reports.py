"""Invoice reports: totals per company and VAT rate, orphans, repeats, arrival order.

Amounts are read from grossValue text as a decimal number of cents; text
that is not a number is counted as unreadable, never guessed. Matching of
invoices to orders is an exact text comparison of the order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.money import amount_cents, euros_from_cents
from orderlens.operators.invoices import flatten_invoices


def _gross_euros():
    return F.coalesce(euros_from_cents(F.sum("amount_cents")), F.lit(0.0))


def company_invoiced_gross(invoices: DataFrame) -> DataFrame:
    """Invoices, unreadable amounts and gross euros per companyId on the invoice."""
    rows = invoices.select("companyId", amount_cents("grossValue").alias("amount_cents"))
    return rows.groupBy("companyId").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(F.col("amount_cents").isNull()).alias("unreadable_count"),
        _gross_euros().alias("gross_euros"),
    )


def vat_breakdown(invoices: DataFrame) -> DataFrame:
    """Invoices and gross euros per exact VAT text."""
    rows = invoices.select("vat", amount_cents("grossValue").alias("amount_cents"))
    return rows.groupBy("vat").agg(F.count(F.lit(1)).alias("invoice_count"), _gross_euros().alias("gross_euros"))


def order_ids(orders: DataFrame) -> DataFrame:
    """Distinct order ids of the delivered lines."""
    return orders.select("order_id").distinct()


def orphan_invoices(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoices whose non-NULL orderId matches no delivered order line."""
    known = order_ids(orders)
    candidates = invoices.where(F.col("orderId").isNotNull())
    orphans = candidates.join(known, candidates["orderId"] == known["order_id"], "left_anti")
    return orphans.select("id", "orderId", "grossValue")


def uninvoiced_orders(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct order ids that no invoice refers to."""
    billed = invoices.select("orderId").where(F.col("orderId").isNotNull()).distinct()
    known = order_ids(orders)
    return known.join(billed, known["order_id"] == billed["orderId"], "left_anti")


def repeated_invoices(invoices: DataFrame) -> DataFrame:
    """Orders billed by two or more invoice rows, with distinct ids and amounts."""
    rows = invoices.where(F.col("orderId").isNotNull()).select(
        "orderId", "id", amount_cents("grossValue").alias("amount_cents")
    )
    agg = rows.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("amount_cents").alias("distinct_amounts"),
    )
    return agg.where(F.col("invoice_rows") >= 2)


def unique_invoices(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per invoice id from the earliest document carrying it; NULL ids all kept.

    ``keep`` names the columns of that document to carry along: ``doc_id`` (alone when omitted), ``received_at``.
    """
    keep = keep or ["doc_id"]
    inv = flatten_invoices(docs, keep=["doc_id", "received_at"], with_position=True)
    # An invoice without id is a group of its own, named by its place.
    place = F.when(F.col("id").isNull(), F.struct("doc_id", "position"))
    earliest = F.min(F.struct("received_at", "doc_id", "position", *[n for n in schemas.INVOICE_FIELDS if n != "id"]))
    kept = inv.groupBy("id", place.alias("place")).agg(earliest.alias("v"))
    return kept.select("id", *[F.col(f"v.{n}").alias(n) for n in [*schemas.INVOICE_FIELDS[1:], *keep]])


def invoices_before_orders(docs: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoices whose document arrived before the first line of their order."""
    inv = flatten_invoices(docs, keep=["doc_id", "received_at"]).where(F.col("orderId").isNotNull())
    first_seen = orders.groupBy("order_id").agg(F.min("received_at").alias("order_received_at"))
    joined = inv.join(first_seen, inv["orderId"] == first_seen["order_id"], "inner")
    early = joined.where(F.col("received_at") < F.col("order_received_at"))
    return early.select(
        F.col("id").alias("invoice_id"),
        "orderId",
        "doc_id",
        F.col("received_at").alias("doc_received_at"),
        "order_received_at",
    )


def invoice_company_mismatch(docs: DataFrame, latest_orders: DataFrame) -> DataFrame:
    """Invoices whose companyId differs from the company_id of their order's current version.

    Only invoices and orders that both name a company are compared; the
    join uses non-NULL order ids only.
    """
    inv = flatten_invoices(docs, keep=["doc_id"]).where(F.col("orderId").isNotNull() & F.col("companyId").isNotNull())
    orders = latest_orders.where(F.col("company_id").isNotNull()).select("order_id", "company_id")
    joined = inv.join(orders, inv["orderId"] == orders["order_id"], "inner")
    return joined.where(F.col("companyId") != F.col("company_id")).select(
        F.col("id").alias("invoice_id"),
        "orderId",
        "doc_id",
        F.col("companyId").alias("invoice_company_id"),
        F.col("company_id").alias("order_company_id"),
    )
