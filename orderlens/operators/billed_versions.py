"""On which version of its order an invoice was billed, and what was corrected since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.invoice_reports import unique_invoices
from orderlens.operators.versions import DATA_COLUMNS


def version_periods(orders: DataFrame) -> DataFrame:
    """The time in which each version of an order was in force: from ``since`` until before ``until``, null where open.

    ``changed_columns`` names the data columns in which the order's current version differs. The time before an order's first version is a
    period too, without ``source_file`` and ``changed_columns``. Only orders that were sent again are compared.
    """
    files = orders.groupBy("order_id").agg(
        F.min("source_file").alias("source_file"), F.max("source_file").alias("last"), F.min("received_at").alias("since")
    )
    nothing = F.lit(None).cast("timestamp_ntz").alias("until")
    once = files.where(F.col("source_file") == F.col("last")).select("order_id", "source_file", F.lit("").alias("changed_columns"), "since", nothing)

    again = files.where(F.col("source_file") != F.col("last")).select("order_id")
    versions = orders.join(again, "order_id", "left_semi").select("order_id", "source_file", "received_at", *DATA_COLUMNS).distinct()
    order = Window.partitionBy("order_id").orderBy("received_at", "source_file")
    current = F.last(F.struct(*DATA_COLUMNS)).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = versions.withColumns({"current": current, "until": F.lead("received_at").over(order)})
    differing = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"current.{c}")), F.lit(c)) for c in DATA_COLUMNS])
    changed = F.array_join(F.array_compact(differing), ",").alias("changed_columns")
    later = placed.select("order_id", "source_file", changed, F.col("received_at").alias("since"), "until")

    before = files.select(
        "order_id", *[F.lit(None).cast(t).alias(n) for n, t in (("source_file", "string"), ("changed_columns", "string"), ("since", "timestamp_ntz"))], F.col("since").alias("until")
    )
    return once.unionByName(later).unionByName(before)


def invoice_order_as_of(docs: DataFrame, orders: DataFrame) -> DataFrame:
    """``invoice_id``, ``order_id``, ``doc_id``, ``source_file`` of the version in force when the invoice arrived, and ``changed_columns``.

    Invoices of orders that never arrived are left out. Both are null where the order arrived only later.
    """
    invoices = unique_invoices(docs, ["doc_id", "received_at"]).select("id", "orderId", "doc_id", "received_at")
    in_force = (F.col("since").isNull() | (F.col("since") <= F.col("received_at"))) & (F.col("until").isNull() | (F.col("received_at") < F.col("until")))
    joined = invoices.join(version_periods(orders), (F.col("orderId") == F.col("order_id")) & in_force)
    return joined.select(F.col("id").alias("invoice_id"), "order_id", "doc_id", "source_file", "changed_columns")
