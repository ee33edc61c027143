"""Order versions: corrections arrive in later files and replace earlier lines.

A version of an order is identified by the file that carried it; the order
of versions is (received_at, source_file). All operators group by order id,
whose groups are small (an order is re-sent a few times at most), with a
partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schemas import CRATE_ORDERS

ORDER_COLUMNS = [f.name for f in CRATE_ORDERS.fields]
DATA_COLUMNS = ["date", "company_id", "company_name", "crate_type", "contact_data", "salesowners"]


def _pick(orders: DataFrame, latest: bool, keep: list[str] | None = None) -> DataFrame:
    """One line per order id: the greatest (or smallest) (received_at, source_file)."""
    columns = [c for c in ORDER_COLUMNS if keep is None or c == "order_id" or c in keep]
    order = ["received_at", "source_file"]
    version = F.struct(*order, *[c for c in columns if c not in ("order_id", *order)])
    agg = orders.groupBy("order_id").agg((F.max if latest else F.min)(version).alias("v"))
    return agg.select(*[F.col("order_id" if c == "order_id" else f"v.{c}").alias(c) for c in columns])


def latest_versions(orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The current line of every order: the one from the latest delivered file.

    ``keep`` names the columns wanted besides ``order_id``; others are not even read.
    """
    return _pick(orders, True, keep)


def first_arrivals(orders: DataFrame) -> DataFrame:
    """The first delivered line of every order."""
    return _pick(orders, False)


def change_log(orders: DataFrame) -> DataFrame:
    """For each version after an order's first, the data columns that changed."""
    files = orders.groupBy("order_id").agg(F.min("source_file").alias("first"), F.max("source_file").alias("last"))
    sent_again = files.where(F.col("first") != F.col("last")).select("order_id")
    versions = orders.join(sent_again, "order_id", "left_semi")
    versions = versions.select("order_id", "source_file", "received_at", *DATA_COLUMNS).distinct()
    w = Window.partitionBy("order_id").orderBy("received_at", "source_file")
    prev = {c: F.lag(c).over(w) for c in DATA_COLUMNS}
    is_later = F.row_number().over(w) > 1
    flagged = versions.select(
        "order_id",
        "source_file",
        "received_at",
        is_later.alias("is_later"),
        *[(~F.col(c).eqNullSafe(prev[c])).alias(f"_chg_{c}") for c in DATA_COLUMNS],
    )
    names = F.array_compact(F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c)) for c in DATA_COLUMNS]))
    out = flagged.where("is_later").select(
        "order_id", "source_file", "received_at", F.array_join(names, ",").alias("changed_columns")
    )
    return out.where(F.col("changed_columns") != "")
