"""Streaming jobs: clean orders, invoices, first arrivals, running counts, commissions.

Outputs are either a file sink (exactly-once through its commit log) or a
``foreachBatch`` writer that overwrites the folder of its own batch id, so a
batch replayed after a restart replaces what it wrote before instead of
adding to it.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens import schemas
from orderlens.functions.dates import parse_order_date, week_start
from orderlens.functions.money import amount_cents, commission_euros
from orderlens.functions.owners import owner_rank, split_owners
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.invoices import flatten_invoices, flatten_parsed, parse_documents
from orderlens.operators.versions import ORDER_COLUMNS

AVAILABLE_NOW = {"availableNow": True}

# State grows with the orders seen and can outgrow the memory of the executors; RocksDB keeps it on their disks.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def _start_with_state(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    """Start a query that keeps state. It copies the session's settings as it starts; the session gets its own back."""
    own = {k: spark.conf.get(k, None) for k in STATE_STORE}
    try:
        for k, v in STATE_STORE.items():
            spark.conf.set(k, v)
        return _start(writer, trigger)
    finally:
        for k, v in own.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Clean orders -------------------------------------------------------------


def clean_orders_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the clean rows of each arriving line to a Parquet table."""
    writer = (
        clean_orders(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
    )
    return _start(writer, trigger)


# Invoices -------------------------------------------------------------------


def invoices_stream(docs: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten arriving documents into ``out_dir/invoices``; unreadable ones go to ``out_dir/unreadable``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_documents(batch).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            invoices = flatten_parsed(parsed)
            invoices.write.mode("overwrite").parquet(_batch_dir(os.path.join(out_dir, "invoices"), batch_id))
            bad = parsed.where(~F.col("readable")).select("doc_id", "file_name", "received_at")
            bad.write.mode("overwrite").parquet(_batch_dir(os.path.join(out_dir, "unreadable"), batch_id))
        finally:
            parsed.unpersist()

    writer = docs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger)


def read_stream_invoices(spark, out_dir: str) -> DataFrame:
    """Invoices written by :func:`invoices_stream`."""
    invoices = spark.read.parquet(os.path.join(out_dir, "invoices"))
    return invoices.select(*schemas.INVOICE_FIELDS)


# First arrival of each order ---------------------------------------------------


def first_arrivals_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass on only the first line of each order id; later repeats and corrections are dropped.

    A streaming aggregation keeps, per order id, its earliest line by
    (received_at, source_file) and the first and last micro-batch time at
    which the order was seen (``current_timestamp()`` is fixed per batch and
    replayed unchanged after a restart). In update mode a batch emits every
    order it touched; the orders whose first and last batch time are equal
    were seen for the first time in this batch, and only their earliest line
    is written, under the batch id.
    """
    others = [c for c in ORDER_COLUMNS if c not in ("order_id", "received_at", "source_file")]
    seen = lines.withColumn("_batch_time", F.current_timestamp())
    firsts = seen.groupBy("order_id").agg(
        F.min(F.struct("received_at", "source_file", *others)).alias("first"),
        F.min("_batch_time").alias("first_batch"),
        F.max("_batch_time").alias("last_batch"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_batch") == F.col("last_batch"))
        rows = new.select("order_id", *[F.col(f"first.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])
        rows.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    writer = firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start_with_state(lines.sparkSession, writer, trigger)


def read_first_arrivals(spark, out_dir: str) -> DataFrame:
    """First lines written by :func:`first_arrivals_stream`."""
    return spark.read.parquet(out_dir).select(*ORDER_COLUMNS)


# Running crate counts ---------------------------------------------------------


def crate_counts_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running clean-row counts per (company_name, crate_type), published for every arrival.

    The counts live in the state store: the total of each key, and its count
    in each arrival (``received_at``). A batch may hold many arrivals. For each
    of them it writes, under the batch id, the keys the arrival changed with
    their totals after it: the total after the batch less what later arrivals added.
    """
    scopes = F.array(
        F.struct(F.lit(True).alias("overall"), F.lit(None).cast("timestamp_ntz").alias("received_at")),
        F.struct(F.lit(False).alias("overall"), F.col("received_at")),
    )
    rows = clean_orders(lines, extra=["received_at"]).select("company_name", "crate_type", F.inline(scopes))
    counts = rows.groupBy("company_name", "crate_type", "overall", "received_at").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        key = Window.partitionBy("company_name", "crate_type")
        total = F.max(F.when(F.col("overall"), F.col("n"))).over(key)
        # The overall row comes first and, like the arrival itself, is not among the later ones.
        later = key.orderBy(F.desc("overall"), F.desc("received_at")).rowsBetween(Window.unboundedPreceding, -1)
        added_later = F.sum(F.when(~F.col("overall"), F.col("n"))).over(later)
        running = batch.withColumn("order_count", total - F.coalesce(added_later, F.lit(0))).where(~F.col("overall"))
        published = running.select("company_name", "crate_type", "received_at", "order_count")
        published.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start_with_state(lines.sparkSession, writer, trigger)


def read_crate_counts(spark, out_dir: str) -> DataFrame:
    """Latest published count of every (company_name, crate_type)."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy("company_name", "crate_type").agg(F.max("order_count").alias("order_count"))


# Commissions ------------------------------------------------------------------


def commissions_stream(
    lines: DataFrame, docs: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Commission totals per owner while order lines and invoice documents stream in.

    A stream-stream inner join keeps both sides in state (nothing expires),
    so an invoice pays as soon as its order's clean rows are there, and
    the reverse. Each batch of new pairs is turned into commission lines and
    summed per owner; the published total is the sum of these batch sums.
    """
    clean = clean_orders(lines).select("order_id", "salesowners")
    invoices = flatten_invoices(docs).select("orderId", "id", "grossValue")
    pairs = clean.join(invoices, clean["order_id"] == invoices["orderId"], "inner")

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = commission_lines_joined(batch).groupBy("salesowner").agg(F.sum("commission").alias("commission"))
        sums.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    writer = pairs.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start_with_state(lines.sparkSession, writer, trigger)


def commission_lines_joined(paired: DataFrame) -> DataFrame:
    """Commission lines from rows holding order_id, salesowners, id and grossValue."""
    listed = paired.select("order_id", F.col("id").alias("invoice_id"), "grossValue", split_owners("salesowners").alias("_o"))
    exploded = listed.select("order_id", "invoice_id", "grossValue", "_o", F.explode("_o").alias("salesowner"))
    ranked = exploded.withColumn("rank", owner_rank("_o", "salesowner"))
    return ranked.select(
        "order_id",
        "invoice_id",
        "salesowner",
        "rank",
        commission_euros(amount_cents("grossValue"), "rank").alias("commission"),
    )


def read_commission_totals(spark, out_dir: str) -> DataFrame:
    """Published commission totals per owner, highest first."""
    sums = spark.read.parquet(out_dir)
    totals = sums.groupBy("salesowner").agg(F.sum("commission").cast("double").alias("total_commission"))
    return totals.orderBy(F.col("total_commission").desc_nulls_last(), "salesowner")


# Weekly counts with a late-line cut-off ---------------------------------------------

# What a batch leaves for the next: its last arrival, and the latest event time before that arrival and up to the batch's end.
MARKS = "received_at timestamp_ntz, earlier_event_date date, max_event_date date"


def weekly_counts_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, delay_days: int = 30, trigger: dict | None = None
) -> StreamingQuery:
    """Count lines per (order week, crate type), dropping lines too far behind the stream.

    The event time is the valid order date; lines without one are ignored.
    The watermark of an arrival (all lines of a ``received_at``) is the latest
    event time of all earlier arrivals minus ``delay_days``; a line older than
    its arrival's watermark is dropped. A batch may hold many arrivals, or part of one. Every
    batch records the latest event time so far and its counts under its
    batch id, so a replayed batch sees the same watermarks and rewrites the
    same counts.
    """
    spark = lines.sparkSession
    dated = lines.select("received_at", parse_order_date("date").alias("event_date"), "crate_type").where("event_date IS NOT NULL")
    marks_dir = os.path.join(out_dir, "event_time")
    counts_dir = os.path.join(out_dir, "counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = None
        if batch_id > 0:
            previous = spark.read.schema(MARKS).parquet(_batch_dir(marks_dir, batch_id - 1)).first()
        last_arrival, earlier, latest = previous or (None, None, None)
        # A batch may go on with the last arrival of the one before, which is not behind itself.
        carried = F.when(F.col("received_at") == F.lit(last_arrival).cast("timestamp_ntz"), F.lit(earlier).cast("date")).otherwise(
            F.lit(latest).cast("date")
        )
        daily = batch.groupBy("received_at", "event_date", "crate_type").agg(F.count(F.lit(1)).alias("n"))
        daily = daily.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One row per arrival of the batch.
            arrivals = daily.groupBy("received_at").agg(F.max("event_date").alias("newest"))
            before = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
            marks = arrivals.withColumn("earlier_event_date", F.greatest(carried, F.max("newest").over(before)))
            cut_off = marks.select("received_at", F.date_sub("earlier_event_date", delay_days).alias("watermark"))
            kept = daily.join(cut_off, "received_at").where("watermark IS NULL OR event_date >= watermark")
            counts = kept.groupBy(week_start("event_date").alias("week"), "crate_type").agg(F.sum("n").alias("order_count"))
            counts.write.mode("overwrite").parquet(_batch_dir(counts_dir, batch_id))
            # One row, so that the next batch need not read the whole history.
            last = marks.agg(
                F.max("received_at").alias("received_at"),
                F.max_by("earlier_event_date", "received_at").alias("earlier_event_date"),
                F.greatest(F.max("newest"), F.lit(latest).cast("date")).alias("max_event_date"),
            )
            last.write.mode("overwrite").parquet(_batch_dir(marks_dir, batch_id))
        finally:
            daily.unpersist()

    writer = dated.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger)


def read_weekly_counts(spark, out_dir: str) -> DataFrame:
    """Kept lines per (week, crate_type) over all batches."""
    counts = spark.read.parquet(os.path.join(out_dir, "counts"))
    return counts.groupBy("week", "crate_type").agg(F.sum("order_count").alias("order_count"))
