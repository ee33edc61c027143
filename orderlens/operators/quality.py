"""Validation of delivered lines, documents and the delivery manifest.

Failing records are set aside with the rule they break (one row per record
and failed rule). The rules are plain column predicates evaluated in one
projection, so validation streams with the scan and needs no shuffle except
where a rule looks up another feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.contacts import BAD_FORMAT, reject_reason, repair_quotes
from orderlens.functions.dates import days_late, month_start, parse_order_date
from orderlens.functions.money import amount_cents
from orderlens.operators.invoices import flatten_parsed, invoice_counts, parse_documents

VALID_CRATE_TYPES = ("Plastic", "Wood", "Metal")
VALID_VAT_RATES = ("0", "19", "21", "34")


def _rules(*pairs) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def order_line_rules(orders: DataFrame) -> F.Column:
    """Array of the names of the rules an order line breaks."""
    bad_date = parse_order_date("date").isNull()
    bad_crate = ~F.coalesce(F.col("crate_type").isin(*VALID_CRATE_TYPES), F.lit(False))
    missing_company = F.col("company_id").isNull() | F.col("company_name").isNull()
    missing_owners = F.col("salesowners").isNull() | F.col("salesowners").rlike(r"^\s*$")
    bad_contact = F.coalesce(reject_reason(repair_quotes("contact_data")) == BAD_FORMAT, F.lit(False))
    return _rules(
        ("bad_date", bad_date),
        ("bad_crate_type", bad_crate),
        ("missing_company", missing_company),
        ("missing_owners", missing_owners),
        ("bad_contact", bad_contact),
    )


def flag_order_lines(orders: DataFrame) -> DataFrame:
    """Order lines with ``rules``, the array of the rules each breaks."""
    return orders.withColumn("rules", order_line_rules(orders))


def quarantined_lines(flagged: DataFrame) -> DataFrame:
    """One row per flagged line and failed rule."""
    return flagged.select("order_id", "source_file", "received_at", F.explode("rules").alias("rule"))


def passed_lines(flagged: DataFrame) -> DataFrame:
    """Flagged lines that break no rule, without the flag."""
    return flagged.where(F.size("rules") == 0).drop("rules")


def orders_quarantine(orders: DataFrame) -> DataFrame:
    """One row per order line and failed rule."""
    return quarantined_lines(flag_order_lines(orders))


def orders_passing(orders: DataFrame) -> DataFrame:
    """Order lines that break no rule, unchanged."""
    return passed_lines(flag_order_lines(orders))


def check_invoices(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoices of readable (already parsed) documents with ``rules``, the rules each breaks."""
    inv = flatten_parsed(parsed, keep=["doc_id"])
    known = orders.select(F.col("order_id").alias("_known_id")).distinct()
    # Only non-NULL ids are looked up, so NULL keys never pile into one shuffle partition.
    with_id = inv.where(F.col("orderId").isNotNull())
    looked_up = with_id.join(known, with_id["orderId"] == known["_known_id"], "left").unionByName(
        inv.where(F.col("orderId").isNull()).withColumn("_known_id", F.lit(None).cast("string"))
    )
    rules = _rules(
        ("missing_order_id", F.col("orderId").isNull()),
        ("unknown_order", F.col("orderId").isNotNull() & F.col("_known_id").isNull()),
        ("bad_amount", amount_cents("grossValue").isNull()),
        ("bad_vat", ~F.coalesce(F.col("vat").isin(*VALID_VAT_RATES), F.lit(False))),
    )
    return looked_up.withColumn("rules", rules).drop("_known_id")


def unreadable_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of the documents that are empty or not one valid JSON object."""
    return parsed.where(~F.col("readable")).select(
        "doc_id", F.lit(None).cast("string").alias("invoice_id"), F.lit("unreadable_document").alias("rule")
    )


def failed_invoices(checked: DataFrame) -> DataFrame:
    """One row per checked invoice and failed rule."""
    return checked.select("doc_id", F.col("id").alias("invoice_id"), F.explode("rules").alias("rule"))


def passed_invoices(checked: DataFrame) -> DataFrame:
    """Checked invoices that break no rule, unchanged, with their doc_id."""
    return checked.where(F.size("rules") == 0).drop("rules")


def invoices_quarantine(docs: DataFrame, orders: DataFrame) -> DataFrame:
    """Unreadable documents, then one row per invoice and failed rule."""
    parsed = parse_documents(docs)
    return unreadable_rows(parsed).unionByName(failed_invoices(check_invoices(parsed, orders)))


def invoices_passing(docs: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoices of readable documents that break no rule, unchanged, with their doc_id."""
    return passed_invoices(check_invoices(parse_documents(docs), orders))


def found_files(orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Per received file: kind, file_name, rows found (NULL when unreadable), readable."""
    order_files = orders.groupBy("source_file").agg(F.count(F.lit(1)).alias("found_rows"))
    order_files = order_files.select(
        F.lit("orders").alias("kind"),
        F.col("source_file").alias("file_name"),
        "found_rows",
        F.lit(True).alias("readable"),
    )
    counts = invoice_counts(docs).groupBy("file_name").agg(
        F.min(F.col("readable").cast("int")).alias("all_readable"),
        F.sum("invoice_count").alias("n"),
    )
    doc_files = counts.select(
        F.lit("invoices").alias("kind"),
        "file_name",
        F.when(F.col("all_readable") == 1, F.col("n")).cast("long").alias("found_rows"),
        (F.col("all_readable") == 1).alias("readable"),
    )
    return order_files.unionByName(doc_files)


def delivery_reconciliation(deliveries: DataFrame, orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Status of each announcement against the files received, plus unannounced files."""
    found = found_files(orders, docs).withColumn("_present", F.lit(True))
    d = deliveries.alias("d")
    joined = d.join(found.alias("f"), ["kind", "file_name"], "left")
    status = (
        F.when(F.col("_present").isNull(), F.lit("missing"))
        .when(~F.col("readable"), F.lit("unreadable"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("found_rows") == F.col("declared_rows"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    announced = joined.select(
        "delivery_id", "file_name", "kind", "declared_rows", "found_rows", status.alias("status")
    )
    keys = deliveries.select("kind", "file_name").distinct()
    never = found.join(keys, ["kind", "file_name"], "left_anti").select(
        F.lit(None).cast("long").alias("delivery_id"),
        "file_name",
        "kind",
        F.lit(None).cast("long").alias("declared_rows"),
        "found_rows",
        F.lit("unannounced").alias("status"),
    )
    return announced.unionByName(never)


def late_orders(orders: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Lines that arrived more than ``max_delay_days`` after their valid order date."""
    dated = orders.select(
        "order_id", "source_file", parse_order_date("date").alias("order_date"), "received_at"
    ).where(F.col("order_date").isNotNull())
    delayed = dated.withColumn("delay_days", days_late("order_date", "received_at").cast("int"))
    return delayed.where(F.col("delay_days") > max_delay_days)


def late_arrival_summary(orders: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per month of arrival: lines, dated lines, late lines and the longest delay."""
    rows = orders.select(
        month_start(F.to_date("received_at")).alias("received_month"),
        days_late(parse_order_date("date"), "received_at").cast("int").alias("delay"),
    )
    return rows.groupBy("received_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("delay").alias("dated_lines"),
        F.count_if(F.col("delay") > max_delay_days).alias("late_lines"),
        F.max("delay").alias("max_delay_days"),
    )
