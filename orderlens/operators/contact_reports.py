"""Reports on the contact field: its repair, shape, parse result and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import contacts as C
from orderlens.functions.dates import parse_order_date
from orderlens.operators.cleaning import contact_checks, with_contact_array


def _parsed(orders: DataFrame, keep: list[str]) -> DataFrame:
    return with_contact_array(contact_checks(orders, keep=keep + ["contact_data"]))


def quote_repair(orders: DataFrame) -> DataFrame:
    """order_id, source_file and the unquoted contact text."""
    return contact_checks(orders, keep=["order_id", "source_file", "contact_data"]).select(
        "order_id", "source_file", "contact_data_2"
    )


def format_flags(orders: DataFrame) -> DataFrame:
    """order_id, source_file, shape flag and reject reason."""
    return contact_checks(orders, keep=["order_id", "source_file", "contact_data"]).select(
        "order_id", "source_file", "right_format", "bad_format_reason"
    )


def _named(contacts: str = "contacts") -> F.Column:
    return F.size(F.filter(contacts, lambda c: c["contact_name"].isNotNull()))


def _complete(contacts: str = "contacts") -> F.Column:
    fields = ["contact_name", "contact_surname", "city", "cp"]

    def all_given(c):
        cond = None
        for f in fields:
            cond = c[f].isNotNull() if cond is None else cond & c[f].isNotNull()
        return cond

    return F.size(F.filter(contacts, all_given))


def json_parse(orders: DataFrame) -> DataFrame:
    """Contacts in each well-shaped, readable contact array and how many are named."""
    parsed = _parsed(orders, ["order_id", "source_file"])
    ok = F.col("contacts").isNotNull()
    return parsed.select(
        "order_id",
        "source_file",
        F.when(ok, F.size("contacts")).cast("int").alias("contact_count"),
        F.when(ok, _named()).cast("int").alias("named_contacts"),
    )


def completeness_by_company(orders: DataFrame) -> DataFrame:
    """Per company name: lines, lines with a parsed contact, contacts, complete contacts."""
    parsed = _parsed(orders, ["company_name"])
    n = F.coalesce(F.size("contacts"), F.lit(0))
    complete = F.coalesce(_complete(), F.lit(0))
    rows = parsed.select("company_name", n.alias("n"), complete.alias("complete"))
    return rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("n") > 0).alias("lines_with_contact"),
        F.sum("n").cast("long").alias("contact_count"),
        F.sum("complete").cast("long").alias("complete_contact_count"),
    )


def bad_contact_summary(orders: DataFrame) -> DataFrame:
    """Lines and resulting clean rows per (shape flag, reject reason)."""
    parsed = _parsed(orders, [])
    clean_rows = F.when(F.col("right_format") == 1, F.coalesce(F.size("contacts"), F.lit(0))).otherwise(F.lit(1))
    rows = parsed.select("right_format", "bad_format_reason", clean_rows.alias("clean_rows"))
    return rows.groupBy("right_format", "bad_format_reason").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum("clean_rows").cast("long").alias("clean_rows")
    )


def city_order_counts(clean: DataFrame) -> DataFrame:
    """Clean rows and distinct orders per exact city text."""
    return clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.count_distinct("order_id").alias("distinct_orders")
    )


def current_contacts(latest: DataFrame) -> DataFrame:
    """Per company id, the first contact with a name and a surname on its latest order that has one.

    ``latest`` holds the current line of every order. Orders without a valid date come before all dated ones.
    """
    orders = _parsed(latest.where(F.col("company_id").isNotNull()), ["company_id", "order_id", "date", "received_at"])
    named = F.filter("contacts", lambda c: c["contact_name"].isNotNull() & c["contact_surname"].isNotNull())
    found = orders.select("company_id", "order_id", parse_order_date("date").alias("order_date"), "received_at", F.get(named, F.lit(0)).alias("contact"))
    newest = F.max(F.struct("order_date", "received_at", "order_id", "contact")).alias("v")
    picked = found.where(F.col("contact").isNotNull()).groupBy("company_id").agg(newest)
    return picked.select(
        "company_id",
        C.full_name("v.contact.contact_name", "v.contact.contact_surname").alias("contact_full_name"),
        C.address("v.contact.city", "v.contact.cp").alias("contact_address"),
        "v.order_id",
        "v.order_date",
    )
