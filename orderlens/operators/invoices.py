"""Parse invoice documents and flatten them into one row per invoice.

A document is one JSON object ``{"data": {"invoices": [...]}}``. It is parsed as a
column, so documents are spread over tasks like any other rows. A body that is not
one valid object is unreadable; one whose ``data`` is null or odd just holds no invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.json_text import single_value
from orderlens.functions.money import amount_cents

INVOICE_LIST = "data struct<invoices: array<string>>"


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``document``, the text of one valid JSON object, and ``readable``, whether the body is that."""
    is_object = F.col(body).rlike(r"^\s*\{")
    parsed = docs.withColumn("document", F.when(is_object, single_value(F.col(body), schemas.INVOICE_FIELDS)))
    return parsed.withColumn("readable", F.col("document").isNotNull())


def listed_invoices() -> Column:
    """The elements of data.invoices of ``document``, each as text; NULL where there is no such array."""
    return F.from_json("document", INVOICE_LIST)["data"]["invoices"]


def unreadable_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is empty or not one valid JSON object."""
    return parse_documents(docs).where(~F.col("readable")).select("doc_id", "file_name")


def flatten_invoices(docs: DataFrame, keep: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """One row per element of data.invoices of each readable document.

    Columns are the five invoice fields as text, then the document columns
    named in ``keep``, then ``position`` (0-based index in the document) when
    ``with_position`` is set.
    """
    return flatten_parsed(parse_documents(docs), keep, with_position)


def flatten_parsed(parsed: DataFrame, keep: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """:func:`flatten_invoices` for documents already passed through :func:`parse_documents`."""
    keep = keep or []
    elements = parsed.select(*keep, F.posexplode(listed_invoices()).alias("position", "element"))
    # A generator, unlike a projection, is never repeated in the filters of a report.
    fields = elements.select(*keep, "position", F.inline(F.array(F.from_json("element", schemas.INVOICE))))
    return fields.select(*schemas.INVOICE_FIELDS, *keep, *(["position"] if with_position else []))


def with_amount(invoices: DataFrame) -> DataFrame:
    """Add ``amount_cents``: grossValue as a decimal number of cents, or NULL."""
    return invoices.withColumn("amount_cents", amount_cents("grossValue"))


def invoice_counts(docs: DataFrame) -> DataFrame:
    """Per document: readable flag and number of invoices (NULL if unreadable)."""
    count = F.when(F.col("readable"), F.coalesce(F.size(listed_invoices()), F.lit(0)))
    return parse_documents(docs).select("doc_id", "file_name", "readable", count.cast("int").alias("invoice_count"))
