"""Turn delivered order lines into clean order rows, one per line and contact.

The stored contact field is still CSV-quoted. Cleaning undoes the quoting,
flags whether the text looks like a JSON array, records a reject reason,
parses well-shaped arrays and emits one row per contact, filling missing
fields with placeholders. Everything is a narrow projection and a generator:
no shuffle, so the plan pipelines straight out of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions import contacts as C

PASS_THROUGH = ["order_id", "date", "company_id", "company_name", "crate_type", "salesowners"]


def contact_checks(orders: DataFrame, keep: list[str] | None = None, quoted: bool = True) -> DataFrame:
    """Add contact_data_2, right_format and bad_format_reason to order lines.

    ``quoted`` tells that the contact text is still quoted as in a CSV file.

    ``keep`` names the input columns to carry along (all when omitted).
    """
    cols = orders.columns if keep is None else keep
    text = C.repair_quotes("contact_data") if quoted else F.col("contact_data")
    repaired = orders.select(*cols, text.alias("contact_data_2"))
    return repaired.select(
        "*",
        C.shape_flag("contact_data_2").alias("right_format"),
        C.reject_reason("contact_data_2").alias("bad_format_reason"),
    )


def with_contact_array(checked: DataFrame) -> DataFrame:
    """Add ``contacts``: the parsed array for right_format 1, else NULL."""
    return checked.withColumn("contacts", C.parse_contacts("contact_data_2", "right_format"))


def clean_orders(
    orders: DataFrame,
    keep_unparsed: bool = False,
    extra: list[str] | None = None,
    quoted: bool = True,
) -> DataFrame:
    """Clean order rows with the 13 columns of the clean order table.

    A line whose text has the array shape yields one row per element, so an
    empty array or unreadable text yields none (``keep_unparsed=True`` keeps
    one row with placeholder contact fields instead). Any other line yields
    one row with placeholder contact fields.
    ``quoted=False`` is for lines whose reader has already undone the CSV quoting.
    ``extra`` carries more input columns (such as ``received_at``) after the
    standard ones.
    """
    extra = extra or []
    checked = contact_checks(orders, keep=PASS_THROUGH + ["contact_data"] + extra, quoted=quoted)
    no_contact = F.array(F.lit(None).cast(schemas.CONTACT))
    parsed = C.parse_contacts("contact_data_2", "right_format")
    if keep_unparsed:
        parsed = F.when(F.size(parsed) > 0, parsed)
        contacts = F.coalesce(parsed, no_contact)
    else:
        contacts = F.when(F.col("right_format") == 1, parsed).otherwise(no_contact)
    exploded = checked.select(
        *PASS_THROUGH,
        "contact_data_2",
        "right_format",
        "bad_format_reason",
        *extra,
        F.explode(contacts).alias("contact"),
    )
    return exploded.select(
        *PASS_THROUGH,
        "contact_data_2",
        "right_format",
        "bad_format_reason",
        F.coalesce(F.col("contact.contact_name"), F.lit(C.DEFAULT_CONTACT_NAME)).alias("contact_name"),
        F.coalesce(F.col("contact.contact_surname"), F.lit(C.DEFAULT_CONTACT_SURNAME)).alias("contact_surname"),
        F.coalesce(F.col("contact.city"), F.lit(C.DEFAULT_CITY)).alias("city"),
        F.coalesce(F.col("contact.cp"), F.lit(C.DEFAULT_POSTAL_CODE)).alias("cp"),
        *extra,
    )


def contact_full_names(clean: DataFrame) -> DataFrame:
    """order_id and the contact's full name for each clean row."""
    return clean.select("order_id", C.full_name("contact_name", "contact_surname").alias("contact_full_name"))


def contact_addresses(clean: DataFrame) -> DataFrame:
    """order_id and the contact's address for each clean row."""
    return clean.select("order_id", C.address("city", "cp").alias("contact_address"))
