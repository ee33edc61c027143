"""Validation and parsing of the contact field of an order line.

The contact field holds a JSON array of contact objects. In the delivered
file it is quoted the way a ';'-separated CSV writer quotes a field: wrapped
in '"' with every inner '"' doubled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.json_text import objects_in_array

# Placeholders for contact fields that are missing or JSON null.
DEFAULT_CONTACT_NAME = "John"
DEFAULT_CONTACT_SURNAME = "Doe"
DEFAULT_CITY = "Unknown"
DEFAULT_POSTAL_CODE = "UNK00"
DEFAULT_FULL_NAME = "John Doe"

# Reject reasons of the contact field.
BAD_FORMAT = "Bad format"
NULL_CONTACT = "Null contact_data"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_quotes(c: str | Column) -> Column:
    """Undo CSV quoting: drop one leading and one trailing '"', then '""' -> '"'."""
    s = _col(c)
    headless = F.when(s.startswith('"'), F.substr(s, F.lit(2))).otherwise(s)
    unwrapped = F.when(headless.endswith('"'), F.left(headless, F.length(headless) - 1)).otherwise(headless)
    return F.replace(unwrapped, F.lit('""'), F.lit('"'))


def _has_array_shape(s: Column) -> Column:
    """Starts with '[' and has a ']' somewhere after it."""
    return s.startswith("[") & s.contains("]")


def shape_flag(c: str | Column) -> Column:
    """1 when the text looks like a JSON array, else 0 (also for NULL)."""
    return F.coalesce(_has_array_shape(_col(c)).cast("int"), F.lit(0))


def reject_reason(c: str | Column) -> Column:
    """'Bad format', 'Null contact_data' or '', first match wins."""
    s = _col(c)
    return (
        F.when(s.isNotNull() & ~_has_array_shape(s), F.lit(BAD_FORMAT))
        .when(s.contains("NULL") | s.isNull(), F.lit(NULL_CONTACT))
        .otherwise(F.lit(""))
    )


def parse_contacts(text: str | Column, flag: str | Column) -> Column:
    """The contact array for well-shaped text; NULL when flag is 0 or the text is not one valid array of objects."""
    fields = schemas.CONTACT.fieldNames()
    contacts = F.transform(
        objects_in_array(_col(text), fields), lambda o: F.struct(*[F.try_element_at(o, F.lit(f)).alias(f) for f in fields])
    )
    return F.when(_col(flag) == 1, contacts)


def full_name(name: str | Column, surname: str | Column) -> Column:
    """'<name> <surname>' when both parts are present, otherwise the placeholder."""
    n, s = _col(name), _col(surname)
    return F.when(n.isNotNull() & s.isNotNull(), F.concat(n, F.lit(" "), s)).otherwise(F.lit(DEFAULT_FULL_NAME))


def address(city: str | Column, cp: str | Column) -> Column:
    """'<city> <postal code>', each part defaulted on its own."""
    return F.concat(
        F.coalesce(_col(city), F.lit(DEFAULT_CITY)),
        F.lit(" "),
        F.coalesce(_col(cp), F.lit(DEFAULT_POSTAL_CODE)),
    )


def field_given(contact: Column, field: str) -> Column:
    """True when the contact object holds the field with a non-null value."""
    return contact.getField(field).isNotNull()
