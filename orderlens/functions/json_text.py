"""Strict reading of JSON text.

Spark's JSON reader is lenient: it accepts single quotes, stops after the first value, and skips what it cannot read inside
an object with declared fields. Texts and maps, read as elements of an array, make any fault show.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A bare number that the reader would write differently, such as 1.50 or 1e3.
REWRITTEN_NUMBER = r":\s*(?:-0|-?[0-9]+[.eE])"
NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def keep_literals(text: Column, fields: list[str]) -> Column:
    """JSON text with the bare numbers of ``fields`` put in quotes, so that they are read as they are written."""
    quoted = F.regexp_replace(text, rf'("(?:{"|".join(fields)})"\s*:\s*){NUMBER}(?=\s*[,}}])', '$1"$2"')
    return F.when(text.rlike(REWRITTEN_NUMBER), quoted).otherwise(text)


def _only_value(text: Column, fields: list[str], kind: str, head: str, tail: str, checksum: Callable[[Column], Column]) -> Column:
    """The value of type ``kind`` that ``text`` consists of; NULL if it is not exactly one valid value.

    It is read as the first element of an array that ends with a checksum of the text, which the text itself cannot hold: a text that
    closes the array early, or has more than one value, thus never passes. ``head`` and ``tail`` make the checksum a value of the same type.
    """
    mark = F.xxhash64(text).cast("string")
    array = F.concat(F.lit("["), keep_literals(text, fields), F.lit(f",{head}"), mark, F.lit(f"{tail}]"))
    # Within the function the array is read once, however often it is looked at.
    read = F.array(F.from_json(array, f"array<{kind}>", STRICT))
    return F.transform(read, lambda r: F.when((F.size(r) == 2) & (checksum(r[1]) == mark), r[0]))[0]


def single_value(text: Column, fields: list[str]) -> Column:
    """The JSON value that ``text`` consists of, as text; NULL if it is not exactly one valid value. Numbers of ``fields`` become strings."""
    return _only_value(text, fields, "string", '"', '"', lambda last: last)


def objects_in_array(text: Column, fields: list[str]) -> Column:
    """The objects of the JSON array that ``text`` consists of, each a map of texts; NULL if it is anything else.

    Bare numbers of ``fields`` keep their digits.
    """
    objects = _only_value(text, fields, "array<map<string, string>>", '[{"checksum":"', '"}]', lambda last: F.try_element_at(last[0], F.lit("checksum")))
    return F.transform(F.array(objects), lambda r: F.when(~F.exists(r, lambda o: o.isNull()), r))[0]
