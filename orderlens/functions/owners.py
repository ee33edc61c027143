"""Sales owner lists: names joined by ', ', main owner first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Owner names are separated by exactly a comma and one space.
OWNER_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_owners(c: str | Column) -> Column:
    """Owner names as an array; no trimming, NULL stays NULL, '' is one empty name."""
    return F.split(_col(c), OWNER_SEPARATOR, -1)


def owner_rank(owners: str | Column, owner: str | Column) -> Column:
    """1-based position of the first occurrence of the owner in the list."""
    return F.array_position(_col(owners), _col(owner)).cast("int")


def main_owner(c: str | Column) -> Column:
    """The first name of the owner list, NULL for a NULL list."""
    return F.element_at(split_owners(c), 1)
