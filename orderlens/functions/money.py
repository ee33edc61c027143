"""Invoice amounts and tiered commission rates.

Amounts are gross values in euro cents, delivered as text. Commission is
computed in exact decimal arithmetic and rounded per line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number: digits, then optionally '.' and digits; white space around it is ignored.
AMOUNT_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# Type of a readable amount in cents; wide enough for any realistic invoice
# and narrow enough that amount x rate stays exact in 38 digits.
AMOUNT_TYPE = "decimal(28,8)"

# Commission rates by the owner's rank in the list: main owner 6%, first
# co-owner 2.5%, second co-owner 0.95%; later owners earn nothing.
COMMISSION_RATES = (Decimal("0.06"), Decimal("0.025"), Decimal("0.0095"))

COMMISSION_TYPE = "decimal(20,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_cents(c: str | Column) -> Column:
    """The gross value in cents as a decimal, NULL when it is not a number."""
    return F.when(_col(c).rlike(AMOUNT_PATTERN), _col(c).try_cast(AMOUNT_TYPE))


def commission_rate(rank: str | Column, rates=COMMISSION_RATES) -> Column:
    """Rate for an owner rank; 0 beyond the listed ranks."""
    r = _col(rank)
    expr = None
    for i, rate in enumerate(rates, start=1):
        lit = F.lit(rate)
        expr = F.when(r == i, lit) if expr is None else expr.when(r == i, lit)
    return expr.otherwise(F.lit(Decimal("0")))


def commission_euros(amount: str | Column, rank: str | Column, rates=COMMISSION_RATES) -> Column:
    """amount x rate / 100, rounded half away from zero to cents of a euro."""
    euros = _col(amount) * commission_rate(rank, rates) * F.lit(Decimal("0.01"))
    return F.round(euros, 2).cast(COMMISSION_TYPE)


def euros_from_cents(total_cents: str | Column) -> Column:
    """A sum of cents as euros in a double."""
    return (_col(total_cents) * F.lit(Decimal("0.01"))).cast("double")
