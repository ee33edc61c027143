"""Sales owner reports: plastic-crate counts, activity, co-selling and changes.

Owner lists are split on exactly ', ' and names are compared as exact text.
Counts are aggregated per owner (or per owner and month) with map-side
partial aggregation; rankings then run on the small aggregated relation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import month_start, parse_order_date
from orderlens.functions.owners import main_owner, owner_rank, split_owners
from orderlens.session import stored

PLASTIC = "Plastic"


def owner_occurrences(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per listed owner: ``keep`` columns, position (1-based), salesowner, rank."""
    listed = df.select(*keep, split_owners("salesowners").alias("_owners"))
    exploded = listed.select(*keep, "_owners", F.posexplode("_owners").alias("_pos", "salesowner"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        "salesowner",
        owner_rank("_owners", "salesowner").alias("rank"),
    )


def with_order_date(df: DataFrame, name: str = "order_date") -> DataFrame:
    return df.withColumn(name, parse_order_date("date"))


def plastic_counts(clean: DataFrame) -> DataFrame:
    """Occurrences per owner on plastic rows with a valid date."""
    dated = with_order_date(clean.where(F.col("crate_type") == PLASTIC).select("date", "salesowners"))
    owners = dated.where(F.col("order_date").isNotNull()).select(F.explode(split_owners("salesowners")).alias("salesowner"))
    return owners.groupBy("salesowner").agg(F.count(F.lit(1)).alias("plastic_order_count"))


def counts_in_window(clean: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """``plastic_order_count`` of every owner listed in [as_of - days, as_of], zero included.

    ``as_of`` defaults to the latest valid order date. Rows are first counted per day and owner, which leaves a small table; the
    latest date and the window are then read from that.
    """
    dated = with_order_date(clean.select("date", "crate_type", "salesowners")).where(F.col("order_date").isNotNull())
    listed = dated.select("order_date", "crate_type", F.explode_outer(split_owners("salesowners")).alias("salesowner"))
    plastic = F.count_if(F.col("crate_type") == PLASTIC).alias("plastic_rows")
    # Owners are never null, so a null one stands for the rows without owners.
    daily = stored(listed.groupBy("order_date", "salesowner").agg(plastic), "daily-owner-counts")
    end = daily.agg(F.max("order_date")).first()[0] if as_of is None else as_of
    last = F.lit(end).cast("date")
    window = daily.where(F.col("order_date").between(F.date_sub(last, days), last) & F.col("salesowner").isNotNull())
    return window.groupBy("salesowner").agg(F.sum("plastic_rows").alias("plastic_order_count"))


def plastic_counts_trailing(clean: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Plastic occurrences per owner in the trailing window, both ends inclusive."""
    return counts_in_window(clean, as_of, days).where(F.col("plastic_order_count") > 0)


def training_candidates(clean: DataFrame, as_of=None, days: int = 365, n: int = 5) -> DataFrame:
    """The n owners active in the window with the fewest plastic occurrences (zero included)."""
    return counts_in_window(clean, as_of, days).orderBy("plastic_order_count", "salesowner").limit(n)


def top_owners_by_month(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per month of order date, the k owners with most plastic occurrences."""
    dated = with_order_date(clean.where(F.col("crate_type") == PLASTIC).select("date", "salesowners"))
    dated = dated.where(F.col("order_date").isNotNull())
    owners = dated.select(
        month_start("order_date").alias("month"), F.explode(split_owners("salesowners")).alias("salesowner")
    )
    counts = owners.groupBy("month", "salesowner").agg(F.count(F.lit(1)).alias("plastic_order_count"))
    w = Window.partitionBy("month").orderBy(F.desc("plastic_order_count"), F.asc("salesowner"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def owner_activity(latest: DataFrame) -> DataFrame:
    """Per owner over current order versions: orders, main orders, companies, date span."""
    occ = owner_occurrences(with_order_date(latest), ["order_id", "company_id", "order_date"])
    per_order = occ.groupBy("salesowner", "order_id").agg(
        F.max((F.col("position") == 1).cast("int")).alias("is_main"),
        F.first("company_id").alias("company_id"),
        F.first("order_date").alias("order_date"),
    )
    return per_order.groupBy("salesowner").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("is_main").cast("long").alias("main_order_count"),
        F.count_distinct("company_id").alias("company_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def owner_pairs(latest: DataFrame) -> DataFrame:
    """Orders shared by each unordered pair of different owners.

    The pairs of one order come from its own (short) owner list, built with
    array functions inside the row, then counted with a partial aggregate.
    """
    names = F.array_sort(F.array_distinct(split_owners("salesowners")))
    listed = latest.select(names.alias("names")).where(F.size("names") >= 2)
    pairs = F.flatten(
        F.transform(
            "names",
            lambda x, i: F.transform(
                F.slice("names", i + 2, F.size("names") - i - 1),
                lambda y: F.struct(x.alias("owner_a"), y.alias("owner_b")),
            ),
        )
    )
    exploded = listed.select(F.explode(pairs).alias("p")).select("p.owner_a", "p.owner_b")
    return exploded.groupBy("owner_a", "owner_b").agg(F.count(F.lit(1)).alias("order_count"))


def main_owner_rows(latest: DataFrame) -> DataFrame:
    """Current orders with company, valid date and owners: company_id, order_id, order_date, main_owner."""
    rows = with_order_date(latest).where(
        F.col("company_id").isNotNull() & F.col("salesowners").isNotNull() & F.col("order_date").isNotNull()
    )
    return rows.select("company_id", "order_id", "order_date", main_owner("salesowners").alias("main_owner"))


def canonical_owner_name(name: str | None) -> str | None:
    """NFC form of a name without surrounding white space; case is kept."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip()


@F.pandas_udf(T.StringType())
def _canonical_names(names: pd.Series) -> pd.Series:
    return names.map(canonical_owner_name)


def owner_name_variants(orders: DataFrame) -> DataFrame:
    """Canonical owner names reached from two or more distinct raw spellings.

    Unicode normalization has no Spark built-in, so an Arrow-batched pandas
    UDF runs it, once per distinct name rather than per row.
    """
    names = orders.select(F.explode(split_owners("salesowners")).alias("name")).distinct()
    canon = names.select("name", _canonical_names("name").alias("canonical_name"))
    agg = canon.groupBy("canonical_name").agg(F.collect_list("name").alias("variants"))
    return agg.where(F.size("variants") >= 2).select(
        "canonical_name",
        F.size("variants").cast("long").alias("variant_count"),
        F.array_join(F.sort_array("variants"), " | ").alias("variants"),
    )
