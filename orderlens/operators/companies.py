"""Company reports: crate mix, canonical ids and the owners of each company.

Companies are grouped by their exact name text; NULL is a group of its own.
Every aggregation here has a map-side partial step, so a company that holds a
large share of all rows is reduced inside each task before the shuffle and
never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.owners import split_owners

CRATE_TYPES = ("Plastic", "Wood", "Metal")


def crate_distribution(clean: DataFrame) -> DataFrame:
    """Rows per (company_name, crate_type), sorted by name then crate type, NULLs first."""
    counts = clean.groupBy("company_name", "crate_type").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.orderBy(F.col("company_name").asc_nulls_first(), F.col("crate_type").asc_nulls_first())


def crate_popularity(clean: DataFrame) -> DataFrame:
    """Rows per exact crate_type over all companies."""
    return clean.groupBy("crate_type").agg(F.count(F.lit(1)).alias("order_count"))


def crate_mix_pivot(clean: DataFrame) -> DataFrame:
    """Per company name, rows of each standard crate type and of anything else."""
    counts = [F.count_if(F.col("crate_type") == t).alias(f"{t.lower()}_count") for t in CRATE_TYPES]
    agg = clean.groupBy("company_name").agg(F.count(F.lit(1)).alias("_rows"), *counts)
    known = sum((F.col(f"{t.lower()}_count") for t in CRATE_TYPES), F.lit(0))
    return agg.select(
        "company_name",
        *[f"{t.lower()}_count" for t in CRATE_TYPES],
        (F.col("_rows") - known).alias("other_count"),
    )


def crate_share_by_company(distribution: DataFrame) -> DataFrame:
    """Share of each crate type in its company name's rows.

    Runs on the already aggregated distribution, whose rows per company are
    few, so the window over company_name is cheap even for a hot company.
    """
    total = F.sum("order_count").over(Window.partitionBy("company_name"))
    return distribution.select("company_name", "crate_type", (F.col("order_count") / total).alias("share"))


def _canonical(company_id: str = "company_id"):
    """Aggregate expression: the smallest id, or NULL when any id is NULL."""
    has_null = F.max(F.col(company_id).isNull().cast("int"))
    return F.when(has_null == 1, F.lit(None)).otherwise(F.min(company_id))


def company_canonical_id(clean: DataFrame) -> DataFrame:
    """Each distinct (company_name, company_id) with the name's canonical id.

    The distinct pairs are few per name, so the window over the name runs on
    a reduced relation.
    """
    pairs = clean.select("company_name", "company_id").distinct()
    w = Window.partitionBy("company_name")
    has_null = F.max(F.col("company_id").isNull().cast("int")).over(w)
    normalized = F.when(has_null == 1, F.lit(None)).otherwise(F.min("company_id").over(w))
    return pairs.select("company_name", "company_id", normalized.alias("normalized_company_id"))


def _owner_sets(clean: DataFrame) -> DataFrame:
    """Per company name: canonical id ``company_id`` and the array ``owners`` of its distinct owners.

    One aggregation: the outer explode lets rows without owners still supply
    the id, and the owner set is built with a partial step per task.
    """
    exploded = clean.select(
        "company_name", "company_id", F.explode_outer(split_owners("salesowners")).alias("salesowner")
    )
    return exploded.groupBy("company_name").agg(
        _canonical().alias("company_id"), F.collect_set("salesowner").alias("owners")
    )


def company_owners(clean: DataFrame) -> DataFrame:
    """Per company name: canonical id and its distinct owners, sorted and joined by ', '."""
    return _owner_sets(clean).where(F.size("owners") > 0).select(
        "company_id", "company_name", F.array_join(F.sort_array("owners"), ", ").alias("list_salesowners")
    )


def company_owner_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (company_name, salesowner) with the name's canonical id."""
    return _owner_sets(clean).select("company_id", "company_name", F.explode("owners").alias("salesowner"))


def company_name_variants(orders: DataFrame) -> DataFrame:
    """Company ids seen with two or more exact name spellings."""
    names = (
        orders.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
        .groupBy("company_id")
        .agg(F.collect_set("company_name").alias("names"))
    )
    return names.where(F.size("names") >= 2).select(
        "company_id",
        F.size("names").cast("long").alias("name_count"),
        F.array_join(F.sort_array("names"), " | ").alias("names"),
    )
