"""Entity resolution of companies and owner networks via connected components."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.owners import split_owners
from orderlens.operators.components import connected_components, with_component_size

# Legal-form words dropped when comparing company names (after lower-casing
# and removing punctuation): "c.o." is the suffix seen on name variants.
LEGAL_SUFFIXES = (
    "co", "c o", "inc", "ltd", "llc", "gmbh", "ag", "sa", "s a", "bv", "b v", "nv", "n v",
    "sl", "s l", "srl", "s r l", "plc", "corp", "company",
)


def company_groups(orders: DataFrame) -> DataFrame:
    """Company ids linked through shared exact names: company_id, group_id, group_size.

    Each name links its ids to the smallest of them (a star, not all pairs),
    which gives the same components with one edge per id and name.
    """
    pairs = orders.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull()).select(
        "company_name", "company_id"
    ).distinct()
    hub = pairs.groupBy("company_name").agg(F.min("company_id").alias("hub"))
    edges = pairs.join(hub, "company_name").select(F.col("company_id").alias("src"), F.col("hub").alias("dst"))
    vertices = orders.where(F.col("company_id").isNotNull()).select(F.col("company_id").alias("v"))
    labels = with_component_size(connected_components(vertices, edges))
    return labels.select(
        F.col("v").alias("company_id"), F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


def owner_components(orders: DataFrame) -> DataFrame:
    """Owners linked by appearing on the same line: salesowner, component, component_size.

    Each line links its names to its first name, enough to connect them all.
    """
    listed = orders.select(split_owners("salesowners").alias("names")).where(F.col("names").isNotNull())
    first = listed.select(F.col("names")[0].alias("dst"), F.explode("names").alias("src"))
    edges = first.distinct()
    vertices = listed.select(F.explode("names").alias("v"))
    labels = with_component_size(connected_components(vertices, edges))
    return labels.select(F.col("v").alias("salesowner"), "component", "component_size")


def name_key(name: str | None) -> str | None:
    """Comparison key of a company name: no accents, case, punctuation or legal suffix.

    A name of which nothing would be left is its own key.
    """
    if name is None:
        return None
    text = unicodedata.normalize("NFKD", name)
    text = "".join(ch for ch in text if not unicodedata.combining(ch)).casefold()
    text = re.sub(r"[^\w\s]", " ", text)
    text = " ".join(text.split())
    changed = True
    while changed and text:
        changed = False
        for suffix in LEGAL_SUFFIXES:
            if text == suffix:
                break
            if text.endswith(" " + suffix):
                text = text[: -len(suffix) - 1].rstrip()
                changed = True
    return text or name


@F.pandas_udf(T.StringType())
def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def fuzzy_company_groups(orders: DataFrame) -> DataFrame:
    """Merge spelling variants into one company with one id and one name.

    Ids are linked when they share a normalized name key (accents, case,
    spacing, punctuation and legal suffixes ignored); groups are the
    connected components. The merged id is the group's smallest id and the
    merged name its most used spelling (ties by the smaller text). One row
    per distinct (company_id, company_name) seen.
    """
    pairs = (
        orders.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
        .groupBy("company_id", "company_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    names = pairs.select("company_name").distinct()
    keyed = names.select("company_name", _name_keys("company_name").alias("name_key"))
    pairs = pairs.join(keyed, "company_name")
    hub = pairs.groupBy("name_key").agg(F.min("company_id").alias("hub"))
    edges = pairs.join(hub, "name_key").select(F.col("company_id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(pairs.select(F.col("company_id").alias("v")), edges)
    grouped = pairs.join(labels.withColumnRenamed("v", "company_id"), "company_id")
    spelling = grouped.groupBy("component", "company_name").agg(F.sum("lines").alias("uses"))
    best = spelling.groupBy("component").agg(
        F.min(F.struct(-F.col("uses"), "company_name"))["company_name"].alias("merged_company_name")
    )
    return grouped.join(best, "component").select(
        "company_id",
        "company_name",
        "name_key",
        F.col("component").alias("merged_company_id"),
        "merged_company_name",
    )
