"""Linked companies and owner networks (connected components), fuzzy company merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import entities
from orderlens.sources.tables import read_crate_orders


def company_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids grouped when linked, directly or through a chain, by a shared exact name."""
    return entities.company_groups(read_crate_orders(spark, data_dir))


def owner_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of sales owners who appear together on order lines."""
    return entities.owner_components(read_crate_orders(spark, data_dir))


def company_name_fuzzy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of company names merged into one company id and name."""
    return entities.fuzzy_company_groups(read_crate_orders(spark, data_dir))


COMPANY_ENTITY_RESOLUTION_SQL = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT company_name, company_id FROM crate_orders
    WHERE company_id IS NOT NULL AND company_name IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.company_id AS src, b.company_id AS dst
    FROM pairs a JOIN pairs b ON a.company_name = b.company_name
),
reach(v, c) AS (
    SELECT DISTINCT company_id, company_id FROM crate_orders WHERE company_id IS NOT NULL
    UNION
    SELECT e.dst, r.c FROM reach r JOIN edges e ON r.v = e.src
),
groups AS (SELECT v AS company_id, min(c) AS group_id FROM reach GROUP BY v)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""

OWNER_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE lists AS (
    SELECT string_split(salesowners, ', ') AS names FROM crate_orders WHERE salesowners IS NOT NULL
),
names AS (SELECT DISTINCT unnest(names) AS v FROM lists),
edges AS (
    SELECT DISTINCT names[1] AS src, unnest(names) AS dst FROM lists
    UNION
    SELECT DISTINCT unnest(names) AS src, names[1] AS dst FROM lists
),
reach(v, c) AS (
    SELECT v, v FROM names
    UNION
    SELECT e.dst, r.c FROM reach r JOIN edges e ON r.v = e.src
),
comp AS (SELECT v AS salesowner, min(c) AS component FROM reach GROUP BY v)
SELECT salesowner, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
