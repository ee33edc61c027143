"""Every plan that states its result in SQL matches that SQL run in DuckDB.

The SQL sits beside each plan as a constant named after it; here it runs
over the same Parquet tables, at sf0.01 and on the odd tables (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same

PLAN_MODULES = [
    "loading",
    "standard",
    "company_reports",
    "owner_reports",
    "commission_reports",
    "invoice_reports",
    "version_reports",
    "quality_reports",
    "entity_reports",
    "file_jobs",
]

ORDERED = {"crate_distribution"}


def _cases():
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"orderlens.plans.{m}")
        for name in sorted(dir(mod)):
            if name.isupper() and name.endswith("_SQL"):
                query = name[: -len("_SQL")].lower()
                if hasattr(mod, query):
                    yield pytest.param(mod, query, name, id=f"{m}.{query}")


CASES = list(_cases())


@pytest.mark.parametrize("mod,query,sql_name", CASES)
def test_plan_matches_sql_sf001(spark, sf001, mod, query, sql_name):
    df = getattr(mod, query)(spark, sf001)
    assert_same(df, sf001, getattr(mod, sql_name), ordered=query in ORDERED)


@pytest.mark.parametrize("mod,query,sql_name", CASES)
def test_plan_matches_sql_odd(spark, odd, mod, query, sql_name):
    if not os.path.exists(os.path.join(odd, "crate_orders.parquet")):
        pytest.skip("no odd tables")
    df = getattr(mod, query)(spark, odd)
    assert_same(df, odd, getattr(mod, sql_name), ordered=query in ORDERED)
