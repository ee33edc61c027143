"""Approximate reports against exact answers on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import amount_cents
from orderlens.functions.owners import split_owners
from orderlens.plans import approx_reports as A
from orderlens.plans import entity_reports, loading
from orderlens.sources.tables import read_crate_orders


def test_owners_per_company_within_bounds(spark, sf001):
    clean = loading.orders_clean(spark, sf001)
    owners = clean.select("company_name", F.explode(split_owners("salesowners")).alias("o"))
    exact = {r.company_name: r.n for r in owners.groupBy("company_name").agg(F.countDistinct("o").alias("n")).collect()}
    got = {r.company_name: r.approx_owner_count for r in A.owners_per_company_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(1, round(0.15 * n)), name


def test_distinct_orders_per_month_within_five_percent(spark, sf001):
    orders = read_crate_orders(spark, sf001)
    month = month_start(F.to_date("received_at")).alias("m")
    exact = {r.m: r.n for r in orders.groupBy(month).agg(F.countDistinct("order_id").alias("n")).collect()}
    got = {r.received_month: r.approx_orders for r in A.distinct_orders_per_month_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_heavy_hitters_on_tables(spark, sf001):
    orders = read_crate_orders(spark, sf001)
    total = orders.count()
    exact = {r.company_id: r.n / total for r in orders.groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.company_id: r.share for r in A.heavy_hitter_companies(spark, sf001).collect()}
    for cid, share in exact.items():
        if cid is not None and share >= 0.05:
            assert cid in got
        if share < 0.04:
            assert cid not in got
    for cid, share in got.items():
        assert abs(share - exact[cid]) <= 0.005


def test_invoice_quantiles_rank_error(spark, sf001):
    inv = loading.invoices_load(spark, sf001).select("vat", amount_cents("grossValue").alias("a")).where("a IS NOT NULL")
    groups: dict = {}
    for r in inv.collect():
        groups.setdefault(r.vat, []).append(float(r.a))
    got = {r.vat: (r.p50_cents, r.p95_cents) for r in A.invoice_amount_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(groups)
    for vat, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[vat]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_fuzzy_groups_give_one_id_and_name(spark, sf001):
    groups = entity_reports.company_name_fuzzy_groups(spark, sf001)
    per_group = groups.groupBy("merged_company_id").agg(
        F.countDistinct("merged_company_name").alias("names"), F.min("company_id").alias("smallest")
    )
    assert per_group.where("names != 1 OR smallest != merged_company_id").count() == 0
    pairs = read_crate_orders(spark, sf001).where("company_id IS NOT NULL AND company_name IS NOT NULL")
    assert groups.count() == pairs.select("company_id", "company_name").distinct().count()
    # An id always stays in one group, whatever its spellings.
    assert groups.groupBy("company_id").agg(F.countDistinct("merged_company_id").alias("g")).where("g > 1").count() == 0
