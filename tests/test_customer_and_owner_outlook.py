"""Training need, changes of demand and the next order, against brute force and on held-out days. All orders are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from orderlens.operators.demand_levels import demand_changes, level_changes
from orderlens.operators.next_order import next_orders
from orderlens.operators.training_need import fit_beta, training_priority
from orderlens.plans.version_reports import company_next_order
from tests.builders import orders


def _score(counts, cuts):
    bounds = [0, *cuts, len(counts)]
    parts = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(bounds)]
    return sum(s * math.log(s / m) for s, m in parts if s) - 2 * math.log(len(counts)) * len(cuts)


@pytest.mark.parametrize("seed", range(25))
def test_level_changes_are_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(np.repeat(rng.choice([0, 1, 4, 12], 3), 3)).tolist()
    every = [c for k in range(len(counts)) for c in itertools.combinations(range(1, len(counts)), k)]
    top = max(_score(counts, c) for c in every)
    best = min((c for c in every if _score(counts, c) >= top - 1e-9), key=lambda c: (len(c), c))
    bounds = [0, *best, len(counts)]
    means = [np.mean(counts[a:b]) for a, b in itertools.pairwise(bounds)]
    assert level_changes(np.array(counts)) == [(c, pytest.approx(a), pytest.approx(b)) for c, (a, b) in zip(best, itertools.pairwise(means))]


def test_demand_changes_count_months_without_orders(spark):
    month = lambda i: dt.date(2023 + i // 12, i % 12 + 1, 1)
    rows = [("stopped", month(i), 20) for i in range(8)] + [("steady", month(i), 5) for i in range(6, 20)] + [(None, month(30), 9)]
    monthly = spark.createDataFrame(rows, "company_id string, month date, order_count long")
    assert [tuple(r) for r in demand_changes(monthly).collect()] == [("stopped", month(8), 20.0, 0.0)]
    assert demand_changes(monthly.limit(0)).collect() == []


def test_beta_distribution_is_the_likeliest():
    rng = np.random.default_rng(4)
    n = rng.integers(1, 60, 80)
    k = rng.binomial(n, rng.beta(3, 4, 80))

    def likelihood(a, b):
        beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
        return sum(beta(a + i, b + m - i) - beta(a, b) for m, i in zip(n.tolist(), k.tolist()))

    mean, total = fit_beta(n.astype(float), k.astype(float), np.ones(80))
    a, b = mean * total, (1 - mean) * total
    around = [likelihood(a * f, b * g) for f in (0.99, 1, 1.01) for g in (0.99, 1, 1.01) if (f, g) != (1, 1)]
    assert max(around) < likelihood(a, b)


@pytest.mark.parametrize(
    "counts,expected",
    [
        ([(3, 3, 1), (5, 0, 3)], (0.25, 0.0)),  # always or never: only the share of owners counts
        ([(1, 1, 1), (1, 0, 3)], (0.25, np.inf)),  # single orders tell nothing about the spread
        ([(4, 0, 2)], (0.0, np.inf)),
        ([(10, 5, 4)], (0.5, np.inf)),  # owners more alike than chance
    ],
)
def test_limits_of_the_distribution(counts, expected):
    assert fit_beta(*np.array(counts, float).T) == expected


def test_training_priority(spark):
    lines = [{"order_id": f"a{i}", "salesowners": "Ann, Bo, Ann", "crate_type": "Plastic" if i < 2 else "Wood"} for i in range(30)]
    lines += [{"order_id": f"b{i}", "salesowners": "Cy", "crate_type": "Plastic" if i < 25 else "Metal"} for i in range(30)]
    lines += [{"order_id": "c", "salesowners": "Di", "crate_type": "Metal"}, {"order_id": "old", "date": "01.01.20", "salesowners": "Ed"}]
    lines += [{"order_id": "late", "date": "28.02.24", "salesowners": None}, {"order_id": "bad", "date": "31.02.25", "salesowners": "Flo"}]
    rows = {r.salesowner: r for r in training_priority(orders(spark, lines)).collect()}
    assert {n: (r.order_count, r.plastic_count) for n, r in rows.items()} == {"Ann": (30, 2), "Bo": (30, 2), "Cy": (30, 25), "Di": (1, 0)}
    # One order without a plastic crate says less than thirty with two.
    assert rows["Ann"].expected_share == rows["Bo"].expected_share < rows["Di"].expected_share < rows["Cy"].expected_share
    assert training_priority(orders(spark, lines[:1]).limit(0)).collect() == []


def test_next_order_on_held_out_days(spark, sf001):
    rows = company_next_order(spark, sf001).toPandas()
    tested = rows[rows.ordered.notna()]
    truth, chance = tested.ordered.astype(float), tested.order_probability
    assert len(tested) >= 300 and rows.order_probability.between(0, 1).all()
    assert ((chance - truth) ** 2).mean() <= 0.92 * ((truth.mean() - truth) ** 2).mean()
    assert abs(chance.sum() / truth.sum() - 1) < 0.12
    assert not rows.duplicated(["as_of", "company_id"]).any()


def test_next_order_with_few_orders(spark):
    day = lambda d: d.strftime("%d.%m.%y")
    last = dt.date(2024, 6, 30)
    lines = [("c1", last), ("c1", last - dt.timedelta(90)), ("c2", last - dt.timedelta(91)), ("c3", last - dt.timedelta(10)), (None, last)]
    table = orders(spark, [{"order_id": str(i), "company_id": c, "date": day(d)} for i, (c, d) in enumerate(lines)])
    got = {(r.as_of, r.company_id): (r.last_order_date, r.ordered) for r in next_orders(table).collect()}
    before = last - dt.timedelta(90)
    assert got == {
        (before, "c1"): (before, True), (before, "c2"): (lines[2][1], False),
        (last, "c1"): (last, None), (last, "c2"): (lines[2][1], None), (last, "c3"): (lines[3][1], None),
    }
    assert next_orders(table.limit(0)).collect() == []
