"""Commission totals against a plain-Python computation on random inputs.

Owner names, lists and amounts are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

from orderlens.operators import commissions, holds

RATES = {1: Decimal("0.06"), 2: Decimal("0.025"), 3: Decimal("0.0095")}
AMOUNT = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def _amount(text):
    if text is None:
        return None
    t = text.strip()
    return Decimal(t) if AMOUNT.match(t) else None


def _expected(orders, invoices):
    by_order = defaultdict(list)
    for oid, inv_id, gross in invoices:
        by_order[oid].append(gross)
    totals: dict = {}
    for oid, owners in orders:
        if owners is None:
            continue
        names = owners.split(", ")
        for gross in by_order.get(oid, []):
            amount = _amount(gross)
            for name in names:
                rank = names.index(name) + 1
                if amount is None:
                    totals.setdefault(name, None)
                    continue
                line = (amount * RATES.get(rank, Decimal(0)) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                totals[name] = (totals.get(name) or Decimal(0)) + line
    return {k: (None if v is None else float(v)) for k, v in totals.items()}


def test_commissions_match_python(spark):
    rng = random.Random(17)
    people = ["Ann", "Bob", "Cy", "Dee", "", "Eve Ray", "Åsa"]
    orders = []
    for oid in range(400):
        if rng.random() < 0.05:
            owners = None
        else:
            owners = ", ".join(rng.choice(people) for _ in range(rng.randint(1, 6)))
        orders.append((oid, owners))
        if rng.random() < 0.1:
            orders.append((oid, owners))
    invoices = []
    for i in range(500):
        oid = rng.randint(0, 450)
        cents = rng.randint(-5000, 10**9)
        choice = rng.random()
        if choice < 0.6:
            gross = str(cents)
        elif choice < 0.7:
            gross = f"  {cents}  "
        elif choice < 0.8:
            gross = f"{cents}.{rng.randint(0, 99):02d}"
        elif choice < 0.9:
            gross = str(rng.choice([25, 75, 125, -25, 5, 15]))
        else:
            gross = rng.choice(["n/a", "", None, "1e5", "12."])
        invoices.append((oid, f"i{i}", gross))
    clean = spark.createDataFrame(orders, "order_id long, salesowners string")
    inv = spark.createDataFrame(invoices, "orderId long, id string, grossValue string")
    got = {r.salesowner: r.total_commission for r in commissions.sales_commissions(commissions.commission_lines(clean, inv)).collect()}
    expected = _expected(orders, invoices)
    assert set(got) == set(expected)
    for name, value in expected.items():
        if value is None:
            assert got[name] is None
        else:
            assert got[name] is not None and abs(got[name] - value) < 1e-6, name


def test_medians_put_only_the_middle_in_order(spark, monkeypatch):
    number, ordered = holds.number_within_groups, []
    monkeypatch.setattr(holds, "number_within_groups", lambda df, *a: ordered.append(df.count()) or number(df, *a))
    rng = random.Random(8)
    # One company has most amounts; others have one, two far apart, equal ones, or no id.
    sizes = {"hot": [rng.randint(1, 10**6) for _ in range(2000)], "one": [7], "two": [3, 90_000], "same": [50] * 6, None: [1, 2]}
    sizes |= {f"c{n}": [rng.randint(1, 500) for _ in range(n)] for n in range(3, 12)}
    rows = [(company, Decimal(size)) for company, listed in sizes.items() for size in listed]
    amounts = spark.createDataFrame(rows, "companyId string, size decimal(20,2)").repartition(3)
    got = {r.companyId: (r.amount_count, float(r.median)) for r in holds.medians(amounts, "companyId").collect()}
    assert got == {company: (len(listed), median(listed)) for company, listed in sizes.items() if company}
    assert ordered[0] < len(rows) / 3
    assert holds.medians(amounts.where("false"), "companyId").count() == 0
