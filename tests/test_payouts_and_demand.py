"""Settlement over reruns, and the demand forecast; all orders, people and invoices are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators.demand import demand_forecast, retention_cohorts
from orderlens.operators.payouts import monthly_payouts, settle
from orderlens.plans.version_reports import crate_demand_forecast
from tests.builders import invoice_body, invoice_docs, orders

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def _line(month, owners, order_id="p1"):
    return {"order_id": order_id, "salesowners": owners, "received_at": dt.datetime(2024, month, 20), "source_file": f"m{month}.csv"}


def _rows(df):
    return sorted((r.month, r.salesowner, r.payout) for r in df.collect())


def test_a_correction_moves_the_commission_in_its_own_month(spark, scratch_dir):
    docs = invoice_docs(spark, [invoice_body([{"id": "v1", "orderId": "p1", "grossValue": "100000"}])] * 2, dt.datetime(2024, 2, 3))
    first = orders(spark, [_line(1, "Lea"), _line(1, "Lea"), _line(1, "Tom", "p2")])
    assert _rows(settle(monthly_payouts(first, docs), scratch_dir)) == [(FEB, "Lea", Decimal("60.00"))]
    later = first.union(orders(spark, [_line(3, "Tom, Lea")]))
    expected = [(FEB, "Lea", Decimal("60.00")), (MAR, "Lea", Decimal("-35.00")), (MAR, "Tom", Decimal("60.00"))]
    for _ in range(2):
        assert _rows(settle(monthly_payouts(later, docs), scratch_dir)) == expected


def test_settled_months_stay_and_differences_are_paid_in_the_open_month(spark, scratch_dir):
    ledger = "month date, salesowner string, payout decimal(20,2)"
    first = spark.createDataFrame([(JAN, "Lea", Decimal(5)), (FEB, "Lea", Decimal(7))], ledger)
    settle(first, scratch_dir)
    second = spark.createDataFrame([(JAN, "Lea", Decimal(6)), (JAN, "Tom", Decimal(2)), (FEB, "Lea", Decimal(-1))], ledger)
    assert _rows(settle(second, scratch_dir)) == [(JAN, "Lea", Decimal(5)), (FEB, "Tom", Decimal(2))]


def test_retention_counts_each_company_once_a_month(spark):
    monthly = [("a", JAN), ("b", JAN), ("a", MAR), ("c", FEB), ("c", MAR), (None, JAN)]
    got = retention_cohorts(spark.createDataFrame(monthly, "company_id string, month date"))
    assert sorted(tuple(r) for r in got.collect()) == [(JAN, 0, 2, 2, 1.0), (JAN, 2, 2, 1, 0.5), (FEB, 0, 1, 1, 1.0), (FEB, 1, 1, 1, 1.0)]


def test_forecast_follows_a_straight_line_and_never_falls_below_zero(spark):
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(36)]
    days = [((m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - m).days for m in months]
    counts = [(m, "Plastic", d * (10 + i)) for i, (m, d) in enumerate(zip(months, days))]
    counts += [(m, "Wood", d * (35 - i)) for i, (m, d) in enumerate(zip(months, days))]
    rows = demand_forecast(spark.createDataFrame(counts, "month date, crate_type string, orders long")).collect()
    assert len(rows) == 36
    for r in rows:
        if r.crate_type == "Plastic" and r.actual_orders is not None:
            assert r.forecast_orders == pytest.approx(r.actual_orders)
        if r.crate_type == "Metal" or (r.crate_type == "Wood" and r.actual_orders is None):
            assert r.forecast_orders == 0
    assert sum(r.actual_orders is None for r in rows) == 18


def test_forecast_of_a_single_month_and_of_nothing(spark):
    schema = "month date, crate_type string, orders long"
    rows = demand_forecast(spark.createDataFrame([(MAR, "Metal", 31)], schema)).collect()
    assert len(rows) == 36 and all(r.forecast_orders >= 0 for r in rows)
    assert demand_forecast(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_forecast_meets_the_last_half_year(spark, request, folder):
    rows = [r for r in crate_demand_forecast(spark, request.getfixturevalue(folder)).collect() if r.actual_orders is not None]
    error = sum(abs(r.forecast_orders - r.actual_orders) for r in rows) / sum(r.actual_orders for r in rows)
    assert error <= (0.07 if min(r.actual_orders for r in rows) >= 1000 else 0.15)
