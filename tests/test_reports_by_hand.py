"""Reports over one small folder of feeds, with expected rows worked out by hand.

All orders, people and invoices are made up for the tests. Order A1 is sent again with another crate type, A3 has an impossible date,
A4 has an empty contact list and no owners; invoice i1 is sent twice and one document is unreadable on purpose.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from orderlens import schemas
from orderlens.plans import approx_reports, commission_reports, company_reports, invoice_reports, owner_reports, quality_reports, standard, version_reports
from tests.builders import invoice_body, invoice_docs, orders, quoted

JAN, FEB, DAY = dt.datetime(2024, 1, 6, 8), dt.datetime(2024, 2, 10, 8), dt.date
LATER = dt.datetime(2024, 2, 12, 8)
IDA = quoted('[{"contact_name":"Ida","contact_surname":"Moe","city":"Oslo","cp":"0150"}]')


def _line(order_id, date, company_id, company_name, crate_type, contact_data, salesowners, received_at, source_file):
    return dict(zip([f.name for f in schemas.CRATE_ORDERS.fields], [order_id, date, company_id, company_name, crate_type, contact_data, salesowners, received_at, source_file]))


def _invoice(*values):
    return dict(zip(schemas.INVOICE_FIELDS, values))


@pytest.fixture(scope="module")
def feeds(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-feeds-")
    lines = [
        _line("A1", "05.01.24", "k1", "Brenn", "Plastic", IDA, "Eva, Max", JAN, "f1.csv"),
        _line("A2", "20.01.24", "k1", "Brenn", "Wood", None, "Max", FEB, "f2.csv"),
        _line("A1", "05.01.24", "k1", "Brenn", "Metal", IDA, "Eva, Max", FEB, "f2.csv"),
        _line("A3", "31.02.24", "k2", "Brenn", "Plastic", quoted('[{"city":"Oslo"}]'), "Eva, Max, Uwe, Kai", FEB, "f2.csv"),
        _line("A4", "11.01.24", "k2", "Tarn", "Plastic", quoted("[]"), None, LATER, "f3.csv"),
        _line("A5", "15.01.24", "k2", "Tarn", "Plastic", None, "Uwe", LATER, "f3.csv"),
    ]
    bodies = [
        invoice_body([_invoice("i1", "A1", "k1", "10000", "19"), _invoice("i2", "A2", "k9", "5000", "0")]),
        invoice_body([_invoice("i1", "A1", "k1", "12000", "19"), _invoice("i3", "Z9", "k1", "abc", "7"), _invoice("i4", None, None, "100", "0")]),
        "not json",
    ]
    manifest = [
        (1, "f1.csv", "orders", "s", JAN, 1),
        (2, "f2.csv", "orders", "s", FEB, 4),
        (3, "f9.csv", "orders", "s", FEB, 5),
        (4, "invoices_3.json", "invoices", "s", JAN, 2),
        (5, "invoices_1.json", "invoices", "s", JAN, None),
    ]
    tables = {
        "crate_orders": orders(spark, lines),
        "invoice_docs": invoice_docs(spark, bodies, dt.datetime(2024, 1, 5, 12)),
        "deliveries": spark.createDataFrame(manifest, schemas.DELIVERIES),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


DOC_1 = dt.datetime(2024, 1, 5, 12)
MONTH = DAY(2024, 1, 1)

CASES = [
    (invoice_reports.company_invoiced_gross, [("k1", 3, 1, 220.0), ("k9", 1, 0, 50.0), (None, 1, 0, 1.0)]),
    (invoice_reports.vat_breakdown, [("19", 2, 220.0), ("0", 2, 51.0), ("7", 1, 0.0)]),
    (invoice_reports.orphan_invoices, [("i3", "Z9", "abc")]),
    (invoice_reports.uninvoiced_orders, [("A3",), ("A4",), ("A5",)]),
    (invoice_reports.repeated_invoices_report, [("A1", 2, 1, 2)]),
    (
        invoice_reports.invoices_unique,
        [("i1", "A1", "k1", "10000", "19", 1), ("i2", "A2", "k9", "5000", "0", 1), ("i3", "Z9", "k1", "abc", "7", 2), ("i4", None, None, "100", "0", 2)],
    ),
    (invoice_reports.invoices_before_orders, [("i1", "A1", 1, DOC_1, JAN), ("i2", "A2", 1, DOC_1, FEB)]),
    (invoice_reports.invoice_company_mismatch, [("i2", "A2", 1, "k9", "k1")]),
    (version_reports.orders_change_log, [("A1", "f2.csv", FEB, "crate_type")]),
    (version_reports.company_monthly_orders, [("k1", MONTH, 2, 0), ("k2", MONTH, 2, 2)]),
    (
        version_reports.daily_orders_rolling_7d,
        [("Metal", DAY(2024, 1, 5), 1, 1), ("Wood", DAY(2024, 1, 20), 1, 1), ("Plastic", DAY(2024, 1, 11), 1, 1), ("Plastic", DAY(2024, 1, 15), 1, 2)],
    ),
    (
        owner_reports.owner_activity,
        [
            ("Eva", 2, 2, 2, DAY(2024, 1, 5), DAY(2024, 1, 5)),
            ("Max", 3, 1, 2, DAY(2024, 1, 5), DAY(2024, 1, 20)),
            ("Uwe", 2, 1, 1, DAY(2024, 1, 15), DAY(2024, 1, 15)),
            ("Kai", 1, 0, 1, None, None),
        ],
    ),
    # Order A1 has two lines and two invoices, so four payments to each of its owners.
    (commission_reports.commissions_by_month, [("Eva", MONTH, 26.4), ("Max", MONTH, 14.0)]),
    (commission_reports.commissions_by_company, [("k1", MONTH, 40.4)]),
    (commission_reports.commission_by_rank, [(1, 5, 29.4), (2, 4, 11.0)]),
    (commission_reports.top_commission_owners_by_month, [(MONTH, "Eva", 26.4, 1), (MONTH, "Max", 14.0, 2)]),
    (quality_reports.orders_quarantine, [("A3", "f2.csv", FEB, "bad_date"), ("A4", "f3.csv", LATER, "missing_owners")]),
    (
        quality_reports.invoices_quarantine,
        [(3, None, "unreadable_document"), (2, "i3", "unknown_order"), (2, "i3", "bad_amount"), (2, "i3", "bad_vat"), (2, "i4", "missing_order_id")],
    ),
    (
        quality_reports.delivery_reconciliation,
        [
            (1, "f1.csv", "orders", 1, 1, "match"),
            (2, "f2.csv", "orders", 4, 3, "mismatch"),
            (3, "f9.csv", "orders", 5, None, "missing"),
            (4, "invoices_3.json", "invoices", 2, None, "unreadable"),
            (5, "invoices_1.json", "invoices", None, 2, "undeclared"),
            (None, "f3.csv", "orders", None, 2, "unannounced"),
            (None, "invoices_2.json", "invoices", None, 3, "unannounced"),
        ],
    ),
    (
        quality_reports.late_orders,
        [
            ("A1", "f2.csv", DAY(2024, 1, 5), FEB, 36),
            ("A2", "f2.csv", DAY(2024, 1, 20), FEB, 21),
            ("A4", "f3.csv", DAY(2024, 1, 11), LATER, 32),
            ("A5", "f3.csv", DAY(2024, 1, 15), LATER, 28),
        ],
    ),
    (quality_reports.late_arrival_summary, [(MONTH, 1, 1, 0, 1), (DAY(2024, 2, 1), 5, 4, 4, 36)]),
    (company_reports.city_order_counts, [("Oslo", 3, 2), ("Unknown", 2, 2)]),
    (company_reports.contact_completeness_by_company, [("Brenn", 4, 3, 3, 2), ("Tarn", 2, 0, 0, 0)]),
    (company_reports.company_name_variants, [("k2", 2, "Brenn | Tarn")]),
    (company_reports.crate_share_by_company, [("Brenn", "Plastic", 0.5), ("Brenn", "Wood", 0.25), ("Brenn", "Metal", 0.25), ("Tarn", "Plastic", 1.0)]),
    (standard.company_owner_pairs, [("k1", "Brenn", "Eva"), ("k1", "Brenn", "Max"), ("k1", "Brenn", "Uwe"), ("k1", "Brenn", "Kai"), ("k2", "Tarn", "Uwe")]),
    (approx_reports.owners_per_company_approx, [("Brenn", 4), ("Tarn", 1)]),
]


@pytest.mark.parametrize(("report", "expected"), CASES, ids=[c[0].__name__ for c in CASES])
def test_report(spark, feeds, report, expected):
    got = [tuple(r) for r in report(spark, feeds).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
