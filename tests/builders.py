"""Small hand-built inputs for the unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from orderlens import schemas

ORDER_DEFAULTS = {
    "order_id": "o1",
    "date": "01.03.23",
    "company_id": "c1",
    "company_name": "Acme",
    "crate_type": "Plastic",
    "contact_data": None,
    "salesowners": "Ann",
    "received_at": dt.datetime(2023, 3, 2, 8, 0),
    "source_file": "orders_1.csv",
}


def quoted(text: str | None) -> str | None:
    """Contact text as stored: wrapped in quotes with inner quotes doubled."""
    if text is None:
        return None
    return '"' + text.replace('"', '""') + '"'


def orders(spark, rows: list[dict]):
    """A crate_orders-shaped DataFrame; missing fields take the defaults above."""
    names = [f.name for f in schemas.CRATE_ORDERS.fields]
    data = [tuple({**ORDER_DEFAULTS, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.CRATE_ORDERS)


def invoice_docs(spark, bodies: list[str], start: dt.datetime | None = None):
    """An invoice_docs-shaped DataFrame with one document per body."""
    start = start or dt.datetime(2023, 3, 5)
    data = [(i + 1, f"invoices_{i + 1}.json", start + dt.timedelta(days=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, schemas.INVOICE_DOCS)


def invoice_body(invoices: list[dict]) -> str:
    import json

    return json.dumps({"data": {"invoices": invoices}})
