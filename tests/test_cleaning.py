"""Contact cleaning: quote repair, shape flag, reject reason, parse, defaults."""

from __future__ import annotations

import datetime as dt

import pytest
from orderlens.functions.contacts import repair_quotes
from orderlens.functions.dates import parse_order_date
from orderlens.operators.cleaning import clean_orders, contact_addresses, contact_full_names
from orderlens.operators.contact_reports import bad_contact_summary, json_parse
from orderlens.schemas import CLEAN_ORDER_COLUMNS
from tests.builders import orders, quoted

# Contact texts after unquoting, with the rows, flag and reason they give and
# the full names and addresses of the resulting clean rows.
EDGE_CASES = [
    ('[{"contact_name":"Ana","contact_surname":"Ruiz","city":"Vigo","cp":36201}]', 1, "", ["Ana Ruiz"], ["Vigo 36201"]),
    ('[{"contact_name":"Ana"}]', 1, "", ["Ana Doe"], ["Unknown UNK00"]),
    ('[{"city":"a;b","cp":""}]', 1, "", ["John Doe"], ["a;b "]),
    ('[{"city":"NULL"}]', 1, "Null contact_data", ["John Doe"], ["NULL UNK00"]),
    ('[{"city":"A"},{"city":"B"}]', 1, "", ["John Doe", "John Doe"], ["A UNK00", "B UNK00"]),
    (None, 0, "Null contact_data", ["John Doe"], ["Unknown UNK00"]),
    ('{"city":"A"}', 0, "Bad format", ["John Doe"], ["Unknown UNK00"]),
    ('[{"city":"A"}', 0, "Bad format", ["John Doe"], ["Unknown UNK00"]),
    ("NULL", 0, "Bad format", ["John Doe"], ["Unknown UNK00"]),
    ("[]", 1, "", [], []),
    ("[oops]", 1, "", [], []),
    ("[{contact_name: 1}]", 1, "", [], []),
    ('[{"contact_name":null,"cp":null}]', 1, "", ["John Doe"], ["Unknown UNK00"]),
    ("[{}]", 1, "", ["John Doe"], ["Unknown UNK00"]),
]


@pytest.mark.parametrize("text,flag,reason,names,addresses", EDGE_CASES)
def test_contact_edge_cases(spark, text, flag, reason, names, addresses):
    stored = quoted(text) if text not in (None, "NULL", "[]", "[oops]", "[{contact_name: 1}]") else text
    df = orders(spark, [{"contact_data": stored}])
    clean = clean_orders(df)
    rows = clean.collect()
    assert len(rows) == len(names)
    for r in rows:
        assert (r.right_format, r.bad_format_reason) == (flag, reason)
        assert r.contact_data_2 == text
    assert sorted(r.contact_full_name for r in contact_full_names(clean).collect()) == sorted(names)
    assert sorted(r.contact_address for r in contact_addresses(clean).collect()) == sorted(addresses)


def test_clean_columns_and_types(spark):
    clean = clean_orders(orders(spark, [{}]))
    assert clean.columns == CLEAN_ORDER_COLUMNS
    types = dict(clean.dtypes)
    assert types["right_format"] == "int"
    assert all(types[c] == "string" for c in CLEAN_ORDER_COLUMNS if c != "right_format")


def test_keep_unparsed_keeps_one_row(spark):
    df = orders(spark, [{"contact_data": "[]"}, {"order_id": "o2", "contact_data": "[oops]"}])
    assert clean_orders(df).count() == 0
    kept = clean_orders(df, keep_unparsed=True).collect()
    assert sorted(r.order_id for r in kept) == ["o1", "o2"]
    assert {r.city for r in kept} == {"Unknown"}


# Orders with the contact details that reports show of them, one pair per contact.
SHOWN_DETAILS = {
    # Empty text and white space are given values.
    '[{"contact_name":"","contact_surname":" ","city":"","cp":" "}]': [("  ", "  ")],
    # A name that is spelled like a placeholder stays one.
    '[{"contact_name":"Doe","contact_surname":"John","city":"UNK00","cp":"Unknown"}]': [("Doe John", "UNK00 Unknown")],
    # Each contact of an order is shown on its own.
    '[{"contact_surname":"Okafor","cp":"90-210"},{"city":"Łódź","contact_name":"Wiktoria  Anna"},{"cp":5}]': [
        ("John Okafor", "Unknown 90-210"),
        ("Wiktoria  Anna Doe", "Łódź UNK00"),
        ("John Doe", "Unknown 5"),
    ],
}


def test_contact_details_of_whole_orders(spark):
    texts = list(SHOWN_DETAILS)
    clean = clean_orders(orders(spark, [{"order_id": str(i), "contact_data": quoted(t)} for i, t in enumerate(texts)]))
    names = sorted((r.order_id, r.contact_full_name) for r in contact_full_names(clean).collect())
    places = sorted((r.order_id, r.contact_address) for r in contact_addresses(clean).collect())
    assert names == sorted((str(i), n) for i, t in enumerate(texts) for n, _ in SHOWN_DETAILS[t])
    assert places == sorted((str(i), a) for i, t in enumerate(texts) for _, a in SHOWN_DETAILS[t])


def test_details_of_tables_with_missing_values(spark):
    """The reports also take tables whose fields were never filled in."""
    table = spark.createDataFrame([("k", None, "", None, "")], "order_id string, contact_name string, contact_surname string, city string, cp string")
    assert contact_full_names(table).first().contact_full_name == "John Doe"
    assert contact_addresses(table).first().contact_address == "Unknown "


@pytest.mark.parametrize(
    "stored,expected",
    [
        ('"[{""a"":""b""}]"', '[{"a":"b"}]'),
        ('"', ""),
        ('""', ""),
        ('"""', '"'),
        ("[]", "[]"),
        ("NULL", "NULL"),
        ("", ""),
        (None, None),
        ('x""y', 'x"y'),
        ('"abc', "abc"),
        ('abc"', "abc"),
    ],
)
def test_quote_repair(spark, stored, expected):
    df = spark.createDataFrame([(stored,)], "s string")
    assert df.select(repair_quotes("s").alias("r")).first().r == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01.03.23", dt.date(2023, 3, 1)),
        ("29.02.24", dt.date(2024, 2, 29)),
        ("31.12.99", dt.date(2099, 12, 31)),
        ("31.02.23", None),
        ("29.02.23", None),
        ("00.05.24", None),
        ("01.13.24", None),
        ("2024-01-05", None),
        ("1.2.23", None),
        (" 01.02.23", None),
        ("01.02.23 ", None),
        ("01/02/23", None),
        (None, None),
    ],
)
def test_order_date_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_order_date("d").alias("x")).first().x == expected


def test_contact_counts_and_summary(spark):
    df = orders(
        spark,
        [
            {"order_id": "a", "contact_data": quoted('[{"contact_name":"A"},{"city":"B"}]')},
            {"order_id": "b", "contact_data": "[]"},
            {"order_id": "c", "contact_data": "[oops]"},
            {"order_id": "d", "contact_data": None},
            {"order_id": "e", "contact_data": quoted('{"city":"A"}')},
        ],
    )
    parsed = {r.order_id: (r.contact_count, r.named_contacts) for r in json_parse(df).collect()}
    assert parsed == {"a": (2, 1), "b": (0, 0), "c": (None, None), "d": (None, None), "e": (None, None)}
    summary = {(r.right_format, r.bad_format_reason): (r.raw_rows, r.clean_rows) for r in bad_contact_summary(df).collect()}
    assert summary == {(1, ""): (3, 2), (0, "Null contact_data"): (1, 1), (0, "Bad format"): (1, 1)}
    assert sum(v[1] for v in summary.values()) == clean_orders(df).count()


def test_clean_orders_is_narrow(spark):
    plan = clean_orders(orders(spark, [{}]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
