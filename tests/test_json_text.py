"""Only valid JSON is read. The broken texts are made up for the test."""

from __future__ import annotations

import json

import pytest
from orderlens.functions.json_text import single_value
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.contact_reports import json_parse
from orderlens.operators.invoices import flatten_invoices, invoice_counts, unreadable_documents
from tests.builders import invoice_docs, orders

BROKEN_CONTACTS = [
    '[{"cp": 08001}]',
    "[{'city':'A'}]",
    '[{"city":"A"}]]',
    '[{"city":"A"}] []',
    '[{"city":"A"}], [{"city":"B"}]',
    '[{"cp":NaN}]',
    '[{"city":oops}]',
    '[{"city":"A"},]',
    '[{"city":"A" "cp":"1"}]',
    '[{"city":"tab\there"}]',
]
NO_OBJECTS = ["[null]", "[5]", '[""]', "[[]]", '[{"city":"A"}, null]', '["{\\"city\\":\\"A\\"}"]']


def test_lines_with_invalid_contacts_give_no_row(spark):
    texts = BROKEN_CONTACTS + NO_OBJECTS
    lines = orders(spark, [{"order_id": t, "contact_data": t} for t in texts])
    assert clean_orders(lines).collect() == []
    assert {(r.order_id, r.contact_count, r.named_contacts) for r in json_parse(lines).collect()} == {(t, None, None) for t in texts}


def test_numbers_keep_their_digits(spark):
    text = '[{"cp":1.50},{"cp":-0},{"cp": 2E3 },{"cp":12345678901234567890123},{"cp":0.0, "city":7.10}]'
    rows = clean_orders(orders(spark, [{"contact_data": text}])).collect()
    assert [(r.city, r.cp) for r in rows] == [
        ("Unknown", "1.50"), ("Unknown", "-0"), ("Unknown", "2E3"), ("Unknown", "12345678901234567890123"), ("7.10", "0.0")
    ]


BROKEN_DOCUMENTS = [
    "",
    " ",
    '{"data":{"invoices":[]}}] {}',
    '{"data":{"invoices":[]}}} {}',
    '{"data":{"invoices":[]}}, {}',
    "{'data':{'invoices':[]}}",
    '{"data":{"invoices":[{"grossValue":0100}]}}',
    '{"data":{"invoices":[NaN]}}',
    '{"data":{"invoices":[{"id":"a"}',
    '[{"data":{"invoices":[{"id":"a"}]}}]',
    '"{\\"data\\":{\\"invoices\\":[{\\"id\\":1}]}}"',
    "null",
]
# Valid documents with the ids of their invoices.
VALID_DOCUMENTS = {
    '{"data":null}': [],
    '{"data":5, "x":[1]}': [],
    '{"data":{"invoices":{"id":"a"}}}': [],
    ' {"data":\n{"invoices":[{"id":"a"}, {"id":7.50}, {}]}}\n': ["a", "7.50", None],
    '{"data":{"invoices":["x", null, {"id":"b", "more":{"id":"c"}}]}}': [None, None, "b"],
}


def test_only_one_valid_object_is_a_document(spark):
    bodies = [*BROKEN_DOCUMENTS, *VALID_DOCUMENTS]
    docs = invoice_docs(spark, bodies)
    assert sorted(r.doc_id for r in unreadable_documents(docs).collect()) == list(range(1, len(BROKEN_DOCUMENTS) + 1))
    counts = {bodies[r.doc_id - 1]: r.invoice_count for r in invoice_counts(docs).collect()}
    assert counts == dict.fromkeys(BROKEN_DOCUMENTS) | {b: len(ids) for b, ids in VALID_DOCUMENTS.items()}
    found = flatten_invoices(docs, keep=["doc_id"], with_position=True).collect()
    expected = [(bodies.index(b) + 1, i, v) for b, ids in VALID_DOCUMENTS.items() for i, v in enumerate(ids)]
    assert sorted((r.doc_id, r.position, r.id) for r in found) == expected


@pytest.mark.parametrize("value", [{"a": [1, {"b": "é\n\"]"}]}, [], "text ,\"1\"]", 12, True])
def test_a_single_value_is_kept(spark, value):
    text = spark.createDataFrame([(f" {json.dumps(value)} ",)], "t string")
    got = text.select(single_value(text["t"], ["a"]).alias("v")).first().v
    assert (got if isinstance(value, str) else json.loads(got)) == value
