"""Contact cleaning against a plain-Python implementation on random dirty fields.

All contact texts are made up for the test.
"""

from __future__ import annotations

import json
import random
import re
from collections import Counter

from orderlens.operators.cleaning import clean_orders
from tests.builders import orders, quoted

FIELDS = ["contact_name", "contact_surname", "city", "cp"]
DEFAULTS = {"contact_name": "John", "contact_surname": "Doe", "city": "Unknown", "cp": "UNK00"}


def _value(rng):
    return rng.choice(["Ana", "", "NULL", "a;b", "Zoë", "x y", 12345, 0, None, "007"])


def _contact_text(rng):
    kind = rng.random()
    objs = []
    for _ in range(rng.randint(0, 3)):
        objs.append({k: _value(rng) for k in FIELDS if rng.random() < 0.7})
    spaced = rng.random() < 0.5
    text = json.dumps(objs, separators=(", ", ": ") if spaced else (",", ":"), ensure_ascii=False)
    if kind < 0.55:
        return quoted(text)
    if kind < 0.62:
        return quoted(text[:-1]) if len(text) > 2 else quoted(text)
    if kind < 0.68:
        return quoted(json.dumps(objs[0] if objs else {"city": "A"}))
    if kind < 0.74:
        return "[{contact_name: Ana}]"
    if kind < 0.8:
        return rng.choice(["[]", "[oops]", "NULL", "", "[{}]"])
    if kind < 0.86:
        return None
    return text


def _repair(s):
    if s is None:
        return None
    if s.startswith('"'):
        s = s[1:]
    if s.endswith('"'):
        s = s[:-1]
    return s.replace('""', '"')


def _expected_rows(order_id, stored):
    text = _repair(stored)
    flag = 1 if text is not None and re.match(r"(?s)^\[.*\]", text) else 0
    if text is not None and flag == 0:
        reason = "Bad format"
    elif text is None or "NULL" in text:
        reason = "Null contact_data"
    else:
        reason = ""
    if flag == 0:
        contacts = [{}]
    else:
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        if not isinstance(parsed, list) or not all(isinstance(x, dict) for x in parsed):
            contacts = []
        else:
            contacts = parsed
    rows = []
    for c in contacts:
        values = []
        for f in FIELDS:
            v = c.get(f)
            values.append(DEFAULTS[f] if v is None else (v if isinstance(v, str) else json.dumps(v)))
        rows.append((order_id, text, flag, reason, *values))
    return rows


def test_cleaning_matches_python_rules(spark):
    rng = random.Random(23)
    lines = [(f"o{i}", _contact_text(rng)) for i in range(600)]
    df = orders(spark, [{"order_id": oid, "contact_data": text} for oid, text in lines])
    got = Counter(
        tuple(r)
        for r in clean_orders(df)
        .select("order_id", "contact_data_2", "right_format", "bad_format_reason", *FIELDS)
        .collect()
    )
    expected = Counter(row for oid, text in lines for row in _expected_rows(oid, text))
    assert got == expected
