"""Connected components agree with a breadth-first search on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

from orderlens.operators.components import connected_components
from orderlens.operators.entities import company_groups, name_key, owner_components
from tests.builders import orders


def _bfs_min_labels(vertices, edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for v in sorted(vertices):
        if v in label:
            continue
        stack, seen = [v], {v}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        m = min(seen)
        for x in seen:
            label[x] = m
    return label


def test_components_match_bfs(spark):
    rng = random.Random(1)
    vertices = [f"v{i:03d}" for i in range(200)]
    # A long chain plus random edges: many rounds of label propagation.
    edges = [(vertices[i], vertices[i + 1]) for i in range(0, 60)]
    edges += [(rng.choice(vertices), rng.choice(vertices)) for _ in range(80)]
    vdf = spark.createDataFrame([(v,) for v in vertices], "v string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.v: r.component for r in connected_components(vdf, edf).collect()}
    assert got == _bfs_min_labels(vertices, edges)


def test_company_groups_follow_name_chains(spark):
    df = orders(
        spark,
        [
            {"company_id": "c3", "company_name": "Alpha"},
            {"company_id": "c2", "company_name": "Alpha"},
            {"company_id": "c2", "company_name": "Beta"},
            {"company_id": "c1", "company_name": "Beta"},
            {"company_id": "c9", "company_name": "Gamma"},
            {"company_id": "c8", "company_name": None},
            {"company_id": None, "company_name": "Alpha"},
        ],
    )
    got = {r.company_id: (r.group_id, r.group_size) for r in company_groups(df).collect()}
    assert got == {"c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3), "c9": ("c9", 1), "c8": ("c8", 1)}


def test_owner_components(spark):
    df = orders(
        spark,
        [
            {"salesowners": "B, A"},
            {"salesowners": "A, C"},
            {"salesowners": "D"},
            {"salesowners": ""},
            {"salesowners": None},
            {"salesowners": "E,F"},
        ],
    )
    got = {r.salesowner: (r.component, r.component_size) for r in owner_components(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "": ("", 1), "E,F": ("E,F", 1)}


def test_name_key_merges_variants():
    base = name_key("Fresh Fruits GmbH")
    for variant in ["fresh fruits", "FRESH  FRUITS GmbH ", "Fresh Fruits c.o.", "Fresh Fruits GmbH c.o."]:
        assert name_key(variant) == base
    assert name_key("Cafe\u0301 Verde") == name_key("Caf\u00e9 verde")
    assert name_key("Fresh Fruits") != name_key("Fresh Veggies")


def test_long_chain_is_one_component(spark):
    # Each id meets the next only, in an order that hides the smallest one at the end.
    chain = [1, *range(500, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = connected_components(spark.createDataFrame([(v,) for v in chain], "v long"), edges)
    assert {r.component for r in found.collect()} == {1}


def test_names_without_letters_stay_apart():
    assert name_key("---") != name_key("***")

