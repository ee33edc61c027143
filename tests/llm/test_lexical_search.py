"""Ranked search against the score written out for one document at a time. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(documents, queries, best=10):
    """(item, rank, document, score) by the definition of the score."""
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    n_documents = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in queries}:
        wanted = {t for i, text in queries if i == item for t in _terms(text)}
        scored = []
        for i, c in counts:
            length = 10 + 90 * c.total() * n_documents // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in wanted & c.keys()
            )
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "Straße", "AB", "ab", "x_y", "0"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(400)]
    texts += [texts[5]] * 40 + [None, "", "?!", "w1 " * 50_000, "ONE-two,three"]
    documents = [*enumerate(texts), (None, texts[7]), (9, texts[9])]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(150)] + [(1, "w7, W8"), (None, "one two"), (200, None), (201, "..."), (202, "absent")]
    return documents, queries


@pytest.mark.parametrize("small", [False, True])
def test_ranking_is_exact(spark, monkeypatch, tables, small):
    documents, queries = tables
    if small:
        for name, value in {"BLOCK_BYTES": 2000, "TILE_DOCUMENTS": 7, "TILE_QUERIES": 5, "TILE_TERMS": 3}.items():
            monkeypatch.setattr(lexical_search, name, value)
        queries = queries[-30:]
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3).withColumns({c: F.lit("x") for c in ("query", "score", "term", "n")})
    items = spark.createDataFrame(queries, "item_id long, text string").withColumn("block", F.lit("x"))
    got = lexical_search.rank_documents(docs, items).collect()
    assert sorted([(r.item_id, r["rank"], r.doc_id, r.score) for r in got], key=str) == ranking(documents, queries)


def test_without_documents_or_items(spark, tables):
    docs = spark.createDataFrame(tables[0][:5], "doc_id long, text string")
    items = spark.createDataFrame(tables[1][:5], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []


def test_tiles_keep_sums_exact():
    weights = np.full(9000, 40_000)
    tiles = lexical_search.cut_tiles([set(range(9000))], weights)
    assert [len(t.terms) for t in tiles] == [4096, 4096, 808]
    assert all(t.weights.sum() * lexical_search.MOST_IMPACT < 2**53 for t in tiles)


def test_benchmark_neighbours_of_whole_tables(spark, odd):
    rows = {n: [tuple(r) for r in spark.read.parquet(f"{odd}/{n}.parquet").select(c, "text").collect()] for n, c in (("documents", "doc_id"), ("benchmark", "item_id"))}
    got = lexical_search.benchmark_neighbours(spark, odd).collect()
    assert sorted([tuple(r) for r in got], key=str) == ranking(rows["documents"], rows["benchmark"])
