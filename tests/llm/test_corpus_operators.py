"""Corpus operators against brute force on small made-up texts, odd rows included.

Personal data, URLs and texts here are invented for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import byte_repeats, decontamination, embedding_groups, mixing, personal_data, quality, repeats, sharding, simhash, url_filter, word_repeats
from orderlens.llm.text_arrays import running_hash, span_hash
from orderlens.llm.url_examples import labelled_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts, sources=("a",)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    """Sentences over few words, so that passages repeat; copies, edits, odd white space, periodic and empty texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "ß", "Ab", "ab"]
    base = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(30)]
    mixed = [b[: len(b) // 2] + "\n" + rng.choice(base) for b in base]
    return [*base, *mixed, base[3], base[3], None, "", " \t", "Te " * 200, "x" * 350, base[5].replace(" ", "\n"), base[7].upper()]


def _removed(units, window, seen):
    drop = [False] * len(units)
    for i in range(len(units) - window + 1):
        key = tuple(units[i : i + window])
        if key in seen:
            drop[i : i + window] = [True] * window
        seen.add(key)
    return [u for u, d in zip(units, drop) if not d]


def test_repeated_words(spark, texts):
    seen = set()
    expected = {i: " ".join(_removed(re.findall(r"[^ \t-\r]+", t or ""), 20, seen)) for i, t in enumerate(texts)}
    assert {r.doc_id: r.kept for r in word_repeats.remove_repeated_words(_docs(spark, texts)).collect()} == expected


def test_repeated_bytes(spark, texts):
    seen = set()
    expected = {i: bytes(_removed((t or "").encode(), 100, seen)) for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.kept) for r in byte_repeats.remove_repeated_bytes(_docs(spark, texts)).collect()} == expected


@pytest.mark.parametrize("limit", [0, 300, 1 << 20])
def test_copies_of_pieces_are_sent_once_while_remembered(limit):
    sent = repeats.Sent(limit)
    pieces = [bytes([65 + i % 5]) * 100 for i in range(40)]
    got = [p for part in (pieces[:7], pieces[7:]) for p in sent.without_copies(part)]
    assert all(g in (p, None) for g, p in zip(got, pieces)) and got[:5] == pieces[:5]
    assert got[5:].count(None) == (35 if limit > 1000 else 0)


def test_passage_in_most_documents_is_removed_from_all_but_the_first(spark):
    rng = random.Random(12)
    passage = " ".join(f"p{rng.random()}" for _ in range(60))
    texts = [f"{i} {passage} {i * 7} {passage}" if i % 3 else f"own {rng.random()}" for i in range(1, 400)]
    docs = _docs(spark, texts).repartition(7)
    seen = set()
    expected = {i: " ".join(_removed(t.split(), 20, seen)) for i, t in enumerate(texts)}
    assert {r.doc_id: r.kept for r in word_repeats.remove_repeated_words(docs).collect()} == expected
    seen = set()
    expected = {i: bytes(_removed(t.encode(), 100, seen)) for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.kept) for r in byte_repeats.remove_repeated_bytes(docs).collect()} == expected


def test_one_copy_of_a_text_stays_when_rows_repeat_or_have_no_id(spark):
    rng = random.Random(13)
    one, two, three, four = (" ".join(f"q{rng.random()}" for _ in range(30)) for _ in range(4))
    rows = [(1, one), (1, one), (1, one), (2, two), (2, three), (3, three), (None, four), (None, four), (4, four), (5, "short"), (5, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = sorted([(1, one), (1, ""), (1, ""), (2, two), (2, three), (3, ""), (None, four), (None, ""), (4, ""), (5, "short"), (5, "short")], key=str)
    assert sorted([(r.doc_id, r.kept) for r in word_repeats.remove_repeated_words(docs).collect()], key=str) == expected
    assert sorted([(r.doc_id, bytes(r.kept).decode()) for r in byte_repeats.remove_repeated_bytes(docs).collect()], key=str) == expected


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    at, group = np.arange(380), np.sort(rng.integers(0, 5, 380))
    order = byte_repeats.Suffixes(data, 20).order(at, group)
    assert order.tolist() == sorted(range(380), key=lambda i: (group[i], data[at[i] : at[i] + 20].tobytes(), i))


def test_runs_of_windows_with_one_minimiser():
    rng = np.random.default_rng(5)
    texts = [bytes(rng.integers(97, 100, n).astype(np.uint8)) for n in (0, 40, 9, 10, 0, 0, 25, 3, 60, 0)]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    expected = []
    for i, text in enumerate(texts):
        values = byte_repeats.BYTE_VALUES[np.frombuffer(text, np.uint8)]
        hashes = [int(span_hash(running_hash(values), np.array([k]), np.array([k + 4]))[0]) for k in range(len(text) - 3)]
        least = [min(range(k, k + 7), key=lambda j: (hashes[j] >> 32, j)) for k in range(len(text) - 9)]
        for place, run in itertools.groupby(range(len(least)), key=least.__getitem__):
            run = list(run)
            expected.append((hashes[place], i, bounds[i] + run[0], len(run)))
    runs = repeats.window_runs(byte_repeats.byte_units(data, bounds), 10, 4)
    assert list(zip(runs.keys.tolist(), runs.text.tolist(), runs.first.tolist(), runs.count.tolist())) == expected


def test_windows_that_soon_differ_are_not_compared(monkeypatch):
    agree, compared = byte_repeats.Suffixes.agree, []
    monkeypatch.setattr(byte_repeats.Suffixes, "agree", lambda self, a, b: compared.append(len(a)) or agree(self, a, b))
    pieces = [b"the same beginning, then " + bytes([65 + i]) * 90 for i in range(9)]
    keys, counts = np.zeros(11, np.int64), np.full(11, 16)
    assert not byte_repeats.repeated_windows(keys[:9], pieces, counts[:9]).any() and not compared
    # A copy of a piece, and a piece that shares its last ten windows with an earlier one.
    got = byte_repeats.repeated_windows(keys, [*pieces, pieces[3], b"??????" + pieces[5][6:]], counts)
    assert [r.tolist() for r in np.split(got, 11)[9:]] == [[True] * 16, [False] * 6 + [True] * 10] and not got[:144].any()
    assert [x.tolist() for x in repeats.repeated_runs(got, counts)] == [[9, 10], [0, 6], [16, 10]]


def test_simhash_groups(spark, texts):
    def bits(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (marks[i], group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("radius", [1, 4, 7])
def test_bit_sliced_comparison(radius):
    rng = np.random.default_rng(radius)
    bits = rng.integers(0, 1 << 63, 8, np.int64).astype(np.uint64)[rng.integers(0, 8, 300)]
    for _ in range(5):
        bits ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    bucket = np.sort(rng.integers(0, 4, 300))
    got = {(int(i), int(j)) for a, b in simhash.within_radius(bits, bucket, radius) for i, j in zip(a, b)}
    near = {(i, j) for i in range(300) for j in range(i + 1, 300) if bucket[i] == bucket[j] and int(bits[i] ^ bits[j]).bit_count() <= radius}
    assert got == near


def test_benchmark_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (2, "Short, item!"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    texts = ["x ONE two, three four five six seven eight nine ten y", "short item short ITEM", "one two three", None, "", "two one three four five six seven eight nine ten", "(" + item + ")"]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.near_items) for r in decontamination.find_passages(_docs(spark, texts), bench).collect()}
    assert got == {0: (12, 10, ["1"], 1), 1: (4, 4, ["2"], 1), 2: (3, 0, [], 0), 3: (0, 0, [], 0), 4: (0, 0, [], 0), 5: (10, 0, [], 1), 6: (11, 11, ["1"], 1)}
    assert decontamination.find_passages(_docs(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0


def _passages(words, items, window, slack):
    """Words inside exact windows, items with one, and the number of items with a near one whose rarest word is in its place."""
    hit, exact, near = set(), set(), set()
    for name, (item, rarity) in items.items():
        size = min(window, len(item))
        for start in range(len(item) - size + 1 if item else 0):
            part = item[start : start + size]
            anchor = min(range(size), key=lambda i: (rarity[part[i]], i))
            for begin in range(-anchor, len(words) - anchor):
                if begin >= 0 and words[begin : begin + size] == part:
                    hit.update(range(begin, begin + size))
                    exact.add(name)
                if words[begin + anchor] == part[anchor] and all(
                    w in words[max(0, begin + i - slack) : max(0, begin + i + slack + 1)] for i, w in enumerate(part)
                ):
                    near.add(name)
    return len(words), len(hit), sorted(exact), len(near)


@pytest.mark.parametrize("window, slack", [(10, 2), (4, 0), (3, 20)])
def test_benchmark_passages_against_brute_force(spark, window, slack):
    rng = random.Random(window)
    vocabulary = ["a", "B", "b", "É", "é", "\u212a", "k", *(f"w{i}" for i in range(40))]
    bench = [" ".join(rng.choices(vocabulary, k=k)) for k in (0, 1, 2, 9, 10, 11, 30, 60)]
    texts = [None, "", "..."]
    for _ in range(60):
        before, item, after = rng.choices(vocabulary, k=rng.randint(0, 30)), rng.choice(bench).split(), rng.choices(vocabulary, k=rng.randint(0, 9))
        if len(item) > 1 and rng.random() < 0.5:
            i = rng.randrange(len(item) - 1)
            item[i], item[i + 1] = item[i + 1], item[i]
        texts.append(rng.choice([" ", ", ", "\n("]).join(before + item[rng.randint(0, 5) :] + after + item))

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    rarity = Counter(w for t in texts for w in split(t))
    items = {str(i): (split(b), rarity) for i, b in enumerate(bench)}
    expected = {i: _passages(split(t), items, window, slack) for i, t in enumerate(texts)}
    found = decontamination.find_passages(_docs(spark, texts), spark.createDataFrame(list(enumerate(bench)), "item_id long, text string"), window, slack)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.near_items) for r in found.collect()}
    assert got == expected


def test_personal_data(spark):
    texts = ["mail a.b+c@d.org, ip 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "é +1 (017) 555-7713!", "Call me on 0171 555 0177 today.", None, "", "version 2.0.1 of 2019"]
    found = personal_data.find_personal_data(_docs(spark, texts)).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.known] for r in found}
    assert spans == {0: [("email", "a.b+c@d.org"), ("ip", "10.0.0.25")], 1: [("card", "4111 1111 1111 1111")], 2: [("phone", "+1 (017) 555-7713")], 3: [], 4: [], 5: [], 6: []}
    added = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.added] for r in found if r.added}
    assert added == {3: ["0171 555 0177"]}


def test_url_rules(spark):
    urls = {1: None, 2: "x.com/en/", 3: "http://A.Example.com/en/1?x", 4: "a://www.example.com/en/", 5: "http://example.com/en", 6: "http://xnet/es/", 7: "http://b.net/es/#y", 8: "http://example.com"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_pages(pages).collect()}
    assert got == {
        1: ("", "", None), 2: ("", "", None), 3: ("a.example.com", "/en/1", "example.com/en/"), 4: ("www.example.com", "/en/", "www.example.com/en/"),
        5: ("example.com", "/en", "com/"), 6: ("xnet", "/es/", None), 7: ("b.net", "/es/", "net/es/"), 8: ("example.com", "", None),
    }
    assert url_filter.filter_pages(pages.limit(0)).count() == 0


def test_url_trees_learn_lexical_features(spark):
    rng = random.Random(8)
    rows = [(i, f"http://s{i}.org/{'/'.join(str(rng.random())[2:] for _ in range(4)) if i % 2 else 'news'}") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labelled = pages.where("page_id < 300").withColumn("verdict", F.when(F.col("page_id") % 2 == 1, "block").otherwise("allow"))
    judged = url_filter.filter_pages(pages.where("page_id >= 300"), rules=(), labelled=labelled).collect()
    assert np.mean([(r.verdict == "block") == (r.page_id % 2 == 1) for r in judged]) > 0.95


def test_url_trees_judge_examples_they_have_not_seen(spark):
    rows = [(i, url, verdict) for i, (url, verdict) in enumerate(labelled_urls())]
    examples = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    right = 0
    for fold in range(3):
        taught, unseen = examples.where(F.col("page_id") % 3 != fold), examples.where(F.col("page_id") % 3 == fold)
        judged = url_filter.filter_pages(unseen, rules=(), labelled=taught).collect()
        right += sum(r.verdict == rows[r.page_id][2] for r in judged)
    assert right / len(rows) >= 0.9


def test_quality_of_held_out_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "on", "mats"]) + ("%%%" if i % 3 == 0 else "") for _ in range(30)) for i in range(300)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), None) for i in range(300)], "doc_id long, quality int, toxic int")
    rows = quality.quality_scores(_docs(spark, texts), labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in rows if r.held_out and r.doc_id < 300]) > 0.95
    assert quality.quality_scores(_docs(spark, texts), labels.limit(0)).select("score").distinct().count() == 1


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, "c": 1.7, None: 0.01}, {"a": 0.6999, "b": 0.3, "c": 0.0001}])
def test_mix_stays_within_a_block_of_the_weights(weights):
    slots = 10_000
    plan, done = mixing.plan_period(mixing.shares(weights, slots)), dict.fromkeys(weights, 0)
    assert len(plan) == slots
    quota, total = mixing.shares(weights, slots), sum(weights.values())
    for source, _, release, deadline, slot in plan:
        done[source] += 1
        assert release <= slot < deadline
        assert all(abs(n - (slot + 1) * quota[s] / slots) < 1 for s, n in done.items())
    assert all(abs(n - slots * weights[s] / total) < 1 for s, n in done.items())


def test_rare_source_gets_its_weight_in_a_mix(spark):
    docs = _docs(spark, ["t"] * 30_000, ["a"] * 99 + ["rare"])
    mixed = mixing.mix_sources(docs, {"a": 0.9999, "rare": 0.0001}, block_rows=1)
    slots = sorted(r.mix_slot for r in mixed.where("source = 'rare'").collect())
    assert len(slots) == 300 and all(i * 10_000 <= s < (i + 1) * 10_000 for i, s in enumerate(slots))


def test_mix_keeps_every_row(spark):
    docs = _docs(spark, ["t"] * 700, ["a", "a", "b", None])
    docs = docs.unionByName(docs.limit(3))
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 1, None: 2}, block_rows=4)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in docs.collect())
    assert mixed.select("mix_position").distinct().count() == 703
    first = [r.source for r in mixed.orderBy("mix_position").limit(160).collect()]
    assert abs(first.count(None) - 80) <= 8 and abs(first.count("b") - 40) <= 8
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(1)
    docs = _docs(spark, ["copy" * 20] * 900 + [str(i) * rng.randint(0, 40) for i in range(2000)] + [None, ""])
    rows = sharding.assign_shards(docs, *sharding.text_keys(), 4).collect()
    sizes, slots = [0] * 4, [[] for _ in range(4)]
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert len(rows) == 2902 and min(sizes) > 0.95 * max(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.assign_shards(docs.limit(0), *sharding.text_keys(), 4).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 500)] + rng.normal(scale=0.12, size=(500, 16))
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (501, None, 0), (502, [0.0] * 16, 0), (503, [float("nan")] * 16, 0), (504, rows[0][1], None), (505, [None] * 16, 1), (506, [1.0, 2.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:501]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:501]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.arange(501)
    for _ in range(50):
        group = np.where(near, group, 501).min(1)
    assert sum(got[i][0] for i in range(501)) >= 0.9 * (near.sum() - 501)
    assert np.mean([got[i] == (near[i].sum() - 1, group[i]) for i in range(501)]) > 0.95
    assert all(got[i] == (0, i) for i in range(501, 507))


@pytest.mark.parametrize("shard_rows", [40, 300])
def test_embedding_links_across_many_shards(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(embedding_groups, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(5)
    one, off = rng.normal(size=(2, 800, 16))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off -= (off * one).sum(1, keepdims=True) * one
    off /= np.linalg.norm(off, axis=1, keepdims=True)
    vectors = np.r_[one, 0.981 * one + np.sqrt(1 - 0.981**2) * off].astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    assert links.min() == 1
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id % 800) for r in embedding_groups.near_vectors(rows).collect()}
    assert [i for i in range(1600) if got[i][0] != links[i]] == []
    assert all(got[i][1] == got[i + 800][1] for i in range(800))


def test_pipeline_on_odd_table(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert set(docs.columns) | {"shard", "slot"} == set(result.columns)
    assert 0 < result.count() == result.select("doc_id").distinct().count() < docs.count()


# Names that the operators use for columns of their own.
CLASHING = ["of", "key", "keys", "n", "bits", "part", "row", "count", "component", "component_id", "shard", "slot", "shard_key", "shard_size", "shard_range"]
CLASHING += ["document", "mix_part", "mix_number", "mix_slot", "mix_source", "found_in", "items", "candidates", "features", "score", "place", "term"]


def _places(df):
    return df.select("doc_id", "mix_position")


DOCUMENT_OPERATORS = {
    "personal_data": lambda docs, labels, bench: personal_data.find_personal_data(docs),
    "repeated_bytes": lambda docs, labels, bench: byte_repeats.remove_repeated_bytes(docs),
    "repeated_words": lambda docs, labels, bench: word_repeats.remove_repeated_words(docs),
    "source_mix": lambda docs, labels, bench: _places(mixing.mix_sources(docs)),
    "shards": lambda docs, labels, bench: sharding.assign_shards(docs, *sharding.text_keys()).select("doc_id", "shard", "slot"),
    "simhash": lambda docs, labels, bench: simhash.near_duplicates(docs),
    "quality": lambda docs, labels, bench: quality.quality_scores(docs, labels).select("doc_id", F.round("score", 6)),
    "benchmark": lambda docs, labels, bench: decontamination.find_passages(docs, bench),
}


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS)
def test_odd_tables(spark, name):
    """Null ids, sources and texts, repeated rows, a very long text, clashing columns, and no rows at all."""
    operator = DOCUMENT_OPERATORS[name]
    labels = spark.createDataFrame([(i, i % 2, i) for i in range(40)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, n int")
    bench = spark.createDataFrame([(1, "w1 w2 w3", 0), (None, "w5 w6", 0), (3, None, 0)], "item_id long, text string, words int")
    long_text = " ".join(f"w{i % 5000} 5@{i}" for i in range(60_000))
    rows = [(i, f"w{i} w{i + 1} w{i + 2} +44 20 7946 0{i:03}", "en", "a" if i % 3 else None, i) for i in range(40)]
    rows += [(40, long_text, None, "b", None), (41, None, None, None, None), (42, "", "", "", 0), rows[4], rows[4], (None, "w1 w2 w3", "en", "a", 8)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    plain = operator(docs, labels, bench).collect()
    assert sorted(str(r.doc_id) for r in plain) == sorted(str(r[0]) for r in rows)
    clashing = docs.withColumns({c: F.lit("x") for c in CLASHING})
    assert sorted(map(repr, operator(clashing, labels, bench).collect())) == sorted(map(repr, plain))
    assert operator(docs.limit(0), labels, bench).collect() == []


def test_pipeline_with_repeated_rows_and_clashing_columns(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(i, " ".join(f"v{rng.randint(0, 10**6)}" for _ in range(30)), "en", "a", i) for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[7], rows[7], (99, rows[8][1], "en", "b", 0)], DOCS).withColumns({c: F.lit(1) for c in CLASHING})
    bench = spark.createDataFrame([("q", rows[9][1])], "item_id string, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    for name, table in (("documents", docs), ("benchmark", bench), ("labels", labels)):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    result = corpus_pipeline.run(spark, scratch_dir)
    assert set(result.columns) == set(docs.columns)
    assert sorted(r.doc_id for r in result.collect()) == [i for i in range(60) if i != 9]

