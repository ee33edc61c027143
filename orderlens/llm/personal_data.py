"""Find e-mail addresses, IP addresses, card and phone numbers in documents.

Fixed patterns find the regular forms. A linear-chain conditional random field
over word shapes, trained on a small labelled table, adds the forms that the
patterns miss, such as phone numbers without a country code. It reads every
stretch of text around a digit, an ``@`` or a written "(at)", which all four
kinds contain, and tags the tokens there; Viterbi decoding runs over batches of
stretches. A tagged span is added if it passes its kind's check (number of digits,
Luhn sum, byte values) and overlaps no span of the patterns.

Positions count code points, ends are exclusive. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.personal_data_examples import EXAMPLES
from orderlens.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
# Tags: 0 outside, then begin and inside of each kind.
TAGS = 1 + 2 * len(KINDS)
FEATURE_ROWS = 1 << 12
# Characters read around a digit or at-sign, and stretches decoded together.
CONTEXT = 48
BATCH = 512

Span = tuple[str, int, int]

LOCAL_SIGNS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits unless the run's start matched, so looking back changes nothing.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANCHOR = re.compile(r"[0-9@]+|[(\[]at[)\]]")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
DIGITS = re.compile(r"[0-9]+")


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """The check that a match of ``kind`` must pass."""
    if kind == "ip":
        parts = DIGITS.findall(text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "email":
        return True
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start."""
    found = list(_emails(text))
    for kind, pattern in (("ip", ADDRESS), ("card", CARD), ("phone", PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` around anything that personal data contains, cut at white space where possible."""
    start = end = -1
    for m in ANCHOR.finditer(text):
        if start >= 0 and m.start() - CONTEXT <= end:
            end = m.end() + CONTEXT
            continue
        if start >= 0:
            yield start, min(end, len(text))
        cut = text.find(" ", max(0, m.start() - CONTEXT), m.start())
        start, end = (cut + 1 if cut >= 0 and m.start() > CONTEXT else max(0, m.start() - CONTEXT)), m.end() + CONTEXT
    if start >= 0:
        yield start, min(end, len(text))


def shape(token: str) -> str:
    """Word shape: kind of signs and, for digits, their number."""
    if token[0] in "0123456789":
        return f"9{min(len(token), 20)}"
    return ("X" if token[0].isupper() else "x") + str(min(len(token), 4)) if token[0].isalpha() else token


def feature_rows(text: str, tokens: list[tuple[int, int]]) -> np.ndarray:
    """Hashed features of each token: shapes of itself and its neighbours, gaps, and the word itself."""
    words = [text[a:b] for a, b in tokens]
    shapes = ["^", "^", *map(shape, words), "$", "$"]
    gaps = [*(str(min(2, b[0] - a[1])) for a, b in zip(tokens, tokens[1:])), "$"]
    before = ["^", *gaps]
    rows = []
    for i, word in enumerate(words):
        s = shapes[i : i + 5]
        parts = (f"0{s[2]}", f"1{s[1]}{before[i]}{s[2]}", f"2{s[2]}{gaps[i]}{s[3]}", f"3{s[0]} {s[1]}", f"4{s[3]} {s[4]}", f"5{word.lower()[:12]}", f"6{s[1]} {s[2]} {s[3]}")
        rows.append([crc32(p.encode()) % FEATURE_ROWS for p in parts])
    return np.array(rows, np.int64).reshape(len(words), 7)


class Tagger:
    """Linear-chain conditional random field: feature weights and tag transitions."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURE_ROWS, TAGS))
        self.moves = np.zeros((TAGS, TAGS))

    def fit(self, lines: Iterable[tuple[np.ndarray, np.ndarray]], epochs: int = 40, rate: float = 0.2, decay: float = 1e-3) -> Tagger:
        """Maximise the likelihood of tagged lines by AdaGrad, line by line."""
        lines, speed, move_speed = list(lines), np.full_like(self.weights, 1e-2), np.full_like(self.moves, 1e-2)
        for _ in range(epochs):
            for features, tags in lines:
                single, pairs = self._expected(features)
                single[np.arange(len(tags)), tags] -= 1
                np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
                slope = np.zeros_like(self.weights)
                np.add.at(slope, features, single[:, None, :])
                slope += decay * self.weights
                speed += slope**2
                self.weights -= rate * slope / np.sqrt(speed)
                pairs += decay * self.moves
                move_speed += pairs**2
                self.moves -= rate * pairs / np.sqrt(move_speed)
        return self

    def _expected(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each tag at each token, and expected number of each tag pair."""
        emit, n = self.weights[features].sum(1), len(features)
        forward, backward = emit.copy(), np.zeros_like(emit)
        for i in range(1, n):
            forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + self.moves, axis=0)
            j = n - 1 - i
            backward[j] = np.logaddexp.reduce(self.moves + emit[j + 1] + backward[j + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        pairs = np.zeros_like(self.moves)
        for i in range(1, n):
            pairs += np.exp(forward[i - 1][:, None] + self.moves + emit[i] + backward[i] - total)
        return np.exp(forward + backward - total), pairs

    def decode(self, lines: list[np.ndarray]) -> list[np.ndarray]:
        """Best tags of each line by Viterbi, all lines of the batch side by side, longest first."""
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        sizes = np.array([len(lines[i]) for i in order])
        steps, score = [], None
        for t in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -t, "left"))
            emit = self.weights[np.array([lines[order[k]][t] for k in range(live)])].sum(1)
            if score is None:
                score = emit
                continue
            paths = score[:live, :, None] + self.moves
            steps.append(paths.argmax(1).astype(np.int8))
            score[:live] = paths.max(1) + emit
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(lines)
        for k, i in enumerate(order):
            tags = np.zeros(sizes[k], np.int64)
            if len(tags):
                tags[-1] = score[k].argmax()
            for t in range(len(tags) - 1, 0, -1):
                tags[t - 1] = steps[t - 1][k, tags[t]]
            out[i] = tags
        return out


def tagged_lines(examples: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and tags of labelled lines (see ``EXAMPLES`` for their form)."""
    for line in examples.splitlines():
        text, marks = "", []
        for part in re.split(r"(\{\w+\|[^}]*\})", line):
            if m := re.fullmatch(r"\{(\w+)\|([^}]*)\}", part):
                marks.append((KINDS.index(m[1]), len(text), len(text) + len(m[2])))
                part = m[2]
            text += part
        tokens = [m.span() for m in TOKEN.finditer(text)]
        tags = np.zeros(len(tokens), np.int64)
        for kind, start, end in marks:
            inside = [i for i, (a, b) in enumerate(tokens) if start <= a and b <= end]
            tags[inside] = 2 + 2 * kind
            tags[inside[0]] = 1 + 2 * kind
        if len(tokens):
            yield feature_rows(text, tokens), tags


def tagged_spans(tokens: list[tuple[int, int]], tags: np.ndarray) -> Iterator[Span]:
    """Spans that the tags of one stretch mark."""
    i = 0
    while i < len(tags):
        j = i + 1
        if tags[i]:
            kind = (tags[i] - 1) // 2
            while j < len(tags) and tags[j] == 2 + 2 * kind:
                j += 1
            yield KINDS[kind], tokens[i][0], tokens[j - 1][1]
        i = j


def added_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Valid spans of each text that the tagger finds outside the ``known`` ones."""
    out: list[list[Span]] = [[] for _ in texts]
    work = ((i, a, b) for i, text in enumerate(texts) for a, b in stretches(text))
    while batch := [x for _, x in zip(range(BATCH), work)]:
        tokens = [[m.span() for m in TOKEN.finditer(texts[i], a, b)] for i, a, b in batch]
        tags = tagger.decode([feature_rows(texts[i], t) for (i, _, _), t in zip(batch, tokens)])
        for (i, _, _), own, tag in zip(batch, tokens, tags):
            for kind, a, b in tagged_spans(own, tag):
                if is_valid(kind, texts[i][a:b]) and not any(s < b and a < e for _, s, e in known[i]):
                    out[i].append((kind, a, b))
    return out


def find_personal_data(documents: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """``doc_id``, ``known`` (spans of the patterns) and ``added`` (spans of the tagger) of every document.

    A span has ``kind``, ``start`` and ``end``; each list is sorted by kind, in the order of ``KINDS``, then start.
    """
    tagger = Tagger().fit(tagged_lines(examples))
    kind = documents.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def column(found: list[list[Span]]) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in sorted(x, key=lambda s: (KINDS.index(s[0]), s[1]))] for x in found]
        return pa.array(rows, span)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            marked = [i for i, t in enumerate(texts) if ANCHOR.search(t)]
            known: list[list[Span]] = [[] for _ in texts]
            added: list[list[Span]] = [[] for _ in texts]
            for i in marked:
                known[i] = pattern_spans(texts[i])
            for i, spans in zip(marked, added_spans([texts[i] for i in marked], [known[i] for i in marked], tagger)):
                added[i] = spans
            yield pa.RecordBatch.from_arrays([batch.column(0), column(known), column(added)], ["doc_id", "known", "added"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return documents.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {kind}, known {spans}, added {spans}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pattern matches of each kind, their digest, and all spans of every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def of_kind(spans, kind):
        return F.filter(spans, lambda s: s.kind == kind)

    every = F.flatten(F.array(*[F.array_sort(of_kind(F.concat("known", "added"), k)) for k in KINDS]))
    counts = [F.size(of_kind("known", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(every).alias("spans"))
