"""Score document quality with random-indexing word vectors and a small neural network.

Tokens are runs of letters, of digits or of other signs. A token's hash gives
its row among ``ROWS`` word vectors and a sparse random index vector. A word's
vector is the sum of the index vectors of its neighbours over the whole corpus.
A document is pooled to the mean and the spread of its token vectors and of the
steps from each token to the next, and a two-layer network trained on labelled documents turns that into a score, with a
temperature fitted on documents set aside, so that scores are probabilities.

Documents without tokens (null, empty) pool to zeros and get the score that
the network gives those. Without labels of both kinds, every score is the
smoothed share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import lookup, read_table
from orderlens.llm.text_arrays import BYTE_VALUES, running_hash, span_hash, text_blocks
from orderlens.session import stored

ROWS = 1 << 13
DIMENSIONS = 32
# Non-zero entries of an index vector.
INDEX_ENTRIES = 4
# Mean and spread of the token vectors, and spread of the steps between them.
FEATURES = 3 * DIMENSIONS
# Tokens whose vectors are in memory at once.
TOKENS = 1 << 13
# The network is fitted on about so many labelled documents, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7

# Byte classes: 0 white space, 1 letters and non-ASCII, 2 digits, 3 other signs.
KINDS = np.full(256, 3, np.uint8)
KINDS[[32, *range(9, 14)]] = 0
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2

_random = np.random.default_rng(11)
INDEX_PLACES = _random.integers(0, DIMENSIONS, (ROWS, INDEX_ENTRIES))
INDEX_SIGNS = _random.choice([-1.0, 1.0], (ROWS, INDEX_ENTRIES))


def token_rows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word-vector row of every token, and the text (row of the block) that it stands in."""
    kind = KINDS[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    at = np.flatnonzero(edge)
    words = np.flatnonzero(kind[at[:-1]]) if len(data) else np.zeros(0, np.int64)
    starts, ends = at[words], at[words + 1]
    rows = span_hash(running_hash(BYTE_VALUES[data]), starts, ends) % np.uint64(ROWS)
    return rows.astype(np.int64), np.searchsorted(bounds, starts, "right") - 1


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit word vectors (``ROWS`` x ``DIMENSIONS``) from the neighbours of every token of every document."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * DIMENSIONS)
        for batch in batches:
            for *_, data, bounds in text_blocks(batch.column(0)):
                rows, text = token_rows(data, bounds)
                same = text[1:] == text[:-1]
                left, right = rows[:-1][same], rows[1:][same]
                for word, near in ((left, right), (right, left)):
                    for k in range(INDEX_ENTRIES):
                        flat = word * DIMENSIONS + INDEX_PLACES[near, k]
                        total += np.bincount(flat, INDEX_SIGNS[near, k], ROWS * DIMENSIONS)
        table = total.reshape(ROWS, DIMENSIONS)
        seen = np.flatnonzero(table.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in table[seen].T)], ["word", *names])

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(per_task, ", ".join(["word long", *(f"{n} double" for n in names)]))
    sums = parts.groupBy("word").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    vectors = np.zeros((ROWS, DIMENSIONS))
    vectors[sums["word"].to_numpy(np.int64)] = sums[names].to_numpy()
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(vectors: np.ndarray, rows: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Features of each text from its tokens' rows; ``text`` is sorted."""
    sums = np.zeros((texts, FEATURES))
    for at in range(0, len(rows), TOKENS):
        tokens, own = vectors[rows[at : at + TOKENS + 1]], text[at : at + TOKENS + 1]
        steps = np.diff(tokens, axis=0, append=tokens[-1:]) * (own == np.append(own[1:], -1))[:, None]
        tokens, steps, own = tokens[:TOKENS], steps[:TOKENS], own[:TOKENS]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        for k, part in enumerate((tokens, tokens**2, steps**2)):
            sums[own[first], k * DIMENSIONS : (k + 1) * DIMENSIONS] += np.add.reduceat(part, first, axis=0)
    counts = np.maximum(np.bincount(text, minlength=texts), 1)
    mean, square, step = np.hsplit(sums / counts[:, None], 3)
    return np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), np.sqrt(step)])


def pooled(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features`` (``FEATURES`` numbers) of every document."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, bounds in text_blocks(batch.column(1)):
                rows, text = token_rows(data, bounds)
                flat = _pool(vectors, rows, text, stop - first).astype(np.float32).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, FEATURES, np.int32), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], lists], ["doc_id", "features"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {kind}, features array<float>")


@dataclass
class Network:
    """Standardisation, two layers and the temperature that divides the output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, batch: int = 128, decay: float = 3e-3) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the rest."""
    width, random = x.shape[1], np.random.default_rng(5)
    if not 0 < y.sum() < len(y):
        share = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden), np.array(share)])
    order = random.permutation(len(y))
    aside, train = order[: len(y) // 5], order[len(y) // 5 :]
    layers = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.array(0.0)]
    net = Network(x[train].mean(0), x[train].std(0) + 1e-6, layers)
    z = (x - net.centre) / net.scale
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        random.shuffle(train)
        for rows in np.array_split(train, -(-len(train) // batch)):
            w1, b1, w2, b2 = net.layers
            h = np.tanh(z[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - h**2)
            slopes = [z[rows].T @ back + decay * w1, back.sum(0), h.T @ error + decay * w2, error.sum()]
            step += 1
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g**2
                net.layers[i] = net.layers[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        logits = net.logits(x[aside])

        def loss(t: float) -> float:
            return np.logaddexp(0, np.where(y[aside] == 1, -logits, logits) / t).mean()

        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (chance of a good label) of every document.

    Only the texts enter a score. ``labels`` has ``doc_id`` and ``quality``
    (0 or 1); other values, null ids and held-out documents teach nothing.
    """
    features = stored(pooled(documents, word_vectors(documents)), "pooled-documents")
    taught = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = min(1.0, training_rows / max(1, taught.count()))
    chosen = taught.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = features.join(lookup(chosen), "doc_id").orderBy("doc_id", "quality").toPandas()
    x = np.array(sample["features"].tolist(), np.float64).reshape(len(sample), FEATURES)
    net = fit_network(x, sample["quality"].to_numpy(np.float64))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.scores(rows))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = features.mapInArrow(per_batch, f"doc_id {kind}, score double")
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scored = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
