"""Link near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint has a bit set where more than half of the document's word-shingle
hashes have it. Documents link when their fingerprints differ in at most
``radius`` bits, and a group is everything reachable over links.

Only distinct fingerprints are compared. The 64 bits are cut into ``radius + 2``
blocks; two fingerprints within the radius agree in at least two blocks, so each
fingerprint joins one bucket per pair of blocks. In a bucket 64 fingerprints
lie side by side as 64 bit planes: one word operation per plane updates 64
distances, kept in carry-save counters, and a block is abandoned once all its
distances exceed the radius. A crowded bucket is compared slice against slice, so
that no task holds more than two slices.

Null and empty texts have fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table
from orderlens.operators.components import connected_components
from orderlens.session import stored

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
LANES = 64
# Fingerprints of a bucket that are compared with each other or with another slice in one task.
SLICE_ROWS = 20_000
# Comparisons of one fingerprint with a block of 64 that are in memory at once.
COMPARISONS = 1 << 18

ONE, ALL = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            bits = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {kind}, bits long")


def block_masks(radius: int) -> list[int]:
    """Signed masks of every pair of the ``radius + 2`` blocks."""
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def within_radius(bits: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints of one bucket at most ``radius`` bits apart; ``bucket`` is sorted."""
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[first, len(bits)])
    begin, place = np.repeat(first, sizes), np.arange(len(bits)) - np.repeat(first, sizes)
    lane = (place % LANES).astype(np.uint64)
    heads = np.flatnonzero(place % LANES == 0)
    own = np.cumsum(place % LANES == 0) - 1
    planes = [np.bitwise_or.reduceat(((bits >> np.uint64(b)) & ONE) << lane, heads) for b in range(64)]
    filled = np.bitwise_or.reduceat(ONE << lane, heads)

    blocks = np.repeat(-(-sizes // LANES), sizes) - place // LANES  # from its own block to the bucket's last
    blocks[np.repeat(sizes == 1, sizes)] = 0
    upto = np.cumsum(blocks)
    at = 0
    while at < len(bits):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + COMPARISONS, "right")))
        n = blocks[at:stop]
        query = np.repeat(np.arange(at, stop), n)
        block = own[query] + np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
        near = _near(bits[query], planes, block, filled, radius)
        row, word = np.flatnonzero(near), near[near != 0]
        lanes = np.unpackbits(word.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        r, k = np.nonzero(lanes)
        left, right = query[row[r]], heads[block[row[r]]] + k
        keep = left < right
        yield left[keep], right[keep]
        at = stop


def _near(query: np.ndarray, planes: list[np.ndarray], block: np.ndarray, filled: np.ndarray, radius: int) -> np.ndarray:
    """For each row the lanes of its block within ``radius`` of its query."""
    out = np.zeros(len(query), np.uint64)
    rows = np.arange(len(query))
    digits = [np.zeros(len(query), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = ~filled[block]
    for b, plane in enumerate(planes):
        carry = plane[block] ^ (np.uint64(0) - ((query >> np.uint64(b)) & ONE))
        for d in digits:
            d ^= carry
            carry &= ~d
        over |= carry
        if b % 8 == 7:
            beyond, equal = over.copy(), np.full(len(rows), ALL)
            for k in reversed(range(len(digits))):
                if radius >> k & 1:
                    equal &= digits[k]
                else:
                    beyond |= equal & digits[k]
                    equal &= ~digits[k]
            alive = beyond != ALL
            if b == 63:
                out[rows] = ~beyond
            elif not alive.all():
                rows, query, block, over = rows[alive], query[alive], block[alive], over[alive]
                digits = [d[alive] for d in digits]
    return out


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions one label, the smallest position reachable; ``labels`` changes in place."""
    while len(left):
        a, b = labels[left], labels[right]
        open_ = a != b
        if not open_.any():
            return
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that connect all fingerprints (``bits``) within ``radius``: ``src``, ``dst``.

    A bucket returns a spanning forest of its links, never all pairs.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(block_masks(radius))])
    keyed = distinct.select("bits", F.inline(keys))
    crowded = keyed.groupBy("pair", "key").count().where(F.col("count") > SLICE_ROWS)
    slices = F.coalesce(F.ceil(F.col("count") / SLICE_ROWS), F.lit(1)).cast("int")
    sliced = (
        keyed.join(crowded, ["pair", "key"], "left")
        .withColumn("own", F.pmod(F.xxhash64("bits"), slices).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
        .select("pair", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "bits")
    )
    bucket = ["pair", "key", "a", "b"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, bits in whole_groups(batches):
            labels = np.arange(len(bits))
            for left, right in within_radius(bits.view(np.uint64), group, radius):
                merge_labels(labels, left, right)
            moved = np.flatnonzero(labels != np.arange(len(bits)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[labels[moved]])], ["src", "dst"])

    sorted_ = sliced.repartition(*bucket).sortWithinPartitions(*bucket)
    return sorted_.select(F.xxhash64(*bucket).alias("bucket"), "bits").mapInArrow(links, "src long, dst long").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Columns (group, value) of sorted batches, cut so that no group is split."""
    group, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        group = np.r_[group, batch.column(0).to_numpy()]
        value = np.r_[value, batch.column(1).to_numpy()]
        if len(group) and group[0] != group[-1]:
            cut = int(np.flatnonzero(group != group[-1])[-1]) + 1
            yield group[:cut], value[:cut]
            group, value = group[cut:], value[cut:]
    if len(group):
        yield group, value


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` (smallest ``doc_id`` reachable over links) of every document.

    Repeated rows share a fingerprint and so a component. Documents without id
    keep their row; they link others but never name a component that has an id.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(distinct.select(F.col("bits").alias("v")), fingerprint_links(distinct, radius))
    of_bits = distinct.join(labels, distinct["bits"] == labels["v"]).select("bits", "first_id", "component")
    smallest = of_bits.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(of_bits.join(smallest, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
