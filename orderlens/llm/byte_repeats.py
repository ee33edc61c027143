"""Remove every byte of a 100-byte string that also starts earlier in the corpus.

Texts that may repeat each other meet in buckets (see ``repeats``). There the suffixes at all window
starts are sorted by a mergesort that compares by hash: polynomial hashes of the texts'
prefixes give the hash of any substring, a binary search over its length finds how far two suffixes
agree, and the next byte decides. Equal windows end up side by side, the earliest first; their bytes are then compared, so that no hash
collision removes anything.

Null and empty texts, and texts shorter than a window, keep all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.repeats import Units, covered, with_repeats
from orderlens.llm.storage import read_table
from orderlens.llm.text_arrays import BASE, BYTE_VALUES, powers, running_hash

WINDOW_BYTES = 100
ANCHOR_BYTES = 24
# Suffixes that are sorted together.
SUFFIXES = 1 << 17


def byte_units(data: np.ndarray, bounds: np.ndarray) -> Units:
    """Bytes of a block of texts."""
    at = np.arange(len(data) + 1)
    return Units(BYTE_VALUES[data], bounds, at[:-1], at[1:])


class Suffixes:
    """Windows of a text, comparable by hash."""

    def __init__(self, data: np.ndarray, window: int) -> None:
        self.data, self.window = data, window
        self.running = running_hash(BYTE_VALUES[data])
        self.inverse = powers(pow(BASE, -1, 1 << 64), len(self.running))

    def begin(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of the windows at ``at``."""
        return (self.running[at + size] - self.running[at]) * self.inverse[at]

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bytes in which the windows at ``a`` and ``b`` agree, by binary search; whole windows are compared first."""
        agreed = np.full(len(a), self.window)
        other = np.flatnonzero(self.begin(a, self.window) != self.begin(b, self.window))
        a, b = a[other], b[other]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.window - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.begin(a, middle) == self.begin(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        agreed[other] = low
        return agreed

    def order(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Stable order of the windows at ``at`` within each ``group`` (sorted), by bottom-up mergesort.

        All runs of a level are merged at once: a window's new place is its own rank plus
        its rank in the neighbouring run, found by binary search. Groups of a single run are done.
        """
        order, run = np.arange(len(at)), 1
        bounds = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(at)]
        sizes = np.diff(bounds)
        while (sizes > run).any():
            wide = sizes > run
            first, last = (np.repeat(x[wide], sizes[wide]) for x in (bounds[:-1], bounds[1:]))
            place = np.arange(len(first)) - np.searchsorted(first, first, "left")
            left = place // run % 2 == 0
            low = first + (place // run + np.where(left, 1, -1)) * run
            low, high = np.minimum(low, last), np.minimum(low + run, last)
            begin, of = low.copy(), order[first + place]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                a, b = at[of[open_]], at[order[middle]]
                same = self.agree(a, b)
                end = same == self.window
                step = np.minimum(same, self.window - 1)
                before = np.where(end, ~left[open_], self.data[b + step] < self.data[a + step])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            order[first + place // (2 * run) * 2 * run + place % run + low - begin] = of
            run *= 2
        return order


def repeated_suffixes(suffixes: Suffixes, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the windows at ``at`` equal an earlier one of their (sorted) ``group``."""
    order = suffixes.order(at, group)
    a, b, window = at[order[1:]], at[order[:-1]], suffixes.window
    alike = np.flatnonzero((group[1:] == group[:-1]) & (suffixes.begin(a, window) == suffixes.begin(b, window)))
    equal = np.zeros(len(at), bool)
    span = np.arange(window)
    for low in range(0, len(alike), 1 << 13):
        part = alike[low : low + (1 << 13)]
        equal[order[1:][part]] = (suffixes.data[a[part, None] + span] == suffixes.data[b[part, None] + span]).all(1)
    return equal


def repeated_windows(keys: np.ndarray, pieces: list[bytes], counts: np.ndarray, window: int = WINDOW_BYTES) -> np.ndarray:
    """For all windows of all pieces, whether an earlier piece of the bucket has the window."""
    bucket = np.cumsum(np.r_[False, keys[1:] != keys[:-1]][: len(keys)])
    # A copy of an earlier piece repeats all its windows, and a piece alone in its bucket none.
    copy, seen, last = np.zeros(len(pieces), bool), set(), -1
    for i, (key, piece) in enumerate(zip(bucket.tolist(), pieces)):
        if key != last:
            seen, last = set(), key
        copy[i] = piece in seen
        seen.add(piece)
    repeated = np.repeat(copy, counts)
    rivals = np.flatnonzero(~copy & (np.bincount(bucket[~copy])[bucket] > 1))
    begin, of, total = np.cumsum(counts) - counts, bucket[rivals], np.cumsum(counts[rivals])
    at = 0
    while at < len(rivals):
        enough = min(np.searchsorted(total, total[at] + SUFFIXES), len(of) - 1)
        stop = np.searchsorted(of, of[enough], "right")
        part = rivals[at:stop]
        size = counts[part]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        repeated[np.repeat(begin[part], size) + inside] = _search([pieces[i] for i in part.tolist()], size, inside, bucket[part], window)
        at = stop
    return repeated


def _search(pieces: list[bytes], size: np.ndarray, inside: np.ndarray, bucket: np.ndarray, window: int) -> np.ndarray:
    suffixes = Suffixes(np.frombuffer(b"".join(pieces), np.uint8), window)
    start = np.repeat(np.cumsum([0, *map(len, pieces[:-1])]), size) + inside
    # Equal windows also begin alike: their first half and the bucket make small groups.
    begin, bucket = suffixes.begin(start, window // 2), np.repeat(bucket, size)
    order = np.lexsort((begin, bucket))
    group = np.cumsum(np.r_[0, (np.diff(bucket[order]) != 0) | (begin[order][1:] != begin[order][:-1])])
    repeated = np.zeros(len(start), bool)
    repeated[order] = repeated_suffixes(suffixes, start[order], group)
    return repeated


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of removed bytes) and ``kept`` (remaining bytes) of every document."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def find(keys: np.ndarray, pieces: list[bytes], counts: np.ndarray) -> np.ndarray:
        return repeated_windows(keys, pieces, counts, window)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, repeats in zip(batch["text"], batch["repeats"]):
                text = text.as_py() or b""
                spans = covered(repeats.as_py(), window, len(text))
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)])))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    found = with_repeats(documents, byte_units, window, min(ANCHOR_BYTES, window), find)
    return found.mapInArrow(per_batch, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document, how many repeat an earlier string, in how many runs, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
