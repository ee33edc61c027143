"""Find passages that repeat an earlier passage, within and across documents.

A document is a row of units (bytes or words). Among the short runs of ``anchor`` units in a
window, the one with the smallest hash is its minimiser, so equal windows have equal
minimisers at the same place, and neighbouring windows mostly share one. Minimisers
that occur once in the corpus rule their windows out. Windows that share a repeated
minimiser travel together as one piece of text to the bucket of that minimiser, where
pieces arrive in corpus order (document id, then a hash of id and text, then position) and each window is looked for
among the earlier ones. Documents without an id come first.

Rows alike in id and text are searched once: the first of them stands for all, and every window of the others repeats it.

Each task reads its documents in order and sends equal pieces once: a later copy repeats all its windows, so only its place
travels, to a bucket of its own. A passage that fills much of the corpus thus puts a few pieces of each task into its bucket.

A minimiser holds one row per occurrence, a small part of the rows even if every document has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import neighbour_hashes, running_hash, scrambled, text_blocks


# Bytes of text that are hashed at once: few enough that their arrays stay in a processor's cache.
HASHED_BYTES = 1 << 18
# Bytes of pieces that a task remembers to spot copies; it then forgets them and sends the next copy of each again.
REMEMBERED_BYTES = 1 << 25
# Windows of a row that repeats another one: more than any text has.
ALL_WINDOWS = 1 << 40


@dataclass
class Units:
    """Units of a block of texts: a hash value each, bounds of each text in units, and byte spans of the units."""

    values: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class Runs:
    """Neighbouring windows with one minimiser: its hash, the text they are in, first window and number of windows."""

    keys: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray


def first_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` neighbouring hashes (by upper half), the leftmost of equals."""
    best = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[: len(best) - (width - reach)], best[width - reach :])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def window_runs(units: Units, window: int, anchor: int) -> Runs:
    """All windows of every text, grouped by minimiser."""
    n = len(units.values)
    if n < window:
        return Runs(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)))
    hashes = neighbour_hashes(running_hash(units.values), anchor)
    place = first_minimum(hashes, window - anchor + 1)
    # A run ends where the minimiser changes, or with the last window of its text.
    new = np.r_[True, place[1:] != place[:-1]]
    new[units.bounds[units.bounds < len(new)]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(units.bounds, first, "right") - 1
    count = np.minimum(np.r_[first[1:], len(new)], units.bounds[text + 1] - window + 1) - first
    some = count > 0
    first, text, count = first[some], text[some], count[some]
    return Runs(hashes[place[first]], text, first, count)


class Sent:
    """Pieces of text that a task has sent."""

    def __init__(self, limit: int = REMEMBERED_BYTES) -> None:
        self.limit, self.size, self.pieces = limit, 0, set()

    def without_copies(self, pieces: list[bytes]) -> list[bytes | None]:
        """``pieces`` with None for each that was sent before."""
        out: list[bytes | None] = []
        for piece in pieces:
            if piece in self.pieces:
                out.append(None)
                continue
            if self.size > self.limit:
                self.size, self.pieces = 0, set()
            self.pieces.add(piece)
            self.size += len(piece)
            out.append(piece)
        return out


#: Given buckets, pieces of text in order of (bucket, document, position) and each piece's number of windows,
#: tells of every window of every piece, in this order, whether it repeats an earlier one of its bucket.
FindRepeats = Callable[[np.ndarray, list[bytes], np.ndarray], np.ndarray]


def repeated_runs(repeated: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``repeated`` windows, none beyond its piece of ``counts`` windows: the piece, first window in it, and number."""
    end = np.cumsum(counts)
    begin = end - counts
    first, last = repeated.copy(), repeated.copy()
    first[1:] &= ~repeated[:-1]
    last[:-1] &= ~repeated[1:]
    first[begin], last[end - 1] = repeated[begin], repeated[end - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    piece = np.searchsorted(end, starts, "right")
    return piece, starts - begin[piece], ends - starts


def with_repeats(documents: DataFrame, read_units: Callable[[np.ndarray, np.ndarray], Units], window: int, anchor: int, find: FindRepeats) -> DataFrame:
    """``doc_id``, ``text`` (binary) and ``repeats`` of every document.

    ``repeats`` lists runs of windows (``first`` window, ``count``), null if there are none, whose content also starts earlier in the
    corpus; a run may reach beyond the end of the text. Rows without text have no windows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    docs = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    # Counts rows alike in id and text from 1.
    copy_number = F.count(F.lit(1)).over(Window.partitionBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, 0))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, bounds in text_blocks(batch["text"], HASHED_BYTES):
                runs = window_runs(read_units(data, bounds), window, anchor)
                # Two rows tell that a minimiser repeats; a text that has it more often adds no more.
                order = np.lexsort((runs.keys, runs.text))
                keys, text = runs.keys[order], runs.text[order]
                third = np.r_[False, False, (keys[2:] == keys[:-2]) & (text[2:] == text[:-2])][: len(keys)]
                rows = batch["row"][first:stop].take(pa.array(text[~third]))
                yield pa.RecordBatch.from_arrays([pa.array(keys[~third].view(np.int64)), rows], ["key", "row"])

    found = docs.select("text", "row").mapInArrow(anchors, "key long, row long")
    found = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where(F.col("n") > 1)
    keys = found.groupBy(F.col("row").alias("of")).agg(F.collect_set("key").alias("keys"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = Sent()
        for batch in batches:
            batch = batch.filter(batch["keys"].is_valid())
            for low, stop, data, bounds in text_blocks(batch["text"], HASHED_BYTES):
                units = read_units(data, bounds)
                runs, wanted = window_runs(units, window, anchor), batch["keys"][low:stop]
                sizes = np.array([len(x) for x in wanted], np.int64)
                wanted = wanted.flatten().to_numpy().view(np.uint64)
                mark = scrambled(np.arange(stop - low, dtype=np.uint64) + np.uint64(1))
                keep = np.flatnonzero(np.isin(runs.keys ^ mark[runs.text], wanted ^ np.repeat(mark, sizes)))
                keys, first, text, count = runs.keys[keep], runs.first[keep], runs.text[keep], runs.count[keep]
                begin, end = units.starts[first], units.ends[first + count + window - 2]
                raw = data.tobytes()
                found = sent.without_copies([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())])
                # Neighbouring copies become one row.
                copy = np.array([p is None for p in found], bool)
                joined = np.r_[False, copy[1:] & copy[:-1] & (text[1:] == text[:-1]) & (first[1:] == first[:-1] + count[:-1])][: len(copy)]
                head = np.flatnonzero(~joined)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[head].view(np.int64)),
                        batch["doc_id"][low:stop].take(pa.array(text[head])),
                        batch["row"][low:stop].take(pa.array(text[head])),
                        pa.array((first - units.bounds[text])[head]),
                        pa.array(np.add.reduceat(count, head) if len(head) else count),
                        pa.array([found[i] for i in head.tolist()], pa.binary()),
                    ],
                    ["key", "doc_id", "row", "first", "count", "piece"],
                )

    # Both joins of the texts deal them out alike, by row alone, so that Spark does so once.
    cut = docs.join(keys, F.col("row") == F.col("of"), "left").withColumn("copy", copy_number).where("copy = 1")
    cut = cut.select("doc_id", "row", "text", "keys").sortWithinPartitions("doc_id", "row")
    cut = cut.mapInArrow(pieces, f"key long, doc_id {kind}, row long, first long, count long, piece binary")
    copy = F.col("piece").isNull()
    cut = cut.withColumn("key", F.when(copy, F.xxhash64("row", "first")).otherwise(F.col("key")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            first, count, sent = table["first"].to_numpy(), table["count"].to_numpy(), table["piece"].is_valid().to_numpy()
            whole, copies = np.flatnonzero(sent), np.flatnonzero(~sent)
            repeated = find(table["key"].to_numpy()[whole], table["piece"].drop_null().to_pylist(), count[whole])
            piece, starts, sizes = repeated_runs(repeated, count[whole])
            rows = np.r_[copies, whole[piece]]
            starts, sizes = np.r_[first[copies], first[whole[piece]] + starts], np.r_[count[copies], sizes]
            of, ids = (table[c].combine_chunks().take(pa.array(rows)) for c in ("row", "doc_id"))
            yield pa.RecordBatch.from_arrays([of, ids, pa.array(starts), pa.array(sizes)], ["of", "of_id", "first", "count"])

    dealt = cut.repartition("key").sortWithinPartitions("key", "doc_id", "row", "first")
    repeats = dealt.mapInArrow(search, f"of long, of_id {kind}, first long, count long")
    repeats = repeats.repartition("of").groupBy("of", "of_id").agg(F.collect_list(F.struct("first", "count")).alias("repeats"))
    same_id = F.coalesce(F.col("doc_id") == F.col("of_id"), F.col("doc_id").isNull() & F.col("of_id").isNull())
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(ALL_WINDOWS).alias("count")))
    marked = docs.join(repeats, (F.col("row") == F.col("of")) & same_id, "left").withColumn("copy", copy_number)
    return marked.select("doc_id", "text", F.when(F.col("copy") > 1, whole).otherwise(F.col("repeats")).alias("repeats"))


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, regrouped so that no key is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1]["key"][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def covered(repeats: list[dict] | None, window: int, size: int) -> list[tuple[int, int]]:
    """Spans of units that the windows of ``repeats`` cover in a text of ``size`` units, merged and in order."""
    spans: list[tuple[int, int]] = []
    if size < window:
        return spans
    for start, end in sorted((r["first"], min(size, r["first"] + r["count"] + window - 1)) for r in repeats or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans
