"""Remove passages of 20 or more words that also start earlier in the corpus.

Windows that share a minimiser travel as one packed string (a super-k-mer) to its bucket. There all windows are sorted by
their words, and among equal ones by place in the corpus: each that equals its neighbour before repeats it.
See ``repeats`` for how the strings are found.

Words are runs of signs other than ASCII white space. Null and empty texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.repeats import Units, covered, with_repeats
from orderlens.llm.storage import read_table
from orderlens.llm.text_arrays import BYTE_VALUES, running_hash, span_hash

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True


def word_units(data: np.ndarray, bounds: np.ndarray) -> Units:
    """Words of a block of texts."""
    space = IS_SPACE[data]
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # texts follow each other without white space
    starts[edges] = ~space[edges]
    ends[edges - 1] = ~space[edges - 1]
    first, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Units(span_hash(running_hash(BYTE_VALUES[data]), first, end), np.searchsorted(first, bounds), first, end)


def _cut(piece: bytes, window: int) -> list[bytes]:
    """Every ``window`` neighbouring words of a packed string, joined by one space."""
    words = piece.split()
    packed = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return [packed[a:b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends[window - 1 :].tolist())]


def repeated_windows(keys: np.ndarray, pieces: list[bytes], counts: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """For all windows of all packed strings, whether the window also stands earlier in its bucket."""
    bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    found = []
    for low, high in pairwise(bounds):
        windows = [w for piece in pieces[low:high] for w in _cut(piece, window)]
        order = sorted(range(len(windows)), key=windows.__getitem__)  # equal windows stay in corpus order
        repeats = np.zeros(len(windows), bool)
        repeats[[b for a, b in pairwise(order) if windows[a] == windows[b]]] = True
        found.append(repeats)
    return np.concatenate(found)


def remove_repeated_words(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (remaining words, joined by one space) of every document."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def find(keys: np.ndarray, pieces: list[bytes], counts: np.ndarray) -> np.ndarray:
        return repeated_windows(keys, pieces, counts, window)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, repeats in zip(batch["text"], batch["repeats"]):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                for start, end in reversed(covered(repeats.as_py(), window, len(words))):
                    del words[start:end]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    found = with_repeats(documents, word_units, window, min(ANCHOR_WORDS, window), find)
    return found.mapInArrow(per_batch, f"doc_id {kind}, n_words long, n_removed long, kept string")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    found = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
