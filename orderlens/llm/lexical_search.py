"""Rank all documents for each query text by its words, as an exact blocked matrix product.

A document's impact for a term grows with the term's occurrences and falls with the document's length; a term weighs more the
fewer documents have it. The score sums weight times impact over the terms of a query. Both factors are whole numbers.

Queries are handled in blocks of bounded text. For each block, one pass over the documents counts them and their terms, and a second one
scores them: a tile of documents becomes a dense matrix of impacts over the terms of some queries, which is multiplied with the weights
of these queries. A tile has so few terms that no sum in it reaches 2^53, so float64 products are exact; sums over
tiles are 64-bit integers. Each task keeps the best documents of every query, ties included by id, and Spark merges them.

Terms are runs of ASCII letters, ASCII digits and non-ASCII signs, with A-Z lower-cased.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table
from orderlens.session import stored

BEST = 10
# Bytes of query text in a block, which bounds what each task is sent.
BLOCK_BYTES = 1 << 20
# Documents, queries and terms of a tile.
TILE_DOCUMENTS, TILE_QUERIES, TILE_TERMS = 1024, 64, 4096
# Impact of a term: SCALE * occurrences / (1000 * occurrences + 8 * length), where an average document has length 100.
SCALE = 10**9
MOST_IMPACT = SCALE // 1000
EXACT = 2**53

WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
# Lower-cases A-Z and turns all signs that part terms into spaces.
TERM_BYTES = bytes(b if b in WORD_BYTES else 32 for b in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
)


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text with repeats; null has none."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Tile:
    """Some queries of a block: their terms (numbers in the block's vocabulary) and the weight of each term for each query."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def weight(holders: int, documents: int) -> int:
    """Weight of a term that ``holders`` of ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def cut_tiles(queries: list[set[int]], weights: np.ndarray) -> list[Tile]:
    """Tiles that cover all terms of all queries; terms of weight 0 add nothing."""
    width = max(1, min(TILE_TERMS, (EXACT - 1) // (MOST_IMPACT * max(1, int(weights.max(initial=1))))))
    tiles = []
    for low in range(0, len(queries), TILE_QUERIES):
        some = queries[low : low + TILE_QUERIES]
        used = np.array(sorted(t for t in set().union(*some) if weights[t] > 0), np.int64)
        for first in range(0, len(used), width):
            part = used[first : first + width]
            wanted = np.array([[weights[t] if t in q else 0 for t in part.tolist()] for q in some], np.float64)
            tiles.append(Tile(np.arange(low, low + len(some)), part, wanted))
    return tiles


def impacts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Impact of terms that occur ``counts`` times in documents of relative length ``lengths``."""
    return SCALE * counts // (1000 * counts + 8 * lengths)


def keep_best(found: pa.Table, best: int) -> pa.Table:
    """The ``best`` rows of each query by score, then id; a null id comes last."""
    order = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    found = found.take(pc.sort_indices(found, sort_keys=order, null_placement="at_end"))
    query = found["query"].to_numpy()
    place = np.arange(len(query)) - np.searchsorted(query, query, "left")
    return found.filter(pa.array(place < best))


def score_block(documents: DataFrame, queries: list[bytes | None], best: int) -> DataFrame:
    """``query`` (place in ``queries``), ``doc_id`` and ``score`` of the best documents that each task found for each query."""
    words = [set(terms(q)) for q in queries]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    kind = documents.schema["doc_id"].dataType.simpleString()
    empty = documents.sparkSession.createDataFrame([], f"query int, doc_id {kind}, score long")
    if not vocabulary:
        return empty
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with terms (term -1), all their terms (-2), and documents with each term of the vocabulary."""
        held, with_terms, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                with_terms += bool(found)
                total += len(found)
                held[[vocabulary[w] for w in vocabulary.keys() & set(found)]] += 1
        numbers, values = np.r_[-1, -2, np.arange(len(held))], np.r_[with_terms, total, held]
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(values)], ["term", "n"])

    counted = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = {r.term: r.n for r in counted.collect()}
    n_documents, n_terms = sums.get(-1, 0), sums.get(-2, 0)
    if not n_documents:
        return empty
    weights = np.array([weight(sums[i], n_documents) if sums[i] else 0 for i in range(len(vocabulary))], np.int64)
    tiles = cut_tiles([{vocabulary[w] for w in q} for q in words], weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["query", "doc_id", "score"], None
        least = np.ones(len(queries), np.int64)  # scores below these cannot be among the best
        for batch in batches:
            for low in range(0, len(batch), TILE_DOCUMENTS):
                part = batch.slice(low, TILE_DOCUMENTS)
                row, term, occurs, lengths = [], [], [], []
                for i, text in enumerate(part["text"]):
                    found = terms(text.as_py())
                    counts = Counter(filter(vocabulary.__contains__, found))
                    row += [i] * len(counts)
                    term += map(vocabulary.__getitem__, counts)
                    occurs += counts.values()
                    lengths.append(10 + 90 * len(found) * n_documents // n_terms)
                row, term = np.array(row, np.int64), np.array(term, np.int64)
                impact = impacts(np.array(occurs, np.int64), np.array(lengths, np.int64)[row]).astype(np.float64)
                scores = np.zeros((len(queries), len(part)), np.int64)
                for tile in tiles:
                    column = np.full(len(vocabulary), -1)
                    column[tile.terms] = np.arange(len(tile.terms))
                    inside = column[term] >= 0
                    dense = np.zeros((len(tile.terms), len(part)))
                    dense[column[term[inside]], row[inside]] = impact[inside]
                    scores[tile.queries] += (tile.weights @ dense).astype(np.int64)
                query, document = np.nonzero(scores >= least[:, None])
                columns = [pa.array(query.astype(np.int32)), part["doc_id"].take(pa.array(document)), pa.array(scores[query, document])]
                new = pa.table(columns, names)
                held = keep_best(new if held is None else pa.concat_tables([held, new]), best)
                full, last = np.unique(held["query"].to_numpy()[::-1], return_index=True)
                sizes = np.bincount(held["query"].to_numpy(), minlength=len(queries))
                lowest = held["score"].to_numpy()[::-1][last]
                least[full] = np.where(sizes[full] == best, lowest, 1)
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return texts.mapInArrow(score, f"query int, doc_id {kind}, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``best`` documents for each item of ``queries``.

    Only scores above 0 count; equal ones are ranked by ``doc_id``, null last. Both tables have a ``text``; null or empty texts
    match nothing. Rows of ``queries`` with one ``item_id`` (null is one too) make one item. Repeated document rows are ranked one by one.
    """
    spark = documents.sparkSession
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    blocks = 1 + (queries.agg(F.sum(size)).first()[0] or 0) // BLOCK_BYTES
    numbered = queries.select("item_id", F.col("text").cast("binary").alias("text"))
    numbered = stored(numbered.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "search-items")
    ranked = None
    for block in range(blocks):
        items: dict = {}
        for r in numbered.where(F.col("block") == block).collect():
            items[r.item_id] = items.get(r.item_id, b"") + b" " + bytes(r.text or b"")
        names = spark.createDataFrame(list(enumerate(items)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = score_block(documents, list(items.values()), best).withColumn("rank", F.row_number().over(order))
        part = found.where(F.col("rank") <= best).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents whose words come closest to each benchmark item, to look for leaks that are not word for word."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
