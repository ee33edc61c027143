"""Link near-duplicate embeddings of equal label with a robust-pruned neighbour graph.

Exact copies are counted once and stand for each other. Vectors of a label have their home in the
shard of the nearest sampled centre, and are guests in every other shard whose border is at most half the
distance of linked vectors away. Between the homes of two linked vectors, one of them is always that near to the
border, so every link has a shard that is home to one of its vectors and holds both. Each shard builds a flat graph: every vector
keeps few neighbours, and none that is much closer to a neighbour already kept. The
adjacency lists of all shards are united. Each shard then searches for every vector's
neighbours if it is at home there, greedily from the medoid and then outwards from the vector over everything
within a widened range. A part of the searches is audited against all vectors of the
shard; a shard that misses links compares all its vectors instead. Only pairs whose cosine,
in double precision, reaches the threshold are links.

A shard that would exceed ``SHARD_ROWS`` is searched slice against slice, guests only against those at home, so no
task holds more than two slices, and every pair is counted in one place only.

Vectors that are null, zero, or hold null or non-finite numbers, and vectors without label, link
with nothing. Vectors of different length never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.simhash import merge_labels
from orderlens.llm.storage import read_table
from orderlens.operators.components import connected_components
from orderlens.session import stored

THRESHOLD = 0.98
SHARD_ROWS = 2_000
# Sampled centres of all labels together; they are sent to every task.
CENTRES = 4_096
# Candidates considered and neighbours kept per vector, and how much closer a kept one must be to displace another.
CANDIDATES, NEIGHBOURS, PRUNING = 48, 20, 1.2
# The search walks over vectors within this multiple of the threshold's angle.
WIDENING = 1.6
# One search of so many is compared with all vectors of its shard; fewer links found than this share fail it.
AUDIT_EVERY, LEAST_RECALL = 50, 0.98
QUERIES = 256

SHARD = ["label", "width", "cell", "a", "b"]


def usable(vector: Column) -> Column:
    """Whether ``vector`` has only finite numbers and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_centres(nodes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Centres of every (label, length) that needs more than one shard."""
    counts = nodes.groupBy("label", "width").count().where(F.col("count") > SHARD_ROWS)
    wanted = F.ceil(2 * F.col("count") / SHARD_ROWS)
    total = counts.agg(F.coalesce(F.sum(wanted), F.lit(0))).first()[0]
    share = wanted * min(1.0, CENTRES / max(1, total)) / F.col("count")
    luck = F.pmod(F.xxhash64("node", F.lit(9)), F.lit(1 << 30)) / (1 << 30)
    drawn = nodes.join(counts, ["label", "width"]).where(luck < share).select("label", "width", "vector", "node")
    table = drawn.orderBy("node").toArrow()
    keys = list(zip(table["label"].to_pylist(), table["width"].to_pylist()))
    return {k: unit_rows(table["vector"].filter(pa.array([x == k for x in keys]))) for k in set(keys)}


def near_cells(rows: np.ndarray, centres: np.ndarray, threshold: float = THRESHOLD) -> list[list[int]]:
    """The nearest centre of each unit row, then all whose border with it is at most half the distance of linked rows away."""
    reach, out = np.sqrt(max(0.0, 2 - 2 * threshold)) / 2, []
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))
    for at in range(0, len(rows), QUERIES):
        near = rows[at : at + QUERIES] @ centres.T
        home = near.argmax(1)
        inside = near.max(1)[:, None] - near <= reach * apart[home] + 1e-7
        inside[np.arange(len(home)), home] = False
        out += [[h, *np.flatnonzero(x).tolist()] for h, x in zip(home.tolist(), inside)]
    return out


def in_shards(nodes: DataFrame) -> DataFrame:
    """A row for each task that compares a node: the shard key, ``cells`` (the home first; guests have only that) and ``slice`` of the node."""
    centres = sample_centres(nodes)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch["label"].to_pylist(), batch["width"].to_pylist()))
            cells: list[list[int]] = [[0]] * len(keys)
            for key in set(keys) & set(centres):
                own = [i for i, k in enumerate(keys) if k == key]
                for i, near in zip(own, near_cells(unit_rows(batch["vector"].take(pa.array(own))), centres[key])):
                    cells[i] = near
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    schema = "node long, label int, width int, copies long, vector array<float>, cells array<int>"
    placed = stored(nodes.select("node", "label", "width", "copies", "vector").mapInArrow(per_batch, schema), "vector-cells")
    placed = placed.withColumn("cell", F.explode("cells")).withColumn("home", F.col("cell") == F.col("cells")[0])
    placed = placed.withColumn("cells", F.when(F.col("home"), F.col("cells")).otherwise(F.slice("cells", 1, 1)))
    sizes = placed.groupBy("label", "width", "cell").agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("guests"))
    # Guests have slices of their own, after those of the rows at home, unless all fit into one.
    whole = F.col("homes") + F.col("guests") <= SHARD_ROWS
    sizes = sizes.where("homes > 0").select(
        "label",
        "width",
        "cell",
        F.ceil(F.col("homes") / SHARD_ROWS).cast("int").alias("homes"),
        F.when(whole, 0).otherwise(F.ceil(F.col("guests") / SHARD_ROWS)).cast("int").alias("guests"),
    )
    luck, visits = F.xxhash64("node"), ~F.col("home") & (F.col("guests") > 0)
    own = F.when(visits, F.col("homes") + F.pmod(luck, F.col("guests"))).otherwise(F.pmod(luck, F.col("homes")))
    placed = placed.join(sizes, ["label", "width", "cell"]).withColumn("slice", own.cast("int"))
    last = F.col("homes") - 1 + F.when(F.col("home"), F.col("guests")).otherwise(0)
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    other = other.withColumns({"a": F.least("slice", "other"), "b": F.greatest("slice", "other")})
    return other.drop("other", "home", "homes", "guests")


def pruned_graph(rows: np.ndarray) -> np.ndarray:
    """Neighbours of each unit row after robust pruning, padded with the row itself."""
    n, kept = len(rows), min(NEIGHBOURS, max(1, len(rows) - 1))
    graph = np.repeat(np.arange(n)[:, None], kept, axis=1)
    m, small = min(CANDIDATES, n - 1), rows.astype(np.float32)
    for at in range(0, n if m > 0 else 0, QUERIES):
        own = np.arange(at, min(n, at + QUERIES))
        near = small[own] @ small.T
        near[np.arange(len(own)), own] = -2
        found = np.argpartition(-near, m - 1, axis=1)[:, :m]
        gap = np.maximum(0, 1 - np.take_along_axis(near, found, 1))
        between = np.maximum(0, 1 - small[found] @ small[found].transpose(0, 2, 1))
        open_ = np.ones_like(found, bool)
        for k in range(kept):
            best = np.where(open_, gap, np.inf).argmin(1)
            line = np.arange(len(own))
            live = open_[line, best]
            graph[own[live], k] = found[line, best][live]
            open_[line, best] = False
            open_ &= PRUNING * between[line, best] > gap
            if not open_.any():
                break
    return graph


def range_search(rows: np.ndarray, graph: list[np.ndarray], query: np.ndarray, wide: float) -> np.ndarray:
    """Which rows (columns of the result) the graph search reaches within cosine ``wide`` of each query row."""
    n, lengths = len(rows), np.array([len(x) for x in graph])
    flat, first = np.concatenate(graph), np.cumsum(lengths) - lengths
    at = np.full(len(query), int((rows @ rows.mean(0)).argmax()))
    near = np.einsum("ij,ij->i", rows[at], rows[query])
    moving = np.ones(len(query), bool)
    while moving.any():  # greedy walk from the medoid
        for i in np.flatnonzero(moving):
            around = flat[first[at[i]] : first[at[i]] + lengths[at[i]]]
            sims = rows[around] @ rows[query[i]]
            k = int(sims.argmax()) if len(sims) else 0
            moving[i] = len(sims) > 0 and sims[k] > near[i] + 1e-12
            if moving[i]:
                at[i], near[i] = around[k], sims[k]
    seen = np.zeros((len(query), n), bool)
    line = np.arange(len(query))
    seen[line, at] = seen[line, query] = True
    q, node = np.r_[line, line], np.r_[at, query]
    while len(q):  # outwards over everything in the widened range
        size = lengths[node]
        q = np.repeat(q, size)
        node = flat[np.repeat(first[node], size) + np.arange(len(q)) - np.repeat(np.cumsum(size) - size, size)]
        fresh = np.unique((q * n + node)[~seen[q, node]])
        q, node = fresh // n, fresh % n
        seen[q, node] = True
        inside = np.einsum("ij,ij->i", rows[node], rows[query[q]]) >= wide
        q, node = q[inside], node[inside]
    return seen


def shard_links(
    rows: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, threshold: float = THRESHOLD
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of ``queries`` (places of rows) with all rows of a shard."""
    wide = float(np.cos(min(np.pi, WIDENING * np.arccos(np.clip(threshold, -1, 1)))))
    n, exact = len(rows), False
    audited = queries[::AUDIT_EVERY]
    if n > 1:
        for at in range(0, len(audited), QUERIES):
            part = audited[at : at + QUERIES]
            true = rows[part] @ rows.T >= threshold
            found = true & range_search(rows, graph, part, wide)
            exact |= bool(found.sum() < LEAST_RECALL * true.sum())
    for at in range(0, len(queries), QUERIES):
        query = queries[at : at + QUERIES]
        reached = np.ones((len(query), n), bool) if exact else range_search(rows, graph, query, wide)
        reached[np.arange(len(query)), query] = False
        i, j = np.nonzero(reached)
        linked = np.einsum("ij,ij->i", rows[query[i]], rows[j]) >= threshold
        yield query[i[linked]], j[linked]


def _build(table: pa.Table) -> pa.Table:
    nodes = table["node"].to_numpy()
    graph = pruned_graph(unit_rows(table["vector"]))
    return pa.table({"node": nodes, "near": pa.array(list(nodes[graph]), pa.list_(pa.int64()))})


def _search(table: pa.Table) -> pa.Table:
    """For each node of a shard the copies it links with, counted where the pair belongs, and a linked node."""
    nodes, copies, slices = (table[c].to_numpy() for c in ("node", "copies", "slice"))
    cells = table["cells"].to_pylist()
    cell, crossing = table["cell"][0].as_py(), table["a"][0].as_py() != table["b"][0].as_py()
    home = np.array([c[0] for c in cells])
    homes, place_of = np.unique(home, return_inverse=True)
    visited = np.array([np.isin(homes, c) for c in cells])
    order = np.argsort(nodes)
    graph = []
    for near in table["near"].to_pylist():
        near = np.unique(np.array(near, np.int64))
        place = np.minimum(np.searchsorted(nodes, near, sorter=order), len(nodes) - 1)
        graph.append(order[place][nodes[order[place]] == near])
    count, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for left, right in shard_links(unit_rows(table["vector"]), graph, np.flatnonzero(home == cell)):
        merge_labels(labels, left, right)
        # A pair that meets in the homes of both counts in the smaller one only.
        here = (home[right] >= cell) | ~visited[left, place_of[right]]
        here &= (slices[left] != slices[right]) == crossing
        left, right = left[here], right[here]
        np.add.at(count, left, copies[right])
        guest = home[right] != cell
        np.add.at(count, right[guest], copies[left[guest]])
    return pa.table({"node": nodes, "links": count, "joined": nodes[labels]})


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` of every row.

    ``component_id`` is the smallest ``vec_id`` reachable over links. Repeated rows link with each other.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<float>").alias("vector"))
    rows = rows.withColumn("usable", usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    good = rows.where("usable").drop("usable")
    nodes = good.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes.withColumn("width", F.size("vector")), "distinct-vectors")
    placed = stored(in_shards(nodes), "vector-shards")

    lists = placed.groupBy(*SHARD).applyInArrow(_build, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    searched = placed.join(united, "node").groupBy(*SHARD).applyInArrow(_search, "node long, links long, joined long")
    searched = stored(searched, "vector-links")

    links = searched.groupBy("node").agg(F.sum("links").alias("links"))
    edges = searched.select(F.col("node").alias("src"), F.col("joined").alias("dst"))
    labels = connected_components(nodes.select(F.col("node").alias("v")), edges).withColumnRenamed("v", "node")
    of_vector = nodes.join(links, "node").join(labels, "node")
    of_vector = of_vector.select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component")
    linked = good.join(of_vector, ["label", "vector"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; the smallest id of a group is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
