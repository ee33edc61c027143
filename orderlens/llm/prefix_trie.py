"""Merge conversations that begin alike into a prefix trie, to see which beginnings training could share.

A node is a distinct sequence of first turns. A digest chained over the turns names it, so equal beginnings meet by grouping
and no text travels. Few nodes have very many conversations; they are the trunk. Below it, each branch has a bounded number of
conversations and goes whole to one shard. A shard lays its nodes out in flat arrays, in slots given by a minimal perfect hash of their
digests, links each slot to its parent's, and adds up subtrees from the deepest turns upwards. The trunk, whose
size is bounded too, comes last and takes the sums of its branches.

The turns of one conversation are read in order as a stream, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.repeats import whole_buckets
from orderlens.llm.text_arrays import scrambled
from orderlens.session import stored

# A branch has at most so many conversations, or more if the trunk would otherwise have over TRUNK_NODES nodes.
BRANCH_CONVERSATIONS = 1_000
TRUNK_NODES = 50_000
# Conversations whose ids are joined to one text before they are hashed.
ENDS_TOGETHER = 4096

ROOT = bytes(16)
PATHS = "conv_id long, depth long, high long, low long, up_high long, up_low long, words long, branch long, ended boolean"
NODES = "high long, low long, up_high long, up_low long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


class NodeTable:
    """Slots 0 to n - 1 for n distinct digests.

    Each level is a table of places, twice as many as digests are left. Digests that are alone in their place stay there; the
    others go to the next level. A slot keeps its digest, so that a foreign one is told apart.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.high, self.low, self.levels = np.zeros_like(high), np.zeros_like(low), []
        taken, left = 0, np.arange(len(high))
        while len(left):
            if len(self.levels) == 64:
                raise ValueError("digests repeat")
            place = self._place(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            stay = alone[place]
            self.high[slots[place[stay]]], self.low[slots[place[stay]]] = high[left[stay]], low[left[stay]]
            taken, left = taken + int(stay.sum()), left[~stay]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = scrambled(high.view(np.uint64) ^ scrambled(low.view(np.uint64) + np.uint64(level)))
        return (mixed % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for one that is not in the table."""
        out = np.full(len(high), -1)
        for level, slots in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            out[open_] = slots[self._place(high[open_], low[open_], level, len(slots))]
        known = out >= 0
        known[known] = (self.high[out[known]] == high[known]) & (self.low[out[known]] == low[known])
        return np.where(known, out, -1)


def add_up(nodes: pa.Table) -> pa.Table:
    """Children, leaves and saved tokens of every node of whole subtrees, with ``parent_conv_id`` where the parent is among them.

    ``more_children``, ``more_leaves`` and ``more_saved`` are what a node gets from branches that are added up already.
    """
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    table = NodeTable(columns["high"], columns["low"])
    slot = table.slots(columns["high"], columns["low"])
    order = np.argsort(slot)
    at = {name: values[order] for name, values in columns.items()}
    parent = table.slots(at["up_high"], at["up_low"])
    parent[at["depth"] == 0] = -1
    inner = parent >= 0
    children = at["more_children"] + np.bincount(parent[inner], minlength=len(parent))
    leaves = at["more_leaves"] + (children == 0)
    saved = at["more_saved"] + (at["n_convs"] - 1) * at["words"]
    deepest = np.argsort(-at["depth"], kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(at["depth"][deepest])) + 1):
        level = level[inner[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    parents = pa.array(at["conv_id"][parent] if len(parent) else parent, mask=~inner)
    out = [at["high"], at["low"], at["up_high"], at["up_low"], at["conv_id"], at["depth"], parents, at["n_convs"], children, leaves, saved]
    return pa.table([pa.array(c, pa.int64()) for c in out], [c.split()[0] for c in NODES.split(", ")])


def _paths(turns: DataFrame, trunk: set[bytes]) -> DataFrame:
    """A row per conversation and prefix, the empty one included, and one (``ended``) for the whole conversation."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, depth, branch = None, ROOT, 0, None
        for batch in batches:
            rows: list[tuple] = []
            for conv, content, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "content", "words"))):
                if conv != conversation:
                    if conversation is not None:
                        rows.append((conversation, depth, digest, ROOT, 0, branch, True))
                    conversation, digest, depth, branch = conv, ROOT, 0, None
                    rows.append((conv, 0, ROOT, ROOT, 0, None, False))
                if content is None:
                    continue
                up, digest, depth = digest, hashlib.blake2b(digest + content, digest_size=16).digest(), depth + 1
                if branch is None and digest not in trunk:
                    branch = int.from_bytes(digest[:8], "little", signed=True)
                rows.append((conv, depth, digest, up, words, branch, False))
            yield _path_batch(rows)
        if conversation is not None:
            yield _path_batch([(conversation, depth, digest, ROOT, 0, branch, True)])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("content").isNotNull(), F.asc_nulls_first("turn"), "content")
    return ordered.select("conv_id", "content", "words").mapInArrow(walk, PATHS)


def _path_batch(rows: list[tuple]) -> pa.RecordBatch:
    conv, depth, digest, up, words, branch, ended = zip(*rows) if rows else [()] * 7
    halves = [pa.array(h) for h in (*_halves(list(digest)), *_halves(list(up)))]
    longs = [pa.array(c, pa.int64()) for c in (conv, depth, words, branch)]
    return pa.RecordBatch.from_arrays([*longs[:2], *halves, *longs[2:], pa.array(ended, pa.bool_())], [c.split()[0] for c in PATHS.split(", ")])


def ending_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in ascending order, of the conversations that end at each node."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    part = F.floor(F.col("conv_id") / ENDS_TOGETHER).alias("part")
    joined = paths.where("ended").groupBy("high", "low", part).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for high, low, text in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids"))):
                if (high, low) == node:
                    running.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = (high, low), hashlib.sha256(text.encode())
            yield of(done)
        if node is not None:
            yield of([(*node, running.hexdigest())])

    def of(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        high, low, text = zip(*rows) if rows else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(text, pa.string())], ["high", "low", "ends_sha256"])

    ordered = joined.repartition("high", "low").sortWithinPartitions("high", "low", "part")
    return ordered.mapInArrow(digest, "high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, branch_conversations: int = BRANCH_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` the ``conv_id`` of the
    beginning without the last turn, ``n_convs`` the number of conversations, ``n_children`` that of different next turns.
    ``n_leaves`` counts the beginnings of the subtree that none continues. ``saved_tokens`` is the number of words that the subtree would save
    if each turn were stored once per node. ``ends_sha256`` stands for the conversations that end there.

    Turns follow ``turn``, null first, and those alike in it a digest of their content. A null role or text counts as empty. Rows
    without ``conv_id`` are left out. ``conversations`` may name further ones (``conv_id``), which have no turns. No conversation gives no row.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.substring(F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)), 1, 16)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    hashed = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), content.alias("content"), words.alias("words"))
    if conversations is not None:
        none = [F.lit(None).cast(t).alias(n) for n, t in (("turn", "long"), ("content", "binary"), ("words", "long"))]
        hashed = hashed.unionByName(conversations.select("conv_id", *none))
    hashed = stored(hashed.where(F.col("conv_id").isNotNull()), "conversation-turns")

    limit = max(branch_conversations, hashed.count() // TRUNK_NODES)
    counts = _paths(hashed, {ROOT}).where("NOT ended").groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    trunk = counts.where((F.col("n") > limit) | ((F.col("high") == 0) & (F.col("low") == 0))).collect()
    high, low, first = (np.array([r[c] for r in trunk], np.int64) for c in ("high", "low", "conv_id"))
    of_trunk = NodeTable(high, low)
    first = first[np.argsort(of_trunk.slots(high, low))]

    paths = stored(_paths(hashed, {np.array([r.high, r.low], np.int64).tobytes() for r in trunk}), "conversation-paths")
    same = [F.min(c).alias(c) for c in ("conv_id", "depth", "up_high", "up_low", "words", "branch")]
    none = [F.lit(0).cast("long").alias(f"more_{c}") for c in ("children", "leaves", "saved")]
    nodes = stored(paths.where("NOT ended").groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_convs"), *same), "conversation-nodes")

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            done = add_up(table.drop_columns("key"))
            above = of_trunk.slots(done["up_high"].to_numpy(), done["up_low"].to_numpy())
            parents = pa.array(first[above], mask=above < 0)
            column = done.column_names.index("parent_conv_id")
            yield from done.set_column(column, "parent_conv_id", pc.coalesce(done["parent_conv_id"], parents)).combine_chunks().to_batches()

    dealt = nodes.where("branch IS NOT NULL").withColumnRenamed("branch", "key").repartition("key").sortWithinPartitions("key")
    below = stored(dealt.select("*", *none).mapInArrow(branches, NODES), "conversation-branches")

    tops = below.join(F.broadcast(spark.createDataFrame([(r.high, r.low) for r in trunk], "up_high long, up_low long")), ["up_high", "up_low"])
    sums = tops.groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low")).agg(
        F.count(F.lit(1)).alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")
    )
    top = nodes.where("branch IS NULL").drop("branch").join(sums, ["high", "low"], "left").na.fill(0)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield from add_up(pa.Table.from_batches(batches)).combine_chunks().to_batches()

    trie = below.unionByName(top.repartition(1).mapInArrow(whole, NODES))
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return trie.join(ending_digests(paths), ["high", "low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends
    )
