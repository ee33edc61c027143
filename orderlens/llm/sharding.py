"""Put documents into shards of nearly equal bytes with sampled splitters.

Rows are ordered by a key. Keys drawn with a chance proportional to their row's
size give quantile boundaries, which cut the order into many small ranges; a row larger than a range
gets one of its own. The true size of every range is then summed, and any range over twice the
intended size is cut again in the same way. Consecutive ranges of nearly equal total size make a shard.

The default key is a hash of the text, so equal texts stand side by side and are
split only where their range is overfull or a cut falls between two of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table
from orderlens.session import stored

SHARDS = 16
# Ranges per shard, which sets how evenly the shards can be filled, and sampled keys per range.
RANGES_PER_SHARD = 128
KEYS_PER_RANGE = 32

Bounds = list[tuple[int, int]]


def _range_of(bounds: Bounds):
    """Column function: number of bounds at or below a (key, tie) pair."""
    pairs = np.array([(k, t) for k, t in bounds], dtype=[("key", np.int64), ("tie", np.int64)])
    keys = pairs["key"]

    @F.pandas_udf("int")
    def find(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for key, tie in columns:
            key, tie = key.to_numpy(np.int64), tie.to_numpy(np.int64)
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            while (open_ := low < high).any():  # among the bounds of the same key, search by tie
                middle = (low + high) // 2
                up = open_ & (pairs["tie"][np.minimum(middle, len(pairs) - 1)] <= tie)
                low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
            yield pd.Series(low.astype(np.int32))

    return find(F.col("shard_key"), F.col("shard_tie"))


def quantile_bounds(drawn: list[tuple[int, int, int, int]], wanted: float) -> set[tuple[int, int]]:
    """Bounds that cut ranges into parts of about ``wanted`` bytes, from their drawn rows (range, key, tie, size) in order."""
    bounds, inside, filled = set(), None, 0.0
    for number, key, tie, size in drawn:
        if number != inside:
            inside, filled = number, 0.0
        # A small row stands for all those between it and the next one drawn.
        stands_for = max(size, wanted / KEYS_PER_RANGE)
        if filled and filled + stands_for > wanted:
            bounds.add((key, tie))
            filled = 0.0
        filled += stands_for
        if size > wanted:
            bounds.add((key, min(tie + 1, (1 << 63) - 1)))
            filled = 0.0
    return bounds


def choose_ranges(sizes: DataFrame, shards: int = SHARDS) -> tuple[Bounds, list[tuple[int, int, int]]]:
    """Boundaries of the ranges, and (range, bytes, rows) of each.

    ``sizes`` has ``shard_key``, ``shard_tie`` and ``shard_size``. What comes to the driver is bounded by the
    number of ranges.
    """
    total = sizes.agg(F.sum("shard_size")).first()[0] or 0
    wanted = max(1.0, total / (shards * RANGES_PER_SHARD))
    luck = (F.pmod(F.xxhash64("shard_key", "shard_tie", F.lit(1)), F.lit(1 << 30)) + 0.5) / (1 << 30)
    drawn = luck < F.col("shard_size") * KEYS_PER_RANGE / wanted
    bounds: Bounds = []
    while True:
        ranged = sizes.withColumn("shard_range", _range_of(bounds) if bounds else F.lit(0))
        found = sorted(
            tuple(r) for r in ranged.groupBy("shard_range").agg(F.sum("shard_size"), F.count(F.lit(1))).collect()
        )
        overfull = [r for r, size, rows in found if size > 2 * wanted and rows > 1]
        inside = ranged.where(F.col("shard_range").isin(overfull) & drawn) if overfull else ranged.limit(0)
        rows = sorted(tuple(r) for r in inside.select("shard_range", "shard_key", "shard_tie", "shard_size").collect())
        finer = sorted({*bounds, *quantile_bounds(rows, wanted)})
        if len(finer) == len(bounds):
            return bounds, found
        bounds = finer


def assign_shards(rows: DataFrame, key: Column, tie: Column, size: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row, in place of any columns so named.

    ``key`` and ``tie`` (longs) order the rows, and ``size`` counts their bytes. Rows alike in key and tie share a range but get
    slots of their own.
    """
    spark, own = rows.sparkSession, [key.alias("shard_key"), tie.alias("shard_tie"), size.alias("shard_size")]
    bounds, found = choose_ranges(stored(rows.select(*own), "shard-sizes"), shards)
    total, before, taken, places = sum(n for _, n, _ in found), 0, [0] * shards, []
    for number, volume, count in found:
        shard = min(shards - 1, int((before + volume / 2) * shards / total))
        places.append((number, shard, taken[shard]))
        taken[shard] += count
        before += volume
    offsets = spark.createDataFrame(places, "shard_range int, shard int, shard_offset long")
    # Packed, the columns of a row cannot clash with those used here.
    packed = rows.select(F.struct(*[c for c in rows.columns if c not in ("shard", "slot")]).alias("row"), *own)
    order = Window.partitionBy("shard_range").orderBy("shard_key", "shard_tie")
    return (
        packed.withColumn("shard_range", _range_of(bounds))
        .withColumn("place", F.row_number().over(order) - 1)
        .join(F.broadcast(offsets), "shard_range")
        .select("row.*", "shard", (F.col("place") + F.col("shard_offset")).alias("slot"))
    )


def text_keys() -> tuple[Column, Column, Column]:
    """Order and size of documents for ``assign_shards``: text hash, id, and bytes of text plus one.

    A null text counts as empty and a null id as the smallest id.
    """
    text = F.coalesce("text", F.lit(""))
    return F.xxhash64(text), F.coalesce("doc_id", F.lit(-(1 << 63))), (F.octet_length(text) + 1).cast("long")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size that counts and a checksum of its text."""
    key, tie, size = text_keys()
    narrow = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        key.alias("text_hash"),
        tie.alias("tie"),
    )
    placed = assign_shards(narrow, F.col("text_hash"), F.col("tie"), F.col("size"))
    columns = ["doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot")]
    return placed.select(*columns, F.lit(None).cast("int").alias("grown_shard"))
