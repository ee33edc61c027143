"""Interleave document sources at target weights by Pfair scheduling.

Documents of a source are grouped into blocks. With weight w, block j may not
start before slot j / w (its release) and must be placed before slot (j + 1) / w
(its deadline). Taking the released block with the earliest deadline for each
slot keeps every source, at every point of the mix, less than one block away from
its weight.

Weights become whole shares of a period. The period is as long as the mix, so rounding them moves no source by a block. Only a mix
of more than MOST_SLOTS blocks repeats its plan; a source then drifts by at most half a block per period. Every block's slot follows from
its number. No document is dropped or repeated. When a source runs out, its slots stay empty and the other
sources keep their proportions.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import lookup, read_table
from orderlens.session import stored

BLOCK_ROWS = 16
# Slots that are planned at most, unless there are more sources than that.
MOST_SLOTS = 100_000
# Default weights are the sources' sizes to this power, which lifts small sources.
TEMPERING = 0.7
# Rows that are numbered together; a large source has many such parts.
PART_ROWS = 2_000


def shares(weights: Mapping[str | None, float], slots: int) -> dict[str | None, int]:
    """Slots per period of every source: its exact share rounded up or down, one at least."""
    total = sum(weights.values())
    exact = {source: max(1.0, slots * w / total) for source, w in weights.items()}
    quota = {source: int(share) for source, share in exact.items()}
    left = max(0, slots - sum(quota.values()))
    for source in sorted(exact, key=lambda s: quota[s] - exact[s])[:left]:
        quota[source] += 1
    return quota


def plan_period(quota: Mapping[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """Earliest-deadline-first plan of one period: (source, block, release, deadline, slot)."""
    period = sum(quota.values())
    jobs = sorted(
        (j * period // k, -(-(j + 1) * period // k), i, source, j)
        for i, (source, k) in enumerate(quota.items())
        for j in range(k)
    )
    plan, ready, upcoming = [], [], 0
    for slot in range(period):
        while upcoming < len(jobs) and jobs[upcoming][0] <= slot:
            release, deadline, i, source, j = jobs[upcoming]
            heapq.heappush(ready, (deadline, i, j, release, source))
            upcoming += 1
        deadline, _, j, release, source = heapq.heappop(ready)
        plan.append((source, j, release, deadline, slot))
    return plan


def mix_sources(
    documents: DataFrame, weights: Mapping[str | None, float] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Every row of ``documents`` with its place in the mix.

    Adds ``mix_release``, ``mix_deadline`` and ``mix_slot`` of its block and
    ``mix_position``, which orders the rows; columns that already have these names are replaced. ``weights`` maps sources to positive
    weights; sources it does not name, and all without it, weigh their tempered
    size (scaled so that named and other sources compare by rows). Null is a source of its own. Within a
    source, rows follow a hash of ``doc_id``; repeated rows stand side by side.
    """
    spark = documents.sparkSession
    places = [f"mix_{n}" for n in ("release", "deadline", "slot", "position")]
    documents = documents.drop(*places)
    counts = {r["source"]: r["count"] for r in documents.groupBy("source").count().collect()}
    if not counts:
        return documents.select("*", *[F.lit(None).cast("long").alias(p) for p in places])
    tempered = {source: float(n) ** TEMPERING for source, n in counts.items()}
    chosen = {source: (weights or {}).get(source, tempered[source]) for source in counts}
    total = sum(chosen.values())
    length = max(math.ceil(n / block_rows) * total / chosen[source] for source, n in counts.items())
    slots = max(len(counts), min(MOST_SLOTS, math.ceil(length)))
    quota = shares(dict(sorted(chosen.items(), key=lambda x: (x[0] is None, str(x[0])))), slots)
    period = sum(quota.values())
    plan = spark.createDataFrame(
        [(s, j, quota[s], r, d, t) for s, j, r, d, t in plan_period(quota)],
        "mix_source string, mix_job long, mix_quota long, r long, d long, t long",
    )
    parts = spark.createDataFrame(
        [(s, quota[s], -(-n // PART_ROWS)) for s, n in counts.items()], "mix_source string, mix_quota long, mix_parts long"
    )

    same = F.col("source").eqNullSafe(F.col("mix_source"))
    # Packed, the columns of a document cannot clash with those of the mix.
    packed = documents.select(F.struct("*").alias("document"), "doc_id", "source")
    rows = packed.join(F.broadcast(parts), same).drop("mix_source")
    rows = rows.withColumn("mix_hash", F.xxhash64("doc_id")).withColumn("mix_part", F.pmod("mix_hash", "mix_parts"))
    sizes = stored(rows.groupBy("source", "mix_part").count(), "mix-parts")
    before = F.sum("count").over(Window.partitionBy("source").orderBy("mix_part")) - F.col("count")
    offsets = sizes.select(F.col("source").alias("mix_source"), F.col("mix_part").alias("part"), before.alias("mix_before"))
    numbered = rows.withColumn(
        "mix_number", F.row_number().over(Window.partitionBy("source", "mix_part").orderBy("mix_hash", "doc_id")) - 1
    ).join(lookup(offsets), same & (F.col("mix_part") == F.col("part")))
    numbered = numbered.withColumn("mix_number", F.col("mix_number") + F.col("mix_before")).drop("mix_source", "mix_quota")

    block = F.floor(F.col("mix_number") / block_rows)
    placed = numbered.withColumn("mix_block", block).join(
        F.broadcast(plan), same & (F.pmod("mix_block", "mix_quota") == F.col("mix_job"))
    )
    start = F.floor(F.col("mix_block") / F.col("mix_quota")) * period
    return placed.select(
        "document.*",
        (start + F.col("r")).alias("mix_release"),
        (start + F.col("d")).alias("mix_deadline"),
        (start + F.col("t")).alias("mix_slot"),
        ((start + F.col("t")) * block_rows + F.col("mix_number") % block_rows).alias("mix_position"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the mix of its corpus."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
