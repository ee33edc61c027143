"""Connected components of an undirected graph held as DataFrames.

Every vertex carries a label, at first its own id. A round offers each edge's
label to the neighbour and to the vertex that the neighbour's label names, takes
the smallest offer, and then replaces each label by its label's label. Labels
thus move over doubling distances, and a chain of n vertices needs about log n
rounds. The loop ends when a round changes nothing; the label is then the
smallest vertex of the component.

Each round is written to the shared folder, which cuts the lineage, so that a
lost executor replays one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stored


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every vertex.

    ``vertices`` has one column ``v``; ``edges`` has columns ``src`` and
    ``dst`` (either direction is enough, both ends must be vertices). Returns
    ``v``, ``component``.
    """
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = stored(
        edges.where(F.col("src") != F.col("dst")).select(F.inline(ends)).distinct(), "component-edges"
    )
    labels = linked.select(F.col("src").alias("v"), F.col("src").alias("c")).distinct()
    changed = linked.limit(1).count() > 0
    while changed:
        labels = stored(_round(linked, labels), "component-labels")
        changed = labels.where("changed").limit(1).count() > 0
        labels = labels.select("v", "c")
    found = labels.where(F.col("c") != F.col("v"))
    return vertices.select("v").distinct().join(found, "v", "left").select("v", F.coalesce("c", "v").alias("component"))


def _round(linked: DataFrame, labels: DataFrame) -> DataFrame:
    source = labels.select(F.col("v").alias("src"), F.col("c").alias("offer"))
    target = labels.select(F.col("v").alias("dst"), F.col("c").alias("held"))
    offers = (
        linked.join(source, "src")
        .groupBy("dst")
        .agg(F.min("offer").alias("offer"))
        .join(target, "dst")
        .where(F.col("offer") < F.col("held"))
        .select(F.explode(F.array("dst", "held")).alias("v"), "offer")
        .groupBy("v")
        .agg(F.min("offer").alias("offer"))
    )
    stepped = labels.join(offers, "v", "left").select("v", F.coalesce("offer", "c").alias("n"), "c")
    stepped = stepped.select("v", F.least("n", "c").alias("n"), "c")
    parent = stepped.select(F.col("v").alias("n"), F.col("n").alias("up"))
    return stepped.join(parent, "n").select("v", F.col("up").alias("c"), (F.col("up") != F.col("c")).alias("changed"))


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add the number of vertices of each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")
