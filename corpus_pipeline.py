"""Turn the raw corpus into shards of training documents.

Poor documents go first, then near duplicates (the smallest id of a group stays),
then documents that hold benchmark passages. The rest is put in the order of
the source mix and cut into shards of nearly equal bytes, along that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import find_passages
from orderlens.llm.mixing import mix_sources
from orderlens.llm.quality import KEEP_SCORE, quality_scores
from orderlens.llm.sharding import assign_shards, text_keys
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.storage import lookup, read_table
from orderlens.session import stored


def _without(docs: DataFrame, dropped: DataFrame, purpose: str) -> DataFrame:
    """``docs`` but for those whose id is in ``dropped``. Documents without an id always stay."""
    return docs.join(lookup(stored(dropped.select("doc_id"), purpose)), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_scores(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, scored.where(F.col("score") < KEEP_SCORE), "rejected-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every SimHash group, and one row of it if it is repeated."""
    groups = stored(near_duplicates(docs), "near-duplicate-groups")
    kept = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")), "near-duplicates")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(lookup(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return _without(kept, repeated, "repeated-ids").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where(F.col("n_hit") > 0), "contaminated-documents")


def order_by_source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, ordered so that every stretch has the sources at their weights.

    The order is that of the written files and of the rows within each.
    """
    mixed = mix_sources(docs)
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(*docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``; both follow the order in which the documents were written.

    Documents that come from no written file are ordered by a hash of their text.
    """
    key, tie, size = text_keys()
    if docs.inputFiles():
        part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
        key, tie = F.coalesce(part, F.lit(0)), F.col("_metadata.row_index")
    return assign_shards(docs, key, tie, size)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", order_by_source_mix),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
