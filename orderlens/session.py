"""Session settings and the shared folders a job may write to.

Jobs never pick a machine-local folder: durable state (checkpoints, stream
progress, intermediate tables) goes under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings every job relies on; the cluster may override sizes.
JOB_SETTINGS = {
    # Batch jobs need no web page; stage and task times go to the event log.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (seen order ids, join buffers, running counts) can outgrow
    # executor memory; RocksDB keeps it on local disk, checkpointed as usual.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "orderlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the job settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Split the file scans of the jobs run meanwhile into about four tasks per core.

    By default Spark aims at one task per core. One more than that then waits
    for a second wave, which can double the time of the scan.
    """
    setting = "spark.sql.files.minPartitionNum"
    own = spark.conf.get(setting, None)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(setting) if own is None else spark.conf.set(setting, own)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, else from the checkpoint folder
    already set on the SparkContext. A local session runs on one machine,
    whose temporary folder is then the shared folder; on a cluster a missing
    setting is an error, never a silent machine-local folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    value = value or sc.getCheckpointDir()
    if value:
        return value
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="orderlens-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(f"{CHECKPOINT_SETTING} is not set; jobs need a shared folder for durable state")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This ends its lineage, survives lost executors and tells Spark its true
    size, so that later joins are planned for it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
