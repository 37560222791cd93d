"""Session settings and the shared working folder.

Jobs that cut lineage, save models or keep streaming state write under the
folder the cluster names in ``spark.checkpoint.dir``. It is read from the
session, never invented here: on a cluster it must be shared storage that every
executor and the driver can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings for large clusters: start with many shuffle partitions and let adaptive
# execution merge them to ~256 MB each, split skewed join partitions, read files in
# 256 MB splits and keep streaming state (one row per offense, growing with the feed)
# in RocksDB instead of executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "panelcast", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions; ANSI mode stays on so bad casts
    fail loudly instead of producing nulls. ``cluster`` adds ``CLUSTER_SETTINGS``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if cluster:
        conf.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "(for example with SparkContext.setCheckpointDir) before running this job"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def result_dir(spark: SparkSession, job: str, output: str | None) -> str:
    """Where ``job`` writes its result: ``output``, or a fresh folder under the shared checkpoint folder."""
    return output or f"{work_dir(spark, job)}/result"
