"""Spark session defaults and the shared working folder.

Jobs that write tables or keep streaming checkpoints place them below the
folder the cluster names in ``spark.checkpoint.dir``.  The folder must be on
shared storage (HDFS, S3, a network mount): executors write to it and
restarted jobs read it back.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for: adaptive execution re-plans joins
# and coalesces partitions at run time, and splits skewed join partitions
# (one walk-in customer may hold a large share of all invoices).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster (hundreds of executors, tens of terabytes of
# feed).  Start with many shuffle partitions and let adaptive execution
# coalesce them to about 256 MB each; read input splits of 512 MB; split a
# join partition once it is five times the median and over 256 MB; broadcast
# a join side that measures under 64 MB at run time; keep streaming state in
# RocksDB so de-duplication state can outgrow executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tillwise", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``;
    ``cluster=True`` adds the large-cluster settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would be
    lost with its executor.  A local-mode session (one machine, as in tests)
    that names none gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tillwise-")
        sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///tmp/tillwise) before running jobs that write")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def full_path(path: str) -> str:
    """A local path from the root; a path with a scheme, as of a remote store, stays as it is."""
    return path.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)


def written(df: DataFrame) -> DataFrame:
    """Write a table to a new folder of the shared storage and read it back.

    Unlike a cached table it outlives lost executors, and no later read of changed inputs is answered from it.
    """
    path = f"{work_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables written from one input folder.

    Outputs of different input folders never share a path, and a rerun over
    the same inputs replaces its own outputs.
    """
    tag = hashlib.sha1(full_path(data_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/tillwise-{tag}"
