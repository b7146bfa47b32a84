"""Session settings and the shared work folder.

Jobs that must cut lineage or stage files write under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster). Only when it is unset on a local
master, as in unit tests, is a fresh local folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings pvlake jobs are written for; ``builder`` applies them to new sessions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles start wide and adaptive execution merges small partitions to this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "pvlake") -> SparkSession.Builder:
    """A session builder with ``RECOMMENDED_CONF`` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set
    and the master is local, registers a fresh local folder; on a cluster it raises, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for pvlake jobs")
    root = tempfile.mkdtemp(prefix="pvlake-work-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/pvlake/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet in a fresh folder under the work root and read it back.

    Cuts the lineage: later uses read the written table instead of recomputing ``df``, and
    the table survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
