"""The newest reading of every inverter, kept current while snapshots land.

The stored table is the stream's only state: each micro-batch merges its own newest readings into the version that
the one before it left. A merge keeps the better of two rows, so neither the order of files nor a repeated
micro-batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pvlake.functions.columns import interval_to_micros
from pvlake.operators.dedup import RANK_FIELDS
from pvlake.plans import normalize as norm
from pvlake.sources.snapshots import snapshot_scan
from pvlake.streaming.ingest import snapshot_stream

SHOWN = ("source", "device_id", "period_end_time", "watts", "watt_hours_today", "inverter_temperature_Celsius", "flags")


def newest_readings(valid: DataFrame) -> DataFrame:
    """serial_number, ``best`` (its newest reading, as last reported, behind its rank) and last_poll_ts."""
    seconds = F.floor(interval_to_micros("period_duration") / 1_000_000)
    rank = F.struct((-F.unix_micros("period_end_time")).alias("age"), F.col("poll_ts").isNull().alias("poll_missing"),
                    (-F.col("poll_ts")).alias("polled"), *RANK_FIELDS[2:])
    shown = valid.withColumn("watts", F.when(seconds > 0, F.col("joules_produced") / seconds))
    return shown.groupBy("serial_number").agg(F.min(F.struct(rank.alias("rank"), F.struct(*SHOWN).alias("shown"))).alias("best"),
                                              F.max("poll_ts").alias("last_poll_ts"))


def _version(path: str, batch_id: int) -> str:
    return f"{path}/versions/{batch_id}"


def start_live_table(spark: SparkSession, landing_path: str, path: str, max_files_per_trigger: int | None = None,
                     processing_time: str | None = None) -> StreamingQuery:
    """Keep the table at ``path`` current; read it with ``read_live_table``.

    Takes what has landed and stops, or goes on every ``processing_time``. A later start goes on from there. Of
    the versions that this run wrote it removes all but the last two, which readers may still use.
    """
    written = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = newest_readings(norm.valid_candidates(norm.snapshot_items(snapshot_scan(batch))))
        if batch_id:
            stored = spark.read.parquet(_version(path, batch_id - 1))
            newest = stored.unionByName(newest).groupBy("serial_number").agg(
                F.min("best").alias("best"), F.max("last_poll_ts").alias("last_poll_ts"))
        newest.write.mode("overwrite").parquet(_version(path, batch_id))
        written.append(batch_id)
        if len(written) > 2:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_version(path, written.pop(0)))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (snapshot_stream(spark, landing_path, max_files_per_trigger).writeStream
            .option("checkpointLocation", f"{path}/checkpoint").foreachBatch(merge).trigger(**trigger).start())


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per inverter: its newest reading, where it was reported, and its latest poll."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/versions")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS"))
    latest = max(int(f.getPath().getParent().getName()) for f in done)
    return spark.read.parquet(_version(path, latest)).select("serial_number", "best.shown.*", "last_poll_ts")
