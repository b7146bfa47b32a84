"""The raw zone: landed payloads kept verbatim, replayable, partitioned by poll day.

Nothing is parsed or deduplicated on the way in, so a payload that fails to decode today
can be decoded again after a fix. Files are gzip-compressed JSON lines, one per payload,
partitioned by ``poll_date`` (the UTC day of the poll time, null when unknown) and ``input_id``, a
fingerprint of the landed rows of one run, so that a repeated run replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlake.functions.columns import poll_time_from_name, utc_date_of_epoch

# Microsecond, offset-qualified timestamps, so landed_at survives the text round trip.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RAW_ZONE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("poll_ts", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("poll_date", T.DateType()),
])


def stamp_raw(snapshots: DataFrame) -> DataFrame:
    """Every landed row, whatever its name or content, with ``poll_ts`` and ``poll_date``."""
    return snapshots.select(
        "source", "file_name", "landed_at",
        poll_time_from_name("file_name").alias("poll_ts"), "payload",
    ).withColumn("poll_date", utc_date_of_epoch("poll_ts"))


def input_id(snapshots: DataFrame) -> str:
    """A fingerprint of landed rows: equal for equal rows in any order."""
    row = F.xxhash64("source", "file_name", "landed_at", "payload").cast("decimal(20,0)")
    n, total = snapshots.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def _holds(spark: SparkSession, path: str, fmt: str, input_id: str, rows: int) -> bool:
    """Whether all rows of an input are stored at ``path`` already."""
    from pvlake.sources.archive import _has_data_files

    schema = "input_id string"
    return _has_data_files(spark, path) and (
        spark.read.schema(schema).format(fmt).load(path).where(F.col("input_id") == input_id).count() == rows)


def keep_rows(rows: DataFrame, path: str, input_id: str, count: int) -> None:
    """Store the ``count`` rows that one input gave; if they are there already, nothing is written."""
    if not _holds(rows.sparkSession, path, "parquet", input_id, count):
        (rows.withColumn("input_id", F.lit(input_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("input_id").parquet(path))


def append_raw(snapshots: DataFrame, path: str) -> None:
    """Add landed rows to the raw zone at ``path``; the same rows a second time write nothing."""
    own = input_id(snapshots)
    if _holds(snapshots.sparkSession, path, "json", own, int(own.split("-")[0])):
        return
    (stamp_raw(snapshots).withColumn("input_id", F.lit(own))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
     .option("ignoreNullFields", "false").option("timestampFormat", _TS_FORMAT)
     .partitionBy("poll_date", "input_id").json(path))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone with its fixed schema; payload text exactly as landed."""
    return spark.read.schema(RAW_ZONE).option("timestampFormat", _TS_FORMAT).json(path).select(*RAW_ZONE.names)


# The compacted zone: each gateway's payload once, under its digest, with all files that carried it.

class RestoreError(ValueError):
    """A compacted zone does not give back exactly the rows that it was made from."""


def compact(snapshots: DataFrame) -> DataFrame:
    """One row for each different payload of a gateway: ``payload``, ``n_files`` and ``files``.

    ``files`` has the name and landing time of every row that carried the payload, repeated rows included,
    in order of landing. Rows are grouped by the payload's SHA-256, so equal payloads meet without being compared.
    """
    file = F.struct("file_name", "landed_at")
    in_order = lambda a, b: (F.when(a["landed_at"] < b["landed_at"], -1).when(a["landed_at"] > b["landed_at"], 1)
                             .when(a["file_name"] < b["file_name"], -1).when(a["file_name"] > b["file_name"], 1).otherwise(0))
    grouped = snapshots.groupBy("source", F.sha2("payload", 256).alias("digest")).agg(
        F.any_value("payload").alias("payload"), F.collect_list(file).alias("files"))
    return grouped.select("source", "payload", F.size("files").cast("long").alias("n_files"), F.array_sort("files", in_order).alias("files"))


def restore(compacted: DataFrame) -> DataFrame:
    """The landed rows that a compacted zone was made from."""
    return compacted.select("source", F.explode("files").alias("file"), "payload").select(
        "source", "file.file_name", "file.landed_at", "payload")


def write_compacted(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the compacted zone to the new folder ``path``, restore it and compare with the input.

    Returns the stored zone. Raises RestoreError if any row is missing, added or altered; the folder
    then stays for inspection. The input is never changed.
    """
    compact(snapshots).write.option("compression", "zstd").parquet(path)
    stored = snapshots.sparkSession.read.parquet(path)
    key = ["source", "file_name", "landed_at", F.sha2("payload", 256).alias("digest")]
    both = (snapshots.select(*key, F.lit(1).alias("n")).unionAll(restore(stored).select(*key, F.lit(-1).alias("n"))))
    wrong = both.groupBy("source", "file_name", "landed_at", "digest").agg(F.sum("n").alias("n")).where("n != 0")
    example = wrong.select("source", "file_name", "n").limit(3).collect()
    if example:
        raise RestoreError(f"the zone at {path} differs from its input, e.g. {[tuple(r) for r in example]}")
    return stored
