"""Landed snapshots: a table of payloads, or a landing directory of files.

Either way the result is the *scan set*: one row per landed file whose name ends in
``.json`` or ``.json.gz`` (case-sensitive), with the poll time taken from the name, and
the payload text untouched. Repeated rows are kept; dedup happens on readings, later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.columns import poll_time_from_name, scan_set_name
from pvlake.schemas import SNAPSHOT_TABLE

SCAN_COLUMNS = ("source", "file_name", "landed_at", "poll_ts", "payload")


class NoSnapshotsError(FileNotFoundError):
    """The input location is missing or holds no snapshot file."""


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot table (``source, file_name, landed_at, payload``) with a fixed schema."""
    if not _path_exists(spark, path):
        raise NoSnapshotsError(f"snapshot location does not exist: {path}")
    return spark.read.schema(SNAPSHOT_TABLE).parquet(path)


def read_landing_directory(spark: SparkSession, root: str) -> DataFrame:
    """Files landed under ``root/<source>/<name>``, one row per file, as a snapshot table.

    Each file is read whole (``wholetext``); ``.gz`` files are decompressed by extension.
    ``landed_at`` is the file's modification time. Zero-byte files, which the text reader passes over,
    have an empty payload.
    """
    if not _path_exists(spark, root):
        raise NoSnapshotsError(f"landing directory does not exist: {root}")
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{json,json.gz}"}
    files = spark.read.options(**options).text(root, wholetext=True)
    return landed_files_as_snapshots(files).unionByName(_blank_files(spark, files.inputFiles(), root, options))


def _blank_files(spark: SparkSession, names: list[str], root: str, options: dict[str, str]) -> DataFrame:
    """Rows for the zero-byte files among ``names``, which no reader of Spark returns.

    ``names`` is Spark's own list of the files. Those with bytes are known without reading them; only the
    others are then asked for their time.
    """
    listed = spark.createDataFrame([(n,) for n in names], "file string").repartition("file")
    filled = spark.read.options(**options).format("binaryFile").load(root).select(F.col("_metadata.file_path").alias("file"))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    blank = []
    # One lists file:///a and the other file:/a.
    same = F.regexp_replace("file", "^([^/:]+:)/+", "$1/")
    for row in listed.withColumn("_f", same).join(filled.select(same.alias("_f")), "_f", "left_anti").toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.file))
        status = path.getFileSystem(conf).getFileStatus(path)
        blank.append((path.getParent().getName(), path.getName(), status.getModificationTime()))
    return spark.createDataFrame(blank, "source string, file_name string, ms long").select(
        "source", "file_name", F.timestamp_millis("ms").alias("landed_at"), F.lit("").alias("payload"))


def _folder(path: str) -> Column:
    """The folder that a file lies in: its gateway."""
    return F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)


def landed_files_as_snapshots(files: DataFrame) -> DataFrame:
    """Whole-text file rows (with ``_metadata``) as snapshot rows: the source is the folder."""
    files = files.select("value", "_metadata.file_path", "_metadata.file_name",
                         "_metadata.file_modification_time")
    return files.select(
        _folder("file_path").alias("source"),
        F.col("file_name"),
        F.col("file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """The scan set of a snapshot table: ``source, file_name, landed_at, poll_ts, payload``."""
    return snapshots.where(scan_set_name("file_name")).select(
        "source", "file_name", "landed_at",
        poll_time_from_name("file_name").alias("poll_ts"), "payload",
    )


def spread(scan: DataFrame) -> DataFrame:
    """The scan set dealt evenly over tasks, for parsing.

    Spark cuts stored tables by their size, but payloads compress so well that a small file can hold
    most of the JSON, which one task would then have to parse alone.
    """
    return scan.repartition("source", "file_name", "landed_at")


def require_snapshots(scan: DataFrame, where: str = "input") -> DataFrame:
    """Raise ``NoSnapshotsError`` when the scan set is empty; otherwise return it.

    Costs one short job that stops at the first matching row.
    """
    if scan.select(F.lit(1)).limit(1).count() == 0:
        raise NoSnapshotsError(f"no .json or .json.gz snapshot in {where}")
    return scan


def union_snapshots(*tables: DataFrame) -> DataFrame:
    """Union-all of snapshot tables by column name; device sets never need to agree."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
