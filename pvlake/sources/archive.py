"""The readings archive: Parquet partitioned by ``year=``/``month=``, plus its replica.

On disk ``period_duration`` is bigint microseconds (readable by any Parquet tool) and
timestamps are stored as TIMESTAMP_MICROS. In frames the duration is a day-time interval.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.columns import interval_to_micros, micros_to_interval
from pvlake.schemas import ARCHIVE_FILE_SCHEMA, READING_COLUMNS, READINGS


def _has_data_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if fs.isFile(hpath):
        return True
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def from_stored(df: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Stored archive rows (duration in microseconds) to contract rows (interval), after the columns ``also``."""
    return df.withColumn("period_duration", micros_to_interval("period_duration")).select(
        *also, *READING_COLUMNS)


def to_stored(df: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Contract rows to the stored form: duration as bigint microseconds."""
    return df.withColumn("period_duration", interval_to_micros("period_duration")).select(
        *also, *READING_COLUMNS)


def archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive at ``path`` with the fixed 16-column schema.

    Works on a ``year=/month=`` directory (filters on year and month prune partitions) and
    on a flat Parquet export holding year and month as columns (row groups are skipped by
    statistics instead).
    """
    reader = spark.read.schema(ARCHIVE_FILE_SCHEMA)
    return from_stored(reader.parquet(path))


def empty_readings(spark: SparkSession) -> DataFrame:
    """Zero rows with the full readings schema."""
    return spark.createDataFrame([], READINGS)


def archive_bootstrap(spark: SparkSession, path: str) -> DataFrame:
    """``archive_scan``, or zero rows with the full schema when the archive is missing or empty.

    Makes the very first merge an ordinary merge into an empty archive.
    """
    if not _has_data_files(spark, path):
        return empty_readings(spark)
    return archive_scan(spark, path)


def month_filter(months: list[tuple[int, int]]):
    """A predicate on the partition columns selecting exactly ``months``."""
    if not months:
        return F.lit(False)
    cond = None
    for y, m in months:
        term = (F.col("year") == y) & (F.col("month") == m)
        cond = term if cond is None else cond | term
    return cond


class _SessionConf:
    """Temporarily set SQL settings that have no per-write option."""

    def __init__(self, spark: SparkSession, conf: dict[str, str]):
        self.spark, self.conf, self.saved = spark, conf, {}

    def __enter__(self):
        for k, v in self.conf.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)


def write_archive(df: DataFrame, path: str, replace_all: bool = False,
                  num_partitions: int | None = None, apart: tuple[str, ...] = ()) -> None:
    """Write readings as zstd Parquet partitioned by ``year``/``month``, files sorted by key.

    Columns named in ``apart`` partition the target first, so that each of their values has months of its own.

    By default only the months present in ``df`` are replaced (dynamic partition
    overwrite); other months' files are never touched. ``replace_all`` replaces the whole
    target, for a rebuild. Rows are range-partitioned by ``(year, month, serial_number)``
    so that one month spreads over several tasks, and sorted within each task by
    ``(year, month, serial_number, period_end_time)`` so each file is in key order.
    """
    spark = df.sparkSession
    stored = to_stored(df, apart)
    key = (*apart, "year", "month", "serial_number", "period_end_time")
    # Without an explicit count adaptive execution coalesces the range partitions towards its
    # advisory size, so a small month rewrite yields a few files, not one per shuffle partition.
    ranged = (stored.repartitionByRange(num_partitions, *key) if num_partitions
              else stored.repartitionByRange(*key))
    laid_out = ranged.sortWithinPartitions(*key)
    writer = (laid_out.write.mode("overwrite")
              .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
              .option("compression", "zstd")
              .partitionBy(*apart, "year", "month"))
    with _SessionConf(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        writer.parquet(path)


def publish_months(archive: DataFrame, target: str, months: list[tuple[int, int]]) -> None:
    """Copy ``months`` of the archive to the replica at ``target``; nothing is deleted there.

    Each listed month's replica partition becomes exactly the archive's rows (dynamic
    overwrite of that partition only); other replica months stay as they are. Any write
    failure propagates to the caller.
    """
    if not months:
        return
    write_archive(archive.where(month_filter(months)), target)


def _month_folder(path: str, year: int, month: int) -> str:
    return f"{path.rstrip('/')}/year={year}/month={month}"


def empty_months(spark: SparkSession, path: str, months: list[tuple[int, int]]) -> None:
    """Leave ``months`` without rows; writing a table by its months cannot do so."""
    for year, month in months:
        nothing = to_stored(empty_readings(spark)).drop("year", "month")
        nothing.write.mode("overwrite").parquet(_month_folder(path, year, month))


def was_emptied(spark: SparkSession, path: str, year: int, month: int) -> bool:
    """Whether the archive has the month, but no rows in it."""
    folder = _month_folder(path, year, month)
    return _has_data_files(spark, folder) and spark.read.parquet(folder).isEmpty()


# Notes in the folder <archive>.notes, which no overwrite of the archive touches. They say what an interrupted
# run has left to do. A note that was itself cut short reads as an empty one.

def _note_file(spark: SparkSession, archive_path: str, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{archive_path.rstrip('/')}.notes", f"{name}.json")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _write_note(spark: SparkSession, archive_path: str, name: str, note: dict) -> None:
    fs, path = _note_file(spark, archive_path, name)
    out = fs.create(path, True)
    out.writeBytes(json.dumps(note))
    out.close()


def _read_note(spark: SparkSession, archive_path: str, name: str) -> dict | None:
    fs, path = _note_file(spark, archive_path, name)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    try:
        return json.loads(text)
    except ValueError:
        return {}


def install_months(spark: SparkSession, staged: str, archive_path: str, months: list[tuple[int, int]],
                   replace_all: bool = False, emptied: list[tuple[int, int]] = ()) -> None:
    """Replace ``months`` of the archive by those of the Parquet table ``staged``, or all it holds.

    A month without rows in ``staged`` keeps what it has, unless it is among ``emptied``.

    Every write to an archive in use goes this way. One that was interrupted is completed first, so that it
    cannot overwrite this one later; if this one is interrupted, ``finish_install`` repeats it. All replicas that
    the archive was ever published to are noted to lack the months.
    """
    finish_install(spark, archive_path)
    for name in _note_names(spark, archive_path):
        if name.startswith(_REPLICA):
            _owe(spark, archive_path, name, months)
    _write_note(spark, archive_path, "install", {"staged": staged, "months": months, "replace_all": replace_all,
                                               "emptied": list(emptied)})
    finish_install(spark, archive_path)


def finish_install(spark: SparkSession, archive_path: str) -> None:
    """Repeat the last ``install_months`` if it was interrupted."""
    note = _read_note(spark, archive_path, "install")
    if note and note["months"]:
        rows = spark.read.parquet(note["staged"])
        if note.get("replace_all"):
            write_archive(rows, archive_path, replace_all=True)
        else:
            write_archive(rows.where(month_filter(note["months"])), archive_path)
            empty_months(spark, archive_path, note.get("emptied", []))
        _write_note(spark, archive_path, "install", {"months": []})


def _note_names(spark: SparkSession, archive_path: str) -> list[str]:
    fs, path = _note_file(spark, archive_path, "install")
    folder = path.getParent()
    return [f.getPath().getName().removesuffix(".json") for f in fs.listStatus(folder)] if fs.exists(folder) else []


_REPLICA = "publish-"


def _replica_note(replica_path: str) -> str:
    return _REPLICA + hashlib.sha256(replica_path.encode()).hexdigest()[:16]


def owed_months(spark: SparkSession, archive_path: str, replica_path: str) -> list[tuple[int, int]] | None:
    """Months that changed since they were last published to the replica; None if any may have."""
    return _owed(spark, archive_path, _replica_note(replica_path))


def owe_months(spark: SparkSession, archive_path: str, replica_path: str, months: list[tuple[int, int]]) -> None:
    """Note, before the archive changes, that ``months`` must be published."""
    _owe(spark, archive_path, _replica_note(replica_path), months)


def _owed(spark: SparkSession, archive_path: str, name: str) -> list[tuple[int, int]] | None:
    note = _read_note(spark, archive_path, name)
    return [] if note is None else [tuple(m) for m in note["months"]] if note else None


def _owe(spark: SparkSession, archive_path: str, name: str, months: list[tuple[int, int]]) -> None:
    owed = _owed(spark, archive_path, name)
    if owed is not None:
        _write_note(spark, archive_path, name, {"months": sorted({*owed, *months})})


def settle_months(spark: SparkSession, archive_path: str, replica_path: str) -> None:
    """Note that the replica lacks nothing."""
    _write_note(spark, archive_path, _replica_note(replica_path), {"months": []})
