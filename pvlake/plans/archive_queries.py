"""Archive-side jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They read the archive (and, for merge questions, the landed snapshots) and answer what a
merge would load, add, change or leave alone, without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlake.operators import merge, reports
from pvlake.plans import normalize as norm
from pvlake.plans import tables
from pvlake.schemas import READING_COLUMNS
from pvlake.session import materialize
from pvlake.sources.archive import month_filter


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with its fixed 16-column schema (duration as an interval)."""
    return tables.archive_strict(spark, tables_dir)


def archive_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive, or zero rows with the full schema when it is missing or empty."""
    return tables.archive(spark, tables_dir)


def cluster_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with their 1-based position in ``(serial_number, period_end_time)`` order."""
    return merge.cluster_by_key(tables.archive(spark, tables_dir))


def latest_month_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows of the newest archived month."""
    return merge.latest_month_slice(tables.archive(spark, tables_dir))


def archive_high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest archived event time and the archive's row count."""
    return merge.archive_high_watermark(tables.archive(spark, tables_dir))


def month_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived end time with the first day of its UTC month."""
    return reports.month_floor_report(tables.archive(spark, tables_dir))


def archive_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive month: rows, inverters, time range and energy."""
    return reports.archive_partition_stats(tables.archive(spark, tables_dir))


def audit_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows that break the readings contract, with their problems."""
    return reports.audit_archive(tables.archive(spark, tables_dir))


def replica_partition_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month status of the replica against the archive."""
    return reports.replica_partition_diff(tables.archive(spark, tables_dir),
                                          tables.replica(spark, tables_dir))


def _batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Normalized readings (per ``(sn, created)``) and the same reduced to one per key.

    The kept readings are written once to the shared work folder, so the landed snapshots
    are parsed and deduplicated once however often the batch is used.
    """
    kept = materialize(norm.kept_readings(tables.scan_set(spark, tables_dir)), "kept-readings")
    by_key = norm.dedup_primary_key(kept).select(*READING_COLUMNS)
    return kept.select(*READING_COLUMNS), by_key


def _touched(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """The archive's partitions of the months in the (stored) batch."""
    months = [(r["year"], r["month"]) for r in batch.select("year", "month").distinct().collect()]
    return archive.where(month_filter(months))


def merge_into_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after merging the landed snapshots: archived rows plus new keys."""
    batch, by_key = _batch(spark, tables_dir)
    archive = tables.archive(spark, tables_dir)
    return merge.merge_into_archive(archive, by_key, touched=_touched(archive, batch))


def union_archive_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows and normalized rows stacked, each marked with its origin."""
    batch, _ = _batch(spark, tables_dir)
    return merge.union_archive_batch(tables.archive(spark, tables_dir), batch)


def detect_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: did merging the landed snapshots change the archive?"""
    archive = tables.archive(spark, tables_dir)
    _, by_key = _batch(spark, tables_dir)
    return reports.detect_change(archive, merge.merge_into_archive(archive, by_key))


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event time of the merged archive."""
    _, by_key = _batch(spark, tables_dir)  # keys in both have the same times
    return merge.time_coverage(tables.archive(spark, tables_dir).select(*READING_COLUMNS).unionByName(by_key))


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four row counts of ingesting the landed snapshots, as one row."""
    batch, by_key = _batch(spark, tables_dir)
    return merge.ingest_metrics(batch, by_key, _touched(tables.archive(spark, tables_dir), batch))


def skip_noop_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months that gain at least one new key (the only months to rewrite)."""
    batch, by_key = _batch(spark, tables_dir)
    return merge.months_to_rewrite(merge.new_readings(by_key, _touched(tables.archive(spark, tables_dir), batch)))


def months_touched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month the landed readings fall in, with the archived rows a merge must load."""
    batch, _ = _batch(spark, tables_dir)
    return merge.months_touched(batch, _touched(tables.archive(spark, tables_dir), batch))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New readings older than the newest archived month."""
    batch, by_key = _batch(spark, tables_dir)
    archive = tables.archive(spark, tables_dir)
    return merge.late_readings(by_key, archive, touched=_touched(archive, batch))


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inverter and UTC day: archived readings and the energy they report."""
    return reports.daily_energy(tables.archive(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inverter, the holes between consecutive archived readings, as lost periods."""
    return reports.reading_gaps(tables.archive(spark, tables_dir))
