"""Jobs that write: the archive sink, the raw zone, ingest, backfill, rebuild, publish.

Every job reads its inputs lazily, materialises each intermediate it reuses once, as
Parquet in a fresh folder under the shared work root (``spark.checkpoint.dir``), and
writes the archive with dynamic partition overwrite, so only the months it means to
change are replaced. No job deletes its input. An ingest that stops while it writes the archive or
publishes is completed by the next one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.operators import merge, reports
from pvlake.operators.dedup import dedup_polls, dedup_primary_key, keep_newest
from pvlake.plans import normalize as norm
from pvlake.plans import tables
from pvlake.schemas import PRIMARY_KEY, READING_COLUMNS
from pvlake.session import new_run_dir
from pvlake.sources import raw_zone
from pvlake.sources.archive import (
    archive_bootstrap,
    archive_scan,
    empty_months,
    finish_install,
    install_months,
    month_filter,
    owe_months,
    owed_months,
    publish_months,
    settle_months,
    was_emptied,
    write_archive,
)
from pvlake.sources.snapshots import require_snapshots, snapshot_scan


class RejectedInputError(ValueError):
    """``on_error='fail'`` and at least one landed item was rejected; nothing was written."""


@dataclass
class IngestResult:
    """What one ingest run did."""

    run_id: str
    metrics: dict
    months_rewritten: list[tuple[int, int]] = field(default_factory=list)
    months_published: list[tuple[int, int]] = field(default_factory=list)
    rejects: int = 0


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return a frame reading it back (lineage cut)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _months(df: DataFrame) -> list[tuple[int, int]]:
    """Distinct ``(year, month)`` of a small frame, collected: one row per calendar month."""
    return sorted((r["year"], r["month"]) for r in df.select("year", "month").distinct().collect())


def changed_months(archive: DataFrame, replica: DataFrame,
                   only: list[tuple[int, int]] | None = None) -> list[tuple[int, int]]:
    """Months the replica lacks or holds differently (optionally among ``only``).

    With ``only`` both sides are restricted to those months first, so only their
    partitions are read.
    """
    if only is not None:
        archive, replica = archive.where(month_filter(only)), replica.where(month_filter(only))
    diff = reports.replica_partition_diff(archive, replica).where(
        F.col("status").isin("missing", "differs"))
    return _months(diff)


def publish_changed_months(spark: SparkSession, archive_path: str, replica_path: str) -> list[tuple[int, int]]:
    """Copy archive months that the replica lacks or holds differently; delete nothing there.

    Returns the months copied. A failed copy raises.
    """
    archive = archive_bootstrap(spark, archive_path)
    months = changed_months(archive, archive_bootstrap(spark, replica_path))
    publish_months(archive, replica_path, months)
    return months


def publish_owed_months(spark: SparkSession, archive_path: str, replica_path: str) -> list[tuple[int, int]]:
    """Publish what this ingest changed and what earlier ones failed to publish; returns the months copied."""
    owed = owed_months(spark, archive_path, replica_path)
    if owed == []:
        return []
    archive = archive_bootstrap(spark, archive_path)
    months = changed_months(archive, archive_bootstrap(spark, replica_path), only=owed)
    publish_months(archive, replica_path, months)
    emptied = [m for m in owed or [] if m not in months and was_emptied(spark, archive_path, *m)]
    empty_months(spark, replica_path, emptied)
    settle_months(spark, archive_path, replica_path)
    return sorted([*months, *emptied])


def ingest_batch(spark: SparkSession, snapshots: DataFrame, archive_path: str,
                 replica_path: str | None = None, quarantine_path: str | None = None,
                 metrics_path: str | None = None, raw_path: str | None = None,
                 on_error: str = "fail") -> IngestResult:
    """Landed snapshots -> validated readings -> merged into the archive -> published.

    ``on_error='fail'`` aborts before writing anything if any item is rejected;
    ``'quarantine'`` appends rejects with reasons to ``quarantine_path`` and goes on.
    Only months gaining at least one new key are rewritten and published, so a second
    run over the same input changes nothing: raw payloads (kept in ``raw_path`` when given) and
    rejects are stored under the fingerprint of their input, ``input_id``. The input is never deleted.
    Months that an earlier run failed to write or to publish are made good.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    run_id = uuid.uuid4().hex
    run = new_run_dir(spark, "ingest")
    scan = require_snapshots(snapshot_scan(snapshots), "the landed snapshots")

    items = _materialize(norm.snapshot_items(scan), f"{run}/items")
    rejects = norm.rejected_items(items)
    n_rejects = rejects.count()
    if n_rejects and on_error == "fail":
        sample = [(r["file_name"], r["device_id"], r["reasons"]) for r in rejects.limit(5).collect()]
        raise RejectedInputError(f"{n_rejects} rejected items, e.g. {sample}")

    finish_install(spark, archive_path)
    kept = _materialize(dedup_polls(norm.valid_candidates(items)), f"{run}/kept")
    by_key = dedup_primary_key(kept).select(*READING_COLUMNS)
    # Every month the batch touches (not only the newest), as a static partition filter.
    archive = archive_bootstrap(spark, archive_path).where(month_filter(_months(kept)))
    appended = _materialize(merge.new_readings(by_key, archive), f"{run}/appended")
    loaded, added = archive.count(), appended.count()
    metrics_row = {"rows_from_json": kept.count(), "rows_loaded_from_archive": loaded,
                   "rows_after_merge": loaded + added, "rows_appended": added}

    if n_rejects and quarantine_path:
        raw_zone.keep_rows(rejects, quarantine_path, raw_zone.input_id(snapshots), n_rejects)
    if raw_path:
        raw_zone.append_raw(snapshots, raw_path)

    months = _months(appended) if added else []
    result = IngestResult(run_id, metrics_row, months, [], n_rejects)
    if months:
        _materialize(archive.where(month_filter(months)).unionByName(appended), f"{run}/months")
        if replica_path:
            owe_months(spark, archive_path, replica_path, months)
        install_months(spark, f"{run}/months", archive_path, months)
    if replica_path:
        result.months_published = publish_owed_months(spark, archive_path, replica_path)
    if metrics_path:
        row = {**metrics_row, "run_id": run_id, "rejects": n_rejects,
               "months_rewritten": len(months),
               "finished_at": datetime.now(timezone.utc).replace(tzinfo=None)}
        spark.createDataFrame([row]).write.mode("append").parquet(metrics_path)
    return result


def backfill(spark: SparkSession, snapshots: DataFrame, archive_path: str,
             replace_existing: bool = False) -> None:
    """Rebuild the whole archive at ``archive_path`` from landed snapshots alone.

    One earliest-poll row per key; the target is replaced completely. An existing archive
    with data is only replaced when ``replace_existing`` says so.
    """
    from pvlake.sources.archive import _has_data_files

    if _has_data_files(spark, archive_path) and not replace_existing:
        raise FileExistsError(f"{archive_path} already holds an archive; pass replace_existing=True")
    scan = require_snapshots(snapshot_scan(snapshots), "the landed snapshots")
    staged = f"{new_run_dir(spark, 'backfill')}/archive"
    by_key = _materialize(dedup_primary_key(norm.kept_readings(scan)).select(*READING_COLUMNS), staged)
    months = sorted({*_months(archive_bootstrap(spark, archive_path)), *_months(by_key)})
    install_months(spark, staged, archive_path, months, replace_all=True)


def rebuild_month(spark: SparkSession, snapshots: DataFrame, archive_path: str,
                  year: int, month: int) -> DataFrame:
    """Recompute one month from landed snapshots and replace only that partition.

    Returns the rebuilt rows. Other months' files are not touched. When the snapshots hold
    no reading of that month nothing is written. The next ingest publishes the month.
    """
    run = new_run_dir(spark, "rebuild")
    scan = snapshot_scan(snapshots)
    by_key = dedup_primary_key(norm.kept_readings(scan)).select(*READING_COLUMNS)
    rows = _materialize(by_key.where((F.col("year") == year) & (F.col("month") == month)), f"{run}/month")
    if rows.limit(1).count():
        install_months(spark, f"{run}/month", archive_path, [(year, month)])
    return rows


def correct_archive(spark: SparkSession, snapshots: DataFrame, archive_path: str) -> DataFrame:
    """Replace provisional figures in the archive by those that gateways reported last.

    Every archived key that the snapshots hold takes the values of its latest poll; no key is added or
    removed. Only months in which a value differs are rewritten, so a second run writes nothing. Returns the
    corrected rows.
    """
    run = new_run_dir(spark, "correct")
    valid = norm.valid_candidates(norm.snapshot_items(snapshot_scan(snapshots)))
    final = _materialize(keep_newest(valid, list(PRIMARY_KEY), list(READING_COLUMNS)), f"{run}/final")
    finish_install(spark, archive_path)
    archive = archive_bootstrap(spark, archive_path).where(month_filter(_months(final)))
    corrected = _materialize(merge.corrections(archive, final), f"{run}/corrected")
    months = _months(corrected)
    if months:
        kept = archive.where(month_filter(months)).join(corrected.select(*PRIMARY_KEY), list(PRIMARY_KEY), "left_anti")
        _materialize(kept.select(*READING_COLUMNS).unionByName(corrected), f"{run}/months")
        install_months(spark, f"{run}/months", archive_path, months)
    return corrected


# Jobs over a folder of tables, writing to fresh folders under the work root.

def partitioned_archive_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive's rows to a new partitioned location and read them back."""
    target = new_run_dir(spark, "archive-copy")
    write_archive(tables.archive(spark, tables_dir), target)
    return archive_scan(spark, target)


def land_raw_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every landed row verbatim to a new raw zone and read it back."""
    target = new_run_dir(spark, "raw-zone")
    raw_zone.append_raw(tables.snapshots(spark, tables_dir), target)
    return raw_zone.read_raw(spark, target).select("source", "file_name", "poll_ts", "poll_date", "payload")


def backfill_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a whole archive from the landed snapshots alone and read it back."""
    target = new_run_dir(spark, "backfill")
    backfill(spark, tables.snapshots(spark, tables_dir), target)
    return archive_scan(spark, target)


def compact_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed snapshots with every payload once to a new folder, check that they restore, and read it back."""
    return raw_zone.write_compacted(tables.snapshots(spark, tables_dir), new_run_dir(spark, "compacted"))
