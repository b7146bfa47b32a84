"""Merging a batch of readings into the archive, and what the merge needs to know.

The archive is the state: a key ``(serial_number, period_end_time)`` that is archived
always keeps its archived row, so re-running a batch adds nothing. Jobs restrict the archive
to the months a batch touches (every such month, not only the newest) with a filter on the
partition columns before calling these operators, so other months are never read or
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pvlake.functions.columns import month_floor
from pvlake.schemas import PRIMARY_KEY, READING_COLUMNS

PK = list(PRIMARY_KEY)
MONTH = ["year", "month"]


def new_readings(batch_by_key: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows of ``batch_by_key`` (one per key) whose key is not archived: the rows to append.

    Only the key and partition columns of the archive are read. Pass an archive already
    restricted to the batch's months (see ``ingest_batch``) to prune the scan as well.
    """
    archived_keys = archive.select(*PK, *MONTH)
    return batch_by_key.join(archived_keys, [*PK, *MONTH], "left_anti").select(*READING_COLUMNS)


def merge_into_archive(archive: DataFrame, batch_by_key: DataFrame,
                       observation: Observation | None = None,
                       touched: DataFrame | None = None) -> DataFrame:
    """Every archived row unchanged plus every new key's batch row: one row per key.

    With ``observation``, the merge reports while it runs: ``rows_loaded_from_archive``,
    ``rows_appended`` and ``rows_after_merge`` are collected from the rows as they stream
    through whatever action consumes the result, without a separate job. ``touched`` may be
    the archive restricted to the batch's months; only it is then searched for the keys.
    """
    old = archive.select(*READING_COLUMNS).withColumn("_new", F.lit(False))
    new = new_readings(batch_by_key, archive if touched is None else touched).withColumn("_new", F.lit(True))
    merged = old.unionByName(new)
    if observation is not None:
        merged = merged.observe(
            observation,
            F.count_if(~F.col("_new")).alias("rows_loaded_from_archive"),
            F.count_if(F.col("_new")).alias("rows_appended"),
            F.count(F.lit(1)).alias("rows_after_merge"),
        )
    return merged.drop("_new")


def corrections(archive: DataFrame, final: DataFrame) -> DataFrame:
    """Rows of ``final`` (one per key) whose key is archived with other values."""
    values = [c for c in READING_COLUMNS if c not in (*PK, *MONTH)]
    held = archive.select(*PK, *MONTH, F.struct(*values).alias("_held"))
    return final.join(held, [*PK, *MONTH]).where(~F.struct(*values).eqNullSafe(F.col("_held"))).select(*READING_COLUMNS)


def union_archive_batch(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Archived rows and batch rows stacked by name with an ``origin`` column; no dedup."""
    return (archive.select(*READING_COLUMNS).withColumn("origin", F.lit("archive"))
            .unionByName(batch.select(*READING_COLUMNS).withColumn("origin", F.lit("batch"))))


def months_to_rewrite(appended: DataFrame) -> DataFrame:
    """Months gaining at least one new key, with the count; empty when nothing is new."""
    return appended.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("rows_appended"))


def months_touched(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """Every month a batch falls in, with its batch rows and the archived rows to load."""
    batch_counts = batch.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("batch_rows"))
    archive_counts = archive.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("archived_rows"))
    return batch_counts.join(archive_counts, MONTH, "left").select(
        *MONTH, "batch_rows", F.coalesce("archived_rows", F.lit(0)).alias("archived_rows"))


def ingest_metrics(batch: DataFrame, batch_by_key: DataFrame, archive: DataFrame) -> DataFrame:
    """The four row counts of one ingest batch, as one row, from per-month counts.

    ``rows_from_json``: normalized rows; ``rows_loaded_from_archive``: archived rows in the
    touched months; ``rows_appended``: new keys; ``rows_after_merge``: loaded + appended.
    """
    per_month = months_touched(batch, archive).agg(
        F.sum("batch_rows").alias("rows_from_json"),
        F.sum("archived_rows").alias("rows_loaded_from_archive"))
    appended = new_readings(batch_by_key, archive).agg(F.count(F.lit(1)).alias("rows_appended"))
    counts = per_month.unionByName(
        appended, allowMissingColumns=True).agg(
        F.coalesce(F.sum("rows_from_json"), F.lit(0)).cast("bigint").alias("rows_from_json"),
        F.coalesce(F.sum("rows_loaded_from_archive"), F.lit(0)).cast("bigint").alias("rows_loaded_from_archive"),
        F.coalesce(F.sum("rows_appended"), F.lit(0)).cast("bigint").alias("rows_appended"),
    )
    return counts.select(
        "rows_from_json", "rows_loaded_from_archive",
        (F.col("rows_loaded_from_archive") + F.col("rows_appended")).alias("rows_after_merge"),
        "rows_appended",
    )


def _month_number(year="year", month="month"):
    return F.col(year) * 12 + (F.col(month) - 1)


def late_readings(batch_by_key: DataFrame, archive: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """New keys whose month is older than the newest archived month.

    These are the rows a merge that loaded only the newest month would have destroyed. The
    newest month is a scalar subquery over the partition columns. ``touched`` may be the archive restricted
    to the batch's months; only it is then searched for the keys.
    """
    newest = archive.select(F.max(_month_number())).scalar()
    new = new_readings(batch_by_key, archive if touched is None else touched)
    return new.where(_month_number() < newest).select(
        "serial_number", "period_end_time", "year", "month")


def latest_month_slice(archive: DataFrame) -> DataFrame:
    """Archived rows from the first instant of the newest archived month onward.

    The month is the UTC month of the largest ``period_end_time`` (not the wall clock, not
    the last 30 days). The cut-off is also stated on the partition columns, for pruning.
    """
    start = archive.select(F.max(month_floor("period_end_time"))).scalar()
    start_instant = F.timestamp_seconds(F.unix_date(start).cast("bigint") * 86400)
    cut = F.year(start) * 12 + (F.month(start) - 1)
    return archive.where((_month_number() >= cut) & (F.col("period_end_time") >= start_instant))


def archive_high_watermark(archive: DataFrame) -> DataFrame:
    """Newest ``period_end_time`` (null when empty) and the row count, as one row."""
    return archive.agg(F.max("period_end_time").alias("latest"), F.count(F.lit(1)).alias("rows"))


def time_coverage(merged: DataFrame) -> DataFrame:
    """First and last ``period_end_time`` of a frame, as one row (nulls when empty)."""
    return merged.agg(F.min("period_end_time").alias("start"), F.max("period_end_time").alias("end"))


def cluster_by_key(archive: DataFrame) -> DataFrame:
    """Rows with ``position``: their 1-based rank in ascending ``(serial_number, period_end_time)``.

    ``orderBy`` range-partitions the rows by key; each row records its range partition and
    its index there, and that frame is written once to the shared work folder so both are
    fixed. Positions are the partition's offset (a running sum over one count per
    partition, a tiny table) plus the row's index: no single-task window over all rows.
    """
    from pyspark.sql import Window

    from pvlake.session import materialize

    sorted_rows = materialize(archive.orderBy(*PK).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()), "cluster-by-key")
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    placed = sorted_rows.join(F.broadcast(offsets), "_pid")
    return placed.select(
        *READING_COLUMNS,
        (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).alias("position"),
    )
