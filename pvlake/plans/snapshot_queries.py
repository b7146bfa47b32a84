"""Snapshot-side jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They read the landed snapshot table and expose one step of the normalisation, or a report
about the landed data, as a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    epoch_to_utc as _epoch_to_utc,
    hex_to_uint64 as _hex_to_uint64,
    poll_time_from_name as _poll_time_from_name,
    seconds_to_duration as _seconds_to_duration,
    utc_month_of_epoch,
    utc_year_of_epoch,
)
from pvlake.operators import contract, reports, reshape
from pvlake.operators.dedup import dedup_polls as _dedup_polls
from pvlake.operators.dedup import dedup_primary_key as _dedup_primary_key
from pvlake.plans import normalize as norm
from pvlake.plans import tables
from pvlake.schemas import LAST_READING_FIELDS, READING_COLUMNS, RENAMES
from pvlake.sources.snapshots import require_snapshots

LANDING = ["source", "file_name", "landed_at"]


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (tables.scan_set(spark, tables_dir)
            .transform(reshape.decode_snapshot_json)
            .transform(reshape.drop_envelope_keys)
            .transform(reshape.unpivot_devices))


def _pcu_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.inverter_channels(tables.scan_set(spark, tables_dir), keep_empty=False)


def _nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pcu_channels(spark, tables_dir).transform(reshape.project_nested_reading)


def _renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_nested(spark, tables_dir).transform(reshape.drop_unused_fields)
            .transform(reshape.rename_fields))


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed ``.json``/``.json.gz`` file with its poll time; fails when there is none."""
    return require_snapshots(tables.scan_set(spark, tables_dir), tables_dir)


def union_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All gateways' landed snapshot files in one frame, whatever device set each holds."""
    return tables.scan_set(spark, tables_dir).select("source", "file_name", "poll_ts", "payload")


def decode_snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed payload is one JSON object, with its device counts."""
    return reports.decode_report(tables.scan_set(spark, tables_dir))


def drop_envelope_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids of each decodable snapshot, envelope keys removed, ascending."""
    snaps = (tables.scan_set(spark, tables_dir).transform(reshape.decode_snapshot_json)
             .transform(reshape.drop_envelope_keys))
    return snaps.where(F.col("devices").isNotNull()).select(
        *LANDING, F.array_sort(F.map_keys("devices")).alias("device_ids"))


def unpivot_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot and device id."""
    snaps = (tables.scan_set(spark, tables_dir).transform(reshape.decode_snapshot_json)
             .transform(reshape.drop_envelope_keys))
    return snaps.select(*LANDING, F.explode(F.map_keys("devices")).alias("device_id"))


def unnest_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's typed top-level fields."""
    return _devices(spark, tables_dir).transform(reshape.unnest_device).select(
        *LANDING, "device_id", "dev_name", "serial_number", "active", "mod_gone", "channel_count")


def _all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_devices(spark, tables_dir).transform(reshape.unnest_device)
            .transform(reshape.explode_channels))


def explode_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per device channel; a device without channels keeps one null row."""
    return _all_channels(spark, tables_dir).select(
        *LANDING, "device_id", "dev_name", "serial_number", "chan_eid", "created")


def filter_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel rows of micro-inverters only (``devName`` exactly ``pcu``)."""
    return _all_channels(spark, tables_dir).transform(reshape.filter_device_type).select(
        *LANDING, "device_id", "dev_name", "serial_number", "chan_eid", "created")


def project_nested_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial, today's watt-hours and the 23 typed lastReading fields of each inverter channel."""
    return _nested(spark, tables_dir).select("serial_number", "watt_hours_today", *LAST_READING_FIELDS)


def drop_unused_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverter channel readings without the eleven unused fields."""
    kept = [f for f in LAST_READING_FIELDS if f not in reshape.UNUSED_READING_FIELDS]
    return (_nested(spark, tables_dir).transform(reshape.drop_unused_fields)
            .select("serial_number", "watt_hours_today", *kept))


def rename_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept reading fields under the archive's column names."""
    kept = [f for f in LAST_READING_FIELDS if f not in reshape.UNUSED_READING_FIELDS]
    return _renamed(spark, tables_dir).select(
        "serial_number", "watt_hours_today", *[RENAMES.get(f, f) for f in kept])


def checked_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings narrowed to archive types, with the list of violated columns."""
    return _renamed(spark, tables_dir).transform(contract.checked_cast).select(
        *READING_COLUMNS, "violations")


def canonical_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings as exactly the 16 archive columns, nulls kept."""
    return _renamed(spark, tables_dir).transform(contract.checked_cast).transform(
        contract.canonical_projection)


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate reading with ``is_valid`` and the names of its null columns."""
    return canonical_projection(spark, tables_dir).transform(contract.validate_contract)


def hex_to_uint64(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ``flags_hex`` text with its unsigned 64-bit value (null if malformed)."""
    hexes = _nested(spark, tables_dir).select("flags_hex").where(F.col("flags_hex").isNotNull()).distinct()
    return hexes.withColumn("flags", _hex_to_uint64("flags_hex"))


def epoch_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct integer ``endDate`` with its UTC instant."""
    ends = _nested(spark, tables_dir).select(F.col("endDate").alias("end_date")).where(
        F.col("end_date").isNotNull()).distinct()
    return ends.withColumn("period_end_time", _epoch_to_utc("end_date"))


def seconds_to_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct integer ``duration`` with its day-time interval."""
    durs = _nested(spark, tables_dir).select(F.col("duration").alias("duration_s")).where(
        F.col("duration_s").isNotNull()).distinct()
    return durs.withColumn("period_duration", _seconds_to_duration("duration_s"))


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct integer ``endDate`` with its UTC year and month."""
    ends = _nested(spark, tables_dir).select(F.col("endDate").alias("end_date")).where(
        F.col("end_date").isNotNull()).distinct()
    return ends.withColumns({"year": utc_year_of_epoch("end_date"), "month": utc_month_of_epoch("end_date")})


def poll_time_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed file name with the poll time it encodes (null if none)."""
    names = tables.snapshots(spark, tables_dir).select("file_name").distinct()
    return names.withColumn("poll_ts", _poll_time_from_name("file_name"))


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.snapshot_items(tables.scan_set(spark, tables_dir))


def normalize_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, deduplicated inverter readings: one per ``(serial_number, created)``."""
    return norm.normalize_snapshots(tables.scan_set(spark, tables_dir))


def dedup_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid reading per ``(serial_number, created)``: which copy was kept and how many."""
    kept = _dedup_polls(norm.valid_candidates(_items(spark, tables_dir)))
    return kept.select("serial_number", "created", "source", "device_id", "file_name", "poll_ts", "copies")


def dedup_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalized reading per ``(serial_number, period_end_time)``, earliest poll winning."""
    kept = _dedup_polls(norm.valid_candidates(_items(spark, tables_dir)))
    return _dedup_primary_key(kept).select(*READING_COLUMNS)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected item of the scan set with its reasons."""
    return norm.rejected_items(_items(spark, tables_dir)).select(
        *LANDING, "device_id", "serial_number", "created", "reasons")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected items per gateway and reason."""
    return reports.reject_reason_counts(norm.rejected_items(_items(spark, tables_dir)))


def duplicate_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway: valid candidates before dedup, distinct readings after, repeat share."""
    scan = tables.scan_set(spark, tables_dir)
    return reports.duplicate_share(scan, norm.valid_candidates(norm.snapshot_items(scan)))


def snapshot_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and payload bytes per gateway and UTC poll day."""
    return reports.snapshot_volume(tables.scan_set(spark, tables_dir))


def devices_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway, the spread of device counts across its decodable snapshots."""
    return reports.devices_per_snapshot(reports.decode_report(tables.scan_set(spark, tables_dir)))


def oldest_pending_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway, the oldest poll time waiting in the landed backlog."""
    return reports.oldest_pending_snapshot(tables.scan_set(spark, tables_dir))


def flush_due(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Per gateway, backlog age and whether a flush is due under its minute threshold.

    ``as_of`` defaults to the newest evidence of time in the landed data: the later of the
    last landing time and the last poll time, so a replayed backlog is measured as of its end.
    """
    scan = tables.scan_set(spark, tables_dir)
    if as_of is None:
        as_of_col = scan.select(F.greatest(
            F.max(F.unix_seconds("landed_at")), F.max("poll_ts"))).scalar()
    else:
        as_of_col = F.lit(as_of).cast("bigint")
    return reports.flush_due(reports.oldest_pending_snapshot(scan),
                             tables.gateways(spark, tables_dir), as_of_col)
