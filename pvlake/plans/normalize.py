"""Landed snapshots to validated, deduplicated, typed inverter readings.

``snapshot_items`` parses each payload once and yields one row per item that matters: a
payload that is not a JSON object, a device that is not an object, an inverter without
channels, and every inverter channel (a *candidate*). Each row carries its landing
columns and ``reasons`` (empty for a valid candidate), so the valid readings and the
quarantine side table are two filters of the same frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.operators.contract import checked_cast, null_reasons
from pvlake.operators.dedup import dedup_polls, dedup_primary_key
from pvlake.operators.reshape import (
    decode_snapshot_json,
    drop_envelope_keys,
    drop_unused_fields,
    explode_channels,
    project_nested_reading,
    rename_fields,
    unnest_device,
    unpivot_devices,
)
from pvlake.schemas import INVERTER_DEV_NAME, READING_COLUMNS

LANDING_COLUMNS = ("source", "file_name", "landed_at", "poll_ts")
ITEM_COLUMNS = (*LANDING_COLUMNS, "device_id", "chan_eid", "created", *READING_COLUMNS,
                "kind", "reasons", "is_valid")


def snapshot_items(scan: DataFrame, dev_name: str = INVERTER_DEV_NAME) -> DataFrame:
    """Every rejectable item of a scan set, with ``kind`` and sorted ``reasons``.

    ``kind`` is ``payload`` (not a JSON object), ``device`` (device value not an object),
    ``channels`` (inverter with no channel element) or ``candidate`` (one inverter channel,
    typed to the contract; reasons name its missing, mistyped or out-of-range columns, or
    ``created``). Devices of other types produce nothing.
    """
    devs = (scan.select(*LANDING_COLUMNS, "payload")
            .transform(decode_snapshot_json)
            .transform(drop_envelope_keys)
            .withColumn("bad_payload", F.col("devices").isNull())
            .transform(lambda df: unpivot_devices(df, outer=True))
            .where(F.col("bad_payload") | F.col("device_id").isNotNull())
            .transform(unnest_device)
            .withColumn("bad_device", ~F.col("bad_payload") & ~F.col("device_is_object"))
            .where(F.col("bad_payload") | F.col("bad_device") | (F.col("dev_name") == F.lit(dev_name))))
    chans = explode_channels(devs.select(*LANDING_COLUMNS, "device_id", "bad_payload", "bad_device",
                                         "serial_number", "channels"), keep_empty=True)
    typed = (chans.transform(project_nested_reading)
             .transform(drop_unused_fields)
             .transform(rename_fields)
             .transform(checked_cast))
    kind = (F.when(F.col("bad_payload"), F.lit("payload"))
            .when(F.col("bad_device"), F.lit("device"))
            .when(F.col("pos").isNull(), F.lit("channels"))
            .otherwise(F.lit("candidate")))
    candidate_reasons = F.array_sort(F.array_distinct(F.concat(
        null_reasons(typed),
        F.array_compact(F.array(F.when(F.col("created").isNull(), F.lit("created")))),
    )))
    valid = (F.col("kind") == "candidate") & F.col("checks_passed") & F.col("created").isNotNull()
    return typed.withColumn("kind", kind).withColumn(
        "reasons",
        F.when(F.col("kind") == "candidate", candidate_reasons).otherwise(F.array(F.col("kind"))),
    ).withColumn("is_valid", valid).select(*ITEM_COLUMNS)


def valid_candidates(items: DataFrame) -> DataFrame:
    """Candidates that pass every check, before any dedup.

    ``is_valid`` (equivalent to empty ``reasons`` for a candidate) is stated on the raw
    values, so the filter Spark pushes below the typing repeats only cheap range tests and
    stays simple for the optimizer to carry through later joins.
    """
    return items.where(F.col("is_valid"))


def rejected_items(items: DataFrame) -> DataFrame:
    """Items with at least one reason: the quarantine side output."""
    return items.where(F.size("reasons") > 0)


def kept_readings(scan: DataFrame) -> DataFrame:
    """One valid candidate per ``(serial_number, created)``, with its landing fields."""
    return dedup_polls(valid_candidates(snapshot_items(scan)))


def normalize_snapshots(scan: DataFrame) -> DataFrame:
    """Validated, deduplicated readings: the 16 archive columns, one per kept candidate."""
    return kept_readings(scan).select(*READING_COLUMNS)


def readings_by_key(scan: DataFrame) -> DataFrame:
    """One reading per ``(serial_number, period_end_time)``, earliest poll winning."""
    return dedup_primary_key(kept_readings(scan)).select(*READING_COLUMNS)
