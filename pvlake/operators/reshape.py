"""Snapshot reshaping: one JSON document per poll to one row per inverter channel.

Each step is a ``DataFrame -> DataFrame`` function meant for ``DataFrame.transform``. Steps
keep the columns they do not consume, so the landing columns (``source``, ``file_name``,
``landed_at``, ``poll_ts``) travel with every row and can rank copies of a reading later.
Nothing here shuffles: the chain is scan -> generate (devices) -> generate (channels).

Every device is decoded exactly once, inside the device generator's input, so filters on
device fields placed later can never re-run the JSON decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.json import (
    decode_channels_singly,
    decode_device,
    json_object_map,
    json_text_is_object,
    variant_text,
    variant_uint64,
)
from pvlake.schemas import (
    ENVELOPE_KEYS,
    INVERTER_DEV_NAME,
    LAST_READING_FIELDS,
    RENAMES,
    UNUSED_READING_FIELDS,
)


def decode_snapshot_json(scan: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``members``: ``map<string,string>``, null unless an object."""
    return scan.withColumn("members", json_object_map("payload"))


def _not_envelope(key: Column) -> Column:
    return ~key.isin(*ENVELOPE_KEYS)


def drop_envelope_keys(decoded: DataFrame) -> DataFrame:
    """Replace ``members`` by ``devices``: the same map without the envelope keys.

    Snapshots without envelope keys are fine; non-object payloads keep a null map.
    """
    return decoded.withColumn(
        "devices", F.map_filter("members", lambda k, _: _not_envelope(k))
    ).drop("members")


def decoded_devices(devices: Column) -> Column:
    """Device map -> map of ``struct<text, parsed>``: each device decoded once."""
    return F.transform_values(
        devices, lambda _, v: F.struct(v.alias("text"), decode_device(v).alias("parsed")))


def unpivot_devices(snapshots: DataFrame, outer: bool = False) -> DataFrame:
    """Wide to long: one row per snapshot and device id, with the decoded device.

    The device set is data, not schema, so snapshots with different devices union freely.
    Payloads that are not objects yield no device row (with ``outer``, one null row).
    """
    explode = F.explode_outer if outer else F.explode
    return snapshots.select(
        *[c for c in snapshots.columns if c != "devices"],
        explode(decoded_devices(F.col("devices"))).alias("device_id", "device"),
    )


def unnest_device(devices: DataFrame) -> DataFrame:
    """Lift a device's fields to typed columns; a field of the wrong JSON type is null."""
    is_obj = json_text_is_object("device.text")
    p = "device.parsed."

    def when_obj(c: Column) -> Column:
        return F.when(is_obj, c)

    return devices.withColumns({
        "device_is_object": is_obj,
        "dev_name": when_obj(variant_text(p + "devName")),
        "serial_number": when_obj(variant_text(p + "sn")),
        "active": when_obj(F.col(p + "active")),
        "mod_gone": when_obj(F.col(p + "modGone")),
        "channels": when_obj(F.coalesce(F.col(p + "channels"), decode_channels_singly("device.text"))),
    }).withColumn("channel_count", F.size("channels").try_cast("int")).withColumn(
        "channel_count", F.when(F.col("channels").isNotNull(), F.col("channel_count"))
    ).drop("device")


def explode_channels(devices: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per channel element, with ``chan_eid`` and ``created``.

    With ``keep_empty`` a device whose ``channels`` is empty, missing or not an array keeps
    one row with null channel fields (``pos`` null), so an inverter without channels can be
    rejected; without it only real elements produce rows.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = devices.select(
        *[c for c in devices.columns if c != "channels"],
        explode("channels").alias("pos", "channel"),
    )
    return exploded.withColumns({
        "chan_eid": F.col("channel.chanEid"),
        "created": F.col("channel.created"),
    })


def filter_device_type(channels: DataFrame, dev_name: str = INVERTER_DEV_NAME) -> DataFrame:
    """Keep micro-inverters: ``dev_name`` equal to ``'pcu'``, case-sensitive, untrimmed."""
    return channels.where(F.col("dev_name") == F.lit(dev_name))


def project_nested_reading(channels: DataFrame) -> DataFrame:
    """Typed ``wattHours.today`` and all 23 ``lastReading`` fields of each channel.

    Integer fields are null when absent, fractional, text or beyond bigint; ``flags`` is the
    numeric mask (up to 2^64-1) and ``flags_hex`` the text as sent.
    """
    fields = {"watt_hours_today": F.col("channel.wattHours.today")}
    for name in LAST_READING_FIELDS:
        src = F.col(f"channel.lastReading.`{name}`")
        if name == "flags":
            fields[name] = variant_uint64(src)
        elif name == "flags_hex":
            fields[name] = variant_text(src)
        else:
            fields[name] = src
    return channels.withColumns(fields).drop("channel")


def drop_unused_fields(readings: DataFrame) -> DataFrame:
    """Drop the eleven lastReading fields the archive does not keep; absent ones are ignored."""
    return readings.drop(*UNUSED_READING_FIELDS)


def rename_fields(readings: DataFrame) -> DataFrame:
    """Vendor names to archive names; a field missing from the input arrives as null."""
    missing = {new: F.lit(None).cast("bigint") for old, new in RENAMES.items()
               if old not in readings.columns}
    renamed = readings.withColumnsRenamed({o: n for o, n in RENAMES.items() if o in readings.columns})
    return renamed.withColumns(missing) if missing else renamed


def devices_of(scan: DataFrame, outer: bool = False) -> DataFrame:
    """Scan set -> one row per device with its typed top-level fields."""
    return (scan.transform(decode_snapshot_json)
            .transform(drop_envelope_keys)
            .transform(lambda df: unpivot_devices(df, outer=outer))
            .transform(unnest_device))


def inverter_channels(scan: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Scan set -> one row per channel element of every ``pcu`` device."""
    return (devices_of(scan)
            .transform(filter_device_type)
            .transform(lambda df: explode_channels(df, keep_empty=keep_empty)))
