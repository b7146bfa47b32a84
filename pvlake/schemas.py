"""The readings contract and the vendor field names it is built from.

A reading is one micro-inverter reporting period. The archive stores readings with the
16 columns of ``READINGS`` in this order, keyed by ``(serial_number, period_end_time)`` and
partitioned by the UTC ``year`` and ``month`` of ``period_end_time``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level snapshot keys that describe the answer itself rather than a device.
ENVELOPE_KEYS = ("deviceCount", "deviceDataLimit")

# Device type of micro-inverters ("power conditioning unit").
INVERTER_DEV_NAME = "pcu"

# Archive key and partition columns.
PRIMARY_KEY = ("serial_number", "period_end_time")
PARTITION_KEYS = ("year", "month")

# The 23 fields of a channel's lastReading, in the order the gateway sends them.
LAST_READING_FIELDS = (
    "eid", "interval_type", "endDate", "duration", "flags", "flags_hex", "joulesProduced",
    "acVoltageINmV", "acFrequencyINmHz", "dcVoltageINmV", "dcCurrentINmA", "channelTemp",
    "pwrConvErrSecs", "pwrConvMaxErrCycles", "joulesUsed", "leadingVArs", "laggingVArs",
    "acCurrentInmA", "l1NAcVoltageInmV", "l2NAcVoltageInmV", "l3NAcVoltageInmV", "rssi", "issi",
)

# lastReading fields the archive does not keep.
UNUSED_READING_FIELDS = (
    "eid", "interval_type", "flags", "joulesUsed", "leadingVArs", "laggingVArs",
    "l1NAcVoltageInmV", "l2NAcVoltageInmV", "l3NAcVoltageInmV", "rssi", "issi",
)

# Vendor field name -> archive column name (note the lower-case "n" in acCurrentInmA).
RENAMES = {
    "endDate": "period_end_time",
    "duration": "period_duration",
    "joulesProduced": "joules_produced",
    "acVoltageINmV": "ac_voltage_mV",
    "acCurrentInmA": "ac_current_mA",
    "dcVoltageINmV": "dc_voltage_mV",
    "dcCurrentINmA": "dc_current_mA",
    "acFrequencyINmHz": "ac_frequency_mHz",
    "channelTemp": "inverter_temperature_Celsius",
    "pwrConvErrSecs": "power_conversion_error_seconds",
    "pwrConvMaxErrCycles": "power_conversion_max_error_cycles",
}

UINT32_MAX = 2**32 - 1
UINT64_MAX = 2**64 - 1
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Archive column -> (Spark type, inclusive lower bound, inclusive upper bound) for the
# integer columns narrowed from JSON bigints. Unsigned vendor types are widened in Spark.
INTEGER_RANGES = {
    "joules_produced": (T.LongType(), 0, UINT32_MAX),
    "ac_voltage_mV": (T.LongType(), 0, UINT32_MAX),
    "ac_current_mA": (T.LongType(), 0, UINT32_MAX),
    "dc_voltage_mV": (T.LongType(), 0, UINT32_MAX),
    "dc_current_mA": (T.LongType(), 0, UINT32_MAX),
    "ac_frequency_mHz": (T.LongType(), 0, UINT32_MAX),
    "inverter_temperature_Celsius": (T.ByteType(), -128, 127),
    "power_conversion_error_seconds": (T.IntegerType(), INT32_MIN, INT32_MAX),
    "power_conversion_max_error_cycles": (T.IntegerType(), INT32_MIN, INT32_MAX),
    "watt_hours_today": (T.IntegerType(), 0, 65535),
}

FLAGS_TYPE = T.DecimalType(20, 0)

READINGS = T.StructType([
    T.StructField("serial_number", T.StringType()),
    T.StructField("period_end_time", T.TimestampType()),
    T.StructField("period_duration", T.DayTimeIntervalType(T.DayTimeIntervalType.DAY,
                                                           T.DayTimeIntervalType.SECOND)),
    T.StructField("joules_produced", T.LongType()),
    T.StructField("ac_voltage_mV", T.LongType()),
    T.StructField("ac_current_mA", T.LongType()),
    T.StructField("dc_voltage_mV", T.LongType()),
    T.StructField("dc_current_mA", T.LongType()),
    T.StructField("ac_frequency_mHz", T.LongType()),
    T.StructField("inverter_temperature_Celsius", T.ByteType()),
    T.StructField("power_conversion_error_seconds", T.IntegerType()),
    T.StructField("power_conversion_max_error_cycles", T.IntegerType()),
    T.StructField("flags", FLAGS_TYPE),
    T.StructField("watt_hours_today", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

READING_COLUMNS = tuple(READINGS.fieldNames())

# On disk the duration is stored as bigint microseconds, which every Parquet reader
# understands; READINGS exposes it as an interval.
ARCHIVE_FILE_SCHEMA = T.StructType([
    T.StructField(f.name, T.LongType() if f.name == "period_duration" else f.dataType)
    for f in READINGS.fields
])

# One landed gateway answer, as stored in a snapshot table.
SNAPSHOT_TABLE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Columns that rank copies of one reading: the first copy wins. poll_ts sorts nulls last.
RANK_COLUMNS = ("poll_ts", "source", "device_id", "chan_eid", "file_name", "landed_at")
