"""Scalar column functions: flags, times, calendar keys and file names.

Every function returns a ``Column`` built from Spark's own expressions, so it runs inside
whole-stage code generation. Calendar parts are derived from epoch arithmetic on dates,
never from ``year(timestamp)``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvlake.schemas import FLAGS_TYPE

# A landed file counts as a snapshot when its name ends in one of these (case-sensitive).
SNAPSHOT_SUFFIX_PATTERN = r"\.json(\.gz)?\z"
_POLL_TS_PATTERN = r"([0-9]+)\.json(\.gz)?\z"
# A flags mask: 0x or 0X followed by 1 to 16 hex digits of either case.
HEX_MASK_PATTERN = r"\A0[xX][0-9a-fA-F]{1,16}\z"

# Representable range of Spark timestamps (0001-01-01 .. 9999-12-31) in epoch seconds, and
# of day-time intervals in whole seconds. Values outside cannot be converted.
MIN_EPOCH_S, MAX_EPOCH_S = -62135596800, 253402300799
MAX_INTERVAL_S = 9223372036854
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scan_set_name(file_name: Column | str) -> Column:
    """True when a landed file name ends in ``.json`` or ``.json.gz``."""
    return _col(file_name).rlike(SNAPSHOT_SUFFIX_PATTERN)


def poll_time_from_name(file_name: Column | str) -> Column:
    """Poll time in epoch seconds: the digits right before a final ``.json``/``.json.gz``.

    Null when the name has no such suffix, no digits before it, or the number does not fit
    a bigint. ``device_data_1767139260.json`` gives 1767139260.
    """
    digits = F.regexp_extract(_col(file_name), _POLL_TS_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def hex_to_uint64(flags_hex: Column | str) -> Column:
    """Unsigned 64-bit value of ``0x``/``0X`` plus 1 to 16 hex digits, else null.

    ``conv`` alone is lenient about bad digits, so the text is checked first.
    """
    h = _col(flags_hex)
    return F.when(
        h.rlike(HEX_MASK_PATTERN),
        F.conv(F.substring(h, 3, 16), 16, 10).cast(FLAGS_TYPE),
    ).otherwise(F.lit(None).cast(FLAGS_TYPE))


def epoch_to_utc(epoch_s: Column | str) -> Column:
    """UTC instant ``epoch_s`` seconds after 1970-01-01; null outside Spark's timestamp range."""
    e = _col(epoch_s)
    return F.when(e.between(MIN_EPOCH_S, MAX_EPOCH_S), F.timestamp_seconds(e))


def _interval(units: Column, per_day: int, per_second: int) -> Column:
    """Interval of a whole number of units; days go apart, as seconds alone hold 12 digits."""
    rest = units % per_day  # towards zero: days alone must not pass the smallest interval
    days = F.round((units - rest) / per_day).cast("int")
    return F.make_dt_interval(days, F.lit(0), F.lit(0), (rest / per_second).cast("decimal(18,6)"))


def seconds_to_duration(seconds: Column | str) -> Column:
    """Day-time interval of exactly ``seconds`` seconds; null when not representable."""
    s = _col(seconds)
    return F.when(
        s.between(-MAX_INTERVAL_S, MAX_INTERVAL_S),
        _interval(s, 86_400, 1),
    )


def micros_to_interval(micros: Column | str) -> Column:
    """Bigint microseconds (the archive's storage form) to a day-time interval."""
    m = _col(micros)
    return _interval(m, _MICROS_PER_DAY, 1_000_000)


def interval_to_micros(interval: Column | str) -> Column:
    """Day-time interval to bigint microseconds, the archive's storage form."""
    i = _col(interval)
    return (i.cast("interval second").cast("decimal(24,6)") * 1_000_000).cast("bigint")


def utc_date_of_epoch(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch in seconds, independent of the session zone."""
    e = _col(epoch_s)
    return F.when(
        e.between(MIN_EPOCH_S, MAX_EPOCH_S),
        F.date_from_unix_date(F.floor(e / 86400).cast("int")),
    )


def utc_year_of_epoch(epoch_s: Column | str) -> Column:
    """UTC year of an epoch in seconds."""
    return F.year(utc_date_of_epoch(epoch_s))


def utc_month_of_epoch(epoch_s: Column | str) -> Column:
    """UTC month (1-12) of an epoch in seconds."""
    return F.month(utc_date_of_epoch(epoch_s))


def utc_date_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def month_floor(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_date_of_timestamp(ts), "month")


def checked_integer(value: Column | str, lo: int, hi: int, spark_type) -> Column:
    """``value`` narrowed to ``spark_type`` when within ``[lo, hi]``, else null (never wrapped)."""
    v = _col(value)
    return F.when(v.between(lo, hi), v.cast(spark_type)).otherwise(F.lit(None).cast(spark_type))
