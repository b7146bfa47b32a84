"""Column functions: flags, times and calendar keys, independent of the session zone."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pvlake.functions.columns import (
    epoch_to_utc,
    hex_to_uint64,
    interval_to_micros,
    micros_to_interval,
    month_floor,
    poll_time_from_name,
    seconds_to_duration,
    utc_month_of_epoch,
    utc_year_of_epoch,
)


def test_hex_to_uint64(spark):
    cases = {"0x0": 0, "0X1A": 26, "0xffffffffffffffff": 2**64 - 1, "0xFFFFFFFFFFFFFFFF": 2**64 - 1,
             "0x0000000000200000": 2097152, "0x": None, "0x12zz": None, "0x" + "0" * 17: None,
             "12": None, "x12": None}
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r.h: r.v for r in df.select("h", hex_to_uint64("h").alias("v")).collect()}
    assert got == {k: (None if v is None else Decimal(v)) for k, v in cases.items()}


def test_epoch_and_calendar_keys_ignore_session_zone(spark):
    df = spark.createDataFrame([(1767225599,), (1767225600,), (0,), (10**15,)], "e bigint")
    rows = {r.e: r for r in df.select(
        "e", F.unix_seconds(epoch_to_utc("e")).alias("back"), utc_year_of_epoch("e").alias("y"),
        utc_month_of_epoch("e").alias("m"), month_floor(epoch_to_utc("e")).alias("first")).collect()}
    assert (rows[1767225599].y, rows[1767225599].m) == (2025, 12)
    assert (rows[1767225600].y, rows[1767225600].m) == (2026, 1)
    assert rows[1767225600].back == 1767225600
    assert rows[1767225599].first == dt.date(2025, 12, 1) and rows[1767225600].first == dt.date(2026, 1, 1)
    assert rows[10**15].back is None and rows[10**15].y is None


def test_durations_round_trip_through_microseconds(spark):
    df = spark.createDataFrame([(904,), (0,), (86400 * 3 + 5,), (-1,)], "s bigint")
    rows = df.select("s", seconds_to_duration("s").alias("d"),
                     interval_to_micros(micros_to_interval(interval_to_micros(seconds_to_duration("s")))).alias("us")).collect()
    for r in rows:
        assert r.d == dt.timedelta(seconds=r.s)
        assert r.us == r.s * 1_000_000


def test_poll_time_from_name(spark):
    names = {"1767139260.json": 1767139260, "device_data_1767139260.json": 1767139260,
             "1767139260.json.gz": 1767139260, "latest.json": None, "1767139260.txt": None,
             "1767139260.json.gz.tmp": None, "1767139260.JSON": None, "5.json.json": None,
             "99999999999999999999.json": None, "ab12cd34.json": 34}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.p for r in df.select("n", poll_time_from_name("n").alias("p")).collect()}
    assert got == names
