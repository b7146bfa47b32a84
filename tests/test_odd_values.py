"""Single odd values: each has a defined result and stops nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pvlake.functions.columns import hex_to_uint64, interval_to_micros, poll_time_from_name, seconds_to_duration
from pvlake.functions.json import json_object_map
from pvlake.operators.reports import compare_months
from pvlake.schemas import READING_COLUMNS


def test_very_long_duration_is_exact(spark):
    seconds = [2 * 10**12, -2 * 10**12, 86_399, 0]
    rows = spark.createDataFrame([(s,) for s in seconds], "s long")
    assert [r[0] for r in rows.select(interval_to_micros(seconds_to_duration("s"))).collect()] == [s * 10**6 for s in seconds]


def test_line_end_after_mask_or_name_is_no_match(spark):
    row = spark.createDataFrame([("0x12\n", "17.json\n")], "h string, n string").select(hex_to_uint64("h"), poll_time_from_name("n")).first()
    assert row[0] is None and row[1] is None


@pytest.mark.parametrize("payload, members", [
    ('{"1": {"a": 2}}', {"1": '{"a":2}'}), (' {"1": 5}\n', {"1": "5"}), ("{}", {}),
    ('{"1": 5}{"2": 6}', None), ('{"1": 5} junk}', None), ("{'1': 5}", None), ("", None), ("[1]", None), (None, None)])
def test_payload_is_one_object_or_nothing(spark, payload, members):
    df = spark.createDataFrame([(payload,)], "p string")
    assert df.select(json_object_map("p")).first()[0] == members


def test_value_that_moves_to_a_null_neighbour_changes_the_month(spark):
    def month(voltage, current):
        values = {c: F.lit(None) for c in READING_COLUMNS} | {
            "period_end_time": F.lit(dt.datetime(2026, 1, 1)), "period_duration": F.expr("interval '900' second"),
            "ac_voltage_mV": F.lit(voltage).cast("long"), "ac_current_mA": F.lit(current).cast("long"),
            "year": F.lit(2026), "month": F.lit(1)}
        return spark.range(1).select(*[v.alias(c) for c, v in values.items()])

    same = compare_months(month(None, 7), month(None, 7)).collect()
    moved = compare_months(month(None, 7), month(7, None)).collect()
    assert same != moved
