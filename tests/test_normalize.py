"""Normalisation of landed snapshots: filter, dedup, typing, validation and rejects."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import DROP, channel, device, payload, snapshots
from pvlake.operators.dedup import dedup_primary_key
from pvlake.plans import normalize as norm
from pvlake.sources.snapshots import NoSnapshotsError, require_snapshots, snapshot_scan


def run(spark, rows):
    scan = snapshot_scan(snapshots(spark, rows))
    return norm.normalize_snapshots(scan), norm.rejected_items(norm.snapshot_items(scan))


def test_every_column_comes_from_its_own_field(spark):
    p = payload({"31": device("METER", "nsrb", channels=[]), "32": device("INV-A")})
    out, rejects = run(spark, [("gw", "1060.json", p)])
    [row] = out.withColumns({"period_end_time": F.unix_seconds("period_end_time"),
                             "period_duration": F.col("period_duration").cast("interval second").cast("int")}).collect()
    assert rejects.isEmpty() and row.asDict() == {
        "serial_number": "INV-A", "period_end_time": 1000, "period_duration": 900, "year": 1970, "month": 1,
        "joules_produced": 81_234, "ac_voltage_mV": 231_417, "ac_current_mA": 392, "ac_frequency_mHz": 49_983,
        "dc_voltage_mV": 36_205, "dc_current_mA": 2_518, "inverter_temperature_Celsius": 31,
        "power_conversion_error_seconds": 3, "power_conversion_max_error_cycles": 8,
        "flags": Decimal(42), "watt_hours_today": 517}


def test_same_snapshot_in_two_files_gives_one_row(spark):
    p = payload({"123": device()})
    out, _ = run(spark, [("gw", "1000.json", p), ("gw", "1001.json.gz", p)])
    assert out.count() == 1


def test_battery_with_full_channel_is_filtered_out(spark):
    p = payload({"1": device("SN1"), "2": device("SN2", "acb"), "3": device("SN3", "PCU")})
    out, _ = run(spark, [("gw", "1.json", p)])
    assert [r.serial_number for r in out.collect()] == ["SN1"]


def test_inverter_without_channels_is_rejected(spark):
    p = payload({"1": device("SN1", channels=[]), "2": {"devName": "pcu", "sn": "SN2"}})
    out, rejects = run(spark, [("gw", "1.json", p)])
    assert out.count() == 0
    assert sorted((r.serial_number, r.reasons) for r in rejects.collect()) == [
        ("SN1", ["channels"]), ("SN2", ["channels"])]


@pytest.mark.parametrize("field,value,column", [
    ("channelTemp", 128, "inverter_temperature_Celsius"),
    ("channelTemp", -129, "inverter_temperature_Celsius"),
    ("joulesProduced", -1, "joules_produced"),
    ("joulesProduced", 2**32, "joules_produced"),
    ("joulesProduced", "12", "joules_produced"),
    ("joulesProduced", 1.5, "joules_produced"),
    ("joulesProduced", DROP, "joules_produced"),
    ("acCurrentInmA", DROP, "ac_current_mA"),
    ("flags_hex", "0x", "flags"),
    ("flags_hex", "0x12zz", "flags"),
    ("flags_hex", "0x" + "1" * 17, "flags"),
    ("flags_hex", 5, "flags"),
    ("pwrConvErrSecs", 2**31, "power_conversion_error_seconds"),
])
def test_bad_value_rejects_with_reason(spark, field, value, column):
    p = payload({"1": device(channels=[channel(**{field: value})])})
    out, rejects = run(spark, [("gw", "1.json", p)])
    assert out.count() == 0
    assert [r.reasons for r in rejects.collect()] == [[column]]


def test_watt_hours_and_missing_end_date_reasons(spark):
    bad_today = payload({"1": device(channels=[channel(today=65536)])})
    no_end = payload({"1": device(channels=[channel(endDate=DROP)])})
    _, rejects = run(spark, [("gw", "1.json", bad_today), ("gw", "2.json", no_end)])
    got = sorted(r.reasons for r in rejects.collect())
    assert got == [["month", "period_end_time", "year"], ["watt_hours_today"]]


def test_boundary_values_are_accepted(spark):
    chans = [channel(created=1000, chan_eid=1, channelTemp=-128, joulesProduced=0),
             channel(created=2000, chan_eid=1, channelTemp=127, joulesProduced=2**32 - 1, today=65535,
                     flags_hex="0xFFFFFFFFFFFFFFFF")]
    out, rejects = run(spark, [("gw", "1.json", payload({"1": device(channels=chans)}))])
    assert rejects.count() == 0
    rows = sorted(out.collect(), key=lambda r: r.watt_hours_today)
    assert rows[0].inverter_temperature_Celsius == -128 and rows[0].joules_produced == 0
    assert rows[1].inverter_temperature_Celsius == 127 and rows[1].joules_produced == 2**32 - 1
    assert rows[1].watt_hours_today == 65535 and rows[1].flags == Decimal(2**64 - 1)


def test_earliest_poll_wins_and_null_poll_is_last(spark):
    early = payload({"1": device(channels=[channel(joulesProduced=1)])})
    late = payload({"1": device(channels=[channel(joulesProduced=2)])})
    unnamed = payload({"1": device(channels=[channel(joulesProduced=3)])})
    rows = [("gw", "latest.json", unnamed), ("gw", "2000.json", late), ("gw", "1999.json.gz", early)]
    out, _ = run(spark, rows)
    assert [r.joules_produced for r in out.collect()] == [1]
    out, _ = run(spark, [("gw", "latest.json", unnamed), ("gw", "2000.json", late)])
    assert [r.joules_produced for r in out.collect()] == [2]


def test_poll_times_compare_as_numbers(spark):
    a = payload({"1": device(channels=[channel(joulesProduced=1)])})
    b = payload({"1": device(channels=[channel(joulesProduced=2)])})
    out, _ = run(spark, [("gw", "999.json", a), ("gw", "1000.json", b)])
    assert [r.joules_produced for r in out.collect()] == [1]


def test_same_end_time_different_created(spark):
    first = payload({"1": device(channels=[channel(created=1001, endDate=1000, joulesProduced=1)])})
    second = payload({"1": device(channels=[channel(created=1002, endDate=1000, joulesProduced=2)])})
    scan = snapshot_scan(snapshots(spark, [("gw", "10.json", first), ("gw", "20.json", second)]))
    assert norm.normalize_snapshots(scan).count() == 2
    by_key = dedup_primary_key(norm.kept_readings(scan)).collect()
    assert [r.joules_produced for r in by_key] == [1]


def test_two_channels_with_equal_timestamps_keep_lowest_channel(spark):
    chans = [channel(chan_eid=9, joulesProduced=9), channel(chan_eid=3, joulesProduced=3)]
    out, _ = run(spark, [("gw", "1.json", payload({"1": device(channels=chans)}))])
    assert [r.joules_produced for r in out.collect()] == [3]


def test_year_boundary_in_utc_whatever_the_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    chans = [channel(created=1767225599, chan_eid=1), channel(created=1767225600, chan_eid=2)]
    out, _ = run(spark, [("gw", "1.json", payload({"1": device(channels=chans)}))])
    assert sorted((r.year, r.month) for r in out.collect()) == [(2025, 12), (2026, 1)]


def test_payload_shapes(spark):
    good = payload({"1": device("SN1")})
    # Made-up landed files, including deliberately damaged ones: an error page, a truncated
    # document, empty text and a device that is not an object.
    rows = [
        ("gw", "1.json", good),
        ("gw", "2.json", payload({"2": device("SN2", channels=[channel(created=5)])}, indent=2)),
        ("gw", "3.json", payload({"3": device("SN3", channels=[channel(created=6)])}, envelope=False)),
        ("gw", "4.json", "<html><body>503</body></html>"),
        ("gw", "5.json", good[: len(good) // 2]),
        ("gw", "6.json", ""),
        ("gw", "7.json", "{}"),
        ("gw", "8.json", '{"9": 5, "deviceCount": 1}'),
        ("gw", "9.txt", good),
        ("gw", "10.json.gz.tmp", good),
    ]
    out, rejects = run(spark, rows)
    assert sorted(r.serial_number for r in out.collect()) == ["SN1", "SN2", "SN3"]
    got = sorted((r.file_name, r.device_id, r.reasons) for r in rejects.collect())
    assert got == [("4.json", None, ["payload"]), ("5.json", None, ["payload"]),
                   ("6.json", None, ["payload"]), ("8.json", "9", ["device"])]


def test_extra_vendor_fields_are_ignored(spark):
    p = payload({"1": device(channels=[channel(acPowerFactor=907, fwState="run")])})
    out, rejects = run(spark, [("gw", "1.json", p)])
    assert out.count() == 1 and rejects.count() == 0


def test_scan_set_and_poll_times(spark):
    names = ["1767139260.json", "device_data_1767139260.json", "latest.json", "1767139260.txt",
             "17.json.gz", "17.json.gz.tmp", "a.JSON"]
    scan = snapshot_scan(snapshots(spark, [("gw", n, "{}") for n in names]))
    assert sorted((r.file_name, r.poll_ts) for r in scan.collect()) == sorted([
        ("1767139260.json", 1767139260), ("device_data_1767139260.json", 1767139260),
        ("latest.json", None), ("17.json.gz", 17)])


def test_empty_scan_set_is_an_error(spark):
    scan = snapshot_scan(snapshots(spark, [("gw", "a.txt", "{}")]))
    with pytest.raises(NoSnapshotsError):
        require_snapshots(scan)


def test_landing_directory_reads_plain_gzip_and_pretty_files(spark, tmp_path):
    import gzip

    gw = tmp_path / "gw-1"
    gw.mkdir()
    (gw / "100.json").write_text(payload({"1": device("SN1", channels=[channel(created=100)])}))
    with gzip.open(gw / "200.json.gz", "wt") as f:
        f.write(payload({"1": device("SN1", channels=[channel(created=200)])}, indent=2))
    (gw / "300.txt").write_text(payload({"1": device("SN1", channels=[channel(created=300)])}))
    from pvlake.sources.snapshots import read_landing_directory

    landed = read_landing_directory(spark, str(tmp_path))
    scan = snapshot_scan(landed)
    assert sorted((r.source, r.poll_ts) for r in scan.collect()) == [("gw-1", 100), ("gw-1", 200)]
    assert norm.normalize_snapshots(scan).count() == 2
    with pytest.raises(NoSnapshotsError):
        read_landing_directory(spark, str(tmp_path / "missing"))


def test_text_after_the_object_is_not_a_snapshot(spark):
    p = payload({"1": device("SN1")})
    out, rejects = run(spark, [("gw", "1.json", p + " trailing"), ("gw", "2.json", p + "\n")])
    assert out.count() == 1
    assert [(r.file_name, r.reasons) for r in rejects.collect()] == [("1.json", ["payload"])]


@pytest.mark.parametrize("odd", [5, "text", None, [1]])
def test_channel_element_that_is_no_object_spares_its_siblings(spark, odd):
    # Made up: an element of another type beside a good reading.
    doc = payload({"1": device(channels=[odd, channel(joulesProduced=4_321)])})
    good, bad = run(spark, [("gw", "10.json", doc)])
    assert [r.joules_produced for r in good.collect()] == [4_321]
    assert ["created" in r.reasons for r in bad.collect()] == [True]
