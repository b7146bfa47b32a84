"""Histories, outages, energy, corrections and file accounts against hand-written results. All values are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from builders import channel, device, payload, snapshots
from pvlake.operators import episodes, json_paths, reports
from pvlake.operators.dedup import dedup_polls
from pvlake.plans import jobs
from pvlake.plans import normalize as norm
from pvlake.sources import raw_zone
from pvlake.sources.archive import archive_scan, write_archive
from pvlake.sources.snapshots import read_landing_directory, snapshot_scan

JAN_1 = 1767225600  # 2026-01-01, UTC


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def utc(column):
    return F.unix_seconds(column).alias(column)


def test_device_history_joins_equal_states_over_midnight(spark):
    def poll(ts, sn="A", landed=0, **state):
        return ("gw", f"{ts}.json", payload({"7": {**device(sn, channels=[]), **state}}), ts + 1 + landed)

    rows = [poll(JAN_1 + m * 60) for m in (-3000, -2, -1, 0, 1, 1500, 1500)]     # four UTC days, one of them without polls
    rows += [poll(JAN_1 + 60 * 1600, active=False), poll(JAN_1 + 60 * 1601), poll(JAN_1 + 60 * 1601, "B", landed=9)]
    rows += [("gw", f"{JAN_1 + 60 * 1550}.json", payload({"8": device("C", channels=[])})), ("gw", "latest.json", payload({"7": device("X")}))]
    rows += [("gw", f"{JAN_1}.json", payload({"9": 5})), ("gw", f"{JAN_1 + 5}.json", payload({"9": {"devName": 3, "active": "yes"}}))]
    random.Random(1).shuffle(rows)
    got = {tuple(r) for r in episodes.device_history(snapshot_scan(snapshots(spark, rows))).collect()}
    assert got == {
        ("gw", "7", JAN_1 - 180000, JAN_1 + 90000, 6, "A", "pcu", True, False, False),
        ("gw", "7", JAN_1 + 96000, JAN_1 + 96000, 1, "A", "pcu", False, False, False),
        ("gw", "7", JAN_1 + 96060, JAN_1 + 96060, 1, "B", "pcu", True, False, True),
        ("gw", "8", JAN_1 + 93000, JAN_1 + 93000, 1, "C", "pcu", True, False, True),
        ("gw", "9", JAN_1 + 5, JAN_1 + 5, 1, None, None, None, None, True),
    }


def outages(good, last):
    """Minute by minute: (opened, resolved, missed) with minutes as numbers."""
    found, run, up = [], 0, True
    states = [m in good for m in range(min(good), last + 1)]
    for i, state in enumerate(states):
        run = run + 1 if i and states[i - 1] == state else 1
        if run == 5 and state != up:
            up = state
            if up:
                found[-1][1] = min(good) + i - 4
            else:
                found.append([min(good) + i - 4, None, 0])
    return {(a, b, sum(m not in good for m in range(a, last + 1 if b is None else b))) for a, b, _ in found}


def test_outages_match_a_minute_by_minute_monitor(spark):
    rng, base, rows, want = random.Random(3), JAN_1 // 60, [], set()
    for g in range(12):
        minutes, m = set(), 0
        while m < 300:
            on, off = rng.randrange(1, 9), rng.randrange(1, 9)
            minutes |= set(range(m, m + on))
            m += on + off
        rows += [(f"gw{g}", f"{(base + m) * 60 + rng.randrange(60)}.json", "x", JAN_1 + 10**6) for m in minutes]
        want |= {(f"gw{g}", a, b, n) for a, b, n in outages(minutes, 299 - 5)}
    rows = [r for r in rows if int(r[1][:-5]) < JAN_1 + 299 * 60] + [("gw0", f"{JAN_1 + 299 * 60}.json", "x", JAN_1 + 10**6)]
    rows += [("gw0", f"{JAN_1 + 9 * 10**6}.json", "x", JAN_1)]  # a clock that runs ahead
    got = episodes.gateway_outages(snapshot_scan(snapshots(spark, rows))).select("source", utc("opened_at"), utc("resolved_at"), "missed_minutes")
    minute = lambda s: None if s is None else s // 60 - base
    assert {(r.source, minute(r.opened_at), minute(r.resolved_at), r.missed_minutes) for r in got.collect()} == want


def test_flag_episodes_of_every_bit(spark):
    rng = random.Random(4)
    readings, want = [], set()
    for sn in "AB":
        masks = [rng.choice([0, 1, 3, 2**63, 2**63 + 1]) for _ in range(120)]
        times = [JAN_1 + 1800 * i for i in range(120)]
        readings += [(sn, at(t), m) for t, m in zip(times, map(str, masks))]
        for bit in (0, 1, 63):
            begun = None
            for i, mask in enumerate([*masks, 0]):
                if mask >> bit & 1:
                    begun = i if begun is None else begun
                elif begun is not None:
                    want.add((sn, bit, times[begun], times[i - 1], i - begun, i == 120))
                    begun = None
    rng.shuffle(readings)
    df = spark.createDataFrame(readings, "serial_number string, period_end_time timestamp, flags string").withColumn(
        "flags", F.col("flags").cast("decimal(20,0)"))
    got = episodes.flag_episodes(df).select("serial_number", "bit", utc("first_period_end"), utc("last_period_end"), "readings", "ongoing")
    assert {tuple(r) for r in got.collect()} == want


def test_schema_drift_lists_every_path_and_type(spark):
    rows = [("g1", "5.json", '{"12": {"a": [1, 2.0, 2.5, {"B": null}]}, "n": 1e3, "a1": "x"}'), ("g2", "3.json", '{"7": {"a": []}, "n": true}'),
            ("g2", "x.json", '{"n": 99999999999999999999}'), ("g2", "4.json", "[1]"), ("g2", "4.json", "")]
    got = {(r.path, r.json_type): tuple(r)[2:] for r in json_paths.schema_drift(snapshot_scan(snapshots(spark, rows))).collect()}
    assert got == {
        ("*", "object"): (2, 2, 3, 5), ("*.a", "array"): (2, 2, 3, 5), ("*.a[]", "integer"): (1, 1, 5, 5), ("*.a[]", "fraction"): (1, 1, 5, 5),
        ("*.a[]", "object"): (1, 1, 5, 5), ("*.a[].B", "null"): (1, 1, 5, 5), ("n", "integer"): (2, 2, 5, 5), ("a1", "string"): (1, 1, 5, 5),
        ("n", "boolean"): (1, 1, 3, 3)}


def test_outcome_of_every_landed_file(spark, tmp_path):
    good = payload({"1": device("A", channels=[channel(JAN_1), channel(JAN_1 + 900, 2)])})
    bad = payload({"1": device("A", channels=[channel(JAN_1, channelTemp=128)]), "2": 5})
    rows = [("g", "1.json", good), ("g", "2.json", good), ("g", "2.json", good), ("g", "3.json", bad), ("g", "4.json", "{}"), ("g", "5.json", " "),
            ("g", "6.json.gz", ""), ("g", "7.txt", good)]
    snaps = snapshots(spark, rows)
    items = norm.snapshot_items(snapshot_scan(snaps))
    got = reports.landed_file_outcomes(snaps, items, dedup_polls(norm.valid_candidates(items))).collect()
    assert {(r.file_name, r.copies, r.new_readings, r.rejects, r.outcome) for r in got} == {
        ("1.json", 1, 2, 0, "new"), ("2.json", 2, 0, 0, "repeat"), ("3.json", 1, 0, 2, "no_reading"), ("4.json", 1, 0, 0, "no_reading"),
        ("5.json", 1, 0, 1, "invalid"), ("6.json.gz", 1, 0, 1, "empty"), ("7.txt", 1, 0, 0, "ignored")}

    folder = tmp_path / "landing" / "g1"
    folder.mkdir(parents=True)
    (folder / "10.json").write_text(good)
    (folder / "11.json").write_text("")
    (folder / "12 b.json.gz").write_bytes(b"")
    landed = read_landing_directory(spark, str(tmp_path / "landing"))
    assert {(r.source, r.file_name, r.payload) for r in landed.collect()} == {("g1", "10.json", good), ("g1", "11.json", ""), ("g1", "12 b.json.gz", "")}


def test_compacted_zone_restores_every_row(spark, tmp_path, monkeypatch):
    rows = [("g", "2.json", "é", 9), ("g", "1.json", "é", 9), ("g", "1.json", "é", 9), ("g", "0.txt", "é", 10), ("g", "3.json", "é", 1),
            ("h", "1.json", "é", 1), ("g", "4.json", "", 1)]
    snaps = snapshots(spark, rows)
    stored = raw_zone.write_compacted(snaps, str(tmp_path / "zone"))
    assert sorted(map(tuple, raw_zone.restore(stored).collect())) == sorted(map(tuple, snaps.select("source", "file_name", "landed_at", "payload").collect()))
    files = {(r.source, r.payload): [f.file_name for f in r.files] for r in stored.collect()}
    assert files["g", "é"] == ["1.json", "1.json", "2.json", "0.txt"] and len(files) == 4
    monkeypatch.setattr(raw_zone, "restore", lambda zone: snaps.where("source = 'g'"))
    with pytest.raises(raw_zone.RestoreError):
        raw_zone.write_compacted(snaps, str(tmp_path / "other"))


def test_final_figures_replace_provisional_ones(spark, tmp_path):
    def answer(ts, joules, end=JAN_1, **more):
        return ("gw", f"{ts}.json", payload({"1": device("A", channels=[channel(end, joulesProduced=joules, **more)])}))

    archive, month = str(tmp_path / "archive"), 31 * 86400
    first = norm.normalize_snapshots(snapshot_scan(snapshots(spark, [answer(1, 5), answer(1, 6, JAN_1 + 900), answer(1, 7, JAN_1 + month)])))
    write_archive(first, archive)
    february = {p: p.stat().st_mtime_ns for p in (tmp_path / "archive").rglob("month=2/*.parquet")}
    later = snapshots(spark, [answer(30, 99), answer(20, 50), ("gw", "x.json", answer(1, 1)[2]), answer(20, 7, JAN_1 + month), answer(9, 4, JAN_1 + 1800)])
    assert [r.joules_produced for r in jobs.correct_archive(spark, later, archive).collect()] == [99]
    assert sorted(r.joules_produced for r in archive_scan(spark, archive).collect()) == [6, 7, 99]
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "archive").rglob("month=2/*.parquet")} == february
    assert jobs.correct_archive(spark, later, archive).count() == 0


@pytest.mark.parametrize("text,devices", [
    ('{"a":{}}] x}', None), ('{"a":{}},{"b":{}}', None), ('{"a":{}} x', None), (' {"a":{}} ', ["a"]), ("{}", []), ("null", None)])
def test_only_whole_objects_are_snapshots(spark, text, devices):
    from pvlake.functions.json import json_object_map

    row = spark.createDataFrame([(text,)], "p string").select(F.map_keys(json_object_map("p")).alias("k")).first()
    assert row.k == devices


def test_a_text_that_looks_like_an_object_is_no_device(spark):
    p = json.dumps({"1": '{"devName": "pcu"}', "2": device("A", channels=[channel(JAN_1)])})
    items = norm.snapshot_items(snapshot_scan(snapshots(spark, [("gw", "1.json", p)]))).collect()
    assert sorted((r.device_id, r.kind, r.is_valid) for r in items) == [("1", "device", False), ("2", "candidate", True)]


def test_durations_up_to_the_smallest_interval(spark):
    from pvlake.functions.columns import interval_to_micros, seconds_to_duration

    values = [9223372036854, -9223372036854, -86401, -1, 0, 9223372036855]
    got = spark.createDataFrame([(v,) for v in values], "s long").select("s", interval_to_micros(seconds_to_duration("s")).alias("us")).collect()
    assert {r.s: r.us for r in got} == {v: v * 1_000_000 if v < 9223372036855 else None for v in values}
