"""The archive: sink layout, bootstrap, merge semantics, ingest, publish and reports."""

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import channel, device, payload, snapshots
from pvlake.operators import merge, reports
from pvlake.plans import jobs
from pvlake.plans import normalize as norm
from pvlake.schemas import READINGS
from pvlake.sources import raw_zone
from pvlake.sources.archive import archive_bootstrap, archive_scan, write_archive
from pvlake.sources.snapshots import snapshot_scan

JAN_1, FEB_1 = 1767225600, 1769904000  # 2026-01-01 and 2026-02-01, UTC


def readings(spark, created_list, sn="SN1"):
    p = payload({"1": device(sn, channels=[channel(created=c, chan_eid=i) for i, c in enumerate(created_list)])})
    return norm.normalize_snapshots(snapshot_scan(snapshots(spark, [("gw", "5.json", p)])))


def files_state(path):
    return {f: (os.path.getmtime(f), os.path.getsize(f)) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_round_trip_and_layout(spark, tmp_path):
    df = readings(spark, [JAN_1 + 900 * i for i in range(50)] + [FEB_1 + 60])
    df = df.unionByName(readings(spark, [JAN_1 + 7], sn="SN0"))
    target = str(tmp_path / "archive")
    write_archive(df, target)
    back = archive_scan(spark, target)
    assert back.schema == READINGS
    assert Counter(back.collect()) == Counter(df.collect())
    for f in glob.glob(f"{target}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(f)
        assert meta.metadata.row_group(0).column(0).compression == "ZSTD"
        assert str(meta.schema_arrow.field("period_end_time").type).startswith("timestamp[us")
        t = meta.read().to_pandas()
        keys = list(zip(t["serial_number"], t["period_end_time"]))
        assert keys == sorted(keys)
    assert [d for d in os.listdir(target) if not d.startswith(("_", "."))] == ["year=2026"]


def test_bootstrap_of_missing_or_empty_archive(spark, tmp_path):
    missing = archive_bootstrap(spark, str(tmp_path / "nothing"))
    assert missing.count() == 0 and missing.schema == READINGS
    (tmp_path / "empty").mkdir()
    assert archive_bootstrap(spark, str(tmp_path / "empty")).count() == 0


def test_partition_filters_prune(spark, tmp_path):
    target = str(tmp_path / "archive")
    write_archive(readings(spark, [JAN_1 + 1, FEB_1 + 1]), target)
    plan = archive_scan(spark, target).where((F.col("year") == 2026) & (F.col("month") == 2))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text and "(month" in text
    assert plan.count() == 1


def test_dynamic_overwrite_keeps_other_months(spark, tmp_path):
    target = str(tmp_path / "archive")
    write_archive(readings(spark, [JAN_1 + 1, FEB_1 + 1]), target)
    feb = {f: s for f, s in files_state(target).items() if "month=2" in f}
    write_archive(readings(spark, [JAN_1 + 2]), target)
    after = files_state(target)
    assert {f: s for f, s in after.items() if "month=2" in f} == feb
    assert archive_scan(spark, target).count() == 2


def _ingest(spark, tmp_path, snaps, archive, **kw):
    return jobs.ingest_batch(spark, snaps, archive, quarantine_path=str(tmp_path / "q"),
                             metrics_path=str(tmp_path / "m"), on_error="quarantine", **kw)


def test_first_load_replay_and_late_rows(spark, tmp_path):
    archive = str(tmp_path / "archive")
    first = payload({"1": device(channels=[channel(created=JAN_1 + 900 * i, chan_eid=i) for i in range(3)]
                                 + [channel(created=FEB_1 + 60, chan_eid=9)])})
    snaps = snapshots(spark, [("gw", "100.json", first)])
    res = _ingest(spark, tmp_path, snaps, archive)
    assert res.metrics == {"rows_from_json": 4, "rows_loaded_from_archive": 0,
                           "rows_after_merge": 4, "rows_appended": 4}
    assert res.months_rewritten == [(2026, 1), (2026, 2)]
    state = files_state(archive)
    replay = _ingest(spark, tmp_path, snaps, archive)
    assert replay.metrics["rows_appended"] == 0 and replay.months_rewritten == []
    assert files_state(archive) == state
    # A January reading repeated after February exists: January keeps all its rows.
    late = payload({"1": device(channels=[channel(created=JAN_1 + 900 * i, chan_eid=i) for i in range(5)])})
    res = _ingest(spark, tmp_path, snapshots(spark, [("gw", "200.json", late)]), archive)
    assert res.months_rewritten == [(2026, 1)] and res.metrics["rows_appended"] == 2
    feb = {f: s for f, s in state.items() if "month=2" in f}
    assert {f: s for f, s in files_state(archive).items() if "month=2" in f} == feb
    counts = {(r.year, r.month): r["count"] for r in archive_scan(spark, archive).groupBy("year", "month").count().collect()}
    assert counts == {(2026, 1): 5, (2026, 2): 1}


def test_archived_row_beats_new_row(spark, tmp_path):
    archive = str(tmp_path / "archive")
    _ingest(spark, tmp_path, snapshots(spark, [("gw", "1.json", payload({"1": device(channels=[channel(created=JAN_1, joulesProduced=1)])}))]), archive)
    _ingest(spark, tmp_path, snapshots(spark, [("gw", "0.json", payload({"1": device(channels=[channel(created=JAN_1, joulesProduced=2)])}))]), archive)
    assert [r.joules_produced for r in archive_scan(spark, archive).collect()] == [1]


def test_fail_mode_writes_nothing(spark, tmp_path):
    archive = str(tmp_path / "archive")
    bad = payload({"1": device(channels=[channel(created=JAN_1, channelTemp=128)])})
    with pytest.raises(jobs.RejectedInputError):
        jobs.ingest_batch(spark, snapshots(spark, [("gw", "1.json", bad)]), archive, on_error="fail")
    assert not os.path.exists(archive)


def test_publish_copies_missing_and_changed_months_only(spark, tmp_path):
    archive, replica = str(tmp_path / "a"), str(tmp_path / "r")
    write_archive(readings(spark, [JAN_1 + 1, FEB_1 + 1]), archive)
    write_archive(readings(spark, [JAN_1 + 1]).withColumn("watt_hours_today", F.lit(7)), replica)
    write_archive(readings(spark, [JAN_1 - 86400 * 40]), replica)  # a month only the replica has
    assert jobs.publish_changed_months(spark, archive, replica) == [(2026, 1), (2026, 2)]
    out = archive_scan(spark, replica)
    assert out.count() == 3 and out.where("watt_hours_today = 7").count() == 0
    assert jobs.publish_changed_months(spark, archive, replica) == []


def test_replica_diff_and_detect_change_ignore_row_order(spark):
    a = readings(spark, [JAN_1 + 1, JAN_1 + 2, FEB_1 + 1])
    b = a.orderBy(F.desc("period_end_time"))
    diff = {(r.year, r.month): r.status for r in reports.replica_partition_diff(a, b).collect()}
    assert diff == {(2026, 1): "same", (2026, 2): "same"}
    c = a.where(F.col("month") == 1).unionByName(readings(spark, [1767000000]))
    diff = {(r.year, r.month): r.status for r in reports.replica_partition_diff(a, c).collect()}
    assert diff == {(2026, 1): "same", (2026, 2): "missing", (2025, 12): "extra"}
    changed = {(r.year, r.month): r.changed for r in reports.detect_change(a, b).collect()}
    assert changed == {(2026, 1): False, (2026, 2): False}


@pytest.mark.parametrize("n,age,due", [(15, 929, False), (15, 930, True), (30, 1830, False), (30, 1831, True)])
def test_flush_due_thresholds(spark, n, age, due):
    pending = spark.createDataFrame([("gw", 1000, 3)], "source string, oldest_poll_ts bigint, pending_files bigint")
    gateways = spark.createDataFrame([("gw", n if n != 15 else None)], "source string, flush_every_n_minutes int")
    row = reports.flush_due(pending, gateways, 1000 + age).first()
    assert (row.n, row.age_s, row.due) == (n, age, due)


def test_flush_due_negative_age_fails(spark):
    pending = spark.createDataFrame([("gw", 1000, 3)], "source string, oldest_poll_ts bigint, pending_files bigint")
    gateways = spark.createDataFrame([], "source string, flush_every_n_minutes int")
    with pytest.raises(Exception, match="negative backlog age"):
        reports.flush_due(pending, gateways, 999).collect()


def test_cluster_by_key_positions_match_a_full_sort(spark):
    df = readings(spark, [JAN_1 + 37 * i for i in range(40)], sn="SN2").unionByName(
        readings(spark, [JAN_1 + 11 * i for i in range(40)], sn="SN10")).repartition(5)
    got = [(r.serial_number, r.period_end_time, r.position) for r in merge.cluster_by_key(df).collect()]
    expected = sorted((r.serial_number, r.period_end_time) for r in df.collect())
    assert sorted(got, key=lambda t: t[2]) == [(s, t, i + 1) for i, (s, t) in enumerate(expected)]


def test_latest_month_slice_and_late_readings(spark):
    archive = readings(spark, [JAN_1 - 100, JAN_1 + 100, JAN_1 + 200])
    assert merge.latest_month_slice(archive).count() == 2
    batch = readings(spark, [JAN_1 - 50, JAN_1 + 300])
    late = merge.late_readings(batch, archive).collect()
    assert [(r.year, r.month) for r in late] == [(2025, 12)]


def test_audit_flags_duplicates_and_wrong_partitions(spark):
    base = readings(spark, [JAN_1 + 1, JAN_1 + 2])
    bad = base.unionByName(base.limit(1)).withColumn(
        "month", F.when(F.col("period_end_time") == F.timestamp_seconds(F.lit(JAN_1 + 2)), F.lit(13)).otherwise(F.col("month")))
    problems = sorted(tuple(r.problems) for r in reports.audit_archive(bad).collect())
    assert problems == [("duplicate_key",), ("duplicate_key",), ("month", "partition")]


def test_reading_gaps_across_range_partitions_match_brute_force(spark):
    # One busy inverter whose series spans every range partition, plus a second one.
    ends = [JAN_1 + 900 * i for i in range(300) if i % 37 not in (5, 6, 7) and i % 53 != 11]
    df = readings(spark, ends, sn="SN1").unionByName(readings(spark, [JAN_1, JAN_1 + 9000], sn="SN2"))
    got = sorted((r.serial_number, r.gap_s, r.missing_periods) for r in reports.reading_gaps(df).collect())
    expected = []
    for sn, series in (("SN1", ends), ("SN2", [JAN_1, JAN_1 + 9000])):
        for a, b in zip(series, series[1:]):
            if (b - a) * 2 > 3 * 900:
                expected.append((sn, b - a, round((b - a) / 900) - 1))
    assert got == sorted(expected)


def test_merge_reports_metrics_through_an_observation(spark):
    from pyspark.sql import Observation

    archive = readings(spark, [JAN_1 + 1, JAN_1 + 2])
    batch = readings(spark, [JAN_1 + 2, JAN_1 + 3, JAN_1 + 4])
    obs = Observation("merge")
    merged = merge.merge_into_archive(archive, batch, obs)
    assert merged.count() == 4
    assert obs.get == {"rows_loaded_from_archive": 2, "rows_appended": 2, "rows_after_merge": 4}


def test_rebuild_month_replaces_only_that_month(spark, tmp_path):
    archive = str(tmp_path / "archive")
    write_archive(readings(spark, [JAN_1 + 1, FEB_1 + 1]), archive)
    feb = {f: s for f, s in files_state(archive).items() if "month=2" in f}
    p = payload({"1": device("SN1", channels=[channel(created=JAN_1 + 1, joulesProduced=77)])})
    rows = jobs.rebuild_month(spark, snapshots(spark, [("gw", "9.json", p)]), archive, 2026, 1)
    assert [r.joules_produced for r in rows.collect()] == [77]
    assert {f: s for f, s in files_state(archive).items() if "month=2" in f} == feb
    jan = archive_scan(spark, archive).where("month = 1").collect()
    assert [r.joules_produced for r in jan] == [77]


def test_backfill_replaces_an_existing_archive_only_when_asked(spark, tmp_path):
    archive = str(tmp_path / "archive")
    write_archive(readings(spark, [FEB_1 + 1]), archive)
    snaps = snapshots(spark, [("gw", "1.json", payload({"1": device(channels=[channel(created=JAN_1)])}))])
    with pytest.raises(FileExistsError):
        jobs.backfill(spark, snaps, archive)
    jobs.backfill(spark, snaps, archive, replace_existing=True)
    assert [(r.year, r.month) for r in archive_scan(spark, archive).collect()] == [(2026, 1)]


@pytest.mark.parametrize("stop_at", ["write_archive", "publish_months"])
def test_next_ingest_completes_an_interrupted_one(spark, tmp_path, monkeypatch, stop_at):
    import shutil

    from pvlake.sources import archive as source

    archive, replica, raw = (str(tmp_path / n) for n in ("archive", "replica", "raw"))
    write_archive(readings(spark, [JAN_1 + 1, FEB_1 + 1], sn="SN0"), archive)
    snaps = snapshots(spark, [("gw", "1.json", payload({"1": device("SN1", channels=[channel(created=JAN_1)])}))])

    def stop(*args):
        if stop_at == "write_archive":  # the old month is gone and the new one not yet in place
            shutil.rmtree(f"{archive}/year=2026/month=1")
        raise OSError("made-up failure")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(source if stop_at == "write_archive" else jobs, stop_at, stop)
        jobs.ingest_batch(spark, snaps, archive, replica, raw_path=raw)
    result = jobs.ingest_batch(spark, snaps, archive, replica, raw_path=raw)
    assert result.metrics["rows_appended"] == 0 and result.months_published == [(2026, 1)]
    january = sorted(r.serial_number for r in archive_scan(spark, archive).where("month = 1").collect())
    assert january == ["SN0", "SN1"] == sorted(r.serial_number for r in archive_scan(spark, replica).collect())
    assert archive_scan(spark, archive).count() == 3
    assert raw_zone.read_raw(spark, raw).count() == 1


def test_ingest_records_metrics_and_quarantine_per_run(spark, tmp_path):
    archive, q, m = str(tmp_path / "archive"), str(tmp_path / "q"), str(tmp_path / "m")
    good = payload({"1": device("SN1", channels=[channel(created=JAN_1)])})
    bad = payload({"2": device("SN2", channels=[channel(created=JAN_1, today=65536)])})
    snaps = snapshots(spark, [("gw", "1.json", good), ("gw", "2.json", bad)])
    for _ in range(2):
        jobs.ingest_batch(spark, snaps, archive, quarantine_path=q, metrics_path=m, on_error="quarantine")
    runs = spark.read.parquet(m).orderBy("finished_at").collect()
    assert [(r.rows_appended, r.rejects, r.months_rewritten) for r in runs] == [(1, 1, 1), (0, 1, 0)]
    rejects = spark.read.parquet(q)
    assert rejects.count() == 1  # the second run had the same input
    assert {(r.serial_number, tuple(r.reasons)) for r in rejects.collect()} == {("SN2", ("watt_hours_today",))}


@pytest.mark.parametrize("by", ["rebuild", "backfill"])
def test_an_interrupted_ingest_cannot_undo_a_later_rebuild(spark, tmp_path, monkeypatch, by):
    from pvlake.sources import archive as source

    archive, replica = str(tmp_path / "archive"), str(tmp_path / "replica")

    def answer(ts, joules):
        return snapshots(spark, [("gw", f"{ts}.json", payload({"1": device("SN1", channels=[channel(created=JAN_1, joulesProduced=joules)])}))])

    jobs.ingest_batch(spark, answer(1, 1), archive, replica)
    more = snapshots(spark, [("gw", "2.json", payload({"1": device("SN2", channels=[channel(created=JAN_1, joulesProduced=2)])}))])

    def stop(*args, **kwargs):
        raise OSError("made-up failure")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(source, "write_archive", stop)
        jobs.ingest_batch(spark, more, archive, replica)
    if by == "rebuild":
        jobs.rebuild_month(spark, answer(3, 500), archive, 2026, 1)
    else:
        jobs.backfill(spark, answer(3, 500), archive, replace_existing=True)
    result = jobs.ingest_batch(spark, answer(4, 9), archive, replica)
    assert result.metrics["rows_appended"] == 0 and result.months_published == [(2026, 1)]
    for path in (archive, replica):
        assert [r.joules_produced for r in archive_scan(spark, path).collect()] == [500]
