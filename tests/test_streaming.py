"""Streaming ingest: equals the batch result, resumes after a stop, replays idempotently."""

import time
from collections import Counter

import pytest

from builders import channel, device, payload, snapshots
from pvlake.plans import jobs
from pvlake.sources.archive import archive_scan, write_archive
from pvlake.streaming import ingest as stream

JAN_1 = 1767225600


def _snap(sn, created, joules, poll, landed, source="gw-a", **reading):
    p = payload({"7": device(sn, channels=[channel(created=created, joulesProduced=joules, **reading)])})
    return (source, f"{poll}.json.gz", p, landed)


def _files(spark):
    # Made-up polls: SN1's reading first lands from a later poll (joules 2); the earlier poll
    # (joules 1, the value that must win) lands last. SN0 is already archived.
    return [
        [_snap("SN1", JAN_1, 2, JAN_1 + 120, JAN_1 + 130), _snap("SN0", JAN_1, 9, JAN_1 + 120, JAN_1 + 130)],
        [_snap("SN2", JAN_1 + 900, 5, JAN_1 + 960, JAN_1 + 970), ("gw-a", "x.json", "<html>", JAN_1 + 970)],
        [_snap("SN1", JAN_1, 1, JAN_1 + 60, JAN_1 + 5000)],
    ]


def _land(spark, landing, rows):
    snapshots(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def _initial_archive(spark, path):
    p = payload({"7": device("SN0", channels=[channel(created=JAN_1, joulesProduced=4)])})
    from pvlake.plans import normalize as norm
    from pvlake.sources.snapshots import snapshot_scan
    write_archive(norm.normalize_snapshots(snapshot_scan(snapshots(spark, [("gw-a", "1.json", p)]))), path)


def _paths(tmp_path, name):
    base = tmp_path / name
    return stream.StreamPaths(archive=str(base / "archive"), state=str(base / "state"),
                              checkpoint=str(base / "state" / "checkpoint"),
                              quarantine=str(base / "quarantine"), replica=str(base / "replica"),
                              metrics=str(base / "metrics"))


def _batch_result(spark, tmp_path, files):
    archive = str(tmp_path / "batch-archive")
    _initial_archive(spark, archive)
    rows = [r for f in files for r in f]
    jobs.ingest_batch(spark, snapshots(spark, rows), archive, on_error="quarantine",
                      quarantine_path=str(tmp_path / "batch-q"))
    return Counter(archive_scan(spark, archive).collect())


def test_stream_equals_batch_and_resumes_after_stop(spark, tmp_path):
    files = _files(spark)
    landing = str(tmp_path / "landing")
    paths = _paths(tmp_path, "s")
    _initial_archive(spark, paths.archive)
    for f in files[:2]:
        _land(spark, landing, f)
    stream.start_ingest_stream(spark, landing, paths, max_files_per_trigger=1).awaitTermination()
    mid = {r.serial_number: r.joules_produced for r in archive_scan(spark, paths.archive).collect()}
    assert mid == {"SN0": 4, "SN1": 2, "SN2": 5}
    _land(spark, landing, files[2])  # the earliest poll of SN1 lands after a stop
    stream.start_ingest_stream(spark, landing, paths, max_files_per_trigger=1).awaitTermination()
    got = Counter(archive_scan(spark, paths.archive).collect())
    assert got == _batch_result(spark, tmp_path, files)
    assert {r.serial_number: r.joules_produced for r in got} == {"SN0": 4, "SN1": 1, "SN2": 5}
    assert spark.read.parquet(paths.quarantine).count() == 1
    appended = stream.stream_appended_rows(spark, paths)
    assert sorted(r.serial_number for r in appended.collect()) == ["SN1", "SN2"]
    # The one touched month was published whole, so the replica now equals the archive.
    assert Counter(archive_scan(spark, paths.replica).collect()) == got


def test_revised_end_times_end_as_in_one_batch(spark, tmp_path):
    # Made-up polls. SN3's only reading first ends in January; its earlier poll, which lands last, has it end in
    # December. Two readings of SN4 end together until an earlier poll of the better one moves that one away.
    before = JAN_1 - 900
    files = [
        [_snap("SN3", JAN_1, 1, JAN_1 + 120, JAN_1 + 130), _snap("SN4", JAN_1 + 5, 2, JAN_1 + 60, JAN_1 + 130, endDate=before),
         _snap("SN4", JAN_1 + 6, 3, JAN_1 + 90, JAN_1 + 130, endDate=before)],
        [_snap("SN4", JAN_1 + 5, 4, JAN_1 + 30, JAN_1 + 400, endDate=before - 900)],
        [_snap("SN3", JAN_1, 5, JAN_1 + 60, JAN_1 + 500, endDate=before)],
    ]
    landing, paths = str(tmp_path / "landing"), _paths(tmp_path, "e")
    _initial_archive(spark, paths.archive)
    for f in files:
        _land(spark, landing, f)
        time.sleep(0.01)  # files are taken by the time they were written
    stream.start_ingest_stream(spark, landing, paths, max_files_per_trigger=1).awaitTermination()
    got = Counter(archive_scan(spark, paths.archive).collect())
    assert got == _batch_result(spark, tmp_path, files)
    assert sorted((r.serial_number, r.joules_produced, r.month) for r in got) == [
        ("SN0", 4, 1), ("SN3", 5, 12), ("SN4", 3, 12), ("SN4", 4, 12)]
    metrics = spark.read.parquet(paths.metrics).orderBy("batch_id").collect()
    assert [r.files_waiting for r in metrics] == [2, 1, 0]
    assert metrics[0].waiting_since < metrics[1].waiting_since and metrics[2].waiting_since is None


def test_a_month_that_loses_its_last_reading_is_empty(spark, tmp_path):
    paths = _paths(tmp_path, "m")
    for k, rows in enumerate([[_snap("SN3", JAN_1, 1, JAN_1 + 120, JAN_1 + 130)],
                              [_snap("SN3", JAN_1, 5, JAN_1 + 60, JAN_1 + 500, endDate=JAN_1 - 900)]]):
        stream.merge_batch(spark, snapshots(spark, rows), k, paths)
    for path in (paths.archive, paths.replica):
        assert [(r.joules_produced, r.year, r.month) for r in archive_scan(spark, path).collect()] == [(5, 2025, 12)]


def test_batch_replayed_after_a_failed_archive_write(spark, tmp_path, monkeypatch):
    files, paths = _files(spark), _paths(tmp_path, "f")
    _initial_archive(spark, paths.archive)
    stream.merge_batch(spark, snapshots(spark, files[0]), 0, paths)
    with monkeypatch.context() as broken:
        def fail(*args, **kwargs):
            raise OSError("no space left")
        broken.setattr(stream, "install_months", fail)
        with pytest.raises(OSError):
            stream.merge_batch(spark, snapshots(spark, files[1] + files[2]), 1, paths)
    stream.merge_batch(spark, snapshots(spark, files[1] + files[2]), 1, paths)
    assert Counter(archive_scan(spark, paths.archive).collect()) == _batch_result(spark, tmp_path, files)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    paths = _paths(tmp_path, "r")
    _initial_archive(spark, paths.archive)
    batch = snapshots(spark, _files(spark)[0])
    first = stream.merge_batch(spark, batch, 0, paths)
    before = Counter(archive_scan(spark, paths.archive).collect())
    again = stream.merge_batch(spark, batch, 0, paths)
    assert first["rows_appended"] == 1 and again["months_rewritten"] == 0
    assert Counter(archive_scan(spark, paths.archive).collect()) == before
    assert spark.read.parquet(paths.readings).count() == 2


def test_incremental_ingest_log_dedups_across_batches(spark, tmp_path):
    files = _files(spark)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "inc")
    for f in files:
        _land(spark, landing, f)
    stream.start_incremental_ingest(spark, landing, f"{state}/log", f"{state}/checkpoint",
                                    f"{state}/q", max_files_per_trigger=1).awaitTermination()
    got = {(r.serial_number, r.joules_produced) for r in stream.log_readings(spark, f"{state}/log").collect()}
    assert got == {("SN0", 9), ("SN1", 1), ("SN2", 5)}


def test_stream_of_raw_landed_files_equals_batch_read(spark, tmp_path):
    import gzip

    from pvlake.plans import normalize as norm
    from pvlake.sources.snapshots import read_landing_directory, snapshot_scan

    landing = tmp_path / "landing"
    for source in ("gw-a", "gw-b"):
        (landing / source).mkdir(parents=True)
    (landing / "gw-a" / f"{JAN_1 + 60}.json").write_text(
        payload({"7": device("SN1", channels=[channel(created=JAN_1, joulesProduced=1)])}, indent=2))
    with gzip.open(landing / "gw-b" / f"{JAN_1 + 61}.json.gz", "wt") as f:
        f.write(payload({"8": device("SN2", channels=[channel(created=JAN_1, joulesProduced=2)])}))
    (landing / "gw-b" / "notes.txt").write_text("not a snapshot")
    paths = _paths(tmp_path, "files")
    stream.start_ingest_stream(spark, str(landing), paths, max_files_per_trigger=1,
                               landing_format="files").awaitTermination()
    got = Counter(archive_scan(spark, paths.archive).collect())
    batch = norm.normalize_snapshots(snapshot_scan(read_landing_directory(spark, str(landing))))
    assert got == Counter(batch.collect())
    assert len(got) == 2


def test_payloads_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    # Made-up polls in a single landed file; small partitions would be merged again.
    rows = [_snap(f"SN{k}", JAN_1, k, JAN_1 + k, JAN_1 + 900) for k in range(40)]
    _land(spark, str(tmp_path / "landing"), rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copies = stream._batch_readings(spark.read.parquet(str(tmp_path / "landing")), 0, str(tmp_path / "work"), str(tmp_path / "rejects"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert copies.count() == 40
    assert len(spark.read.parquet(str(tmp_path / "work" / "items")).inputFiles()) > 1
