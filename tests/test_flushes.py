"""The flush log against a plain loop over all files, however the stream is cut. All files are made up."""

import random

from builders import channel, device, payload, snapshots
from pvlake.sources.archive import empty_readings
from pvlake.streaming import flushes

T = 1767225600


def buffers(rows, minutes):
    """(source, flush_no, flushed_at, files, oldest poll) from one pass over the files in order."""
    found = []
    for source in sorted({r[0] for r in rows}):
        mine, held, number = [r for r in rows if r[0] == source], [], 1
        for landed in sorted({r[3] for r in mine}):
            held += [int(r[1].split(".")[0]) for r in mine if r[3] == landed]
            if landed >= min(held) and round((landed - min(held)) / 60) > minutes[source]:
                found.append((source, number, landed, len(held), min(held)))
                held, number = [], number + 1
        if held:
            found.append((source, number, None, len(held), min(held)))
    return set(found)


def test_flushes_do_not_depend_on_micro_batches(spark, tmp_path):
    rng, minutes = random.Random(7), {"g1": 15, "g2": 3}
    rows = []
    for source in minutes:
        now = T
        for i in range(60):
            now += rng.choice([0, 60, 200, 400])
            body = payload({"1": device(source, channels=[channel(now // 900 * 900, chan_eid=i)])})
            rows.append((source, f"{now - rng.randrange(-50, 90)}.json", body, now))
    gateways = spark.createDataFrame([("g1", None), ("g2", 3)], "source string, flush_every_n_minutes int")
    rows.sort(key=lambda r: r[3])
    landing = str(tmp_path / "landing")
    for part in (rows[:31], rows[31:32], rows[32:90], rows[90:]):  # files of one moment may be parted
        snapshots(spark, part).coalesce(1).write.mode("append").parquet(landing)
        flushes.start_flush_log(spark, landing, gateways, str(tmp_path / "log"), str(tmp_path / "checkpoint")).awaitTermination()
    moments = flushes.read_moments(spark, str(tmp_path / "log"))
    got = flushes.flush_history(snapshots(spark, rows), moments, empty_readings(spark)).collect()
    second = lambda t: None if t is None else int(t.timestamp())
    assert {(r.source, r.flush_no, second(r.flushed_at), r.files, r.oldest_poll_ts) for r in got} == buffers(rows, minutes)
    flushed = [r for r in got if r.flushed_at]
    assert all(r.age_s == second(r.flushed_at) - r.oldest_poll_ts for r in flushed)
    last = {s: max(second(r.flushed_at) for r in flushed if r.source == s) for s in minutes}
    assert sum(r.rows_appended for r in flushed) == len({(r[0], r[3] // 900) for r in rows if r[3] <= last[r[0]]})
    assert all(r.rows_from_json is None and r.first_period_end is None for r in got if not r.flushed_at)


def test_seconds_round_half_to_even():
    assert [flushes.rounded_seconds(us) for us in (500_000, 1_500_000, 2_500_001, 2_499_999)] == [0, 2, 3, 2]


def test_readings_are_not_gathered_in_the_driver(spark, tmp_path):
    # Made-up polls. Stored tables this small would be sent through the driver if joins were left to Spark.
    rows = [("g1", f"{T + k}.json", payload({"1": device("g1", channels=[channel(T, chan_eid=k)])}), T + k) for k in range(9)]
    snapshots(spark, rows).write.parquet(str(tmp_path / "snapshots"))
    spark.createDataFrame([("g1", (T + k) * 1_000_000, 1, 1, T + k, 0, k == 8) for k in range(9)], flushes.MOMENTS).write.parquet(str(tmp_path / "moments"))
    empty_readings(spark).write.parquet(str(tmp_path / "archive"))
    tables = [spark.read.parquet(str(tmp_path / t)) for t in ("snapshots", "moments", "archive")]
    history = flushes.flush_history(*tables)
    assert "Broadcast" not in history._jdf.queryExecution().executedPlan().toString()
    assert [(r.files, r.rows_from_json, r.rows_appended) for r in history.collect()] == [(9, 1, 1)]
