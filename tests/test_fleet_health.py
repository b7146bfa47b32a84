"""Lost energy, gateway status, deliveries and the live table against plain loops. All values are made up."""

import datetime as dt
import random

from builders import channel, device, payload, snapshots
from pvlake.operators import reports
from pvlake.plans import normalize as norm
from pvlake.sources.snapshots import snapshot_scan
from pvlake.streaming import live

JAN_1 = 1767225600  # 2026-01-01, UTC


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def second(t):
    return None if t is None else int(t.timestamp())


def test_gateway_status_names_the_first_complaint(spark):
    good = payload({"1": device("A", channels=[channel(JAN_1), channel(JAN_1 + 900, chan_eid=2)]), "2": device("B")})
    rows = [("ok", f"{JAN_1 + 9}.json", good, JAN_1 + 5), ("ok", "notes.txt", "x", JAN_1 + 50), ("new", f"{JAN_1}.json", good, JAN_1 + 5),
            ("gone", "latest.json", "{}", JAN_1 + 5), ("back", f"{JAN_1}.json", good, JAN_1 + 5), ("bad", f"{JAN_1}.json", "<html>", JAN_1 + 5)]
    registry = [("ok", " Site ", None), ("gone", None, at(JAN_1 + 5)), ("back", None, at(JAN_1 + 4)), ("bad", None, None), ("still", None, None)]
    landed, scan = snapshots(spark, rows), snapshot_scan(snapshots(spark, rows))
    gateways = spark.createDataFrame(registry, "source string, site_name string, retired_at timestamp")
    got = reports.fleet_status(gateways, landed, scan, norm.valid_candidates(norm.snapshot_items(scan))).collect()
    assert {(r.source, r.site_name, r.files, second(r.last_landed_at), r.inverters, second(r.last_period_end), r.clock_ahead_s, r.status) for r in got} == {
        ("ok", " Site ", 2, JAN_1 + 50, 2, JAN_1 + 900, 4, "ok"), ("new", None, 1, JAN_1 + 5, 2, JAN_1 + 900, 0, "unregistered"),
        ("gone", None, 1, JAN_1 + 5, 0, None, None, "retired"), ("back", None, 1, JAN_1 + 5, 2, JAN_1 + 900, 0, "retired_landing"),
        ("bad", None, 1, JAN_1 + 5, 0, None, 0, "no_reading"), ("still", None, 0, None, 0, None, None, "silent")}


def test_live_table_does_not_depend_on_order_or_restarts(spark, tmp_path):
    rng, rows, best, polled = random.Random(6), [], {}, {}
    for i in range(80):
        poll, sn = JAN_1 + 60 * rng.randrange(90), rng.choice("ABC")
        end, joules = poll // 900 * 900, rng.randrange(9000)
        name = f"{poll}.json" if i % 9 else "latest.json"
        rows.append((f"gw{i}", name, payload({"7": device(sn, channels=[channel(end, joulesProduced=joules, duration=0 if sn == "C" else 900)])})))
        rank = (end, i % 9 != 0, poll if i % 9 else 0, [-ord(c) for c in f"gw{i}"] + [0])
        if sn not in best or rank > best[sn][0]:
            best[sn] = rank, (f"gw{i}", "7", end, None if sn == "C" else joules / 900)
        if i % 9:
            polled[sn] = max(poll, polled.get(sn, 0))
    rng.shuffle(rows)
    landing, table = str(tmp_path / "landing"), str(tmp_path / "live")
    for part in (rows[:20], rows[20:21], rows[15:60], rows[60:], rows[:9]):
        snapshots(spark, part).repartition(2).write.mode("append").parquet(landing)
        live.start_live_table(spark, landing, table, max_files_per_trigger=1).awaitTermination()
    got = {r.serial_number: (r.source, r.device_id, second(r.period_end_time), r.watts, r.last_poll_ts) for r in live.read_live_table(spark, table).collect()}
    assert got == {sn: (*shown, polled[sn]) for sn, (_, shown) in best.items()}
