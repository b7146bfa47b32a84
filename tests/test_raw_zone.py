"""The raw zone keeps payloads verbatim and can be replayed through normalisation."""

from collections import Counter

from builders import channel, device, payload, snapshots
from pvlake.plans import normalize as norm
from pvlake.sources import raw_zone
from pvlake.sources.snapshots import snapshot_scan


def test_raw_zone_round_trip_and_replay(spark, tmp_path):
    good = payload({"1": device("SN1", channels=[channel(created=1767225600)])}, indent=2)
    # Made-up landed rows: a repeated file, an error page, an empty non-snapshot file.
    rows = [("gw", "1767225660.json.gz", good), ("gw", "1767225660.json.gz", good),
            ("gw", "latest.json", "<html>unavailable</html>"), ("gw", "1767225700.txt", ""),
            ("gw", "1767312000.json", '{"2": {"devName": "pcu", "sn": "SN2", "channels": []}}')]
    landed = snapshots(spark, rows)
    target = str(tmp_path / "raw")
    raw_zone.append_raw(landed, target)
    back = raw_zone.read_raw(spark, target)
    assert Counter((r.source, r.file_name, r.payload) for r in back.collect()) == Counter(
        (r[0], r[1], r[2]) for r in rows)
    dates = {r.file_name: (r.poll_ts, r.poll_date and r.poll_date.isoformat()) for r in back.collect()}
    assert dates["1767225660.json.gz"] == (1767225660, "2026-01-01")
    assert dates["latest.json"] == (None, None)
    assert sorted(p.name for p in (tmp_path / "raw").iterdir() if p.name.startswith("poll_date")) == [
        "poll_date=2026-01-01", "poll_date=2026-01-02", "poll_date=__HIVE_DEFAULT_PARTITION__"]
    assert all(f.name.endswith(".gz") for f in (tmp_path / "raw").rglob("part-*"))
    replayed = norm.normalize_snapshots(snapshot_scan(back.drop("poll_ts", "poll_date")))
    original = norm.normalize_snapshots(snapshot_scan(landed))
    assert Counter(replayed.collect()) == Counter(original.collect())
