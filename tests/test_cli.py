"""The command line runs the same jobs: ingest, replay, publish."""

import json

from builders import channel, device, payload, snapshots
from pvlake.__main__ import main
from pvlake.sources.archive import archive_scan

JAN_1 = 1767225600


def test_ingest_replay_and_publish_from_the_command_line(spark, tmp_path, capsys):
    table = str(tmp_path / "snapshots")
    p = payload({"1": device("SN1", channels=[channel(created=JAN_1 + 900 * i, chan_eid=i) for i in range(3)])})
    snapshots(spark, [("gw", f"{JAN_1 + 1000}.json", p)]).write.parquet(table)
    archive, replica = str(tmp_path / "archive"), str(tmp_path / "replica")
    args = ["ingest", "--snapshots", table, "--archive", archive, "--on-error", "quarantine"]
    main(args)
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(args)
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (first["rows_appended"], again["rows_appended"]) == (3, 0)
    assert first["months_rewritten"] == [[2026, 1]] and again["months_rewritten"] == []
    main(["publish", "--archive", archive, "--replica", replica])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"months_published": [[2026, 1]]}
    assert archive_scan(spark, replica).count() == 3
