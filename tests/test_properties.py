"""Properties of batch ingest over random splits of made-up landed files."""

import random

import pytest

from builders import channel, device, payload, snapshots
from pvlake.plans import jobs
from pvlake.sources.archive import archive_scan

JAN_1 = 1767225600


def _landed(rng: random.Random, n_files: int):
    """Made-up polls of three inverters; readings repeat across polls, some in December."""
    files = []
    for i in range(n_files):
        poll = JAN_1 - 86400 + 600 * i
        devs = {}
        for d, sn in enumerate(["SN1", "SN2", "SN3"]):
            created = JAN_1 - 86400 * rng.choice([0, 1]) + 900 * rng.randrange(4)
            devs[str(d)] = device(sn, channels=[channel(created=created, joulesProduced=rng.randrange(1000))])
        files.append(("gw", f"{poll}.json", payload(devs)))
    return files


@pytest.mark.parametrize("seed", [7, 11])
def test_any_split_gives_the_same_keys_and_never_loses_one(spark, tmp_path, seed):
    rng = random.Random(seed)
    files = _landed(rng, 12)
    whole = str(tmp_path / "whole")
    jobs.ingest_batch(spark, snapshots(spark, files), whole, on_error="quarantine")
    expected = {(r.serial_number, r.period_end_time) for r in archive_scan(spark, whole).collect()}

    split = str(tmp_path / "split")
    cuts = sorted(rng.sample(range(1, len(files)), 2))
    seen: set = set()
    for part in (files[:cuts[0]], files[cuts[0]:cuts[1]], files[cuts[1]:]):
        jobs.ingest_batch(spark, snapshots(spark, part), split, on_error="quarantine")
        keys = {(r.serial_number, r.period_end_time) for r in archive_scan(spark, split).collect()}
        assert seen <= keys  # a merge never loses a key
        seen = keys
    assert seen == expected

    before = sorted(archive_scan(spark, split).collect())
    replay = jobs.ingest_batch(spark, snapshots(spark, files), split, on_error="quarantine")
    assert replay.months_rewritten == [] and sorted(archive_scan(spark, split).collect()) == before
