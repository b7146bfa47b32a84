"""Command line for the pvlake jobs.

    python -m pvlake ingest   --snapshots S --archive A [--replica R] [--quarantine Q]
                              [--metrics M] [--raw RAW] [--on-error fail|quarantine]
    python -m pvlake backfill --snapshots S --archive A [--replace]
    python -m pvlake rebuild-month --snapshots S --archive A --year Y --month M
    python -m pvlake publish  --archive A --replica R
    python -m pvlake stream   --landing L --archive A --state ST [--replica R]
                              [--format parquet|files] [--max-files N] [--every "15 minutes"]

``--snapshots`` is a snapshot table (Parquet with source, file_name, landed_at, payload) or,
with ``--landing-files``, a landing folder of ``<gateway>/<poll epoch>.json[.gz]`` files.
Spark settings (master, memory, ``spark.checkpoint.dir``) come from spark-submit or
``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import json

from pvlake.plans import jobs
from pvlake.session import builder
from pvlake.sources.snapshots import read_landing_directory, read_snapshot_table
from pvlake.streaming import ingest as stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m pvlake", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def snapshots_args(sp):
        sp.add_argument("--snapshots", required=True)
        sp.add_argument("--landing-files", action="store_true",
                        help="read --snapshots as a landing folder of raw JSON files")

    ing = sub.add_parser("ingest", help="merge landed snapshots into the archive")
    snapshots_args(ing)
    ing.add_argument("--archive", required=True)
    ing.add_argument("--replica")
    ing.add_argument("--quarantine")
    ing.add_argument("--metrics")
    ing.add_argument("--raw")
    ing.add_argument("--on-error", choices=["fail", "quarantine"], default="fail")

    bf = sub.add_parser("backfill", help="rebuild the whole archive from landed snapshots")
    snapshots_args(bf)
    bf.add_argument("--archive", required=True)
    bf.add_argument("--replace", action="store_true", help="replace an existing archive completely")

    rb = sub.add_parser("rebuild-month", help="recompute one month and replace its partition")
    snapshots_args(rb)
    rb.add_argument("--archive", required=True)
    rb.add_argument("--year", type=int, required=True)
    rb.add_argument("--month", type=int, required=True)

    pb = sub.add_parser("publish", help="copy months the replica lacks or holds differently")
    pb.add_argument("--archive", required=True)
    pb.add_argument("--replica", required=True)

    st = sub.add_parser("stream", help="ingest snapshots continuously as they land")
    st.add_argument("--landing", required=True)
    st.add_argument("--archive", required=True)
    st.add_argument("--state", required=True, help="folder for the checkpoint and stream state")
    st.add_argument("--replica")
    st.add_argument("--quarantine")
    st.add_argument("--metrics")
    st.add_argument("--format", choices=["parquet", "files"], default="parquet")
    st.add_argument("--max-files", type=int)
    st.add_argument("--every", help="processing-time trigger; without it, process what landed and stop")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = builder().getOrCreate()

    def snapshots():
        if args.landing_files:
            return read_landing_directory(spark, args.snapshots)
        return read_snapshot_table(spark, args.snapshots)

    if args.command == "ingest":
        res = jobs.ingest_batch(spark, snapshots(), args.archive, args.replica, args.quarantine,
                                args.metrics, args.raw, on_error=args.on_error)
        print(json.dumps({"run_id": res.run_id, **res.metrics, "rejects": res.rejects,
                          "months_rewritten": res.months_rewritten,
                          "months_published": res.months_published}))
    elif args.command == "backfill":
        jobs.backfill(spark, snapshots(), args.archive, replace_existing=args.replace)
    elif args.command == "rebuild-month":
        rows = jobs.rebuild_month(spark, snapshots(), args.archive, args.year, args.month)
        print(json.dumps({"rows": rows.count()}))
    elif args.command == "publish":
        print(json.dumps({"months_published": jobs.publish_changed_months(spark, args.archive, args.replica)}))
    elif args.command == "stream":
        paths = stream.StreamPaths(archive=args.archive, state=args.state,
                                   checkpoint=f"{args.state.rstrip('/')}/checkpoint",
                                   quarantine=args.quarantine, replica=args.replica,
                                   metrics=args.metrics)
        query = stream.start_ingest_stream(spark, args.landing, paths, args.max_files,
                                           available_now=args.every is None,
                                           processing_time=args.every, landing_format=args.format)
        query.awaitTermination()


if __name__ == "__main__":
    main()
