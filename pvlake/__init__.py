"""pvlake: solar-gateway snapshots to a clean, monthly partitioned readings archive on Spark.

Gateways answer a poll about once a minute with one JSON document describing every device
they know. Micro-inverters only refresh their reading every ~15 minutes, so most polls repeat
earlier readings. pvlake turns piles of such landed snapshots, for a whole fleet, into one
typed row per inverter reading, checks every row against a fixed contract, removes repeats
and merges the result idempotently into a year/month partitioned Parquet archive, in batch
or with Structured Streaming.

Layout:

* ``pvlake.schemas``    the readings contract: column names, Spark types, ranges.
* ``pvlake.functions``  column expressions: JSON decoding, hex flags, UTC calendar keys.
* ``pvlake.sources``    landed snapshots, the archive, the raw zone and the replica.
* ``pvlake.operators``  reshaping, checking, dedup, merge and report operators.
* ``pvlake.plans``      end-to-end jobs (normalize, merge, ingest, backfill, publish).
* ``pvlake.streaming``  the same jobs driven by a checkpointed file stream.

``python -m pvlake --help`` lists the command-line jobs.
"""

__version__ = "0.1.0"
