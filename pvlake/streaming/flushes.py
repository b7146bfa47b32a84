"""When each gateway's buffer of landed snapshots is flushed, as a stream that can stop and resume.

Snapshots fill a buffer for each gateway. Once all that landed at one moment are in, the buffer is flushed whole
if its oldest poll has waited longer than the gateway's threshold. A stateful operator keeps a few numbers
for each gateway in Spark's state store; nothing depends on how the stream is cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pvlake.operators import merge
from pvlake.operators.dedup import keep_first
from pvlake.plans import normalize as norm
from pvlake.schemas import PRIMARY_KEY
from pvlake.sources.snapshots import snapshot_scan, spread
from pvlake.streaming.ingest import snapshot_stream

DEFAULT_MINUTES = 15
# One row for each moment at which files of a gateway landed: the buffer they entered, and its age if that flushed it.
MOMENTS = "source string, landed_us long, flush_no long, files long, oldest_poll_ts long, age_s long, flushed boolean"
# The buffer before the latest moment, then that moment, which later files may still join.
_STATE = "flush_no long, oldest long, moment long, files long, polled long"


def rounded_seconds(us: int) -> int:
    """Microseconds in whole seconds, half to even."""
    s, rest = divmod(us, 1_000_000)
    return s + (rest > 500_000 or rest == 500_000 and s % 2 == 1)


def flush_age(us: int, oldest: int | None, minutes: int) -> tuple[int | None, bool]:
    """Age in seconds of a buffer at a moment, and whether it is due: its minutes, half to even, exceed the threshold."""
    if oldest is None:
        return None, False
    age = rounded_seconds(us) - oldest
    return age, age >= 0 and round(age / 60) > minutes


def _fill(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a gateway's new files in order of landing and report each moment; the latest one may be reported again."""
    none = -1  # state fields hold no nulls; poll times are never negative
    flush_no, oldest, moment, files, polled = state.get if state.exists else (1, none, none, 0, none)
    minutes, landed = DEFAULT_MINUTES, {}
    for batch in batches:
        minutes = int(batch["minutes"].iloc[0])
        grouped = batch.groupby("landed_us")["poll_ts"].agg(["size", "min"])
        for us, n, first in grouped.itertuples():
            had = landed.get(us, (0, none))
            known = [int(x) for x in (first, had[1]) if x == x and x != none]
            landed[us] = (had[0] + n, min(known, default=none))
    out = []
    earlier = lambda a, b: min((x for x in (a, b) if x != none), default=none)
    for us in sorted(landed):
        n, first = landed[us]
        if us > moment:
            if moment != none:  # the moment before is complete
                oldest = earlier(oldest, polled)
                if flush_age(moment, None if oldest == none else oldest, minutes)[1]:
                    flush_no, oldest = flush_no + 1, none
            moment, files, polled = us, 0, none
        files, polled = files + n, earlier(polled, first)  # a file that is listed late joins the latest moment
        buffered = earlier(oldest, polled)
        age, due = flush_age(moment, None if buffered == none else buffered, minutes)
        out.append((key[0], moment, flush_no, files, None if polled == none else polled, age, due))
    state.update((flush_no, oldest, moment, files, polled))
    yield pd.DataFrame(out, columns=[c.split()[0] for c in MOMENTS.split(", ")]).astype(
        {"oldest_poll_ts": "Int64", "age_s": "Int64"})


def start_flush_log(spark: SparkSession, landing_path: str, gateways: DataFrame, log_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log the moments of everything landed so far, then stop; a later start goes on from there.

    Files must land in order of ``landed_at``. A repeated micro-batch replaces its own rows of the log.
    """
    thresholds = gateways.select("source", F.col("flush_every_n_minutes").alias("minutes"))
    landed = snapshot_scan(snapshot_stream(spark, landing_path, max_files_per_trigger)).select(
        "source", F.unix_micros("landed_at").alias("landed_us"), "poll_ts")
    moments = (landed.join(thresholds, "source", "left").fillna({"minutes": DEFAULT_MINUTES}).groupBy("source")
               .applyInPandasWithState(_fill, MOMENTS, _STATE, "append", GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path))

    return (moments.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
            .foreachBatch(write).trigger(availableNow=True).start())


def read_moments(spark: SparkSession, log_path: str) -> DataFrame:
    """Each gateway's moments as last reported."""
    fields = F.struct("flush_no", "files", "oldest_poll_ts", "age_s", "flushed")
    log = spark.read.schema(f"{MOMENTS}, batch_id int").parquet(log_path)
    last = log.groupBy("source", "landed_us").agg(F.max_by(fields, F.struct("batch_id", "files")).alias("m"))
    return last.select("source", "landed_us", "m.*")


def flush_history(snapshots: DataFrame, moments: DataFrame, archive: DataFrame) -> DataFrame:
    """One row for each flush, with what it added to the archive, and one for each buffer that still waits.

    A flush's readings are those of its own buffer, deduplicated; a key counts as appended in the first flush
    that has it, by time and then gateway, unless ``archive`` holds it already.

    Tables that grow with the snapshots are joined by merging. Stored payloads are so small next to the readings
    in them that Spark would otherwise take the readings for a small table and gather them all in the driver.
    """
    buffer = ["source", "flush_no"]
    at = F.max(F.when(F.col("flushed"), F.col("landed_us")))
    flushes = moments.groupBy(*buffer).agg(
        F.timestamp_micros(at).alias("flushed_at"), F.sum("files").alias("files"), F.min("oldest_poll_ts").alias("oldest_poll_ts"),
        F.max(F.when(F.col("flushed"), F.col("age_s"))).alias("age_s"))
    due = flushes.where("flushed_at is not null").select(*buffer, "flushed_at")
    valid = norm.valid_candidates(norm.snapshot_items(spread(snapshot_scan(snapshots)))).withColumn("landed_us", F.unix_micros("landed_at"))
    # ``source`` ranks copies as well, so the buffer's own gateway goes by another name.
    buffers = moments.select("source", "landed_us", "flush_no").hint("merge")
    placed = valid.join(buffers, ["source", "landed_us"]).withColumn("gateway", F.col("source"))
    kept = keep_first(placed, ["gateway", "flush_no", "serial_number", "created"], [*PRIMARY_KEY, *merge.MONTH])
    keys = (kept.groupBy(F.col("gateway").alias("source"), "flush_no", *PRIMARY_KEY, *merge.MONTH).agg(F.count(F.lit(1)).alias("rows"))
            .join(due.hint("merge"), buffer))
    first = (keys.groupBy(*PRIMARY_KEY, *merge.MONTH).agg(F.min(F.struct("flushed_at", "source", "flush_no")).alias("f"))
             .join(archive.select(*PRIMARY_KEY, *merge.MONTH).hint("merge"), [*PRIMARY_KEY, *merge.MONTH], "left_anti")
             .groupBy("f.source", "f.flush_no").agg(F.count(F.lit(1)).alias("rows_appended")))
    read = keys.groupBy(*buffer).agg(F.sum("rows").alias("rows_from_json"), F.min("period_end_time").alias("first_period_end"),
                                     F.max("period_end_time").alias("last_period_end"))
    count = lambda c: F.when(F.col("flushed_at").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
    return flushes.join(read.hint("merge"), buffer, "left").join(first.hint("merge"), buffer, "left").select(
        *buffer, "flushed_at", "files", "oldest_poll_ts", "age_s", count("rows_from_json"), count("rows_appended"),
        "first_period_end", "last_period_end")
