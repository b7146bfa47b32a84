"""Structured Streaming ingest: landed snapshots as a checkpointed file stream.

Landed snapshot tables (Parquet files with ``source, file_name, landed_at, payload``)
appear in a landing folder; ``readStream`` picks up each new file once and the progress is
kept in the query's checkpoint. Every micro-batch is handled by ``foreachBatch`` with the
same operators as the batch jobs, and the checkpoint only advances after the batch's writes
have committed, so a stop or failure at any point is resumed without loss or doubling.

There is no watermark: a reading is never dropped for arriving late. The archive itself is
the dedup state, together with two tables kept beside the checkpoint:

* ``readings`` the best copy so far of every reading ``(serial_number, created)`` with its rank,
               partitioned by the time of ``created`` and by month;
* ``owned``    the archive keys that the stream has added, partitioned by month.

Rows that were archived before the stream started always win. All other keys hold what a single
batch over all landed files would give them: when an earlier poll lands after a later one, its copy
takes over, and if it gives the reading another end time, the key of the old end time goes to the
next reading that has it, or leaves the archive. A micro-batch reads and rewrites only months in
which it has new or better copies.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pvlake.operators import reports
from pvlake.operators.dedup import RANK_FIELDS, dedup_polls, dedup_primary_key, flatten_rank, keep_first
from pvlake.plans import normalize as norm
from pvlake.plans.jobs import publish_owed_months
from pvlake.schemas import PRIMARY_KEY, READING_COLUMNS, SNAPSHOT_TABLE
from pvlake.sources.archive import archive_bootstrap, finish_install, install_months, month_filter, owe_months
from pvlake.sources.snapshots import landed_files_as_snapshots, snapshot_scan, spread

PK = list(PRIMARY_KEY)
MONTH = ["year", "month"]
LOG_COLUMNS = [*READING_COLUMNS, *RANK_FIELDS[1:], "copies"]
READING = ["serial_number", "created"]
BLOCK_S = 31 * 86400  # of ``created``, in one partition of the stream's readings
METRICS = ("batch_id bigint, rows_from_json bigint, rows_loaded_from_archive bigint, rows_appended bigint, "
           "rows_after_merge bigint, months_rewritten int, files_waiting bigint, bytes_waiting bigint, waiting_since timestamp")


def snapshot_stream(spark: SparkSession, landing_path: str,
                    max_files_per_trigger: int | None = None, landing_format: str = "parquet",
                    clean_source: str = "off", source_archive_dir: str | None = None) -> DataFrame:
    """A stream of landed snapshot rows arriving in ``landing_path``.

    ``landing_format='parquet'``: snapshot tables (``source, file_name, landed_at, payload``)
    appended as Parquet files. ``'files'``: raw gateway answers landed as
    ``<landing_path>/<source>/<poll epoch>.json[.gz]``, each read whole. Processed files are
    kept unless ``clean_source`` is ``'archive'`` (moved to ``source_archive_dir``) or
    ``'delete'``; Spark only cleans a file after the batch that read it has committed.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean_source != "off":
        reader = reader.option("cleanSource", clean_source)
        if source_archive_dir:
            reader = reader.option("sourceArchiveDir", source_archive_dir)
    if landing_format == "parquet":
        return reader.schema(SNAPSHOT_TABLE).parquet(landing_path)
    if landing_format == "files":
        files = (reader.option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.{json,json.gz}")
                 .text(landing_path, wholetext=True))
        return landed_files_as_snapshots(files)
    raise ValueError("landing_format must be 'parquet' or 'files'")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Idempotent write: replaces exactly the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(*partition_by).parquet(path))


def _has_files(spark: SparkSession, path: str) -> bool:
    from pvlake.sources.archive import _has_data_files
    return _has_data_files(spark, path)


@dataclass
class StreamPaths:
    """Where a streaming ingest keeps its outputs and state."""

    archive: str
    state: str
    checkpoint: str
    quarantine: str | None = None
    replica: str | None = None
    metrics: str | None = None

    @property
    def readings(self) -> str:
        return f"{self.state}/readings"

    @property
    def owned(self) -> str:
        return f"{self.state}/owned"

    @property
    def work(self) -> str:
        return f"{self.state}/work"


def log_readings(spark: SparkSession, log_path: str) -> DataFrame:
    """Readings emitted so far, deduplicated across the whole stream (earliest poll wins)."""
    if not _has_files(spark, log_path):
        from pvlake.sources.archive import empty_readings
        return empty_readings(spark)
    log = spark.read.parquet(log_path)
    return flatten_rank(keep_first(log, ["serial_number", "created"], list(READING_COLUMNS))).select(
        *READING_COLUMNS)


def _batch_readings(batch: DataFrame, batch_id: int, work_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One micro-batch's best copy of every reading, stored in ``work_dir``; rejects go to quarantine.

    The batch is parsed once: its items are stored first when the rejects are kept. Re-running the
    same ``batch_id`` replaces its own rejects.
    """
    spark = batch.sparkSession
    items = norm.snapshot_items(spread(snapshot_scan(batch)))
    if quarantine_path:
        items.write.parquet(f"{work_dir}/items")
        items = spark.read.parquet(f"{work_dir}/items")
        rejects = norm.rejected_items(items).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(rejects, quarantine_path, ["batch_id"])
    dedup_polls(norm.valid_candidates(items)).write.parquet(f"{work_dir}/copies")
    return spark.read.parquet(f"{work_dir}/copies")


def emit_readings(batch: DataFrame, batch_id: int, log_path: str, work_dir: str,
                  quarantine_path: str | None = None) -> None:
    """Write one micro-batch's best candidates to the log (and rejects to quarantine).

    Re-running the same ``batch_id`` replaces its own partitions, so at-least-once delivery counts
    each landed row once.
    """
    copies = _batch_readings(batch, batch_id, work_dir, quarantine_path).withColumn("batch_id", F.lit(batch_id))
    _overwrite_partitions(copies.select(*LOG_COLUMNS, "batch_id"), log_path, ["year", "month", "batch_id"])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _state(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The state table at ``path``, or no rows with the columns of ``like`` before its first write."""
    return spark.read.parquet(path).select(*like.columns) if _has_files(spark, path) else spark.createDataFrame([], like.schema)


def _months_of(df: DataFrame) -> list[tuple[int, int]]:
    return sorted((r["year"], r["month"]) for r in df.select(*MONTH).distinct().collect())


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: StreamPaths,
                landing_path: str | None = None) -> dict:
    """Merge one micro-batch into the archive; returns the batch's metrics.

    A copy counts if its reading is new to the stream or was seen only in worse-ranked copies. The
    archive keys of such copies, and those of the copies that they replace, are decided anew among all readings that
    the stream knows. Keys archived before the stream started keep their rows. Months are rewritten
    only if their contents changed, and those months are published.

    The stream's own keys are stored before the archive, and its readings after it. A batch that is
    replayed after a failure therefore finds the same copies to be new, and comes to the same archive.

    With ``landing_path``, and the column ``file_modified`` in the batch, the metrics tell what waits there.
    """
    work = f"{paths.work}/{batch_id}-{uuid.uuid4().hex}"
    in_range = F.col("created").between(0, 1 << 32)  # odd values share one block
    copies = (_batch_readings(batch, batch_id, work, paths.quarantine).drop("copies")
              .withColumn("block", F.when(in_range, F.floor(F.col("created") / BLOCK_S)).otherwise(-1).cast("int"))
              .withColumn("stands", F.lit(True)))
    metrics = {"batch_id": batch_id, "rows_from_json": copies.count(),
               "rows_loaded_from_archive": 0, "rows_appended": 0, "rows_after_merge": 0,
               "months_rewritten": 0, "files_waiting": None, "bytes_waiting": None, "waiting_since": None}
    finish_install(spark, paths.archive)

    known = _state(spark, paths.readings, copies)
    blocks = [r["block"] for r in copies.select("block").distinct().collect()]
    held = known.where(F.col("block").isin(blocks) & F.col("stands")).join(copies.select(*READING), READING, "left_semi")
    either = copies.withColumn("is_new", F.lit(True)).unionByName(held.withColumn("is_new", F.lit(False)))
    best = flatten_rank(keep_first(either, READING, [*READING_COLUMNS, "block", "stands", "is_new"]))
    fresh = _stored(best.where("is_new").select(*copies.columns), f"{work}/fresh")
    replaced = held.join(fresh.select(*READING), READING, "left_semi")
    keys = _stored(fresh.select(*PK, *MONTH).unionByName(replaced.select(*PK, *MONTH)).distinct(), f"{work}/keys")

    months = _months_of(keys)
    if months:
        in_months = month_filter(months)
        archive = archive_bootstrap(spark, paths.archive).where(in_months)
        owned = _state(spark, paths.owned, keys).where(in_months)
        before_stream = archive.select(*PK).join(owned.select(*PK), PK, "left_anti")
        open_keys = _stored(keys.join(before_stream, PK, "left_anti"), f"{work}/open-keys").select(*PK)
        others = known.where(in_months & F.col("stands")).join(fresh.select(*READING), READING, "left_anti")
        winners = dedup_primary_key(others.unionByName(fresh).join(open_keys, PK, "left_semi"))

        # Store everything derived from the current state before writing any of it.
        winners = _stored(winners.select(*READING_COLUMNS), f"{work}/winners")
        new_content = _stored(archive.join(open_keys, PK, "left_anti").select(*READING_COLUMNS).unionByName(winners), f"{work}/months")
        new_owned = _stored(owned.unionByName(winners.select(*PK, *MONTH)).distinct(), f"{work}/owned")
        cmp = reports.compare_months(archive, new_content, "before", "after").collect()
        changed = sorted((r["year"], r["month"]) for r in cmp if not r["same"])
        loaded = sum(r["before_rows"] for r in cmp)
        after = sum(r["after_rows"] for r in cmp)
        metrics.update(rows_loaded_from_archive=loaded, rows_appended=after - loaded,
                       rows_after_merge=after, months_rewritten=len(changed))
        if changed:
            _overwrite_partitions(new_owned, paths.owned, MONTH)
            if paths.replica:
                owe_months(spark, paths.archive, paths.replica, changed)
            install_months(spark, f"{work}/months", paths.archive, changed,
                           emptied=[(r["year"], r["month"]) for r in cmp if not r["after_rows"]])
        _overwrite_partitions(_stored(_next_readings(known.where(in_months & F.col("block").isin(blocks)), fresh), f"{work}/readings"),
                              paths.readings, ["block", *MONTH])
    if paths.replica:
        publish_owed_months(spark, paths.archive, paths.replica)
    if landing_path:
        metrics.update(_waiting(spark, landing_path, batch.agg(F.max("file_modified")).first()[0]))
    if paths.metrics:
        _overwrite_partitions(spark.createDataFrame([metrics], METRICS), paths.metrics, ["batch_id"])
    return metrics


def _next_readings(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """``known`` after the copies in ``fresh`` took over.

    A copy replaced by one of another month stays as a row that no longer stands: a partition that
    lost its last row would not be overwritten.
    """
    taken = fresh.select(*READING, F.struct(*MONTH).alias("_month"))
    kept = (known.join(taken, READING, "left").where(F.col("_month").isNull() | (F.col("_month") != F.struct(*MONTH)))
            .withColumn("stands", F.col("stands") & F.col("_month").isNull()))
    return kept.select(*fresh.columns).unionByName(fresh)


def _waiting(spark: SparkSession, landing_path: str, taken_until) -> dict:
    """The backlog: files in the landing folder that were written after the newest file of the batch.

    The stream takes files in the order of their modification times. Their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_path)
    later = files.where(F.lit(True) if taken_until is None else F.col("modificationTime") > F.lit(taken_until))
    return later.agg(F.count(F.lit(1)).alias("files_waiting"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes_waiting"),
                     F.min("modificationTime").alias("waiting_since")).first().asDict()


def start_ingest_stream(spark: SparkSession, landing_path: str, paths: StreamPaths,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None,
                        landing_format: str = "parquet") -> StreamingQuery:
    """Start the streaming ingest of ``landing_path`` into the archive.

    ``available_now`` processes everything landed so far in bounded micro-batches and
    stops; otherwise ``processing_time`` (e.g. ``'15 minutes'``) paces a long-running
    stream, the flush interval of a gateway buffer.
    """
    stream = snapshot_stream(spark, landing_path, max_files_per_trigger, landing_format)
    modified = "_metadata.file_modification_time" if landing_format == "parquet" else "landed_at"
    stream = stream.withColumn("file_modified", F.col(modified))
    writer = (stream.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, bid: merge_batch(spark, df, bid, paths, landing_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "15 minutes")
    return writer.start()


def start_incremental_ingest(spark: SparkSession, landing_path: str, log_path: str,
                             checkpoint: str, quarantine_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that only normalizes landed snapshots and hands readings to the log."""
    stream = snapshot_stream(spark, landing_path, max_files_per_trigger)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: emit_readings(
                df, bid, log_path, f"{checkpoint}-work/{bid}-{uuid.uuid4().hex}", quarantine_path))
            .trigger(availableNow=True).start())


def stream_appended_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Archive rows whose key the stream added (the stream's net contribution)."""
    archive = archive_bootstrap(spark, paths.archive)
    if not _has_files(spark, paths.owned):
        return archive.limit(0)
    owned = spark.read.parquet(paths.owned).select(*PK, *MONTH)
    return archive.join(owned, [*PK, *MONTH], "left_semi").select(*READING_COLUMNS)
