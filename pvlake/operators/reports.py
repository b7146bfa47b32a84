"""Reports over snapshots and the archive: volumes, repeats, backlog, audits, diffs.

Month comparisons use fingerprints instead of row-by-row joins: per ``(year, month)`` a
row count and two order-free sums of independent 64-bit and 32-bit row hashes. Equal
multisets always give equal fingerprints, and a chance collision between different ones
needs two sums to collide at once. Each side is one aggregation with map-side combine,
so comparing two archives of any size shuffles one small row per month and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    interval_to_micros,
    utc_date_of_epoch,
    utc_date_of_timestamp,
)
from pvlake.schemas import READING_COLUMNS, UINT32_MAX, UINT64_MAX

MONTH = ["year", "month"]


def _row_hash_columns() -> list[Column]:
    cols = []
    for c in READING_COLUMNS:
        if c == "period_duration":
            cols.append(interval_to_micros(c))
        elif c == "flags":
            cols.append(F.col(c).cast("string"))
        else:
            cols.append(F.col(c))
    # Spark's row hashes skip nulls: without the flags a value could move to a null neighbour unseen.
    return cols + [F.col(c).isNull() for c in READING_COLUMNS]


def month_fingerprints(readings: DataFrame, prefix: str, apart: tuple[str, ...] = ()) -> DataFrame:
    """Per ``(year, month)``, and value of ``apart``: ``{prefix}_rows`` and an order-free content fingerprint."""
    cols = _row_hash_columns()
    return readings.groupBy(*apart, *MONTH).agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias(f"{prefix}_h64"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias(f"{prefix}_h32"),
    )


def compare_months(left: DataFrame, right: DataFrame, left_name: str = "archive",
                   right_name: str = "replica") -> DataFrame:
    """One row per month in either frame: both row counts and whether contents are equal."""
    a = month_fingerprints(left, left_name)
    b = month_fingerprints(right, right_name)
    joined = a.join(b, MONTH, "full_outer")
    same = (F.col(f"{left_name}_rows").eqNullSafe(F.col(f"{right_name}_rows"))
            & F.col(f"{left_name}_h64").eqNullSafe(F.col(f"{right_name}_h64"))
            & F.col(f"{left_name}_h32").eqNullSafe(F.col(f"{right_name}_h32")))
    return joined.select(
        *MONTH,
        F.col(f"{left_name}_rows").isNotNull().alias(f"in_{left_name}"),
        F.col(f"{right_name}_rows").isNotNull().alias(f"in_{right_name}"),
        F.coalesce(f"{left_name}_rows", F.lit(0)).alias(f"{left_name}_rows"),
        F.coalesce(f"{right_name}_rows", F.lit(0)).alias(f"{right_name}_rows"),
        same.alias("same"),
    )


def replica_partition_diff(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """Month by month: ``missing`` at the replica, ``extra`` there, ``same`` or ``differs``."""
    cmp = compare_months(archive, replica)
    status = (F.when(~F.col("in_replica"), F.lit("missing"))
              .when(~F.col("in_archive"), F.lit("extra"))
              .when(F.col("same"), F.lit("same"))
              .otherwise(F.lit("differs")))
    return cmp.select(*MONTH, "archive_rows", "replica_rows", status.alias("status"))


def detect_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month in either frame: row counts before and after and whether contents changed."""
    cmp = compare_months(before, after, "before", "after")
    return cmp.select(*MONTH, F.col("before_rows").alias("rows_before"),
                      F.col("after_rows").alias("rows_after"), (~F.col("same")).alias("changed"))


def archive_partition_stats(archive: DataFrame) -> DataFrame:
    """Per archive month: rows, distinct serials, first and last end time, energy."""
    return archive.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("serial_number").alias("serials"),
        F.min("period_end_time").alias("first_end"),
        F.max("period_end_time").alias("last_end"),
        F.sum("joules_produced").alias("joules"),
    )


def audit_archive(archive: DataFrame) -> DataFrame:
    """Archived rows with problems: repeated keys, wrong partition, nulls, out-of-range values.

    Archived rows are never validated again on merge, so this re-checks them in place.
    Rows without problems are absent; every copy of a repeated key is listed.

    Copies are counted with a ``groupBy`` (combined map-side, so even a key holding a large
    share of the rows reduces to one row per task) and joined back on the key; a skewed key
    in that join is split by adaptive execution.
    """
    key = ["serial_number", "period_end_time"]
    copies = archive.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    utc_day = utc_date_of_timestamp("period_end_time")
    uint32 = ["joules_produced", "ac_voltage_mV", "ac_current_mA", "dc_voltage_mV",
              "dc_current_mA", "ac_frequency_mHz"]
    problems: dict[str, Column] = {
        "duplicate_key": F.col("_copies").isNotNull(),
        "partition": (F.col("year") != F.year(utc_day)) | (F.col("month") != F.month(utc_day)),
    }
    for c in READING_COLUMNS:
        problems[c] = F.col(c).isNull()
    for c in uint32:
        problems[c] = problems[c] | ~F.col(c).between(0, UINT32_MAX)
    problems["watt_hours_today"] = problems["watt_hours_today"] | ~F.col("watt_hours_today").between(0, 65535)
    from decimal import Decimal
    problems["flags"] = problems["flags"] | ~F.col("flags").between(0, F.lit(Decimal(UINT64_MAX)))
    problems["month"] = problems["month"] | ~F.col("month").between(1, 12)
    listed = F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(flag, F.lit(False)), F.lit(name)) for name, flag in sorted(problems.items())
    ])))
    checked = archive.join(copies, key, "left").withColumn("problems", listed)
    return checked.where(F.size("problems") > 0).select(
        "serial_number", "period_end_time", "year", "month", "problems")


def month_floor_report(archive: DataFrame) -> DataFrame:
    """Each distinct ``period_end_time`` with the first day of its UTC month."""
    from pvlake.functions.columns import month_floor

    return archive.select("period_end_time").distinct().withColumn(
        "month_start", month_floor("period_end_time"))


def snapshot_volume(scan: DataFrame) -> DataFrame:
    """Per gateway and UTC poll day: files, payload bytes (UTF-8) and non-object payloads."""
    from pvlake.functions.json import json_object_map

    return scan.groupBy("source", utc_date_of_epoch("poll_ts").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.count_if(json_object_map("payload").isNull()).alias("invalid_payloads"),
    )


def oldest_pending_snapshot(scan: DataFrame) -> DataFrame:
    """Per gateway: the oldest poll time waiting in the backlog and the pending file count."""
    return scan.groupBy("source").agg(
        F.min("poll_ts").alias("oldest_poll_ts"),
        F.count(F.lit(1)).alias("pending_files"),
    )


class NegativeBacklogAge(ValueError):
    """A backlog is older than its reference time: the clock or ``as_of`` is wrong."""


def flush_due(pending: DataFrame, gateways: DataFrame, as_of: Column | int,
              default_minutes: int = 15) -> DataFrame:
    """Per gateway: backlog age in seconds, its threshold ``n`` and whether a flush is due.

    Due when the age in minutes, rounded half to even, exceeds ``n`` (the gateway's
    ``flush_every_n_minutes``, else ``default_minutes``): with 15, 929 s is not due and
    930 s is. Never due without a poll time. A negative age raises inside the job.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("bigint")
    thresholds = gateways.select("source", F.col("flush_every_n_minutes").alias("_n"))
    joined = pending.join(thresholds, "source", "left")
    age = as_of_col - F.col("oldest_poll_ts")
    checked_age = F.when(age < 0, F.raise_error(F.concat(
        F.lit("negative backlog age for "), F.col("source")))).otherwise(age)
    n = F.coalesce(F.col("_n"), F.lit(default_minutes)).cast("int")
    rounded = F.bround(F.col("age_s") / F.lit(60.0), 0)
    return joined.select(
        "source", "oldest_poll_ts", checked_age.cast("bigint").alias("age_s"), n.alias("n"),
    ).withColumn("due", F.coalesce(rounded > F.col("n"), F.lit(False)))


def duplicate_share(scan: DataFrame, valid: DataFrame) -> DataFrame:
    """Per gateway: files, valid candidates, distinct ``(sn, created)`` and the repeat share.

    ``valid`` holds the valid candidates with their row's ``source``. Both sides are
    aggregated per source before they meet, so the join sees one row per gateway.
    """
    files = scan.groupBy("source").agg(F.count(F.lit(1)).alias("files"))
    per_key = valid.groupBy("source", "serial_number", "created").agg(F.count(F.lit(1)).alias("_c"))
    cands = per_key.groupBy("source").agg(
        F.sum("_c").alias("candidates"), F.count(F.lit(1)).alias("distinct_readings"))
    out = files.join(cands, "source", "left").select(
        "source", "files",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("distinct_readings", F.lit(0)).cast("bigint").alias("distinct_readings"),
    )
    return out.withColumn("duplicate_share", F.when(
        F.col("candidates") > 0,
        F.lit(1.0) - F.col("distinct_readings").cast("double") / F.col("candidates").cast("double")))


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Per gateway and reason: how many reject rows list that reason."""
    return (rejects.select("source", F.explode(F.array_distinct("reasons")).alias("reason"))
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects")))


def decode_report(scan: DataFrame) -> DataFrame:
    """Per scan-set row: whether the payload is one JSON object, its device count and the
    ``deviceCount`` it declares (when that is an integer)."""
    from pvlake.functions.json import json_object_map, json_top_level_integer
    from pvlake.schemas import ENVELOPE_KEYS

    members = json_object_map("payload")
    return scan.withColumn("_m", members).select(
        "source", "file_name", "landed_at", "poll_ts",
        F.col("_m").isNotNull().alias("is_object"),
        F.size(F.map_filter("_m", lambda k, _: ~k.isin(*ENVELOPE_KEYS))).cast("int").alias("_n"),
        json_top_level_integer("payload", "deviceCount").alias("device_count"),
    ).withColumn("n_devices", F.when(F.col("is_object"), F.col("_n"))).withColumn(
        "device_count", F.when(F.col("is_object"), F.col("device_count"))
    ).select("source", "file_name", "landed_at", "poll_ts", "is_object", "n_devices", "device_count")


def devices_per_snapshot(decoded: DataFrame) -> DataFrame:
    """Per gateway over its decodable snapshots: count, fewest and most devices, and how
    many declare a ``deviceCount`` different from the devices they hold."""
    objs = decoded.where("is_object")
    return objs.groupBy("source").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("n_devices").alias("min_devices"),
        F.max("n_devices").alias("max_devices"),
        F.count_if(F.col("device_count").isNotNull()
                   & (F.col("device_count") != F.col("n_devices"))).alias("envelope_mismatch"),
    )


def daily_energy(archive: DataFrame) -> DataFrame:
    """Per inverter and UTC day of the period end: readings, joules and watt-hours."""
    day = utc_date_of_timestamp("period_end_time")
    return archive.groupBy("serial_number", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("joules_produced").alias("joules"),
    ).withColumn("watt_hours", F.col("joules") / F.lit(3600.0))


def previous_reading_time(archive: DataFrame) -> DataFrame:
    """Each ``(serial_number, period_end_time)`` with the inverter's previous end time.

    A window partitioned by serial number would put a very busy inverter's whole series in
    one task. Instead rows are range-partitioned by ``(serial_number, period_end_time)``
    (boundaries fall inside a long series too), the previous row is taken within each range
    partition, and each partition's first row is joined to the last row of the partition
    before it through a table of one row per partition.
    """
    from pyspark.sql import Window

    from pvlake.session import materialize

    keys = archive.select("serial_number", "period_end_time")
    ranged = materialize(keys.repartitionByRange("serial_number", "period_end_time")
                         .sortWithinPartitions("serial_number", "period_end_time")
                         .withColumn("_pid", F.spark_partition_id()), "previous-reading")
    edges = ranged.groupBy("_pid").agg(
        F.min(F.struct("serial_number", "period_end_time")).alias("_first"),
        F.max(F.struct("serial_number", "period_end_time")).alias("_last"))
    edges = edges.withColumn("_before", F.lag("_last").over(Window.orderBy("_pid")))
    within = Window.partitionBy("_pid").orderBy("serial_number", "period_end_time")
    prev_row = F.lag(F.struct("serial_number", "period_end_time")).over(within)
    with_prev = ranged.withColumn("_prev", prev_row).join(
        F.broadcast(edges.select("_pid", "_first", "_before")), "_pid")
    is_first = F.struct("serial_number", "period_end_time") == F.col("_first")
    candidate = F.when(is_first, F.col("_before")).otherwise(F.col("_prev"))
    return with_prev.select(
        "serial_number", "period_end_time",
        F.when(candidate["serial_number"] == F.col("serial_number"),
               candidate["period_end_time"]).alias("previous_end_time"))


def reading_gaps(archive: DataFrame, period_s: int = 900) -> DataFrame:
    """Per inverter, every interval between consecutive readings longer than 1.5 periods.

    ``missing_periods`` estimates how many reporting periods were lost in the gap.
    """
    pairs = previous_reading_time(archive).select(
        "serial_number", F.col("previous_end_time").alias("gap_start"),
        F.col("period_end_time").alias("gap_end"))
    gap_s = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return pairs.where(F.col("gap_start").isNotNull()).withColumn("gap_s", gap_s).where(
        F.col("gap_s") * 2 > 3 * period_s
    ).withColumn("missing_periods", F.round(F.col("gap_s") / F.lit(float(period_s))).cast("bigint") - 1)


def landed_file_outcomes(snapshots: DataFrame, items: DataFrame, kept: DataFrame) -> DataFrame:
    """What each landed file contributed, or why it contributed nothing.

    ``items`` and ``kept`` are the parsed items of ``snapshots`` and the readings left after dedup, each with
    the file it was taken from. ``outcome`` is the first that applies: ``ignored`` (the name is no snapshot's),
    ``new`` (readings were kept from it), ``repeat`` (all its readings were known), ``no_reading``,
    ``invalid`` (not a JSON object) or ``empty``. All three inputs are reduced to one row a file before they meet.
    """
    from pvlake.functions.columns import scan_set_name

    file = ["source", "file_name", "landed_at"]
    count = lambda condition: F.count_if(condition)
    landed = snapshots.groupBy(*file).agg(F.count(F.lit(1)).alias("copies"), count(F.octet_length("payload") == 0).alias("blank"))
    parsed = items.groupBy(*file).agg(count(F.size("reasons") > 0).alias("rejects"), count(F.col("is_valid")).alias("valid"),
                                      count(F.col("kind") == "payload").alias("no_object"))
    new = kept.groupBy(*file).agg(F.count(F.lit(1)).alias("new_readings"))
    counts = ["copies", "blank", "rejects", "valid", "no_object", "new_readings"]
    parts = landed.unionByName(parsed, allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    files = parts.groupBy(*file).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    outcome = (F.when(~scan_set_name("file_name"), "ignored").when(F.col("new_readings") > 0, "new")
               .when(F.col("valid") > 0, "repeat").when(F.col("no_object") < F.col("copies"), "no_reading")
               .when(F.col("no_object") > F.col("blank"), "invalid").otherwise("empty"))
    return files.select(*file, "copies", "new_readings", "rejects", outcome.alias("outcome"))


def fleet_status(gateways: DataFrame, snapshots: DataFrame, scan: DataFrame, valid: DataFrame) -> DataFrame:
    """Every gateway that is registered or lands files, with what it landed and the first complaint that applies.

    ``snapshots`` are all landed files, ``scan`` those with a snapshot's name, and ``valid`` the readings in
    them before dedup. A gateway's clock is ahead if a poll time is later than the landing of its file.
    """
    landed = snapshots.groupBy("source").agg(F.count(F.lit(1)).alias("files"), F.max("landed_at").alias("last_landed_at"))
    ahead = F.floor((F.col("poll_ts") * 1_000_000 - F.unix_micros("landed_at")) / 1_000_000)
    clocks = scan.groupBy("source").agg(F.max(ahead).alias("ahead"))
    # One row for each inverter first, so that a busy gateway is not counted in one task.
    inverters = (valid.groupBy("source", "serial_number").agg(F.max("period_end_time").alias("end")).groupBy("source")
                 .agg(F.count(F.lit(1)).alias("inverters"), F.max("end").alias("last_period_end")))
    registry = gateways.select("source", "site_name", "retired_at", F.lit(True).alias("registered"))
    rows = registry.join(landed, "source", "full_outer").join(clocks, "source", "left").join(inverters, "source", "left")
    status = (F.when(F.col("registered").isNull(), "unregistered")
              .when(F.col("last_landed_at") > F.col("retired_at"), "retired_landing")
              .when(F.col("retired_at").isNotNull(), "retired")
              .when(F.col("files").isNull(), "silent")
              .when(F.col("inverters").isNull(), "no_reading").otherwise("ok"))
    return rows.select(
        "source", "site_name", "retired_at", F.coalesce("files", F.lit(0)).alias("files"), "last_landed_at",
        F.coalesce("inverters", F.lit(0)).alias("inverters"), "last_period_end",
        F.when(F.col("ahead") < 0, 0).otherwise(F.col("ahead")).cast("long").alias("clock_ahead_s"), status.alias("status"))
