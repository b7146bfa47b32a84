"""Histories: from single observations to stretches of time in which something stayed the same.

Observations may come in any order. Long series are cut at UTC midnight, so that one task holds a day of a
series at most; stretches that touch midnight are then joined to those of the next observed day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.operators.reshape import devices_of

DAY_S = 86_400


def stretches(rows: DataFrame, series: list[str], time: str, values: list[str], day: Column) -> DataFrame:
    """Successive rows of a series with equal ``values`` (null equals null) as one row each.

    ``rows`` has one row for each time of a series. Returns the series, the values, ``first`` and ``last``
    time and the number of ``rows``.
    """
    marked = (rows.select(*series, F.col(time).alias("_time"), F.struct(*values).alias("_values"), day.alias("_day")))
    in_day = Window.partitionBy(*series, "_day").orderBy("_time")
    begins = ~F.lag("_values").over(in_day).eqNullSafe(F.col("_values"))
    numbered = marked.withColumn("_begins", begins.cast("int")).withColumn(
        "_run", F.sum("_begins").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*series, "_day", "_run").agg(
        F.first("_values").alias("_values"), F.min("_time").alias("first"), F.max("_time").alias("last"),
        F.count(F.lit(1)).alias("rows"))
    runs = runs.withColumn("_final", F.max("_run").over(Window.partitionBy(*series, "_day")))

    # At most two stretches of a day touch midnight; all others are complete.
    at_edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_final"))
    in_series = Window.partitionBy(*series).orderBy("first")
    goes_on = (F.lag("_values").over(in_series).eqNullSafe(F.col("_values"))
               & (F.lag("_day").over(in_series) != F.col("_day")))
    edges = runs.where(at_edge).withColumn("_begins", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "_run", F.sum("_begins").over(in_series.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(*series, "_run").agg(
        F.first("_values").alias("_values"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
    out = [*series, "_values", "first", "last", "rows"]
    every = joined.select(*out).unionByName(runs.where(~at_edge).select(*out))
    return every.select(*series, *[F.col(f"_values.{v}").alias(v) for v in values], "first", "last", "rows")


def device_history(scan: DataFrame) -> DataFrame:
    """Which serial number sat at which position of a gateway, from when to when, and in what state.

    A position is a gateway-local device id. Of several observations at one poll time the one that landed
    last counts. Polls in which the device is absent do not end a stretch.
    """
    state = ["serial_number", "dev_name", "active", "mod_gone"]
    place = ["source", "device_id"]
    seen = devices_of(scan.where(F.col("poll_ts").isNotNull())).where("device_is_object")
    newest = F.max(F.struct("landed_at", "file_name", *state)).alias("_seen")
    per_poll = seen.groupBy(*place, "poll_ts").agg(newest).select(
        *place, "poll_ts", *[F.col(f"_seen.{c}").alias(c) for c in state])
    history = stretches(per_poll, place, "poll_ts", state, F.floor(F.col("poll_ts") / DAY_S))
    current = history.groupBy(*place).agg(F.max("last").alias("_newest"))
    return history.join(current, place).select(
        *place, F.col("first").alias("first_poll_ts"), F.col("last").alias("last_poll_ts"), F.col("rows").alias("polls"),
        *state, (F.col("last") == F.col("_newest")).alias("is_current"))


def gateway_outages(scan: DataFrame, least_minutes: int = 5) -> DataFrame:
    """Outages of each gateway's polling, with the rule of a monitor that expects a poll every minute.

    An outage opens with the first of ``least_minutes`` successive minutes without a poll and resolves with
    the first of as many successive minutes with one. The last minutes before the newest trustworthy poll
    are left out, as their polls may still land. A poll time after its file's landing is a wrong clock and
    does not say how far time has come.

    Only minutes with polls become rows; a gateway has at most 525,600 of them a year.
    """
    now = scan.where(F.col("poll_ts") <= F.unix_micros("landed_at") / 1_000_000).select(F.max("poll_ts")).scalar()
    final = F.floor((now - 60 * least_minutes) / 60)  # the last minute that counts
    polled = (scan.where(F.col("poll_ts").isNotNull()).select("source", F.floor(F.col("poll_ts") / 60).alias("minute"))
              .distinct().where(F.col("minute") <= final))
    by_time = Window.partitionBy("source").orderBy("minute")
    streaks = (polled.withColumn("_streak", F.col("minute") - F.row_number().over(by_time))
               .groupBy("source", "_streak").agg(F.min("minute").alias("minute"), (F.max("minute") + 1).alias("end")))
    following = F.coalesce(F.lead("minute").over(by_time), final + 1)
    spans = streaks.withColumn("next", following).select("source", F.explode(F.array(
        F.struct(F.lit(True).alias("good"), F.col("minute"), F.col("end")),
        F.struct(F.lit(False).alias("good"), F.col("end").alias("minute"), F.col("next").alias("end")))).alias("s"))
    spans = spans.select("source", "s.*").where(F.col("end") > F.col("minute"))

    # The state is that of the last span that was long enough; each change of state begins a period.
    up_to_here = by_time.rowsBetween(Window.unboundedPreceding, 0)
    long_enough = F.when(F.col("end") - F.col("minute") >= least_minutes, F.col("good"))
    states = spans.withColumn("up", F.coalesce(F.last(long_enough, ignorenulls=True).over(up_to_here), F.lit(True)))
    changed = (F.lag("up").over(by_time) != F.col("up")).cast("int")
    periods = states.withColumn("_changed", F.coalesce(changed, F.lit(0))).withColumn(
        "_period", F.sum("_changed").over(up_to_here))
    down = periods.where(~F.col("up")).groupBy("source", "_period").agg(
        F.min("minute").alias("opened"), F.max("end").alias("resolved"),
        F.sum(F.when(~F.col("good"), F.col("end") - F.col("minute")).otherwise(0)).alias("missed_minutes"))
    instant = lambda minute: F.timestamp_seconds(minute * 60)
    return down.select("source", instant(F.col("opened")).alias("opened_at"),
                       F.when(F.col("resolved") <= final, instant(F.col("resolved"))).alias("resolved_at"), "missed_minutes")


def flag_episodes(readings: DataFrame) -> DataFrame:
    """When each inverter raised each status flag, and over how many readings.

    Successive readings with the same mask are joined first; only the changes are then looked at bit by bit.
    Missing readings do not end an episode.
    """
    day = F.floor(F.unix_micros("period_end_time") / (DAY_S * 1_000_000))
    masks = stretches(readings.select("serial_number", "period_end_time", "flags"), ["serial_number"], "period_end_time", ["flags"], day)
    by_time = Window.partitionBy("serial_number").orderBy("first")
    masks = masks.withColumns({"_n": F.row_number().over(by_time), "_newest": F.lead("first").over(by_time).isNull()})
    digits = F.reverse(F.conv(F.col("flags").cast("string"), 10, 2))
    raised = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.substring(digits, b + 1, F.lit(1)) == "1")
    bits = masks.where("flags > 0").withColumn("bit", F.explode(raised))
    of_bit = Window.partitionBy("serial_number", "bit").orderBy("_n")
    return (bits.withColumn("_episode", F.col("_n") - F.row_number().over(of_bit))
            .groupBy("serial_number", "bit", "_episode")
            .agg(F.min("first").alias("first_period_end"), F.max("last").alias("last_period_end"),
                 F.sum("rows").alias("readings"), F.bool_or("_newest").alias("ongoing")).drop("_episode"))
