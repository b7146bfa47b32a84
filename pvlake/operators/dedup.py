"""Deterministic dedup of repeated polls and of repeated archive keys.

Copies of one reading are ranked by where they were seen: earliest ``poll_ts`` first (null
last), then ``source``, ``device_id``, ``chan_eid``, ``file_name``, ``landed_at``. The
winner is taken with ``min`` over a struct whose first fields are that rank, inside a plain
``groupBy``. The aggregation runs partially before the shuffle, so a reading repeated
hundreds of times (a gateway frozen overnight, a hot gateway polled every few seconds)
crosses the network at most once per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.schemas import READING_COLUMNS

RANK_FIELDS = ("poll_missing", "poll_ts", "source", "device_id", "chan_eid", "file_name",
               "landed_at", "created")


def rank_struct() -> Column:
    """The ordering struct of a candidate: smaller is better."""
    return F.struct(
        F.col("poll_ts").isNull().alias("poll_missing"),
        *[F.col(c) for c in RANK_FIELDS[1:]],
    )


def keep_newest(valid: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the ``payload`` columns of the copy that was polled last (no poll time counts as first).

    Copies polled at one time are ranked as elsewhere: by source, device, channel, file name and landing time.
    """
    rank = F.struct(F.col("poll_ts").isNull(), -F.col("poll_ts"), *[F.col(c) for c in RANK_FIELDS[2:]])
    taken = [c for c in payload if c not in keys]
    newest = valid.groupBy(*keys).agg(F.min_by(F.struct(*taken), rank).alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in taken])


def keep_first(df: DataFrame, keys: list[str], payload: list[str],
               count_as: str | None = None, also: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the best-ranked row's ``payload`` columns and its ``rank``.

    ``df`` must carry the rank columns. With ``count_as`` the group size is added as well, and with ``also``
    further aggregates of the group by name.
    """
    also = also or {}
    best = F.min(F.struct(rank_struct().alias("rank"),
                          *[F.col(c) for c in payload if c not in keys])).alias("best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else []) + [a.alias(n) for n, a in also.items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(
        *keys,
        *[F.col(f"best.{c}").alias(c) for c in payload if c not in keys],
        F.col("best.rank").alias("rank"),
        *([F.col(count_as)] if count_as else []), *also,
    )


def flatten_rank(df: DataFrame) -> DataFrame:
    """Expose the rank struct's landing fields as plain columns again."""
    return df.withColumns({c: F.col(f"rank.{c}") for c in RANK_FIELDS[1:]}).drop("rank")


def last_report() -> Column:
    """Aggregate of candidates: the latest poll and its gateway, the smallest of which is the newest report."""
    return F.min(F.struct(F.col("poll_ts").isNull().alias("poll_missing"), (-F.col("poll_ts")).alias("before"), "source"))


def dedup_polls(valid: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """One valid candidate per ``(serial_number, created)``, earliest poll first.

    Keeps the 16 reading columns, the landing fields of the kept copy and ``copies``, the
    number of valid candidates that shared the key; with ``also`` further aggregates of them.
    """
    kept = keep_first(valid, ["serial_number", "created"], list(READING_COLUMNS),
                      count_as="copies", also=also)
    return flatten_rank(kept)


def dedup_primary_key(kept: DataFrame) -> DataFrame:
    """One reading per ``(serial_number, period_end_time)``: the best-ranked copy wins.

    ``kept`` is the output of ``dedup_polls`` (rank columns included); two readings with
    the same end time but different ``created`` collapse to the earlier-polled one.
    """
    return flatten_rank(keep_first(kept, ["serial_number", "period_end_time"],
                                   list(READING_COLUMNS)))
