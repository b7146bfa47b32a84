"""Shards of nearly equal size, cut at sampled splitters.

Records are ordered by a hash of a group key and then by a hash of a tie key. Quantiles of a
size-weighted sample cut that order into ranges; a range that one group overfills is subdivided
by the tie key. With the exact size of every range, each record's place in bytes in the whole
order is known inside its range, and that place decides the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.llm.common import cut_lineage, shuffle_partitions

SAMPLES_PER_RANGE = 40
LEAST = np.iinfo(np.int64).min


def choose_splitters(h: np.ndarray, t: np.ndarray, weight: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower bounds (h, t) of all ranges but the first, from a weighted sample of keys.

    A bound lies at the start of its group, so that the group stays in one range; only further
    bounds in the same group, which would overfill a range, cut it by ``t``.
    """
    if not len(h):
        return h, t
    order = np.lexsort((t, h))
    h, t, upto = h[order], t[order], np.cumsum(weight[order])
    at = np.searchsorted(upto, upto[-1] * np.arange(1, ranges) / ranges, side="left")
    bounds = sorted({(int(h[i]), int(t[i])) for i in at})
    bounds = [(a, b if k and bounds[k - 1][0] == a else LEAST) for k, (a, b) in enumerate(bounds)]
    return np.array([a for a, _ in bounds], np.int64), np.array([b for _, b in bounds], np.int64)


def range_of(h: np.ndarray, t: np.ndarray, bound_h: np.ndarray, bound_t: np.ndarray) -> np.ndarray:
    """Number of bounds at or below each key (h, t)."""
    first, last = np.searchsorted(bound_h, h, "left"), np.searchsorted(bound_h, h, "right")
    out = last.copy()
    for a in np.unique(h[last - first > 1]):
        rows, lo, hi = h == a, np.searchsorted(bound_h, a, "left"), np.searchsorted(bound_h, a, "right")
        out[rows] = lo + np.searchsorted(bound_t[lo:hi], t[rows], "right")
    return out


def shard_records(records: DataFrame, shards: int, size: Column, group: Column, tie: Column,
                  whole_group_share: float = 0.01) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The sums of ``size`` (positive) differ between shards by little more than the largest record.
    Records of equal ``group`` stay together unless they hold more than ``whole_group_share`` of a
    shard. Nulls in ``group`` or ``tie`` are values like any other; repeated rows each get a slot.
    """
    spark = records.sparkSession
    keyed = records.drop("shard", "slot").withColumns({"_size": size.cast("long"), "_h": F.xxhash64(group), "_t": F.xxhash64(tie)})
    keys = cut_lineage(keyed.select("_size", "_h", "_t"))
    total = keys.agg(F.sum("_size")).first()[0] or 0
    ranges = max(4 * shards, shuffle_partitions(spark), total >> 30)

    rate = SAMPLES_PER_RANGE * ranges / max(total, 1)
    drawn = keys.withColumn("n", F.floor(F.col("_size") * rate + F.rand(11))).where("n > 0").toPandas()
    bound_h, bound_t = choose_splitters(drawn["_h"].to_numpy(np.int64), drawn["_t"].to_numpy(np.int64),
                                        drawn["n"].to_numpy(np.int64), ranges)

    @F.pandas_udf("int")
    def to_range(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for h, t in parts:
            yield pd.Series(range_of(h.to_numpy(), t.to_numpy(), bound_h, bound_t).astype("int32"))

    in_range = keys.withColumn("_range", to_range("_h", "_t"))
    sums = in_range.groupBy("_range").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n")).toPandas()
    sums = sums.sort_values("_range")
    starts = spark.createDataFrame(pd.DataFrame({
        "_range": sums["_range"].astype("int32"), "_size_before": (sums["size"].cumsum() - sums["size"]).astype("int64"),
        "_rows_before": (sums["n"].cumsum() - sums["n"]).astype("int64")}),
        "_range int, _size_before long, _rows_before long")

    def placed(rows: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("_range").orderBy("_h", "_t", "_size")
        alike = Window.partitionBy("_range", "_h")
        place = F.when(F.col("_group") * shards <= total * whole_group_share, F.col("_first")).otherwise(F.col("_at"))
        return (rows.join(F.broadcast(starts), "_range")
                .withColumns({"_at": F.col("_size_before") + F.sum("_size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"),
                              "_row": F.col("_rows_before") + F.row_number().over(in_order) - 1})
                .withColumns({"_first": F.min("_at").over(alike), "_group": F.sum("_size").over(alike)})
                .withColumn("shard", F.least(F.floor(place / F.lit(total) * shards), F.lit(shards - 1)).cast("int")))

    firsts = placed(in_range).groupBy("shard").agg(F.min("_row").alias("_shard_row"))
    return (placed(keyed.withColumn("_range", to_range("_h", "_t")))
            .join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("_row") - F.col("_shard_row"))
            .select(*[c for c in records.columns if c not in ("shard", "slot")], "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` of Parquet files in the order of ``slot``."""
    n = shuffle_partitions(sharded.sparkSession)
    (sharded.repartitionByRange(n, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
