"""Exact duplicates found by sorting the documents by content.

Texts are equal when they agree after white space is removed. Sampled splitters spread the
normalised texts over range partitions, Spark's external sort brings equal texts together, and a
window that compares each text with its neighbour forms the groups. A text with so many copies
that they would fill a partition is spread over several, whose groups are then united.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.llm.common import cut_lineage, shuffle_partitions

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Splitters need only the start of a text; the sort and the comparison take all of it.
SPLITTER_CHARS = 48


def without_white_space(text: Column) -> Column:
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _frequent_texts(texts: DataFrame, parts: int) -> list[int]:
    """Hashes of texts that hold more than about a quarter of a partition's share of the rows.

    They come from a sample, as they only decide how rows are spread; at most 8 per partition.
    """
    rows = texts.count()
    sample = texts.sample(min(1.0, 200 * parts / max(rows, 1)), seed=7)
    counts = sample.groupBy(F.xxhash64(without_white_space(F.col("text"))).alias("h")).count()
    return [r.h for r in counts.where(F.col("count") > 50).orderBy(F.desc("count")).limit(8 * parts).collect()]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    Of a group the row with the most characters stays, then the one with the smallest ``doc_id``
    (null last; of rows that are alike in both, one). A null text counts as empty, and empty texts
    form a group like any other.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).
    """
    parts = shuffle_partitions(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    frequent = _frequent_texts(texts, parts)
    normal = texts.select("doc_id", F.length("text").alias("chars"),
                          without_white_space(F.col("text")).alias("content"))
    spread = F.when(F.col("hash").isin(frequent), F.pmod(F.xxhash64("doc_id"), F.lit(parts)) + 1)
    # Texts that only begin alike are told apart by a hash, so a common beginning fills no partition.
    placed = (normal.withColumn("hash", F.xxhash64("content")).withColumns({"start": F.substring("content", 1, SPLITTER_CHARS),
                                  "part": F.coalesce(spread, F.lit(0))})
              .repartitionByRange(parts, "start", "hash", "part"))

    # Range partitions hold whole (start, hash, part) groups, so the window sorts but does not shuffle.
    best_first = (Window.partitionBy("start", "hash", "part", "content")
                  .orderBy(F.desc("chars"), F.asc_nulls_last("doc_id")))
    whole = best_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = cut_lineage(placed.select(
        "doc_id", "part", F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(best_first).alias("place"),
        F.first(F.struct((-F.col("chars")).alias("fewer"), F.col("doc_id").isNull().alias("no_id"),
                         "doc_id")).over(whole).alias("best"),
        F.count(F.lit(1)).over(whole).alias("size")))

    # The parts of a text that was spread: at most one row per part and frequent text.
    united = (grouped.where("part > 0 and place = 1").groupBy("text_sha256")
              .agg(F.min("best").alias("best_of_all"), F.sum("size").alias("size_of_all")))
    best = F.coalesce("best_of_all", "best")
    return (grouped.join(F.broadcast(united), "text_sha256", "left")
            .select("doc_id", best["doc_id"].alias("keep_id"),
                    F.coalesce("size_of_all", "size").alias("group_size"),
                    ((F.col("place") == 1) & (best == F.col("best"))).alias("kept"), "text_sha256"))
