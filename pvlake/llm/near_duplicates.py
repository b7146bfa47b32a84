"""Near duplicates: all documents whose word shingles have at least a given Jaccard similarity.

Documents that agree in a band of MinHash values are candidates. Their values are compared a few at a
time, and a pair is dropped once it is improbable, given the matches so far, that it reaches the
threshold. What remains ties documents into clusters, inside which all pairs are compared exactly.
Documents with the same shingles are one set throughout, and large groups are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm.common import cut_lineage, shuffle_partitions, words_of
from pvlake.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
HASHES, BAND = 64, 4  # a pair at the threshold shares none of the 16 bands once in 4,500 times
STEP = 16  # hashes compared at a time
TOLERANCE = 1e-4
BLOCK = 400  # sets of a group that are compared with each other in one piece

_random = np.random.RandomState(17)
FACTORS = _random.randint(0, 1 << 62, HASHES, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.randint(0, 1 << 62, HASHES, np.int64).astype(np.uint64)


def shingle_hashes(texts: list[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of all texts, one after another, and their number by text.

    A text of fewer words is one run; a text without words has none.
    """
    words = [words_of(t) for t in texts]
    n = np.array([len(w) for w in words], np.int64)
    codes, distinct = pd.factorize(np.array([x for w in words for x in w], object))
    padded = np.zeros(len(codes) + size * len(n), np.uint64)
    first = np.cumsum(n + size) - n - size
    if len(codes):
        padded[np.arange(len(codes)) + np.repeat(np.arange(len(n)) * size, n)] = pd.util.hash_array(distinct)[codes]
    runs = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    at = np.arange(runs.sum()) + np.repeat(first - (np.cumsum(runs) - runs), runs)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = (value ^ padded[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value, runs


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The MinHash values of each text, and a digest of its set of shingles."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            value, runs = shingle_hashes(part.column("text").to_pylist())
            some, first = runs > 0, np.cumsum(runs) - runs
            least = np.zeros((len(runs), HASHES), "<u4")
            for k in range(HASHES if some.any() else 0):
                mixed = (value * FACTORS[k] + SHIFTS[k]) >> np.uint64(32)
                least[some, k] = np.minimum.reduceat(mixed, first[some])
            digests = [xxhash.xxh3_128_digest(np.unique(value[a:a + n]).tobytes()) if n else None for a, n in zip(first, runs)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("doc"), pa.array(digests, pa.binary()),
                                              pa.array([x.tobytes() for x in least], pa.binary())], ["doc_id", "doc", "digest", "signature"])


def needed_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest matches among ``compared`` hashes at which a pair stays.

    With every similarity equally likely at first, that of a pair with m matches reaches the threshold
    with the probability that at most m of ``compared`` + 1 trials succeed at that rate.
    """
    n, total = compared + 1, 0.0
    for m in range(n + 1):
        total += math.comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if total >= tolerance:
            return m
    return n


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the successive rows that agree in the first column."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        key = table.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1]) if len(key) else None
    if held is not None and held.num_rows:
        yield held


def _roots(n: int, pairs: Iterator[tuple[int, np.ndarray]]) -> list[int]:
    """For each of ``n`` items the smallest that it is tied to by ``pairs`` of an item and others."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, others in pairs:
        for j in others.tolist():
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def _in_blocks(members: DataFrame, group: str, item: str) -> DataFrame:
    """``members`` with a key ``piece`` for every pair of blocks of a group in which they are compared.

    A group of up to ``BLOCK`` items is one piece. Column ``side`` is the item's block in the piece.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    side = F.pmod(F.xxhash64(item), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (members.join(sizes.drop("n"), group).withColumn("side", side).withColumn("other", other)
            .withColumn("piece", F.xxhash64(group, F.least("side", "other"), F.greatest("side", "other"))).drop("blocks"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest item (``root``) that each item of ``edges`` (``a``, ``b``, longs) is connected to."""
    both = cut_lineage(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root")))
    while True:
        around = (both.join(roots.select(F.col("a").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near")))
        beyond = roots.select(F.col("a").alias("near"), F.col("root").alias("far"))
        after = cut_lineage(roots.join(around, "a").withColumn("near", F.least("root", "near")).join(beyond, "near")
                            .select("a", F.least("near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("moved")))
        roots = after.select("a", "root")
        if after.where("moved").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Groups of near duplicates in ``docs`` (``doc_id``, ``text``), one row per row of ``docs``.

    Two documents are linked if the sets of their runs of five words have a Jaccard similarity of at
    least ``threshold``; a shorter text is one run, and one without words has no links. Groups are
    what links connect.

    Returns doc_id, doc (a hash of doc_id and text), class_id (the smallest doc_id of the group; null
    if all are), n_links (other documents linked to it) and kept (false for all but one document of
    a group; rows alike in doc_id and text share their answer).
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    signed = materialize(keyed.mapInArrow(_sign, "doc_id long, doc long, digest binary, signature binary"), "signatures")
    sets = cut_lineage(signed.where("digest is not null").groupBy("digest")
                       .agg(F.min(F.struct("doc", "signature")).alias("one"), F.count(F.lit(1)).alias("copies"))
                       .select("digest", F.col("one.doc").alias("item"), "one.signature", "copies"))

    band = F.explode(F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 1 + 4 * BAND * k, 4 * BAND)) for k in range(HASHES // BAND)]))
    buckets = _in_blocks(sets.select("item", band.alias("bucket")), "bucket", "item")
    steps = [(n, needed_matches(n, threshold, tolerance)) for n in range(STEP, HASHES + 1, STEP)]

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in _groups(batches):
            item = group.column("item").to_numpy()
            values = np.frombuffer(b"".join(group.column("signature").to_pylist()), "<u4").reshape(-1, HASHES)

            def alike():
                for i in range(len(item) - 1):
                    others, matches, done = np.arange(i + 1, len(item)), 0, 0
                    for n, least in steps:
                        matches = matches + (values[others, done:n] == values[i, done:n]).sum(axis=1)
                        stays, done = matches >= least, n
                        others, matches = others[stays], matches[stays]
                        if not len(others):
                            break
                    yield i, others

            for i, root in enumerate(_roots(len(item), alike())):
                if root != i:
                    a.append(item[i])
                    b.append(item[root])
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    likely = (buckets.join(sets.select("item", "signature"), "item").select("piece", "item", "signature")
              .repartition(shuffle_partitions(docs.sparkSession), "piece").sortWithinPartitions("piece", "item").mapInArrow(prune, "a long, b long"))
    clusters = components(likely).join(sets.select(F.col("item").alias("a"), "copies"), "a")

    texts = keyed.join(clusters.select(F.col("a").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])
    members = _in_blocks(clusters.select(F.col("a").alias("item"), F.col("root").alias("cluster"), "copies"), "cluster", "item")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, runs = shingle_hashes(batch.column("text").to_pylist())
            ends = np.cumsum(runs)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array([np.unique(value[e - n:e]).tobytes() for e, n in zip(ends, runs)], pa.binary())],
                                             ["item", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            item, copies, side, other = (group.column(c).to_numpy() for c in ("item", "copies", "side", "other"))
            parts = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
            size = np.array([len(x) for x in parts])
            first, (distinct, code) = np.cumsum(size) - size, np.unique(np.concatenate(parts), return_inverse=True)
            links, within = np.zeros(len(item), np.int64), np.zeros(len(distinct), np.int32)
            # Pairs inside one block are counted in the piece of that block alone.
            apart = (side != other).any()

            def linked():
                for i in range(len(item)):
                    mine = code[first[i]:first[i] + size[i]]
                    within[mine] = 1
                    common = np.add.reduceat(within[code], first)
                    within[mine] = 0
                    close = common >= threshold * (size + size[i] - common) - 1e-9
                    close[i] = False
                    if apart:
                        close &= side != side[i]
                    links[i] = copies[close].sum()
                    yield i, np.flatnonzero(close)

            root = _roots(len(item), linked())
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(item[root]), pa.array(links)], ["a", "b", "links"])

    checked = cut_lineage(members.join(texts.select("doc", "text").mapInArrow(shingles, "item long, shingles binary"), "item")
                          .select("piece", "item", "copies", "side", "other", "shingles")
                          .repartition(shuffle_partitions(docs.sparkSession), "piece").sortWithinPartitions("piece", "item").mapInArrow(compare, "a long, b long, links long"))
    links = checked.groupBy("a").agg(F.sum("links").alias("links"))
    found = (sets.join(components(checked).withColumnRenamed("a", "item"), "item", "left")
             .join(links.withColumnRenamed("a", "item"), "item", "left")
             .select("digest", F.coalesce("root", "item").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = cut_lineage(signed.select("doc_id", "doc", "digest").join(found, "digest", "left")
                         .withColumn("group", F.coalesce("group", "doc")).drop("digest"))
    best = placed.groupBy("group").agg(F.min("doc_id").alias("class_id"),
                                       F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc")).alias("best"))
    return (placed.join(best, "group")
            .select("doc_id", "doc", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("doc") == F.col("best.doc")).alias("kept")))
