"""Benchmark passages found through a positional inverted index of the corpus.

The index is kept in blocks of documents. A block stores, for each word, the sorted places where
it stands, counted through the block. A phrase is found by intersecting the places of its words,
each less the word's offset in the phrase, beginning with the word that is rarest in the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm.common import words_of
from pvlake.session import materialize

BLOCK_WORDS = 500_000
GAP = 64  # unused places between documents, so that no match spans two
QUERY_BYTES = 4 << 20  # of benchmark text that is searched at a time

INDEX_SCHEMA = "doc_ids array<long>, n_words array<long>, terms string, uses binary, steps binary"
FOUND = {"hit": "array<int>", "items": "array<string>", "near_hit": "array<int>", "near_items": "array<string>"}
MATCH_SCHEMA = "block long, doc int, doc_id long, n_words long, " + ", ".join(f"{name} {kind}" for name, kind in FOUND.items())


def build_index(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Positional index of ``docs`` (``doc_id``, ``text``), one row per block of documents.

    A block counts its places through all its documents. ``terms`` has its distinct words, ``uses``
    how often each stands, and ``steps`` the differences between successive places, term by term
    (both as 32-bit numbers). A null text has no words.
    """
    def block(ids: list, words: list[list[str]]) -> pa.RecordBatch:
        sizes = np.array([len(w) for w in words], np.int64)
        codes, terms = pd.factorize(np.array([x for w in words for x in w], object))
        places = np.arange(len(codes)) + np.repeat(np.arange(len(words)) * GAP, sizes)
        places = places[np.argsort(codes, kind="stable")]
        uses = np.bincount(codes, minlength=len(terms))
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([" ".join(terms)]),
             pa.array([uses.astype("<i4").tobytes()]), pa.array([np.diff(places, prepend=0).astype("<i4").tobytes()])],
            ["doc_ids", "n_words", "terms", "uses", "steps"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                words.append(words_of(text.as_py()))
                held += len(words[-1]) + GAP
                if held >= block_words:
                    yield block(ids, words)
                    ids, words, held = [], [], 0
        if ids:
            yield block(ids, words)

    index = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, INDEX_SCHEMA)
    return materialize(index.withColumn("block", F.monotonically_increasing_id()), "word-index")


def phrase_starts(places: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Places where a phrase starts, from the sorted places of each of its words.

    With ``slop`` every word but the rarest may stand up to that many places from its own.
    """
    rarest_first = sorted(range(len(places)), key=lambda k: len(places[k]))
    starts = places[rarest_first[0]] - rarest_first[0]
    for k in rarest_first[1:]:
        there = places[k]
        nearest = there[np.minimum(np.searchsorted(there, starts + (k - slop)), len(there) - 1)]
        starts = starts[np.abs(nearest - starts - k) <= slop]
        if not len(starts):
            break
    return starts


def windows_of(items: list[tuple], size: int) -> dict[tuple[str, ...], set[str]]:
    """Every run of ``size`` words of the items with the ids of the items that hold it.

    A shorter item is one window; an item without words has none.
    """
    found: dict[tuple[str, ...], set[str]] = {}
    for item_id, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(tuple(words[k:k + size]), set()).add(str(item_id))
    return found


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Words of the indexed documents that lie in a window of ``benchmark`` (``item_id``, ``text``).

    Windows are runs of ``window`` words of an item. They are also found near: there, words may stand up to
    ``slop`` places from where the window's rarest word puts them, as when a word was put in or moved.
    The benchmark is searched in parts of bounded size.

    Returns one row per indexed row: doc_id, n_words, hit (numbers of the words, from 0) and items
    (ids of the items found, as text; a null id is empty), and the same for near and exact places
    together as near_hit and near_items.
    """
    if not 0 <= slop < GAP // 2:
        raise ValueError(f"slop must be from 0 to {GAP // 2 - 1}")
    spark = index.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for part in range(parts):
        query = windows_of([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()], window)
        matches = index.mapInArrow(_searcher(spark.sparkContext.broadcast(query), slop), MATCH_SCHEMA)
        found = matches if found is None else found.unionAll(matches)
    return (found.groupBy("block", "doc", "doc_id", "n_words")
            .agg(*[F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in FOUND])
            .drop("block", "doc"))


def _searcher(query, slop: int):
    """A function over batches of the index that looks up the broadcast windows."""
    def search(sizes: np.ndarray, terms: list[str], uses: np.ndarray, places: np.ndarray) -> list[tuple[np.ndarray, dict]]:
        first = np.cumsum(sizes + GAP) - sizes - GAP
        ends, number = np.cumsum(uses), {w: k for k, w in enumerate(terms)}
        exact, near = [(np.zeros(int((sizes + GAP).sum()) + 1, np.int32), {}) for _ in range(2)]

        def note(found: tuple[np.ndarray, dict], starts: np.ndarray, length: int, ids: set[str]) -> None:
            change, items = found
            np.add.at(change, np.maximum(starts, 0), 1)
            np.add.at(change, starts + length, -1)
            # A near passage may start before its document, by no more than slop.
            for doc in np.unique(np.searchsorted(first, starts + slop, "right") - 1).tolist():
                items.setdefault(doc, set()).update(ids)

        for words, ids in query.value.items():
            codes = [number.get(w) for w in words]
            if None in codes:
                continue
            at = [places[ends[c] - uses[c]:ends[c]] for c in codes]
            starts = phrase_starts(at, slop)
            if len(starts):
                note(near, starts, len(words), ids)
                starts = phrase_starts(at) if slop else starts
                note(exact, starts, len(words), ids)
        return [(np.flatnonzero(np.cumsum(change) > 0), items) for change, items in (exact, near)]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, terms, uses, steps, block = (batch.column(c)[row] for c in
                                                         ("doc_ids", "n_words", "terms", "uses", "steps", "block"))
                sizes = sizes.values.to_numpy()
                found = search(sizes, terms.as_py().split(" "), np.frombuffer(uses.as_py(), "<i4"),
                               np.cumsum(np.frombuffer(steps.as_py(), "<i4"), dtype=np.int64))
                first, n = np.cumsum(sizes + GAP) - sizes - GAP, len(sizes)
                columns = [pa.array([block.as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), ids.values, pa.array(sizes, pa.int64())]
                for covered, items in found:
                    owner = np.searchsorted(first, covered, "right") - 1
                    inside = covered - first[owner] < sizes[owner]
                    covered, owner = covered[inside], owner[inside]
                    hits = np.split(covered - first[owner], np.searchsorted(owner, np.arange(1, n)))
                    columns += [pa.array([h.astype(np.int32) for h in hits], pa.list_(pa.int32())),
                                pa.array([sorted(items.get(k, ())) for k in range(n)], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["block", "doc", "doc_id", "n_words", *FOUND])

    return matches
