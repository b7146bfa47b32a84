"""Scores the quality of texts by the labels of the most similar labelled texts.

A text's terms are its words and their outward shape: how a word begins and ends, and whether it repeats the
word before it. Latent-semantic analysis of a bounded sample of labelled texts turns counts of terms into short
vectors. The sample's vectors go to all workers; every text is held against each of them, and the nearest ones
vote with their label, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PER_LABEL = 2000           # labelled texts that are learned from, at most, for each of both labels
NEIGHBOURS = 25
TERMS, TOPICS = 2048, 64   # each word counts as one of TERMS words and one of TERMS shapes
BLOCK_TEXTS, BLOCK_BYTES = 256, 4_000_000

# Kinds of bytes that tell shapes apart: letters and digits by class, every other sign for itself.
_KIND = np.arange(256, dtype=np.int64)
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class QualityModel:
    """Weights of the terms, their topics, and vectors, labels and votes of the sample."""

    weights: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    votes: np.ndarray

    @property
    def usual(self) -> float:
        """Share of label 1 among all labelled texts; one half if there are none."""
        return float(self.votes @ self.good / self.votes.sum()) if len(self.votes) else 0.5


def _hashed(codes: np.ndarray) -> np.ndarray:
    x = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)).astype(np.int64) % TERMS


def count_terms(texts: list[bytes]) -> np.ndarray:
    """How often each term occurs in each text, as log(1 + n)."""
    counts = np.zeros((len(texts), 2 * TERMS + 1), np.float32)
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    edge = np.diff(_SPACE[data].astype(np.int8))
    start, end = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
    if not len(start):
        return counts
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start - 1, "right")
    # A word's number is the sum of its letters, each hashed with its place.
    place = np.arange(len(data)) - np.repeat(np.r_[0, start], np.diff(np.r_[0, start, len(data)]))
    letters = (_LOWER[data] + np.uint64(1)) * ((place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1))
    letters[_SPACE[data]] = 0
    words = np.add.reduceat(letters ^ (letters >> np.uint64(32)), start)
    kind = _KIND[data]
    shapes = (kind[start] * 256 + kind[np.maximum(end - 2, start)]) * 256 + kind[end - 1]
    again = np.r_[False, (words[1:] == words[:-1]) & (text[1:] == text[:-1])]
    for term, which in ((_hashed(words), slice(None)), (TERMS + _hashed(shapes), slice(None)), (np.full(len(words), 2 * TERMS), again)):
        counts += np.bincount((text * counts.shape[1] + term)[which], minlength=counts.size).reshape(counts.shape)
    return np.log1p(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; rows of zeros stay."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Rows in which words and shapes weigh equally: there are many more kinds of words."""
    rows = counts * weights
    return np.hstack([_unit(rows[:, :TERMS]), _unit(rows[:, TERMS:])])


def _blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """Texts in blocks of bounded size; null counts as empty."""
    held, size = [], 0
    for text in column.cast(pa.binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if len(held) >= BLOCK_TEXTS or size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _term_vectors(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([row.astype(np.float16).tobytes() for texts in _blocks(column) for row in count_terms(texts)], pa.binary())


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, label: 1 for good texts, 0 for others).

    At most ``per_label`` texts of each label are learned from, chosen by a hash of their ids; their votes
    count for all that have the label. Rows without a label, id or text are passed over.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "label")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    sample = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(drawn[0].unionByName(drawn[1]).distinct()), "doc_id")
    rows = sample.select("label", F.arrow_udf(_term_vectors, "binary")("text").alias("terms")).collect()
    good = np.array([r["label"] for r in rows], np.float32)
    if not rows:
        return QualityModel(np.ones(2 * TERMS + 1, np.float32), np.zeros((2 * TERMS + 1, 1), np.float32), np.zeros((0, 1), np.float32), good, good)
    counts = np.stack([np.frombuffer(r["terms"], np.float16) for r in rows]).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    matrix = _weighted(counts, weights)

    # The leading right singular vectors, by repeated multiplication of a few more than are needed.
    basis = np.random.default_rng(0).standard_normal((matrix.shape[1], TOPICS + 16)).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    topics = basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2][:TOPICS].T
    of_label = np.array([(good == k).sum() for k in (0, 1)])
    votes = np.array([sizes.get(k, 0) / max(of_label[k], 1) for k in (0, 1)], np.float32)[good.astype(int)]
    return QualityModel(weights, topics, _unit(matrix @ topics), good, votes)


def vote(texts: list[bytes], model: QualityModel, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 in the votes of each text's nearest labelled texts."""
    if not len(model.votes):
        return np.full(len(texts), model.usual)
    near = _unit(_weighted(count_terms(texts), model.weights) @ model.topics) @ model.vectors.T
    k = min(neighbours, near.shape[1])
    nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 0) ** 4 * model.votes[nearest]
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * model.good[nearest]).sum(axis=1) / np.where(total > 0, total, 1), model.usual)


def score_quality(docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1: how surely the whole ``text`` is a good one.

    Texts without words, null ones included, get the share of good texts among the labelled ones, and so do all
    texts if nothing was labelled good or bad. All other columns and repeated rows stay as they are.
    """
    parts = docs.sparkSession.sparkContext.broadcast((model.weights, model.topics, model.vectors, model.good, model.votes))

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = QualityModel(*parts.value)
        for column in columns:
            scores = [vote(texts, known, neighbours) for texts in _blocks(column)]
            yield pa.array(np.concatenate([*scores, np.empty(0)]).clip(0, 1), pa.float64())

    return docs.withColumn("quality_score", F.arrow_udf(score, "double")("text"))
