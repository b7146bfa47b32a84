"""Documents packed into training sequences of fixed capacity, best fit decreasing.

The pieces that fill a sequence differ only by length, so the plan is made from the number of
pieces of each length: at most as many numbers as the capacity, whatever the size of the corpus.
A segment tree over remaining capacities finds the tightest open sequence. Each piece then finds
its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.session import materialize

# How the tokenizer cuts lower-cased text before it merges characters.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
# Texts are in lower case, so a capital is free to mark the end of a word.
WORD_END, MARK = "</w>", "A"
KNOWN_LIMIT = 600_000  # encoded words that a worker remembers


def read_word_bpe(path: str) -> dict:
    """Merge ranks and token ids of a word-end BPE tokenizer file, for ``encode_texts``.

    The end of a word is written as a byte of its own, whose merges with the last byte come first.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    byte_of = {c: b for b, c in shown.items()}

    tokens = [shown[b] for b in range(256)] + [shown[b] + WORD_END for b in range(256)]
    tokens += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ranks, ids = {}, []
    for token in tokens:
        word = token.removesuffix(WORD_END)
        key = bytes(byte_of[c] for c in word) + MARK.encode() * (word != token)
        if key not in ranks:
            ranks[key] = len(ranks)
            ids.append(model["vocab"][token])
    return {"ranks": ranks, "ids": np.array(ids, "<u4"), "known": {}}


def _encode_words(chunks: list[str], bpe: dict) -> None:
    """Remember the token ids of ``chunks``, which hold no space, as bytes."""
    if "encoder" not in bpe:
        import tiktoken
        bpe["encoder"] = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=bpe["ranks"], special_tokens={})
        bpe["pieces"] = regex.compile(PIECES)
        bpe["ends"] = np.zeros(len(bpe["ranks"]), bool)
        bpe["ends"][[r for k, r in bpe["ranks"].items() if k.endswith(MARK.encode()) and len(k) > 1]] = True
    words, counts = [], []
    for c in chunks:
        if c.isalpha():
            words.append(c)
            counts.append(1)
        elif c[:-1].isalpha() and c[-1] in ".,!?;:":
            words += (c[:-1], c[-1])
            counts.append(2)
        else:
            found = bpe["pieces"].findall(c)
            words += found
            counts.append(len(found))
    ranks = np.array(bpe["encoder"].encode_ordinary(MARK.join(words) + MARK) if words else [], np.int64)
    word_end = np.concatenate([[0], np.flatnonzero(bpe["ends"][ranks]) + 1])
    ends = (4 * word_end[np.concatenate([[0], np.cumsum(counts)])]).tolist()
    data = bpe["ids"][ranks].tobytes()
    bpe["known"].update(zip(chunks, (data[a:b] for a, b in zip(ends, ends[1:]))))


def encode_texts(texts: Iterable[str | None], bpe: dict) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit numbers; null is empty."""
    split, new, known = [], set(), bpe["known"]
    if len(known) > KNOWN_LIMIT:
        known.clear()
    for text in texts:
        text = unicodedata.normalize("NFC", text or "").replace("Σ", "σ").lower()
        chunks = text.replace("\n", " ").split(" ")
        new.update(chunks)
        split.append(chunks)
    _encode_words(list(new.difference(known)), bpe)
    return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


class OpenSequences:
    """Sequences that still have room, by remaining capacity, under a segment tree."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``."""
        node = length + self.size
        if self.any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan_best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where pieces go when packed best fit decreasing; ``counts`` has the pieces of each length.

    Pieces of one length that go to like sequences form a run: from rank ``rank`` on, ``each``
    pieces go to every sequence from ``sequence`` on, the first of them at ``offset``.
    """
    room, runs, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            free = room.tightest(length)
            if free is None:
                free, first, count = capacity, used, -(-left // (capacity // length))
                used += count
            else:
                first, count = room.take(free)
            each = free // length
            full = min(count, left // each)
            if full:
                runs.append((length, rank, each, first, capacity - free))
                room.add(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:  # the last pieces do not fill their sequence
                runs.append((length, rank, left, first + full, capacity - free))
                room.add(free - left * length, first + full, 1)
                full, left = full + 1, 0
            room.add(free, first + full, count - full)
    return pd.DataFrame(runs, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")


def tokenize(docs: DataFrame, bpe: dict, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of ``docs``: doc_id, piece, start, length and ids (unsigned 32-bit, little-endian).

    ``task`` and ``nth`` number the pieces of each length as they are made: nth counts from 0 in its task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owner, piece, ids = [], [], []
                for k, data in enumerate(encode_texts(part.column(1).to_pylist(), shared.value)):
                    data += end
                    cut = [data[a:a + step] for a in range(0, len(data), step)]
                    owner += [k] * len(cut)
                    piece += range(len(cut))
                    ids += cut
                piece, length, nth = np.array(piece), [len(x) // 4 for x in ids], []
                for n in length:
                    nth.append(made[n])
                    made[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([task] * len(ids), pa.int32()), pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"])
        shared.value["known"].clear()  # the worker lives on, and may next serve quite other work

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary, task int, nth long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    A document is its tokens and ``end_id``; a null text counts as empty. Only a document that is
    longer than a sequence is cut. Each row of ``docs`` is packed, also one that repeats a doc_id.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the document before it),
    length, ids (unsigned 32-bit numbers, little-endian), ids_crc32, sequence_id and offset.
    """
    spark = docs.sparkSession
    pieces = tokenize(docs, read_word_bpe(tokenizer_file), capacity, end_id)
    pieces = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")), "token-pieces")

    # Pieces of a length are ranked by task, then place there; only their numbers are looked at.
    sizes = materialize(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    plan = plan_best_fit(counts, capacity)
    following = plan.groupby("length")["rank"].shift(-1)
    plan["end"] = following.fillna(plan["length"].map(counts)).astype("int64")
    runs = spark.createDataFrame(list(plan.itertuples(index=False, name=None)),
                                 "length long, rank long, each long, sequence long, offset long, end long")
    # A run's pieces of one task. These rows are few, so that the pieces themselves need not be moved to meet them.
    own = (F.col("rank") < F.col("before") + F.col("n")) & (F.col("end") > F.col("before"))
    places = materialize(sizes.withColumn("before", before).join(runs, "length").where(own).select(
        "length", "task", (F.col("rank") - F.col("before")).alias("from"), (F.col("end") - F.col("before")).alias("to"),
        "each", "sequence", "offset"), "piece-places")

    nth = F.col("nth") - F.col("from")
    found = pieces.join(places, ["length", "task"]).where((F.col("nth") >= F.col("from")) & (F.col("nth") < F.col("to")))
    return found.select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"))
