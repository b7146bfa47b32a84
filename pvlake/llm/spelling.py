"""Groups rare spellings of words with the frequent word that they most likely stand for.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such words agree in
their first or in their last half, so the vocabulary is dealt by halves into sorted lists. Each list is
scanned for all its words at once, letter by letter: words that share a beginning share the rows of the edit
matrix up to there, and a range of the list is left as soon as its common beginning is two edits away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm.common import ASCII_LOWER, cut_lineage

LETTER_RUN = "[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 7, 2
RARER = 10                 # a form is at least so many times as frequent as the word
HELD_WORDS = 200_000       # words that a task counts before it hands results on
LISTED_WORDS = 50_000      # words of whole lists that a task compares before it hands results on
SCANNED_WORDS = 4_000      # words that are held against their lists at once; bounds the memory of a scan


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """word and n: runs of Latin letters in the whole texts, A-Z in lower case, and how often each occurs."""
    letters = re.compile(f"{LETTER_RUN}{{{min_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for text in chain(*(b.column(0) for b in batches), [None]):
            if text is not None:
                held.update(letters.findall((text.as_py() or "").translate(ASCII_LOWER)))
            if len(held) >= HELD_WORDS or text is None:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
                held.clear()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(tails: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i < j, of all words one edit apart in the same group.

    ``tails`` are distinct in a group and sorted by group, then code point. Words are taken in blocks,
    so that beside the list itself memory does not grow with its length.
    """
    size = np.array([len(t) for t in tails], np.int64)
    codes = np.frombuffer(("\0".join(tails) + "\0\0\0").encode("utf-32-le"), "<u4")
    first = np.cumsum(size + 1) - size - 1
    end_of_group = np.searchsorted(group, group, "right")

    def letter(word: np.ndarray, at: np.ndarray) -> np.ndarray:
        return codes[first[word] + np.minimum(at, size[word])]

    several = np.flatnonzero(end_of_group > np.arange(len(tails)) + 1)
    found = [_scan(several[k:k + SCANNED_WORDS], size, group, end_of_group, letter) for k in range(0, len(several), SCANNED_WORDS)]
    pairs = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
    return pairs[0], pairs[1]


def _scan(own: np.ndarray, size: np.ndarray, group: np.ndarray, end_of_group: np.ndarray,
          letter: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of each word of ``own`` with later words of its group; ``letter`` gives the letters of words at places."""
    # A range of the list (low to high) whose words share ``depth`` letters, held against the word ``own``.
    # The row of the edit matrix has three cells: own's first depth-1, depth and depth+1 letters.
    low, high = own + 1, end_of_group[own]
    row = np.tile(np.array([[2], [0], [1]], np.int8), len(own))
    found, depth = [], 0
    alive = np.arange(own[0], high[-1])           # words with at least ``depth`` letters
    new = np.diff(group[alive], prepend=-1) != 0  # the first ``depth`` letters differ from those of the word before
    while len(own):
        done = size[alive] > depth
        # Where a word is left out, the next one begins a new range if either of them did.
        begun = np.cumsum(new)[done]
        alive = alive[done]
        if not len(alive):
            break
        c = letter(alive, np.full(len(alive), depth))
        new = (np.diff(begun, prepend=-1) != 0) | (np.diff(c.astype(np.int64), prepend=-1) != 0)
        part, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        ends = np.append(starts[1:], len(alive))
        a, b = np.searchsorted(alive, low), np.searchsorted(alive, high)
        some = b > a
        own, a, b, row = own[some], a[some], b[some], row[:, some]
        if not len(own):
            break
        from_part, n = part[a], part[b - 1] - part[a] + 1
        state = np.repeat(np.arange(len(own)), n)
        child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + from_part[state]
        begin, end = np.maximum(starts[child], a[state]), np.minimum(ends[child], b[state])
        own, row, sign = own[state], row[:, state], c[begin]

        room = size[own] - depth           # letters of own after the first ``depth``
        left = np.minimum(row[0] + (letter(own, np.full(len(own), max(depth - 1, 0))) != sign), row[1] + 1) if depth else row[1] + 1
        left = np.where(room >= 0, left, 2)
        middle = np.minimum(np.minimum(row[1] + (letter(own, np.full(len(own), depth)) != sign), row[2] + 1), left + 1)
        middle = np.where(room >= 1, middle, 2)
        right = np.minimum(row[2] + (letter(own, np.full(len(own), depth + 1)) != sign), middle + 1)
        right = np.where(room >= 2, right, 2)
        row = np.minimum(np.stack([left, middle, right]), 2).astype(np.int8)
        keep = row.min(axis=0) <= 1
        own, begin, end, row, room = own[keep], begin[keep], end[keep], row[:, keep], room[keep]
        depth += 1

        word = alive[begin]
        whole = (size[word] == depth) & (room >= 0) & (room <= 2)
        whole[whole] = row[room[whole], np.flatnonzero(whole)] <= 1
        found.append((own[whole], word[whole]))
        low, high = word, alive[end - 1] + 1
    return np.unique(np.concatenate([np.stack(f) for f in found] or [np.empty((2, 0), np.int64)], axis=1), axis=1)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of the sorted lists the number of near words and the most frequent of them."""
    def linked(table: pa.Table) -> pa.RecordBatch:
        columns = table.to_pydict()
        words, tails = columns["word"], columns["tail"]
        n, longest, back = (np.array(columns[c], np.int64) for c in ("n", "longest", "back"))
        keys = columns["list"]
        group = np.cumsum([0, *(a != b for a, b in zip(keys, keys[1:]))])
        i, j = near_pairs(tails, group)
        size = np.array([len(w) for w in words], np.int64)
        own = np.maximum(size[i], size[j]) == longest[i]  # two shorter words meet in their own list
        # Words that also agree in their first half have met there.
        own &= np.array([not b or words[x][:h] != words[y][:h]
                         for x, y, b, h in zip(i.tolist(), j.tolist(), back[i].tolist(), ((longest[i] - 1) // 2).tolist())], bool)
        i, j = np.r_[i[own], j[own]], np.r_[j[own], i[own]]
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((place[j], -n[j], i))
        i, j = i[order], j[order]
        at, near = np.unique(i, return_index=True)[1], np.unique(i, return_counts=True)[1]
        return pa.RecordBatch.from_arrays(
            [pa.array([words[x] for x in i[at].tolist()], pa.string()), pa.array(near, pa.int64()),
             pa.array(n[j[at]], pa.int64()), pa.array([words[x] for x in j[at].tolist()], pa.string())],
            ["word", "n_near", "form_n", "form"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < LISTED_WORDS or batch["list"][-1] == held[0]["list"][0]:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cut = pc.index(table["list"], table["list"][-1]).as_py()  # the last list may go on in the next batch
        yield linked(table.slice(0, cut))
        held = table.slice(cut).to_batches()
    if held:
        yield linked(pa.Table.from_batches(held))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For every word that has near ones in ``vocabulary`` (word, n): parts of their number and candidates for its form.

    A word of length l meets words of its own length and one longer; for each it stands in two lists, one of
    words with the same first half and one of words with the same last half, read backwards.
    """
    longest = F.col("longest")
    head = F.floor((longest - 1) / 2).cast("int")
    tail = longest - 1 - head
    lists = (vocabulary.withColumn("size", F.length("word"))
             .withColumn("longest", F.explode(F.array(F.col("size"), F.col("size") + 1)))
             .withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
             .withColumn("half", F.when(F.col("back") == 0, F.substring("word", F.lit(1), head)).otherwise(F.right("word", tail)))
             .withColumn("tail", F.when(F.col("back") == 0, F.substring("word", head + 1, F.col("size")))
                         .otherwise(F.reverse(F.substring("word", F.lit(1), F.col("size") - tail))))
             .withColumn("list", F.concat_ws(" ", "back", "longest", "half")))
    return (lists.select("list", "tail", "word", "n", "longest", "back").repartition("list").sortWithinPartitions("list", "tail")
            .mapInArrow(_links, "word string, n_near long, form_n long, form string"))


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, rarer: int = RARER) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times in the texts, each with its form.

    Returns word; n, its occurrences; n_near, the number of near words; form, the most frequent near word
    (of equally frequent ones the first in code point order) if it is at least ``rarer`` times as frequent,
    else null; form_n, its occurrences; and root, the form's form and so on to the last, or the word itself.
    Null and blank texts have no words, repeated rows count again, and a table without words gives no rows.
    Only the column ``text`` is read.
    """
    vocabulary = cut_lineage(count_words(docs, min_length).where(F.col("n") >= min_count))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    words = (vocabulary.withColumns({"n_near": F.lit(0).cast("long"), "form_n": F.lit(None).cast("long"), "form": F.lit(None).cast("string")})
             .unionByName(near_words(vocabulary).withColumn("n", F.lit(None).cast("long")))
             .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best))
    frequent = -F.col("best.less") >= rarer * F.col("n")
    words = cut_lineage(words.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                                     F.when(frequent, -F.col("best.less")).alias("form_n")))

    # Each step doubles the way that a root is ahead; on the way words become ``rarer`` times as frequent.
    roots = words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most, ahead = words.agg(F.max("n")).first()[0] or 0, 1
    while min_count * rarer ** (ahead + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")))
        ahead *= 2
    return (words.join(roots, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
