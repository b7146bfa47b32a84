"""Lines that repeat, exactly or within a few edits, removed from documents.

If two lines are at most k edits apart, one of k + 1 segments of the shorter stands unchanged in the
other, near its own place. Every line is therefore entered under its segments and under the substrings
where segments of lines of like length could stand; lines that share an entry are compared with a
bit-parallel edit distance that keeps to a band around the diagonal. All segments of a line are equally
long and the last one ends with it, so that lines of like length mostly have the same ones and few
entries are needed.

In short lines two edits can make another caption or number, so there only one counts as near. Such
lines are entered whole and without each of their characters, since their segments would be too common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.llm.common import cut_lineage, shuffle_partitions

MAX_EDITS = 2
SHORT_CHARS = 20  # a line with fewer characters is near another if one edit apart
ADDED = ("n_lines", "n_repeated", "n_near")
SEEN_LIMIT = 500_000
GROUP_LINES = 5000  # lines under one key, beyond which the rest of each line is entered instead


def _alike_from_start(a: str, b: str) -> int:
    """Number of characters with which both texts begin."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    ``reach[e]`` has a bit for each diagonal of the band that e edits can reach.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    alike = _alike_from_start(a, b)
    a, b = a[alike:], b[alike:]
    if min(len(a), len(b)) == 0:
        return True
    band = (1 << 2 * edits + 1) - 1
    reach = [1 << edits]
    for _ in range(edits):
        reach.append((reach[-1] | reach[-1] << 1) & band)
    padded = "\0" * edits + a + "\0" * (2 * edits + 1)
    for j, char in enumerate(b):
        same, at = 0, padded.find(char, j, j + 2 * edits + 1)
        while at >= 0:
            if edits <= at < edits + len(a):
                same |= 1 << at - j
            at = padded.find(char, at + 1, j + 2 * edits + 1)
        before = reach
        reach = [before[0] & same]
        for e in range(1, edits + 1):
            reach.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & band)
        if not reach[-1]:
            return False
    return bool(reach[-1] >> len(a) - len(b) + edits & 1)


def entries(line: str, edits: int, seed: int = 0) -> dict[int, tuple[int, int]]:
    """Keys under which ``line`` is entered, each with the part of the line that it stands for.

    Two lines within ``edits`` of each other share a key, if both have more than ``edits`` characters.
    """
    found, n = set(), len(line)
    for shorter in range(edits + 1):
        part = (n - shorter) // (edits + 1)
        if not part:
            break
        for i in range(edits + 1):
            start = part * i if i < edits else n - shorter - part
            left = max(start - i, start + shorter - (edits - i), 0)
            right = min(start + i, start + shorter + edits - i, n - part)
            found.update((i, at, at + part) for at in range(left, right + 1))
    return {xxhash.xxh3_64_intdigest(line[at:end], seed ^ i) >> 1: (at, end) for i, at, end in sorted(found)}


def line_keys(line: str, edits: int) -> list[int]:
    """Keys under which a whole line is entered; lines that are ``near`` share one."""
    found = list(entries(line, edits)) if len(line) >= SHORT_CHARS else []
    if 0 < edits < len(line) <= SHORT_CHARS:  # the longest of these can be near a short one
        found += {xxhash.xxh3_64_intdigest(x) >> 1 for x in (line, *(line[:i] + line[i + 1:] for i in range(len(line))))}
    return found


def near(a: str, b: str, edits: int) -> bool:
    """Whether the lines are at most ``edits`` edits apart, or one if either is short."""
    return within_edits(a, b, edits if min(len(a), len(b)) >= SHORT_CHARS else min(edits, 1))


def _enter(edits: int):
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, lines = [], []
            for h, line in zip(*map(pa.Array.to_pylist, batch.columns)):
                if h not in seen:
                    seen.add(h)
                    keys += (found := line_keys(line, edits))
                    lines.append((h, len(found)))
            if len(seen) > SEEN_LIMIT:
                seen.clear()
            lines = np.array(lines, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(np.repeat(lines[:, 0], lines[:, 1]))], ["key", "line"])

    return enter


def _enter_rest(edits: int):
    """New keys for lines under a crowded key: those of what remains of the line without that part."""
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, h, line in zip(*map(pa.Array.to_pylist, batch.columns)):
                part = entries(line, edits).get(key)
                rest = line[:part[0]] + line[part[1]:] if part else ""
                out += [(k, h) for k in entries(rest, edits, key)] or [(key, h)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*out)) or [[]] * 2], ["key", "line"])

    return enter


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each ``text`` that ``_asked`` names by place and hash."""
    for batch in batches:
        out = []
        for text, asked in zip(batch["text"].to_pylist(), batch["_asked"].to_pylist()):
            lines = (text or "").split("\n")
            out += [(x["line"], lines[x["at"]]) for x in asked if x["at"] < len(lines)]
        columns = list(zip(*out)) or [[]] * 2
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())], ["line", "text"])


def _shared(entered: DataFrame) -> DataFrame:
    """Entries whose key another line has too."""
    by_key = Window.partitionBy("key").orderBy("line")
    return (entered.withColumns({"before": F.lag("line").over(by_key), "after": F.lead("line").over(by_key)})
            .where("before <> line or after <> line").drop("before", "after").distinct())


def _texts(keyed: DataFrame, firsts: DataFrame) -> DataFrame:
    """``firsts`` (``line`` hash, ``kept`` place) with the text of each line, taken from its document.

    Whole rows of ``keyed`` go to ``_pick``: their shuffle then equals that of the last join of
    ``dedup_lines``, and Spark moves the documents once for both.
    """
    asked = firsts.groupBy(F.col("kept.doc").alias("_doc")).agg(F.collect_list(F.struct("line", "kept.at")).alias("_asked"))
    picked = keyed.join(asked, "_doc").mapInArrow(_pick, "line long, text string")  # also from documents whose hash clashes
    return (picked.where(F.xxhash64("text") == F.col("line")).dropDuplicates(["line"])
            .join(firsts.select("line", F.col("kept").alias("first")), "line"))


def near_repeats(shared: DataFrame, texts: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Of distinct lines (``line`` hash, ``text``, ``first`` place) those ``near`` an earlier one.

    ``shared`` has the keys (``key``, ``line``) that several of them have. Lines of at most ``edits``
    characters are near no other. Returns the column line.
    """
    crowded = cut_lineage(shared.groupBy("key").count().where(F.col("count") > GROUP_LINES).select("key"))
    done = shared
    if not crowded.isEmpty():
        again = shared.join(crowded, "key", "left_semi").join(texts, "line").select("key", "line", "text")
        done = shared.join(crowded, "key", "left_anti").unionByName(_shared(again.mapInArrow(_enter_rest(edits), "key long, line long")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, earlier, found = None, [], set()
        for batch in batches:
            out = []
            for k, line, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                if k != key:
                    key, earlier = k, []
                if line not in found and any(near(text, other, edits) for other in earlier):
                    found.add(line)
                    out.append(line)
                earlier.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.int64())], ["line"])

    return (done.join(texts, "line").repartition(shuffle_partitions(shared.sparkSession), "key").sortWithinPartitions("key", "first")
            .select("key", "line", "text").mapInArrow(compare, "line long").distinct())


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without lines that stand earlier in the corpus.

    A line goes if it, or a line at most ``edits`` edits from it (one for lines of fewer than
    ``SHORT_CHARS`` characters), stands earlier: in a document with a smaller doc_id (null first) or
    further up in its own. Blank lines stay, as they part paragraphs. Rows alike in doc_id and text count as one document, so both keep their lines. A null text
    stays null.

    Adds, or replaces, n_lines, n_repeated (lines removed as exact repeats) and n_near (others removed).
    """
    keyed = docs.drop(*ADDED).withColumn("_doc", F.xxhash64("doc_id", "text"))
    lines = (keyed.select("doc_id", "_doc", F.posexplode(F.split("text", "\n")).alias("at", "text"))
             .where(F.col("text").rlike(r"(?U)\S"))
             .select(F.xxhash64("text").alias("line"), F.struct("doc_id", F.col("_doc").alias("doc"), "at").alias("first"), "text"))
    places = lines.select("line", "first")
    shared = cut_lineage(_shared(lines.select("line", "text").mapInArrow(_enter(edits), "key long, line long")))
    firsts = cut_lineage(places.groupBy("line").agg(F.min("first").alias("kept"), F.count(F.lit(1)).alias("n"))
                         .join(shared.select("line", F.lit(True).alias("entered")).distinct(), "line", "left").where("n > 1 or entered"))
    near = near_repeats(shared, _texts(keyed, firsts.where("entered")), edits).withColumn("near", F.lit(True))
    firsts = firsts.join(near, "line", "left").where("n > 1 or near")
    removed = (places.join(firsts, "line").where("near or first <> kept")
               .select(F.col("first.doc").alias("_doc"), "first.at", (F.col("first") != F.col("kept")).alias("exact")).distinct()
               .groupBy("_doc").agg(F.collect_list("at").alias("_gone"), F.count_if("exact").alias("n_repeated"),
                                    F.count_if(~F.col("exact")).alias("n_near")))
    # The lines between two removed ones are taken together, so that each line is looked at once.
    parts = F.struct(F.split("text", "\n").alias("lines"), F.concat(
        F.array(F.lit(-1)), F.array_sort("_gone"), F.array(F.size(F.split("text", "\n")))).alias("gone"))
    kept = F.get(F.transform(F.array(parts), lambda p: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(p["gone"]) - 2),
        lambda k: F.slice(p["lines"], p["gone"][k] + 2, p["gone"][k + 1] - p["gone"][k] - 1)))), F.lit(0))
    return (keyed.join(removed, "_doc", "left")
            .withColumns({"n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long"),
                          "n_repeated": F.coalesce("n_repeated", F.lit(0)), "n_near": F.coalesce("n_near", F.lit(0)),
                          "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))})
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))
