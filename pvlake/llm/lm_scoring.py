"""Log-probabilities of texts under an n-gram model with weighted backoff.

The model reads UTF-8 bytes, so it covers every script. It keeps every context of the training texts, with
Witten-Bell weights. Contexts are the states of an automaton: a byte that followed one in training has an arc
with its log-probability, and for any other byte a failure arc leads to the next shorter context, at a price.
A text is read once from left to right; only the state is carried from byte to byte.

The automaton grows with the corpus, so it is stored as a table. Workers hold its most frequent arcs, usually all;
where these cannot tell a byte's weight exactly, the weight is looked up in the table by a join.

Next to it stands a plain word model as a base line, with exact counts of all training words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.session import materialize

ORDER = 6  # bytes in an n-gram
RESIDENT_WORDS = 300_000
RESIDENT_ARCS = 3_000_000
BATCH_BYTES = 8 << 20
NEAR_STATES = 1 << 15  # the most frequent states, whose arcs are found by place
LANE = 128  # bytes that are read one after the other; the parts of long texts are read side by side
NONE = 0xFF  # a byte that UTF-8 does not use: no byte

COUNT_SCHEMA = "word binary, gram long, n long"
SCORE_SCHEMA = "doc_id long, n_tokens long, resident_log double, resident_known long, score double, others array<binary>, grams array<long>"


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _readable(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the model reads, text by text, and where each text begins.

    A text is its words, each after a space, and a byte that UTF-8 does not use.
    """
    parts = [b"".join([b" " + w for w in words]) + b"\xfe" if words else b" \xfe" for words in texts]
    sizes = np.array([len(p) for p in parts])
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes


def _batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of record batches with the words of their texts, of bounded size."""
    for batch in batches:
        first, held, size = 0, [], 0
        for k, text in enumerate(batch.column(column)):
            held.append(split_words(text.as_py()))
            size += sum(map(len, held[-1]))
            if size > BATCH_BYTES or k == batch.num_rows - 1:
                yield batch.slice(first, k + 1 - first), held
                first, held, size = k + 1, [], 0


def _grams(data: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and whether it counts: the space before the first word is given."""
    wide, ends = data.astype(np.int64), np.append(starts[1:], len(data))
    gram = wide.copy()
    for k in range(1, order):
        gram[k:] |= wide[:-k] << 8 * k
    for age in range(order - 1):  # bytes so near to a text's beginning lack the others
        place = starts[starts + age < ends] + age
        gram[place] |= sum(NONE << 8 * k for k in range(age + 1, order))
    counts = np.ones(len(data), bool)
    counts[starts] = False
    return gram, counts


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts of all words and byte n-grams of the column ``text``: word or gram, and n.

    The empty word counts the texts. A gram holds its bytes from the highest to the lowest; where a
    text begins, ``NONE`` stands for what is missing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _batches(batches, 0):
            words = Counter()
            for t in texts:
                words.update(t)
            words[b""] = len(texts)
            gram, counts = _grams(*_readable(texts), order)
            gram, n = np.unique(gram[counts], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()),
                                              pa.array(list(words.values()), pa.int64())], ["word", "gram", "n"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(gram), pa.binary()), pa.array(gram), pa.array(n, pa.int64())],
                                             ["word", "gram", "n"])

    return texts.select("text").mapInArrow(count, COUNT_SCHEMA).groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _back_off(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Witten-Bell probability of a byte seen ``n`` times after a context; that of the shorter one if it is new."""
    return np.where(total > 0, (n + kinds * lower) / np.maximum(total + kinds, 1), lower)


def pair_probabilities(grams: DataFrame) -> np.ndarray:
    """Probability of each byte (column) after each single byte (row)."""
    pairs = grams.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 << 16)
    n[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    n = n.reshape(256, 256)
    single = n.sum(axis=0)
    lower = _back_off(single, single.sum(), (single > 0).sum(), np.full(256, 1 / 256))
    return _back_off(n, n.sum(axis=1, keepdims=True), (n > 0).sum(axis=1, keepdims=True), lower)


def _last_bytes(gram: Column, size: int) -> Column:
    """The last ``size`` bytes of n-grams, after a 1 that marks where they begin."""
    return gram.bitwiseAND(F.lit((1 << 8 * size) - 1)).bitwiseOR(F.lit(1 << 8 * size))


def _suffixes(gram: Column, sizes: range) -> Column:
    """Array of the last bytes in each of ``sizes``; those that reach back beyond the text's beginning are left out."""
    return F.array_compact(F.array(*[
        F.when(F.shiftright(gram, 8 * (size - 1)).bitwiseAND(F.lit(0xFF)) != NONE, _last_bytes(gram, size)) for size in sizes]))


def weigh_arcs(grams: DataFrame, pairs: np.ndarray, order: int = ORDER) -> DataFrame:
    """Arcs of the automaton: gram (context and byte, after a 1), n, weight and back_off.

    ``weight`` is the log10 probability of the byte after its context, ``back_off`` the price of the context's
    failure arc. Single-byte contexts have an arc for every byte, from ``pairs``. Each size needs only its own counts
    and the next smaller one's weights; at most 256 arcs share a key.
    """
    spark = grams.sparkSession
    counts = grams.select("n", F.explode(_suffixes(F.col("gram"), range(3, order + 1))).alias("gram")).groupBy("gram").agg(F.sum("n").alias("n"))
    of_context = Window.partitionBy(F.shiftright("gram", 8))
    counts = materialize(counts.withColumns({"total": F.sum("n").over(of_context), "kinds": F.count("n").over(of_context)}), "arc-counts")
    smaller = spark.createDataFrame(pa.table({"gram": np.arange(1 << 16, 2 << 16), "p": pairs.ravel()}))
    arcs = smaller.select("gram", F.lit(None).cast("long").alias("n"), F.log10("p").alias("weight"), F.lit(0.0).alias("back_off"))
    for size in range(3, order + 1):
        lower = smaller.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
        own = counts.where(F.col("gram").between(1 << 8 * size, (2 << 8 * size) - 1)).withColumn("suffix", _last_bytes(F.col("gram"), size - 1))
        both = F.col("total") + F.col("kinds")
        smaller = materialize(own.join(lower, "suffix").select(
            "gram", "n", ((F.col("n") + F.col("kinds") * F.col("lower")) / both).alias("p"), F.log10(F.col("kinds") / both).alias("back_off")), "arcs")
        arcs = arcs.unionByName(smaller.select("gram", "n", F.log10("p").alias("weight"), "back_off"))
    return arcs


def _most_frequent(arcs: DataFrame, most: int) -> tuple[pa.Table, bool]:
    """Arcs seen at least as often as the lowest power of two that leaves at most ``most``, and whether these are all.

    Arcs of single-byte contexts come in addition. An arc is never rarer than one from a longer context.
    """
    power = F.floor(F.log2("n"))
    sizes = arcs.where("n is not null").groupBy(power.alias("power")).count().toPandas().sort_values("power", ascending=False)
    fit = sizes["power"][sizes["count"].cumsum() <= most]
    held = arcs.where(F.col("n").isNull() | (power >= int(fit.min()) if len(fit) else F.lit(False)))
    return held.select("gram", F.coalesce("n", F.lit(0)).alias("n"), "weight", "back_off").toArrow(), len(fit) == len(sizes)


def build_automaton(arcs: pa.Table, order: int = ORDER) -> dict:
    """Arrays of the automaton: for each arc its key (state and byte), target, weight and size; for each state its failure arc.

    The first 256 states are the single bytes; the others are numbered by how often they were met in training.
    """
    gram, n, weight, back_off = (arcs[c].to_numpy() for c in ("gram", "n", "weight", "back_off"))
    contexts, first, state = np.unique(gram >> 8, return_index=True, return_inverse=True)  # shorter ones first
    uses = np.bincount(state, n)
    uses[:256] = np.inf
    by_use = np.argsort(-uses, kind="stable")
    number = np.empty(len(by_use), np.int32)
    number[by_use] = np.arange(len(by_use))

    def longest(strings: np.ndarray, least: int) -> np.ndarray:
        """The longest context that ends each string; with ``least`` 2 it must be shorter than the string."""
        found = np.zeros(len(strings), np.int32)
        for size in range(1, order):
            suffix = strings & (1 << 8 * size) - 1 | 1 << 8 * size
            place = np.minimum(np.searchsorted(contexts, suffix), len(contexts) - 1)
            known = (strings >> 8 * size >= least) & (contexts[place] == suffix)
            found[known] = number[place[known]]
        return found

    size = sum((gram >> 8 * k > 0).astype(np.int8) for k in range(1, order + 1))
    return {"keys": number[state].astype(np.int64) << 8 | gram & 255, "target": longest(gram, 1), "weight": weight, "size": size,
            "failure": longest(contexts, 2)[by_use], "price": back_off[first][by_use]}


def _find_arcs(automaton: dict, keys: np.ndarray) -> np.ndarray:
    """Numbers of the arcs with these keys; -1 for one that the automaton lacks."""
    if "index" not in automaton:
        near = np.full(NEAR_STATES << 8, -1, np.int32)
        own = np.flatnonzero(automaton["keys"] < len(near))
        near[automaton["keys"][own]] = own
        automaton |= {"near": near, "index": pd.Index(automaton["keys"])}
    near = automaton["near"]
    arc = near[np.minimum(keys, len(near) - 1)]
    far = np.flatnonzero(keys >= len(near))
    arc[far] = automaton["index"].get_indexer(keys[far])
    return arc


def traverse(automaton: dict, data: np.ndarray, starts: np.ndarray, complete: bool, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each text in ``data`` and the places of bytes that are left out of it.

    Texts begin at ``starts``; the first byte is given. Where not all arcs are held, a byte is left out unless it has an
    arc from the longest context that can be. A part of a long text is read from a few bytes before it, which are all
    that its first state depends on.
    """
    target, weight, size, failure, price = (automaton[k] for k in ("target", "weight", "size", "failure", "price"))
    ends = np.append(starts[1:], len(data))
    parts = -(-(ends - starts - 1) // LANE)
    text = np.repeat(np.arange(len(starts)), parts)
    begin = starts[text] + 1 + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
    at = np.maximum(starts[text], begin - order + 1)
    length = np.minimum(begin + LANE, ends[text]) - at - 1
    longest_first = np.argsort(-length, kind="stable")
    text, begin, at, length = (x[longest_first] for x in (text, begin, at, length))

    state, total, left_out = data[at].astype(np.int64), np.zeros(len(text)), []
    for step in range(1, int(length.max(initial=0)) + 1):
        n = np.searchsorted(-length, -step, "right")
        place = at[:n] + step
        byte, here, cost = data[place].astype(np.int64), state[:n], np.zeros(n)
        arc = _find_arcs(automaton, here << 8 | byte)
        failed = np.flatnonzero(arc < 0)
        while len(failed):
            cost[failed] += price[here[failed]]
            here[failed] = failure[here[failed]]
            arc[failed] = _find_arcs(automaton, here[failed] << 8 | byte[failed])
            failed = failed[arc[failed] < 0]
        state[:n] = target[arc]
        counts = place >= begin[:n]
        if not complete:
            known = size[arc] == np.minimum(place - starts[text[:n]] + 1, order)
            left_out.append(place[counts & ~known])
            counts &= known
        total[:n] += np.where(counts, cost + weight[arc], 0)
    return np.bincount(text, total, len(starts)), np.sort(np.concatenate(left_out)) if left_out else np.zeros(0, np.int64)


def look_up(grams: DataFrame, arcs: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` and its ``weight`` for every distinct n-gram of ``grams``, by the arcs in the table."""
    asked = grams.select("gram").distinct().select("gram", F.explode(_suffixes(F.col("gram"), range(2, order + 1))).alias("key"))
    prices = arcs.where("n is not null").groupBy(F.shiftright("gram", 8).alias("context")).agg(F.first("back_off").alias("price"))
    steps = (asked.withColumn("context", F.shiftright("key", 8)).join(arcs.select(F.col("gram").alias("key"), "weight"), "key", "left")
             .join(prices, "context", "left"))
    # Longer n-grams have greater keys. The longest known one counts; every longer context that is known was left by its failure arc.
    taken = F.max(F.when(F.col("weight").isNotNull(), F.struct("key", "weight")))
    steps = steps.groupBy("gram").agg(taken.alias("taken"), F.collect_list(F.struct("key", F.coalesce("price", F.lit(0.0)).alias("price"))).alias("all"))
    left = F.filter("all", lambda x: x["key"] > F.col("taken.key"))
    return steps.select("gram", F.aggregate(left, F.col("taken.weight"), lambda sum_, x: sum_ + x["price"]).alias("weight"))


def score_texts(docs: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Log10 probability of each text of ``docs`` (``doc_id``, ``text``) under the model of ``counts``.

    ``counts`` comes from ``count_ngrams``. A null text has no words; its end is still scored.
    Returns one row per row of ``docs``: doc_id, n_tokens (words and the end), n_known (those in the training texts), train_tokens,
    base_score (word model with 0.1 added to each count) and score (the n-gram model's).
    """
    spark = docs.sparkSession
    words = counts.where("word is not null").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.orderBy(F.desc("n")).limit(RESIDENT_WORDS).toArrow()
    grams = counts.where("gram is not null").select("gram", "n")
    pairs = pair_probabilities(grams)
    arcs = weigh_arcs(grams, pairs, order)
    held, complete = _most_frequent(arcs, RESIDENT_ARCS)
    shared = spark.sparkContext.broadcast((dict(zip(frequent["word"].to_pylist(), np.log10(frequent["n"].to_numpy() + 0.1).tolist())),
                                           build_automaton(held, order)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resident, automaton = shared.value
        for batch, texts in _batches(batches, 1):
            logs, known, others = [], [], []
            for words in texts:
                words = [*words, b""]
                found = list(map(resident.get, words))
                missing = [w for w, x in zip(words, found) if x is None]
                found = [x for x in found if x is not None]
                logs.append(sum(found))
                known.append(len(found))
                others.append(missing)
            data, starts = _readable(texts)
            total, left_out = traverse(automaton, data, starts, complete, order)
            rare = _grams(data, starts, order)[0][left_out] if len(left_out) else left_out
            ends = np.searchsorted(left_out, np.append(starts[1:], len(data)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) + 1 for t in texts], pa.int64()), pa.array(logs, pa.float64()), pa.array(known, pa.int64()),
                 pa.array(total), pa.array(others, pa.list_(pa.binary())),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(rare, pa.int64()))],
                ["doc_id", "n_tokens", "resident_log", "resident_known", "score", "others", "grams"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORE_SCHEMA)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    found = (scored.select("row", F.explode("others").alias("word")).join(words, "word", "left").groupBy("row")
             .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("other_log"), F.count("n").alias("other_known")))
    if not complete:
        rare = scored.select("row", F.explode("grams").alias("gram"))
        rare = rare.join(look_up(rare, arcs, order), "gram").groupBy("row").agg(F.sum("weight").alias("rare_log"))
        scored = scored.join(rare, "row", "left").withColumn("score", F.col("score") + F.coalesce("rare_log", F.lit(0.0)))
    none_seen = float(np.log10(total + 0.1 * (distinct + 1)))
    return (scored.join(found, "row", "left")
            .select("doc_id", "n_tokens", (F.col("resident_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("resident_log") + F.coalesce("other_log", F.lit(0.0)) - F.col("n_tokens") * none_seen).alias("base_score"),
                    "score"))
