"""Languages of texts and of the spans inside them.

The script of a word narrows the languages it can belong to. Character trigrams score the word
under each of them, and a Viterbi pass over the words, with a penalty for every switch, labels
spans. The language with the most letters is that of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TRAINING_DOCS = 3000  # labelled documents that the model is learned from, at most about so many
ALPHABET = 64  # letters told apart, with one sign for a word's edge and one for all others
SWITCH_PENALTY = 12.0
NO_CANDIDATE = -40.0
BATCH_CHARS = 4 << 20

# First code points of ranges of one script each; a script's letters up to the next range.
SCRIPT_STARTS = [0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0980, 0x0A00, 0x0E00, 0x0E80, 0x10A0,
                 0x1100, 0x1200, 0x1E00, 0x1F00, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xF900]
SCRIPTS = ["latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "devanagari", "bengali", "indic", "thai",
           "lao", "georgian", "hangul", "ethiopic", "latin", "greek", "kana", "han", "han", "other", "hangul", "han"]


@dataclass
class LanguageModel:
    languages: list[str]
    letters: np.ndarray  # sign of each code point: 0 for no letter
    trigrams: np.ndarray  # log probability of a letter after two others, by language
    scripts: np.ndarray  # by range of SCRIPT_STARTS and language: whether the language uses the script


def _letter_table(alphabet: list[str]) -> np.ndarray:
    lower = [chr(c).lower() for c in range(0x110000)]
    sign = {c: k + 1 for k, c in enumerate(alphabet)}
    return np.array([sign.get(x, ALPHABET - 1) if x[0].isalpha() else 0 for x in lower], np.uint8)


def learn_languages(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``), of which a share chosen by a hash is read.

    About ``training_docs`` texts are read, equally many of each language as far as there are. Rows without
    a text or a language teach nothing; if there are no others, no language is known and all texts get ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0x110000, np.uint8), np.zeros((0, ALPHABET ** 3), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    every = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max(1, n * len(sizes) // training_docs))])
    words = (labelled.where(F.pmod(F.xxhash64("doc_id", "text"), every[F.col("lang")]) == 0)
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").count().toPandas())
    languages = sorted(words["lang"].unique())
    n = words["count"].to_numpy()
    letters = np.frombuffer("".join(words["word"]).encode("utf-32-le"), "<u4")
    size = words["word"].str.len().to_numpy()
    codes, uses = np.unique(letters, return_counts=True)
    letter_table = _letter_table([chr(c) for c in codes[np.argsort(-uses, kind="stable")][:ALPHABET - 2]])

    index = np.array([languages.index(x) for x in words["lang"]], np.int64)
    counts = np.zeros((len(languages), ALPHABET ** 3), np.float64)
    text = np.frombuffer(("\n" + "\n".join(words["word"]) + "\n").encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(words)), size + 1)
    np.add.at(counts, (index[owner], _trigrams(letter_table[text])[1:]), n[owner])
    given_two = counts.reshape(len(languages), -1, ALPHABET)
    share = np.log((given_two + 0.05) / (given_two.sum(axis=2, keepdims=True) + 0.05 * ALPHABET))

    names = np.array(SCRIPTS)[np.searchsorted(SCRIPT_STARTS, letters, "right") - 1]
    used = np.zeros((len(SCRIPTS), len(languages)), bool)
    for k in range(len(languages)):
        mine = np.repeat(index == k, size)
        for script in set(SCRIPTS):
            used[[s == script for s in SCRIPTS], k] = np.mean(names[mine] == script) > 0.01
    return LanguageModel(languages, letter_table, share.reshape(len(languages), -1).astype(np.float32), used)


def _trigrams(signs: np.ndarray) -> np.ndarray:
    """Number of the trigram that ends at each sign; before the first stand word edges."""
    s = np.concatenate([[0, 0], signs.astype(np.int32)])
    # What lies before a word's edge does not count for the word that follows.
    before = np.where(s[1:-1] == 0, 0, s[:-2])
    return (before * ALPHABET + s[1:-1]) * ALPHABET + s[2:]


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores`` has a row for each word, text by text, ``sizes`` the words of each text. All texts
    advance together, a word at a time; the longest come first, so those still running are a prefix.
    """
    order = np.argsort(-sizes, kind="stable")
    first, steps = (np.cumsum(sizes) - sizes)[order], int(sizes.max(initial=0))
    running = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(steps), "right")
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    came_from = np.empty(scores.shape, np.int8)
    stay = np.arange(scores.shape[1], dtype=np.int8)
    for t, n in enumerate(running.tolist()):
        at, now = first[:n] + t, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        came_from[at] = np.where(now >= switched, stay, best[:, None])
        total[:n] = np.maximum(now, switched) + scores[at]
    labels = np.empty(len(scores), np.int8)
    label = total.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = running[t]
        at = first[:n] + t
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple[str, float, list[dict]]]:
    """Language, its share of the letters, and labelled spans (start, end, lang) of each text."""
    sizes = np.array([len(t) + 1 for t in texts])
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    signs = model.letters[codes]
    letter = signs > 0
    edge = np.diff(letter.astype(np.int8), prepend=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(start) or not model.languages:
        return [(UNKNOWN, 0.0, [])] * len(texts)

    trigram = _trigrams(signs)
    scores = np.empty((len(start), len(model.languages)), np.float32)
    inside = np.stack([start, end + 1], axis=1).ravel()  # the edge after a word counts for it
    inside = inside[:-1] if inside[-1] >= len(codes) else inside
    for k, table in enumerate(model.trigrams):
        scores[:, k] = np.add.reduceat(table[trigram], inside)[::2]
    possible = model.scripts[np.searchsorted(SCRIPT_STARTS, codes[start], "right") - 1]
    scores += NO_CANDIDATE * (~possible & possible.any(axis=1, keepdims=True))

    text_end = np.cumsum(sizes)
    owner = np.searchsorted(text_end, start, "right")
    labels = best_path(scores, np.bincount(owner, minlength=len(texts)), penalty)
    letters = np.zeros((len(texts), len(model.languages)), np.int64)
    np.add.at(letters, (owner, labels), end - start)

    new = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(owner, prepend=-1))
    last = np.append(new[1:], len(labels)) - 1
    base = text_end - sizes
    spans: list[list[dict]] = [[] for _ in texts]
    for o, a, b, k in zip(*(x.tolist() for x in (owner[new], start[new] - base[owner[new]], end[last] - base[owner[last]], labels[new]))):
        spans[o].append({"start": a, "end": b, "lang": model.languages[k]})
    main, total = letters.argmax(axis=1), letters.sum(axis=1)
    return [(model.languages[main[i]], letters[i, main[i]] / total[i], spans[i]) if total[i] else (UNKNOWN, 0.0, [])
            for i in range(len(texts))]


def detect_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with the language of each whole ``text``.

    Adds lang_pred (``und`` for a text that is null or has no letter), lang_score (the share of
    letters in spans of that language) and lang_spans (array of start, end and lang).
    """
    parts = docs.sparkSession.sparkContext.broadcast((model.languages, model.letters, model.trigrams, model.scripts))

    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = LanguageModel(*parts.value)
        for column in texts:
            out, held, chars = [], [], 0
            for text in column:
                held.append(text.as_py() or "")
                chars += len(held[-1])
                if chars > BATCH_CHARS:
                    out += label_texts(held, known, penalty)
                    held, chars = [], 0
            out += label_texts(held, known, penalty) if held else []
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in out], pa.string()), pa.array([float(x[1]) for x in out], pa.float64()),
                 pa.array([x[2] for x in out], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))],
                ["lang", "score", "spans"])

    found = F.arrow_udf(label, "lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    found = found.asNondeterministic()  # else a filter on the language would label every text a second time
    return (docs.withColumn("_found", found("text"))
            .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score"), "lang_spans": F.col("_found.spans")})
            .drop("_found"))
