"""Periodic runs, spelling variants and quality scores against brute force and held-out texts. All texts are made up."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvlake.llm import periodic_runs, quality, spelling

LONG = "so it goes on and on " * 3000
ODD = [(1, None), (2, ""), (3, "  \n\t"), (4, "one"), (5, "one"), (5, "one"), (None, "one  "), (None, None), (6, LONG), (7, "日本語 ÉCOLE\0 x")]


def docs(spark, rows):
    clash = {"runs": F.lit("clash"), "word": F.lit(1), "label": F.lit(None).cast("int"), "size": F.lit(2)}
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(clash)


def all_runs(words, least=12):
    """Every lag tried at every place."""
    best = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j - i >= lag and j + lag - i >= least:
                best.setdefault((i, j + lag - i), lag)
            i = max(j, i + 1)
    return sorted((start, length, lag) for (start, length), lag in best.items())


def with_periods(rng):
    """A short text over few words, with some passages that repeat, often inside one another."""
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(150))]
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words) + 1)
        part = words[at:at + rng.randrange(1, 90)] or [rng.randrange(9)] * rng.randrange(1, 50)
        words[at:at] = part * rng.randrange(1, 4) + part[:rng.randrange(len(part) + 1)]
    return words[:600]


def test_runs_of_many_texts_match_brute_force():
    rng = random.Random(5)
    for _ in range(25):
        texts = [with_periods(rng) for _ in range(8)]
        got = periodic_runs.find_runs([np.array(t, np.int64) for t in texts])
        for k, text in enumerate(texts):
            assert sorted(map(tuple, got[got[:, 0] == k][:, 1:].tolist())) == all_runs(text)


def test_runs_and_collapsed_text_of_documents(spark):
    text = "see  the\ncat sat down " + "the cat sat down " * 3 + "the end"
    got = periodic_runs.periodic_runs(docs(spark, [(1, text), *ODD])).collect()
    assert len(got) == len(ODD) + 1 and {r.size for r in got} == {2}
    first = next(r for r in got if r.doc_id == 1 and r.text)
    assert [tuple(r) for r in first.runs] == [(1, 17, 4)] and first.n_words == 19
    assert first.collapsed == "see the cat sat down end"
    long = next(r for r in got if r.doc_id == 6)
    assert [tuple(r) for r in long.runs] == [(0, 18000, 6)] and long.collapsed == "so it goes on and on"
    assert {(r.n_words, len(r.runs), r.collapsed) for r in got if not (r.text or "").strip()} == {(0, 0, "")}
    assert periodic_runs.periodic_runs(docs(spark, [])).count() == 0


def test_a_long_text_of_equal_words_does_not_take_quadratic_time():
    words = np.r_[np.zeros(60_000, np.int64), 1, np.zeros(60_000, np.int64), 1]
    assert periodic_runs.find_runs([words]).tolist() == [[0, 0, 60_000, 1], [0, 0, 120_002, 60_001], [0, 60_001, 60_000, 1]]


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)):] == b[i + 1:]


@pytest.mark.parametrize("shortest", [1, 4])
def test_spelling_variants_match_brute_force(spark, shortest, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)  # many portions, even of one list
    rng = random.Random(shortest)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randrange(1, 8))) for _ in range(500)]
    words += [w for w in words[:60] for _ in range(rng.choice([3, 30, 300]))]
    words += ["bbabbabbb"] * 2 + ["bbabbabba"] * 25 + ["bbabaabba"] * 300  # a form that has a form of its own
    rng.shuffle(words)
    texts = [" ".join(w.upper() if w.isascii() else w for w in words[i::40]) for i in range(40)]
    n = {w: k for w, k in Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", t.replace("A", "a").replace("B", "b"))).items()
         if len(w) >= shortest and k >= 2}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 10 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.spelling_variants(docs(spark, list(enumerate(texts)) + ODD[:3]), shortest).collect()
    want = {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == want and len(got) == len(want)
    assert root("bbabbabbb") == "bbabaabba"


def test_spelling_of_a_table_without_words(spark):
    assert spelling.spelling_variants(docs(spark, ODD[:3])).count() == 0 == spelling.spelling_variants(docs(spark, [])).count()


def page(rng, good):
    """Made-up prose, or a menu of links."""
    words = ["".join(rng.choice("aeiotnsr") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(30, 200))]
    return (" " if good else " | ").join(words) + ("." if good else " |")


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, page(rng, i % 5 > 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)] + [(None, 1), (3, None), (9999, 0)], "doc_id long, label int")
    model = quality.learn_quality(docs(spark, rows), labels, per_label=60)
    assert len(model.votes) <= 120 and abs(model.usual - 0.8) < 0.02
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs(spark, rows), model).where("doc_id >= 200").collect()}
    assert all((scores[i] >= 0.7) == (i % 5 > 0) for i in range(200, 400))


def test_quality_of_odd_rows_and_without_labels(spark):
    labels = spark.createDataFrame([(4, 1), (5, 1), (6, 0)], "doc_id long, label int")
    model = quality.learn_quality(docs(spark, ODD), labels)
    got = quality.score_quality(docs(spark, ODD), model).collect()
    assert len(got) == len(ODD) and all(0 <= r.quality_score <= 1 for r in got)
    assert {r.quality_score for r in got if not (r.text or "").strip()} == {model.usual}
    unknown = quality.learn_quality(docs(spark, ODD), labels.where("label > 1"))
    assert {r.quality_score for r in quality.score_quality(docs(spark, ODD), unknown).collect()} == {0.5}
    assert quality.score_quality(docs(spark, []), model).count() == 0


def test_long_list_of_words_is_compared_in_bounded_memory():
    # Made-up endings of words that all begin alike, so that they stand in one list.
    letters = "abcdefghijklmnopqrst"
    rng = random.Random(5)
    tails = sorted({"".join(rng.choices(letters, k=rng.randrange(4, 8))) for _ in range(20_000)})
    tracemalloc.start()
    i, j = spelling.near_pairs(tails, np.zeros(len(tails), np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
    place = {t: k for k, t in enumerate(tails)}
    near = set()
    for t, k in place.items():
        for at in range(len(t) + 1):
            others = [t[:at] + t[at + 1:]] + [t[:at] + c + t[at:] for c in letters] + [t[:at] + c + t[at + 1:] for c in letters]
            near |= {(min(k, place[o]), max(k, place[o])) for o in others if place.get(o, k) != k}
    assert set(zip(i.tolist(), j.tolist())) == near
