"""License notices found by an exact set-similarity join of runs of words with notice templates.

A run of words, which may cross line breaks, matches a template when it holds at least a given share
of the template's words and is not much longer than the template. Words are ordered by how rarely the
corpus uses them; a match must then hold one of the template's first few (rarest) words, so only the
surroundings of such a word are compared. Lengths and the places of the shared word rule out further
pairs before the exact comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.llm.common import SEPARATORS, cut_lineage, lower_ascii

# Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual one-line notices and their labels.
TEMPLATES = [
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("apache", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "to the extent possible under law the author has waived all copyright"),
]

# Words that tell a notice from the like notice of another licence; a match holds those of its template.
NAMES = {"apache", "gnu", "mit", "mozilla", "nc", "nd", "sa"}


def _phrase_starts(words: Column, phrases: dict[str, str]) -> Column:
    """Array of (start, label) of every place where a phrase stands in ``words``."""
    def starts_of(phrase: str, label: str) -> Column:
        def stands_at(i: Column) -> Column:
            here = F.lit(True)
            for k, word in enumerate(phrase.split()):
                here = here & F.coalesce(F.try_element_at(words, i + k) == word, F.lit(False))
            return here

        return F.transform(F.filter(F.sequence(F.lit(1), F.size(words)), stands_at),
                           lambda i: F.struct((i - 1).cast("long").alias("start"), F.lit(label).alias("label")))

    return F.concat(*[starts_of(*x) for x in phrases.items()])


def _share(threshold: float, words: list[str]) -> int:
    """Words that a run must have in common with a template of these words."""
    return math.ceil(threshold * len(words) - 1e-9)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the licences that it names.

    Phrases count wherever their words stand consecutively. A template's label is added when at
    least ``threshold`` of its distinct words stand in a run of words that is at most 1 / ``threshold``
    times as long as the template, among them those of ``NAMES`` that the template has. A null text has no words.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (smallest and
    largest start of one, from 0, else null), base_labels, labels (sorted, comma-joined; empty for
    none), score (1 with a phrase, else the largest share of a matching template, else 0).
    """
    spark = docs.sparkSession
    needed = [(k, label, sorted(set(t.split()))) for k, (label, t) in enumerate(templates)]
    known = sorted({w for _, _, ws in needed for w in ws})
    vocabulary = F.array(*map(F.lit, known))
    spans = [math.floor(len(t.split()) / threshold + 1e-9) for _, t in templates]

    may_name = F.lit(False)
    for phrase in phrases:
        here = F.lit(True)
        for w in phrase.split():
            here = here & F.contains(F.col("text"), F.lit(w))
        may_name = may_name | here
    # A run can only match where the whole document holds that share of the template's words.
    may_match = F.lit(False)
    for _, _, ws in needed:
        shared = F.size(F.array_intersect("used", F.array(*map(F.lit, ws))))
        here = shared >= _share(threshold, ws)
        for w in NAMES.intersection(ws):
            here = here & F.array_contains("used", w)
        may_match = may_match | here
    # The places of template words; all others only take up room in a run.
    spots = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x["word"].isin(known))
    scanned = (docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
               .withColumn("words", F.array_remove(F.split("text", SEPARATORS), ""))
               .withColumn("used", F.array_intersect("words", vocabulary))
               .select("doc_id", F.size("words").cast("long").alias("n_words"), "used",
                       F.when(may_name & (F.size("words") > 0), _phrase_starts(F.col("words"), phrases))
                       .otherwise(F.array().cast("array<struct<start:bigint,label:string>>")).alias("base"),
                       F.when(may_match, spots).alias("spots")))
    scanned = cut_lineage(scanned.withColumn("row", F.monotonically_increasing_id()))

    # The order of words: rarest in the corpus first; it has one row per template word.
    uses = scanned.select(F.explode("used").alias("word")).groupBy("word").count()
    uses = {r["word"]: r["count"] for r in uses.collect()}
    prefixes = []
    for k, label, ws in needed:
        ws = sorted(ws, key=lambda w: (uses.get(w, 0), w))
        share = _share(threshold, ws)
        names = sorted(NAMES.intersection(ws))
        prefixes += [(k, label, ws, names, share, spans[k], w, i) for i, w in enumerate(ws[:len(ws) - share + 1])]
    index = spark.createDataFrame(prefixes, "template int, label string, t_words array<string>, names array<string>, share int, span int, "
                                            "word string, place int")

    # Around each rare word, all template words that a run with it can reach.
    rare, reach = sorted({p[6] for p in prefixes}), max(spans, default=1)
    around = F.transform("spots", lambda x, i: F.struct(
        x["at"].alias("at"), x["word"].alias("word"),
        F.when(x["word"].isin(rare), F.slice("spots", F.greatest(i - reach + 2, F.lit(1)), 2 * reach - 1)).alias("near")))
    probes = (scanned.where("spots is not null").select("row", F.explode(F.filter(around, lambda x: x["near"].isNotNull())).alias("x"))
              .select("row", "x.*"))
    left = F.size("t_words") - F.col("place")  # template words from the shared one on
    near = F.filter("near", lambda x: (F.abs(x["at"] - F.col("at")) < F.col("span")) & F.array_contains("t_words", x["word"]))

    def words_from(start: Column) -> Column:
        run = F.filter("near", lambda x: (x["at"] >= start["at"]) & (x["at"] < start["at"] + F.col("span")))
        words = F.transform(run, lambda x: x["word"])
        return F.when(F.size(F.array_except("names", words)) == 0, F.size(F.array_distinct(words))).otherwise(0)

    matches = (probes.join(F.broadcast(index), "word").where(left >= F.col("share"))
               .withColumn("near", near).where(F.size(F.array_distinct("near.word")) >= F.col("share"))
               .withColumn("shared", F.array_max(F.transform("near", words_from)))
               .where("shared >= share")
               .groupBy("row").agg(F.collect_set("label").alias("found"),
                                   F.max(F.col("shared") / F.size("t_words")).alias("best")))
    start, label = F.col("base.start"), F.array_distinct("base.label")
    return (scanned.join(matches, "row", "left")
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
                    F.array_join(F.array_sort(label), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(label, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
                    F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
