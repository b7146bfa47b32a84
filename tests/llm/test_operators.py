"""Corpus operators against brute force, exact round trips and held-out texts. All texts are made up."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pvlake.llm import (decontamination, exact_dedup, language_id, license_scan, line_dedup, lm_scoring, near_duplicates, packing,
                        sharding, warc)
from pvlake.llm.common import words_of
from pyspark.sql import functions as F

LONG = "so it goes on and on " * 3000
ODD = [(1, None), (2, ""), (3, "  \n\t"), (4, "one"), (5, "one"), (5, "one"), (None, "one  "), (None, None), (6, LONG), (7, "日本語 ÉCOLE\0 x")]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"hash": F.lit("clash"), "size": F.lit(None).cast("int")})


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(rng, text, edits):
    for _ in range(edits):
        i, c = rng.randrange(len(text) + 1), rng.choice("abc")
        text = rng.choice([text[:i] + c + text[i:], text[:i] + text[i + 1:], text[:i] + c + text[i + 1:]])
    return text


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_and_empty_tables_keep_every_row(spark, rows):
    table, tokenizer = docs(spark, rows), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language_id.learn_languages(docs(spark, [(1, "the cat and the dog"), (2, "le chat et le chien")]).withColumn(
        "lang", F.when(F.col("doc_id") == 1, "en").otherwise("fr")))
    items = spark.createDataFrame([(1, "on and on"), (None, None)], "item_id long, text string")
    assert exact_dedup.exact_duplicates(table).count() == len(rows)
    assert near_duplicates.near_duplicates(table).count() == len(rows)
    assert line_dedup.dedup_lines(table).count() == len(rows)
    assert license_scan.scan_licenses(table).count() == len(rows)
    assert language_id.detect_languages(table, model).count() == len(rows)
    assert decontamination.find_passages(decontamination.build_index(table), items).count() == len(rows)
    assert lm_scoring.score_texts(table, lm_scoring.count_ngrams(table)).count() == len(rows)
    assert sharding.shard_records(table, 3, F.lit(16), F.col("text"), F.col("doc_id")).count() == len(rows)
    assert packing.pack_documents(table, tokenizer).where("piece = 0").count() == len(rows)


def test_exact_copies_keep_the_longest_then_the_smallest_id(spark):
    got = exact_dedup.exact_duplicates(docs(spark, [(3, "a b"), (2, "ab"), (1, "a\nb"), (9, "AB")])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(3, 1, 3, False), (2, 1, 3, False), (1, 1, 3, True), (9, 9, 1, True)}


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randrange(300) if i % 3 else "hot") for i in range(3000)]
    got = sharding.shard_records(docs(spark, rows), 7, F.octet_length("text") + 16, F.col("text"), F.col("doc_id")).toPandas()
    sizes = got.assign(n=got["text"].str.len() + 16).groupby("shard")["n"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 1400
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_repeated_rows_are_spread_over_all_shards(spark):
    got = sharding.shard_records(docs(spark, [(7, "same")] * 2000), 40, F.octet_length("text") + 16, F.col("text"), F.col("doc_id"))
    assert {r["count"] for r in got.groupBy("shard").count().collect()} == {50} and got.select("shard", "slot").distinct().count() == 2000


def test_edit_distance_and_shared_keys():
    rng = random.Random(2)
    for _ in range(5000):
        a, k = "".join(rng.choice("abc") for _ in range(rng.randrange(14))), rng.randrange(4)
        b = changed(rng, a, rng.randrange(5))
        near = edit_distance(a, b) <= k
        assert line_dedup.within_edits(a, b, k) == near
        if near and min(len(a), len(b)) > k:
            assert set(line_dedup.entries(a, k)) & set(line_dedup.entries(b, k))


def test_long_lines_need_few_keys():
    line = "".join(random.Random(6).choices("abcdefgh ", k=62))
    assert [len(line_dedup.entries(line[:n], 2)) for n in (60, 61, 62)] == [9, 8, 5]


@pytest.mark.parametrize("crowd", [5000, 4])
def test_lines_near_an_earlier_one_go(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "GROUP_LINES", crowd)
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(50)) for _ in range(8)]
    rows = [(i, "\n".join(changed(rng, rng.choice(base), rng.randrange(4)) for _ in range(4))) for i in range(25)]
    earlier, expected = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            if all(edit_distance(line, x) > 2 for x in earlier):
                kept.append(line)
            earlier.append(line)
        expected[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs(spark, rows)).collect()} == expected


def test_short_lines_go_too(spark):
    rng = random.Random(4)
    lines = [[changed(rng, "abcabcabcabcabcabcabcabc"[:rng.choice([1, 2, 3, 6, 12, 19, 20, 21])], rng.randrange(4)) for _ in range(6)] for _ in range(40)]
    rows = [(i, "\n".join([*x, " "])) for i, x in enumerate(lines)]
    earlier, expected = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            near = [x for x in earlier if edit_distance(line, x) <= (2 if min(len(line), len(x)) >= 20 else 1) and min(len(line), len(x)) > 2]
            if not line.strip() or line not in earlier and not near:
                kept.append(line)
            earlier.append(line)
        expected[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs(spark, rows)).collect()} == expected


def test_lines_keep_their_order_where_many_go(spark):
    lines = [f"line number {i % 60} of a made-up text with {'x' * (i % 60)}" for i in range(3000)]
    text = "\n".join(["", *lines, "", "the end of it", ""])
    got = line_dedup.dedup_lines(docs(spark, [(1, text)])).first()
    kept = got.text.split("\n")
    assert got.n_lines == 3004 and got.n_repeated + got.n_near + len(kept) == 3004 and got.n_repeated + got.n_near >= 2940
    assert kept[0] == kept[-1] == "" and kept[-2] == "the end of it" and kept[1:-3] == [x for x in dict.fromkeys(lines) if x in kept]


@pytest.mark.parametrize("crowd", [5000, 2])
def test_documents_are_shuffled_once_to_remove_lines(spark, monkeypatch, capsys, crowd):
    monkeypatch.setattr(line_dedup, "GROUP_LINES", crowd)
    lines = ["a made-up line that others repeat", "a made-up line that others repeat!", "a made-up line that others repeat?"]
    got = line_dedup.dedup_lines(docs(spark, [(i, f"{i}\n{line}") for i, line in enumerate(lines * 2)]))
    assert sorted(r.text for r in got.collect()) == ["0\na made-up line that others repeat", "1", "2", "3", "4", "5"]
    got.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    moved = [x for x in plan.split("\n") if "Exchange hashpartitioning(_doc" in x]
    assert any("ReusedExchange" in x for x in moved), plan


def test_pipeline_shuffles_documents_once_to_remove_lines(spark, capsys):
    lines = ["a made-up line that others repeat", "a made-up line that others repeat!"]
    table = spark.createDataFrame([(i, line, "en", "web", 99) for i, line in enumerate(lines)], "doc_id long, text string, lang string, source string, n_chars int")
    got = corpus_pipeline.remove_repeated_lines(spark, table, "")
    assert [tuple(r) for r in got.collect()] == [(0, lines[0], "en", "web", 33)]
    got.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert any("ReusedExchange" in x for x in plan.split("\n") if "Exchange hashpartitioning(_doc" in x), plan


@pytest.mark.parametrize("block", [400, 7])
def test_all_similar_documents_are_linked(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, words = random.Random(5), [f"w{i}" for i in range(500)]
    base, rows = [[rng.choice(words) for _ in range(rng.choice([3, 40, 120]))] for _ in range(8)], []
    for i in range(90):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, w in ((i, words_of(t)) for i, t in rows)}
    links = {i: sum(j != i and len(s & t) >= 0.8 * len(s | t) for j, t in sets.items()) for i, s in sets.items()}
    got = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert {r.doc_id: r.n_links for r in got} == links
    assert sum(r.kept for r in got) == len({r.class_id for r in got})


def test_archives_return_every_payload(spark):
    pages = [(4, "u", "<p>\r\n\r\nWARC/1.1\r\n</p>"), (2, "u\r\nX: y", "<p>\r\n\r\nWARC/1.1\r\n</p>"), (7, None, None), (8, "é", "é" * 70_000)]
    got = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got} == {
        (2, "response", None, 21), (4, "revisit", 2, 21), (7, "response", None, 0), (8, "response", None, 140_000)}


def test_passages_exact_and_near():
    at = [np.array(x) for x in ([3, 20], [4, 22], [5, 23])]
    assert decontamination.phrase_starts(at).tolist() == [3]
    assert decontamination.phrase_starts(at, slop=1).tolist() == [3, 20]


def test_passage_words_are_hit(spark):
    item = "a1 a2 a3 a4 a5 a6 a7 a8 a9 b1 b2"
    index = decontamination.build_index(docs(spark, [(1, "x " + item.upper() + " y"), (2, item[:26]), (3, "b2! Only")]))
    items = spark.createDataFrame([(10, item), (11, "b2 only")], "item_id long, text string")
    got = {r.doc_id: (sorted(r.hit), sorted(r["items"])) for r in decontamination.find_passages(index, items).collect()}
    assert got == {1: (list(range(1, 12)), ["10"]), 2: ([], []), 3: ([0, 1], ["11"])}


def test_passages_with_slips_are_near(spark):
    words = [f"w{k}" for k in range(15)]
    slips = {1: words, 2: words[:8] + ["extra"] + words[8:], 3: words[:5] + ["w6", "w5"] + words[7:], 4: words[1:10], 5: words[::-1],
             6: [w for k in range(15) for w in (words[k], "x", "y", "z")]}
    rows = [(k, " ".join(w)) for k, w in slips.items()]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    index = decontamination.build_index(docs(spark, rows).coalesce(1))

    def places(text, slop):
        """Words covered by windows, by trying every start and the nearest place of each word."""
        covered = set()
        for k in range(len(words) - 9):
            window = words[k:k + 10]
            rarest = min(window, key=lambda w: (sum(t.count(w) for t in slips.values()), window.index(w)))
            for at in (i for i, w in enumerate(text) if w == rarest):
                start = at - window.index(rarest)
                if all(any(text[i] == w for i in range(max(0, start + j - slop), min(len(text), start + j + slop + 1)))
                       for j, w in enumerate(window)):
                    covered.update(range(max(0, start), min(len(text), start + 10)))
        return sorted(covered)

    for slop in (0, 2):
        got = {r.doc_id: r for r in decontamination.find_passages(index, items, slop=slop).collect()}
        assert {k: sorted(r.hit) for k, r in got.items()} == {k: places(w, 0) for k, w in slips.items()}
        assert {k: sorted(r.near_hit) for k, r in got.items()} == {k: places(w, slop) for k, w in slips.items()}
        assert {k for k, r in got.items() if r.near_items} == ({1, 2, 3} if slop else {1})
        assert {k for k, r in got.items() if r["items"]} == {1}


def test_licences_by_phrase_and_template(spark):
    rows = [(1, "Released under the MIT-License."), (2, "Licensed under CC BY-NC 4.0"), (3, "license by MIT"),
            (4, "Redistribution and use in source and binary forms, with or without changes, are permitted")]
    got = {r.doc_id: (r.n_base, r.first_word, r.base_labels, r.labels) for r in license_scan.scan_licenses(docs(spark, rows)).collect()}
    assert got == {1: (1, 3, "mit", "mit"), 2: (1, 2, "cc-by", "cc-by,cc-by-nc"), 3: (0, None, "", ""), 4: (0, None, "", "bsd")}


def test_notices_may_be_wrapped(spark):
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    apart = "Redistribution and use in source and binary forms" + " so it goes" * 5 + " with or without modification are permitted"
    got = license_scan.scan_licenses(docs(spark, [(1, "x y\n" * 50 + bsd), (2, apart), (3, bsd.replace("\n", "\n * and\n"))])).collect()
    assert {r.doc_id: (r.labels, r.score) for r in got} == {1: ("bsd", 1.0), 2: ("", 0.0), 3: ("bsd", 1.0)}


def test_notices_name_their_licence(spark):
    rows = [(1, "Released under the BSD License"), (2, "released under the Apache License"), (3, "Released under MIT license"),
            (4, "MIT released it" + " so it goes" * 9 + " under the license"), (5, "Released under the license (MIT)")]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs(spark, rows)).collect()}
    assert got == {1: "", 2: "apache", 3: "mit", 4: "", 5: "mit"}


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(1, "Don't İstanbul ΣΑΣ a\x1cb\0\0 ½ x² 日本語。"), (2, LONG[:900]), (3, None)]
    got = packing.pack_documents(docs(spark, rows), path, capacity=64).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, text in rows:
        pieces = got[got["doc_id"] == doc_id]
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [zlib.crc32(x) for x in pieces["ids"]] == pieces["ids_crc32"].tolist()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 64


def test_pieces_of_many_tasks_fill_sequences(spark):
    rng = random.Random(8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "a " * rng.choice([0, 1, 1, 5, 30, rng.randrange(40)])) for i in range(700)]
    got = packing.pack_documents(docs(spark, rows).repartition(7), path, capacity=16).toPandas()
    assert sorted(got[got["piece"] == 0]["doc_id"]) == list(range(700))
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 16
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 16) + 1


def test_without_labels_no_language_is_known(spark):
    table = docs(spark, ODD).withColumn("lang", F.lit(None).cast("string"))
    found = language_id.detect_languages(table, language_id.learn_languages(table)).collect()
    assert len(found) == len(ODD) and {r.lang_pred for r in found} == {"und"}


def test_languages_of_mixed_text(spark):
    en, fr = "the cat sat with the thing that they had ", "les chats étaient dans la maison avec eux "
    table = docs(spark, [(1, en * 20), (2, fr * 20)]).withColumn("lang", F.when(F.col("doc_id") == 1, "en").otherwise("fr"))
    model = language_id.learn_languages(table)
    got = language_id.label_texts([en * 2 + fr * 3, "12 !"], model, language_id.SWITCH_PENALTY)
    assert got[0][0] == "fr" and [x["lang"] for x in got[0][2]] == ["en", "fr"] and got[1] == ("und", 0.0, [])


def test_documents_in_several_languages_stay(spark):
    texts = ["the cat sat with the thing that they had ", "les chats étaient dans la maison avec eux ", "η γάτα κάθεται στο σπίτι με τα άλλα ζώα "]
    rows = [*zip(range(3), [t * 20 for t in texts], ["en", "fr", "el"]), (3, "".join(t * 3 for t in texts), None), (4, "12 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, table, "").collect()}
    assert got.pop(3) in {"en", "fr", "el"} and got == {0: "en", 1: "fr", 2: "el"}


@pytest.mark.parametrize("resident", [3_000_000, 200, 0])
def test_scores_use_every_context(spark, monkeypatch, resident):
    monkeypatch.setattr(lm_scoring, "RESIDENT_ARCS", resident)
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(60))) for _ in range(40)] + [None, "x" * 3000]
    train, seen = texts[::2], {}

    def read(text):
        data = b"".join(b" " + w for w in lm_scoring.split_words(text)) or b" "
        data += b"\xfe"
        return [(data[max(0, i - 5):i], data[i]) for i in range(1, len(data))]

    for context, byte in (x for t in train for x in read(t)):
        for k in range(len(context) + 1):
            after = seen.setdefault(context[k:], {})
            after[byte] = after.get(byte, 0) + 1

    def probability(context, byte):
        lower = probability(context[1:], byte) if context else 1 / 256
        after = seen.get(context, {})
        return (after.get(byte, 0) + len(after) * lower) / (sum(after.values()) + len(after)) if after else lower

    counts = lm_scoring.count_ngrams(docs(spark, list(enumerate(train))))
    rows = lm_scoring.score_texts(docs(spark, list(enumerate(texts))), counts).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: sum(np.log10(probability(*x)) for x in read(t)) for i, t in enumerate(texts)})

    tokens = [[*lm_scoring.split_words(t), b""] for t in texts]
    uses = Counter(w for t in tokens[::2] for w in t)
    share = lambda w: (uses[w] + 0.1) / (uses.total() + 0.1 * (len(uses) + 1))
    assert {r.doc_id: r.base_score for r in rows} == pytest.approx({i: sum(np.log10(share(w)) for w in t) for i, t in enumerate(tokens)})
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {
        (i, len(t), sum(w in uses for w in t), uses.total()) for i, t in enumerate(tokens)}


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeiotnsr") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    exam, twin = prose(40), prose(120)
    texts = {1: prose(80), 2: prose(90) + " " + exam, 3: twin, 4: twin + " more", 5: "123 456", 6: None, 7: prose(70)}
    rows = [*texts.items(), (2, prose(60)), (None, prose(50))]  # a clean document shares its id with one that holds the exam
    table = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 1, 2, 3, 7]
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_a_filter_on_the_language_labels_texts_once(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "good morning to you all", "en"), (2, "guten Morgen ihr lieben Leute", "de")], "doc_id long, text string, lang string")
    found = language_id.detect_languages(docs, language_id.learn_languages(docs)).where("lang_pred <> 'und'")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
