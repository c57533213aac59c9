"""License scan, quality rules and scores, toxicity, archives and packing."""

import random
import zlib

import numpy as np
import pytest

from rillflow.llm.licenses import scan_licenses
from rillflow.llm.packing import best_fit, branch_and_bound, complete_bins, pack_documents, tokenizer_path
from rillflow.llm.quality_ranking import rank_quality
from rillflow.llm.quality_rules import judge_quality, keep_good_documents, rejects_few
from rillflow.llm.toxicity import score_toxicity
from rillflow.llm.warc import read_records, write_archives
from tests.conftest import spark
from tests.llm import reference


def test_license_phrases_and_templates(spark):
    texts = [*reference.made_up_texts(4), "CC-BY all rights reserved. General public license cc by",
             "It is released, under the MIT license!",
             "Permission is hereby granted free of charge to any other person obtaining a copy of "
             "this software and its associated documentation files the software to deal in it"]
    got = {r.doc_id: r for r in scan_licenses(reference.documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [got[i].n_words for i in range(len(texts))] == [len(reference.plain_words(t)) for t in texts]
    phrases, exact, changed = (got[len(texts) - i] for i in (3, 2, 1))
    assert phrases.phrase_starts == [0, 2, 5, 8]
    assert phrases.phrase_labels == ["cc-by", "gpl", "reserved"]
    assert (exact.labels, exact.score) == (["mit"], 1.0)
    assert changed["labels"] == ["mit"] and 0.7 <= changed.score < 1
    assert all(got[i].score == 0 for i in range(len(texts) - 3))


def test_similar_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU {}General Public License as published by the Free Software Foundation, either "
           "version {} of the License, or (at your option) any later version.")
    apache = ("You may not use this file except in compliance with the License. You may obtain a copy "
              "of the License at http://{}-2.0\n\nUnless required by applicable law or agreed to in "
              "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
              "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.")
    texts = {gnu.format("", 3): ["gpl-3.0"], "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
             apache.format("www.apache.org/licenses/LICENSE"): ["apache-2.0"],
             gnu.format("", 2): [], gnu.format("Lesser ", 3): [], "Licensed under CC BY-NC-SA 4.0": [],
             apache.format("www.osedu.org/licenses/ECL"): [], "Released under the MIT-0 License": []}
    # Phrases such as "general public license" stand in all licenses of a family.
    got = {r.doc_id: [x for x in r.labels if x not in r.phrase_labels]
           for r in scan_licenses(reference.documents(spark, list(texts))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_quality_figures(spark):
    texts = reference.made_up_texts(5)
    docs = reference.documents(spark, texts)
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    for i, text in enumerate(texts):
        words = reference.spaced_words(text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        inside = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 5)}
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside))
        assert (got[i].base_failed, got[i].kept) == (failed, not failed)
    docs = docs.withColumn("_metrics", docs.n)
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in got if got[i].kept}


def test_binomial_bound():
    # 0.99 ** 299 is just under 5%.
    assert rejects_few(0, 299, 0.01, 0.05) and not rejects_few(0, 298, 0.01, 0.05)
    assert not rejects_few(3, 299, 0.01, 0.05)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts of which some are junk (runs of symbols) and some contain insults."""
    draw = random.Random(0)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = []
    for i in range(1200):
        words = [word() for _ in range(40)]
        junk, toxic = i % 4 == 0, i % 5 == 0
        if junk:
            words = [w + "###" for w in words]
        if toxic:
            words[draw.randrange(40)] = draw.choice(["idiot", "scum"]).upper()
        rows.append((i, " ".join(words), "en", int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_held_out_quality_and_certified_rules(spark, labelled):
    known = labelled.where("doc_id % 3 <> 0")
    got = {r.doc_id: r for r in rank_quality(labelled.select("doc_id", "text"), known).collect()}
    wrong = sum(r.predicted != (i % 4 != 0) for i, r in got.items() if i % 3 == 0)
    assert wrong <= 4 and all(0 <= r.score <= 1 for r in got.values())
    kept = {r.doc_id: r.kept for r in judge_quality(labelled, labelled, stratum_col="lang").collect()}
    assert all(kept[i] for i in kept if i % 4)


@pytest.mark.parametrize("clean, mixed_good, mixed_poor, junk, most", [
    (700, 300, 100, 0, 50),  # most texts of the mixed kind are good, though few in an even sample
    (50, 0, 0, 1450, 2000)])  # nearly all texts are poor
def test_quality_limit_comes_from_all_labels(spark, clean, mixed_good, mixed_poor, junk,
                                                 most):
    text = "some words of an invented text number "
    rows = [(text, 1)] * clean + [(text.replace(" ", "# "), 1)] * mixed_good
    rows += [(text.replace(" ", "# "), 0)] * mixed_poor + [(text.replace(" ", "### "), 0)] * junk
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "doc_id long, text string, quality int")
    got = {r.doc_id: r.predicted for r in rank_quality(docs, docs, fit_documents=most).collect()}
    good = clean + mixed_good + mixed_poor
    assert got == {i: int(i < good) for i in range(len(rows))}


def test_held_out_toxicity(spark, labelled):
    known = labelled.where("doc_id % 3 <> 0").select("doc_id", "toxic")
    got = {r.doc_id: r for r in score_toxicity(
        labelled, known, {"insult": ["idiot"], "contempt": ["scum"]}).collect()}
    assert sum(r.toxic != (i % 5 == 0) for i, r in got.items() if i % 3 == 0) <= 4
    assert score_toxicity(labelled, known.where("toxic = 0"), {"insult": ["idiot"]}).where(
        "toxic").count() == 0


def test_toxicity_keeps_the_real_share_in_a_bounded_fit(spark):
    # Invented labels: one in four texts with the word "hm" is toxic, and no other text.
    rows = [(i, "hm" if i < 400 else "fine", int(i < 100)) for i in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(docs, docs, {"insult": ["idiot"]}, fit_documents=60)
    chance = got.where("doc_id = 0").first()
    assert not chance.toxic and 0.1 < chance.toxicity < 0.45


def test_archives_give_pages_back(spark, tmp_path):
    html = ["<p>é</p>", None, "", "same", "same", "x" * 100_000, "\r\n\r\n"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}", t)
                                   for i, t in enumerate(html)], "page_id long, url string, html string")
    index = write_archives(pages, str(tmp_path), least_revisit_bytes=1)
    got = {r.page_id: r for r in read_records(index, str(tmp_path)).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        assert got[i].payload_bytes == len((text or "").encode())
        assert got[i].url == (None if i == 2 else f"http://h/{i}")
        if i != 3:
            assert bytes(got[i].payload) == (text or "").encode() and got[i].refers_to is None
    assert (got[3].record_type, got[3].refers_to, got[3].payload) == ("revisit", 4, None)
    some = read_records(index.where("page_id in (0, 5)"), str(tmp_path))
    assert {r.page_id for r in some.collect()} == {0, 5}
    assert read_records(index.where("false"), str(tmp_path)).count() == 0


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path().replace(".tiktoken", ".json"))
    texts = reference.made_up_texts(6) + ["a  b", "a \n b", " x", "x ", "it's\n\n ok", "don't  ",
                                         "one <|endoftext|> two<|endoftext|>\n", "<|endoftext|"]
    rows = pack_documents(reference.documents(spark, texts), tokenizer_path(), capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = []
        for r in sorted(pieces[i], key=lambda r: r.piece):
            assert r.start == len(ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            ids += r.ids
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert len(pieces[i]) == -(-len(ids) // 64)
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(r.length for r in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 64


def least_bins(sizes: list[int], capacity: int) -> int:
    """No packing needs fewer: pieces over half the capacity never share a sequence, and pieces of
    at least k only fit beside those that leave as much room."""
    least = 0
    for k in range(capacity // 2 + 1):
        full = [x for x in sizes if x > capacity - k]
        large = [x for x in sizes if capacity / 2 < x <= capacity - k]
        small = sum(x for x in sizes if k <= x <= capacity / 2)
        room = capacity * len(large) - sum(large)
        least = max(least, len(full) + len(large) + max(0, -(-(small - room) // capacity)))
    return least


def test_bin_completion_beats_best_fit():
    sizes = [6, 5, 5, 4, 4, 3, 3]  # two sequences of 15 hold all; largest first wastes room
    assert len(branch_and_bound(sizes, 15)) == 2
    draw = random.Random(3)
    many = [draw.randint(1, 100) for _ in range(3000)]
    packing = complete_bins({x: many.count(x) for x in set(many)}, 100)
    used = [x for lengths, times in packing for x in lengths * times]
    assert sorted(used) == sorted(many) and all(sum(x) <= 100 for x, _ in packing)
    assert sum(times for _, times in packing) <= least_bins(many, 100) + 1


@pytest.mark.parametrize("seed", range(6))
def test_packing_is_never_worse_than_best_fit(seed):
    draw = random.Random(seed)
    sizes = [min(100, int(draw.lognormvariate(3.5, 0.8)) + 1) for _ in range(400)]
    bins: list[int] = []
    for size in sorted(sizes, reverse=True):
        fullest = max((b for b in bins if b + size <= 100), default=None)
        if fullest is not None:
            bins.remove(fullest)
        bins.append((fullest or 0) + size)
    counts = {x: sizes.count(x) for x in set(sizes)}
    assert sum(times for _, times in best_fit(counts, 100)) == len(bins)
    packing = complete_bins(counts, 100)
    assert sorted(x for lengths, times in packing for x in lengths * times) == sorted(sizes)
    assert all(sum(x) <= 100 for x, _ in packing)
    assert sum(times for _, times in packing) <= len(bins)


def test_empty_tables(spark, tmp_path):
    none = reference.documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert scan_licenses(none).count() == 0
    assert judge_quality(none, labels).count() == 0
    assert keep_good_documents(none, labels).count() == 0
    assert pack_documents(none, tokenizer_path()).count() == 0
    assert write_archives(pages, str(tmp_path)).count() == 0
