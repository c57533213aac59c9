"""Ranked search and vector codes against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillflow.llm import ranked_search, vector_codes
from tests.conftest import spark
from tests.llm import reference


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      (text or "").translate(reference.ASCII_LOWER))


def ranked(texts, items, most):
    """Scores every document for every item."""
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n_docs, n_words = len(docs), sum(c.total() for c in docs.values())
    holders = Counter(t for c in docs.values() for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in docs.items():
            damping = 75 + 25 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * damping)) for t in terms(text))
            if score > 0:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:most], 1):
            out[item, rank] = (i, -score)
    return out


@pytest.mark.parametrize("shard_bytes,at_once", [(1 << 20, 50_000), (2000, 20)])
def test_search_ranks_as_full_scoring_does(spark, monkeypatch, shard_bytes, at_once):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", at_once)
    draw = random.Random(3)
    texts = reference.made_up_texts(3)
    vocabulary = [w for t in texts[:5] for w in terms(t)]
    texts += [" ".join(draw.choices(vocabulary[:60], k=draw.randint(1, 90))) for _ in range(600)]
    texts += ["long " * 70_000 + vocabulary[0], texts[-1], texts[-1]]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "nowhereatall"), (103, texts[0]), (104, "LONG long")]
    docs = reference.documents(spark, texts).repartition(3)
    index = ranked_search.build_index(docs, shard_bytes)
    assert index.where("term IS NULL").count() >= (3 if shard_bytes == 1 << 20 else 30)
    rows = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    got = {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows.collect()}
    assert got == ranked(texts, items, 7)


def test_blocks_are_opened_only_where_they_matter():
    """A list with a low bound is skipped in blocks without a document that could still win."""
    builder = ranked_search.ShardBuilder(0)
    for i in range(3000):
        builder.add(i, b"common " + (b"rare " * 9 if i in (5, 6) else b"filler " * 9))
    rows = [r for batch in builder.rows() for r in batch.to_pylist()]
    damping = np.full(3000, 100)
    lists = {t: ranked_search.Postings([r for r in rows if r["term"] == t], lambda n: 0 * n + 100)
             for t in (b"common", b"rare")}
    ids, scores = ranked_search.best_documents(
        [(10, lists[b"common"]), (5000, lists[b"rare"])], damping, np.arange(3000), 2)
    assert ids.tolist() == [5, 6] and scores[0] == scores[1]
    assert list(lists[b"common"].opened) == [0] and len(lists[b"common"].rows) == 24


def test_compressed_postings_round_trip():
    draw = np.random.default_rng(0)
    gaps = draw.integers(0, [200, 60_000, 2_000_000], (40, 3)).T.ravel()
    counts = draw.integers(1, [70_000, 9, 300], (40, 3)).T.ravel()
    starts = np.array([0, 40, 41, 80])
    *widths, data = ranked_search.compressed(gaps, counts, starts)
    for i, part in enumerate(np.split(np.arange(120), starts[1:])):
        docs, found = ranked_search.decompressed(data[i].as_py(), *(w[i] for w in widths))
        assert docs.tolist() == np.cumsum(gaps[part]).tolist()
        assert found.tolist() == counts[part].tolist()


def test_search_without_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    blank = spark.createDataFrame([(1, None), (2, " . "), (None, "word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for docs in (nothing, blank):
        assert ranked_search.search(ranked_search.build_index(docs), items).count() == 0
    some = ranked_search.build_index(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert ranked_search.search(some, items.limit(0)).count() == 0


def coded(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, book: min(range(len(book)), key=lambda k: (far(part, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[best(v[p], book)].append(v[p])
            books[p] = [tuple(sum(x) // len(x) for x in zip(*members[k])) if k in members else entry
                        for k, entry in enumerate(book)]
    codes = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for k in c),
                sum(far(cut[i][p], books[p][k]) for p, k in enumerate(c)))
            for i, c in codes.items()}, books


@pytest.fixture(scope="module")
def embeddings(spark):
    """Random vectors with exact copies, and rows that have no usable vector."""
    draw = random.Random(5)
    vectors = {i: [draw.gauss(0, 0.2) for _ in range(32)] for i in range(300)}
    vectors |= {i: vectors[i % 7] for i in range(300, 340)}
    odd = {900: None, 901: [None] * 32, 902: [0.5] * 31 + [float("nan")], -5: [float("-inf")] * 32}
    rows = [(i, v, [1, 2, None][i % 3], "x") for i, v in {**vectors, **odd}.items()]
    return vectors, spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)


def test_codes_match_full_comparison(embeddings):
    vectors, table = embeddings
    want, books = coded(vectors, 16, 64, 2)
    codebooks = vector_codes.train_codebooks(table)
    assert codebooks.tolist() == [[list(e) for e in b] for b in books]
    got = vector_codes.encode_vectors(table, codebooks, keep=["label"])
    assert got.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == want


def test_embedding_codes_add_up_errors_per_label(spark, embeddings, scratch):
    vectors, table = embeddings
    want, books = coded(vectors, 16, 64, 2)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    rows = vector_codes.embedding_codes(spark, scratch).collect()
    per_label = Counter()
    for i, (_, error) in want.items():
        per_label[i % 3] += error
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in rows} == {
        i: (*x, per_label[i % 3]) for i, x in want.items()}
    assert {r.codebooks_sha256 for r in rows} == {hashlib.sha256(numbers.encode()).hexdigest()}


def test_codes_of_few_and_uneven_vectors(spark):
    table = spark.createDataFrame([(2, [0.5, 1e30]), (1, [0.25]), (1, [0.25]), (None, [])],
                                  "vec_id long, embedding array<float>")
    codebooks = vector_codes.train_codebooks(table, parts=2)
    assert codebooks.shape == (2, 4, 1)
    rows = sorted((r.vec_id or 0, r.code, r.error)
                  for r in vector_codes.encode_vectors(table, codebooks).collect())
    assert rows == [(0, "0300", 0), (1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]
    empty = table.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.train_codebooks(empty)).count() == 0
