"""Near duplicates, repeated passages, boilerplate lines and benchmark passages against plain
versions over all pairs or all positions."""

import pathlib
import random

import pytest

from rillflow.llm import near_duplicates, repeated_passages
from rillflow.llm.components import connected_components
from rillflow.llm.decontaminate import find_contamination
from rillflow.llm.line_dedup import remove_boilerplate
from rillflow.llm.near_duplicates import _held_by_several, similar_groups
from rillflow.llm.repeated_passages import remove_repeats
from rillflow.session import work_root
from tests.conftest import spark
from tests.llm import reference


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, width, percent):
    texts = reference.made_up_texts()
    docs = reference.documents(spark, texts)
    got = {r[0]: (r[1], r[2]) for r in similar_groups(
        docs, shingle_words=width, percent=percent).collect()}
    assert got == reference.linked_groups(texts, width, percent)


@pytest.mark.parametrize("rows_per_batch", [10_000, 3])
def test_no_shared_part_is_missed(spark, rows_per_batch):
    rows = [(i % 97, i % 7) for i in range(400)] + [(1000 + i, i) for i in range(300)] + [(5000, 1)] * 9
    held = {p for p, _ in rows if len({n for q, n in rows if q == p}) > 1}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        got = [tuple(r) for r in _held_by_several(
            spark.createDataFrame(rows, "part long, node long")).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r for r in set(rows) if r[0] in held} <= set(got) <= set(rows)
    # At most the two edges of each range are there without need.
    assert len(got) <= len({r for r in set(rows) if r[0] in held}) + 2 * 8


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (100, 90), (90, 100)],
                                  "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


@pytest.mark.parametrize("hot", [50_000, 2])
def test_repeats_match_every_position(spark, hot, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_BLOCKS", hot)
    texts = reference.made_up_texts(2)
    got = {r.doc_id: r for r in remove_repeats(reference.documents(spark, texts)).collect()}
    for i, gone in enumerate(reference.repeated_bytes(texts, 200)):
        data = (texts[i] or "").encode()
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), sum(gone))
        assert got[i].n_spans == sum(g and not b for g, b in zip(gone, [False, *gone]))


def test_benchmark_windows_match_every_position(spark):
    texts = reference.made_up_texts(3)
    items = [(1, texts[0]), (2, texts[30]), (3, "a b"), (4, None), (5, "##"), (6, "one"),
             (7, texts[0])]
    got = {r.doc_id: r for r in find_contamination(
        reference.documents(spark, texts),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, met = reference.benchmark_hits(text, items, 13)
        words = len(reference.plain_words(text))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (words, n, sorted(map(str, met)))
        assert got[i].contaminated == (n > 0 and 20 * n >= words)


def test_boilerplate_goes_but_for_its_first_place(spark):
    notice = "Subscribe to our letter"
    texts = [f"own line number {i} here\n{notice}\nlast line of text {i}" for i in range(30)]
    # The same text everywhere is a copied document, which counts on one site.
    texts += ["first line of a copy\nsecond line of a copy"] * 30 + [None, ""]
    docs = reference.documents(spark, texts)
    result = remove_boilerplate(docs, count_col="n_removed")
    assert result.columns == [*docs.columns, "n_removed"]
    got = {r.doc_id: (r.text, r.n_removed) for r in result.collect()}
    want = {i: (t, 0) for i, t in enumerate(texts)}
    want |= {i: (texts[i].replace(notice + "\n", ""), 1) for i in range(1, 30)}
    assert got == want


@pytest.mark.parametrize("copies", [0, 100])
def test_every_line_of_a_notice_goes(spark, copies):
    notice = "All offers end on Sunday\n\nPrices include delivery\nWrite to us with questions"
    texts = [f"own line number {i} here\n{notice}" for i in range(30)]
    texts += texts[-1:] * copies
    got = {r.doc_id: r.text for r in remove_boilerplate(reference.documents(spark, texts)).collect()}
    assert got == {i: t if i == 0 else t.split("\n")[0] + "\n" for i, t in enumerate(texts)}


def test_short_lines_and_columns_of_the_same_name(spark):
    texts = [f"own line number {i} here\n\nShare" for i in range(12)]
    docs = reference.documents(spark, texts).selectExpr("*", "n as _ID", "n as _places")
    result = remove_boilerplate(docs)
    assert result.columns == docs.columns
    assert {r.doc_id: (r.text, r["_places"]) for r in result.collect()} == {
        i: (t if i == 0 else t.removesuffix("\nShare"), i) for i, t in enumerate(texts)}


def test_long_text_against_a_benchmark_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("rillflow.llm.decontaminate.BROADCAST_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        words = [f"w{i % 70_001}" for i in range(200_000)]
        docs = spark.createDataFrame([(1, " ".join(words)), (2, "w1 w2"), (None, "w5 w6")],
                                     "doc_id long, text string")
        items = spark.createDataFrame([(7, " ".join(words[100:120])), (8, "w5 w6")],
                                      "item_id long, text string")
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
               find_contamination(docs, items).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {1: (200_000, 66, ["7", "8"]), 2: (2, 0, []), None: (2, 2, ["8"])}


def test_empty_tables(spark):
    none = reference.documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert similar_groups(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert remove_boilerplate(none).count() == 0
    assert find_contamination(none, items).count() == 0
    assert find_contamination(reference.documents(spark, ["x y"]), items).first().n_words == 2


def test_tokens_held_alone_in_a_group(spark, monkeypatch):
    """A token counts for the only set of its group that holds it, however rows are cut."""
    draw = random.Random(5)
    sets = [(i % 3, 10 * i, sorted(draw.sample(range(-40, 40), draw.randrange(1, 12))))
            for i in range(30)]
    want = {}
    for group, place, tokens in sets:
        others = {t for g, p, x in sets if g == group and p != place for t in x}
        want[place] = len(set(tokens) - others)
    members = spark.createDataFrame([(g, p, x, len(x)) for g, p, x in sets],
                                    "group long, place long, tokens array<long>, n long")
    for combined, counted in ((1000, 1_000_000), (2, 7)):
        monkeypatch.setattr(near_duplicates, "COMBINED_ROWS", combined)
        monkeypatch.setattr(near_duplicates, "COUNTED_TOKENS", counted)
        got = {r.place: r.alone for r in near_duplicates._held_alone(members).collect()}
        assert got == {p: n for p, n in want.items() if n}


def test_token_sets_are_removed_after_the_search(spark):
    """The tables with whole token sets do not stay on disk; those behind the result do."""
    root = pathlib.Path(work_root(spark).removeprefix("file:")) / "rillflow" / "near-duplicates"
    before = set(root.glob("*"))
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words), " ".join([*words[:-1], "x"]), " ".join(words[:70] + ["y"] * 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.similar_groups(docs)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [0, 0, 2]
    new = set(root.glob("*")) - before
    assert new
    assert not [x for x in new if "tokens" in spark.read.parquet(str(x)).columns]
