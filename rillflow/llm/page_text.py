"""Extracting the main text of web pages.

Elements tell most text apart: an article's text is kept, and menus, forms, adverts and the like are
not. Pages that mark no article are settled by comparison with their site. The words of a host's
pages outside articles are joined to one stream, whose suffixes are sorted; suffixes that begin with
the same words on several pages show the host's boilerplate, and only the runs of words that it does
not cover are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import find_package_in_workers, map_arrow, saved, window_hashes, word_hashes
from rillflow.sources.tables import read_table

# Consecutive words that several pages of a host must share to count as boilerplate, and how many
# different pages that is. Two pages can be versions of one article.
SHARED_WORDS = 8
SHARING_PAGES = 3
# Words whose suffixes are sorted at once. The pages of a larger host are dealt into several parts.
WORDS_AT_ONCE = 1_000_000

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                 r"""((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes"}
# Elements that show no text of the page, or only labels of controls.
HIDDEN = {"head", "noscript", "template", "svg", "object", "canvas", "audio", "video", "select",
          "button", "datalist"}
# Elements that start and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog",
          "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
          "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu",
          "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "tfoot", "thead",
          "tr", "ul"}
# Elements that end where the next of their kind starts.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
# Words in the class, id or role of an element that hold no article text.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
    "cookies", "copyright", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related",
    "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
# First words of names that describe an element around such parts.
DESCRIBING = {"has", "is", "no", "not", "with"}

# Where text stands. An article within a FRAME element is still an article (some sites put whole
# pages in a form); one within an ASIDE element is a teaser or a comment.
ARTICLE, OPEN, FRAME, ASIDE, UNSEEN = range(5)


class Block(NamedTuple):
    place: int
    text: str


def _named_aside(attributes: str) -> bool:
    for match in ATTRIBUTE.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            parts = re.split("[-_]+", name)
            if parts[0] not in DESCRIBING and (parts[0] in ASIDE_NAMES or parts[-1] in ASIDE_NAMES):
                return True
    return False


def _place(name: str, attributes: str, around: int) -> int:
    """Where text in an element stands, given the place of the element itself."""
    if around >= ASIDE:
        return around
    if name in HIDDEN:
        return UNSEEN
    if name in ("article", "main"):
        return ARTICLE
    if name in ("aside", "footer", "dialog"):
        return ASIDE
    if name in ("nav", "menu", "form", "search") or name == "header" and around != ARTICLE:
        return FRAME
    if name not in ("html", "body") and attributes and _named_aside(attributes):
        return ASIDE
    return around


def page_blocks(page: str) -> list[Block]:
    """The visible blocks of text of a page in order, character references decoded and white space
    made single spaces. Missing end tags are made up for as browsers do."""
    blocks: list[Block] = []
    inside = [("", OPEN)]
    pieces: list[str] = []
    at = 0

    def end_block() -> None:
        if pieces and (text := " ".join("".join(pieces).split())):
            blocks.append(Block(inside[-1][1], text))
        pieces.clear()

    def add(text: str) -> None:
        if text and inside[-1][1] != UNSEEN:
            pieces.append(html.unescape(text) if "&" in text else text)

    while tag := TAG.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in HIDDEN or name in BLOCKS:
            if name in BLOCKS and inside[-1][1] != UNSEEN:
                end_block()
            if closing:
                open_names = [x[0] for x in inside]
                if name in open_names:
                    del inside[len(inside) - 1 - open_names[::-1].index(name):]
                continue
            if name in BLOCKS and inside[-1][0] == "p":
                inside.pop()
            if inside[-1][0] in SELF_ENDING.get(name, ()):
                inside.pop()
            if name != "hr":
                inside.append((name, _place(name, tag[3], inside[-1][1])))
        elif name in ("br", "td", "th"):
            add(" ")
    add(page[at:])
    end_block()
    return blocks


def main_text(blocks: list[Block], covered: list[int] | None = None) -> str:
    """The article's blocks, or in a page without an article the words outside other elements that
    are not ``covered``: places of boilerplate among all words outside articles."""
    if any(b.place == ARTICLE for b in blocks):
        return "\n\n".join(b.text for b in blocks if b.place == ARTICLE)
    gone, at, kept = set(covered or ()), 0, []
    for block in blocks:
        words = block.text.split(" ")
        if block.place == OPEN:
            kept.append(" ".join(w for i, w in enumerate(words, at) if i not in gone))
        at += len(words)
    return "\n\n".join(filter(None, kept))


def same_beginnings(words: np.ndarray, length: int) -> np.ndarray:
    """Per suffix its rank among all suffixes by their first ``length`` words; suffixes with equal
    beginnings share a rank. Each step doubles the words that are compared."""
    rank = np.unique(words, return_inverse=True)[1]
    done = 1
    while done < length:
        step = min(done, length - done)
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        done += step
    return rank


def shared_runs(pages: np.ndarray, streams: list[np.ndarray], length: int
                ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """For all runs of ``length`` words in the streams: a hash of the run, the number of different
    pages that have it, and its places (page and first word)."""
    words = np.concatenate(streams)
    sizes = np.array([len(s) for s in streams])
    page = np.repeat(np.arange(len(streams)), sizes)
    start = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(start + length <= np.repeat(sizes, sizes))
    if not len(whole):
        return
    codes = window_hashes(words, length)
    rank = same_beginnings(words, length)[whole]
    order = whole[np.argsort(rank, kind="stable")]
    for run in np.split(order, np.flatnonzero(np.diff(np.sort(rank))) + 1):
        on = page[run]
        yield (int(codes[run[0]].astype(np.int64)), 1 + int(np.count_nonzero(np.diff(on))),
               list(zip(pages[on].tolist(), start[run].tolist())))


def host(url: Column) -> Column:
    """The host name of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(
        url, r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_boilerplate(pages: DataFrame, shared_words: int = SHARED_WORDS,
                     sharing_pages: int = SHARING_PAGES) -> DataFrame:
    """Boilerplate in pages (host, page, html) without an article: host, page and ``covered``, the
    places of covered words among the words of the page outside articles.

    Pages with equal ``page`` are one. A host with many words is sorted in parts, and the pages that
    share a run are added up over its parts, so the result does not depend on how it is dealt.
    """

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        streams, open_pages = [], []
        for page in batch.column(2).to_pylist():
            blocks = page_blocks(page)
            words = " ".join(b.text for b in blocks if b.place != ARTICLE).encode().split(b" ")
            streams.append(word_hashes(words).tobytes() if words != [b""] else b"")
            open_pages.append(all(b.place != ARTICLE for b in blocks))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(streams, pa.binary()),
                                           pa.array(open_pages)], ["host", "page", "words", "open"])

    streams = saved(map_arrow(pages.select("host", "page", "html"), read,
                              "host string, page long, words binary, open boolean"), "page_text")
    large = saved(streams.groupBy("host").agg((F.sum(F.length("words")) / (8 * WORDS_AT_ONCE))
                                              .cast("long").alias("more")).where("more > 0"),
                  "page_text")
    dealt = streams.join(large, "host", "left").withColumn("more", F.coalesce("more", F.lit(0))
                                                           ).withColumn(
        "part", F.pmod("page", F.col("more") + 1))

    def sort(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("page").to_numpy(), return_index=True)
        texts = table.column("words").take(pa.array(first)).to_pylist()
        is_open = set(ids[table.column("open").to_numpy()[first]].tolist())
        least = sharing_pages if table.column("more")[0].as_py() == 0 else 1
        # Places matter only in pages whose text is still to be settled.
        rows = [(code, n, [x for x in places if x[0] in is_open]) for code, n, places in shared_runs(
            ids, [np.frombuffer(t, np.uint64) for t in texts], shared_words) if n >= least]
        return pa.table({
            "host": pa.array([table.column("host")[0].as_py()] * len(rows), pa.string()),
            "run": pa.array([r[0] for r in rows], pa.int64()),
            "pages": pa.array([r[1] for r in rows], pa.int64()),
            "places": pa.array([[{"page": p, "start": s} for p, s in r[2]] for r in rows],
                               pa.list_(pa.struct([("page", pa.int64()), ("start", pa.int32())])))})

    runs = saved(dealt.groupBy("host", "part").applyInArrow(
        sort, "host string, run long, pages long, places array<struct<page: long, start: int>>"),
        "page_text")
    common = saved(runs.groupBy("host", "run").agg(F.sum("pages").alias("all")).where(
        F.col("all") >= sharing_pages).select("host", "run"), "page_text")
    found = runs.where(F.size("places") > 0).join(common, ["host", "run"]).select(
        "host", F.explode("places").alias("at"))
    return found.select("host", "at.page", F.explode(F.sequence(
        "at.start", F.col("at.start") + (shared_words - 1))).alias("word")).groupBy(
        "host", "page").agg(F.collect_set("word").alias("covered"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html), with its length in characters.

    Blocks are joined by an empty line. A NULL or empty html gives an empty text, a page without an
    address belongs to a host without a name, and repeated rows give repeated results. Other columns
    are left out.
    """
    ready = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit(""))
                         .alias("html")).withColumns({"host": host(F.col("url")),
                                                      "page": F.xxhash64("html")})
    covered = saved(host_boilerplate(ready), "page_text")

    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page_blocks(page), places) for page, places in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    find_package_in_workers(ready)
    kind = pages.schema["page_id"].dataType.simpleString()
    return ready.join(covered, ["host", "page"], "left").select(
        "page_id", "url", "html", "covered").mapInArrow(
        text, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, folder, "pages"))
