"""Main text of web pages. All pages are made up for the tests."""

import random

import numpy as np
import pytest

from rillflow.llm import page_text
from rillflow.llm.page_text import extract_text, main_text, page_blocks, shared_runs
from tests.conftest import spark


def text_of(page):
    return main_text(page_blocks(page))


@pytest.mark.parametrize("page,text", [
    ("", ""),
    ("just  words\n &lt;here&gt; &#233;&nbsp;x", "just words <here> é x"),
    ("<article><h1>Title</h1><p><b>One\n two.<br><p>Three</p>tail</article>",
     "Title\n\nOne two.\n\nThree\n\ntail"),
    ("<title>t</title><script>var a='</p><article>no</article>';</script><nav>menu</nav>"
     "<article>a<b>b</b>c<!-- > no --></article><footer>f</footer>", "abc"),
    ("<form id=all><nav>menu<article><p title='a > b'>text</form></article>", "text"),
    ("<main><p>text<div class='share-buttons'>share</div><p class=notice>we<p>more"
     "<section id='comments'><article class=comment>first!</article></section></main>",
     "text\n\nmore"),
    ("<body class='sidebar'><div class='has-sidebar'>text<aside>side</aside></div>", "text"),
    ("<article><header><h1>T</h1></header>x<button><div>b</div></button> y<footer>f</footer></article>",
     "T\n\nx y"),
    ("<article><ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table>1 < 2 & 3</article>",
     "a\n\nb\n\n1 2\n\n3\n\n1 < 2 & 3"),
    ("<article>open comment <!-- to the end", "open comment"),
    ("<ARTICLE>x<SCRIPT>never closed", "x"),
])
def test_blocks(page, text):
    assert text_of(page) == text


def test_long_page():
    page = "<article>" + "<p>" + "word " * 500_000 + "<div>" * 20_000 + "end"
    assert text_of(page) == " ".join(["word"] * 500_000) + "\n\nend"


def test_shared_runs_match_counting():
    draw = random.Random(1)
    streams = [np.array(draw.choices(range(1, 4), k=draw.randint(0, 40)), np.uint64) for _ in range(30)]
    want = {}
    for page, words in enumerate(streams):
        for i in range(len(words) - 4):
            want.setdefault(tuple(words[i:i + 5].tolist()), []).append((page + 100, i))
    got = list(shared_runs(np.arange(100, 130), streams, 5))
    assert sorted(sorted(places) for _, _, places in got) == sorted(map(sorted, want.values()))
    assert all(n == len({p for p, _ in places}) for _, n, places in got)
    assert len({code for code, _, _ in got}) == len(want)


@pytest.mark.parametrize("at_once", [1_000_000, 60])
def test_boilerplate_of_a_host_goes(spark, monkeypatch, at_once):
    """Also where the host's pages are dealt into several parts."""
    monkeypatch.setattr(page_text, "WORDS_AT_ONCE", at_once)
    draw = random.Random(2)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    notice, twice = words(12), words(30)
    rows, want = [], {}
    for i in range(20):
        body, name = words(40), words(1)
        rows.append((i, "http://a.example/x", f"<div>Hello {name} {notice}</div><div>{body}</div>", 1))
        want[i] = f"Hello {name}\n\n{body}"
    # The same words on another host, and on two pages only, are no boilerplate.
    for i, address in ((30, "http://b.example"), (31, None)):
        rows.append((i, address, f"<div>{notice}</div>", 1))
        want[i] = notice
    for i, start in ((40, "x"), (41, "y")):
        rows.append((i, "https://A.example:80/", f"{start} {twice}", 1))
        want[i] = f"{start} {twice}"
    # Copies of one page count once.
    rows += [(i, "http://c.example", f"<p>{twice}", 1) for i in range(50, 55)]
    want |= {i: twice for i in range(50, 55)}
    rows += [(60, "http://a.example", None, 1), (61, "", "", 1),
             (62, "http://a.example", f"<article>{notice}</article>", 1)]
    want |= {60: "", 61: "", 62: notice}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = {r.page_id: (r.text, r.n_chars) for r in got.collect()}
    assert found == {i: (t, len(t)) for i, t in want.items()}
    assert extract_text(pages.limit(0)).count() == 0
