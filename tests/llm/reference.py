"""Plain single-machine versions of the text operators, and small texts to run them on."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Invented texts: random words, copies, copies with changed words, one passage shared by many,
    and odd rows (NULL, empty, blank, one word, symbols, repeated words, characters outside ASCII)."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgéßñ", k=draw.randint(2, 7)))
    texts: list[str | None] = []
    passage = " ".join(word() for _ in range(60))
    for _ in range(25):
        texts.append(" ".join(word() for _ in range(draw.randint(5, 200))))
    for _ in range(10):
        texts.append(f"{word()} {word()}\n{passage}\n{word()}")
    base = [word() for _ in range(120)]
    for changes in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 8]:
        copy = list(base)
        for _ in range(changes):
            copy[draw.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    return texts + [None, "", "  \n\t ", "One", "one", "a b", "A B", "## $$ |", "la " * 300,
                    "Ünï çödé Ünï", passage.upper(), passage, "x" * 5000, " leading and trailing "]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with further columns that operators use as names of their own."""
    rows = [(i, t, ["en", "de", None][i % 3], f"site{i % 13}", i, "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n long, words string, pos int")


def linked_groups(texts: list[str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id per text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = [w for w in spaced_words((text or "").translate(ASCII_LOWER))]
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}
                    if words else set())
    root = list(range(len(texts)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def repeated_bytes(texts: list[str | None], length: int) -> list[list[bool]]:
    """Per text, whether each byte lies in a string that starts more than once in all texts."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    marks = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        marks.append(gone)
    return marks


def benchmark_hits(text: str | None, items: list[tuple[int, str | None]],
                   width: int) -> tuple[int, set[int]]:
    """Words of a text inside windows of items, and the items met."""
    words, hit, met = plain_words(text), set(), set()
    windows = defaultdict(set)
    for item, content in items:
        found = plain_words(content)
        for i in range(max(1, len(found) - width + 1) if found else 0):
            windows[tuple(found[i:i + width])].add(item)
    for window, ids in windows.items():
        for i in range(len(words) - len(window) + 1):
            if tuple(words[i:i + len(window)]) == window:
                hit.update(range(i, i + len(window)))
                met |= ids
    return len(hit), met
