"""Toxicity categories by a classifier chain.

Linear models predict one category after the other, and each sees the probabilities of those
before it. Its training rows get these from models that were fitted without them, so that it
learns from predictions as uncertain as those it will meet.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import map_arrow, saved, word_hashes
from rillflow.llm.linear import fit_logistic, sigmoid
from rillflow.sources.tables import read_table

# Bounds of the fit: labelled documents of each kind, and words that the models look at.
FIT_DOCUMENTS = 10_000
FIT_WORDS = 150
FOLDS = 3

# Words that place a document already labelled toxic in a category of its own.
CATEGORIES = {
    "insult": ["idiot", "moron", "stupid", "clown", "loser"],
    "contempt": ["trash", "worthless", "pathetic", "disgusting", "scum"],
}

_SEPARATORS = bytes(x if 48 <= x < 58 or 97 <= x < 123 or x > 127 else 32 for x in range(256))


def distinct_words(text: bytes | None) -> set[bytes]:
    """Words of digits, letters and characters outside ASCII, A-Z in lower case."""
    return set((text or b"").lower().translate(_SEPARATORS).split())


def _word_lists(docs: DataFrame) -> DataFrame:
    """The codes of the distinct words of every text (id, text). They take half the room of the
    text itself, so they are what is shuffled."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([_codes(distinct_words(x))
                                        for x in batch.column(1).to_pylist()],
                                       pa.list_(pa.int32()))], ["id", "words"])

    return map_arrow(docs, rows, "id long, words array<int>")


def _codes(words: Iterable[bytes]) -> np.ndarray:
    """32-bit hashes of words; the few words that share one count as the same feature."""
    return (word_hashes(list(words)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def telling_words(known: DataFrame, total: int, bad: int, most: int) -> list[int]:
    """Codes of the words whose presence says most about the label, by a signed chi-square
    statistic over all labelled documents (words, toxic), of which ``bad`` are toxic."""
    if not bad or bad == total:
        return []
    expected = F.col("n") * bad / total
    counts = known.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("bad")).where("bad > 1")
    gain = (F.col("bad") - expected) * F.abs(F.col("bad") - expected) / expected
    return [r.word for r in counts.orderBy(gain.desc(), "word").limit(most).collect()]


def _least_hashes(rows: DataFrame, count: int, most: int) -> DataFrame:
    """At most ``most`` of ``count`` rows, those with the least id hashes. Hashes spread evenly, so
    a cut a little above the share wanted leaves few rows to sort."""
    share = min(1.0, (most + 10 * most ** 0.5 + 10) / max(count, 1))
    order = F.xxhash64("id")
    return rows.where(order <= int(share * (2 ** 64 - 2 ** 12)) - 2 ** 63).orderBy(
        order, "id").limit(most)


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray,
              times: np.ndarray) -> list[np.ndarray]:
    """One weight vector per column of ``labels``, for features ``x`` and the probabilities of
    the columns before. Each row counts ``times`` times."""
    chain = []
    for y in labels.T:
        outside = np.zeros(len(x))
        for k in range(FOLDS):
            rest = fold != k
            outside[~rest] = sigmoid(x[~rest] @ fit_logistic(
                x[rest], y[rest], 0.1, times=times[rest]))
        chain.append(fit_logistic(x, y, 0.1, times=times))
        x = np.column_stack([x, outside])
    return chain


def apply_chain(x: np.ndarray, chain: list[np.ndarray]) -> np.ndarray:
    """Probabilities, one column per category."""
    before = x.shape[1]
    for weights in chain:
        x = np.column_stack([x, sigmoid(x @ weights)])
    return x[:, before:]


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, list[str]],
                   id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
                   fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """The probability of every category for every text, then of being toxic at all
    (``toxicity``), and ``toxic``: that probability is at least one half.

    ``labels`` holds ids with 1 (toxic) or 0; NULLs are left out. A labelled toxic document belongs
    to the categories whose words it has. The words that the models look at are chosen from all
    labelled documents; the fit takes at most ``fit_documents`` of each kind, those with the least
    id hashes, and each counts for its share of all labelled documents of its kind. Without toxic
    labels every probability is 0.

    A NULL or empty text has no words. Repeated rows are scored alike; other columns are ignored.
    """
    ready = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").cast("binary").alias("text"))
    marked = labels.where(F.col(toxic_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
    # Labels grow with the documents, so both sides are shuffled at every size.
    known = saved(_word_lists(ready).join(marked.hint("merge"), "id"), "toxicity")
    total, bad = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    vocabulary = telling_words(known, total, bad, FIT_WORDS)
    place = {w: i for i, w in enumerate(vocabulary)}

    def vectors(lists: list) -> np.ndarray:
        x = np.zeros((len(lists), len(place) + 1))
        x[:, -1] = 1
        for i, words in enumerate(lists):
            x[i, [place[w] for w in words if w in place]] = 1
        return x

    rows, times = [], []
    seeds = {name: {*_codes(w.encode() for w in several).tolist()}
             for name, several in categories.items()}
    used = F.array(*(F.lit(w).cast("int") for w in {*vocabulary}.union(*seeds.values())))
    small = known.select("id", "toxic", F.array_intersect("words", used).alias("words"),
                         F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold"))
    for value, count in ((1, bad), (0, total - bad)):
        taken = _least_hashes(small.where(F.col("toxic") == value), count, fit_documents).collect()
        rows += taken
        times += [count / len(taken)] * len(taken) if taken else []
    truth = np.array([[*(r.toxic and not several.isdisjoint(r.words)
                         for several in seeds.values()), r.toxic] for r in rows], float)
    x = vectors([r.words for r in rows])
    chain = fit_chain(x, truth, np.array([r.fold for r in rows]),
                      np.array(times)) if vocabulary else []
    names = [*categories, "toxicity"]

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = vectors([_codes(distinct_words(t)).tolist()
                         for t in batch.column(1).to_pylist()])
        chances = apply_chain(found, chain) if chain else np.zeros((len(found), len(names)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c) for c in chances.T)], ["id", *names])

    return map_arrow(ready, score, "id long, " + ", ".join(f"{n} double" for n in names)).select(
        F.col("id").alias(id_col), *names, (F.col("toxicity") >= 0.5).alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity categories and verdict for every document."""
    return score_toxicity(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "labels"), CATEGORIES)
