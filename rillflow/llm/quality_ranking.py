"""Quality scores learned from preferences.

A Bradley-Terry model: the chance that a good document is preferred to a poor one is the logistic
function of the difference of their scores, and a score is a weighted sum of text features. So the
weights come from a logistic fit on feature differences of preference pairs. The quantile of the
scores of all labelled documents with the fewest mistakes then separates good from poor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import find_package_in_workers, saved
from rillflow.llm.linear import fit_logistic
from rillflow.llm.quality_rules import text_metrics
from rillflow.sources.tables import read_table

# Labelled documents of each kind that the fit uses at most, and preference pairs drawn of them.
FIT_DOCUMENTS = 20_000
FIT_PAIRS = 60_000
# Bins per unit of score in which labelled documents are counted.
BINS = 256


def features(m: str) -> Column:
    """Shares and averages from the figures of ``text_metrics``; square roots spread out the small
    shares that already tell clean text from junk."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{m}.{part}"), F.col(f"{m}.{whole}")), F.lit(0.0))

    return F.array(*(F.sqrt(share(*x)) for x in (
        ("n_symbols", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"),
        ("n_capitals", "word_chars"))),
        share("n_capitals", "word_chars"), share("n_repeat_words", "n_words"),
        # Long texts use words again; the root makes the share comparable between lengths.
        F.coalesce(F.try_divide(F.col(f"{m}.n_distinct"), F.pow(f"{m}.n_words", F.lit(0.9))),
                   F.lit(0.0)),
        F.least(share("word_chars", "n_words"), F.lit(20.0)) / 10,
        F.log1p(F.least(F.col(f"{m}.n_words"), F.lit(200))) / 5)


def fit_preferences(good: np.ndarray, poor: np.ndarray, pairs: int = FIT_PAIRS) -> np.ndarray:
    """Feature weights from random pairs of a good and a poor document."""
    if not len(good) or not len(poor):
        return np.zeros(good.shape[1])
    draw = np.random.default_rng(0)
    x = good[draw.integers(0, len(good), pairs)] - poor[draw.integers(0, len(poor), pairs)]
    # Each pair also counts the other way round, as the loss is symmetric.
    x[::2] *= -1
    return fit_logistic(x, (np.arange(pairs) % 2).astype(float))


def best_cut(bins: list[tuple[int, int, int]]) -> float:
    """The score that separates good from poor documents with the fewest mistakes, from (bin, good,
    poor) counts. It lies midway between two bins, or outside all if one verdict fits best."""
    if not bins:
        return 0.0
    place, good, poor = np.array(sorted(bins)).T
    below, above = np.append(place[0], place + 1), np.append(place, place[-1] + 1)
    wrong = np.append(0, good.cumsum()) + poor.sum() - np.append(0, poor.cumsum())
    best = int(np.argmin(wrong))
    return float(below[best] + above[best]) / 2 / BINS


def rank_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", good_col: str = "quality",
                 fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Scores every text between 0 and 1, higher for better quality: ``score``, and ``predicted``,
    1 from a score of 0.5.

    ``labels`` holds ids with 1 (good) or 0 (poor); other values and NULLs are left out. The fit
    takes at most ``fit_documents`` documents of each kind, those with the least id hashes; the
    limit between good and poor comes from all labels, and scoring covers all rows. Without labels
    of both kinds every score is 0.5. A NULL or empty text is scored as a text without words.
    Repeated rows are scored alike; other columns are ignored.
    """
    find_package_in_workers(docs)
    scored = saved(docs.select(F.col(id_col).alias("id"), text_metrics(F.col(text_col)).alias("m"))
                   .select("id", features("m").alias("x")), "quality-ranking")
    known = scored.join(labels.select(F.col(id_col).alias("id"), F.col(good_col).alias("good")), "id")

    def sample(value: int) -> np.ndarray:
        rows = known.where(F.col("good") == value).orderBy(F.xxhash64("id"), "id").limit(
            fit_documents).select("x").collect()
        return np.array([r.x for r in rows], float).reshape(-1, 9)

    good, poor = sample(1), sample(0)
    weights = fit_preferences(good, poor)
    total = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    cut = 0.0
    if len(good) and len(poor):
        counts = known.groupBy(F.floor(total * BINS).alias("bin")).agg(
            F.count_if(F.col("good") == 1).alias("good"),
            F.count_if(F.col("good") == 0).alias("poor")).where("good + poor > 0")
        cut = best_cut([tuple(r) for r in counts.collect()])
    score = 1 / (1 + F.exp(cut - total))
    return scored.select(F.col("id").alias(id_col), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores for all documents; a third of them, by a checksum of the id, never lend
    their labels to the fit and can serve to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    ranked = rank_quality(read_table(spark, folder, "documents"), labels)
    return ranked.select("doc_id", held_out.alias("held_out"), "score", "predicted")
