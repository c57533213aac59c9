"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule rejects a text when one of its shares (symbols, repeated lines, ...) lies above a
cutoff. Cutoffs are chosen per stratum from labelled documents that took no part in designing
the rules: going from the mildest cutoff down, each is tested with an exact binomial test of
"good documents are rejected more often than allowed", and the walk stops at the first cutoff
that fails. The allowed rate is divided among the rules and the error probability among all
strata and rules, so with probability 1 - ``error`` no stratum loses more than ``most_rejected``
of its good documents to these rules.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import find_package_in_workers, saved, window_hashes, word_hashes, unused_name
from rillflow.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 5

METRICS = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
           "n_repeat_words long, n_distinct long, n_capitals long")

# Rule name: share of the text that counts against it.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
# Cutoffs are multiples of 1 / STEPS.
STEPS = 50


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words inside a run of ``width`` words that occurs twice or more, first run included."""
    runs = window_hashes(word_hashes(words), width)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(starts)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The figures named in ``METRICS``; zeros for NULL."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    joined = b"".join(words)
    return (len(words), len(joined.decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), len(set(words)),
            len(joined) - len(joined.translate(None, CAPITALS)))


def text_metrics(text: Column) -> Column:
    """The figures of ``measure`` for a text column, as a struct."""

    @F.arrow_udf(f"struct<{METRICS.replace(' long', ': long')}>")
    def metrics(texts: pa.Array) -> pa.Array:
        names = [x.split()[0] for x in METRICS.split(", ")]
        found = np.array([measure(x) for x in texts.to_pylist()], np.int64).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(names))], names)

    return metrics(text.cast("string").cast("binary"))


def _level(metrics: str, rule: str) -> Column:
    """A rule's share in steps, rounded up: the share lies above cutoff c if this exceeds c."""
    part, whole = RULES[rule]
    return F.coalesce(F.ceil(F.try_divide(F.col(f"{metrics}.{part}") * STEPS,
                                          F.col(f"{metrics}.{whole}"))), F.lit(0)).cast("int")


def rejects_few(rejected: int, total: int, rate: float, error: float) -> bool:
    """Exact binomial test: seeing so few rejections has a probability of at most ``error`` if
    the true rate is ``rate`` or more."""
    chance = 0.0
    for k in range(rejected + 1):
        chance += math.exp(math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                           + k * math.log(rate) + (total - k) * math.log1p(-rate))
        if chance > error:
            return False
    return True


def choose_cutoffs(levels: dict[tuple, dict[int, tuple[int, int]]], most_rejected: float,
                   error: float) -> dict[tuple, int]:
    """Cutoffs, in steps, by (stratum, rule), from counts of good and bad labelled documents at
    each level. Of the cutoffs that pass, the one that rejects most bad documents for the good
    ones lost is kept, the mildest of equals."""
    rate = most_rejected / len(RULES)
    # Strata too small to pass with no rejection at all are not tested.
    able = {k: v for k, v in levels.items()
            if rejects_few(0, sum(good for good, _ in v.values()), rate, error)}
    chosen = {}
    for key, counts in able.items():
        total = sum(good for good, _ in counts.values())
        good = bad = best = 0
        for cutoff in range(STEPS - 1, -1, -1):
            good += counts.get(cutoff + 1, (0, 0))[0]
            bad += counts.get(cutoff + 1, (0, 0))[1]
            if not rejects_few(good, total, rate, error / len(able)):
                break
            if bad - 10 * good > best:
                best, chosen[key] = bad - 10 * good, cutoff
    return chosen


def certified_cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float = 0.02,
                      error: float = 0.05) -> dict[tuple, int]:
    """Cutoffs by (stratum, rule) from all labelled documents.

    ``measured`` has id, stratum and the struct m of ``text_metrics``; ``labels`` has id and
    good (1 or 0). Only counts per stratum, rule and level reach the driver."""
    spread = measured.join(labels.where("good is not null"), "id").select(
        "stratum", "good", F.explode(F.array(*(
            F.struct(F.lit(r).alias("rule"), _level("m", r).alias("level")) for r in RULES)))
        .alias("x"))
    counts = spread.groupBy("stratum", "x.rule", F.least("x.level", F.lit(STEPS)).alias("level")).agg(
        F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") != 1).alias("bad"))
    levels: dict[tuple, dict[int, tuple[int, int]]] = {}
    for row in counts.toLocalIterator():
        levels.setdefault((row.stratum, row.rule), {})[row.level] = (row.good, row.bad)
    return choose_cutoffs(levels, most_rejected, error)


def verdict(cutoffs: dict[tuple, int], stratum: Column, metrics: str = "m") -> tuple[Column, Column]:
    """Whether a text fails the fixed rules, and whether it is kept after all rules."""
    words, repeats = F.col(f"{metrics}.n_words"), F.col(f"{metrics}.n_repeat_words")
    failed = (words < 10) | (100 * repeats > 20 * words)
    over = F.lit(False)
    for (name, rule), cutoff in sorted(cutoffs.items(), key=str):
        over = over | (stratum.eqNullSafe(F.lit(name)) & (_level(metrics, rule) > cutoff))
    return failed, ~failed & ~over


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", stratum_col: str = "lang",
                  good_col: str = "quality") -> DataFrame:
    """Measures every text and decides whether it is kept.

    Returns one row per input row: the id, the figures in ``METRICS``, ``base_failed`` (fewer than
    10 words, or over 20% of them in repeated five-word runs) and ``kept``: it passes those and the
    certified cutoffs of its stratum. Strata with too few good labels for a guarantee are judged by
    the fixed rules alone, and so is everything if ``labels`` is empty.

    A NULL or empty text has no words and fails. A NULL stratum is a stratum of its own. Other
    columns are ignored.
    """
    find_package_in_workers(docs)
    measured = saved(docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                                 text_metrics(F.col(text_col)).alias("m")), "quality-rules")
    cutoffs = certified_cutoffs(measured, labels.select(
        F.col(id_col).alias("id"), F.col(good_col).alias("good")))
    failed, kept = verdict(cutoffs, F.col("stratum"))
    return measured.select(F.col("id").alias(id_col), "m.*", failed.alias("base_failed"),
                           kept.alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", stratum_col: str = "lang",
                        good_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns as they were.

    NULL and empty texts fail and go; rows that repeat an id are judged one by one."""
    find_package_in_workers(docs)
    measured = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                           text_metrics(F.col(text_col)).alias("m"))
    cutoffs = certified_cutoffs(measured, labels.select(
        F.col(id_col).alias("id"), F.col(good_col).alias("good")))
    own = unused_name(docs, "_metrics")
    failed, kept = verdict(cutoffs, F.col(stratum_col), own)
    return docs.withColumn(own, text_metrics(F.col(text_col))).where(kept).drop(own)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and the keep decision for every document."""
    judged = judge_quality(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")
