"""Benchmark decontamination: documents that contain passages of benchmark items.

A prefix-filtered set join. Every window of an item is a set of word shingles that a document
must contain entirely, so one shingle of it, its prefix, has to occur in the document. The
corpus-wide frequency of each benchmark shingle is counted first, and the rarest one becomes
the prefix. Places in documents where a prefix occurs are the only candidates: the window must
fit between the document's ends around that place, and its words must match one by one.
Everything is declared with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import saved
from rillflow.llm.words import plain_words, small, with_grams
from rillflow.sources.tables import read_table

SHINGLE_WORDS = 3
BROADCAST_ROWS = 500_000


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct runs of ``window_words`` consecutive item words, with the items they come from;
    a shorter item is one window."""
    words = items.select("item_id", plain_words(F.col("text")).alias("words")).where(
        F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window_words)))
        .alias("window")).groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _prefixes(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """For each window its rarest shingle in the documents, with the shingle's offset."""
    grams = [f"g{i}" for i in range(width)]
    own = with_grams(windows.withColumn("words", F.col("window")), width).where(
        F.col(grams[-1]).isNotNull()).drop("words")
    known = small(own.select(*grams).distinct(), BROADCAST_ROWS)
    counts = with_grams(docs.select("words"), width).drop("words").join(known, grams).groupBy(*grams).agg(
        F.count("*").alias("times"))
    # A shingle that no document has rules its window out, so the inner join drops nothing.
    counted = own.join(counts, grams, "left").withColumn("times", F.coalesce("times", F.lit(0)))
    return counted.groupBy("window").agg(
        F.first("items").alias("items"),
        F.min(F.struct("times", "pos", *grams)).alias("rarest")).where("rarest.times > 0").select(
        "window", "items", F.col("rarest.pos").alias("offset"), *(f"rarest.{g}" for g in grams))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", window_words: int = 13) -> DataFrame:
    """Marks documents that hold ``window_words`` consecutive words of a benchmark item.

    ``items`` has the columns ``item_id`` and ``text``. Returns one row per document id:
    ``n_words``, ``n_hit`` (words inside an occurrence of any window), ``items`` (sorted ids, as
    text, of items with an occurring window) and ``contaminated``: at least one word in twenty is
    hit. Words are runs of digits, letters a-z and characters outside ASCII, A-Z in lower case.

    A NULL or empty text has no words and is clean; an item without words matches nothing; an
    item shorter than a window is looked for whole. Rows that repeat an id count as one document
    with the words of all of them hit together. Other columns are ignored.
    """
    ready = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    windows = saved(_windows(items, window_words), "decontaminate")
    lengths = sorted(x[0] for x in windows.select(
        F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect())
    found = None
    for width in lengths or [SHINGLE_WORDS]:
        grams = [f"g{i}" for i in range(width)]
        prefixes = saved(_prefixes(ready, windows.where(
            F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == width), width), "decontaminate")
        side = small(prefixes, BROADCAST_ROWS)
        places = with_grams(ready, width)
        start = F.col("pos") - F.col("offset")
        if side is prefixes:
            # The positions will be shuffled, so the word lists stay behind.
            places = places.drop("words").join(side, grams).where(start >= 0)
        else:
            places = places.join(side, grams).where((start >= 0) & (F.slice(
                "words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")))
        places = places.select(F.col("id").alias("at"), start.alias("start"), "window", "items")
        found = places if found is None else found.unionByName(places)
    # Every place is checked word by word here, where each text is read once.
    candidates = saved(found.groupBy("at").agg(F.collect_list(F.struct(
        "start", "window", "items")).alias("places")), "decontaminate")
    hits = F.filter("places", lambda x: F.slice(
        "words", x["start"] + 1, F.size(x["window"])) == x["window"])
    checked = ready.join(candidates, F.col("id").eqNullSafe(F.col("at")), "left").select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(hits, F.array()).alias("hits"))
    merged = checked.groupBy("id").agg(F.max("n_words").alias("n_words"),
                                       F.flatten(F.collect_list("hits")).alias("hits"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(
        h["start"], h["start"] + F.size(h["window"]) - 1))))
    ids = F.array_sort(F.transform(F.array_distinct(F.flatten(F.col("hits.items"))),
                                   lambda x: x.cast("string")))
    result = merged.select(F.col("id").alias(id_col), "n_words",
                           F.size(covered).cast("long").alias("n_hit"), ids.alias("items"))
    return result.withColumn("contaminated", (F.col("n_hit") > 0)
                             & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of the items met."""
    found = find_contamination(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")
