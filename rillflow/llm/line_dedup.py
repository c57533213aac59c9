"""Removes boilerplate lines that spread over many sites.

The spread of a line is the number of distinct sites that show it, estimated by HyperLogLog
sketches that merge in the aggregation; only lines whose estimate lies near the threshold get an
exact distinct count. A copied document spreads its lines too, but that is left to document
deduplication: all copies of a text count as one document, on the site of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import saved, unused_name
from rillflow.sources.tables import read_table

SKETCH_LG_K = 12
# Three standard errors of such a sketch.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_LG_K / 2)


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """Lines long enough to judge: document, site, position, and hashes of the line and of the
    whole text."""
    rows = docs.select("id", "site", F.xxhash64("text").alias("copy"), F.posexplode(
        F.split(F.coalesce("text", F.lit("")), "\n")).alias("pos", "x"))
    return rows.where(F.length(F.trim("x")) >= least_chars).select(
        "id", "site", "copy", "pos", F.xxhash64(F.trim("x")).alias("line"))


def _spread(lines: DataFrame, exact: bool) -> DataFrame:
    """Per line: first document and distinct sites, where every text counts on one site."""
    texts = lines.groupBy("line", "copy").agg(
        F.min("id").alias("first"),
        F.min(F.when(F.col("site").isNotNull(), F.struct("id", "site")))["site"].alias("site"))
    sites = F.count_distinct("site") if exact else F.hll_sketch_estimate(
        F.hll_sketch_agg("site", SKETCH_LG_K))
    return texts.groupBy("line").agg(F.min("first").alias("first"), sites.alias("sites"))


def _places_of(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The places of the chosen lines. They are written before anything counts them: a join that
    ends a job can split a frequent line over tasks, and its counts then merge from partial ones."""
    return saved(lines.join(saved(chosen.select("line"), "line-dedup"), "line"), "line-dedup")


def boilerplate_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """Lines on at least ``least_sites`` sites: (line, first), where first is the smallest
    document id that has it."""
    common = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= least_sites)
    known = _places_of(lines, common)
    rough = saved(_spread(known, exact=False), "line-dedup")
    close = F.abs(F.col("sites") - least_sites) <= max(least_sites * SKETCH_ERROR, 1.0)
    exact = _spread(_places_of(known, rough.where(close)), exact=True)
    return rough.where(~close).unionByName(exact).where(
        F.col("sites") >= least_sites).select("line", "first")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source", least_sites: int = 10, least_chars: int = 1,
                       count_col: str | None = None) -> DataFrame:
    """Removes boilerplate lines from every text, except in the document with the smallest id
    that has them, so that one copy stays in the corpus. Boilerplate is what at least
    ``least_sites`` sites show; equal texts count once, on the site of the smallest id.

    Lines end at newlines and are compared without surrounding spaces. Blank lines are never
    removed, nor are those shorter than ``least_chars``. All rows and columns of ``docs`` stay; ``count_col`` names
    an additional column for the number of removed lines. Texts without removed lines come back
    unchanged, NULL included. Rows with a NULL id are left as they are; a NULL site counts as no
    site; rows that repeat an id lose the same lines.
    """
    ready = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(site_col).alias("site"))
    lines = _lines(ready, least_chars)
    found = saved(boilerplate_lines(lines, least_sites), "line-dedup")
    own_id, own_places = unused_name(docs, "_id"), unused_name(docs, "_places")
    places = lines.join(found, "line").where(F.col("id") > F.col("first")).groupBy(
        F.col("id").alias(own_id)).agg(F.collect_set("pos").alias(own_places))
    joined = docs.join(places, F.col(id_col) == F.col(own_id), "left")
    removed = F.col(own_places)
    kept = F.transform(F.filter(F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(
        x.alias("line"), i.alias("pos"))), lambda x: ~F.array_contains(removed, x["pos"])),
        lambda x: x["line"])
    result = joined.withColumn(text_col, F.when(removed.isNull(), F.col(text_col)).otherwise(
        F.array_join(kept, "\n")))
    if count_col:
        result = result.withColumn(count_col, F.coalesce(F.size(removed), F.lit(0)))
    return result.drop(own_id, own_places)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it shares with many sites."""
    return remove_boilerplate(read_table(spark, folder, "documents"),
                              count_col="n_removed").select("doc_id", "text", "n_removed")
