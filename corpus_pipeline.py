"""Turns a crawled corpus into packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import saved
from rillflow.llm.decontaminate import find_contamination
from rillflow.llm.line_dedup import remove_boilerplate
from rillflow.llm.near_duplicates import similar_groups
from rillflow.llm.packing import pack_documents, tokenizer_path
from rillflow.llm.quality_rules import keep_good_documents
from rillflow.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids are not listed. The list is written first, so that Spark knows its
    size when it plans the join."""
    return docs.join(saved(ids.select("doc_id"), "pipeline"), "doc_id", "left_anti").select(
        *docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes boilerplate lines out of the texts and corrects their lengths."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of every group of near-duplicates."""
    return _without(docs, similar_groups(docs).where("component_id <> doc_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark items."""
    return _without(docs, find_contamination(docs, read_table(spark, folder, "benchmark")).where(
        "contaminated"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every piece of every document in training sequences."""
    return pack_documents(docs, tokenizer_path(), with_ids=False)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in a folder of tables. Each result is written to the
    shared checkpoint folder and read again, so a failure costs one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return docs
