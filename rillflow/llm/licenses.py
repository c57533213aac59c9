"""License scan by diagonal voting.

The word pairs of every text are joined to the positions they have in license templates. A
match at text position p and template position t votes for the diagonal p - t. An unbroken
quotation puts all its votes on one diagonal; inserted or missing words move the rest to a
neighbouring one, so neighbouring diagonals are merged before a span is judged by the share of
the template that it holds. Licenses quote each other's wording, so a span must also hold the words
that tell its license from others: name, version and variant.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.words import plain_words, with_grams
from rillflow.sources.tables import read_table

# Phrases that must stand word for word.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Notices and openings of license texts; a span may differ from them in some words, but not in
# those in brackets.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the [Apache License], Version [2.0]",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
        # Other licenses have the same disclaimer; the address before it tells whose it is.
        "[apache.org/licenses/LICENSE-2.0] "
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
        "ANY KIND, either express or implied.",
    ],
    "bsd": [
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "cc-by-nc-4.0": ["Licensed under [CC BY-NC 4.0]"],
    "cc-by-4.0": [
        "This work is licensed under a [Creative Commons Attribution 4.0] International License",
    ],
    "gpl-3.0": [
        "This work is licensed under the [GNU General Public License], [version 3]",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the [GNU General Public License] as published by the Free Software Foundation, either "
        "[version 3] of the License, or (at your option) any later version.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, [provided that the above copyright notice] and this "
        "permission notice appear in all copies",
    ],
    "mit": [
        "Released under the [MIT License]",
        "Permission is hereby granted, [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), [to deal in] the Software "
        "without restriction",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ],
    "unlicense": ["This is [free and unencumbered software] released into the public domain"],
}

# Diagonals this close belong to one quotation with words added or left out.
DIAGONAL_GAP = 3
# A span counts if it holds at least this share of the template's word pairs.
LEAST_SHARE = 0.7


def _positions(spark: SparkSession) -> DataFrame:
    """The template word pairs: hash, both words, template number, label, position and count; a bit
    for each pair that tells the license from others, and all such bits of the template."""
    rows = []
    texts = [(k, v, True) for k, v in PHRASES.items()]
    texts += [(k, v, False) for k, several in TEMPLATES.items() for v in several]
    for number, (label, text, exact) in enumerate(texts):
        # Every second part is one in brackets.
        parts = [re.findall("[0-9a-z]+", x) for x in re.split(r"[\[\]]", text.lower())]
        words = [(w, i) for i, part in enumerate(parts) for w in part]
        telling = [t for t, ((_, i), (_, j)) in enumerate(zip(words, words[1:]))
                   if i == j and i % 2]
        bits = {t: 1 << k for k, t in enumerate(telling)}
        rows += [(number, label, exact, t, len(words) - 1, a, b, bits.get(t, 0), sum(bits.values()))
                 for t, ((a, _), (b, _)) in enumerate(zip(words, words[1:]))]
    made = spark.createDataFrame(rows, "template int, label string, exact boolean, t int, "
                                       "pairs int, a string, b string, bit long, bits long")
    return made.withColumn("hash", F.xxhash64("a", "b"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements of every text.

    Returns one row per document id: ``n_words``; ``phrase_starts`` (word positions, from 0, at
    which one of ``PHRASES`` stands word for word, one entry per phrase and place);
    ``phrase_labels``; ``labels`` (those and the labels of ``TEMPLATES`` found by voting, sorted);
    ``spans`` (label, first and last word, share of the template) and ``score``, the largest
    share, 0 without any span.

    A NULL or empty text has no words and no labels. Rows that repeat an id count as one document,
    whose votes add up. Other columns are ignored.
    """
    ready = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    pairs = with_grams(ready, 2).select("id", F.size("words").cast("long").alias("n_words"), "pos",
                                        "g0", "g1", F.xxhash64("g0", "g1").alias("hash"))
    # The templates above are a fixed short list, so their side is always small.
    votes = pairs.join(F.broadcast(_positions(docs.sparkSession)), "hash", "left").withColumn(
        "label", F.when((F.col("g0") == F.col("a")) & (F.col("g1") == F.col("b")), F.col("label")))
    votes = votes.where(F.col("label").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
    matched = F.col("label").isNotNull()
    diagonals = votes.groupBy(
        "id", F.when(matched, F.col("template")).alias("template"),
        F.when(matched, F.col("pos") - F.col("t")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("exact").alias("exact"), F.first("pairs").alias("pairs"),
        F.bit_or("bit").alias("bit"), F.first("bits").alias("bits"),
        F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    # Neighbouring diagonals of one template form a span; phrases allow none.
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along)
                                         > DIAGONAL_GAP), F.lit(True))
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn(
        "span", F.sum("apart").over(along)).groupBy("id", "template", "span").agg(
        F.max("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("exact").alias("exact"), F.min("first").alias("first"),
        (F.max("last") + 1).alias("last"), (F.bit_or("bit") == F.first("bits")).alias("told"),
        F.least(F.sum("votes") / F.first("pairs"), F.lit(1.0)).alias("share"))
    phrase = F.col("exact") & (F.col("share") == 1)
    good = phrase | (~F.col("exact") & F.col("told") & (F.col("share") >= LEAST_SHARE))
    found = F.struct("label", "first", "last", "share")
    return spans.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(phrase, F.col("first").cast("long")))).alias(
            "phrase_starts"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set(F.when(good, F.col("label")))).alias("labels"),
        F.array_sort(F.collect_list(F.when(good, found))).alias("spans"),
        F.coalesce(F.max(F.when(good, F.col("share"))), F.lit(0.0)).alias("score")
    ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and a confidence for every document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
