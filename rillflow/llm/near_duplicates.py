"""Exact n-gram Jaccard join: groups of documents whose word n-gram sets are alike.

Candidate search. Two sets with a Jaccard similarity of at least t differ in at most
(1 - t) / t times the smaller set's size elements. Cutting the hash range into more parts than
that leaves some parts equal, so documents are looked up by the hash of each part. A part
holds several n-grams, so unrelated documents that share one common passage rarely meet, and no
n-gram frequency is needed.

Token-group matrix. Documents that meet gather around a leader, the one that shares most parts.
Links to leaders are checked first and joined into components. Documents connected by shared
parts form a group, so links never leave a group. Where a group still holds several components,
the matrix has the token union of the group with the number of holders of each token. Tokens that
a document holds alone bound its overlap with all others of the group, and with that the sizes a
partner can have. Only the size bands of the group that qualify are opened. Their members are
compared by a sketch that never overstates a difference, and exactly where it leaves a doubt.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import (find_package_in_workers, map_arrow, mixed, remove_folder, saved,
                                 shingle_set)
from rillflow.llm.components import connected_components
from rillflow.session import new_job_dir
from rillflow.sources.tables import read_table

# Slots of the sketch that tells how much two sets differ at least.
PARITY_BITS = 2048

# Each size band ends at this many times its start.
BAND_GROWTH = 1.4

# Sets whose common tokens are combined before a shuffle.
COMBINED_ROWS = 1000

# Tokens that one task counts.
COUNTED_TOKENS = 1_000_000


@lru_cache
def _bands(percent: int) -> tuple[list[int], list[int], list[int]]:
    """Size bands of the smaller set of a pair: first size, number of parts, and how many parts
    beyond one are sure to be equal. Sizes below the first band allow no difference at all."""
    start = math.ceil(percent / (100 - percent))
    starts, parts, spare = [], [], []
    while start < 1 << 40:
        end = max(math.ceil(start * BAND_GROWTH), start + start // 8 + 1)
        differ = (end - 1) * (100 - percent) // percent
        # Parts can be empty; the spare ones cover nearly all documents that have some.
        more = 1 + math.ceil(3 * differ * math.exp(-percent / (100 - percent)))
        starts.append(start)
        parts.append(differ + 1 + more)
        spare.append(more)
        start = end
    return starts, parts, spare


def part_signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes under which a set (sorted distinct 64-bit tokens) meets every different set that
    is at least ``percent`` percent similar."""
    starts, parts, spare = _bands(percent)
    n = len(tokens)
    if n < starts[0]:
        return np.empty(0, np.uint64)
    low = max(0, bisect_right(starts, -(-n * percent // 100)) - 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(tokens), dtype=np.uint64)])
    out = []
    for band in range(low, bisect_right(starts, n)):
        k = parts[band]
        cuts = np.arange(1, k, dtype=np.float64) * (2.0 ** 64 / k)
        at = np.concatenate([[0], np.searchsorted(tokens, cuts.astype(np.uint64)), [n]])
        code = mixed(sums[at[1:]] - sums[at[:-1]] + mixed(
            np.arange(k, dtype=np.uint64) + np.uint64(band << 40)))
        full = at[1:] > at[:-1]
        # Equal empty parts tell nothing, and count only for sets with more of them than spare.
        out.append(code[full] if k - full.sum() <= spare[band] else code)
    return np.concatenate(out)


def set_hash(tokens: np.ndarray) -> np.ndarray:
    """One 64-bit number (in an array) that stands for a whole set."""
    total = mixed(tokens + np.uint64(1)).sum(dtype=np.uint64, keepdims=True)
    return mixed(total + np.uint64(len(tokens)))


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document (id, text): set size, a hash of the whole set, and its part signatures."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, nodes, found = [], [], []
        for text in batch.column(1).to_pylist():
            tokens = shingle_set(text, width)
            sizes.append(len(tokens))
            nodes.append(set_hash(tokens))
            found.append(part_signatures(tokens, percent))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()),
             pa.array(np.concatenate(nodes).view(np.int64)),
             pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64))],
            ["id", "n", "node", "parts"])

    return map_arrow(docs, rows, "id long, n long, node long, parts array<long>")


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls in each of ``PARITY_BITS`` slots, as 64-bit numbers.
    Two sets differ in at least as many tokens as their bits do."""
    counts = np.bincount((tokens % np.uint64(PARITY_BITS)).astype(np.int64),
                         minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _tokens(texts: DataFrame, width: int) -> DataFrame:
    """The node of each text, its set as an array of hashes, its size, the eighth of the set
    whose hashes end in three zero bits, and its parity bits."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingle_set(x, width) for x in batch.column(0).to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([set_hash(x) for x in found]).view(np.int64)),
             pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64)),
             pa.array(np.diff(ends), pa.int64()),
             pa.array([x[x & np.uint64(7) == 0].view(np.int64) for x in found],
                      pa.list_(pa.int64())),
             pa.array([parity_bits(x) for x in found], pa.list_(pa.int64()))],
            ["node", "tokens", "n", "some", "bits"])

    return map_arrow(texts, rows, "node long, tokens array<long>, n long, some array<long>, "
                                  "bits array<long>")


def _linked(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose sets are similar enough, by exact comparison.

    Sizes and an eighth of each set are compared first: even if all the rest of the smaller set
    were common, most unrelated pairs would fall short, and their whole sets need not move."""
    ends = [tokens.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"),
                          F.col("some").alias(f"some_{x}")) for x in "ab"]
    known = F.size(F.array_intersect("some_a", "some_b")).cast("long")
    most = known + F.least(*(F.col(f"n_{x}") - F.size(f"some_{x}") for x in "ab"))
    pairs = saved(pairs.join(ends[0], "a").join(ends[1], "b").where(
        100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)).select("a", "b"),
        "near-duplicates")
    left = tokens.select(F.col("node").alias("a"), F.col("tokens").alias("left"))
    right = tokens.select(F.col("node").alias("b"), F.col("tokens").alias("right"))
    both = F.size(F.array_intersect("left", "right")).cast("long")
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Adds the component of each node; a node without links is its own."""
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))


def _held_by_several(parts: DataFrame) -> DataFrame:
    """The distinct (part, node) rows whose part several nodes hold, and a few others.

    The rows are sorted by ranges, so that equal parts stand together and a frequent part spreads
    over tasks, and each row is compared with its neighbours. Rows at the edge of a range stay, as
    their neighbours are not known there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row so far, whose next neighbour is still to come, and whether it stays anyway.
        part, node, stays = np.empty(0, np.int64), np.empty(0, np.int64), True
        rows = lambda p, n: pa.RecordBatch.from_arrays([pa.array(p), pa.array(n)], ["part", "node"])
        for batch in batches:
            if batch.num_rows:
                part = np.concatenate([part, batch.column(0).to_numpy()])
                node = np.concatenate([node, batch.column(1).to_numpy()])
                new = np.append(True, (part[1:] != part[:-1]) | (node[1:] != node[:-1]))
                part, node = part[new], node[new]
                same = part[1:] == part[:-1]
                before = np.append(stays, same)
                keep = before[:-1] | same
                yield rows(part[:-1][keep], node[:-1][keep])
                part, node, stays = part[-1:], node[-1:], bool(before[-1])
        yield rows(part, node)

    return parts.select("part", "node").repartitionByRange("part", "node").sortWithinPartitions(
        "part", "node").mapInArrow(compare, "part long, node long")


def _leaders(shared: DataFrame) -> DataFrame:
    """Every node with the leaders of its parts: the nodes that share most parts."""
    degree = shared.groupBy("node").agg(F.count("*").alias("degree"))
    top = shared.join(degree, "node").groupBy("part").agg(
        F.max(F.struct("degree", "node")).alias("top"))
    return shared.join(top, "part").select(
        F.col("node").alias("a"), F.col("top.node").alias("b")).where("a <> b").distinct()


def _held_alone(members: DataFrame) -> DataFrame:
    """Per row of ``members`` (place, alone): how many tokens of its set no other set of its group
    holds.

    A token of a group is one 64-bit hash of both. Should two of them ever be equal, a token counts
    as shared, which only makes the count smaller. Tokens that several of some neighbouring rows
    hold are reduced to one row without a place before the shuffle. Each part of the shuffle holds
    so few tokens that they are counted in memory."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, COMBINED_ROWS):
                group, place, tokens = batch.slice(start, COMBINED_ROWS).columns
                sizes = np.diff(tokens.offsets.to_numpy())
                salt = np.repeat(mixed(group.to_numpy().view(np.uint64)), sizes)
                keys, first, holders = np.unique(
                    mixed(tokens.flatten().to_numpy().view(np.uint64) ^ salt),
                    return_index=True, return_counts=True)
                # In the order of the sets, whose places then take little room in the shuffle.
                order = np.argsort(first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[order].view(np.int64)),
                     pa.array(np.repeat(place.to_numpy(), sizes)[first[order]],
                              mask=holders[order] > 1)], ["token", "place"])

    find_package_in_workers(members)
    held = members.select("group", "place", "tokens").mapInArrow(rows, "token long, place long")
    total = members.agg(F.sum("n")).first()[0] or 0
    return held.repartition(1 + total // COUNTED_TOKENS, "token").groupBy("token").agg(
        F.count("*").alias("rows"), F.max("place").alias("place")).where(
        "rows = 1 AND place IS NOT NULL").groupBy("place").agg(F.count("*").alias("alone"))


def _band(size: Column) -> Column:
    """Sizes within about 2% of each other."""
    return F.floor(F.log(size.cast("double")) * 50)


def _across(stars: DataFrame, tokens: DataFrame, components: DataFrame,
            percent: int) -> DataFrame:
    """Pairs of nodes from different components of a group that may still be linked. The node of
    the smaller component queries the group."""
    groups = connected_components(stars).withColumnRenamed("component", "group")
    placed = _with_component(groups, components)
    split = placed.groupBy("group").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where(
        "least <> most").select("group")
    weight = placed.groupBy("component").agg(F.count("*").alias("weight"))
    spark = tokens.sparkSession
    folder = new_job_dir(spark, "near-duplicates")
    members = saved(placed.join(split, "group").join(weight, "component").join(
        tokens.select("node", "tokens", "n", "bits"), "node").withColumn(
        "place", F.monotonically_increasing_id()), "near-duplicates", folder)
    known = saved(members.join(_held_alone(members), "place", "left").select(
        "node", "group", F.struct("weight", "component").alias("rank"), "n",
        F.coalesce("alone", F.lit(0)).alias("alone"), "bits"),
        "near-duplicates").withColumn("band", _band(F.col("n")))
    # The sets of the members are a second copy, and only the matrix needed them.
    remove_folder(spark, folder)
    # A partner's size s: at most n - alone tokens are common, at least s + alone are in either.
    least = F.ceil(F.col("n") * percent / 100)
    most = F.floor((F.col("n") - F.col("alone")) * 100 / percent) - F.col("alone")
    queries = known.where(most >= least).select(
        F.col("node").alias("a"), "group", F.col("rank").alias("rank_a"), F.col("n").alias("n_a"),
        F.col("alone").alias("alone_a"), F.col("bits").alias("bits_a"),
        F.explode(F.sequence(_band(least), _band(most))).alias("band"))
    # Bands that hold nothing but smaller components are not opened.
    held = known.groupBy("group", "band").agg(F.max("rank").alias("top"))
    opened = queries.join(held, ["group", "band"]).where("rank_a < top").drop("top")
    common = F.least(F.col("n") - F.col("alone"), F.col("n_a") - F.col("alone_a"))
    total = F.col("n") + F.col("n_a")
    differ = F.aggregate(F.zip_with("bits", "bits_a", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda so_far, more: so_far + more)
    return opened.join(known, ["group", "band"]).where(
        (F.col("rank_a") < F.col("rank"))
        & (100 * common >= percent * (total - common))
        & ((100 + percent) * differ <= (100 - percent) * total)).select(
        "a", F.col("node").alias("b"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Joins documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (set size) and ``component_id``, the
    smallest id that links lead to, itself included. Two documents link when
    100 * |A and B| >= percent * |A or B|; every link is found, whatever the size of a group.

    Words are lower-cased (A-Z) and split at ASCII white space. A text shorter than
    ``shingle_words`` words is one n-gram. NULL, empty and blank texts have an empty set and are
    linked with nothing. Ids are whole numbers without NULLs. Other columns are ignored. Equal
    sets are one node of the search, known by a 64-bit hash, so thousands of copies cost no more
    than one.
    """
    ready = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").cast("binary").alias("text"))
    spark = docs.sparkSession
    found = new_job_dir(spark, "near-duplicates")
    _sets(ready, shingle_words, percent).write.parquet(found)
    signed = spark.read.parquet(found)
    shared = saved(_held_by_several(signed.select("node", F.explode("parts").alias("part"))),
                   "near-duplicates")
    sets = saved(signed.select("id", "n", "node"), "near-duplicates")
    # The part hashes are the largest table of the search and have served their purpose.
    remove_folder(spark, found)
    stars = saved(_leaders(shared), "near-duplicates")
    some = sets.join(shared.select("node").distinct(), "node").groupBy("node").agg(
        F.min("id").alias("id"))
    sets_of_tokens = new_job_dir(spark, "near-duplicates")
    tokens = saved(_tokens(ready.join(some.select("id"), "id").select("text"), shingle_words),
                   "near-duplicates", sets_of_tokens)
    links = saved(_linked(stars, tokens, percent), "near-duplicates")
    components = connected_components(links)
    more = saved(_linked(_across(stars, tokens, components, percent), tokens, percent),
                 "near-duplicates")
    remove_folder(spark, sets_of_tokens)
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    placed = saved(_with_component(sets.select("id", "n", "node"), components),
                   "near-duplicates")
    first = saved(placed.groupBy("component").agg(F.min("id").alias("first")), "near-duplicates")
    return placed.join(first, "component").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word sequences."""
    return similar_groups(read_table(spark, folder, "documents"), shingle_words=3, percent=90)
