"""Ranked word search over an inverted index in shards, without scoring every document.

A shard is an inverted index of some megabytes of texts. Its posting lists are cut into blocks, and
each block is stored compressed beside the largest word count and the shortest document in it, which
bound what it can add to a score. For each query the lists with the highest bounds are read whole
until documents outside them can no longer reach the best ones found. In the other lists a block is
decompressed only if its bound leaves one of the remaining documents a chance. Each shard reports
its best documents, and Spark merges the reports.

Scores use whole numbers, so they do not depend on the order in which they are added up. The index
holds no statistics of the whole table; they are added up when it is searched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.common import find_package_in_workers, saved
from rillflow.sources.tables import read_table

# Text bytes per shard, unless a single text is longer, and documents per block of a posting list.
SHARD_BYTES = 24 << 20
BLOCK = 128
# Query terms that are searched for in a shard at once, unless a single query has more.
TERMS_AT_ONCE = 50_000
# Rows handed to Spark at once.
ROWS = 20_000

# Separators become spaces and A-Z becomes lower case. Bytes of other characters stay.
LETTERS = bytes(32 if c < 128 and not chr(c).isalnum() else ord(chr(c).lower()) if c < 128 else c
                for c in range(256))

# A row for each block of a posting list, and one row without a term that lists the documents.
INDEX = ("shard long, term binary, documents int, last int, most long, shortest long, "
         "gap_bytes int, count_bytes int, data binary, words long, ids binary, lengths binary")
_INDEX = pa.schema([
    ("shard", pa.int64()), ("term", pa.binary()), ("documents", pa.int32()), ("last", pa.int32()),
    ("most", pa.int64()), ("shortest", pa.int64()), ("gap_bytes", pa.int32()),
    ("count_bytes", pa.int32()), ("data", pa.binary()), ("words", pa.int64()), ("ids", pa.binary()),
    ("lengths", pa.binary())])


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters outside ASCII, A-Z in lower case."""
    return (text or b"").translate(LETTERS).split()


def _bytes_needed(values: np.ndarray) -> np.ndarray:
    return 1 + (values > 0xFF) + 2 * (values > 0xFFFF).astype(np.int64)


def compressed(gaps: np.ndarray, counts: np.ndarray, starts: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Postings in blocks that begin at ``starts``: each takes as many bytes for the gap to the
    document before it, and for its count, as the largest one of its block needs (1, 2 or 4)."""
    sizes = np.diff(np.append(starts, len(gaps)))
    widths = [_bytes_needed(np.maximum.reduceat(x, starts)) for x in (gaps, counts)]
    gap_bytes, count_bytes = (np.repeat(w, sizes) for w in widths)
    ends = np.cumsum(gap_bytes + count_bytes)
    out = np.zeros(ends[-1], np.uint8)
    for values, wide, begin in ((gaps, gap_bytes, ends - gap_bytes - count_bytes),
                                (counts, count_bytes, ends - count_bytes)):
        for i in range(4):
            has = wide > i
            out[begin[has] + i] = (values[has] >> (8 * i)) & 0xFF
    offsets = np.append(0, ends[starts + sizes - 1]).astype(np.int32)
    return *widths, pa.Array.from_buffers(pa.binary(), len(starts),
                                          [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def decompressed(data: bytes, gap_bytes: int, count_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Document numbers and word counts of a block."""
    table = np.frombuffer(data, np.uint8).reshape(-1, gap_bytes + count_bytes).astype(np.int64)
    places = 1 << (8 * np.arange(4))
    return (np.cumsum(table[:, :gap_bytes] @ places[:gap_bytes]),
            table[:, gap_bytes:] @ places[:count_bytes])


class ShardBuilder:
    """Gathers texts and turns them into the index rows of one shard."""

    def __init__(self, shard: int):
        self.shard = shard
        self.size = 0
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.postings: list[np.ndarray] = []
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def add(self, doc_id: int, text: bytes | None) -> None:
        words = terms_of(text)
        if words:
            numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            self.postings.append(numbers << 32 | len(self.ids))
            self.ids.append(doc_id)
            self.lengths.append(len(words))
            self.size += len(text)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.ids:
            return
        lengths = np.array(self.lengths, np.int64)
        yield pa.RecordBatch.from_pylist([{
            "shard": self.shard, "documents": len(self.ids), "words": int(lengths.sum()),
            "ids": np.array(self.ids, np.int64).tobytes(), "lengths": lengths.tobytes()}], _INDEX)
        keys, counts = np.unique(np.concatenate(self.postings), return_counts=True)
        term, doc = keys >> 32, keys & 0xFFFFFFFF
        begins = np.flatnonzero(np.diff(term, prepend=-1))
        within = np.arange(len(keys)) - np.repeat(begins, np.diff(np.append(begins, len(keys))))
        starts = np.flatnonzero(within % BLOCK == 0)
        gaps = np.diff(doc, prepend=0)
        gaps[starts] = doc[starts]
        gap_bytes, count_bytes, data = compressed(gaps, counts, starts)
        ends = np.append(starts[1:], len(keys))
        names = pa.array(list(self.numbers), pa.binary()).take(pa.array(term[starts]))
        columns = {"shard": np.full(len(starts), self.shard), "term": names,
                   "documents": ends - starts, "last": doc[ends - 1],
                   "most": np.maximum.reduceat(counts, starts),
                   "shortest": np.minimum.reduceat(lengths[doc], starts),
                   "gap_bytes": gap_bytes, "count_bytes": count_bytes, "data": data}
        blocks = pa.RecordBatch.from_arrays(
            [x if isinstance(x := columns.get(f.name), pa.Array) else pa.nulls(len(starts), f.type)
             if x is None else pa.array(x).cast(f.type) for f in _INDEX], schema=_INDEX)
        for start in range(0, len(starts), ROWS):
            yield blocks.slice(start, ROWS)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes an inverted index of all words of all texts (doc_id, text) and returns it.

    Documents without words (NULL and empty texts too) and rows without a doc_id are left out.
    Repeated rows are documents of their own. Other columns are ignored, whatever their names.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        part = ShardBuilder(shard)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                part.add(doc_id, text.as_py())
                if part.size >= shard_bytes:
                    yield from part.rows()
                    shard += 1
                    part = ShardBuilder(shard)
        yield from part.rows()

    find_package_in_workers(docs)
    return saved(docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        build, INDEX), "ranked_search")


def gain(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of documents that hold it so many times."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * damping)


class Postings:
    """The posting list of a term in one shard. Blocks are decompressed when they are asked for."""

    def __init__(self, rows: list[dict], damp) -> None:
        rows.sort(key=lambda r: r["last"])
        self.rows = rows
        self.last = np.array([r["last"] for r in rows])
        self.bounds = gain(np.array([r["most"] for r in rows]),
                           damp(np.array([r["shortest"] for r in rows])))
        self.most = int(self.bounds.max())
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int, damping: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document numbers and gains of block ``i``."""
        if i not in self.opened:
            row = self.rows[i]
            docs, counts = decompressed(row["data"], row["gap_bytes"], row["count_bytes"])
            self.opened[i] = docs, gain(counts, damping[docs])
        return self.opened[i]


def best_documents(lists: list[tuple[int, Postings]], damping: np.ndarray, ids: np.ndarray,
                   most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``most`` best documents of a shard for lists with their weights;
    equal scores by ascending id."""
    lists = sorted((x for x in lists if x[0] > 0), key=lambda x: -x[0] * x[1].most)
    # What the lists from each one on can add to a score at most.
    rest = np.append(np.cumsum([w * p.most for w, p in lists][::-1])[::-1], 0).astype(np.int64)
    scores = np.zeros(len(ids), np.int64)
    needed, at = 1, 0

    def lowest_of_best(found: np.ndarray) -> int:
        if len(found) < most:
            return needed
        return max(needed, int(np.partition(found, len(found) - most)[len(found) - most]))

    # Essential lists: a document that is in none of them so far could still be among the best.
    while at < len(lists) and rest[at] >= needed:
        weight, postings = lists[at]
        for i in range(len(postings.rows)):
            docs, gains = postings.block(i, damping)
            scores[docs] += weight * gains
        at += 1
        needed = lowest_of_best(scores)
    left = np.flatnonzero((scores > 0) & (scores + rest[at] >= needed))
    for place in range(at, len(lists)):
        weight, postings = lists[place]
        block = np.searchsorted(postings.last, left)
        bounds = np.append(postings.bounds, 0)[block]
        chance = scores[left] + weight * bounds + rest[place + 1] >= needed
        left, block = left[chance], block[chance]
        for i in np.unique(block[block < len(postings.rows)]):
            docs, gains = postings.block(int(i), damping)
            scores[docs] += weight * gains
        needed = lowest_of_best(scores[left])
    left = left[scores[left] >= needed]
    order = np.lexsort((ids[left], -scores[left]))[:most]
    return ids[left[order]], scores[left[order]]


def query_terms(items: DataFrame) -> DataFrame:
    """item_id, term and how often the item holds it. Rows with the same item_id are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                words = pa.array(terms_of(text.as_py()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(words), i))), words],
                    ["item_id", "term"])

    find_package_in_workers(items)
    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string").cast("binary")).mapInArrow(
        split, f"item_id {kind}, term binary").groupBy("item_id", "term").agg(
        F.count(F.lit(1)).alias("times"))


def search(index: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of each item (item_id, text): item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts less the longer a document is. Items
    without words, and those whose words stand in no document, have no rows. Equal scores are
    ranked by ascending doc_id. Every item is searched for in every shard; many items go there in
    several groups.
    """
    shards = index.where("term IS NULL")
    sizes = shards.agg(F.sum("documents"), F.sum("words")).first()
    n_docs, n_words = sizes[0] or 0, sizes[1] or 1
    wanted = saved(query_terms(items), "ranked_search")
    groups = 1 + wanted.count() // TERMS_AT_ONCE
    wanted = wanted.withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
    terms = saved(wanted.groupBy("term").agg(F.collect_set("group").alias("groups")),
                  "ranked_search")
    found = saved(index.join(terms, "term"), "ranked_search")
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.sum("documents") + 1)))
    weights = found.groupBy("term").agg(weight.cast("long").alias("weight")).where("weight > 0")
    queries = wanted.join(weights, "term").groupBy("group", "item_id").agg(F.collect_list(
        F.struct("term", (F.col("times") * F.col("weight")).alias("weight"))).alias("terms"))
    asked = queries.groupBy("group").agg(F.collect_list(F.struct("item_id", "terms")).alias("items"))
    asked = shards.select("shard", "ids", "lengths", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group")).join(saved(
            asked, "ranked_search"), "group")
    blocks = found.select("shard", F.explode("groups").alias("group"), "term", "last", "most",
                          "shortest", "gap_bytes", "count_bytes", "data")
    kind = items.schema["item_id"].dataType.simpleString()

    def damp(lengths: np.ndarray) -> np.ndarray:
        return 100 - 25 + 25 * lengths * n_docs // n_words

    def rank(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        postings = defaultdict(list)
        for row in blocks.drop_columns(["shard", "group"]).to_pylist():
            postings[row.pop("term")].append(row)
        lists = {term: Postings(rows, damp) for term, rows in postings.items()}
        item_ids, doc_ids, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row in asked.to_pylist():
            ids, damping = np.frombuffer(row["ids"], np.int64), damp(
                np.frombuffer(row["lengths"], np.int64))
            for item in row["items"]:
                best = best_documents([(x["weight"], lists[x["term"]]) for x in item["terms"]
                                       if x["term"] in lists], damping, ids, most)
                item_ids += [item["item_id"]] * len(best[0])
                doc_ids.append(best[0])
                scores.append(best[1])
        item_type = asked.schema.field("items").type.value_type.field("item_id").type
        return pa.table({"item_id": pa.array(item_ids, item_type),
                         "doc_id": np.concatenate(doc_ids), "score": np.concatenate(scores)})

    best = blocks.groupBy("shard", "group").cogroup(asked.groupBy("shard", "group")).applyInArrow(
        rank, f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(read_table(spark, folder, "documents")),
                  read_table(spark, folder, "benchmark"))
