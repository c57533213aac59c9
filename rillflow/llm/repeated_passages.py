"""Removes passages that occur more than once, by a distributed suffix sort.

Only suffixes that can have an equal start elsewhere are sorted. Every string of ``length`` bytes
is known by its anchor, the byte n-gram with the least hash in it. The same string has the same
anchor at the same place wherever it occurs, so a string whose anchor n-gram is unique in the
corpus is unique too. Runs of strings around equal anchors whose whole surroundings are equal are
repeats without a further look.

The suffixes left are dealt out by the bytes that neighbouring ones have in common, and each task
merge-sorts its own. Prefix sums of a polynomial hash tell whether two ranges are equal, so a
binary search over the length finds how far two suffixes agree, and the next byte orders them.
Equal neighbours in the sorted order are compared byte by byte before they count as repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import MIX_A, find_package_in_workers, map_arrow, mixed, saved
from rillflow.sources.tables import read_table

ANCHOR_BYTES = 32
# Longer texts are searched in slabs of this many bytes, which bounds memory.
SLAB_BYTES = 1 << 22
# Suffixes are dealt out in blocks of so many neighbouring starts.
BLOCK_STARTS = 16
# Blocks sorted together at a time, and those with one key beyond which strings are counted by
# their hashes instead, in many tasks.
SORT_BLOCKS = 8_192
HOT_BLOCKS = 50_000

_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = {}


def _power_table(factor: int, size: int) -> np.ndarray:
    """factor ** 0, 1, 2, ... modulo 2 ** 64."""
    if len(_powers.get(factor, ())) < size:
        table = np.full(max(size, 1 << 16), factor, np.uint64)
        table[0] = 1
        _powers[factor] = np.cumprod(table, dtype=np.uint64)
    return _powers[factor][:size]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums of byte codes times rising powers, along the last axis and from 0: the difference of
    two of them is a hash of the bytes between, for ranges that start at one place."""
    terms = _BYTE_CODES[data] * _power_table(int(MIX_A), data.shape[-1])
    start = np.zeros((*data.shape[:-1], 1), np.uint64)
    return np.concatenate([start, np.cumsum(terms, axis=-1, dtype=np.uint64)], axis=-1)


def _range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of one text, equal for equal ranges wherever they start."""
    back = _power_table(pow(int(MIX_A), -1, 1 << 64), len(sums))
    return mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with a common anchor: (hash of the anchor n-gram, hash of all bytes of
    the run's strings, first start, last start, anchor)."""
    width = length - ANCHOR_BYTES + 1
    sums = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    grams = _range_hash(sums, at, at + ANCHOR_BYTES)
    # The place in the low bits makes the leftmost of equal n-grams the least.
    low = np.uint64((1 << 24) - 1)
    keys = np.full(-(-len(at) // width) * width, np.iinfo(np.uint64).max)
    keys[:len(at)] = (grams & ~low) | at.astype(np.uint64)
    keys = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(keys, axis=1).ravel()
    behind = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    anchors = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.concatenate([first[1:] - 1, [n - 1]])
    anchor = anchors[first]
    around = _range_hash(sums, first, last + length) + mixed((anchor - first).astype(np.uint64))
    return grams[anchor], around, first, last, anchor


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The anchor runs of every text (id, text)."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, found = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else b""
            for slab in range(0, max(0, len(data) - length + 1), SLAB_BYTES):
                runs = anchor_runs(data[slab:slab + SLAB_BYTES + length - 1], length)
                found.append((*(x.view(np.int64) for x in runs[:2]), *(x + slab for x in runs[2:])))
                ids.append(np.full(len(runs[0]), doc))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (np.concatenate(ids) if ids else columns[0], *columns)],
            ["id", "gram", "around", "first", "last", "anchor"])

    return map_arrow(docs, rows, "id long, gram long, around long, first long, last long, "
                                 "anchor long")


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    """Neighbouring suffixes with their bytes, from rows (id, text, runs). ``place`` is the text
    position of the first byte in ``data``; starts ``low`` to ``high`` there are searched."""
    size = length + BLOCK_STARTS - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                first, last, anchor = (np.array(runs.values.field(x)) for x in
                                       ("first", "last", "anchor"))
                # Blocks are aligned to the anchor, so equal strings have equal places in them.
                low, high = (anchor - last) // BLOCK_STARTS, (anchor - first) // BLOCK_STARTS
                run = np.repeat(np.arange(len(first)), high - low + 1)
                block = np.arange(len(run)) - np.repeat(
                    np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[run]
                place = anchor[run] - (block + 1) * BLOCK_STARTS + 1
                for a in range(0, len(run), SORT_BLOCKS):
                    part = slice(a, a + SORT_BLOCKS)
                    at = np.clip(place[part, None] + np.arange(size), 0, len(data) - 1)
                    held = data[at]
                    shared = prefix_hashes(held[:, BLOCK_STARTS - 1:length])[:, -1]
                    key = mixed(shared + mixed(block[part].astype(np.uint64)))
                    n = len(held)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(key.view(np.int64)), pa.array(np.full(n, doc.as_py())),
                        pa.array(place[part]),
                        pa.array(np.maximum(first[run[part]] - place[part], 0), pa.int32()),
                        pa.array(np.minimum(last[run[part]] - place[part], BLOCK_STARTS - 1),
                                 pa.int32()),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(
                            np.arange(0, (n + 1) * size, size, dtype=np.int32)),
                            pa.py_buffer(np.ascontiguousarray(held))])],
                        ["key", "id", "place", "low", "high", "data"])

    find_package_in_workers(texts)
    return texts.mapInArrow(rows, "key long, id long, place long, low int, high int, data binary")


class SuffixSort:
    """Sorts suffixes (row of ``data``, start), each up to ``length`` bytes, within their buckets.
    All suffixes of a bucket have one start, and a bucket's suffixes are consecutive."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.sums = data, length, prefix_hashes(data)

    def agree(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes have in common, by binary search over hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        from_a, from_b = self.sums[a, start], self.sums[b, start]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.sums[a, start + middle] - from_a == self.sums[b, start + middle] - from_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, start: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; ``ties`` is the answer for equal ones."""
        common = self.agree(a, b, start)
        at = start + np.minimum(common, self.length - 1)
        return np.where(common == self.length, ties, self.data[a, at] < self.data[b, at])

    def sort(self, row: np.ndarray, start: np.ndarray, begin: np.ndarray,
             size: np.ndarray) -> np.ndarray:
        """Rows in sorted order. ``begin`` and ``size`` give each suffix's bucket. All runs of all
        buckets are merged at once: a suffix moves by its rank in the run beside its own."""
        row, width = row.copy(), 1
        index = np.arange(len(row)) - begin
        while width < (size.max() if len(size) else 0):
            at = np.flatnonzero((index // width ^ 1) * width < size)
            own, first = index[at] // width, begin[at]
            right = own % 2 == 1
            low = first + (own ^ 1) * width
            other, high = low.copy(), np.minimum(low + width, first + size[at])
            while (low < high).any():
                open_ = np.flatnonzero(low < high)
                middle = (low[open_] + high[open_]) // 2
                less = self.before(row[middle], row[at[open_]], start[at[open_]], right[open_])
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            to = first + own // 2 * 2 * width + index[at] % width + low - other
            moved = row.copy()
            moved[to] = row[at]
            row, width = moved, width * 2
        return row


def repeated_starts(key: np.ndarray, low: np.ndarray, high: np.ndarray, data: np.ndarray,
                    length: int) -> np.ndarray:
    """For blocks of suffixes, which starts (block, start) begin a string found in another one."""
    found = np.zeros((len(key), BLOCK_STARTS), bool)
    _, group, sizes = np.unique(key, return_inverse=True, return_counts=True)
    starts = np.arange(BLOCK_STARTS)
    valid = (sizes[group] > 1)[:, None] & (starts >= low[:, None]) & (starts <= high[:, None])
    row, start = np.nonzero(valid)
    bucket = group[row] * BLOCK_STARTS + start
    order = np.argsort(bucket, kind="stable")
    row, start, bucket = row[order], start[order], bucket[order]
    _, begin, member, size = np.unique(bucket, return_index=True, return_inverse=True,
                                       return_counts=True)
    sorter = SuffixSort(data, length)
    row = sorter.sort(row, start, begin[member], size[member])
    beside = np.flatnonzero(bucket[1:] == bucket[:-1])
    a, b, at = row[beside], row[beside + 1], start[beside]
    same = sorter.agree(a, b, at) == length
    a, b, at = a[same], b[same], at[same]
    for i in range(0, len(a), SORT_BLOCKS):
        x, y, s = a[i:i + SORT_BLOCKS], b[i:i + SORT_BLOCKS], at[i:i + SORT_BLOCKS]
        place = s[:, None] + np.arange(length)
        true = (data[x[:, None], place] == data[y[:, None], place]).all(axis=1)
        found[x[true], s[true]] = found[y[true], s[true]] = True
    return found


def _sorted_repeats(blocks: DataFrame, length: int) -> DataFrame:
    """Starts (id, start) of repeated strings, by sorting the suffixes of blocks with equal keys."""

    def search(table: pa.Table) -> pa.RecordBatch:
        key, place, low, high = (table[x].to_numpy() for x in ("key", "place", "low", "high"))
        data = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8).reshape(len(key), -1)
        row, start = np.nonzero(repeated_starts(key, low, high, data, length))
        return pa.RecordBatch.from_arrays(
            [pa.array(table["id"].to_numpy()[row]), pa.array(place[row] + start)], ["id", "start"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) < SORT_BLOCKS:
                continue
            # The last key may go on in the next batch.
            table = pa.Table.from_batches(held)
            key = table["key"].to_numpy()
            whole = int(np.searchsorted(key, key[-1]))
            if whole:
                yield search(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield search(pa.Table.from_batches(held))

    find_package_in_workers(blocks)
    return blocks.repartition("key").sortWithinPartitions("key").mapInArrow(
        run, "id long, start long")


def _counted_repeats(blocks: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many blocks: every string is counted by its hash."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(batch.column("data").to_pylist()), np.uint8).reshape(
            batch.num_rows, -1)
        starts = np.arange(BLOCK_STARTS)
        row, start = np.nonzero((starts >= batch.column("low").to_numpy()[:, None])
                                & (starts <= batch.column("high").to_numpy()[:, None]))
        sums = prefix_hashes(data)
        code = mixed(sums[row, start + length] - sums[row, start]
                     + mixed(start.astype(np.uint64) + np.uint64(1)))
        return pa.RecordBatch.from_arrays(
            [pa.array(batch.column("id").to_numpy()[row]),
             pa.array(batch.column("place").to_numpy()[row] + start),
             pa.array(code.view(np.int64)), pa.array(batch.column("key").to_numpy()[row])],
            ["id", "start", "code", "key"])

    codes = map_arrow(blocks, rows, "id long, start long, code long, key long")
    several = codes.groupBy("key", "code").agg(F.count("*").alias("n")).where("n > 1")
    return codes.join(several, ["key", "code"]).select("id", "start")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges (id, begin, end) of the texts (id, text) that are covered by strings of
    ``length`` bytes which also start elsewhere. Ranges of one text can overlap."""
    runs = saved(_runs(docs, length), "repeated-passages")
    # Written first: a join with a table on either side can split the rows of a frequent key.
    common = saved(runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"),
                   "repeated-passages")
    runs = saved(runs.join(common, "gram"), "repeated-passages")
    kinds = saved(runs.groupBy("gram", "around").agg(
        F.count("*").alias("n"),
        F.min(F.struct("id", "first", "last", "anchor")).alias("run")), "repeated-passages")
    whole = runs.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "id", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))
    # One run stands for all with equal surroundings; anchors with one kind of them are done.
    mixed_grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_runs = kinds.join(mixed_grams.select("gram"), "gram").groupBy("run.id").agg(
        F.collect_list(F.struct("run.first", "run.last", "run.anchor")).alias("runs"))
    blocks = saved(_blocks(docs.join(open_runs, "id").select("id", "text", "runs"), length),
                   "repeated-passages")
    hot = saved(blocks.groupBy("key").agg(F.count("*").alias("n")).where(
        F.col("n") > HOT_BLOCKS).select("key"), "repeated-passages")
    if hot.isEmpty():
        found = _sorted_repeats(blocks, length)
    else:
        found = _sorted_repeats(blocks.join(hot, "key", "left_anti"), length).unionByName(
            _counted_repeats(blocks.join(hot, "key"), length))
    return whole.unionByName(found.select("id", F.col("start").alias("begin"),
                                          (F.col("start") + length).alias("end")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 200) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts anywhere else,
    in the same text or another. Strings are judged on the input, so all copies go.

    Returns one row per input row: the id, ``kept`` (the bytes left; cuts can fall within a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (unbroken removed ranges). A NULL text is
    an empty one. Ids must be distinct whole numbers. Other columns are ignored.
    """
    ready = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
                        .alias("text"))
    spans = saved(repeated_spans(ready, length).groupBy("id").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans")), "repeated-passages")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
            if not spans.is_valid:
                rows.append((text, len(text), 0, 0))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, np.array(spans.values.field("begin")), 1)
            np.add.at(edges, np.array(spans.values.field("end")), -1)
            gone = np.cumsum(edges)[:-1] > 0
            starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
            rows.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text),
                         int(gone.sum()), starts))
        kinds = [pa.binary(), *[pa.int64()] * 3]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*rows), kinds))],
            ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return map_arrow(ready.join(spans, "id", "left").select("id", "text", "spans"), cut,
                     "id long, kept binary, n_bytes long, n_removed long, n_spans long"
                     ).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur twice are removed."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
