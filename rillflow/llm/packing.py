"""Packs tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a packing, so the tasks cut documents and
count lengths, and the search runs on those counts: at most one per possible length, however
many documents there are. Bin completion looks for the best set of pieces around the largest
one left. Whatever it finds is used as often as the counts allow. The last pieces are packed by
branch and bound, with the best-fit packing as the solution to beat. Every piece then finds its
place by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.common import find_package_in_workers, map_arrow, saved
from rillflow.sources.tables import read_table

SEARCH_NODES = 20_000
# So many pieces are left to branch and bound.
LAST_PIECES = 120
REMEMBERED_CHUNKS = 600_000

# How the byte-level vocabulary's tokenizer splits a text before it joins bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# A string that the tokenizer takes as one token, whose id follows those of the vocabulary.
ADDED_TOKEN = "<|endoftext|>"


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit bytes, of text chunks that start at a word's space."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        with open(tokenizer_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(tokenizer_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
            special_tokens={ADDED_TOKEN: len(ranks)})

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        ids = self[chunk] = self.whole(chunk)
        return ids

    def whole(self, text: str) -> bytes:
        ids = (self.encoding.encode(text, allowed_special="all") if ADDED_TOKEN in text
               else self.encoding.encode_ordinary(text))
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str) -> bytes:
        """The ids of a whole text. The tokenizer never joins what stands before a space and the
        word after it, so words are looked up one by one; texts with longer white space or a
        space at their end are encoded whole."""
        if re.search(r" (?:\s|\Z)|\s ", text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + x] for x in rest]) if text else b""


_tokenizers: dict[str, ChunkIds] = {}


def _pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
            with_ids: bool) -> DataFrame:
    """The pieces of every document (id, text), numbered within their task and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = ChunkIds(tokenizer_file)
        ids_of, end = _tokenizers[tokenizer_file].of, np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = ids_of(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(part), task, seen[b - a],
                                 np.frombuffer(part, "<u4").tolist() if with_ids else None))
                    seen[b - a] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    names = ["id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.list_(pa.int32())]
    find_package_in_workers(docs)
    return docs.mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long, "
                                "task int, number long, ids array<int>")


def fillings(counts: Counter, room: int, nodes: int) -> Iterator[tuple[int, ...]]:
    """Undominated sets of pieces for ``room``, larger pieces first: none can take another piece
    or swap one for a larger piece that is left. Ends after ``nodes`` steps of the search."""
    sizes = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    steps = [nodes]

    def extend(at: int, room: int, used: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        steps[0] -= 1
        fits = False
        for i in range(at, len(sizes)):
            size = sizes[i]
            if size <= room and used.count(size) < counts[size]:
                fits = True
                yield from extend(i, room - size, (*used, size))
                if steps[0] < 0:
                    return
        if not fits and not any(
                size <= room or any(y < size <= y + room for y in set(used))
                for size in sizes if used.count(size) < counts[size]):
            yield used

    yield from extend(0, room, ())


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing for counted piece lengths: each piece goes where it leaves the least
    room. Returns (piece lengths of a sequence, number of such sequences)."""
    # Sequences by the room they have left; equal ones are counted, not listed.
    by_room: dict[int, Counter] = {capacity: Counter()}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        for room in sorted(r for r, x in by_room.items() if r >= size and x):
            for held, times in list(by_room[room].items()):
                left -= _fill(by_room, held, times, room, size, left)
                if not left:
                    break
            if not left:
                break
        if left:
            by_room[capacity][()] += -(-left // (capacity // size))
            _fill(by_room, (), by_room[capacity][()], capacity, size, left)
    return [x for held in by_room.values() for x in held.items()]


def _fill(by_room: dict[int, Counter], held: tuple[int, ...], times: int, room: int, size: int,
          left: int) -> int:
    """Fills equal sequences one after another with up to ``left`` pieces of one size; returns how
    many pieces found a place."""
    each = room // size
    full, part = min(times, left // each), 0
    if full < times:
        part = left - full * each
    for pieces, n in ((each, full), (part, 1)):
        if pieces and n:
            by_room[room][held] -= n
            by_room.setdefault(room - pieces * size, Counter())[held + (size,) * pieces] += n
    by_room[room] = +by_room[room]
    return full * each + part


def branch_and_bound(sizes: list[int], capacity: int, nodes: int = SEARCH_NODES) -> list[tuple[int, ...]]:
    """The fewest bins for a short list of pieces: fillings around the largest piece, least waste
    first. A branch ends when its waste rules out beating the best packing so far."""
    best = [[x for x, times in best_fit(Counter(sizes), capacity) for _ in range(times)]]
    total, steps = sum(sizes), [nodes]

    def search(counts: Counter, done: list[tuple[int, ...]], waste: int) -> None:
        steps[0] -= 1
        if not counts:
            if len(done) < len(best[0]):
                best[0] = list(done)
            return
        largest = max(counts)
        left = counts - Counter([largest])
        room = capacity - largest
        for filling in sorted(set(fillings(left, room, 300)) or {()}, key=sum, reverse=True)[:50]:
            lost = waste + room - sum(filling)
            # One bin fewer than the best must still hold everything.
            if total + lost > capacity * (len(best[0]) - 1) or steps[0] < 0:
                return
            search(left - Counter(filling), [*done, (largest, *filling)], lost)

    search(Counter(sizes), [], 0)
    return best[0]


def complete_bins(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """A packing of counted piece lengths: (piece lengths of a sequence, number of such
    sequences). It never needs more sequences than best fit: whenever a twentieth of the pieces
    left is gone, the sequences so far and a best fit of the rest are kept if they are fewer than
    the best packing yet."""
    left = Counter({k: n for k, n in counts.items() if n})
    least = -(-sum(k * n for k, n in left.items()) // capacity)
    packing: list[tuple[tuple[int, ...], int]] = []
    done, best, fewest = 0, [], float("inf")

    def keep(rest: list[tuple[tuple[int, ...], int]]) -> None:
        nonlocal best, fewest
        number = done + sum(times for _, times in rest)
        if number < fewest:
            best, fewest = packing + rest, number

    keep(best_fit(left, capacity))
    compared = left.total()
    while left.total() > LAST_PIECES and fewest > least:
        largest = max(left)
        room = capacity - largest
        rest = left - Counter([largest])
        filling: tuple[int, ...] = ()
        for found in fillings(rest, room, 2_000):
            filling = max(filling, found, key=sum)
            if sum(filling) == room:
                break
        taken = Counter((largest, *filling))
        times = min(left[k] // n for k, n in taken.items())
        packing.append(((largest, *filling), times))
        done += times
        left -= Counter({k: n * times for k, n in taken.items()})
        if left.total() <= 0.95 * compared:
            compared = left.total()
            keep(best_fit(left, capacity))
    if fewest > least:
        keep([(x, 1) for x in branch_and_bound(list(left.elements()), capacity)])
    return best


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = True) -> DataFrame:
    """Tokenises every text, ends it with ``end_id`` and packs all of them into as few sequences
    of at most ``capacity`` tokens as the search finds.

    Only longer documents are cut: into pieces of ``capacity`` tokens, the first one shorter.
    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there), and
    with ``with_ids`` the token ``ids``. Sequences are filled without gaps.

    A NULL or empty text is the end token alone. Repeated rows are packed once each. An empty
    table gives no rows; other columns are ignored. ``tokenizer_file`` has a byte-level vocabulary
    as ranks (base64 token and number per line) and must be readable on every executor.
    """
    pieces = saved(_pieces(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")),
                           tokenizer_file, capacity, end_id, with_ids), "packing")
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    tasks = tasks.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n"))
    counts = {r.length: r.n for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # For every length, runs of piece numbers that go to equal places in consecutive sequences.
    runs, given, sequence = [], Counter(), 0
    for lengths, times in complete_bins(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    length, first, sequences, offsets = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    keys = (length << 44) + first

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = {x: batch.column(x) for x in batch.schema.names}
        number = table["number"].to_numpy() + table.pop("before").to_numpy()
        at = np.searchsorted(keys, (table["length"].to_numpy() << 44) + number, "right") - 1
        table["sequence_id"] = pa.array(sequences[at] + number - first[at])
        table["offset"] = pa.array(offsets[at])
        return pa.RecordBatch.from_pydict(table)

    numbered = pieces.join(tasks.select("length", "task", "before"), ["length", "task"]).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "number", "before",
        *["ids"] * with_ids)
    placed = map_arrow(numbered, place, f"{id_col} long, piece int, start long, length long, "
                       "ids_crc32 long, number long, " + "ids array<int>, " * with_ids
                       + "sequence_id long, offset long")
    return placed.drop("number")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizers, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), with_ids=False)
