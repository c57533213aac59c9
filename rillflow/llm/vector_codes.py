"""Compressing vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are integers, so distances are exact. A record batch keeps a dictionary of the distinct
integers of each dimension and tabulates their squared differences to all codebook entries; the
distances of its parts are then rows of these tables, gathered by dictionary code and added up.
Dictionaries and tables are no larger than their batch. Spark adds up what each task contributes to
the codebooks, and only the codebooks themselves reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import find_package_in_workers, saved
from rillflow.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Integers beyond this are taken as this, so that squares and sums stay within 64 bits.
LARGEST = 1 << 26
# Rows whose distances are held at once.
ROWS = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not NULL and holds neither NULL nor infinite or undefined numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", odd))


def whole_numbers(vectors: pa.Array, size: int, scale: int = SCALE) -> np.ndarray:
    """The components times ``scale``, rounded down, as a matrix of ``size`` columns. Shorter
    vectors are filled up with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    values = np.clip(np.floor(flat.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def nearest(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row and part the nearest entry (the first of equally near ones) and its squared
    distance. ``codebooks`` has the axes part, entry and position within the part."""
    parts, entries, width = codebooks.shape
    codes = np.empty((len(values), parts), np.int64)
    errors = np.empty_like(codes)
    for part in range(parts):
        distances = np.zeros((len(values), entries), np.int64)
        for place in range(width):
            distinct, code = np.unique(values[:, part * width + place], return_inverse=True)
            table = (distinct[:, None] - codebooks[part, :, place]) ** 2
            distances += table[code]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = np.take_along_axis(distances, codes[:, part, None], axis=1)[:, 0]
    return codes, errors


def _sums(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> dict[tuple, tuple]:
    """For every entry and position: how many parts are nearest to the entry, and their sum."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width), np.int64)
        count = np.zeros((parts, entries), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                values = whole_numbers(batch.column(0).slice(start, ROWS), parts * width, scale)
                codes, _ = nearest(values, codebooks)
                for part in range(parts):
                    count[part] += np.bincount(codes[:, part], minlength=entries)
                    for place in range(width):
                        total[part, :, place] += np.bincount(
                            codes[:, part], values[:, part * width + place], entries).astype(np.int64)
        part, entry, place = np.nonzero(np.broadcast_to(count[:, :, None], total.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in ((part, pa.int32()), (entry, pa.int32()),
                                         (place, pa.int32()), (count[part, entry], pa.int64()),
                                         (total[part, entry, place], pa.int64()))],
            ["part", "entry", "place", "rows", "total"])

    added = vectors.select("embedding").mapInArrow(
        add_up, "part int, entry int, place int, rows long, total long")
    return {(r.part, r.entry, r.place): (r.rows, r.total) for r in added.groupBy(
        "part", "entry", "place").agg(F.sum("rows").alias("rows"),
                                      F.sum("total").alias("total")).collect()}


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks with the axes part, entry and position within the part.

    They start as the vectors with the smallest vec_ids (equal or NULL ids: by their components).
    Every round gives each part to its nearest entry and moves the entry to the mean of its parts,
    rounded down; an entry without parts stays. All vectors take part. Without vectors there are no
    entries. A vector length that ``parts`` does not divide is rounded up with zeros.
    """
    vectors = usable(vectors)
    find_package_in_workers(vectors)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    seeds = [r.embedding for r in first.select("embedding").collect()]
    start = whole_numbers(pa.array(seeds, pa.list_(pa.float64())), parts * width, scale)
    codebooks = np.ascontiguousarray(start.reshape(len(seeds), parts, width).transpose(1, 0, 2))
    for _ in range(rounds if seeds else 0):
        for place, (rows, total) in _sums(vectors, codebooks, scale).items():
            codebooks[place] = total // rows
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = SCALE,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Per usable vector: vec_id, the columns named in ``keep``, ``code`` (two hexadecimal digits
    per part) and ``error`` (the squared distance to what the code stands for). Other columns are
    left out, repeated rows stay, and a table without usable vectors gives no rows."""
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code of two hexadecimal digits tells 256 entries apart")
    vectors = usable(vectors).select("vec_id", *keep, "embedding")
    find_package_in_workers(vectors)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                codes, errors = nearest(whole_numbers(batch.column(batch.num_columns - 1),
                                                      parts * width, scale), codebooks)
                digits = codes.astype(np.uint8).tobytes().hex()
                texts = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(errors.sum(axis=1))],
                    [*batch.schema.names[:-1], "code", "error"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields[:-1]]
    return vectors.mapInArrow(encode, ", ".join([*kept, "code string", "error long"]))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as a code, with its error, the error of all embeddings of its label
    and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode_vectors(vectors, codebooks, keep=["label"]), "vector_codes")
    totals = saved(coded.groupBy(F.col("label").alias("same")).agg(
        F.sum("error").alias("label_error")), "vector_codes")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
