"""Helpers shared by the text operators: written intermediate tables, word and shingle hashes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

import rillflow
from rillflow.session import new_job_dir

# Odd 64-bit multipliers of the hash mix below.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)

# A worker forgets its word hashes beyond this many distinct words, which bounds its memory.
REMEMBERED_WORDS = 400_000


# Lets Spark delete a job's shuffle files when the job ends, not when the session's memory fills.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """The rows written as Parquet under the shared checkpoint folder and read back: the plan
    behind them is cut, and a lost executor costs a read, not a recomputation. The shuffle files
    of the job go at once, as nothing reads them again. A caller that removes the table after its
    last use names a new ``folder`` for it."""
    path = folder or new_job_dir(df.sparkSession, job)
    settings = df.sparkSession.conf
    before = settings.get(SHUFFLE_CLEANUP, None)
    settings.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            settings.unset(SHUFFLE_CLEANUP)
        else:
            settings.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Removes an intermediate table that the caller itself has written and no plan reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of the table has, in upper or lower case."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def find_package_in_workers(df: DataFrame) -> None:
    """Lets Python workers on this machine import the package from where this process did; a
    cluster's executors have it installed or on their own path."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(rillflow.__file__)))
    known = df.sparkSession.sparkContext.environment
    if root not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [known.get("PYTHONPATH"), root]))


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str) -> DataFrame:
    """Applies a function from record batch to record batch in the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield rows(batch)

    find_package_in_workers(df)
    return df.mapInArrow(run, schema)


class WordHashes(dict):
    """Word (bytes) to its 64-bit hash, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_hashes = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * MIX_A
    x = (x ^ (x >> np.uint64(29))) * MIX_B
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes; none if there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * MIX_A + words[i:i + n]
    return mixed(out)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, A-Z in lower case, words split at
    ASCII white space. A text with fewer words than ``width`` is one shingle; a NULL text or one
    without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(width, len(words))))
