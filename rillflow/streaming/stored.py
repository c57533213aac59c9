"""Tables that a stream keeps between its micro-batches, under the checkpoint's batch numbers.

Every batch writes to folders named after it, so a batch that is repeated after a failure replaces
its own output and nothing else. Outdated folders are removed if this process wrote them; those of
an earlier process stay, since it may not be known who else reads them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Offsets that are looked up together when records are compared with the ranges already seen.
OFFSET_BLOCK = 1 << 20


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers of the subfolders ``{name}=N``, ascending."""
    fs, path = _path(spark, folder)
    if not fs.exists(path):
        return []
    found = (s.getPath().getName().partition("=") for s in fs.listStatus(path) if s.isDirectory())
    return sorted(int(n) for kind, _, n in found if kind == name)


class Versions:
    """A table that each batch writes anew; the latest version counts. The one before it is kept,
    because a repeated batch starts from there."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._made: list[int] = []

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if batch_id not in self._made:
            self._made.append(batch_id)
        while len(self._made) > 2:
            fs, path = _path(table.sparkSession, f"{self.path}/batch={self._made.pop(0)}")
            fs.delete(path, True)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest version, or the latest one of the batches before ``before``."""
        stored = [n for n in numbered(spark, self.path, "batch") if before is None or n < before]
        return spark.read.parquet(f"{self.path}/batch={stored[-1]}") if stored else None


class PartedTable:
    """A keyed table changed batch by batch and split into parts by a hash of its key.

    Each batch adds its rows, and ``merge`` makes one row per key of the rows of several batches.
    Every ``compact_every`` batches the parts that were changed since are merged and rewritten;
    other parts are not touched. A key never moves between parts, so ``parts`` must stay the same
    for the life of the table. It also limits how many tasks read or write the table's files.
    """

    def __init__(self, root: str, key: Sequence[str], merge: Callable[[DataFrame], DataFrame],
                 parts: int = 32, compact_every: int = 10):
        self.root = root.rstrip("/")
        self.key = list(key)
        self.merge = merge
        self.parts = parts
        self.compact_every = compact_every
        self._made: set[str] = set()
        self._outdated: list[str] = []

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, folder: str) -> None:
        (rows.withColumn("_part", self.part()).hint("rebalance", F.col("_part"))
         .write.mode("overwrite").partitionBy("_part").parquet(folder))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Adds the rows of a batch, in place of those that it wrote before."""
        folder = f"{self.root}/deltas/batch={batch_id}"
        self._write(rows, folder)
        self._made.add(folder)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(rows.sparkSession, batch_id)

    def changed(self, spark: SparkSession, batch_id: int) -> list[int]:
        """The parts to which a batch added rows."""
        return numbered(spark, f"{self.root}/deltas/batch={batch_id}", "_part")

    def added(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that a batch added; there must be some."""
        return spark.read.parquet(f"{self.root}/deltas/batch={batch_id}").drop("_part")

    def _bases(self, spark: SparkSession, upto: int | None) -> dict[int, int]:
        """Per part the last batch that its newest complete base covers."""
        out = {}
        for n in numbered(spark, f"{self.root}/base", "upto"):
            fs, done = _path(spark, f"{self.root}/base/upto={n}/_COMPLETE")
            if (upto is None or n <= upto) and fs.exists(done):
                out |= dict.fromkeys(numbered(spark, f"{self.root}/base/upto={n}", "_part"), n)
        return out

    def _folders(self, spark: SparkSession, upto: int | None) -> tuple[dict, dict]:
        """Per part its base, and the folders of the batches after it."""
        bases = self._bases(spark, upto)
        later: dict[int, list[str]] = {}
        for n in numbered(spark, f"{self.root}/deltas", "batch"):
            if upto is None or n <= upto:
                for part in self.changed(spark, n):
                    if n > bases.get(part, -1):
                        later.setdefault(part, []).append(
                            f"{self.root}/deltas/batch={n}/_part={part}")
        return {p: f"{self.root}/base/upto={n}/_part={p}" for p, n in bases.items()}, later

    def read(self, spark: SparkSession, upto: int | None = None,
             only: Iterable[int] | None = None) -> DataFrame | None:
        """One row per key, as of batch ``upto`` and of the parts in ``only`` if they are given;
        None if nothing is stored there."""
        bases, later = self._folders(spark, upto)
        wanted = sorted(bases.keys() | later.keys() if only is None else only)
        paths = [path for p in wanted for path in [*filter(None, [bases.get(p)]), *later.get(p, [])]]
        return self.merge(spark.read.parquet(*paths)) if paths else None

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Merges the parts changed since they were last rewritten, as of batch ``upto``."""
        folder = f"{self.root}/base/upto={upto}"
        fs, done = _path(spark, f"{folder}/_COMPLETE")
        bases, later = self._folders(spark, upto)
        if fs.exists(done) or not later:
            return
        self._write(self.read(spark, upto, later), folder)
        fs.create(done, True).close()
        # What the last compaction replaced goes now: whoever still read it has had time to end.
        for path in self._outdated:
            fs.delete(_path(spark, path)[1], True)
        self._outdated = [x for x in self._made if x.startswith(f"{self.root}/deltas/")]
        self._outdated += [bases[p] for p in later if p in bases
                           and bases[p].rpartition("/")[0] in self._made]
        self._made = {x for x in self._made if x not in self._outdated} | {folder}


class SeenOffsets:
    """Which records of a stream have passed: ranges of offsets for each partition of a topic.

    Offsets without gaps make one range, however many records there are, so what is kept grows with
    the gaps in the offsets and not with the stream.
    """

    def __init__(self, root: str, coordinates: Sequence[str]):
        *self.partition, self.offset = coordinates
        self.coordinates = list(coordinates)
        self.ranges = Versions(f"{root.rstrip('/')}/seen")

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records that no earlier batch had, each once."""
        once = batch.dropDuplicates(self.coordinates)
        before = self.ranges.latest(batch.sparkSession, batch_id)
        if before is None:
            return once
        block = lambda c: F.floor(F.col(c) / OFFSET_BLOCK)
        seen = before.select(*[F.col(c).alias(f"_{c}") for c in self.partition], "first", "last",
                             F.explode(F.sequence(block("first"), block("last"))).alias("_block"))
        same = [F.col(c) == F.col(f"_{c}") for c in self.partition]
        return once.join(seen, [*same, block(self.offset) == F.col("_block"),
                                F.col(self.offset).between(F.col("first"), F.col("last"))], "left_anti")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Stores the ranges seen so far together with those of the records of a batch."""
        block = F.floor(F.col(self.offset) / OFFSET_BLOCK)
        offsets = records.select(*self.coordinates, block.alias("_block"))
        along = Window.partitionBy(*self.partition, "_block").orderBy(self.offset)
        pieces = offsets.withColumn("_run", F.col(self.offset) - F.row_number().over(along)).groupBy(
            *self.partition, "_block", "_run").agg(F.min(self.offset).alias("first"),
                                                   F.max(self.offset).alias("last"))
        pieces = pieces.select(*self.partition, "first", "last")
        before = self.ranges.latest(records.sparkSession, batch_id)
        if before is not None:
            pieces = pieces.unionByName(before)
        earlier = Window.partitionBy(*self.partition).orderBy("first")
        reach = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
        joined = pieces.withColumn("_new", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast(
            "int")).withColumn("_group", F.sum("_new").over(earlier.rowsBetween(
                Window.unboundedPreceding, 0)))
        self.ranges.write(joined.groupBy(*self.partition, "_group").agg(
            F.min("first").alias("first"), F.max("last").alias("last")).drop("_group"), batch_id)


def each_record_once(handle: Callable[[DataFrame, int], None], root: str,
                     coordinates: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A batch handler that passes on each record the first time it is delivered."""
    seen = SeenOffsets(root, coordinates)

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id).persist()
        try:
            handle(fresh, batch_id)
            seen.add(fresh, batch_id)
        finally:
            fresh.unpersist()

    return run
