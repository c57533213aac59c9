"""A durable current-state table fed by a change stream, without MERGE, and totals over it.

Each micro-batch stores its latest change per key, deletes included: with the delete and its place
in the sequence kept, an older change that arrives later cannot revive the key. The store is split
into parts by key, and only parts with changes are rewritten when stored batches are merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import cdc
from rillflow.streaming.stored import PartedTable, Versions


class SnapshotStore:
    """Latest change per key, stored durably and updated per micro-batch."""

    def __init__(self, root: str, normalise: Callable[[DataFrame], DataFrame],
                 compact_every: int = 10, reject_path: Callable[[int], str] | None = None,
                 rejects: Callable[[DataFrame], DataFrame] | None = None, parts: int = 32):
        self.normalise = normalise
        self.reject_path = reject_path
        self.rejects = rejects
        self.table = PartedTable(root, ["record_key"], cdc.merge_latest, parts, compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.rejects is not None and self.reject_path is not None:
            self.rejects(batch).write.mode("overwrite").parquet(self.reject_path(batch_id))
        self.table.write(cdc.latest_change(self.normalise(batch)), batch_id)

    def live(self, spark: SparkSession, fields=None) -> DataFrame:
        """The current-state table: live keys with their row image fields."""
        state = self.table.read(spark)
        if state is None:
            raise RuntimeError(f"no stored changes under {self.table.root}")
        return cdc.live_rows(state, fields)


class LiveTotals:
    """Keeps row counts and value totals per status of a store's live rows up to date.

    A row that changes its status or goes must leave the totals again, which a sum or a maximum
    cannot undo. Totals are therefore kept for each part of the store, and a batch computes those of
    the parts it changed from their live rows.
    """

    def __init__(self, store: SnapshotStore, root: str):
        self.store = store
        self.totals = Versions(f"{root.rstrip('/')}/totals")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.store(batch, batch_id)
        table = self.store.table
        before = self.totals.latest(spark, batch_id)
        changed = table.changed(spark, batch_id)
        state = table.read(spark, batch_id, changed)
        if state is None:
            if before is not None:
                self.totals.write(before, batch_id)
            return
        value = F.col("value")
        totals = cdc.live_rows(state).groupBy(table.part().alias("part"), "status").agg(
            F.count(F.lit(1)).alias("live_rows"), F.count(value).alias("values"),
            F.sum(value).alias("value_sum"), F.max(value).alias("value_max"))
        if before is not None:
            totals = totals.unionByName(before.where(~F.col("part").isin(changed)))
        self.totals.write(totals, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per status among the live rows."""
        totals = self.totals.latest(spark)
        if totals is None:
            raise RuntimeError(f"no totals under {self.totals.path}")
        return totals.groupBy("status").agg(
            F.sum("live_rows").alias("live_rows"),
            F.try_divide(F.sum("value_sum"), F.sum("values")).alias("value_avg"),
            F.sum("value_sum").alias("value_sum"), F.max("value_max").alias("value_max"))
