"""Stream monitors: count-window statistics with a carried tail, alerts and running totals.

Structured Streaming rejects row-frame windows on streams, and a window over one global order
would run in one task. :class:`CountWindowMonitor` therefore handles each micro-batch as a batch
job: it prepends the last ``size - 1`` counted records of the previous batch (the carry, stored
per batch id), numbers the rows with the range-split positions of
:mod:`rillflow.operators.rolling`, runs the blocked window and writes the batch's results and its
new carry under the batch id. A retried batch rewrites the same two folders, so the output is
exactly-once; a restarted query continues from the carry of its last committed batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.operators import rolling
from rillflow.streaming.stored import PartedTable, Versions

log = logging.getLogger(__name__)


def batch_results(spark: SparkSession, folder: str) -> DataFrame:
    """What all batches have written to ``{folder}/batch=N``."""
    return spark.read.parquet(folder).drop("batch")


class CountWindowMonitor:
    """Per counted record: statistics over itself and the ``size - 1`` counted records before it
    (per key when ``keys`` is given), in ``order``, across micro-batches.

    Records are counted when ``value`` is not NULL. ``post`` adds columns to the result rows
    (for example an anomaly flag). Results go to ``{root}/out/batch=N``; the carry is below
    ``{root}/carry``.
    """

    def __init__(self, root: str, value: str, order: Sequence[str], columns: Sequence[str],
                 stats: Sequence[str], keys: Sequence[str] = (),
                 size: int = rolling.DEFAULT_SIZE,
                 post: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root.rstrip("/")
        self.value = value
        self.order = list(order)
        self.columns = list(dict.fromkeys([*columns, *order, *keys, value]))
        self.stats = list(stats)
        self.keys = list(keys)
        self.size = size
        self.post = post
        self.carry = Versions(f"{self.root}/carry")

    @property
    def out_path(self) -> str:
        return f"{self.root}/out"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(self.value).isNotNull()).select(*self.columns).withColumn(
            "_phase", F.lit(1))
        carry = self.carry.latest(batch.sparkSession, batch_id)
        if carry is not None:
            rows = carry.select(*self.columns).withColumn("_phase", F.lit(0)).unionByName(rows)
        lead = rolling.order_number(rows, self.order[0])
        range_value = F.when(F.col("_phase") == 0, F.lit(float("-inf"))).otherwise(lead)
        positioned = rolling.add_positions(rows, ["_phase", *self.order], self.keys,
                                           range_value=range_value, pos_col="_pos").persist()
        try:
            stats = rolling.rolling_stats(positioned, self.value, self.order, self.keys,
                                          self.size, self.stats, positions="_pos")
            out = stats.where(F.col("_phase") == 1).drop("_phase", "_pos")
            if self.post is not None:
                out = self.post(out)
            out.write.mode("overwrite").parquet(f"{self.out_path}/batch={batch_id}")

            last = positioned.groupBy(*self.keys).agg(F.max("_pos").alias("_last"))
            tail = rolling._null_safe_join(positioned, last, self.keys) if self.keys else \
                positioned.crossJoin(F.broadcast(last))
            tail = tail.where(F.col("_pos") > F.col("_last") - (self.size - 1))
            self.carry.write(tail.select(*self.columns), batch_id)
        finally:
            positioned.unpersist()

    def results(self, spark: SparkSession) -> DataFrame:
        """All result rows written so far."""
        return batch_results(spark, self.out_path)


def anomaly_columns(value: str, threshold: float = 2.0) -> Callable[[DataFrame], DataFrame]:
    """Adds ``is_anomaly`` from ``window_count``, ``rolling_mean`` and ``rolling_std``."""
    def add(df: DataFrame) -> DataFrame:
        z = rolling.zscore(F.col(value), F.col("rolling_mean"), F.col("rolling_std"))
        return df.withColumn("is_anomaly", rolling.anomaly_flag(
            F.col("window_count"), F.col("rolling_std"), z, threshold))
    return add


def slow_alerts(records: DataFrame, threshold: int = 1000) -> DataFrame:
    """Stateless alert per log with a response time: a warning naming service, time and status
    code when slower than ``threshold`` ms (exactly the threshold is not slow), otherwise an info
    line naming service, level and time."""
    timed = records.where(F.col("response_time_ms").isNotNull())
    slow = F.col("response_time_ms") > threshold
    ts_text = F.coalesce(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("unknown"))
    service = F.coalesce(F.col("service"), F.lit("unknown"))
    text = F.when(
        slow,
        F.format_string("Slow response from %s at %s: %d ms (status %s)", service, ts_text,
                        F.col("response_time_ms"),
                        F.coalesce(F.col("status_code").cast("string"), F.lit("unknown"))),
    ).otherwise(
        F.format_string("%s %s at %s", service,
                        F.coalesce(F.col("level"), F.lit("unknown")), ts_text))
    return timed.select(
        "partition", "offset", "service", "level", "ts", "response_time_ms", "status_code",
        slow.alias("is_slow"),
        F.when(slow, "warning").otherwise("info").alias("alert_level"),
        text.alias("alert_text"),
    )


def error_levels(level: Column) -> Column:
    """ERROR and CRITICAL, trimmed and in any letter case."""
    return F.coalesce(F.upper(F.trim(level)).isin("ERROR", "CRITICAL"), F.lit(False))


def window_counts(records: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Logs and errors per service and tumbling event-time window (aligned to the epoch, so
    five-minute windows start on the hour); NULL times are dropped."""
    timed = records.where(F.col("ts").isNotNull())
    return timed.groupBy("service", F.window("ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(error_levels(F.col("level"))).alias("errors")).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "service", "logs", "errors")


def error_windows(root: str) -> PartedTable:
    """Stored window counts. Late records add to their own window, however old it is."""
    def add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "window_end", "service").agg(
            F.sum("logs").alias("logs"), F.sum("errors").alias("errors"))

    return PartedTable(f"{root}/windows", ["service"], add_up)


def latency_counts(records: DataFrame, threshold: int = 1000) -> DataFrame:
    """Per service: timed records, their total and maximum response time, and the slow ones."""
    took = F.col("response_time_ms")
    return records.where(took.isNotNull()).groupBy("service").agg(
        F.count(F.lit(1)).alias("timed"), F.sum(took).alias("total_ms"),
        F.max(took).alias("max_ms"), F.count_if(took > threshold).alias("slow"))


def service_latencies(root: str) -> PartedTable:
    """Stored latency counts."""
    def add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("service").agg(
            *[F.sum(c).alias(c) for c in ("timed", "total_ms", "slow")],
            F.max("max_ms").alias("max_ms"))

    return PartedTable(f"{root}/latencies", ["service"], add_up)


class RunningTotals:
    """Adds the numbers of each batch to those of the batches before it."""

    def __init__(self, path: str):
        self.totals = Versions(path)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """``counts`` is one row of numbers; the new totals are logged."""
        before = self.totals.latest(counts.sparkSession, batch_id)
        both = counts if before is None else counts.unionByName(before)
        self.totals.write(both.agg(*[F.sum(c).cast("long").alias(c) for c in counts.columns]),
                          batch_id)
        log.info("after batch %s: %s", batch_id,
                 self.totals.latest(counts.sparkSession).first().asDict())


def error_bursts(windows: DataFrame, size: int = rolling.DEFAULT_SIZE, least: int = 10,
                 threshold: float = 2.0) -> DataFrame:
    """Adds each window's error rate, the mean and deviation (population form) of the rates of its
    service's last ``size`` windows, this one included, and ``is_burst``: there are ``least`` such
    windows or more, their rates differ, and this rate is more than ``threshold`` deviations above
    their mean. A service has few windows, whatever its traffic, so one task can hold them."""
    recent = Window.partitionBy("service").orderBy("window_start").rowsBetween(-(size - 1), 0)
    rate = F.col("error_rate")
    out = windows.withColumn("error_rate", F.col("errors") / F.col("logs")).withColumns({
        "baseline_mean": F.avg(rate).over(recent), "baseline_std": F.stddev_pop(rate).over(recent),
        "_enough": (F.count(rate).over(recent) >= least)
        & (F.min(rate).over(recent) < F.max(rate).over(recent))})
    z = F.round(F.try_divide(rate - F.col("baseline_mean"), F.col("baseline_std")), 9)
    return out.withColumn("z_score", z).withColumn(
        "is_burst", F.col("_enough") & F.coalesce(F.col("z_score") > threshold, F.lit(False))
        ).drop("_enough")


class ErrorBurstMonitor:
    """Keeps a list of error bursts that late records can still change.

    A batch changes the counts of some windows. Only those windows and the ones that have them among
    their recent windows are judged again. ``{root}/bursts/deltas/batch=N`` lists what a batch adds
    or changes (``is_burst``) and what it withdraws (not ``is_burst``).
    """

    COLUMNS = ("window_start", "service", "logs", "errors", "error_rate", "baseline_mean",
               "baseline_std", "z_score")

    def __init__(self, root: str, size: int = rolling.DEFAULT_SIZE):
        self.size = size
        self.windows = error_windows(root)
        row = F.struct("batch", *self.COLUMNS, "is_burst")
        self.bursts = PartedTable(f"{root}/bursts", ["service"], lambda rows: rows.groupBy(
            "service", "window_start").agg(F.max_by(row, "batch").alias("r")).select("r.*"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.windows.write(window_counts(batch), batch_id)
        parts = self.windows.changed(spark, batch_id)
        if not parts:
            return
        # The windows as they stand now, those that this batch changed marked.
        state = self.windows.added(spark, batch_id).withColumn("_new", F.lit(True))
        known = self.windows.read(spark, batch_id - 1, parts)
        if known is not None:
            state = state.unionByName(known, True).groupBy("service", "window_start").agg(
                F.sum("logs").alias("logs"), F.sum("errors").alias("errors"),
                F.max("_new").alias("_new"))
        recent = Window.partitionBy("service").orderBy("window_start").rowsBetween(
            -(self.size - 1), 0)
        judged = error_bursts(state, self.size).withColumn(
            "_again", F.max("_new").over(recent)).where("_again").select(*self.COLUMNS, "is_burst")
        before = self.bursts.read(spark, batch_id - 1, parts)
        if before is None:
            news = judged.where("is_burst")
        else:
            known = before.where("is_burst").select(
                "service", "window_start", F.struct(*self.COLUMNS).alias("_before"))
            now = F.when(F.col("is_burst"), F.struct(*self.COLUMNS))
            news = rolling._null_safe_join(judged, known, ["service", "window_start"], "left").where(
                ~now.eqNullSafe(F.col("_before"))).drop("_before")
        self.bursts.write(news.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The bursts as they stand now."""
        bursts = self.bursts.read(spark)
        return None if bursts is None else bursts.where("is_burst").select(*self.COLUMNS)
