"""Streaming jobs. Each ``run_*`` function consumes a stream into a job folder (checkpoint,
state and outputs under ``root``) and can be stopped and restarted on the same folder; each
``*_result`` reads the job's current answer back. The ``(spark, folder)`` jobs at the bottom run
a stream over the landed tables in ``folder`` until it is idle and return that answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import json_kinds as jk
from rillflow.operators import cdc
from rillflow.plans.changes import CDC_SNAPSHOT_SQL
from rillflow.session import new_job_dir
from rillflow.sources import bus
from rillflow.sources.tables import ARRIVAL_ORDER, RECORD_COORDINATES
from rillflow.streaming import monitors
from rillflow.streaming.changes import LiveTotals, SnapshotStore
from rillflow.streaming.runner import landed_files, run_batches
from rillflow.streaming.stored import each_record_once, numbered

SENSOR_MONITOR_COLUMNS = ("partition", "offset", "sensor_id", "ts", "temperature",
                          "window_count", "rolling_mean", "rolling_std", "is_anomaly")
TRANSACTION_MONITOR_COLUMNS = ("partition", "offset", "transaction_id", "user_id", "amount",
                               "window_count", "rolling_sum", "rolling_mean", "rolling_max")
RAW_SENSOR_MONITOR_COLUMNS = ("topic", "partition", "offset", "sensor_id", "temperature",
                              "window_count", "rolling_mean", "rolling_std", "is_anomaly")
RAW_SNAPSHOT_FIELDS = tuple((f, t) for f, t in cdc.IMAGE_FIELDS
                            if f in ("id", "name", "value", "age", "income", "status",
                                     "label"))


def _ck(root: str) -> str:
    return f"{root}/checkpoint"


def _run_once_each(stream: DataFrame, handle, root: str, coordinates, until_idle: bool):
    """Handles the records of a stream in batches, redelivered ones only the first time."""
    return run_batches(stream, each_record_once(handle, root, coordinates), _ck(root),
                       until_idle=until_idle)


# --- count-window monitors ---------------------------------------------------------------------

def sensor_monitor(root: str) -> monitors.CountWindowMonitor:
    """The global count-window monitor of sensor temperatures with anomaly flags."""
    return monitors.CountWindowMonitor(
        root, "temperature", ARRIVAL_ORDER["sensor_readings"],
        ["partition", "offset", "sensor_id", "ts"], ("count", "mean", "std"),
        post=monitors.anomaly_columns("temperature"))


def run_sensor_monitor(readings: DataFrame, root: str, until_idle: bool = True):
    """Rolling temperature mean, deviation and anomaly flag over the last 50 readings of all
    sensors, per reading in arrival order; redelivered readings are handled once."""
    return _run_once_each(readings, sensor_monitor(root), root,
                          RECORD_COORDINATES["sensor_readings"], until_idle)


def sensor_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    """All rows the sensor monitor has emitted."""
    return sensor_monitor(root).results(spark).select(*SENSOR_MONITOR_COLUMNS)


def transaction_monitor(root: str) -> monitors.CountWindowMonitor:
    """The global count-window monitor of payment amounts."""
    return monitors.CountWindowMonitor(
        root, "amount", ARRIVAL_ORDER["payments"], ["partition", "offset", "transaction_id",
                                                    "user_id"],
        ("count", "sum", "mean", "max"))


def run_transaction_monitor(payments: DataFrame, root: str, until_idle: bool = True):
    """Rolling sum, mean and maximum of the last 50 amounts, all users and currencies added as
    they are."""
    return _run_once_each(payments, transaction_monitor(root), root,
                          RECORD_COORDINATES["payments"], until_idle)


def transaction_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    """All rows the transaction monitor has emitted."""
    return transaction_monitor(root).results(spark).select(*TRANSACTION_MONITOR_COLUMNS)


class _RawSensorHandler:
    """Routes sensor topics, quarantines undecodable payloads, decodes the rest and feeds
    readings with a numeric temperature to the count-window monitor."""

    def __init__(self, root: str):
        self.root = root
        self.monitor = monitors.CountWindowMonitor(
            root, "temperature", ARRIVAL_ORDER["bus_messages"],
            ["topic", "partition", "offset", "sensor_id"], ("count", "mean", "std"),
            post=monitors.anomaly_columns("temperature"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sensors = bus.routed(batch, "sensor")
        bus.rejects(sensors).write.mode("overwrite").parquet(
            f"{self.root}/rejects/batch={batch_id}")
        self.monitor(bus.decode(sensors, bus.SENSOR_PAYLOAD, keep=("msg_ts",)), batch_id)


def run_raw_sensor_monitor(records: DataFrame, root: str, until_idle: bool = True):
    """The sensor monitor fed from raw topic records, each record once."""
    return _run_once_each(records, _RawSensorHandler(root), root, bus.COORDINATES, until_idle)


def raw_sensor_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    """All rows the raw-record sensor monitor has emitted."""
    return _RawSensorHandler(root).monitor.results(spark).select(*RAW_SENSOR_MONITOR_COLUMNS)


# The measure that each route's rolling statistics follow.
ROUTE_MEASURES = {"sensor": "temperature", "transaction": "amount", "log": "response_time_ms"}
LIVE_MONITOR_COLUMNS = ("topic", "partition", "offset", "route", "measure", "rolling_mean",
                        "rolling_std", "is_anomaly", "rolling_sum", "rolling_max", "is_slow")


class LiveMonitor:
    """Monitors all raw topics in one pass: a window for each route, quarantined records, alerts for
    slow responses and a running message count. The count is stored last, and only batches that it
    covers are read, so the outputs of a batch appear together."""

    def __init__(self, root: str, slow_ms: int = 1000):
        self.root = root
        self.slow_ms = slow_ms
        self.messages = monitors.RunningTotals(f"{root}/messages")
        self.monitor = monitors.CountWindowMonitor(
            root, "measure", ARRIVAL_ORDER["bus_messages"], [*bus.COORDINATES, "route"],
            ("count", "mean", "std", "sum", "max"), keys=("route",), post=self._by_route)

    def _by_route(self, rows: DataFrame) -> DataFrame:
        """Keeps the figures that a route reports."""
        route = F.col("route")
        flagged = monitors.anomaly_columns("measure")(rows)
        kept = {"rolling_mean": route != "log", "rolling_std": route == "sensor",
                "is_anomaly": route == "sensor", "rolling_sum": route == "transaction",
                "rolling_max": route == "transaction"}
        return flagged.withColumns({c: F.when(on, F.col(c)) for c, on in kept.items()}).withColumn(
            "is_slow", F.when(route == "log", F.col("measure") > self.slow_ms))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("route", bus.route(F.col("topic"))).where("route IS NOT NULL")
        bus.rejects(routed).write.mode("overwrite").parquet(f"{self.root}/rejects/batch={batch_id}")
        v = F.col("_v")
        measure = F.coalesce(*[F.when(F.col("route") == r, jk.number_field(v, name))
                               for r, name in ROUTE_MEASURES.items()])
        counted = bus.with_payload(routed).withColumn("measure", measure)
        slow = counted.where((F.col("route") == "log") & (F.col("measure") > self.slow_ms))
        service = F.coalesce(jk.string_field(v, "service"), F.lit("unknown"))
        slow.select(*bus.COORDINATES, service.alias("service"), "measure", F.format_string(
            "Slow response from %s: %s ms", service, F.col("measure").cast("string")).alias(
            "alert_text")).write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")
        self.monitor(counted, batch_id)
        self.messages.add(_message_counts(batch), batch_id)

    def results(self, spark: SparkSession, output: str = "out") -> DataFrame:
        """The rows of one output: ``out``, ``alerts`` or ``rejects``."""
        done = numbered(spark, self.messages.totals.path, "batch")
        return spark.read.parquet(f"{self.root}/{output}").where(
            F.col("batch") <= (done[-1] if done else -1)).drop("batch")


def run_live_monitor(records: DataFrame, root: str, until_idle: bool = True):
    """Rolling statistics for sensors and payments and slow-response flags for logs, from raw topic
    records."""
    return _run_once_each(records, LiveMonitor(root), root, bus.COORDINATES, until_idle)


# --- log streams ---------------------------------------------------------------------------------

def _each_log_once(logs: DataFrame, handle, root: str, until_idle: bool):
    return _run_once_each(logs, handle, root, RECORD_COORDINATES["service_logs"], until_idle)


def run_log_monitor(logs: DataFrame, root: str, until_idle: bool = True):
    """A warning for each slow response and an info line otherwise, appended exactly once."""
    def alert(batch: DataFrame, batch_id: int) -> None:
        monitors.slow_alerts(batch).write.mode("overwrite").parquet(
            f"{root}/alerts/batch={batch_id}")

    return _each_log_once(logs, alert, root, until_idle)


def log_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    """All alerts the log monitor has appended."""
    return monitors.batch_results(spark, f"{root}/alerts")


def run_error_rate_windows(logs: DataFrame, root: str, until_idle: bool = True):
    """Error share per service and five-minute window, updated as late records arrive. What is kept
    grows with the windows, not with the records."""
    windows = monitors.error_windows(root)
    return _each_log_once(logs, lambda batch, n: windows.write(monitors.window_counts(batch), n),
                          root, until_idle)


def error_rate_windows_result(spark: SparkSession, root: str) -> DataFrame:
    """All windows as they stand."""
    return monitors.error_windows(root).read(spark).select(
        "window_start", "window_end", "service", "logs", "errors",
        (F.col("errors") / F.col("logs")).alias("error_rate"))


def run_latency_by_service(logs: DataFrame, root: str, until_idle: bool = True):
    """Latency summary per service kept current after each batch."""
    latencies = monitors.service_latencies(root)
    return _each_log_once(logs, lambda batch, n: latencies.write(monitors.latency_counts(batch), n),
                          root, until_idle)


def latency_by_service_result(spark: SparkSession, root: str) -> DataFrame:
    """Per service: timed records, mean and maximum response time and the slow share."""
    return monitors.service_latencies(root).read(spark).select(
        "service", "timed", (F.col("total_ms") / F.col("timed")).alias("mean_ms"), "max_ms",
        (F.col("slow") / F.col("timed")).alias("slow_share"))


def run_error_bursts(logs: DataFrame, root: str, until_idle: bool = True):
    """Windows whose error share rises far above the service's own recent windows. Late records
    add or withdraw bursts."""
    columns = [*RECORD_COORDINATES["service_logs"], "ts", "service", "level"]
    return _each_log_once(logs.select(*columns), monitors.ErrorBurstMonitor(root), root, until_idle)


def error_bursts_result(spark: SparkSession, root: str) -> DataFrame:
    """The bursts as they stand."""
    return monitors.ErrorBurstMonitor(root).current(spark)


# --- raw records -------------------------------------------------------------------------------

def _message_counts(batch: DataFrame) -> DataFrame:
    return batch.agg(F.count(F.lit(1)).alias("messages"),
                     F.count_if(bus.route(F.col("topic")).isNotNull()).alias("routed"))


def run_message_count(records: DataFrame, root: str, until_idle: bool = True):
    """Running counts of deliveries (copies included), distinct records and routed records."""
    totals = monitors.RunningTotals(f"{root}/totals")

    def count(batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.agg(F.count(F.lit(1)).alias("deliveries"))
        each_record_once(lambda fresh, n: totals.add(
            deliveries.crossJoin(_message_counts(fresh)), n), root, bus.COORDINATES)(batch, batch_id)

    return run_batches(records, count, _ck(root), until_idle=until_idle)


def message_count_result(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of deliveries, distinct records and routed records."""
    return monitors.RunningTotals(f"{root}/totals").totals.latest(spark)


def run_dedup_records(records: DataFrame, root: str, until_idle: bool = True):
    """Each raw record once, remembered across batches and restarts."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/records/batch={batch_id}")

    return _run_once_each(records, keep, root, bus.COORDINATES, until_idle)


def dedup_records_result(spark: SparkSession, root: str) -> DataFrame:
    """The records the deduplicating stream has passed."""
    return monitors.batch_results(spark, f"{root}/records").select(
        "topic", "partition", "offset", "msg_key", "value", "msg_ts")


# --- change capture ----------------------------------------------------------------------------

def change_store(root: str, compact_every: int = 10) -> SnapshotStore:
    """The durable current-state store of typed change events."""
    return SnapshotStore(f"{root}/store", cdc.changes_from_table, compact_every)


def run_change_snapshot(events: DataFrame, root: str, until_idle: bool = True,
                        compact_every: int = 10):
    """Applies both change topics, as one stream, to the durable current-state store."""
    return run_batches(events, change_store(root, compact_every), _ck(root),
                       until_idle=until_idle)


def change_snapshot_result(spark: SparkSession, root: str) -> DataFrame:
    """Live keys of the change store."""
    return change_store(root).live(spark)


def live_totals(root: str, compact_every: int = 10) -> LiveTotals:
    """Totals per status over the live rows of a change store."""
    return LiveTotals(change_store(root, compact_every), root)


def run_live_totals(events: DataFrame, root: str, until_idle: bool = True,
                    compact_every: int = 10):
    """Applies both change topics, as one stream, and brings the totals up to date after each
    batch."""
    return run_batches(events, live_totals(root, compact_every), _ck(root), until_idle=until_idle)


def _raw_changes(batch: DataFrame) -> DataFrame:
    return cdc.changes_from_envelopes(batch.where(F.col("topic").isin(*bus.CHANGE_TOPICS)))


def _raw_change_rejects(batch: DataFrame) -> DataFrame:
    return bus.rejects(batch.where(F.col("topic").isin(*bus.CHANGE_TOPICS)))


def raw_change_store(root: str, compact_every: int = 10) -> SnapshotStore:
    """The durable current-state store of raw change envelopes, with quarantine."""
    return SnapshotStore(f"{root}/store", _raw_changes, compact_every,
                         reject_path=lambda b: f"{root}/rejects/batch={b}",
                         rejects=_raw_change_rejects)


def run_raw_change_snapshot(records: DataFrame, root: str, until_idle: bool = True,
                            compact_every: int = 10):
    """Decodes change envelopes from raw records of both change topics, quarantines the
    undecodable ones and keeps the current state per key."""
    stream = records.where(F.col("topic").isin(*bus.CHANGE_TOPICS))
    return run_batches(stream, raw_change_store(root, compact_every), _ck(root),
                       until_idle=until_idle)


def raw_change_snapshot_result(spark: SparkSession, root: str) -> DataFrame:
    """Live keys of the raw-envelope change store."""
    return raw_change_store(root).live(spark, RAW_SNAPSHOT_FIELDS)


# --- jobs over the landed tables ---------------------------------------------------------------

def sensor_stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor monitor over the landed readings."""
    root = new_job_dir(spark, "sensor_stream_monitor")
    run_sensor_monitor(landed_files(spark, folder, "sensor_readings"), root)
    return sensor_monitor_result(spark, root)


def transaction_stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction monitor over the landed payments."""
    root = new_job_dir(spark, "transaction_stream_monitor")
    run_transaction_monitor(landed_files(spark, folder, "payments"), root)
    return transaction_monitor_result(spark, root)


def raw_sensor_stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor monitor over the landed raw topic records."""
    root = new_job_dir(spark, "raw_sensor_stream_monitor")
    run_raw_sensor_monitor(landed_files(spark, folder, "bus_messages"), root)
    return raw_sensor_monitor_result(spark, root)


def bus_live_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """One result per landed raw record with a measure: rolling statistics for sensors and payments,
    slow-response flags for logs."""
    root = new_job_dir(spark, "bus_live_monitor")
    run_live_monitor(landed_files(spark, folder, "bus_messages"), root)
    return LiveMonitor(root).results(spark).select(*LIVE_MONITOR_COLUMNS)


def log_stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-response alerts over the landed logs."""
    root = new_job_dir(spark, "log_stream_monitor")
    run_log_monitor(landed_files(spark, folder, "service_logs"), root)
    return log_monitor_result(spark, root)


def log_error_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Error share per service and five-minute window over the landed logs."""
    root = new_job_dir(spark, "log_error_rate_windows")
    run_error_rate_windows(landed_files(spark, folder, "service_logs"), root)
    return error_rate_windows_result(spark, root)


def log_latency_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Latency summary per service over the landed logs."""
    root = new_job_dir(spark, "log_latency_by_service")
    run_latency_by_service(landed_files(spark, folder, "service_logs"), root)
    return latency_by_service_result(spark, root)


def log_service_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows of the landed logs in which a service fails far more than it used to."""
    root = new_job_dir(spark, "log_service_error_bursts")
    run_error_bursts(landed_files(spark, folder, "service_logs"), root)
    return error_bursts_result(spark, root)


def bus_message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running message counts over the landed raw records."""
    root = new_job_dir(spark, "bus_message_count")
    run_message_count(landed_files(spark, folder, "bus_messages"), root)
    return message_count_result(spark, root)


def bus_dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed raw record once."""
    root = new_job_dir(spark, "bus_dedup_redelivered")
    run_dedup_records(landed_files(spark, folder, "bus_messages"), root)
    return dedup_records_result(spark, root)


def cdc_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The durable current state built from the landed change events as a stream."""
    root = new_job_dir(spark, "cdc_snapshot_stream")
    run_change_snapshot(landed_files(spark, folder, "change_events"), root)
    return change_snapshot_result(spark, root)


def cdc_live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows of the source table and their values per status, kept current by the landed change
    events as a stream."""
    root = new_job_dir(spark, "cdc_live_totals")
    run_live_totals(landed_files(spark, folder, "change_events"), root)
    return live_totals(root).current(spark)


def raw_cdc_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current state built from landed raw change envelopes as a stream."""
    root = new_job_dir(spark, "raw_cdc_snapshot")
    run_raw_change_snapshot(landed_files(spark, folder, "bus_messages"), root)
    return raw_change_snapshot_result(spark, root)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
SENSOR_STREAM_MONITOR_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
s AS (
  SELECT partition, "offset", sensor_id, ts, temperature,
         CAST(COUNT(temperature) OVER w AS INTEGER) AS window_count,
         CAST(SUM(CAST(temperature AS DECIMAL(24,6))) OVER w AS DOUBLE)
           / COUNT(temperature) OVER w AS rolling_mean,
         STDDEV_POP(temperature) OVER w AS rolling_std
  FROM r WHERE temperature IS NOT NULL
  WINDOW w AS (ORDER BY ingest_ts, partition, "offset" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT *, coalesce(window_count >= 10 AND rolling_std <> 0
                   AND round(abs(temperature - rolling_mean) / rolling_std, 9) > 2, false)
            AS is_anomaly
FROM s
"""

TRANSACTION_STREAM_MONITOR_SQL = """
WITH r AS (SELECT DISTINCT * FROM payments)
SELECT partition, "offset", transaction_id, user_id, amount,
       CAST(COUNT(amount) OVER w AS INTEGER) AS window_count,
       CAST(SUM(CAST(amount AS DECIMAL(24,6))) OVER w AS DOUBLE) AS rolling_sum,
       CAST(SUM(CAST(amount AS DECIMAL(24,6))) OVER w AS DOUBLE) / COUNT(amount) OVER w
         AS rolling_mean,
       MAX(amount) OVER w AS rolling_max
FROM r WHERE amount IS NOT NULL
WINDOW w AS (ORDER BY ingest_ts, partition, "offset" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

LOG_ERROR_RATE_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM service_logs WHERE ts IS NOT NULL)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
       service, count(*) AS logs,
       count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'CRITICAL')) AS errors,
       count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'CRITICAL')) / count(*)
         AS error_rate
FROM r GROUP BY 1, 2, 3
"""

LOG_LATENCY_BY_SERVICE_SQL = """
WITH r AS (SELECT DISTINCT * FROM service_logs WHERE response_time_ms IS NOT NULL)
SELECT service, count(*) AS timed, avg(response_time_ms) AS mean_ms,
       max(response_time_ms) AS max_ms,
       count(*) FILTER (WHERE response_time_ms > 1000) / count(*) AS slow_share
FROM r GROUP BY service
"""

BUS_MESSAGE_COUNT_SQL = """
SELECT (SELECT count(*) FROM bus_messages) AS deliveries,
       (SELECT count(*) FROM (SELECT DISTINCT topic, partition, "offset" FROM bus_messages))
         AS messages,
       (SELECT count(*) FROM (SELECT DISTINCT topic, partition, "offset" FROM bus_messages
         WHERE contains(topic, 'sensor') OR contains(topic, 'transaction')
            OR contains(topic, 'log'))) AS routed
"""

BUS_DEDUP_REDELIVERED_SQL = "SELECT DISTINCT * FROM bus_messages"

LOG_STREAM_MONITOR_SQL = """
SELECT partition, "offset", service, level, ts, response_time_ms, status_code,
       response_time_ms > 1000 AS is_slow,
       CASE WHEN response_time_ms > 1000 THEN 'warning' ELSE 'info' END AS alert_level
FROM (SELECT DISTINCT * FROM service_logs) WHERE response_time_ms IS NOT NULL
"""

RAW_SENSOR_STREAM_MONITOR_SQL = """
WITH r AS (SELECT DISTINCT * FROM bus_messages),
o AS (SELECT * FROM r WHERE contains(topic, 'sensor') AND json_valid(value)
        AND NOT regexp_matches(value, '[:\\[,]\\s*[-+]?(NaN|Infinity)\\s*[,}\\]]')
        AND json_type(value) = 'OBJECT'
        AND json_type(value, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
d AS (SELECT topic, partition, "offset", msg_ts,
        CASE WHEN json_type(value, '$.sensor_id') = 'VARCHAR' THEN value->>'$.sensor_id' END
          AS sensor_id,
        CAST(value->>'$.temperature' AS DOUBLE) AS temperature FROM o),
s AS (SELECT topic, partition, "offset", sensor_id, temperature,
        CAST(COUNT(temperature) OVER w AS INTEGER) AS window_count,
        CAST(SUM(CAST(temperature AS DECIMAL(24,6))) OVER w AS DOUBLE)
          / COUNT(temperature) OVER w AS rolling_mean,
        STDDEV_POP(temperature) OVER w AS rolling_std
      FROM d WINDOW w AS (ORDER BY msg_ts, topic, partition, "offset"
                          ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT *, coalesce(window_count >= 10 AND rolling_std <> 0
                   AND round(abs(temperature - rolling_mean) / rolling_std, 9) > 2, false)
            AS is_anomaly
FROM s
"""

BUS_LIVE_MONITOR_SQL = """
WITH o AS (SELECT DISTINCT * FROM bus_messages WHERE json_valid(value)
           AND NOT regexp_matches(value, '[:\\[,]\\s*[-+]?(NaN|Infinity)\\s*[,}\\]]')
           AND json_type(value) = 'OBJECT'),
r AS (SELECT *, CASE WHEN contains(topic, 'sensor') THEN 'sensor'
                     WHEN contains(topic, 'transaction') THEN 'transaction'
                     WHEN contains(topic, 'log') THEN 'log' END AS route FROM o),
f AS (SELECT *, CASE route WHEN 'sensor' THEN json_extract(value, '$.temperature')
                           WHEN 'transaction' THEN json_extract(value, '$.amount')
                           WHEN 'log' THEN json_extract(value, '$.response_time_ms') END AS field
      FROM r),
m AS (SELECT topic, partition, "offset", msg_ts, route, CAST(field AS DOUBLE) AS measure
      FROM f WHERE json_type(field) IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
s AS (SELECT *, count(*) OVER w AS n, avg(measure) OVER w AS mean, stddev_pop(measure) OVER w AS std,
             sum(measure) OVER w AS total, max(measure) OVER w AS highest
      FROM m WINDOW w AS (PARTITION BY route ORDER BY msg_ts, topic, partition, "offset"
                          ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT topic, partition, "offset", route, measure,
       CASE WHEN route <> 'log' THEN mean END AS rolling_mean,
       CASE WHEN route = 'sensor' THEN std END AS rolling_std,
       CASE WHEN route = 'sensor' THEN n >= 10 AND std <> 0
                 AND round(abs(measure - mean) / std, 9) > 2 END AS is_anomaly,
       CASE WHEN route = 'transaction' THEN total END AS rolling_sum,
       CASE WHEN route = 'transaction' THEN highest END AS rolling_max,
       CASE WHEN route = 'log' THEN measure > 1000 END AS is_slow
FROM s
"""

RAW_CDC_SNAPSHOT_SQL = """
WITH r AS (SELECT DISTINCT * FROM bus_messages),
o AS (SELECT * FROM r WHERE topic IN ('cdc-changes', 'database-changes') AND json_valid(value)
        AND NOT regexp_matches(value, '[:\\[,]\\s*[-+]?(NaN|Infinity)\\s*[,}\\]]')
        AND json_type(value) = 'OBJECT'),
c AS (SELECT *,
  CASE WHEN json_type(value, '$.op') IS NULL THEN 'u'
       WHEN json_type(value, '$.op') = 'NULL' THEN NULL
       ELSE json_extract_string(value, '$.op') END AS operation,
  json_type(value, '$.after') = 'OBJECT' AS has_after,
  CASE WHEN json_type(value, '$.after') = 'OBJECT'
        AND json_type(value, '$.after.id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.after.id' AS BIGINT) END AS after_id,
  CASE WHEN json_type(value, '$.before') = 'OBJECT'
        AND json_type(value, '$.before.id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.before.id' AS BIGINT) END AS before_id,
  coalesce(CASE WHEN json_type(value, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(value->>'$.ts_ms' AS BIGINT) END,
           CAST(floor(epoch_us(msg_ts) / 1000) AS BIGINT)) AS seq_ms
  FROM o),
k AS (SELECT *, coalesce(CAST(after_id AS VARCHAR), CAST(before_id AS VARCHAR),
        'record_' || topic || '_' || CAST(partition AS VARCHAR) || '_'
        || CAST("offset" AS VARCHAR)) AS record_key
      FROM c WHERE operation IN ('c', 'u', 'd')),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY record_key
        ORDER BY seq_ms DESC, topic DESC, partition DESC, "offset" DESC) = 1)
SELECT record_key,
  CASE WHEN has_after THEN after_id END AS id,
  CASE WHEN has_after AND json_type(value, '$.after.name') = 'VARCHAR'
       THEN value->>'$.after.name' END AS name,
  CASE WHEN has_after AND json_type(value, '$.after.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.after.value' AS DOUBLE) END AS value,
  CASE WHEN has_after AND json_type(value, '$.after.age') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.after.age' AS INTEGER) END AS age,
  CASE WHEN has_after AND json_type(value, '$.after.income') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.after.income' AS DOUBLE) END AS income,
  CASE WHEN has_after AND json_type(value, '$.after.status') = 'VARCHAR'
       THEN value->>'$.after.status' END AS status,
  CASE WHEN has_after AND json_type(value, '$.after.label') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.after.label' AS INTEGER) END AS label
FROM l WHERE operation <> 'd'
"""

CDC_LIVE_TOTALS_SQL = f"""
WITH live AS ({CDC_SNAPSHOT_SQL})
SELECT status, count(*) AS live_rows, avg(value) AS value_avg, sum(value) AS value_sum,
       max(value) AS value_max
FROM live GROUP BY status
"""

LOG_SERVICE_ERROR_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", ts, service, level FROM service_logs
           WHERE ts IS NOT NULL),
c AS (SELECT time_bucket(INTERVAL '5 minutes', ts) AS window_start, service, count(*) AS logs,
             count(*) FILTER (upper(trim(level)) IN ('ERROR', 'CRITICAL')) AS errors
      FROM r GROUP BY ALL),
e AS (SELECT *, errors / logs AS error_rate FROM c),
b AS (SELECT *, avg(error_rate) OVER w AS baseline_mean, stddev_pop(error_rate) OVER w AS baseline_std,
             count(*) OVER w AS recent, min(error_rate) OVER w AS lowest,
             max(error_rate) OVER w AS highest
      FROM e WINDOW w AS (PARTITION BY service ORDER BY window_start
                          ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT window_start, service, logs, errors, error_rate, baseline_mean, baseline_std,
       round((error_rate - baseline_mean) / baseline_std, 9) AS z_score
FROM b WHERE recent >= 10 AND lowest < highest
  AND round((error_rate - baseline_mean) / baseline_std, 9) > 2
"""
