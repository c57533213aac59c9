"""Jobs over application log records: status classes, latency quantiles, latency anomalies and
slow-response alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import encode, times
from rillflow.operators import rolling
from rillflow.session import new_job_dir
from rillflow.sources.tables import ARRIVAL_ORDER, read_records
from rillflow.streaming.runner import publish_to_files

LOG_ORDER = ARRIVAL_ORDER["service_logs"]
SLOW_MS = 1000
ALERT_TOPIC = "log-alerts"
# Fields of a published slow-response alert, in publishing order.
ALERT_FIELDS = ("service", "timestamp", "level", "response_time_ms", "status_code")


def logs(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Log records, each record once (only ``columns`` when given)."""
    return read_records(spark, folder, "service_logs", columns)


def log_status_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per HTTP status class (floor(status_code / 100)); NULL codes form one group."""
    return logs(spark, folder, ["status_code"]).groupBy(
        F.floor(F.col("status_code") / 100).cast("int").alias("status_class")
    ).agg(F.count(F.lit(1)).alias("logs"))


def log_latency_quantiles_approx(spark: SparkSession, folder: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 response time per service (Greenwald-Khanna sketches with
    rank error about 1/accuracy, merged across tasks), with the exact count."""
    timed = logs(spark, folder, ["service", "response_time_ms"]).where(
        F.col("response_time_ms").isNotNull())
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("service").agg(F.count(F.lit(1)).alias("timed"), q.alias("q")).select(
        "service", "timed", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"))


def service_latency_anomalies(spark: SparkSession, folder: str,
                              threshold: float = 2.0) -> DataFrame:
    """Log records far from the same service's last 50 response times."""
    lg = logs(spark, folder, ["ingest_ts", "service", "response_time_ms"])
    stats = rolling.rolling_stats(lg, "response_time_ms", LOG_ORDER, keys=("service",))
    z = rolling.zscore(F.col("response_time_ms"), F.col("rolling_mean"), F.col("rolling_std"))
    return stats.withColumn("z_score", z).where(
        rolling.anomaly_flag(F.col("window_count"), F.col("rolling_std"), F.col("z_score"),
                             threshold)
    ).select("partition", "offset", "service", "response_time_ms", "rolling_mean",
             "rolling_std", "z_score")


def slow_alert_records(records: DataFrame, threshold: int = SLOW_MS,
                       topic: str = ALERT_TOPIC) -> DataFrame:
    """One keyed JSON record (topic, key, value) per log slower than ``threshold``."""
    slow = records.where(F.col("response_time_ms") > threshold)
    payload = {
        "service": F.col("service"), "timestamp": times.iso_text(F.col("ts")),
        "level": F.col("level"), "response_time_ms": F.col("response_time_ms"),
        "status_code": F.col("status_code"),
    }
    return encode.topic_records(slow, topic, F.col("service"), payload)


def publish_slow_log_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes a keyed JSON alert record for every slow response, to files."""
    records = logs(spark, folder, ["service", "ts", "level", "response_time_ms", "status_code"])
    return publish_to_files(slow_alert_records(records), new_job_dir(spark, "log-alerts"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
LOG_STATUS_CLASS_COUNTS_SQL = """
SELECT CAST(floor(status_code / 100) AS INTEGER) AS status_class, count(*) AS logs
FROM (SELECT DISTINCT * FROM service_logs) GROUP BY 1
"""

SERVICE_LATENCY_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM service_logs),
s AS (
  SELECT partition, "offset", service, response_time_ms,
         COUNT(response_time_ms) OVER w AS n,
         CAST(SUM(CAST(response_time_ms AS DECIMAL(24,6))) OVER w AS DOUBLE)
           / COUNT(response_time_ms) OVER w AS rolling_mean,
         STDDEV_POP(response_time_ms) OVER w AS rolling_std
  FROM r WHERE response_time_ms IS NOT NULL
  WINDOW w AS (PARTITION BY service ORDER BY ingest_ts, partition, "offset"
               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT partition, "offset", service, response_time_ms, rolling_mean, rolling_std,
       round(abs(response_time_ms - rolling_mean) / rolling_std, 9) AS z_score
FROM s WHERE n >= 10 AND rolling_std <> 0
  AND round(abs(response_time_ms - rolling_mean) / rolling_std, 9) > 2
"""
