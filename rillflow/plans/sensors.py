"""Jobs over environment sensor readings: rolling statistics, anomaly flags, summaries and
derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import encode, times
from rillflow.operators import analytics, features, rolling, scale
from rillflow.session import new_job_dir
from rillflow.sources.tables import ARRIVAL_ORDER, read_records
from rillflow.streaming.runner import publish_to_files

MEASURES = ("temperature", "humidity", "pressure")
SENSOR_ORDER = ARRIVAL_ORDER["sensor_readings"]
# Columns the count-window jobs read.
WINDOW_COLUMNS = ("ingest_ts", "sensor_id", "temperature")


def sensor_anomalies(readings: DataFrame, keys=(), threshold: float = 2.0,
                     size: int = rolling.DEFAULT_SIZE) -> DataFrame:
    """Readings whose temperature lies more than ``threshold`` population deviations from the
    mean of the last ``size`` readings (of the same sensor when ``keys`` is given)."""
    stats = rolling.rolling_stats(
        readings.select("partition", "offset", "ingest_ts", "sensor_id", "temperature"),
        "temperature", SENSOR_ORDER, keys=keys, size=size, stats=("count", "mean", "std"),
    )
    z = rolling.zscore(F.col("temperature"), F.col("rolling_mean"), F.col("rolling_std"))
    return (
        stats.withColumn("z_score", z)
        .where(rolling.anomaly_flag(F.col("window_count"), F.col("rolling_std"),
                                    F.col("z_score"), threshold))
        .select("partition", "offset", "sensor_id", "temperature", "rolling_mean",
                "rolling_std", "z_score")
    )


def sensor_anomalies_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies against one window shared by all sensors, in arrival order, as the stream
    monitor sees them."""
    return sensor_anomalies(read_records(spark, folder, "sensor_readings", WINDOW_COLUMNS))


def sensor_anomalies_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies against each sensor's own last 50 readings."""
    return sensor_anomalies(read_records(spark, folder, "sensor_readings", WINDOW_COLUMNS),
                            keys=("sensor_id",))


def sensor_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, count, mean, deviation, sum, min, max and median of its sensor's last 50
    temperatures."""
    readings = read_records(spark, folder, "sensor_readings", WINDOW_COLUMNS)
    stats = rolling.rolling_stats(readings, "temperature", SENSOR_ORDER, keys=("sensor_id",),
                                  stats=rolling.ALL_STATS)
    return stats.select("partition", "offset", "sensor_id", "temperature", "window_count",
                        "rolling_mean", "rolling_std", "rolling_sum", "rolling_min",
                        "rolling_max", "rolling_median")


def sensor_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Global average, sum and maximum of each measure, in one row."""
    return analytics.numeric_summary(read_records(spark, folder, "sensor_readings", MEASURES),
                                     MEASURES)


def sensor_quick_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Record count, count with humidity above 50, and mean humidity, in one pass."""
    return analytics.quick_metrics(read_records(spark, folder, "sensor_readings", ["humidity"]),
                                   "humidity", 50.0).withColumnsRenamed(
        {"above": "above_threshold", "mean_value": "mean_humidity"})


def sensor_unit_variance_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each measure divided by its sample deviation, not centred, as before clustering."""
    readings = read_records(spark, folder, "sensor_readings", ["sensor_id", *MEASURES])
    scaled = scale.unit_variance(readings, MEASURES)
    return scaled.select("partition", "offset", "sensor_id",
                         *[F.col(f"{m}_scaled") for m in MEASURES])


def sensor_derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio, polynomial and calendar features of each reading."""
    readings = read_records(spark, folder, "sensor_readings", [*MEASURES, "ts"])
    out = readings.select(
        "partition", "offset",
        features.ratio(F.col("temperature"), F.col("humidity")).alias("temp_humidity_ratio"),
        *features.polynomial({"temperature": "temp", "humidity": "humidity",
                              "pressure": "pressure"}),
        *features.calendar(F.col("ts")),
    )
    return out


def sensor_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per event-time hour and location with temperature statistics; late readings
    count in the hour they describe."""
    readings = read_records(spark, folder, "sensor_readings",
                            ["ts", "location", "temperature"]).where(F.col("ts").isNotNull())
    return (
        readings.groupBy(features.hour_start(F.col("ts")).alias("hour_start"), "location")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("temperature").alias("with_temperature"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
SENSOR_ANOMALIES_UNKEYED_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
s AS (
  SELECT partition, "offset", sensor_id, temperature,
         COUNT(temperature) OVER w AS n,
         CAST(SUM(CAST(temperature AS DECIMAL(24,6))) OVER w AS DOUBLE)
           / COUNT(temperature) OVER w AS rolling_mean,
         STDDEV_POP(temperature) OVER w AS rolling_std
  FROM r WHERE temperature IS NOT NULL
  WINDOW w AS (ORDER BY ingest_ts, partition, "offset" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT partition, "offset", sensor_id, temperature, rolling_mean, rolling_std,
       round(abs(temperature - rolling_mean) / rolling_std, 9) AS z_score
FROM s
WHERE n >= 10 AND rolling_std <> 0
  AND round(abs(temperature - rolling_mean) / rolling_std, 9) > 2
"""

SENSOR_ANOMALIES_PER_SENSOR_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
s AS (
  SELECT partition, "offset", sensor_id, temperature,
         COUNT(temperature) OVER w AS n,
         CAST(SUM(CAST(temperature AS DECIMAL(24,6))) OVER w AS DOUBLE)
           / COUNT(temperature) OVER w AS rolling_mean,
         STDDEV_POP(temperature) OVER w AS rolling_std
  FROM r WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, partition, "offset"
               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT partition, "offset", sensor_id, temperature, rolling_mean, rolling_std,
       round(abs(temperature - rolling_mean) / rolling_std, 9) AS z_score
FROM s
WHERE n >= 10 AND rolling_std <> 0
  AND round(abs(temperature - rolling_mean) / rolling_std, 9) > 2
"""

SENSOR_ROLLING_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT partition, "offset", sensor_id, temperature,
       CAST(COUNT(temperature) OVER w AS INTEGER) AS window_count,
       CAST(SUM(CAST(temperature AS DECIMAL(24,6))) OVER w AS DOUBLE)
         / COUNT(temperature) OVER w AS rolling_mean,
       STDDEV_POP(temperature) OVER w AS rolling_std,
       CAST(SUM(CAST(temperature AS DECIMAL(24,6))) OVER w AS DOUBLE) AS rolling_sum,
       MIN(temperature) OVER w AS rolling_min,
       MAX(temperature) OVER w AS rolling_max,
       QUANTILE_CONT(temperature, 0.5) OVER w AS rolling_median
FROM r WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, partition, "offset"
             ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

SENSOR_NUMERIC_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT avg(temperature) AS temperature_avg, sum(temperature) AS temperature_sum,
       max(temperature) AS temperature_max,
       avg(humidity) AS humidity_avg, sum(humidity) AS humidity_sum, max(humidity) AS humidity_max,
       avg(pressure) AS pressure_avg, sum(pressure) AS pressure_sum, max(pressure) AS pressure_max
FROM r
"""

SENSOR_QUICK_METRICS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT count(*) AS records, count(*) FILTER (WHERE humidity > 50) AS above_threshold,
       avg(humidity) AS mean_humidity
FROM r
"""

SENSOR_UNIT_VARIANCE_SCALE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
s AS (SELECT stddev_samp(temperature) t, stddev_samp(humidity) h, stddev_samp(pressure) p FROM r)
SELECT partition, "offset", sensor_id,
       CASE WHEN s.t = 0 THEN 0.0 ELSE temperature / s.t END AS temperature_scaled,
       CASE WHEN s.h = 0 THEN 0.0 ELSE humidity / s.h END AS humidity_scaled,
       CASE WHEN s.p = 0 THEN 0.0 ELSE pressure / s.p END AS pressure_scaled
FROM r, s
"""

SENSOR_DERIVED_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT partition, "offset",
       CASE WHEN humidity <> 0 THEN temperature / humidity END AS temp_humidity_ratio,
       temperature * temperature AS temperature_sq, humidity * humidity AS humidity_sq,
       pressure * pressure AS pressure_sq, temperature * humidity AS temp_x_humidity,
       temperature * pressure AS temp_x_pressure, humidity * pressure AS humidity_x_pressure,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday
FROM r
"""

SENSOR_HOURLY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT date_trunc('hour', ts) AS hour_start, location, count(*) AS readings,
       count(temperature) AS with_temperature, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM r WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

SENSOR_TOPIC = "sensor-data"


def sensor_topic_records(readings: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """One keyed JSON record per reading, keyed by sensor (an empty id gives a NULL key)."""
    payload = {
        "sensor_id": F.col("sensor_id"), "timestamp": times.iso_text(F.col("ts")),
        "temperature": F.col("temperature"), "humidity": F.col("humidity"),
        "pressure": F.col("pressure"), "location": F.col("location"),
        "status": F.col("status"),
    }
    return encode.topic_records(readings, topic, F.col("sensor_id"), payload)


def encode_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes each reading as a keyed JSON record for the sensor topic, to files."""
    return publish_to_files(sensor_topic_records(read_records(spark, folder, "sensor_readings")),
                            new_job_dir(spark, "sensor-data"))


def sensor_anomaly_rate_by_location(spark: SparkSession, folder: str,
                                    threshold: float = 2.0) -> DataFrame:
    """Per location and event-time day: readings with a temperature, how many the per-sensor
    monitor flags, and the flagged share - the alert volume an operator would see."""
    readings = read_records(spark, folder, "sensor_readings", [*WINDOW_COLUMNS, "location", "ts"])
    stats = rolling.rolling_stats(readings, "temperature", SENSOR_ORDER, keys=("sensor_id",))
    z = rolling.zscore(F.col("temperature"), F.col("rolling_mean"), F.col("rolling_std"))
    flagged = stats.withColumn("flag", rolling.anomaly_flag(
        F.col("window_count"), F.col("rolling_std"), z, threshold))
    return flagged.groupBy(F.to_date("ts").alias("day"), "location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("flag").alias("anomalies"),
        (F.count_if("flag") / F.count(F.lit(1))).alias("anomaly_rate"))


SENSOR_ANOMALY_RATE_BY_LOCATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
s AS (
  SELECT ts, location, temperature,
         COUNT(temperature) OVER w AS n,
         CAST(SUM(CAST(temperature AS DECIMAL(24,6))) OVER w AS DOUBLE)
           / COUNT(temperature) OVER w AS m,
         STDDEV_POP(temperature) OVER w AS sd
  FROM r WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, partition, "offset"
               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
f AS (SELECT ts, location, coalesce(n >= 10 AND sd <> 0
                                   AND round(abs(temperature - m) / sd, 9) > 2, false) AS flag
      FROM s)
SELECT CAST(ts AS DATE) AS day, location, count(*) AS readings,
       count(*) FILTER (WHERE flag) AS anomalies,
       count(*) FILTER (WHERE flag) / count(*) AS anomaly_rate
FROM f GROUP BY 1, 2
"""
