"""Jobs over raw topic records (``bus_messages``): routing, strict decoding, quarantine, field
inventory, classifier features and change-envelope normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import cdc
from rillflow.session import new_job_dir
from rillflow.sources import bus
from rillflow.sources.tables import read_records


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records, each record once."""
    return read_records(spark, folder, "bus_messages")


def bus_route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Routed records with their handler: sensor, transaction or log; other topics drop."""
    r = records(spark, folder).select("topic", "partition", "offset")
    return r.withColumn("route", bus.route(F.col("topic"))).where(F.col("route").isNotNull())


def _decode_job(spark, folder, handler, payload, job):
    r = bus.routed(records(spark, folder), handler)
    rejects = new_job_dir(spark, job) + "/rejects"
    return bus.decode_and_quarantine(r, payload, rejects)


def bus_decode_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor topic records decoded under the declared reading schema; undecodable payloads
    go to a reject folder."""
    return _decode_job(spark, folder, "sensor", bus.SENSOR_PAYLOAD, "bus_decode_sensor")


def bus_decode_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction topic records decoded under the declared payment schema; undecodable
    payloads go to a reject folder."""
    return _decode_job(spark, folder, "transaction", bus.TRANSACTION_PAYLOAD,
                       "bus_decode_transaction")


def bus_decode_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Log topic records decoded under the declared log schema; undecodable payloads go to a
    reject folder."""
    return _decode_job(spark, folder, "log", bus.LOG_PAYLOAD, "bus_decode_log")


def bus_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records, written to a quarantine folder and read back from it."""
    out = new_job_dir(spark, "bus_rejects") + "/quarantine"
    bus.rejects(records(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def bus_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, field name and JSON kind: how many records carry it, to spot schema drift."""
    return bus.field_inventory(records(spark, folder))


def bus_event_features(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier feature array of each routed record with a JSON object payload."""
    return bus.event_features(records(spark, folder))


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the two change topics."""
    return records(spark, folder).where(F.col("topic").isin(*bus.CHANGE_TOPICS))


def cdc_normalize_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Change envelopes decoded into operation, key, image ids, source and commit time."""
    ch = cdc.changes_from_envelopes(change_records(spark, folder))
    return ch.select(
        "topic", "partition", "offset", "operation", "record_key",
        F.col("before.id").alias("before_id"), F.col("after.id").alias("after_id"),
        F.col("after.value").alias("after_value"), F.col("after.status").alias("after_status"),
        "db", "source_table",
        F.coalesce(cdc.from_epoch_millis(F.col("ts_ms")), F.col("msg_ts")).alias("commit_ts"),
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables. DuckDB's
# json_valid accepts bare NaN and Infinity tokens, which strict JSON does not.
_STRICT = """(json_valid(value)
  AND NOT regexp_matches(value, '[:\\[,]\\s*[-+]?(NaN|Infinity)\\s*[,}\\]]'))"""

_OBJECTS = f"""
WITH r AS (SELECT DISTINCT * FROM bus_messages),
o AS (SELECT * FROM r WHERE {_STRICT} AND json_type(value) = 'OBJECT')
"""

BUS_ROUTE_TOPICS_SQL = """
SELECT DISTINCT topic, partition, "offset",
  CASE WHEN contains(topic, 'sensor') THEN 'sensor'
       WHEN contains(topic, 'transaction') THEN 'transaction'
       WHEN contains(topic, 'log') THEN 'log' END AS route
FROM bus_messages
WHERE contains(topic, 'sensor') OR contains(topic, 'transaction') OR contains(topic, 'log')
"""

BUS_DECODE_SENSOR_MESSAGES_SQL = _OBJECTS + """
SELECT topic, partition, "offset",
  CASE WHEN json_type(value, '$.sensor_id') = 'VARCHAR' THEN value->>'$.sensor_id' END
    AS sensor_id,
  CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR'
       THEN TRY_CAST(value->>'$.timestamp' AS TIMESTAMP) END AS ts,
  CASE WHEN json_type(value, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.temperature' AS DOUBLE) END AS temperature,
  CASE WHEN json_type(value, '$.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.humidity' AS DOUBLE) END AS humidity,
  CASE WHEN json_type(value, '$.pressure') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.pressure' AS DOUBLE) END AS pressure,
  CASE WHEN json_type(value, '$.location') = 'VARCHAR' THEN value->>'$.location' END
    AS location,
  CASE WHEN json_type(value, '$.status') = 'VARCHAR' THEN value->>'$.status' END AS status
FROM o WHERE contains(topic, 'sensor')
"""

BUS_DECODE_TRANSACTION_MESSAGES_SQL = _OBJECTS + """
SELECT topic, partition, "offset",
  CASE WHEN json_type(value, '$.transaction_id') = 'VARCHAR' THEN value->>'$.transaction_id'
       END AS transaction_id,
  CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR'
       THEN TRY_CAST(value->>'$.timestamp' AS TIMESTAMP) END AS ts,
  CASE WHEN json_type(value, '$.user_id') = 'VARCHAR' THEN value->>'$.user_id' END AS user_id,
  CASE WHEN json_type(value, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.amount' AS DOUBLE) END AS amount,
  CASE WHEN json_type(value, '$.currency') = 'VARCHAR' THEN value->>'$.currency' END
    AS currency,
  CASE WHEN json_type(value, '$.category') = 'VARCHAR' THEN value->>'$.category' END
    AS category,
  CASE WHEN json_type(value, '$.merchant') = 'VARCHAR' THEN value->>'$.merchant' END
    AS merchant,
  CASE WHEN json_type(value, '$.status') = 'VARCHAR' THEN value->>'$.status' END AS status
FROM o WHERE contains(topic, 'transaction') AND NOT contains(topic, 'sensor')
"""

BUS_DECODE_LOG_MESSAGES_SQL = _OBJECTS + """
SELECT topic, partition, "offset",
  CASE WHEN json_type(value, '$.log_id') = 'VARCHAR' THEN value->>'$.log_id' END AS log_id,
  CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR'
       THEN TRY_CAST(value->>'$.timestamp' AS TIMESTAMP) END AS ts,
  CASE WHEN json_type(value, '$.level') = 'VARCHAR' THEN value->>'$.level' END AS level,
  CASE WHEN json_type(value, '$.service') = 'VARCHAR' THEN value->>'$.service' END AS service,
  CASE WHEN json_type(value, '$.message') = 'VARCHAR' THEN value->>'$.message' END AS message,
  CASE WHEN json_type(value, '$.response_time_ms') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.response_time_ms' AS INTEGER) END AS response_time_ms,
  CASE WHEN json_type(value, '$.status_code') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.status_code' AS INTEGER) END AS status_code
FROM o WHERE contains(topic, 'log') AND NOT contains(topic, 'sensor')
  AND NOT contains(topic, 'transaction')
"""

BUS_REJECTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM bus_messages)
SELECT topic, partition, "offset", msg_key, value,
  CASE WHEN value IS NULL THEN 'null'
       WHEN regexp_replace(value, '\\s', '', 'g') = '' THEN 'empty'
       WHEN NOT {_STRICT} THEN 'malformed'
       ELSE 'not_object' END AS reason
FROM r WHERE value IS NULL OR NOT {_STRICT} OR json_type(value) <> 'OBJECT'
"""

BUS_FIELD_INVENTORY_SQL = _OBJECTS + """,
f AS (SELECT topic, unnest(json_keys(value)) AS field, value FROM o)
SELECT topic, field,
  CASE json_type(value, '$."' || replace(field, '"', '\\"') || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
  count(*) AS records
FROM f GROUP BY 1, 2, 3
"""

BUS_EVENT_FEATURES_SQL = _OBJECTS + """,
n AS (SELECT topic, partition, "offset",
  CASE WHEN json_type(value, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.temperature' AS DOUBLE) END AS t,
  CASE WHEN json_type(value, '$.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.humidity' AS DOUBLE) END AS h,
  CASE WHEN json_type(value, '$.pressure') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.pressure' AS DOUBLE) END AS p,
  CASE WHEN json_type(value, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.amount' AS DOUBLE) END AS a,
  CASE WHEN json_type(value, '$.response_time_ms') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.response_time_ms' AS DOUBLE) END AS r
  FROM o WHERE contains(topic, 'sensor') OR contains(topic, 'transaction')
            OR contains(topic, 'log'))
SELECT topic, partition, "offset",
  CASE WHEN t IS NOT NULL AND h IS NOT NULL AND p IS NOT NULL THEN 'sensor'
       WHEN a IS NOT NULL AND r IS NOT NULL THEN 'event' END AS feature_set,
  CASE WHEN t IS NOT NULL AND h IS NOT NULL AND p IS NOT NULL THEN [t, h, p]
       WHEN a IS NOT NULL AND r IS NOT NULL THEN [a, r] END AS features
FROM n
"""

CDC_NORMALIZE_ENVELOPES_SQL = _OBJECTS + """,
c AS (SELECT *,
  CASE WHEN json_type(value, '$.after') = 'OBJECT'
        AND json_type(value, '$.after.id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.after.id' AS BIGINT) END AS after_id,
  CASE WHEN json_type(value, '$.before') = 'OBJECT'
        AND json_type(value, '$.before.id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.before.id' AS BIGINT) END AS before_id,
  CASE WHEN json_type(value, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'$.ts_ms' AS BIGINT) END AS ts_ms
  FROM o WHERE topic IN ('cdc-changes', 'database-changes'))
SELECT topic, partition, "offset",
  CASE WHEN json_type(value, '$.op') IS NULL THEN 'u'
       WHEN json_type(value, '$.op') = 'NULL' THEN NULL
       ELSE json_extract_string(value, '$.op') END AS operation,
  coalesce(CAST(after_id AS VARCHAR), CAST(before_id AS VARCHAR),
           'record_' || topic || '_' || CAST(partition AS VARCHAR) || '_'
           || CAST("offset" AS VARCHAR)) AS record_key,
  before_id, after_id,
  CASE WHEN json_type(value, '$.after') = 'OBJECT'
        AND json_type(value, '$.after.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(value->>'$.after.value' AS DOUBLE) END AS after_value,
  CASE WHEN json_type(value, '$.after') = 'OBJECT'
        AND json_type(value, '$.after.status') = 'VARCHAR'
       THEN value->>'$.after.status' END AS after_status,
  CASE WHEN json_type(value, '$.source.db') = 'VARCHAR' THEN value->>'$.source.db' END AS db,
  coalesce(CASE WHEN json_type(value, '$.source.table') = 'VARCHAR'
                THEN value->>'$.source.table' END,
           CASE WHEN json_type(value, '$.source.table_name') = 'VARCHAR'
                THEN value->>'$.source.table_name' END) AS source_table,
  coalesce(CAST(make_timestamp(ts_ms * 1000) AS TIMESTAMP), msg_ts) AS commit_ts
FROM c
"""
