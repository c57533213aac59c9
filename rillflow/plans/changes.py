"""Jobs over landed change events (``change_events``): current state, counters, version
history, update diffs, model features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import cdc
from rillflow.sources.tables import read_records, read_table


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised change events, each record once."""
    return cdc.changes_from_table(read_records(spark, folder, "change_events"))


def cdc_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest change per key wins and copies are identical, so the snapshot is taken from
    the landed events directly without a separate deduplication."""
    return cdc.snapshot(cdc.changes_from_table(read_table(spark, folder, "change_events")))


def cdc_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Creates and updates applied, deletes, ignored events and live keys."""
    return cdc.statistics(changes(spark, folder))


def cdc_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every row with its validity range."""
    return cdc.history(changes(spark, folder))


def cdc_update_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Each update compared with the stored row it replaces."""
    return cdc.update_diffs(changes(spark, folder))


def change_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric features of each created or updated row image."""
    return cdc.change_features(changes(spark, folder))


def change_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The training label of each created or updated row image."""
    return cdc.change_labels(changes(spark, folder))


def cdc_key_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Keys created, updated, deleted and revived per source table and day."""
    return cdc.key_churn(changes(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_CHANGES = """
WITH e AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_events),
n AS (SELECT *, coalesce(op, 'u') AS operation,
        coalesce(CAST(after.id AS VARCHAR), CAST(before.id AS VARCHAR),
                 'record_' || topic || '_' || CAST(partition AS VARCHAR) || '_'
                 || CAST("offset" AS VARCHAR)) AS record_key,
        coalesce(ts_ms, CAST(floor(epoch_us(msg_ts) / 1000) AS BIGINT)) AS seq_ms
      FROM e),
a AS (SELECT * FROM n WHERE operation IN ('c', 'u', 'd'))
"""

CDC_SNAPSHOT_SQL = _CHANGES + """,
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY record_key
        ORDER BY seq_ms DESC, topic DESC, partition DESC, "offset" DESC) = 1)
SELECT record_key, after.id AS id, after.name AS name, after.value AS value, after.age AS age,
       after.income AS income, after.status AS status, after.label AS label,
       after.created_at AS created_at, after.updated_at AS updated_at,
       after.amount AS amount, after.score AS score, after.target AS target
FROM l WHERE operation <> 'd'
"""

CDC_STATISTICS_SQL = _CHANGES + """,
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY record_key
        ORDER BY seq_ms DESC, topic DESC, partition DESC, "offset" DESC) = 1)
SELECT (SELECT count(*) FROM n WHERE operation IN ('c', 'u')) AS total_updates,
       (SELECT count(*) FROM n WHERE operation = 'd') AS deletes,
       (SELECT count(*) FROM n WHERE operation NOT IN ('c', 'u', 'd')) AS ignored,
       (SELECT count(*) FROM l WHERE operation <> 'd') AS records_in_store
"""

CDC_ROW_HISTORY_SQL = _CHANGES + """,
s AS (SELECT *, lead(seq_ms) OVER (PARTITION BY record_key
        ORDER BY seq_ms, topic, partition, "offset") AS next_ms FROM a)
SELECT record_key,
       CAST(row_number() OVER (PARTITION BY record_key
            ORDER BY seq_ms, topic, partition, "offset") AS INTEGER) AS version,
       make_timestamp(seq_ms * 1000) AS valid_from,
       make_timestamp(next_ms * 1000) AS valid_to,
       next_ms IS NULL AS is_current,
       after.name AS name, after.value AS value, after.age AS age, after.income AS income,
       after.status AS status, after.label AS label
FROM s WHERE operation IN ('c', 'u')
"""

CDC_UPDATE_DIFFS_SQL = _CHANGES + """,
s AS (SELECT *, lag(operation) OVER w AS prev_op, lag(after) OVER w AS prev_after
      FROM a WINDOW w AS (PARTITION BY record_key ORDER BY seq_ms, topic, partition, "offset"))
SELECT topic, partition, "offset", record_key,
       coalesce(prev_op IN ('c', 'u'), false) AS had_row,
       CASE WHEN prev_op IN ('c', 'u') THEN prev_after.value END AS previous_value,
       after.value AS new_value,
       list_filter([
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.id IS DISTINCT FROM after.id)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.id IS NOT NULL)
              THEN 'id' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.name IS DISTINCT FROM after.name)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.name IS NOT NULL)
              THEN 'name' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.value IS DISTINCT FROM after.value)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.value IS NOT NULL)
              THEN 'value' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.age IS DISTINCT FROM after.age)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.age IS NOT NULL)
              THEN 'age' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.income IS DISTINCT FROM after.income)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.income IS NOT NULL)
              THEN 'income' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.status IS DISTINCT FROM after.status)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.status IS NOT NULL)
              THEN 'status' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.label IS DISTINCT FROM after.label)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.label IS NOT NULL)
              THEN 'label' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.created_at IS DISTINCT FROM
                    after.created_at)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.created_at IS NOT NULL)
              THEN 'created_at' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.updated_at IS DISTINCT FROM
                    after.updated_at)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.updated_at IS NOT NULL)
              THEN 'updated_at' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.amount IS DISTINCT FROM after.amount)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.amount IS NOT NULL)
              THEN 'amount' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.score IS DISTINCT FROM after.score)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.score IS NOT NULL)
              THEN 'score' END,
         CASE WHEN (prev_op IN ('c', 'u') AND prev_after.target IS DISTINCT FROM after.target)
                OR (coalesce(prev_op NOT IN ('c', 'u'), true) AND after.target IS NOT NULL)
              THEN 'target' END
       ], lambda x: x IS NOT NULL) AS changed_fields
FROM s WHERE operation = 'u'
"""

CHANGE_FEATURE_VECTORS_SQL = _CHANGES + """
SELECT topic, partition, "offset",
  CASE WHEN len(list_filter([CAST(after.age AS DOUBLE), after.income, after.amount,
                              after.value, after.score], lambda x: x IS NOT NULL)) > 0
       THEN list_filter([CAST(after.age AS DOUBLE), after.income, after.amount, after.value,
                         after.score], lambda x: x IS NOT NULL)
       ELSE [0.0] END AS features
FROM n WHERE operation IN ('c', 'u') AND after IS NOT NULL
"""

CHANGE_LABELS_SQL = _CHANGES + """
SELECT topic, partition, "offset",
  CASE WHEN after.label IS NOT NULL THEN CAST(after.label AS DOUBLE)
       WHEN after.status IS NOT NULL THEN
         CASE after.status WHEN 'normal' THEN 0.0 WHEN 'warning' THEN 1.0
                           WHEN 'critical' THEN 2.0 ELSE 0.0 END
       WHEN after.target IS NOT NULL THEN after.target
       ELSE 0.0 END AS label
FROM n WHERE operation IN ('c', 'u') AND after IS NOT NULL
"""

CDC_KEY_CHURN_SQL = _CHANGES + """,
o AS (SELECT *, operation <> 'd' AS written,
             lag(operation) OVER w AS previous,
             count(*) FILTER (operation <> 'd') OVER w AS writes
      FROM a WINDOW w AS (PARTITION BY record_key ORDER BY seq_ms, topic, partition, "offset")),
f AS (SELECT source.db AS db, source.table_name AS source_table, record_key,
             CAST(make_timestamp(seq_ms * 1000) AS DATE) AS day,
             CASE WHEN written AND writes = 1 THEN 'created' WHEN written AND previous = 'd' THEN 'revived'
                  WHEN written THEN 'updated' WHEN previous <> 'd' THEN 'deleted' END AS effect
      FROM o)
SELECT db, source_table, day,
       count(DISTINCT record_key) FILTER (effect = 'created') AS created,
       count(DISTINCT record_key) FILTER (effect = 'updated') AS updated,
       count(DISTINCT record_key) FILTER (effect = 'deleted') AS deleted,
       count(DISTINCT record_key) FILTER (effect = 'revived') AS revived
FROM f GROUP BY db, source_table, day
"""
