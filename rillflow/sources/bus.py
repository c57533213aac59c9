"""Raw topic records: routing by topic name, strict decoding with declared payload schemas, and
quarantine of payloads that cannot be decoded.

Input rows carry ``topic, partition, offset, msg_key, value, msg_ts`` as a topic consumer (or
the file landing of one) delivers them; ``value`` is the payload text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions import json_kinds as jk

COORDINATES = ("topic", "partition", "offset")
# Handlers in routing order: the first whose word the topic contains takes the record.
ROUTES = (("sensor", "sensor"), ("transaction", "transaction"), ("log", "log"))
CHANGE_TOPICS = ("cdc-changes", "database-changes")

# Declared payload schemas: field name -> (JSON kind it must have, output name, SQL type).
SENSOR_PAYLOAD = {
    "sensor_id": ("string", "sensor_id", "string"),
    "timestamp": ("timestamp", "ts", "timestamp_ntz"),
    "temperature": ("number", "temperature", "double"),
    "humidity": ("number", "humidity", "double"),
    "pressure": ("number", "pressure", "double"),
    "location": ("string", "location", "string"),
    "status": ("string", "status", "string"),
}
TRANSACTION_PAYLOAD = {
    "transaction_id": ("string", "transaction_id", "string"),
    "timestamp": ("timestamp", "ts", "timestamp_ntz"),
    "user_id": ("string", "user_id", "string"),
    "amount": ("number", "amount", "double"),
    "currency": ("string", "currency", "string"),
    "category": ("string", "category", "string"),
    "merchant": ("string", "merchant", "string"),
    "status": ("string", "status", "string"),
}
LOG_PAYLOAD = {
    "log_id": ("string", "log_id", "string"),
    "timestamp": ("timestamp", "ts", "timestamp_ntz"),
    "level": ("string", "level", "string"),
    "service": ("string", "service", "string"),
    "message": ("string", "message", "string"),
    "response_time_ms": ("integer", "response_time_ms", "int"),
    "status_code": ("integer", "status_code", "int"),
}


def route(topic: Column) -> Column:
    """The handler a topic goes to (case-sensitive substring, first match wins), else NULL."""
    expr = None
    for word, name in ROUTES:
        cond = topic.contains(word)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def reject_reason(value: Column) -> Column:
    """Why a payload cannot be decoded: ``null``, ``empty`` (only white space), ``malformed``
    (not strict JSON) or ``not_object``; NULL for a JSON object."""
    v = jk.parse(value)
    return (
        F.when(value.isNull(), "null")
        .when(F.regexp_replace(value, r"\s", "") == "", "empty")
        .when(v.isNull(), "malformed")
        .when(~jk.is_object(v), "not_object")
    )


def with_payload(records: DataFrame) -> DataFrame:
    """Adds ``_v``: the payload as VARIANT when it is a strict JSON object, else NULL."""
    v = jk.parse(F.col("value"))
    return jk.allow_repeated_names(records).withColumn("_v", F.when(jk.is_object(v), v))


def typed_field(v: Column, name: str, kind: str, sql_type: str) -> Column:
    if kind == "string":
        return jk.string_field(v, name)
    if kind == "number":
        return jk.number_field(v, name).cast(sql_type)
    if kind == "integer":
        return jk.integer_field(v, name, sql_type)
    if kind == "timestamp":
        return jk.timestamp_field(v, name)
    raise ValueError(f"unknown payload kind {kind!r}")


def decode(records: DataFrame, payload: Mapping[str, tuple[str, str, str]],
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Decodable records as typed rows under a declared payload schema. A field that is absent,
    JSON null, of another kind or unparsable is NULL; extra fields are ignored. ``keep`` names
    record columns to carry along (such as the broker time)."""
    staged = with_payload(records).where(F.col("_v").isNotNull())
    v = F.col("_v")
    return staged.select(
        *COORDINATES, *keep,
        *[typed_field(v, name, kind, t).alias(out) for name, (kind, out, t) in payload.items()],
    )


def rejects(records: DataFrame) -> DataFrame:
    """Records whose payload is not a JSON object, with coordinates, key, value and reason."""
    return jk.allow_repeated_names(records).select(
        *COORDINATES, "msg_key", "value", reject_reason(F.col("value")).alias("reason")).where(F.col("reason").isNotNull())


def routed(records: DataFrame, name: str) -> DataFrame:
    """Records the named handler takes."""
    return records.where(route(F.col("topic")) == name)


def decode_and_quarantine(records: DataFrame, payload, reject_path: str | None) -> DataFrame:
    """Decoded rows; undecodable records go to ``reject_path`` (Parquet, overwritten) when
    given."""
    if reject_path:
        rejects(records).write.mode("overwrite").parquet(reject_path)
    return decode(records, payload)


def field_inventory(records: DataFrame) -> DataFrame:
    """Per topic, top-level field name (as written) and JSON kind: how many records carry it."""
    staged = with_payload(records).where(F.col("_v").isNotNull())
    exploded = staged.select("topic", F.explode(jk.fields_with_kinds(F.col("_v")))
                             .alias("field", "_fv"))
    return exploded.groupBy("topic", "field", jk.kind_of(F.col("_fv")).alias("kind")).agg(
        F.count(F.lit(1)).alias("records"))


def event_features(records: DataFrame) -> DataFrame:
    """The numeric feature array a stream classifier scores: [temperature, humidity, pressure]
    when all three are JSON numbers, else [amount, response_time_ms] when both are, else
    NULL."""
    staged = with_payload(records.where(route(F.col("topic")).isNotNull())).where(
        F.col("_v").isNotNull())
    v = F.col("_v")
    t, h, p = (jk.number_field(v, n) for n in ("temperature", "humidity", "pressure"))
    a, r = jk.number_field(v, "amount"), jk.number_field(v, "response_time_ms")
    sensor = t.isNotNull() & h.isNotNull() & p.isNotNull()
    event = a.isNotNull() & r.isNotNull()
    return staged.select(
        *COORDINATES,
        F.when(sensor, "sensor").when(event, "event").alias("feature_set"),
        F.when(sensor, F.array(t, h, p)).when(event, F.array(a, r)).alias("features"),
    )
