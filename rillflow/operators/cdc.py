"""Change data capture: normalised change events, current-state snapshots, version history and
update diffs.

A normalised change has the record coordinates ``topic, partition, offset``, an ``operation``
(``c`` create, ``u`` update, ``d`` delete; anything else is ignored), a ``record_key``, a sequence
``seq_ms`` (commit time in epoch milliseconds) and the ``before`` and ``after`` row images.
Events are ordered by ``(seq_ms, topic, partition, offset)``; the last c, u or d per key wins.
An update replaces the whole row (fields it lacks become NULL) and revives a deleted key.

Snapshots are a partial aggregate (``max_by`` per key), so a hot key is reduced on the map side
and no task holds a key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions import json_kinds as jk
from rillflow.functions import times
from rillflow.operators.rolling import add_positions, neighbour

APPLIED = ("c", "u", "d")
SEQUENCE = ("seq_ms", "topic", "partition", "offset")
# Row image fields and their types, in image order.
IMAGE_FIELDS = (
    ("id", "bigint"), ("name", "string"), ("value", "double"), ("age", "int"),
    ("income", "double"), ("status", "string"), ("label", "int"),
    ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"), ("amount", "double"),
    ("score", "double"), ("target", "double"),
)
_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "int": T.IntegerType(), "timestamp_ntz": T.TimestampNTZType()}
IMAGE_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in IMAGE_FIELDS])

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a zone-less timestamp, independent of the session zone."""
    return F.floor(times.epoch_micros(ts) / 1000).cast("long")


def from_epoch_millis(ms: Column) -> Column:
    """A zone-less timestamp (UTC wall time) from epoch milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))


def synthetic_key(topic: Column, partition: Column, offset: Column) -> Column:
    return F.concat(F.lit("record_"), topic, F.lit("_"), partition.cast("string"), F.lit("_"),
                    offset.cast("string"))


def resolve_key(after_id: Column, before_id: Column, topic: Column, partition: Column,
                offset: Column) -> Column:
    """The after image's id as decimal text, else the before image's, else a name made from the
    record coordinates (id 0 is a real key)."""
    return F.coalesce(after_id.cast("string"), before_id.cast("string"),
                      synthetic_key(topic, partition, offset))


def changes_from_table(events: DataFrame) -> DataFrame:
    """Normalises typed change envelopes (``op, before, after, source, ts_ms`` plus coordinates
    and ``msg_ts``); a NULL ``op`` counts as an update."""
    return events.select(
        "topic", "partition", "offset",
        F.coalesce(F.col("op"), F.lit("u")).alias("operation"),
        resolve_key(F.col("after.id"), F.col("before.id"), F.col("topic"), F.col("partition"),
                    F.col("offset")).alias("record_key"),
        F.coalesce(F.col("ts_ms"), epoch_millis(F.col("msg_ts"))).alias("seq_ms"),
        "before", "after",
        F.col("source.db").alias("db"), F.col("source.table_name").alias("source_table"),
        F.col("ts_ms"), F.col("msg_ts"),
    )


def _image(v: Column, name: str, fields=IMAGE_FIELDS) -> Column:
    """A row image decoded from the envelope field ``name``; NULL unless it is a JSON object."""
    img = jk.field(v, name)
    cols = []
    for f, t in fields:
        path = f"{name}.{f}"
        if t == "string":
            c = jk.string_field(v, path)
        elif t in ("bigint", "int"):
            c = jk.integer_field(v, path, t)
        elif t == "double":
            c = jk.number_field(v, path)
        else:
            c = jk.timestamp_field(v, path)
        cols.append(c.alias(f))
    return F.when(jk.is_object(img), F.struct(*cols))


def changes_from_envelopes(records: DataFrame) -> DataFrame:
    """Normalises raw change records whose payload is a JSON object. ``operation`` is ``u`` when
    the op field is absent, NULL when it is JSON null, else its text; the sequence falls back
    to the broker time when ``ts_ms`` is absent or null."""
    v = F.col("_v")
    op_field = jk.field(v, "op")
    operation = (F.when(op_field.isNull(), F.lit("u"))
                 .when(jk.kind_of(op_field) == "null", F.lit(None))
                 .otherwise(F.variant_get(op_field, "$", "string")))
    ts_ms = jk.integer_field(v, "ts_ms", "bigint")
    staged = jk.allow_repeated_names(records).withColumn("_v", jk.parse(F.col("value"))).where(
        jk.is_object(v))
    out = staged.select(
        "topic", "partition", "offset", "msg_ts",
        operation.alias("operation"),
        _image(v, "before").alias("before"), _image(v, "after").alias("after"),
        jk.string_field(v, "source.db").alias("db"),
        F.coalesce(jk.string_field(v, "source.table"),
                   jk.string_field(v, "source.table_name")).alias("source_table"),
        ts_ms.alias("ts_ms"),
    )
    return out.select(
        "topic", "partition", "offset", "operation",
        resolve_key(F.col("after.id"), F.col("before.id"), F.col("topic"), F.col("partition"),
                    F.col("offset")).alias("record_key"),
        F.coalesce(F.col("ts_ms"), epoch_millis(F.col("msg_ts"))).alias("seq_ms"),
        "before", "after", "db", "source_table", "ts_ms", "msg_ts",
    )


def applied(changes: DataFrame) -> DataFrame:
    """Changes whose operation is c, u or d (other codes and NULL are ignored)."""
    return changes.where(F.col("operation").isin(*APPLIED))


def sequence(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in SEQUENCE])


def latest_change(changes: DataFrame) -> DataFrame:
    """Per key, the last applied change in sequence (deletes kept as tombstones, so an older
    change arriving later cannot revive a deleted key): ``record_key, operation, seq, after``."""
    win = applied(changes).groupBy("record_key").agg(
        F.max_by(F.struct("operation", "after", sequence().alias("seq")), sequence())
        .alias("w"))
    return win.select("record_key", F.col("w.operation").alias("operation"),
                      F.col("w.seq").alias("seq"), F.col("w.after").alias("after"))


def merge_latest(latest: DataFrame) -> DataFrame:
    """Merges several ``latest_change`` results (for example stored batches) into one."""
    win = latest.groupBy("record_key").agg(
        F.max_by(F.struct("operation", "after", "seq"), F.col("seq")).alias("w"))
    return win.select("record_key", F.col("w.operation").alias("operation"),
                      F.col("w.seq").alias("seq"), F.col("w.after").alias("after"))


def live_rows(latest: DataFrame, fields=None) -> DataFrame:
    """The live keys of a ``latest_change`` result with their image fields."""
    names = [f for f, _ in (fields or IMAGE_FIELDS)]
    return latest.where(F.col("operation") != "d").select(
        "record_key", *[F.col(f"after.{f}").alias(f) for f in names])


def snapshot(changes: DataFrame, fields=None) -> DataFrame:
    """Current state: one row per live key with its last create or update image whole."""
    return live_rows(latest_change(changes), fields)


def statistics(changes: DataFrame) -> DataFrame:
    """Creates and updates applied, deletes, ignored events and live keys, in one row."""
    counts = changes.agg(
        F.count_if(F.col("operation").isin("c", "u")).alias("total_updates"),
        F.count_if(F.col("operation") == "d").alias("deletes"),
        F.count_if(~F.coalesce(F.col("operation").isin(*APPLIED), F.lit(False)))
        .alias("ignored"),
    )
    live = snapshot(changes).agg(F.count(F.lit(1)).alias("records_in_store"))
    return counts.crossJoin(live)


def _positioned(changes: DataFrame, running: dict | None = None) -> DataFrame:
    """Applied changes with a dense position per key in sequence order, computed without
    sending a hot key to one task."""
    return add_positions(applied(changes), [F.col(c) for c in SEQUENCE], ["record_key"],
                         range_value=F.col("seq_ms").cast("double"), pos_col="pos",
                         running=running)


def history(changes: DataFrame) -> DataFrame:
    """Every version of every row: one row per create or update with ``version`` (1, 2, 3 per
    key in sequence), ``valid_from`` (its commit time), ``valid_to`` (the commit time of the
    key's next c, u or d; NULL if none) and ``is_current``."""
    pos = _positioned(changes, {"version": F.col("operation").isin("c", "u")})
    nxt = neighbour(pos, ["record_key"], "pos", ["seq_ms"], 1, "_next")
    return nxt.where(F.col("operation").isin("c", "u")).select(
        "record_key", F.col("version").cast("int").alias("version"),
        from_epoch_millis(F.col("seq_ms")).alias("valid_from"),
        from_epoch_millis(F.col("seq_ms_next")).alias("valid_to"),
        F.col("seq_ms_next").isNull().alias("is_current"),
        *[F.col(f"after.{f}").alias(f) for f in ("name", "value", "age", "income", "status",
                                                  "label")],
    )


def update_diffs(changes: DataFrame) -> DataFrame:
    """For each update, the stored row it replaces (the key's previous c, u or d in sequence;
    none after a delete) compared with the new image: ``had_row``, ``previous_value``,
    ``new_value`` and ``changed_fields`` in image field order. With no stored row every
    non-NULL field of the new image counts as changed; the event's own before image plays no
    part."""
    pos = _positioned(changes)
    prev = neighbour(pos, ["record_key"], "pos", ["operation", "after"], -1, "_prev")
    updates = prev.where(F.col("operation") == "u")
    had = F.coalesce(F.col("operation_prev").isin("c", "u"), F.lit(False))
    stored = F.when(had, F.col("after_prev"))
    names = [f for f, _ in IMAGE_FIELDS]
    changed = F.array_compact(F.array(*[
        F.when(F.when(had, ~F.col(f"after_prev.{f}").eqNullSafe(F.col(f"after.{f}")))
               .otherwise(F.col(f"after.{f}").isNotNull()), F.lit(f))
        for f in names]))
    return updates.select(
        "topic", "partition", "offset", "record_key", had.alias("had_row"),
        stored.getField("value").alias("previous_value"),
        F.col("after.value").alias("new_value"),
        changed.alias("changed_fields"),
    )


def change_features(changes: DataFrame, fields=("age", "income", "amount", "value", "score")
                    ) -> DataFrame:
    """For creates and updates with an after image: the non-NULL values of ``fields`` in that
    order, or [0.0] when none is present."""
    rows = changes.where(F.col("operation").isin("c", "u") & F.col("after").isNotNull())
    vals = F.array_compact(F.array(*[F.col(f"after.{f}").cast("double") for f in fields]))
    return rows.select("topic", "partition", "offset",
                       F.when(F.size(vals) > 0, vals).otherwise(F.array(F.lit(0.0)))
                       .alias("features"))


# Training label codes of the status text.
STATUS_LABELS = {"normal": 0, "warning": 1, "critical": 2}


def change_label(after: str = "after") -> Column:
    """The label of a row image: its ``label``; else, when ``status`` is present, 0 normal,
    1 warning, 2 critical and 0 for other text; else ``target``; else 0."""
    status_code = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in STATUS_LABELS.items()
                                    for x in (F.lit(k), F.lit(float(v)))]),
                     F.col(f"{after}.status")),
        F.lit(0.0))
    return (F.when(F.col(f"{after}.label").isNotNull(), F.col(f"{after}.label").cast("double"))
            .when(F.col(f"{after}.status").isNotNull(), status_code)
            .when(F.col(f"{after}.target").isNotNull(), F.col(f"{after}.target"))
            .otherwise(F.lit(0.0)))


def change_labels(changes: DataFrame) -> DataFrame:
    rows = changes.where(F.col("operation").isin("c", "u") & F.col("after").isNotNull())
    return rows.select("topic", "partition", "offset", change_label().alias("label"))


def key_churn(changes: DataFrame) -> DataFrame:
    """Per source table and day: how many keys were created, updated, deleted and revived.

    What a change does depends on its key's state before it. A create or update creates a key that
    was never live, revives a deleted one and updates a live one; a delete counts only for a live
    key. A key counts once per day and effect. Days are UTC days of the sequence time.
    """
    written = F.col("operation").isin("c", "u")
    pos = _positioned(changes.select(*SEQUENCE, "record_key", "operation", "db", "source_table"),
                      {"writes": written})
    prev = neighbour(pos, ["record_key"], "pos", ["operation"], -1, "_prev")
    was_live = F.coalesce(F.col("operation_prev").isin("c", "u"), F.lit(False))
    effects = {"created": written & (F.col("writes") == 1), "updated": written & was_live,
               "deleted": ~written & was_live,
               "revived": written & ~was_live & (F.col("writes") > 1)}
    group = ["db", "source_table", "day"]
    per_key = prev.withColumn("day", from_epoch_millis(F.col("seq_ms")).cast("date")).groupBy(
        *group, "record_key").agg(*[F.max(c.cast("int")).alias(n) for n, c in effects.items()])
    return per_key.groupBy(*group).agg(*[F.sum(n).alias(n) for n in effects])
