"""Small hand-built inputs with known answers, odd rows included."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions import json_kinds
from rillflow.operators import cdc, clean, features, quantiles, ranking, rolling, scale
from rillflow.plans.staff import mixed_fill, typed_defaults
from rillflow.sources import bus

PEOPLE = "id int, name string, age int, salary double, department string"


@pytest.fixture
def people(spark):
    rows = [(1, "Ann", 20, 100.0, "HR"), (1, "Ann", 20, 100.0, "HR"),
            (2, None, None, 400.0, "IT"), (3, "Cy", 45, None, None)]
    return spark.createDataFrame(rows, PEOPLE)


def _rows(df, key="id"):
    return [tuple(r) for r in df.orderBy(key).collect()]


def test_drop_and_required(people):
    assert sorted(r.id for r in clean.drop_incomplete(people).collect()) == [1, 1]
    assert sorted(r.id for r in clean.keep_required(people, ["id", "name", "age"]).collect()) \
        == [1, 1, 3]


def test_mean_fill_then_dedup(people):
    filled = clean.distinct_rows(clean.impute_mean(people, ["id", "age", "salary"]))
    assert _rows(filled) == [(1, "Ann", 20, 100.0, "HR"), (2, None, 28, 400.0, "IT"),
                             (3, "Cy", 45, 200.0, None)]


def test_typed_defaults_pipeline(spark):
    raw = spark.createDataFrame(
        [("1", "Ann", "20", "100.0", "HR"), ("1", "Ann", "20", "100.0", "HR"),
         ("2", None, None, "400.0", "IT"), ("3", "Cy", "45", None, None),
         (" 4 ", "", "3.7", "1e2", " Ops "), ("x", "Bo", "3000000000", "NaN", "IT")],
        "id string, name string, age string, salary string, department string")
    out = _rows(typed_defaults(raw).fillna(-1, ["id"]))
    assert out == [(-1, "Bo", 0, 0.0, "IT", 0), (1, "Ann", 20, 100.0, "HR", 2),
                   (2, "Unknown", 0, 400.0, "IT", 0), (3, "Cy", 45, 0.0, "Unassigned", 4),
                   (4, "", 0, 100.0, " Ops ", 0)]


def test_mixed_fill_pipeline(spark):
    df = spark.createDataFrame(
        [(1, "Ann", 20, 100.0, "HR"), (1, "Ann", 20, 100.0, "HR"),
         (2, None, None, 400.0, "IT"), (3, "Cy", 45, None, None)],
        "person_id long, name string, age int, salary double, department string")
    out = _rows(mixed_fill(df), "person_id")
    assert out[0] == (1, "Ann", 20.0, 100.0, "HR", 2)
    assert out[1][:2] == (2, "Unknown") and math.isclose(out[1][2], 85 / 3)
    assert out[1][5] == 2 and out[2] == (3, "Cy", 45.0, 200.0, "Unknown", 4)


def test_cast_text_fields(spark):
    df = spark.createDataFrame([("3.7",), ("-3.7",), (" 12 ",), ("abc",), ("3000000000",),
                                ("1e2",), ("NaN",), ("12,5",), ("",), (None,)], "age string")
    out = [r.age for r in clean.cast_columns(df, {"age": "INTEGER", "missing": "double"})
           .collect()]
    assert out == [3, -3, 12, None, None, 100, None, None, None, None]
    with pytest.raises(ValueError):
        clean.cast_columns(df, {"age": "varchar"})


def test_median_and_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None),
                                (float("nan"), "c")], "x double, t string")
    assert quantiles.exact_median(df, "x") == 2.5
    assert quantiles.exact_quantiles(df, "x", [0.0, 1.0]) == [1.0, 4.0]
    assert quantiles.most_frequent(df, "t").first()["t"] == "a"
    filled = clean.impute_mode(df, ["t"]).collect()
    assert [r.t for r in filled].count("a") == 3


@pytest.fixture
def values(spark):
    return spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "x double")


def _scaled_of(df, v):
    return [r.x_scaled for r in df.collect() if r.x == v][0]


def test_scalers(spark, values):
    st = scale.standard(values, ["x"])
    assert math.isclose(_scaled_of(st, 1.0), -0.481456, abs_tol=1e-6)
    assert math.isclose(_scaled_of(st, 100.0), 1.788267, abs_tol=1e-6)
    uv = scale.unit_variance(values, ["x"])
    assert math.isclose(_scaled_of(uv, 1.0), 0.022926, abs_tol=1e-6)
    mm = scale.minmax(values, ["x"])
    assert _scaled_of(mm, 1.0) == 0 and _scaled_of(mm, 100.0) == 1
    rb = scale.robust(values, ["x"])
    assert _scaled_of(rb, 1.0) == -1 and _scaled_of(rb, 100.0) == 48.5
    assert all(r.x_scaled is None for r in rb.collect() if r.x is None)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r.x_scaled for r in scale.minmax(const, ["x"]).collect()] == [0.5, 0.5]
    assert [r.x_scaled for r in scale.standard(const, ["x"]).collect()] == [0.0, 0.0]


def _last_window(spark, vals, keys=None):
    rows = [(i, "k", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    stats = rolling.rolling_stats(df, "v", ["seq"], keys=("k",) if keys else (),
                                  stats=rolling.ALL_STATS, block=64,
                                  hot_rows=5 if keys == "hot" else rolling.HOT_ROWS)
    z = rolling.zscore(F.col("v"), F.col("rolling_mean"), F.col("rolling_std"))
    out = stats.withColumn("z", z).withColumn(
        "flag", rolling.anomaly_flag(F.col("window_count"), F.col("rolling_std"), F.col("z")))
    return out.orderBy(F.col("seq").desc()).first()


@pytest.mark.parametrize("keys", [False, True, "hot"])
def test_rolling_cases(spark, keys):
    r = _last_window(spark, [20.0] * 9 + [30.0], keys)
    assert (r.rolling_mean, r.rolling_std, r.z, r.flag) == (21.0, 3.0, 3.0, True)
    r = _last_window(spark, [20.0] * 8 + [30.0], keys)
    assert math.isclose(r.z, 2.828427, abs_tol=1e-6) and not r.flag
    r = _last_window(spark, [20.0] * 8 + [30.0, 30.0], keys)
    assert r.z == 2.0 and not r.flag
    r = _last_window(spark, [20.0] * 10, keys)
    assert r.rolling_std == 0 and r.z is None and not r.flag
    r = _last_window(spark, [float(v) for v in range(1, 61)], keys)
    assert (r.window_count, r.rolling_mean, r.rolling_sum, r.rolling_min, r.rolling_max,
            r.rolling_median) == (50, 35.5, 1775.0, 11.0, 60.0, 35.5)
    assert math.isclose(r.rolling_std, 14.430870, abs_tol=1e-6)


@pytest.mark.parametrize("hot_rows", [10, 150, rolling.HOT_ROWS])
def test_rolling_blocks_match_one_window(spark, hot_rows):
    """Block edges, split hot keys (k0 is the hot one) and whole small keys give the same
    statistics as a plain window; NULL measures and a NULL key are odd rows."""
    rows = [(i, "k0" if i % 2 else (f"k{i % 3}" if i % 5 else None),
             float((i * 37) % 101)) for i in range(600)]
    rows += [(600 + i, "k0", None) for i in range(5)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    got = rolling.rolling_stats(df, "v", ["seq"], keys=("k",), stats=("count", "sum"),
                                block=64, ranges=7, hot_rows=hot_rows)
    from pyspark.sql import Window
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(-49, 0)
    want = df.where("v IS NOT NULL").select("seq", F.count("v").over(w).alias("c"),
                                            F.sum("v").over(w).alias("s"))
    a = {r.seq: (r.window_count, r.rolling_sum) for r in got.collect()}
    b = {r.seq: (r.c, r.s) for r in want.collect()}
    assert a == b


def test_dense_rank_and_rank(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (2, "a", 5.0), (3, "a", 3.0), (4, "a", None),
                                (5, None, 1.0), (6, "a", float("nan"))],
                               "id int, g string, v double")
    dr = ranking.dense_rank_desc(df, ["g"], clean.usable_value(df, "v"), "r")
    assert {r.id: r.r for r in dr.collect()} == {1: 1, 2: 1, 3: 2, 4: None, 5: 1, 6: None}
    rk = ranking.row_number_and_rank_desc(df.where("id <> 6"), ["g"], "v", ["id"])
    assert {r.id: (r.row_num, r.rank) for r in rk.collect()} == {
        1: (1, 1), 2: (2, 1), 3: (3, 3), 4: (4, 4), 5: (1, 1)}


def test_bands_and_bins(spark):
    df = spark.createDataFrame([(17, 49999.0), (18, 50000.0), (64, 99999.99), (65, 100000.0),
                                (None, float("nan")), (-5, None)], "age int, salary double")
    out = df.select(features.labelled_band(F.col("age"), features.AGE_BANDS).alias("a"),
                    features.labelled_band(F.col("salary"), features.SALARY_BANDS).alias("s"),
                    features.fixed_width_bin(F.col("age")).alias("d")).collect()
    assert [tuple(r) for r in out] == [("minor", "Low", 1), ("adult", "Medium", 1),
                                       ("adult", "Medium", 6), ("senior", "High", 6),
                                       (None, None, None), ("minor", None, -1)]


def test_routing_and_rejects(spark):
    # Made-up topic records for the test, including malformed payloads.
    df = spark.createDataFrame(
        [("sensor-log", '{"temperature": 1}'), ("catalog", "[1, 2]"),
         ("processed-data", "  "), ("transaction-data", '{"amount": NaN}'),
         ("log-data", None), ("log-data", '{"a": 1} trailing'), ("log-data", '{"a":1')],
        "topic string, value string")
    out = df.select("topic", "value", bus.route(F.col("topic")).alias("route"),
                    bus.reject_reason(F.col("value")).alias("reason")).collect()
    assert [(r.route, r.reason) for r in out] == [
        ("sensor", None), ("log", "not_object"), (None, "empty"), ("transaction", "malformed"),
        ("log", "null"), ("log", "malformed"), ("log", "malformed")]


def test_strict_fields(spark):
    # Made-up payloads: a quoted number, a JSON null, an integer out of INT range.
    df = spark.createDataFrame([('{"t": "21.5", "n": null, "r": 3000000000, "s": 7, '
                                 '"ts": "2026-02-03T10:00:00.5"}',)], "value string")
    v = json_kinds.parse(F.col("value"))
    r = df.select(json_kinds.number_field(v, "t").alias("t"),
                  json_kinds.string_field(v, "t").alias("ts_text"),
                  json_kinds.present(v, "n").alias("has_n"),
                  json_kinds.present(v, "x").alias("has_x"),
                  json_kinds.integer_field(v, "r").alias("r"),
                  json_kinds.integer_field(v, "s").alias("s"),
                  json_kinds.timestamp_field(v, "ts").alias("when")).first()
    assert (r.t, r.ts_text, r.has_n, r.has_x, r.r, r.s) == (None, "21.5", True, False, None, 7)
    assert r.when.isoformat() == "2026-02-03T10:00:00.500000"


IMAGE = cdc.IMAGE_SCHEMA


def _img(**kw):
    return Row(**{f.name: kw.get(f.name) for f in IMAGE.fields})


def test_change_sequence(spark):
    schema = T.StructType([
        T.StructField("op", T.StringType()), T.StructField("before", IMAGE),
        T.StructField("after", IMAGE),
        T.StructField("source", T.StructType([T.StructField("db", T.StringType()),
                                              T.StructField("table_name", T.StringType())])),
        T.StructField("ts_ms", T.LongType()), T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType())])
    src = Row(db="db", table_name="users")
    events = [
        ("c", None, _img(id=1, value=10.0, age=30), 1),
        ("u", None, _img(id=1, value=11.0), 2),
        ("c", None, _img(id=2, value=20.0), 3),
        ("d", _img(id=2), None, 4),
        (None, None, _img(id=2, value=21.0), 5),
        ("d", _img(id=9), None, 6),
        ("r", None, _img(id=3, value=30.0), 7),
        ("c", None, _img(id=0, value=5.0), 8),
    ]
    rows = [(op, b, a, src, seq, "cdc-changes", 0, seq, None) for op, b, a, seq in events]
    # The same events delivered out of order, one of them twice.
    rows = list(reversed(rows)) + [rows[1]]
    changes = cdc.changes_from_table(spark.createDataFrame(rows, schema))
    snap = {r.record_key: (r.value, r.age) for r in cdc.snapshot(changes).collect()}
    assert snap == {"0": (5.0, None), "1": (11.0, None), "2": (21.0, None)}
    stats = cdc.statistics(changes.dropDuplicates(["topic", "partition", "offset"])).first()
    assert (stats.total_updates, stats.records_in_store, stats.deletes, stats.ignored) == \
        (5, 3, 2, 1)
    diffs = {r.offset: (r.had_row, r.previous_value, r.changed_fields)
             for r in cdc.update_diffs(changes.dropDuplicates(["topic", "partition", "offset"]))
             .collect()}
    assert diffs[2] == (True, 10.0, ["value", "age"])
    assert diffs[5] == (False, None, ["id", "value"])


def test_change_features_and_labels(spark):
    schema = T.StructType([T.StructField("operation", T.StringType()),
                           T.StructField("after", IMAGE), T.StructField("topic", T.StringType()),
                           T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType())])
    rows = [("c", _img(value=5.0, age=30), "t", 0, 1), ("u", _img(name="x"), "t", 0, 2),
            ("u", _img(label=1, status="critical"), "t", 0, 3),
            ("u", _img(status="other", target=7.5), "t", 0, 4), ("u", _img(target=7.5), "t", 0, 5)]
    df = spark.createDataFrame(rows, schema)
    feats = {r.offset: r.features for r in cdc.change_features(df).collect()}
    assert feats[1] == [30.0, 5.0] and feats[2] == [0.0]
    labels = {r.offset: r.label for r in cdc.change_labels(df).collect()}
    assert (labels[3], labels[4], labels[5]) == (1.0, 0.0, 7.5)


def test_hot_keys_are_counted_once(spark):
    """The rows of busy keys, NULL among them, are split without counting all keys again."""
    rows = [(i, None if i % 3 else "b", float(i % 7)) for i in range(300)]
    rows += [(300 + i, f"k{i}", 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "seq long, k string, v double").distinct()
    split, whole = (rolling.rolling_stats(df, "v", ["seq"], keys=("k",), size=4, block=8, ranges=5,
                                          hot_rows=n) for n in (50, 1000))
    assert "_kn" not in split._jdf.queryExecution().optimizedPlan().toString()
    assert "_rng" in split._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))
