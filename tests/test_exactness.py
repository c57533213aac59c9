"""Edge values of rolling sums, ranks, number and JSON parsing, times and stream sources."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.functions import json_kinds, numbers, times
from rillflow.operators.ranking import row_number_and_rank_desc
from rillflow.operators.rolling import rolling_stats
from rillflow.plans import learning, logs, online
from rillflow.sources.tables import read_table
from rillflow.streaming.runner import landed_files, run_to_sink
from tests.conftest import data_folder, spark
from tests.oracle import duckdb_frame


def test_rolling_sums_keep_tiny_and_huge_values(spark):
    df = spark.createDataFrame([(1, 1e-7), (2, 2e-7), (3, 1e19)], "t int, v double")
    got = rolling_stats(df, "v", ["t"], size=2, stats=("mean", "sum")).orderBy("t").collect()
    assert [r.rolling_sum for r in got] == [1e-7, 1e-7 + 2e-7, 2e-7 + 1e19]
    assert got[1].rolling_mean == (1e-7 + 2e-7) / 2


@pytest.mark.parametrize("hot_rows", [1, 1_000])
def test_ranks_do_not_depend_on_group_size(spark, hot_rows):
    values = [5.0, float("nan"), None, 5.0, -1.0, float("inf"), None, 5.0]
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(values)],
                               "g string, i int, v double")
    got = {r.i: (r.row_num, r["rank"]) for r in row_number_and_rank_desc(
        df, ["g"], "v", ["i"], hot_rows=hot_rows).collect()}
    assert got == {1: (1, 1), 5: (2, 2), 0: (3, 3), 3: (4, 3), 7: (5, 3), 4: (6, 6), 2: (7, 7),
                   6: (8, 7)}


def test_integers_truncate(spark):
    cases = {"3.999999999": 3, "-3.9999999999999999999999": -3, "-.5": 0, "7.": 7, "1e2": 100,
             "1.99e0": 1, "3000000000": None, "abc": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert dict(df.select("s", numbers.parse_number(F.col("s"), "int")).collect()) == cases


def test_json_text_holds_exactly_one_value(spark):
    # Deliberately broken payloads, made up for this test.
    cases = {'{"a":1}': True, ' [1, 2]\n': True, '{"a":1} {"b":2}': False, '{"a":1} junk}': False,
             '1],[2': False, '1},{"v":2': False, '1,2': False, '"x"': True, "NaN": False, "": False}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = df.select("s", json_kinds.parse(F.col("s")).isNotNull()).collect()
    assert dict(got) == cases


def test_times_ignore_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day.
        df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00.25' AS t")
        row = df.select(times.iso_text(F.col("t")), times.epoch_micros(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    moment = dt.datetime(2026, 3, 8, 2, 30, 0, 250_000, dt.timezone.utc)
    assert tuple(row) == ("2026-03-08T02:30:00.250000", round(moment.timestamp() * 1e6))


def test_stream_reads_files_and_folders_alike(spark, scratch):
    table = read_table(spark, data_folder("sf0.001"), "payments")
    table.repartition(3).write.parquet(f"{scratch}/in/payments.parquet")
    run_to_sink(landed_files(spark, f"{scratch}/in", "payments"), f"{scratch}/out", f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/out").count() == table.count()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landed_files(spark, f"{scratch}/in", "service_logs")


def test_stopped_training_goes_on_with_every_event(spark, scratch):
    """A run that is stopped, also between days and before late events land, trains on each event
    once and ends with the versions of an unbroken run."""
    events = read_table(spark, data_folder("sf0.001"), "change_events")
    online.train_in_steps(events, f"{scratch}/whole")
    rows = spark.read.parquet(f"{scratch}/whole/predictions").groupBy("batch").agg(
        F.count("predicted_class").alias("known"), F.count("*").alias("n")).collect()
    assert len(rows) > 3 and all(r.known == (r.n if r.batch else 0) for r in rows)
    assert next(r.n for r in rows if r.batch == 0) < 0.1 * sum(r.n for r in rows)
    for _ in range(3):
        online.train_in_steps(events, f"{scratch}/parts", most_steps=2)
    online.train_in_steps(events, f"{scratch}/parts")
    versions = [{r.batch: json.loads(r.state) for r in spark.read.parquet(
        f"{scratch}/{x}/versions").collect()} for x in ("whole", "parts")]
    assert versions[0].keys() == versions[1].keys()
    for a, b in zip(*(v[max(v)].values() for v in versions)):
        assert a == b or np.allclose(np.array(a, float), np.array(b, float), rtol=1e-6)
    some = events.where("offset % 3 <> 0")
    online.train_in_steps(some, f"{scratch}/late", most_steps=3)
    online.train_in_steps(some, f"{scratch}/late")
    online.train_in_steps(events, f"{scratch}/late")
    trained = spark.read.parquet(f"{scratch}/late/predictions").select("topic", "partition", "offset")
    assert trained.count() == trained.distinct().count() == online.training_rows(events).select(
        "topic", "partition", "offset").distinct().count()


def test_drift_watch_counts_every_labelled_event(spark):
    folder = data_folder("sf0.01")
    rows = {r.day: r for r in online.cdc_model_drift(spark, folder).collect()}
    _, want = duckdb_frame(folder, online.CDC_LABELLED_PER_DAY_SQL)
    assert {d: r.labelled for d, r in rows.items()} == dict(want)
    assert sum(r.scored for r in rows.values()) >= 0.9 * sum(r.labelled for r in rows.values())
    assert all(r.accuracy >= 0.75 for d, r in rows.items() if d > min(rows) and r.scored >= 200)


def test_salaries_follow_the_fit_of_the_other_rows(spark):
    folder = data_folder("sf0.01")
    held = learning.staff_salary_predictions(spark, folder)
    usable = read_table(spark, folder, "staff").distinct().where(
        "age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)")
    rest = usable.select("person_id", "age", "salary").exceptAll(
        held.select("person_id", "age", "salary"))
    slope, intercept = rest.agg(F.regr_slope("salary", "age"), F.regr_intercept("salary", "age")).first()
    for r in held.collect():
        assert math.isclose(r.predicted_salary, intercept + slope * r.age, rel_tol=1e-6)
    assert 0.15 < held.count() / usable.count() < 0.25


def test_published_alerts_are_stored(spark):
    records = logs.publish_slow_log_alerts(spark, data_folder("sf0.001"))
    assert records.inputFiles()
    assert all(set(json.loads(r.value)) == set(logs.ALERT_FIELDS) for r in records.collect())
