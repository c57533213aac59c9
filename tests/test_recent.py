"""Totals over the hour before each event, and the states that keys go through."""

import datetime as dt
import random
import re

import pytest

from rillflow.operators import cdc, recent, rolling
from rillflow.operators.recent import recent_totals
from rillflow.plans import payments
from tests.conftest import data_folder
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_velocity_matches_reference_sql(spark, folder):
    path = data_folder(folder)
    assert_same_rows(payments.payment_velocity(spark, path), path, payments.PAYMENT_VELOCITY_SQL)


def test_payment_velocity_shuffles_only_the_columns_it_needs(spark):
    plan = payments.payment_velocity(spark, data_folder("sf0.001"))._jdf.queryExecution()
    assert not {"currency", "category", "status"} & set(
        re.findall(r"\w+", plan.executedPlan().toString()))


@pytest.mark.parametrize("slices", [1, 4, 60])
def test_recent_totals_count_both_ends(spark, slices):
    """Events on the edges of the span and of its slices, at equal times and before 1970."""
    draw = random.Random(slices)
    start = dt.datetime(1970, 1, 1, 3)
    rows = []
    for i in range(400):
        seconds = draw.choice([900, 60, 1]) * draw.randrange(60)
        off = dt.timedelta(seconds=seconds - 7200 * (i % 3), microseconds=draw.choice([0, 0, 1]))
        rows.append((i, draw.choice(["a", "a", "b"]), start + off, draw.choice([None, 1e12, 0.25, -3.0]),
                     draw.choice([None, "x", "y", "z"])))
    events = spark.createDataFrame(
        rows, "id int, key string, at timestamp_ntz, amount double, value string")
    got = {r.id: (r.recent_count, r.recent_amount, r.recent_values) for r in recent_totals(
        events, "key", "at", "amount", "value", slices=slices).collect()}
    hour = dt.timedelta(hours=1)
    for i, key, at, _, _ in rows:
        near = [r for r in rows if r[1] == key and at - hour <= r[2] <= at]
        amounts = [r[3] for r in near if r[3] is not None]
        count, amount, values = got[i]
        assert (count, values) == (len(near), len({r[4] for r in near} - {None}))
        assert amount == (pytest.approx(sum(amounts), rel=1e-12) if amounts else None)
    assert len(got) == len(rows)


def test_recent_totals_use_more_tasks_for_more_input(spark, scratch, monkeypatch):
    """The number of tasks follows the size of the files, so that none has to hold more rows."""
    start = dt.datetime(2026, 1, 1)
    rows = [(i, f"k{i % 40}", start + dt.timedelta(minutes=i), 1.0, "x") for i in range(4000)]
    spark.createDataFrame(rows, "id int, key string, at timestamp_ntz, amount double, value string"
                          ).coalesce(1).write.parquet(f"{scratch}/events")
    events = spark.read.parquet(f"{scratch}/events")
    monkeypatch.setattr(recent, "TASK_BYTES", 1000, raising=False)
    got = recent_totals(events, "key", "at", "amount", "value")
    assert got.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Events of a key are 40 minutes apart, so all but the first have one other in their hour.
    assert got.groupBy("recent_count").count().orderBy("recent_count").collect() == [(1, 40), (2, 3960)]


def test_recent_totals_move_events_once(spark):
    """All totals of a slice come from one shuffle of the events."""
    events = spark.createDataFrame(
        [(1, "a", dt.datetime(2026, 1, 1), 1.0, "x")],
        "id int, key string, at timestamp_ntz, amount double, value string")
    got = recent_totals(events, "key", "at", "amount", "value")
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_recent_totals_of_odd_events(spark):
    """Repeated events count each time, empty texts are values, and NaN reaches only those who see it."""
    start = dt.datetime(2026, 1, 1)
    minutes = lambda n: start + dt.timedelta(minutes=n)
    schema = "id int, key string, at timestamp_ntz, amount double, value string"
    rows = [(1, "", minutes(0), 2.0, ""), (1, "", minutes(0), 2.0, ""), (2, "", minutes(30), None, None),
            (3, "", minutes(61), None, None), (4, "", minutes(100), float("nan"), "x"),
            (5, "", minutes(161), 1.0, "x")]
    got = recent_totals(spark.createDataFrame(rows, schema), "key", "at", "amount", "value").collect()
    assert sorted((r.id, r.recent_count, str(r.recent_amount), r.recent_values) for r in got) == [
        (1, 2, "4.0", 1), (1, 2, "4.0", 1), (2, 3, "4.0", 1), (3, 2, "None", 0), (4, 2, "nan", 1),
        (5, 1, "1.0", 1)]
    assert recent_totals(spark.createDataFrame([], schema), "key", "at", "amount", "value").count() == 0


def test_key_churn_of_a_hot_key(spark, monkeypatch):
    """A key cut into ranges goes through the same states, and each event counts by the state
    before it."""
    steps = ["d", "c", "u", "d", "d", "u", "u", "d", "r", "c"]
    day = 86_400_000
    rows = [("t", 0, i, op, "hot", i * day // 5, "db", None) for i, op in enumerate(steps)]
    rows += [("t", 1, i, "u", f"k{i % 50}", i, None, "s") for i in range(200)]
    changes = spark.createDataFrame(
        rows, "topic string, partition int, offset long, operation string, record_key string, "
              "seq_ms long, db string, source_table string")
    want = {("db", 0): (1, 1, 1, 0), ("db", 1): (0, 1, 1, 1), (None, 0): (50, 50, 0, 0)}
    for hot_rows in (1_000_000, 3):
        monkeypatch.setattr(cdc, "add_positions", lambda *a, **k: rolling.add_positions(
            *a, **{**k, "hot_rows": hot_rows}))
        got = {(r.db, (r.day - dt.date(1970, 1, 1)).days): (r.created, r.updated, r.deleted, r.revived)
               for r in cdc.key_churn(changes).collect()}
        assert got == want
