"""Streaming jobs: final results against reference SQL, and restarts that match unbroken runs."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillflow.operators import cdc
from rillflow.plans import changes, streams
from rillflow.sources import bus
from rillflow.sources.tables import ARRIVAL_ORDER, table_path
from rillflow.streaming import monitors
from rillflow.streaming.runner import landed_files, run_batches
from rillflow.streaming.stored import PartedTable, SeenOffsets, each_record_once
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (streams.sensor_stream_monitor, streams.SENSOR_STREAM_MONITOR_SQL),
    (streams.transaction_stream_monitor, streams.TRANSACTION_STREAM_MONITOR_SQL),
    (streams.log_error_rate_windows, streams.LOG_ERROR_RATE_WINDOWS_SQL),
    (streams.log_latency_by_service, streams.LOG_LATENCY_BY_SERVICE_SQL),
    (streams.bus_message_count, streams.BUS_MESSAGE_COUNT_SQL),
    (streams.bus_dedup_redelivered, streams.BUS_DEDUP_REDELIVERED_SQL),
    (streams.cdc_snapshot_stream, changes.CDC_SNAPSHOT_SQL),
    (streams.cdc_live_totals, streams.CDC_LIVE_TOTALS_SQL),
    (streams.log_service_error_bursts, streams.LOG_SERVICE_ERROR_BURSTS_SQL),
    (streams.bus_live_monitor, streams.BUS_LIVE_MONITOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, job, sql):
    path = data_folder("odd")
    assert_same_rows(job(spark, path), path, sql)


def land_in_parts(spark, folder, table, target, parts, order, shuffle=False):
    """Writes a table as several Parquet files named in arrival order, so a file stream reads
    them one per micro-batch; with ``shuffle`` the parts are cut across arrival order."""
    df = spark.read.parquet(table_path(folder, table))
    if shuffle:
        df = df.withColumn("_part", F.abs(F.xxhash64(*order)) % parts)
    else:
        df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)) - 1)
    os.makedirs(target, exist_ok=True)
    staging = target + "-staging"
    for i in range(parts):
        out = os.path.join(staging, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        dest = os.path.join(target, f"{table}-{i:03d}.parquet")
        shutil.copyfile(os.path.join(out, name), dest)
        # File streams take files oldest first; distinct times fix the arrival order.
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
    return spark.read.parquet(table_path(folder, table)).schema


def _sorted(df, key):
    return [tuple(r) for r in df.orderBy(*key).collect()]


def test_sensor_monitor_restart_equals_unbroken_run(spark, scratch):
    folder = data_folder("sf0.01")
    landing = os.path.join(scratch, "landing")
    schema = land_in_parts(spark, folder, "sensor_readings", landing, 4,
                           ARRIVAL_ORDER["sensor_readings"])
    unbroken = os.path.join(scratch, "unbroken")
    streams.run_sensor_monitor(landed_files(spark, landing, "sensor_readings", schema,
                                            max_files_per_trigger=1), unbroken)
    once = os.path.join(scratch, "once")
    streams.run_sensor_monitor(landed_files(spark, landing, "sensor_readings", schema,
                                            max_files_per_trigger=10), once)
    # Stop after two files, then restart on the same folder.
    restarted = os.path.join(scratch, "restarted")
    half = os.path.join(scratch, "half")
    os.makedirs(half)
    for f in sorted(os.listdir(landing))[:2]:
        shutil.copy2(os.path.join(landing, f), os.path.join(half, f))
    streams.run_sensor_monitor(landed_files(spark, half, "sensor_readings", schema,
                                            max_files_per_trigger=1), restarted)
    for f in sorted(os.listdir(landing))[2:]:
        shutil.copy2(os.path.join(landing, f), os.path.join(half, f))
    streams.run_sensor_monitor(landed_files(spark, half, "sensor_readings", schema,
                                            max_files_per_trigger=1), restarted)
    key = ["partition", "offset"]
    a = _sorted(streams.sensor_monitor_result(spark, unbroken), key)
    b = _sorted(streams.sensor_monitor_result(spark, once), key)
    c = _sorted(streams.sensor_monitor_result(spark, restarted), key)
    assert len(a) == len(b) == len(c) > 0
    assert a == b == c


def test_change_snapshot_ignores_order_and_batches(spark, scratch):
    folder = data_folder("odd")
    landing = os.path.join(scratch, "landing")
    schema = land_in_parts(spark, folder, "change_events", landing, 5,
                           ["topic", "partition", "offset"], shuffle=True)
    root = os.path.join(scratch, "store")
    streams.run_change_snapshot(landed_files(spark, landing, "change_events", schema,
                                             max_files_per_trigger=1), root, compact_every=2)
    assert_same_rows(streams.change_snapshot_result(spark, root), folder,
                     changes.CDC_SNAPSHOT_SQL)


def test_keyed_stream_monitor_equals_batch_windows(spark, scratch):
    """Per-sensor windows carried across micro-batches and a restart equal the batch job."""
    from rillflow.operators import rolling
    from rillflow.streaming import monitors

    folder = data_folder("odd")
    landing = os.path.join(scratch, "landing")
    order = ARRIVAL_ORDER["sensor_readings"]
    schema = land_in_parts(spark, folder, "sensor_readings", landing, 4, order)
    root = os.path.join(scratch, "keyed")

    def run(src):
        monitor = monitors.CountWindowMonitor(
            root, "temperature", order, ["partition", "offset", "sensor_id"],
            ("count", "mean", "sum"), keys=("sensor_id",))
        run_batches(landed_files(spark, src, "sensor_readings", schema, max_files_per_trigger=1),
                    each_record_once(monitor, root, ["partition", "offset"]),
                    os.path.join(root, "checkpoint"))
        return monitor

    half = os.path.join(scratch, "half")
    os.makedirs(half)
    files = sorted(os.listdir(landing))
    for f in files[:2]:
        shutil.copy2(os.path.join(landing, f), os.path.join(half, f))
    run(half)
    for f in files[2:]:
        shutil.copy2(os.path.join(landing, f), os.path.join(half, f))
    monitor = run(half)
    got = {(r.partition, r.offset): (r.window_count, r.rolling_sum)
           for r in monitor.results(spark).collect()}
    batch = rolling.rolling_stats(
        spark.read.parquet(table_path(folder, "sensor_readings")).dropDuplicates(
            ["partition", "offset"]), "temperature", order, keys=("sensor_id",),
        stats=("count", "sum"))
    want = {(r.partition, r.offset): (r.window_count, r.rolling_sum) for r in batch.collect()}
    assert got == want


def test_retried_batch_leaves_store_unchanged(spark, scratch):
    from rillflow.streaming.changes import SnapshotStore

    events = spark.read.parquet(table_path(data_folder("odd"), "change_events"))
    first, second = events.randomSplit([0.5, 0.5], seed=7)
    store = SnapshotStore(os.path.join(scratch, "store"), cdc.changes_from_table,
                          compact_every=2)
    store(first, 0)
    store(second, 1)  # compacts batches 0 and 1 into a base
    once = store.live(spark).collect()
    store(second, 1)  # the same batch again, as after a failure before its commit
    store(first, 0)
    again = store.live(spark).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, again), key=str)
    assert os.path.exists(os.path.join(scratch, "store", "base", "upto=1", "_COMPLETE"))


def test_live_totals_take_values_back(spark, scratch):
    """Statuses change, the row with the highest value goes, and changes arrive late and twice."""
    image = "struct<id: long, value: double, status: string>"
    steps = [
        [("c", 1, 5.0, "a", 10), ("c", 2, 9.0, "a", 10), ("c", 3, None, None, 10)],
        [("u", 2, 1.0, "b", 20), ("c", 2, 9.0, "a", 10)],
        [("d", 1, None, None, 30), ("u", 1, 7.0, "a", 25), ("r", 3, 4.0, "z", 40)],
        [],
        [("u", 1, 2.0, "b", 35), ("d", 3, None, None, 41)],
    ]
    want = [{"a": (2, 7.0, 14.0, 9.0), None: (1, None, None, None)},
            {"a": (1, 5.0, 5.0, 5.0), "b": (1, 1.0, 1.0, 1.0), None: (1, None, None, None)},
            {"b": (1, 1.0, 1.0, 1.0), None: (1, None, None, None)},
            {"b": (1, 1.0, 1.0, 1.0), None: (1, None, None, None)},
            {"b": (2, 1.5, 3.0, 2.0)}]
    fields = ", ".join(f"{n}: {t}" for n, t in cdc.IMAGE_FIELDS)
    totals = streams.live_totals(scratch, compact_every=2)
    offset = 0
    for batch_id, (step, expected) in enumerate(zip(steps, want)):
        rows = []
        for op, key, value, status, ms in step:
            offset += 1
            row = {"id": key, "value": value, "status": status}
            rows.append((op, *((row, None) if op == "d" else (None, row)), None, ms, "t", 0, offset,
                         None))
        batch = spark.createDataFrame(rows, (
            f"op string, before {image}, after struct<{fields}>, source struct<db: string, "
            "table_name: string>, ts_ms long, topic string, partition int, offset long, "
            "msg_ts timestamp_ntz"))
        for _ in range(2):  # the second time as after a failure before the batch was committed
            totals(batch, batch_id)
            got = {r.status: tuple(r)[1:] for r in totals.current(spark).collect()}
            assert got == expected


def test_error_bursts_change_with_late_records(spark, scratch):
    """Batches across arrival order end with the bursts of an unbroken run."""
    folder = data_folder("sf0.01")
    landing = os.path.join(scratch, "landing")
    schema = land_in_parts(spark, folder, "service_logs", landing, 5, ["partition", "offset"],
                           shuffle=True)
    root = os.path.join(scratch, "job")
    for _ in range(2):
        streams.run_error_bursts(landed_files(spark, landing, "service_logs", schema,
                                              max_files_per_trigger=1), root)
    got = streams.error_bursts_result(spark, root)
    assert_same_rows(got, folder, streams.LOG_SERVICE_ERROR_BURSTS_SQL)
    news = spark.read.parquet(f"{root}/bursts/deltas")
    assert news.where("NOT is_burst").count() > 0


def test_error_bursts_count_a_batch_once(spark, scratch, monkeypatch):
    """A batch brings only the columns that windows need, and its records are counted once."""
    folder = data_folder("sf0.001")
    counted = []
    count = monitors.window_counts
    monkeypatch.setattr(monitors, "window_counts",
                        lambda batch: counted.append(batch.columns) or count(batch))
    streams.run_error_bursts(landed_files(spark, folder, "service_logs"), scratch)
    assert counted == [["partition", "offset", "ts", "service", "level"]]
    assert_same_rows(streams.error_bursts_result(spark, scratch), folder,
                     streams.LOG_SERVICE_ERROR_BURSTS_SQL)


def test_error_bursts_of_odd_batches(spark, scratch):
    """NULL services are one service; a repeated batch, an empty one and one without times change
    nothing."""
    start = dt.datetime(2026, 1, 1)
    rows = [(i, service, start + dt.timedelta(minutes=5 * i), level)
            for service in (None, "a") for i in range(12)
            for level in ("INFO", " error" if i == 11 and service is None else None)]
    schema = "offset long, service string, ts timestamp_ntz, level string"
    monitor = monitors.ErrorBurstMonitor(scratch)
    first, late = (spark.createDataFrame(x, schema) for x in (rows[:20], rows[20:]))
    nothing = spark.createDataFrame([(99, "a", None, "ERROR")], schema)
    for number, batch in enumerate([first, nothing, late, late.limit(0)]):
        for _ in range(2):
            monitor(batch, number)
    assert [(r.service, r.window_start, r.logs, r.errors) for r in monitor.current(spark).collect()] == [
        (None, start + dt.timedelta(minutes=55), 2, 1)]


def test_seen_offsets_are_ranges(spark, scratch):
    seen = SeenOffsets(scratch, ["topic", "partition", "offset"])
    batches = [[("a", 0, i) for i in (1, 2, 3, 3, 7)], [("a", 0, i) for i in (4, 5, 6, 7, 1 << 21)],
               [("a", 1, 1), ("b", 0, 1), ("a", 0, 5)], []]
    passed = []
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "topic string, partition int, offset long")
        for _ in range(2):
            fresh = seen.fresh(batch, number)
            seen.add(fresh, number)
        passed.append(sorted(tuple(r) for r in fresh.collect()))
    assert passed == [[("a", 0, 1), ("a", 0, 2), ("a", 0, 3), ("a", 0, 7)],
                      [("a", 0, 4), ("a", 0, 5), ("a", 0, 6), ("a", 0, 1 << 21)],
                      [("a", 1, 1), ("b", 0, 1)], []]
    assert sorted(tuple(r) for r in seen.ranges.latest(spark).collect()) == [
        ("a", 0, 1, 7), ("a", 0, 1 << 21, 1 << 21), ("a", 1, 1, 1), ("b", 0, 1, 1)]
    assert sorted(os.listdir(f"{scratch}/seen")) == ["batch=2", "batch=3"]


def test_only_changed_parts_are_rewritten(spark, scratch):
    add_up = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = PartedTable(scratch, ["k"], add_up, parts=8, compact_every=2)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, n long")
    keys = [f"k{i}" for i in range(40)]
    table.write(rows(*[(k, 1) for k in keys]), 0)
    table.write(rows(("k1", 1), (None, 5)), 1)
    table.write(rows(("k1", 1)), 2)
    table.write(rows(("k1", 1)), 3)
    got = {r.k: r.n for r in table.read(spark).collect()}
    assert got == dict.fromkeys(keys, 1) | {"k1": 4, None: 5}
    parts = lambda n: [x for x in os.listdir(f"{scratch}/base/upto={n}") if x.startswith("_part=")]
    assert len(parts(3)) == 1
    table.write(rows(("k2", 1)), 4)
    table.write(rows(("k2", 1)), 5)
    # The batches that the first two compactions merged are gone, and so is the part they replaced.
    assert sorted(os.listdir(f"{scratch}/deltas")) == ["batch=4", "batch=5"]
    assert len(parts(1)) == 7
    assert {r.k: r.n for r in table.read(spark).collect()} == got | {"k2": 3}
    assert {r.k: r.n for r in table.read(spark, only=table.changed(spark, 5)).collect()}["k2"] == 3


def test_live_monitor_outputs_of_a_batch_appear_together(spark, scratch):
    """Records in several batches give the rows of one run; rejects, alerts and counts add up."""
    folder = data_folder("sf0.01")
    landing = os.path.join(scratch, "landing")
    schema = land_in_parts(spark, folder, "bus_messages", landing, 3, ARRIVAL_ORDER["bus_messages"])
    root = os.path.join(scratch, "job")
    for _ in range(2):
        streams.run_live_monitor(landed_files(spark, landing, "bus_messages", schema,
                                              max_files_per_trigger=1), root)
    job = streams.LiveMonitor(root)
    rows = job.results(spark).select(*streams.LIVE_MONITOR_COLUMNS)
    assert_same_rows(rows, folder, streams.BUS_LIVE_MONITOR_SQL)
    assert job.results(spark, "alerts").count() == rows.where("is_slow").count() > 0
    records = spark.read.parquet(table_path(folder, "bus_messages")).distinct()
    assert job.results(spark, "rejects").count() > 0
    assert job.messages.totals.latest(spark).first().messages == records.count()
    # A batch whose last output is missing does not show yet.
    job.monitor.results(spark).limit(1).write.parquet(f"{root}/out/batch=99")
    assert job.results(spark).count() == rows.count()


def test_payloads_may_repeat_a_field_name(spark):
    # Payloads made up for the test.
    values = ['{"temperature": 1, "temperature": 2.5}', '{"temperature": 1', '[1]']
    records = spark.createDataFrame([("sensor-data", 0, i, None, v) for i, v in enumerate(values)],
                                    "topic string, partition int, offset long, msg_key string, value string")
    assert [r.temperature for r in bus.decode(records, bus.SENSOR_PAYLOAD).collect()] == [2.5]
    assert {r.offset: r.reason for r in bus.rejects(records).collect()} == {
        1: "malformed", 2: "not_object"}
