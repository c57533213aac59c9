"""Remaining jobs: reference SQL where it exists, laws and error bounds where it does not."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.plans import adhoc, learning, logs, payments, sensors, staff, streams
from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (staff.staff_column_profile, staff.STAFF_COLUMN_PROFILE_SQL),
    (staff.staff_impute_mode, staff.STAFF_IMPUTE_MODE_SQL),
    (staff.staff_text_cast, staff.STAFF_TEXT_CAST_SQL),
    (staff.clean_staff_typed_defaults, staff.CLEAN_STAFF_TYPED_DEFAULTS_SQL),
    (staff.staff_csv_reload, staff.STAFF_CSV_RELOAD_SQL),
    (staff.staff_model_ready, staff.STAFF_MODEL_READY_SQL),
    (payments.payment_category_index, payments.PAYMENT_CATEGORY_INDEX_SQL),
    (adhoc.ad_hoc_sql_view, adhoc.AD_HOC_SQL_VIEW_SQL),
    (streams.raw_sensor_stream_monitor, streams.RAW_SENSOR_STREAM_MONITOR_SQL),
    (streams.raw_cdc_snapshot, streams.RAW_CDC_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = data_folder(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_log_stream_monitor(spark):
    path = data_folder("odd")
    out = streams.log_stream_monitor(spark, path)
    cols = [c for c in out.columns if c != "alert_text"]
    assert_same_rows(out.select(*cols), path, streams.LOG_STREAM_MONITOR_SQL)
    texts = out.select("alert_level", "alert_text", "service").collect()
    assert all(t.alert_text and (t.service or "unknown") in t.alert_text for t in texts)


def test_one_per_person_keeps_whole_input_rows(spark):
    path = data_folder("odd")
    out = staff.staff_one_per_person(spark, path)
    src = spark.read.parquet(f"{path}/staff.parquet")
    assert out.count() == src.select("person_id").distinct().count()
    assert out.exceptAll(src).count() == 0


def test_distinct_users_within_five_percent(spark):
    path = data_folder("sf0.1")
    out = {(r.category, r.overall): r.users
           for r in payments.payments_distinct_users_approx(spark, path).collect()}
    _, exact = duckdb_frame(path, """
        SELECT category, false, count(DISTINCT user_id) FROM payments GROUP BY category
        UNION ALL SELECT NULL, true, count(DISTINCT user_id) FROM payments""")
    assert len(out) == len(exact)
    for cat, overall, n in exact:
        assert abs(out[(cat, overall)] - n) <= 0.05 * n


def test_latency_quantiles_within_rank_error(spark):
    path = data_folder("sf0.01")
    out = logs.log_latency_quantiles_approx(spark, path).collect()
    _, rows = duckdb_frame(path, """
        SELECT service, list(response_time_ms) FROM (SELECT DISTINCT * FROM service_logs)
        WHERE response_time_ms IS NOT NULL GROUP BY service""")
    values = {s: np.sort(np.array(v)) for s, v in rows}
    assert len(out) == len(values)
    for r in out:
        v = values[r.service]
        n = len(v)
        assert r.timed == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert got in set(v.tolist())
            assert np.sum(v < got) <= (q + 0.01) * n
            assert np.sum(v <= got) >= (q - 0.01) * n


def test_slow_log_alerts_round_trip(spark):
    path = data_folder("odd")
    out = logs.publish_slow_log_alerts(spark, path).collect()
    _, rows = duckdb_frame(path, """
        SELECT service, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), level, response_time_ms,
               status_code FROM (SELECT DISTINCT * FROM service_logs)
        WHERE response_time_ms > 1000""")
    mine = sorted((tuple(json.loads(r.value)[k] for k in logs.ALERT_FIELDS) for r in out),
                  key=str)
    assert sorted(rows, key=str) == mine
    assert all(r.topic == "log-alerts" and r.key == (json.loads(r.value)["service"] or None)
               for r in out)


def test_sensor_messages_round_trip(spark):
    path = data_folder("odd")
    out = sensors.encode_sensor_messages(spark, path).collect()
    src = spark.read.parquet(f"{path}/sensor_readings.parquet").dropDuplicates(
        ["partition", "offset"]).collect()
    assert len(out) == len(src)
    decoded = sorted((json.loads(r.value) for r in out), key=lambda d: json.dumps(d))
    expected = sorted(({
        "sensor_id": s.sensor_id,
        "timestamp": s.ts.strftime("%Y-%m-%dT%H:%M:%S.%f") if s.ts else None,
        "temperature": s.temperature, "humidity": s.humidity, "pressure": s.pressure,
        "location": s.location, "status": s.status} for s in src), key=lambda d: json.dumps(d))
    assert decoded == expected


def test_stream_scoring_quality(spark):
    out = learning.sensor_stream_scoring(spark, data_folder("sf0.01")).toPandas()
    labelled = out[out.status.notna() & out.predicted_status.notna()]
    assert (labelled.status == labelled.predicted_status).mean() >= 0.92
    crit = labelled[labelled.status == "critical"]
    assert (crit.predicted_status == "critical").mean() >= 0.6
