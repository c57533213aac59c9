"""Jobs that read or write times give the same rows whatever the session time zone."""

import pytest

from rillflow.plans import bus, changes, sensors, streams
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (changes.cdc_row_history, changes.CDC_ROW_HISTORY_SQL),
    (bus.cdc_normalize_envelopes, bus.CDC_NORMALIZE_ENVELOPES_SQL),
    (sensors.sensor_hourly_summary, sensors.SENSOR_HOURLY_SUMMARY_SQL),
    (sensors.sensor_derived_features, sensors.SENSOR_DERIVED_FEATURES_SQL),
    (streams.log_error_rate_windows, streams.LOG_ERROR_RATE_WINDOWS_SQL),
    (sensors.sensor_anomalies_unkeyed, sensors.SENSOR_ANOMALIES_UNKEYED_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_zone(spark, job, sql, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        path = data_folder("sf0.01")
        assert_same_rows(job(spark, path), path, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
