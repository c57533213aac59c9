"""Batch jobs against reference SQL, at sf0.01 and on the odd tables (nulls, repeats, hot keys)."""

import pytest

from rillflow.plans import sensors, staff
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (sensors.sensor_anomalies_unkeyed, sensors.SENSOR_ANOMALIES_UNKEYED_SQL),
    (sensors.sensor_anomalies_per_sensor, sensors.SENSOR_ANOMALIES_PER_SENSOR_SQL),
    (sensors.sensor_rolling_stats, sensors.SENSOR_ROLLING_STATS_SQL),
    (sensors.sensor_numeric_summary, sensors.SENSOR_NUMERIC_SUMMARY_SQL),
    (sensors.sensor_quick_metrics, sensors.SENSOR_QUICK_METRICS_SQL),
    (sensors.sensor_unit_variance_scale, sensors.SENSOR_UNIT_VARIANCE_SCALE_SQL),
    (sensors.sensor_derived_features, sensors.SENSOR_DERIVED_FEATURES_SQL),
    (sensors.sensor_hourly_summary, sensors.SENSOR_HOURLY_SUMMARY_SQL),
    (staff.staff_profile_shape, staff.STAFF_PROFILE_SHAPE_SQL),
    (staff.staff_dedup_report, staff.STAFF_DEDUP_REPORT_SQL),
    (staff.staff_distinct_rows, staff.STAFF_DISTINCT_ROWS_SQL),
    (staff.staff_drop_incomplete, staff.STAFF_DROP_INCOMPLETE_SQL),
    (staff.staff_keep_required, staff.STAFF_KEEP_REQUIRED_SQL),
    (staff.staff_fill_zero, staff.STAFF_FILL_ZERO_SQL),
    (staff.staff_fill_defaults, staff.STAFF_FILL_DEFAULTS_SQL),
    (staff.staff_impute_mean, staff.STAFF_IMPUTE_MEAN_SQL),
    (staff.staff_impute_median, staff.STAFF_IMPUTE_MEDIAN_SQL),
    (staff.staff_age_salary_bands, staff.STAFF_AGE_SALARY_BANDS_SQL),
    (staff.staff_department_salary_stats, staff.STAFF_DEPARTMENT_SALARY_STATS_SQL),
    (staff.staff_standard_scale, staff.STAFF_STANDARD_SCALE_SQL),
    (staff.staff_minmax_scale, staff.STAFF_MINMAX_SCALE_SQL),
    (staff.staff_robust_scale, staff.STAFF_ROBUST_SCALE_SQL),
    (staff.staff_salary_dense_rank, staff.STAFF_SALARY_DENSE_RANK_SQL),
    (staff.staff_text_type_errors, staff.STAFF_TEXT_TYPE_ERRORS_SQL),
    (staff.clean_staff_mean_fill, staff.CLEAN_STAFF_MEAN_FILL_SQL),
    (staff.clean_staff_mixed_fill, staff.CLEAN_STAFF_MIXED_FILL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = data_folder(folder)
    assert_same_rows(job(spark, path), path, sql)
