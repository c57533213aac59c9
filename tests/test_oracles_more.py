"""Payment and log jobs against reference SQL."""

import pytest

from rillflow.plans import logs, payments, sensors
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (payments.payments_final_status, payments.PAYMENTS_FINAL_STATUS_SQL),
    (payments.merchant_amount_totals, payments.MERCHANT_AMOUNT_TOTALS_SQL),
    (payments.payments_per_category, payments.PAYMENTS_PER_CATEGORY_SQL),
    (payments.payments_currency_totals, payments.PAYMENTS_CURRENCY_TOTALS_SQL),
    (payments.user_payment_amounts, payments.USER_PAYMENT_AMOUNTS_SQL),
    (payments.payments_with_merchant, payments.PAYMENTS_WITH_MERCHANT_SQL),
    (payments.payments_rank_in_category, payments.PAYMENTS_RANK_IN_CATEGORY_SQL),
    (payments.largest_payments, payments.LARGEST_PAYMENTS_SQL),
    (payments.merchant_daily_revenue, payments.MERCHANT_DAILY_REVENUE_SQL),
    (payments.payment_category_index, payments.PAYMENT_CATEGORY_INDEX_SQL),
    (payments.user_spend_anomalies, payments.USER_SPEND_ANOMALIES_SQL),
    (logs.log_status_class_counts, logs.LOG_STATUS_CLASS_COUNTS_SQL),
    (logs.service_latency_anomalies, logs.SERVICE_LATENCY_ANOMALIES_SQL),
    (payments.payments_user_daily_spend, payments.PAYMENTS_USER_DAILY_SPEND_SQL),
    (sensors.sensor_anomaly_rate_by_location, sensors.SENSOR_ANOMALY_RATE_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = data_folder(folder)
    assert_same_rows(job(spark, path), path, sql)
