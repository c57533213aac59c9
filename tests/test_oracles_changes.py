"""Raw topic and change-capture jobs against reference SQL."""

import pytest

from rillflow.plans import bus, changes
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (bus.bus_route_topics, bus.BUS_ROUTE_TOPICS_SQL),
    (bus.bus_decode_sensor_messages, bus.BUS_DECODE_SENSOR_MESSAGES_SQL),
    (bus.bus_decode_transaction_messages, bus.BUS_DECODE_TRANSACTION_MESSAGES_SQL),
    (bus.bus_decode_log_messages, bus.BUS_DECODE_LOG_MESSAGES_SQL),
    (bus.bus_rejects, bus.BUS_REJECTS_SQL),
    (bus.bus_field_inventory, bus.BUS_FIELD_INVENTORY_SQL),
    (bus.bus_event_features, bus.BUS_EVENT_FEATURES_SQL),
    (bus.cdc_normalize_envelopes, bus.CDC_NORMALIZE_ENVELOPES_SQL),
    (changes.cdc_snapshot, changes.CDC_SNAPSHOT_SQL),
    (changes.cdc_statistics, changes.CDC_STATISTICS_SQL),
    (changes.cdc_row_history, changes.CDC_ROW_HISTORY_SQL),
    (changes.cdc_update_diffs, changes.CDC_UPDATE_DIFFS_SQL),
    (changes.change_feature_vectors, changes.CHANGE_FEATURE_VECTORS_SQL),
    (changes.change_labels, changes.CHANGE_LABELS_SQL),
    (changes.cdc_key_churn, changes.CDC_KEY_CHURN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = data_folder(folder)
    assert_same_rows(job(spark, path), path, sql)
