"""Each record once: the projected distinct and the coordinate deduplication agree."""

import pytest
from pyspark.sql import functions as F

from rillflow.sources.tables import RECORD_COORDINATES, read_records, read_table
from tests.conftest import data_folder

CASES = [
    ("sensor_readings", ["ingest_ts", "sensor_id", "temperature"]),
    ("payments", ["category", "amount"]),
    ("service_logs", ["service", "response_time_ms"]),
    ("bus_messages", ["value"]),
]


@pytest.mark.parametrize("table,columns", CASES, ids=[c[0] for c in CASES])
def test_projected_records_match_coordinate_dedup(spark, table, columns):
    folder = data_folder("odd")
    coords = list(RECORD_COORDINATES[table])
    projected = read_records(spark, folder, table, columns)
    whole = read_records(spark, folder, table).select(*projected.columns)
    assert projected.count() == whole.count()
    assert projected.exceptAll(whole).count() == 0
    raw = read_table(spark, folder, table)
    assert raw.count() > projected.count()
    assert projected.groupBy(*coords).count().where(F.col("count") > 1).count() == 0
