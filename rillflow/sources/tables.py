"""Reading the landing and batch tables.

Topic landing tables can hold redelivered copies of a record. A record is identified by its
broker coordinates, and copies are identical in every column, so keeping one row per
coordinate tuple restores each record exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Broker coordinates that identify one record in each landing table.
RECORD_COORDINATES = {
    "service_logs": ("partition", "offset"),
    "payments": ("partition", "offset"),
    "sensor_readings": ("partition", "offset"),
    "change_events": ("topic", "partition", "offset"),
    "bus_messages": ("topic", "partition", "offset"),
}

# Arrival order of each landing table: broker time, then the coordinates.
ARRIVAL_ORDER = {
    "service_logs": ("ingest_ts", "partition", "offset"),
    "payments": ("ingest_ts", "partition", "offset"),
    "sensor_readings": ("ingest_ts", "partition", "offset"),
    "bus_messages": ("msg_ts", "topic", "partition", "offset"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows of one stored table, as stored."""
    return spark.read.parquet(table_path(folder, name))


def once_per_record(df: DataFrame, coordinates) -> DataFrame:
    """One row per record: drops redelivered copies by their broker coordinates.

    Only the columns used downstream survive column pruning, so the shuffle carries the
    projection, not whole rows.
    """
    return df.dropDuplicates(list(coordinates))


def read_records(spark: SparkSession, folder: str, name: str,
                 columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """A landing table with each record once.

    With ``columns``, only those columns (plus the coordinates) are read and deduplicated with
    a key-only distinct, which Spark runs as a hash aggregate with map-side combining; copies
    are identical, so the projection of a copy equals the projection of its record."""
    coords = RECORD_COORDINATES[name]
    if columns is None:
        return once_per_record(read_table(spark, folder, name), coords)
    wanted = list(dict.fromkeys([*coords, *columns]))
    return read_table(spark, folder, name).select(*wanted).distinct()
