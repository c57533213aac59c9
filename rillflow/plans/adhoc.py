"""Ad hoc SQL over landed and cleaned tables registered as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import analytics, clean
from rillflow.sources.tables import read_table

# An example of the user-written SQL this job runs: hot readings per location.
HOT_READINGS_BY_LOCATION = """
SELECT location, count(*) AS readings, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature
FROM sensor_readings
WHERE temperature > 20
GROUP BY location
"""


def register_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The landing tables each record once, and the people export without exact repeats.

    Copies are identical in every column, so a distinct over all columns keeps each record
    once; because every column is a grouping key, the filters of user SQL move below it to the
    scan."""
    return {
        "sensor_readings": read_table(spark, folder, "sensor_readings").distinct(),
        "payments": read_table(spark, folder, "payments").distinct(),
        "service_logs": read_table(spark, folder, "service_logs").distinct(),
        "staff": clean.distinct_rows(read_table(spark, folder, "staff")),
    }


def ad_hoc_sql_view(spark: SparkSession, folder: str,
                    query: str = HOT_READINGS_BY_LOCATION) -> DataFrame:
    """Runs user SQL (by default hot readings per location) over the registered views."""
    return analytics.run_sql(spark, query, register_views(spark, folder))


AD_HOC_SQL_VIEW_SQL = """
SELECT location, count(*) AS readings, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE temperature > 20
GROUP BY location
"""
