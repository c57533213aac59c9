"""Physical plans: no Python in batch plans, no unpartitioned window over the data."""

import re

import pytest

from rillflow.plans import bus, changes, logs, payments, sensors, staff
from tests.conftest import data_folder

JOBS = [
    sensors.sensor_anomalies_unkeyed, sensors.sensor_anomalies_per_sensor,
    sensors.sensor_rolling_stats, payments.user_spend_anomalies,
    logs.service_latency_anomalies, payments.payments_rank_in_category,
    staff.staff_salary_dense_rank, changes.cdc_row_history, changes.cdc_update_diffs,
    changes.cdc_snapshot, bus.bus_decode_sensor_messages, bus.bus_field_inventory,
    payments.merchant_daily_revenue, staff.staff_robust_scale,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", JOBS[:7], ids=[j.__name__ for j in JOBS[:7]])
def test_windows_over_rows_are_partitioned(spark, job):
    """Every Window over the data has a partition key; the only unpartitioned windows run over
    per-range counts (a few hundred rows), which carry the columns _n and _rng."""
    plan = _plan(job(spark, data_folder("sf0.001")))
    specs = 0
    for line in plan.split("\n"):
        for first in re.findall(r"windowspecdefinition\(([^,]*)", line):
            specs += 1
            if " ASC" in first or " DESC" in first:  # no partition key: must be range counts
                assert re.search(r"\b_n#|\b_rng#", line), line
    assert specs > 0
