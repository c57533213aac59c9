"""Model jobs: closed-form oracles where they exist, laws and quality bars where they do not."""

import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.operators import models
from rillflow.plans import learning, online, streams
from rillflow.streaming.runner import landed_files
from tests.conftest import data_folder
from tests.oracle import assert_same_rows
from tests.test_streams import land_in_parts


def test_salary_regression_matches_least_squares(spark):
    path = data_folder("sf0.01")
    assert_same_rows(learning.staff_salary_regression(spark, path), path,
                     learning.STAFF_SALARY_REGRESSION_SQL, rel=1e-7)


def test_feature_moments_match_sql(spark):
    path = data_folder("odd")
    assert_same_rows(online.cdc_feature_moments(spark, path), path,
                     online.CDC_FEATURE_MOMENTS_SQL, rel=1e-9)


def test_split_is_repeatable_whole_and_near_weights(spark):
    path = data_folder("sf0.1")
    a = learning.staff_train_test_split(spark, path)
    b = learning.staff_train_test_split(spark, path).repartition(7)
    counts = dict(a.groupBy("split").count().collect())
    total = sum(counts.values())
    assert total == spark.read.parquet(f"{path}/staff.parquet").count()
    assert abs(counts["test"] / total - 0.2) < 0.01
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_key_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    s1 = models.split_by_key(df, [F.col("k")]).collect()
    s2 = models.split_by_key(df.repartition(13), [F.col("k")]).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))


def test_kmeans_laws_and_climates(spark):
    path = data_folder("sf0.1")
    assigned = learning.clustered_readings(spark, path).cache()
    centres = {r["cluster"]: r for r in learning.sensor_kmeans_centers(spark, path).collect()}
    assert set(centres) == {0, 1, 2} and all(c["size"] > 0 for c in centres.values())
    assert sum(c["size"] for c in centres.values()) == assigned.count()
    pts = assigned.select("cluster", "temperature_scaled", "humidity_scaled",
                          "pressure_scaled").toPandas()
    cvec = {k: np.array([c["center_temperature"], c["center_humidity"], c["center_pressure"]])
            for k, c in centres.items()}
    x = pts[["temperature_scaled", "humidity_scaled", "pressure_scaled"]].to_numpy()
    d = np.stack([((x - cvec[k]) ** 2).sum(axis=1) for k in (0, 1, 2)], axis=1)
    own = d[np.arange(len(x)), pts["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    climate = F.when(F.col("location").isin("dock", "roof"), "dock_roof").otherwise(
        F.col("location"))
    ct = assigned.where(F.col("location").isNotNull()).groupBy(climate.alias("c"), "cluster") \
        .count().toPandas()
    assert ct.groupby("c")["count"].max().sum() / ct["count"].sum() >= 0.9


def test_humidity_forest_quality(spark):
    out = learning.sensor_humidity_forest(spark, data_folder("sf0.01")).where("held_out") \
        .toPandas()
    r2 = 1 - ((out.humidity - out.predicted_humidity) ** 2).sum() / \
        ((out.humidity - out.humidity.mean()) ** 2).sum()
    assert r2 >= 0.85


def test_status_forest_quality(spark):
    out = learning.sensor_status_forest(spark, data_folder("sf0.01")).where("held_out") \
        .toPandas()
    assert (out.status == out.predicted_status).mean() >= 0.92
    crit = out[out.status == "critical"]
    assert (crit.predicted_status == "critical").mean() >= 0.6
    assert out.confidence.between(0, 1).all()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,recall", [(learning.sensor_stream_scoring, 0.6),
                                        (learning.sensor_monitor_with_scores, 0.5)])
def test_streamed_scores_quality(spark, job, recall, folder):
    out = job(spark, data_folder(folder)).where(
        "status IS NOT NULL AND predicted_status IS NOT NULL").toPandas()
    assert (out.status == out.predicted_status).mean() >= 0.92
    assert (out[out.status == "critical"].predicted_status == "critical").mean() >= recall


def test_monitor_with_scores_restarts(spark, scratch):
    """Rolling figures equal those of the plain monitor, also after a stop between batches."""
    folder = data_folder("sf0.01")
    landing = os.path.join(scratch, "landing")
    schema = land_in_parts(spark, folder, "sensor_readings", landing, 3,
                           ["ingest_ts", "partition", "offset"])
    model = learning.train_status_forest(spark.read.parquet(f"{folder}/sensor_readings.parquet"))
    root, arrived = os.path.join(scratch, "job"), os.path.join(scratch, "arrived")
    os.makedirs(arrived)
    names = sorted(os.listdir(landing))
    for some in (names[:2], names[2:]):
        for name in some:
            shutil.copy2(os.path.join(landing, name), os.path.join(arrived, name))
        learning.run_monitor_with_scores(landed_files(spark, arrived, "sensor_readings", schema, 1),
                                         model, root)
    rows = spark.read.parquet(f"{root}/out").drop("batch")
    assert_same_rows(rows.select(*streams.SENSOR_MONITOR_COLUMNS[:3], "temperature", "rolling_mean",
                                 "rolling_std", "is_anomaly"), folder,
                     "SELECT partition, \"offset\", sensor_id, temperature, rolling_mean, rolling_std, "
                     f"is_anomaly FROM ({streams.SENSOR_STREAM_MONITOR_SQL})")
    assert rows.where("(confidence IS NULL) <> (humidity IS NULL OR pressure IS NULL)").count() == 0


def _auc(y, p):
    y, p = np.asarray(y), np.asarray(p)
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    n1 = y.sum()
    n0 = len(y) - n1
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_payment_failure_logistic_on_odd_rows(spark):
    out = learning.payment_failure_logistic(spark, data_folder("odd"))
    assert out.where("label IS NULL").count() == 0
    assert out.count() == out.select("transaction_id").distinct().count()


def test_payment_failure_logistic_auc(spark):
    out = learning.payment_failure_logistic(spark, data_folder("sf0.01"))
    held = out.where("held_out AND failure_probability IS NOT NULL").toPandas()
    assert _auc(held.label.values, held.failure_probability.values) >= 0.7
    assert out.count() == out.select("transaction_id").distinct().count()


def test_online_models_quality(spark):
    path = data_folder("sf0.01")
    c = online.cdc_online_classifier(spark, path).toPandas()
    lab = c[c.label.notna()]
    assert (lab.label == lab.predicted_class).mean() >= 0.7
    assert c.probability.between(1 / 3 - 1e-9, 1).all()
    r = online.cdc_online_regressor(spark, path).toPandas()
    r = r[r.target.notna()]
    r2 = 1 - ((r.target - r.predicted_target) ** 2).sum() / ((r.target - r.target.mean()) ** 2).sum()
    assert r2 >= 0.75


def test_online_training_resumes_like_an_unbroken_run(spark, scratch):
    folder = data_folder("sf0.001")
    landing = os.path.join(scratch, "landing")
    schema = land_in_parts(spark, folder, "change_events", landing, 3,
                           ["msg_ts", "topic", "partition", "offset"])
    unbroken = os.path.join(scratch, "unbroken")
    online.run_online_training(landed_files(spark, landing, "change_events", schema,
                                            max_files_per_trigger=1), unbroken)
    half = os.path.join(scratch, "half")
    os.makedirs(half)
    files = sorted(os.listdir(landing))
    shutil.copy2(os.path.join(landing, files[0]), os.path.join(half, files[0]))
    resumed = os.path.join(scratch, "resumed")
    online.run_online_training(landed_files(spark, half, "change_events", schema,
                                            max_files_per_trigger=1), resumed)
    for f in files[1:]:
        shutil.copy2(os.path.join(landing, f), os.path.join(half, f))
    online.run_online_training(landed_files(spark, half, "change_events", schema,
                                            max_files_per_trigger=1), resumed)
    a = online.final_state(spark, unbroken)
    b = online.final_state(spark, resumed)
    assert a.n == b.n and a.trained_classifier == b.trained_classifier
    assert np.allclose(a.classifier, b.classifier, rtol=1e-9, atol=1e-12)
    assert np.allclose(a.regressor, b.regressor, rtol=1e-9, atol=1e-12)
    assert math.isclose(sum(a.mean), sum(b.mean), rel_tol=1e-12)
