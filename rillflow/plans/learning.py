"""Model jobs: splits, clustering, regression, forests and logistic regression over the stored
tables, plus the scoring stream that uses a trained forest."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import clean, models
from rillflow.plans.payments import final_status
from rillflow.session import new_job_dir
from rillflow.sources.tables import (ARRIVAL_ORDER, RECORD_COORDINATES, read_records,
                                     read_table)
from rillflow.streaming import monitors
from rillflow.streaming.runner import landed_files, run_batches
from rillflow.streaming.stored import each_record_once

log = logging.getLogger(__name__)

MEASURES = ("temperature", "humidity", "pressure")
HOLD_OUT = (0.8, 0.2)
# Critical readings are about 1% of all; weighting them lets depth-5 trees give them leaves.
STATUS_WEIGHTS = {"critical": 5.0}
# The scoring stream would rather raise a false alarm than miss a critical reading.
CAUTIOUS_WEIGHTS = {"critical": 20.0}


def staff_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every people row labelled ``train`` or ``test`` (about 80/20) by a seeded hash of the
    person id, so the split is repeatable and independent of partitioning."""
    s = read_table(spark, folder, "staff")
    return models.split_by_key(s, [F.col("person_id")], HOLD_OUT, ("train", "test"))


def staff_salary_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares salary on age over distinct rows with an age and a usable salary."""
    s = clean.distinct_rows(read_table(spark, folder, "staff"))
    rows = s.where(F.col("age").isNotNull() & F.col("salary").isNotNull()
                   & ~F.isnan("salary")).select(F.col("age").cast("double").alias("age"),
                                                "salary")
    fit = models.linear_fit(rows, ["age"], "salary")
    return spark.createDataFrame(
        [(int(fit["rows_used"]), float(fit["coefficients"][0]), float(fit["intercept"]),
          float(fit["rmse"]), float(fit["r2"]))],
        "rows_used bigint, coefficient_age double, intercept double, rmse double, r2 double")


def staff_salary_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Salaries predicted from age for the fifth of the people held out of the least-squares fit.
    The fit's coefficient, intercept and training errors are logged."""
    s = clean.distinct_rows(read_table(spark, folder, "staff")).where(
        F.col("age").isNotNull() & F.col("salary").isNotNull() & ~F.isnan("salary"))
    rows = models.split_by_key(s, [F.col("person_id")], HOLD_OUT, ("train", "test"))
    fit = models.linear_fit(rows.where("split = 'train'").select(
        F.col("age").cast("double").alias("age"), "salary"), ["age"], "salary")
    slope, intercept = float(fit["coefficients"][0]), float(fit["intercept"])
    log.info("salary = %s + %s * age; training RMSE %s, R2 %s", intercept, slope, fit["rmse"],
             fit["r2"])
    return rows.where("split = 'test'").select(
        "person_id", "age", "salary",
        (F.lit(intercept) + F.lit(slope) * F.col("age")).alias("predicted_salary"))


def _complete_readings(spark: SparkSession, folder: str) -> DataFrame:
    r = read_records(spark, folder, "sensor_readings")
    return r.where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
                   & F.col("pressure").isNotNull())


def clustered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete readings with their k-means cluster and scaled measures."""
    assigned, _ = models.kmeans_clusters(_complete_readings(spark, folder), MEASURES, k=3)
    return assigned


def sensor_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each reading with all three measures."""
    return clustered_readings(spark, folder).select("partition", "offset", "sensor_id",
                                                    "cluster")


def sensor_kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Size and scaled centre of each cluster."""
    return models.cluster_centres(clustered_readings(spark, folder), MEASURES).select(
        "cluster", "size", "center_temperature", "center_humidity", "center_pressure")


def _held_out(df: DataFrame) -> DataFrame:
    return models.split_by_key(df, [F.col("partition"), F.col("offset")], HOLD_OUT,
                               ("train", "held_out"), name="_split").withColumn(
        "held_out", F.col("_split") == "held_out").drop("_split")


def train_status_forest(readings: DataFrame, weights=STATUS_WEIGHTS) -> PipelineModel:
    """The status forest (100 trees, depth at most 5, seed 42) on readings with all three
    measures and a status."""
    complete = readings.where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
                              & F.col("pressure").isNotNull() & F.col("status").isNotNull())
    return models.forest_classifier(complete, MEASURES, "status", class_weights=weights)


def sensor_status_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Status forest trained on 80% of complete readings; predictions and confidence for all
    of them."""
    r = _held_out(_complete_readings(spark, folder).where(F.col("status").isNotNull()))
    model = train_status_forest(r.where(~F.col("held_out")))
    scored = models.score_classifier(model, r, MEASURES, "predicted_status")
    return scored.select("partition", "offset", "status", "held_out", "predicted_status",
                         "confidence")


def sensor_humidity_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Humidity forest trained on 80% of trainable readings; a prediction for every scorable
    reading."""
    r = read_records(spark, folder, "sensor_readings")
    trainable = (F.col("temperature").isNotNull() & F.col("pressure").isNotNull()
                 & F.col("humidity").isNotNull())
    r = _held_out(r).withColumn("held_out", F.col("held_out") & trainable)
    model = models.forest_regressor(r.where(trainable & ~F.col("held_out")),
                                    ["temperature", "pressure"], "humidity")
    scored = models.score_regressor(model, r, ["temperature", "pressure"], "predicted_humidity")
    return scored.select("partition", "offset", "humidity", "held_out", "predicted_humidity")


def payment_failure_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a transaction ends failed, from amount and category: logistic regression on the
    final record of each transaction, 20% of transactions held out by id hash."""
    final = final_status(read_table(spark, folder, "payments"))
    usable = F.col("amount").isNotNull() & F.col("category").isNotNull()
    rows = models.split_by_key(final, [F.col("transaction_id")], HOLD_OUT,
                               ("train", "held_out"), name="_split").select(
        "transaction_id", "category", "amount",
        F.coalesce(F.col("status") == "failed", F.lit(False)).cast("int").alias("label"),
        (F.col("_split") == "held_out").alias("held_out"),
        F.log1p(F.greatest(F.col("amount"), F.lit(0.0))).alias("log_amount"),
    )
    model = models.logistic_with_categories(rows.where(usable & ~F.col("held_out")),
                                            ["amount", "log_amount"], ["category"], "label")
    scored = models.positive_probability(model, rows.where(usable), "failure_probability")
    unscorable = rows.where(~usable).withColumn("failure_probability", F.lit(None).cast("double"))
    cols = ["transaction_id", "held_out", "label", "failure_probability"]
    out = scored.select(*cols).unionByName(unscorable.select(*cols))
    return out.withColumn("predicted", F.col("failure_probability") >= 0.5)


def run_status_scoring(readings_stream: DataFrame, model: PipelineModel, root: str,
                       until_idle: bool = True):
    """Scores each streamed reading with a trained status forest (loaded before the stream
    starts); readings missing a measure get NULL predictions."""
    def score(batch: DataFrame, batch_id: int) -> None:
        scored = models.score_classifier(model, batch, MEASURES, "predicted_status")
        scored.select("partition", "offset", "sensor_id", "status", "predicted_status",
                      "confidence").write.mode("overwrite").parquet(
            f"{root}/scored/batch={batch_id}")

    return run_batches(readings_stream, each_record_once(
        score, root, RECORD_COORDINATES["sensor_readings"]), f"{root}/checkpoint",
        until_idle=until_idle)


MONITOR_WITH_SCORES_COLUMNS = ("partition", "offset", "sensor_id", "temperature", "rolling_mean",
                               "rolling_std", "is_anomaly", "status", "predicted_status",
                               "confidence")


def scored_monitor(root: str, model: PipelineModel) -> monitors.CountWindowMonitor:
    """The count-window monitor of sensor temperatures that also scores each reading."""
    flag = monitors.anomaly_columns("temperature")
    return monitors.CountWindowMonitor(
        root, "temperature", ARRIVAL_ORDER["sensor_readings"],
        ["partition", "offset", "sensor_id", "humidity", "pressure", "status"],
        ("count", "mean", "std"),
        post=lambda rows: models.score_classifier(model, flag(rows), MEASURES, "predicted_status"))


def run_monitor_with_scores(readings_stream: DataFrame, model: PipelineModel, root: str,
                            until_idle: bool = True):
    """Rolling statistics, an anomaly flag and the trained model's verdict for each streamed
    reading, in arrival order."""
    return run_batches(readings_stream, each_record_once(
        scored_monitor(root, model), root, RECORD_COORDINATES["sensor_readings"]),
        f"{root}/checkpoint", until_idle=until_idle)


def _stored_status_forest(spark: SparkSession, folder: str, root: str,
                          weights=STATUS_WEIGHTS) -> PipelineModel:
    """The status forest, trained on the stored readings and loaded back from where it is kept."""
    train_status_forest(read_records(spark, folder, "sensor_readings"), weights).write().save(
        f"{root}/model")
    return PipelineModel.load(f"{root}/model")


def sensor_monitor_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling statistics and model scores of the landed readings, read as a stream."""
    root = new_job_dir(spark, "sensor_monitor_with_scores")
    model = _stored_status_forest(spark, folder, root)
    run_monitor_with_scores(landed_files(spark, folder, "sensor_readings"), model, root)
    return monitors.batch_results(spark, f"{root}/out").select(*MONITOR_WITH_SCORES_COLUMNS)


def sensor_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Trains the status forest, stores it, and scores the readings as a stream with the
    loaded model."""
    root = new_job_dir(spark, "sensor_stream_scoring")
    model = _stored_status_forest(spark, folder, root, CAUTIOUS_WEIGHTS)
    run_status_scoring(landed_files(spark, folder, "sensor_readings"), model, root)
    return monitors.batch_results(spark, f"{root}/scored")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
STAFF_SALARY_REGRESSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM staff),
r AS (SELECT CAST(age AS DOUBLE) AS age, salary FROM d
      WHERE age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)),
f AS (SELECT count(*) AS n, regr_slope(salary, age) AS b, regr_intercept(salary, age) AS a
      FROM r)
SELECT n AS rows_used, b AS coefficient_age, a AS intercept,
       sqrt(avg(power(salary - (a + b * age), 2))) AS rmse,
       1 - sum(power(salary - (a + b * age), 2))
           / sum(power(salary - (SELECT avg(salary) FROM r), 2)) AS r2
FROM r, f GROUP BY n, a, b
"""
