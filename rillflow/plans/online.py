"""Incremental models over the change feed. Training runs in steps; each step predicts its events
with the model as it stands, trains on them and stores a new version. A stopped run goes on from the
last version, with every event that it has not trained on."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import cdc, online
from rillflow.session import new_job_dir
from rillflow.sources.tables import RECORD_COORDINATES, read_records, read_table
from rillflow.streaming.runner import landed_files, run_batches
from rillflow.streaming.stored import SeenOffsets, each_record_once, numbered

log = logging.getLogger(__name__)

COORDINATES = RECORD_COORDINATES["change_events"]
MODELS = ("classifier", "regressor")
DAY_MS = 86_400_000
# Shares of a first run's events after which the model is trained for the first times, so that
# nearly all events have a prediction.
FIRST_STEPS = (0.02, 0.1)


def training_rows(events: DataFrame) -> DataFrame:
    """Created and updated rows among change events, with what the models learn from them."""
    return cdc.changes_from_table(events).where(
        F.col("operation").isin("c", "u") & F.col("after").isNotNull()).select(
        *COORDINATES, "record_key", "seq_ms", F.col("after.label").alias("label"),
        cdc.change_label().cast("double").alias("class_label"),
        F.col("after.target").cast("double").alias("target"),
        online.features(F.col("after")).alias("features"))


class OnlineTrainer:
    """Trains the models named in ``learn``, and always the feature moments. Step N writes its
    predictions to ``{root}/predictions/batch=N`` and then its version to
    ``{root}/versions/batch=N``; repeating it replaces both."""

    def __init__(self, root: str, learn: Sequence[str] = MODELS):
        self.root = root.rstrip("/")
        self.learn = learn

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    def versions(self, spark: SparkSession) -> list[int]:
        """The numbers of the steps that were completed."""
        return numbered(spark, self.versions_path, "batch")

    def state_before(self, spark: SparkSession, number: int | None = None) -> online.OnlineState:
        """The latest version, or the latest one of the steps before ``number``."""
        stored = [n for n in self.versions(spark) if number is None or n < number]
        if not stored:
            return online.OnlineState()
        row = spark.read.parquet(f"{self.versions_path}/batch={stored[-1]}").first()
        return online.OnlineState.from_json(row["state"])

    def progress(self, spark: SparkSession) -> tuple[int, tuple[int, int]]:
        """The number of the next version, and the mark of the last one."""
        stored = self.versions(spark)
        if not stored:
            return 0, (-1, 0)
        row = spark.read.parquet(f"{self.versions_path}/batch={stored[-1]}").first()
        return stored[-1] + 1, (row["run"], row["step"])

    def step(self, rows: DataFrame, number: int, mark: tuple[int, int]) -> None:
        """Predicts training rows with the latest version and trains the next one on them. ``mark``
        is stored with it: the run and its step that the rows belong to."""
        spark = rows.sparkSession
        state = self.state_before(spark, number)
        rows = rows.persist()
        try:
            if self.learn:
                online.predict(rows.drop("class_label", "target"), state).write.mode(
                    "overwrite").parquet(f"{self.root}/predictions/batch={number}")
            state = online.merge_moments(state, rows)
            if "classifier" in self.learn:
                state = online.train_classifier(state, rows)
            if "regressor" in self.learn:
                state = online.train_regressor(state, rows)
            spark.createDataFrame([(state.to_json(), *mark)], "state string, run long, step long") \
                .coalesce(1).write.mode(
                "overwrite").parquet(f"{self.versions_path}/batch={number}")
            log.info("step %s: model version stored (%s classifier, %s regressor events)",
                     number, state.trained_classifier, state.trained_regressor)
        finally:
            rows.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.step(training_rows(batch), batch_id, (batch_id, 0))


def run_online_training(events: DataFrame, root: str, until_idle: bool = True,
                        learn: Sequence[str] = MODELS):
    """Trains on created and updated rows of a change stream, each record once and each batch in one
    step."""
    return run_batches(events, each_record_once(OnlineTrainer(root, learn), root, COORDINATES),
                       f"{root}/checkpoint", until_idle=until_idle)


def _step_of(rows: DataFrame, first: bool) -> Column:
    """Numbers steps along the sequence time: one a day, and in a first run some short ones before."""
    day = F.floor(F.col("seq_ms") / DAY_MS)
    if not first:
        return day
    early = rows.agg(F.percentile_approx("seq_ms", list(FIRST_STEPS), 10_000)).first()[0] or []
    passed = sum(((F.col("seq_ms") > ms).cast("int") for ms in early), F.lit(0))
    return F.when(passed == 0, F.lit(-1)).otherwise(day * (len(FIRST_STEPS) + 1) + passed)


def train_in_steps(events: DataFrame, root: str, most_steps: int | None = None,
                   learn: Sequence[str] = MODELS) -> None:
    """Trains on the change events that no earlier run on ``root`` took up, in sequence order and in
    steps of a day at most, so that each event is predicted from earlier ones.

    A run first sorts its events into steps and stores which ones it took up. If it stops in between,
    the next run trains on the remaining steps and then takes up what is new, late events included:
    every event counts once, wherever a run stops. ``most_steps`` ends a run early."""
    spark, trainer, seen = events.sparkSession, OnlineTrainer(root, learn), SeenOffsets(root, COORDINATES)
    taken = numbered(spark, seen.ranges.path, "batch")
    number, last = trainer.progress(spark)
    left = most_steps
    for run in ([taken[-1]] if taken else []) + [taken[-1] + 1 if taken else 0]:
        folder = f"{root}/steps/run={run}"
        if run not in taken:
            rows = training_rows(seen.fresh(events, run)).persist()
            try:
                rows.withColumn("_step", _step_of(rows, run == 0).cast("long")).repartition(
                    "_step").write.mode("overwrite").partitionBy("_step").parquet(folder)
                seen.add(rows, run)
            finally:
                rows.unpersist()
        for step in numbered(spark, folder, "_step"):
            if (run, step) > last:
                if left == 0:
                    return
                trainer.step(spark.read.parquet(f"{folder}/_step={step}"), number, (run, step))
                number += 1
                left = None if left is None else left - 1


def run_drift_watch(events: DataFrame, root: str, until_idle: bool = True):
    """Trains the classifier on a change stream in steps. A repeated batch goes on after the last
    step that was completed."""
    return run_batches(events, lambda batch, _: train_in_steps(batch, root, learn=["classifier"]),
                       f"{root}/checkpoint", until_idle=until_idle)


def daily_accuracy(predictions: DataFrame) -> DataFrame:
    """Per day of the sequence time: events with a label of 0, 1 or 2, how many of them had a
    prediction, and the share of right ones among those."""
    right = (F.col("predicted_class") == F.col("label")).cast("int")
    return predictions.where(F.col("label").isin(*online.CLASSES)).groupBy(
        cdc.from_epoch_millis(F.col("seq_ms")).cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count("predicted_class").alias("scored"),
        F.avg(right).alias("accuracy"))


def final_state(spark: SparkSession, root: str) -> online.OnlineState:
    """The latest stored model version of a training run."""
    return OnlineTrainer(root).state_before(spark)


def live_predictions(spark: SparkSession, folder: str, state: online.OnlineState) -> DataFrame:
    """The final snapshot's live rows scored with a model state."""
    live = cdc.latest_change(cdc.changes_from_table(read_records(spark, folder,
                                                                 "change_events")))
    live = live.where(F.col("operation") != "d")
    return online.predict(live.select(
        "record_key", F.col("after.label").alias("label"), F.col("after.target").alias("target"),
        online.features(F.col("after")).alias("features")), state)


def moments_table(spark: SparkSession, state: online.OnlineState) -> DataFrame:
    """The running feature moments of a model state as rows."""
    rows = [(f, int(n), float(m) if n else None, float(m2 / n) if n else None)
            for f, n, m, m2 in zip(state.features, state.n, state.mean, state.m2)]
    return spark.createDataFrame(rows, "feature string, n bigint, mean double, variance double")


def _trained(spark: SparkSession, folder: str, job: str, *learn: str) -> online.OnlineState:
    root = new_job_dir(spark, job)
    run_online_training(landed_files(spark, folder, "change_events"), root, learn=learn)
    return final_state(spark, root)


def cdc_online_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Trains a classifier on the change feed and predicts the class of every live row."""
    state = _trained(spark, folder, "cdc_online_classifier", "classifier")
    return live_predictions(spark, folder, state).select(
        "record_key", "label", "predicted_class", "probability")


def cdc_online_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Trains a regressor on the change feed and predicts the target of every live row."""
    state = _trained(spark, folder, "cdc_online_regressor", "regressor")
    return live_predictions(spark, folder, state).select(
        "record_key", "target", "predicted_target")


def cdc_feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population variance of each feature as stored with the models."""
    state = _trained(spark, folder, "cdc_feature_moments")
    return moments_table(spark, state)


def cdc_online_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Each created or updated row with the prediction of the models trained on the steps before its
    own; the first events have none."""
    root = new_job_dir(spark, "cdc_online_predict")
    train_in_steps(read_table(spark, folder, "change_events"), root)
    return spark.read.parquet(f"{root}/predictions").drop("batch")


def cdc_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How well the classifier predicts each day's change events before it learns from them."""
    root = new_job_dir(spark, "cdc_model_drift")
    run_drift_watch(landed_files(spark, folder, "change_events"), root)
    return daily_accuracy(spark.read.parquet(f"{root}/predictions"))


def cdc_model_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model versions of a training run that stops after three steps and is resumed:
    number of the step, events trained so far and the coefficients."""
    root = new_job_dir(spark, "cdc_model_resume")
    events = read_table(spark, folder, "change_events")
    train_in_steps(events, root, most_steps=3)
    train_in_steps(events, root)
    versions = spark.read.parquet(f"{root}/versions")
    state = F.col("state")
    return versions.select(
        "batch",
        F.get_json_object(state, "$.trained_classifier").cast("long").alias("classifier_events"),
        F.get_json_object(state, "$.trained_regressor").cast("long").alias("regressor_events"),
        F.get_json_object(state, "$.classifier").alias("classifier_coefficients"),
        F.get_json_object(state, "$.regressor").alias("regressor_coefficients"),
    )


# Reference SQL (DuckDB) for the moments above, over views named after the tables.
CDC_FEATURE_MOMENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_events),
t AS (SELECT * FROM e WHERE coalesce(op, 'u') IN ('c', 'u') AND after IS NOT NULL),
m AS (
  SELECT 'age' AS feature, 1 AS k, count(after.age) AS n, avg(after.age) AS mean,
         var_pop(after.age) AS variance FROM t
  UNION ALL SELECT 'income', 2, count(after.income), avg(after.income),
         var_pop(after.income) FROM t
  UNION ALL SELECT 'amount', 3, count(after.amount), avg(after.amount),
         var_pop(after.amount) FROM t
  UNION ALL SELECT 'value', 4, count(after.value), avg(after.value), var_pop(after.value) FROM t
  UNION ALL SELECT 'score', 5, count(after.score), avg(after.score), var_pop(after.score) FROM t)
SELECT feature, n, CASE WHEN n > 0 THEN mean END AS mean,
       CASE WHEN n > 0 THEN variance END AS variance FROM m
"""

CDC_LABELLED_PER_DAY_SQL = """
WITH e AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_events)
SELECT CAST(make_timestamp(coalesce(ts_ms * 1000, epoch_us(msg_ts))) AS DATE) AS day,
       count(*) AS labelled
FROM e WHERE coalesce(op, 'u') IN ('c', 'u') AND after.label IN (0, 1, 2) GROUP BY day
"""
