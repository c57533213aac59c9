"""Batch models on Spark MLlib: key-hash splits, k-means, linear and logistic regression and
random forests, returning plain columns (no vector columns) so results can be written anywhere.

Every fit is a distributed MLlib job; only model-sized results (coefficients, centres) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (IndexToString, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
FOREST_TREES = 100
FOREST_DEPTH = 5
_UNIT = 1 << 53


def hash_fraction(key: Sequence[Column], seed: int = SEED) -> Column:
    """A number in [0, 1) that depends only on the key and the seed, so a split does not change
    with partitioning, ordering or re-runs."""
    h = F.xxhash64(F.lit(seed), *key)
    return F.pmod(h, F.lit(_UNIT)).cast("double") / float(_UNIT)


def split_by_key(df: DataFrame, key: Sequence[Column], weights=(0.8, 0.2),
                 labels=("train", "test"), seed: int = SEED, name: str = "split") -> DataFrame:
    """Adds ``name`` with one label per row, chosen by the key's hash in proportion to
    ``weights``; rows with the same key always fall on the same side."""
    total = float(sum(weights))
    u = hash_fraction(key, seed)
    expr = None
    edge = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        edge += w / total
        expr = F.when(u < edge, label) if expr is None else expr.when(u < edge, label)
    expr = expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])
    return df.withColumn(name, expr)


def kmeans_clusters(df: DataFrame, features: Sequence[str], k: int = 3, seed: int = SEED,
                    max_iter: int = 300) -> tuple[DataFrame, PipelineModel]:
    """Scales each feature by its sample deviation (not centred) and fits k-means; adds
    ``cluster`` and the scaled features ``{f}_scaled``. Runs until assignments stop changing
    (``tol`` 0), so each centre is the mean of its members."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="cluster",
                maxIter=max_iter, tol=0.0)
    model = Pipeline(stages=[assembler, scaler, km]).fit(df)
    out = model.transform(df)
    arr = vector_to_array("_scaled")
    out = out.withColumns({f"{f}_scaled": arr[i] for i, f in enumerate(features)})
    return out.drop("_raw", "_scaled").withColumn("cluster", F.col("cluster").cast("int")), model


def cluster_centres(assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per cluster: size and the mean of its members' scaled features."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(f"{f}_scaled").alias(f"center_{f}") for f in features])


def linear_fit(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Unregularised least squares with an intercept (normal equations); coefficients and
    training RMSE and R²."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x")
    lr = LinearRegression(featuresCol="_x", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                          solver="normal", fitIntercept=True, standardization=False)
    model = lr.fit(assembler.transform(df))
    s = model.summary
    return {"rows_used": s.numInstances, "coefficients": list(model.coefficients),
            "intercept": model.intercept, "rmse": s.rootMeanSquaredError, "r2": s.r2,
            "model": model}


def _top_probability(prob_col: str = "probability") -> Column:
    return F.array_max(vector_to_array(prob_col))


def forest_classifier(train: DataFrame, features: Sequence[str], label: str,
                      trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
                      seed: int = SEED, class_weights: dict[str, float] | None = None,
                      max_bins: int = 256, feature_subset: str = "all") -> PipelineModel:
    """A random forest over string labels: labels indexed by frequency, predictions mapped back
    to label text. ``class_weights`` up-weights rare labels (others weigh 1); finer bins let
    shallow trees place thresholds on continuous measures precisely. Rows with a NULL feature
    are skipped by the caller."""
    indexer = StringIndexer(inputCol=label, outputCol="_y", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")
    weight = F.lit(1.0)
    for value, w in (class_weights or {}).items():
        weight = F.when(F.col(label) == value, F.lit(float(w))).otherwise(weight)
    train = train.withColumn("_w", weight)
    rf = RandomForestClassifier(featuresCol="_x", labelCol="_y", numTrees=trees, maxDepth=depth,
                                seed=seed, predictionCol="_pred", probabilityCol="_prob",
                                rawPredictionCol="_raw", weightCol="_w", maxBins=max_bins,
                                featureSubsetStrategy=feature_subset)
    fitted = Pipeline(stages=[indexer, assembler, rf]).fit(train)
    back = IndexToString(inputCol="_pred", outputCol="_predicted_label",
                         labels=fitted.stages[0].labels)
    return PipelineModel(stages=[fitted.stages[1], fitted.stages[2], back])


def score_classifier(model: PipelineModel, df: DataFrame, features: Sequence[str],
                     name: str = "predicted", confidence: str = "confidence") -> DataFrame:
    """Adds the predicted label and its probability; NULL for rows with a NULL feature."""
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull()
    scored = model.transform(df)
    return scored.withColumns({
        name: F.when(ok, F.col("_predicted_label")),
        confidence: F.when(ok, _top_probability("_prob")),
    }).drop("_x", "_pred", "_prob", "_raw", "_predicted_label")


def forest_regressor(train: DataFrame, features: Sequence[str], label: str,
                     trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
                     seed: int = SEED) -> PipelineModel:
    """A random forest regressor that considers every feature at each split."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")
    rf = RandomForestRegressor(featuresCol="_x", labelCol=label, numTrees=trees,
                               maxDepth=depth, seed=seed, featureSubsetStrategy="all",
                               predictionCol="_pred")
    return Pipeline(stages=[assembler, rf]).fit(train)


def score_regressor(model: PipelineModel, df: DataFrame, features: Sequence[str],
                    name: str) -> DataFrame:
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull()
    return model.transform(df).withColumn(name, F.when(ok, F.col("_pred"))).drop("_x", "_pred")


def logistic_with_categories(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                             label: str, reg: float = 1e-4) -> PipelineModel:
    """Binary logistic regression on numeric columns and one-hot encoded categories (unseen
    categories get an all-zero encoding)."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep")
                for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in categorical],
                            outputCols=[f"_{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, *[f"_{c}_vec" for c in categorical]],
                                outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol=label, regParam=reg, maxIter=200,
                            probabilityCol="_prob", predictionCol="_pred",
                            rawPredictionCol="_raw")
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)


def positive_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    out = model.transform(df)
    return out.withColumn(name, vector_to_array("_prob")[1]).drop(
        "_x", "_prob", "_pred", "_raw", *[c for c in out.columns if c.endswith(("_idx", "_vec"))
                                          and c.startswith("_")])
