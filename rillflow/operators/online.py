"""Online linear models trained per micro-batch of a change feed.

State is small and versioned: running feature moments (count, mean, sum of squared deviations,
merged batch by batch with the pairwise formula of Chan, Golub and LeVeque), a one-vs-rest
logistic classifier over classes 0, 1, 2 and a squared-loss regressor, each with the curvature
accumulated from earlier batches.

Each micro-batch is one regularised Newton problem: the batch's own loss plus a quadratic pull
toward the previous coefficients weighted by the accumulated curvature (a Laplace approximation
of all earlier batches). Each task adds up the gradients and Hessians of its rows; the driver only
adds those sums and solves systems of (features + 1) unknowns. Features are
standardised with the running moments, and a missing feature takes the running mean.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("age", "income", "amount", "value", "score")
CLASSES = (0, 1, 2)
L2 = 1e-4
# Keeps the classifier finite while its few events can be told apart without error.
PENALTY = 0.1
NEWTON_STEPS = 8
# Newton steps double the exact digits each time, so after a change this small the next is noise.
SMALLEST_STEP = 1e-6
LARGEST_STEP = 3.0


@dataclass
class OnlineState:
    """Everything needed to continue training: moments and both models."""
    features: tuple = FEATURES
    n: list = field(default_factory=lambda: [0] * len(FEATURES))
    mean: list = field(default_factory=lambda: [0.0] * len(FEATURES))
    m2: list = field(default_factory=lambda: [0.0] * len(FEATURES))
    classifier: list | None = None      # [class][1 + features]
    classifier_info: list | None = None  # [class][d][d]
    regressor: list | None = None        # [1 + features]
    regressor_info: list | None = None   # [d][d]
    trained_classifier: int = 0
    trained_regressor: int = 0

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "OnlineState":
        d = json.loads(text)
        d["features"] = tuple(d["features"])
        return OnlineState(**d)

    @property
    def dim(self) -> int:
        return len(self.features) + 1

    def std(self) -> list[float]:
        return [math.sqrt(m2 / n) if n else 0.0 for n, m2 in zip(self.n, self.m2)]


def merge_moments(state: OnlineState, batch: DataFrame) -> OnlineState:
    """Adds a batch's feature values to the running moments (NULLs are skipped)."""
    aggs = []
    for i in range(len(state.features)):
        v = F.col("features")[i]
        aggs += [F.count(v), F.avg(v), F.var_pop(v)]
    row = batch.agg(*aggs).first()
    n, mean, m2 = list(state.n), list(state.mean), list(state.m2)
    for i in range(len(state.features)):
        nb, mb, vb = row[3 * i], row[3 * i + 1], row[3 * i + 2]
        if not nb:
            continue
        m2b = (vb or 0.0) * nb
        na = n[i]
        tot = na + nb
        delta = mb - mean[i]
        mean[i] = mean[i] + delta * nb / tot
        m2[i] = m2[i] + m2b + delta * delta * na * nb / tot
        n[i] = tot
    out = OnlineState(**{**state.__dict__})
    out.n, out.mean, out.m2 = n, mean, m2
    return out


def features(image: Column) -> Column:
    """The features of a row image as an array, in the models' order."""
    return F.array(*[image[f].cast("double") for f in FEATURES])


def _standardiser(state: OnlineState) -> Callable[[pa.Array], np.ndarray]:
    """Turns feature arrays into rows [1, z_1, ..., z_k]: each feature standardised by the running
    moments, a missing value taking the running mean (so 0)."""
    mean, std = np.array(state.mean), np.array(state.std())
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    def rows(values: pa.Array) -> np.ndarray:
        raw = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(mean))
        return np.hstack([np.ones((len(values), 1)), np.nan_to_num((raw - mean) * scale)])

    return rows


def _sums(state: OnlineState, rows: DataFrame, column: str, size: int,
          part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Adds up ``part(x, y)`` over all rows, ``x`` being the standardised features and ``y`` the
    ``column``. Each task returns one array of ``size`` numbers."""
    standardised = _standardiser(state)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(standardised(batch.column(0)),
                              batch.column(1).to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    found = rows.select("features", column).mapInArrow(add_up, "sums array<double>").collect()
    return np.sum([r.sums for r in found], axis=0) if found else np.zeros(size)


def train_classifier(state: OnlineState, rows: DataFrame, steps: int = NEWTON_STEPS) -> OnlineState:
    """One-vs-rest logistic regression of ``class_label`` (0, 1, 2) on ``features``, pulled toward the
    previous coefficients by the accumulated curvature. Each Newton step is one pass over
    the rows for all three classes."""
    d, k = state.dim, len(CLASSES)
    w = np.array(state.classifier) if state.classifier else np.zeros((k, d))
    before, known = w, (np.array(state.classifier_info) if state.classifier_info
                        else np.zeros((k, d, d)))
    penalty = PENALTY * np.eye(d)
    classes = np.array(CLASSES)
    for _ in range(steps):
        def slopes(x: np.ndarray, y: np.ndarray, w: np.ndarray = w) -> np.ndarray:
            p = 1 / (1 + np.exp(-np.clip(x @ w.T, -30, 30)))
            curve = np.einsum("nk,ni,nj->kij", p * (1 - p), x, x)
            slope = (p - (y[:, None] == classes)).T @ x
            return np.concatenate([curve.ravel(), slope.ravel(), [len(x)]])

        sums = _sums(state, rows, "class_label", k * d * d + k * d + 1, slopes)
        if not sums[-1]:
            return state
        curve, slope = sums[:k * d * d].reshape(k, d, d), sums[k * d * d:-1].reshape(k, d)
        step = np.stack([np.linalg.solve(curve[i] + known[i] + penalty, slope[i] + known[i] @ (
            w[i] - before[i]) + penalty @ w[i]) for i in range(k)])
        w = w - np.clip(step, -LARGEST_STEP, LARGEST_STEP)
        if np.abs(step).max() < SMALLEST_STEP:
            break
    return replace(state, classifier=w.tolist(), classifier_info=(known + curve).tolist(),
                   trained_classifier=state.trained_classifier + int(sums[-1]))


def train_regressor(state: OnlineState, rows: DataFrame) -> OnlineState:
    """Squared-loss linear regression of ``target``, where there is one, on ``features``, pulled toward
    the previous coefficients by the accumulated X^T X: with fixed scaling this equals ridge
    regression on all events so far."""
    d = state.dim

    def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([(x.T @ x).ravel(), x.T @ y, [len(x)]])

    sums = _sums(state, rows.where("target IS NOT NULL"), "target", d * d + d + 1, products)
    if not sums[-1]:
        return state
    squares, right = sums[:d * d].reshape(d, d), sums[d * d:-1]
    before = np.array(state.regressor) if state.regressor else np.zeros(d)
    known = np.array(state.regressor_info) if state.regressor_info else np.zeros((d, d))
    w = np.linalg.solve(known + squares + L2 * np.eye(d), known @ before + right)
    return replace(state, regressor=w.tolist(), regressor_info=(known + squares).tolist(),
                   trained_regressor=state.trained_regressor + int(sums[-1]))


def predict(rows: DataFrame, state: OnlineState) -> DataFrame:
    """Replaces ``features`` by ``predicted_class`` (the lowest of equally likely ones), its
    ``probability`` among the three classes, and ``predicted_target``. A model without training
    predicts NULL."""
    standardised, kept = _standardiser(state), [c for c in rows.columns if c != "features"]
    classifier, regressor = (None if w is None else np.array(w)
                             for w in (state.classifier, state.regressor))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = standardised(batch.column(len(kept)))
            best = [pa.nulls(len(x), pa.int32()), pa.nulls(len(x), pa.float64())]
            target = pa.nulls(len(x), pa.float64())
            if classifier is not None:
                # Limits keep a young model from being so sure that all three round to 0.
                p = 1 / (1 + np.exp(-np.clip(x @ classifier.T, -30, 30)))
                p /= p.sum(axis=1, keepdims=True)
                best = [pa.array(p.argmax(axis=1).astype(np.int32)), pa.array(p.max(axis=1))]
            if regressor is not None:
                target = pa.array(x @ regressor)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *best, target],
                [*kept, "predicted_class", "probability", "predicted_target"])

    schema = rows.select(*kept).schema.add("predicted_class", "integer").add(
        "probability", "double").add("predicted_target", "double")
    return rows.select(*kept, "features").mapInArrow(run, schema)
