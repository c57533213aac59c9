"""Exact quantiles and modes without gathering a column into one task.

``percentile`` and ``mode`` keep every distinct value of a group in one task's memory. Here the
column is first reduced to (value, count) pairs, those pairs get cumulative ranks through range
buckets (as for rolling positions), and only the handful of values at the wanted ranks reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import shuffle_partitions


def usable(df: DataFrame, column: str):
    """Values that are neither NULL nor NaN."""
    c = F.col(column)
    dt = df.schema[column].dataType.typeName()
    if dt in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles of the non-NULL, non-NaN values of ``column`` by linear interpolation between
    order statistics (position ``p * (n - 1)`` counted from 0). ``None`` when there is no value."""
    return exact_quantiles_of(df, [column], probs)[column]


def exact_quantiles_of(df: DataFrame, columns: Sequence[str], probs: Sequence[float]
                       ) -> dict[str, list[float | None]]:
    """:func:`exact_quantiles` for several columns with two Spark jobs in all: one aggregate for
    the counts and range cut points of every column, one for the values at the wanted ranks."""
    spark = df.sparkSession
    n_buckets = max(2 * shuffle_partitions(spark), 16)
    cut_probs = [i / n_buckets for i in range(1, n_buckets)]
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(usable(df, c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, cut_probs, 10000).alias(f"q{i}")]
    stats = df.agg(*aggs).first()
    wanted_by_col = {}
    parts = []
    for i, c in enumerate(columns):
        n = stats[f"n{i}"]
        if not n:
            continue
        wanted = sorted({r for p in probs
                         for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
        wanted_by_col[c] = (n, wanted)
        cuts = sorted({float(x) for x in (stats[f"q{i}"] or []) if math.isfinite(float(x))})
        splits = [float("-inf")] + cuts + [float("inf")]
        if len(splits) < 3:
            splits = [float("-inf"), 0.0, float("inf")]
        counts = (df.where(usable(df, c)).select(F.col(c).cast("double").alias("v"))
                  .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
        b = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(counts)
        totals = b.groupBy("b").agg(F.sum("c").alias("bc"))
        starts = totals.select("b", F.coalesce(
            F.sum("bc").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("start"))
        within = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = (b.join(F.broadcast(starts), "b")
                  .withColumn("hi", F.col("start") + F.sum("c").over(within))
                  .withColumn("lo", F.col("hi") - F.col("c")))
        hits = ranked.where(F.exists(F.array(*[F.lit(r) for r in wanted]),
                                     lambda r: (r >= F.col("lo")) & (r < F.col("hi"))))
        parts.append(hits.select(F.lit(c).alias("col"), "v", "lo", "hi"))
    rows = []
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        rows = union.collect()

    out = {}
    for c in columns:
        if c not in wanted_by_col:
            out[c] = [None for _ in probs]
            continue
        n, _ = wanted_by_col[c]
        mine = [r for r in rows if r["col"] == c]

        def at(rank: int) -> float:
            for h in mine:
                if h["lo"] <= rank < h["hi"]:
                    return h["v"]
            raise RuntimeError("rank not found")

        vals = []
        for p in probs:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, z = at(lo), at(hi)
            vals.append(a + (z - a) * (pos - lo))
        out[c] = vals
    return out


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, column, [0.5])[0]


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """One row, one column named ``column``: the most frequent non-NULL (non-NaN) value; among
    equally frequent values the smallest (text by code point). NULL when there is none."""
    counted = df.where(usable(df, column)).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    return counted.agg(
        F.min_by(F.col(column), F.struct((-F.col("_c")).alias("c"), F.col(column).alias("v")))
        .alias(column)
    )
