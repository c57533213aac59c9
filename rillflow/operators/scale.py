"""Column scalers: standard, unit variance, min-max and robust.

Each returns one double column ``{c}_scaled`` per input column (a vector column could not be
written to CSV). Statistics are over non-NULL, non-NaN values; NULL or NaN input gives NULL.
Statistics come from one aggregate whose one-row result is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.operators import quantiles
from rillflow.operators.clean import usable_value


def _with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(stats))


def standard(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - mean) / sample std; a column with std 0 scales every present value to 0."""
    stats = df.agg(*[F.avg(usable_value(df, c)).alias(f"_m_{c}") for c in columns],
                   *[F.stddev_samp(usable_value(df, c)).alias(f"_s_{c}") for c in columns])
    j = _with_stats(df, stats)
    out = {}
    for c in columns:
        x = usable_value(df, c).cast("double")
        m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        out[f"{c}_scaled"] = F.when(x.isNull(), None).when(s == 0, 0.0).otherwise((x - m) / s)
    return j.withColumns(out).select(*df.columns, *out.keys())


def unit_variance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """x / sample std, not centred; a column with std 0 scales to 0."""
    stats = df.agg(*[F.stddev_samp(usable_value(df, c)).alias(f"_s_{c}") for c in columns])
    j = _with_stats(df, stats)
    out = {}
    for c in columns:
        x = usable_value(df, c).cast("double")
        s = F.col(f"_s_{c}")
        out[f"{c}_scaled"] = F.when(x.isNull(), None).when(s == 0, 0.0).otherwise(x / s)
    return j.withColumns(out).select(*df.columns, *out.keys())


def minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min); when max equals min every present value scales to 0.5."""
    stats = df.agg(*[F.min(usable_value(df, c)).alias(f"_lo_{c}") for c in columns],
                   *[F.max(usable_value(df, c)).alias(f"_hi_{c}") for c in columns])
    j = _with_stats(df, stats)
    out = {}
    for c in columns:
        x = usable_value(df, c).cast("double")
        lo, hi = F.col(f"_lo_{c}").cast("double"), F.col(f"_hi_{c}").cast("double")
        out[f"{c}_scaled"] = (F.when(x.isNull(), None).when(hi == lo, 0.5)
                              .otherwise((x - lo) / (hi - lo)))
    return j.withColumns(out).select(*df.columns, *out.keys())


def robust(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - median) / (q3 - q1) with exact interpolated quartiles; when q3 equals q1 every
    present value scales to 0."""
    spark = df.sparkSession
    qs = quantiles.exact_quantiles_of(df, columns, [0.25, 0.5, 0.75])
    row = []
    fields = []
    for c in columns:
        q1, q2, q3 = qs[c]
        row += [q1, q2, q3]
        fields += [T.StructField(f"_q1_{c}", T.DoubleType()),
                   T.StructField(f"_q2_{c}", T.DoubleType()),
                   T.StructField(f"_q3_{c}", T.DoubleType())]
    stats = spark.createDataFrame([tuple(row)], T.StructType(fields))
    j = _with_stats(df, stats)
    out = {}
    for c in columns:
        x = usable_value(df, c).cast("double")
        q1, q2, q3 = F.col(f"_q1_{c}"), F.col(f"_q2_{c}"), F.col(f"_q3_{c}")
        out[f"{c}_scaled"] = (F.when(x.isNull(), None).when(q3 == q1, 0.0)
                              .otherwise((x - q2) / (q3 - q1)))
    return j.withColumns(out).select(*df.columns, *out.keys())
