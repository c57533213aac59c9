"""Profiling: table shape, per-column statistics, duplicate counts and type validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.numbers import parse_number


def shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count`` (top-level columns)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row with the SQL NULL count of every column (NaN is not NULL)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``present``, ``nulls``, ``nans``, and for numeric columns ``mean``,
    ``stddev`` (sample), ``min_value`` and ``max_value`` over present values.

    All statistics come from a single aggregate; ``stack`` turns its one wide row into rows."""
    aggs = []
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        floating = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        numeric = isinstance(f.dataType, T.NumericType)
        nan = F.isnan(c) if floating else F.lit(False)
        val = F.when(c.isNotNull() & ~nan, c.cast("double"))
        aggs += [
            F.count(val if numeric else c).alias(f"p{i}"),
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(c.isNotNull() & nan).alias(f"x{i}"),
            (F.avg(val) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(val) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            (F.min(val) if numeric else F.lit(None).cast("double")).alias(f"lo{i}"),
            (F.max(val) if numeric else F.lit(None).cast("double")).alias(f"hi{i}"),
        ]
        name = f.name.replace("'", "\\'")
        entries.append(f"'{name}', p{i}, n{i}, x{i}, m{i}, s{i}, lo{i}, hi{i}")
    wide = df.agg(*aggs)
    stacked = wide.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) "
        "AS (column_name, present, nulls, nans, mean, stddev, min_value, max_value)"
    )
    return stacked


def dedup_report(df: DataFrame) -> DataFrame:
    """One row: ``rows_in``, ``rows_removed`` and ``rows_left`` after removing exact repeats."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.sum("_c").alias("rows_in"), F.count(F.lit(1)).alias("rows_left")
    ).select(
        F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
        (F.coalesce("rows_in", F.lit(0)) - F.col("rows_left")).cast("long").alias("rows_removed"),
        F.col("rows_left").cast("long"),
    )


def type_errors(df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Per declared column: ``checked`` non-NULL fields (empty text included) and ``failures``
    among them that do not convert to the declared type."""
    aggs = []
    entries = []
    for i, (c, t) in enumerate(declared.items()):
        text = F.col(c).cast("string")
        converted = parse_number(text, t)
        aggs += [F.count(text).alias(f"c{i}"),
                 F.count_if(text.isNotNull() & converted.isNull()).alias(f"f{i}")]
        entries.append(f"'{c}', '{t.upper()}', c{i}, f{i}")
    return df.agg(*aggs).selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) "
        "AS (column_name, target_type, checked, failures)"
    )
