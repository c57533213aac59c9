"""Aggregates, joins, ranking and top-n over cached or stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import size_in_bytes

# Dimension tables below this many bytes (Spark's own estimate) are broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``{c}_avg``, ``{c}_sum`` and ``{c}_max`` for each column, in column order."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_avg"), F.sum(c).alias(f"{c}_sum"),
                 F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs)


def quick_metrics(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Row count, count of values strictly above ``threshold``, and the mean over all non-NULL
    values, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(column) > threshold).alias("above"),
        F.avg(column).alias("mean_value"),
    )


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key (NULL is a key of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def collect_sorted(df: DataFrame, key: str, value: str, count_name: str = "payments",
                   list_name: str = "amounts") -> DataFrame:
    """Per key, the record count and the ascending list of non-NULL values.

    The list of one key is built in one task: use it for keys whose groups fit a task."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sort_array(F.collect_list(value)).alias(list_name),
    )


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Joins a fact table to a dimension table. The dimension is broadcast when its estimated
    size is known and below ``limit``; otherwise Spark shuffles both sides on the key."""
    size = size_in_bytes(dim)
    side = F.broadcast(dim) if size is not None and size <= limit else dim
    return facts.join(side, on, how)


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position"
          ) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position. Each task keeps only its
    own first ``n`` rows before the final merge."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
                   ) -> DataFrame:
    """The row last in ``order`` for each key, all columns kept (partial aggregation, so a hot
    key is reduced before the shuffle)."""
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns)


def run_sql(spark, query: str, views: dict[str, DataFrame]) -> DataFrame:
    """Registers each DataFrame as a temporary view under its name and runs user-written SQL
    over them; Catalyst plans it like any DataFrame query (filters reach the scans)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
