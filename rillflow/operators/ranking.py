"""Ranking within groups that may be hot (a category or department holding a large share of
all rows).

``Window.partitionBy(group).orderBy(...)`` ranks a whole group in one task. These operators
instead take dense positions from :func:`rillflow.operators.rolling.add_positions`, which splits a
group into value ranges and adds running offsets, so every task sees a bounded slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.rolling import HOT_ROWS, add_positions
from rillflow.session import new_job_dir


def _desc_range_value(value: Column) -> Column:
    """A number that grows along ``value`` descending, NaN first as the largest, NULLs last."""
    v = value.cast("double")
    return F.when(v.isNull(), F.lit(float("inf"))).when(
        F.isnan(v), F.lit(float("-inf"))).otherwise(-v)


def row_number_and_rank_desc(df: DataFrame, group: Sequence[str], value: str,
                             tiebreak: Sequence[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Adds ``row_num`` (order: ``value`` descending, NULLs last, then ``tiebreak`` ascending)
    and ``rank`` (1 + rows of the group with a strictly larger value; NULL values share the
    rank after all non-NULL ones)."""
    group = list(group)
    order = [F.col(value).desc_nulls_last(), *[F.col(t).asc() for t in tiebreak]]
    positioned = add_positions(df, order, group, range_value=_desc_range_value(F.col(value)),
                               pos_col="_pos", hot_rows=hot_rows,
                               rank_by=F.col(value).desc_nulls_last())
    return positioned.withColumn("row_num", (F.col("_pos") + 1).cast("int")).drop("_pos")


def dense_rank_desc(df: DataFrame, group: Sequence[str], value: Column, name: str,
                    hot_rows: int = HOT_ROWS) -> DataFrame:
    """Adds ``name`` = 1 + number of distinct larger non-NULL values in the group; rows whose
    value is NULL get NULL."""
    group = list(group)
    staged = df.withColumn("_v", value)
    distinct = staged.where(F.col("_v").isNotNull()).select(*group, "_v").distinct()
    positioned = add_positions(distinct, [F.col("_v").desc()], group,
                               range_value=-F.col("_v").cast("double"), pos_col="_pos",
                               hot_rows=hot_rows)
    ranks = positioned.select(*group, "_v", (F.col("_pos") + 1).cast("int").alias(name))
    cols = [*group, "_v"]
    r = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in cols], name)
    cond = [staged[c].eqNullSafe(r[f"_r_{c}"]) for c in group] + [staged["_v"] == r["_r__v"]]
    joined = staged.join(r, cond, "left")
    return joined.drop(*[f"_r_{c}" for c in cols]).drop("_v")


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: the rows numbered from 0 along ``order``, which must tell all rows apart.

    Spark sorts the rows in ranges, each in a task of its own, and writes them with their place in
    their range. Only the sizes of the ranges are added up outside, so nothing is sorted whole."""
    spark = df.sparkSession
    path = f"{new_job_dir(spark, 'numbered')}/rows"
    df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    # The upper bits of the id are the number of the range, the lower ones the place in it.
    sizes = sorted(tuple(r) for r in rows.groupBy(
        F.shiftright("_id", 33).alias("range")).count().collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    before = spark.createDataFrame([(r, s) for (r, _), s in zip(sizes, starts)],
                                   "_range long, _start long")
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(before), F.shiftright("_id", 33) == F.col("_range")).select(
        *df.columns, (F.col("_start") + place).cast("int").alias(name))
