"""Count-based rolling windows: statistics over a record and the records before it.

A window of size ``n`` holds the current record plus up to ``n - 1`` earlier records of the same
key (or of the whole input when no key is given), in an explicit arrival order. Records whose
measure is NULL take no place in any window.

``Window.orderBy`` without a partition key sends every row to one task, and a hot key (one
sensor, user or service with a third of all rows) does the same for its partition. Both are
avoided here:

1. Positions. One grouped count finds the hot keys (more than ``HOT_ROWS`` rows). Other keys
   are numbered with a plain ``row_number`` per key. For hot keys (or the whole input when
   there is no key) the leading order column is cut into ranges at approximate quantiles (the
   only driver-side data is the list of cut points, bounded by the range count); rows are
   counted per (key, range), a running total of those counts gives each range's first
   position, and a ``row_number`` inside (key, range) adds the offset. The result is a dense
   0-based position per key, computed by many tasks even for a single key.
2. Blocks. Positions are cut into blocks of ``block`` rows; the last ``n - 1`` rows of each block
   are also sent to the next block, the window runs per (key, block) and the copies are
   dropped. Every task holds at most ``block + n - 1`` rows of one key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions import times
from rillflow.session import input_bytes, shuffle_partitions

DEFAULT_SIZE = 50
DEFAULT_BLOCK = 4096
# A key with more rows than this is split into ranges; smaller keys are numbered whole.
HOT_ROWS = 1_000_000
# Each range aims at about this many input bytes.
BYTES_PER_RANGE = 64 * 1024 * 1024
# Hot keys are broadcast to tag their rows when there are at most this many, and range offsets
# when there are at most BROADCAST_STARTS of them.
BROADCAST_KEYS = 100_000
BROADCAST_STARTS = 2_000_000

ALL_STATS = ("count", "mean", "std", "sum", "min", "max", "median")


def order_number(df: DataFrame, name: str) -> Column:
    """A monotone numeric image of an order column, used only to cut it into ranges."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, T.TimestampNTZType):
        return times.epoch_micros(c).cast("double")
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("double")
    return c.cast("double")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str],
                    how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other (NULL is one key); keeps left's columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def add_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
    range_value: Column | None = None,
    pos_col: str = "_pos",
    ranges: int | None = None,
    running: dict[str, Column] | None = None,
    hot_rows: int = HOT_ROWS,
    rank_by: Column | None = None,
) -> DataFrame:
    """Adds a dense 0-based position per key, following ``order`` (which must be a total order).
    With ``rank_by``, the leading order item that ``range_value`` follows, also adds ``rank``:
    equal values share a range, so their rank in it plus its start is the rank in the key.

    A key with at most ``hot_rows`` rows is numbered by a plain ``row_number`` over that key,
    which fits one task. A hotter key (and the whole input when there is no key) is cut into
    ranges of ``range_value`` - a number that never decreases along ``order``, by default the
    first order column - at approximate quantiles; each range is numbered in its own task and
    offset by the counts of the ranges before it. ``running`` maps output names to 0/1
    expressions whose running totals (this row included) are added in the same pass.
    """
    running = running or {}
    spark = df.sparkSession
    keys = list(keys)
    if range_value is None:
        first = order[0]
        if not isinstance(first, str):
            raise ValueError("give range_value when the first order item is an expression")
        range_value = order_number(df, first)
    flags = {f"_f_{name}": expr.cast("long") for name, expr in running.items()}
    staged = df.withColumn("_rv", F.coalesce(range_value, F.lit(float("-inf"))))
    if flags:
        staged = staged.withColumns(flags)

    if keys:
        sizes = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_kn"))
        hot = sizes.where(F.col("_kn") > hot_rows).select(*keys)
        found = hot.limit(BROADCAST_KEYS + 1).collect()
        if not found:
            return _plain_positions(staged, order, keys, pos_col, running, flags, rank_by)
        few = len(found) <= BROADCAST_KEYS
        if few:
            # As plain rows, the hot keys are not counted again by each job that needs them.
            hot = F.broadcast(spark.createDataFrame(found, hot.schema))
        # A semi join lets Spark drop other keys before it shuffles the rows.
        hot_rows_df = _null_safe_join(staged, hot, keys, how="left_semi")
        tagged = hot.withColumn("_hot", F.lit(True))
        staged = _null_safe_join(staged, F.broadcast(tagged) if few else tagged, keys,
                                 how="left").withColumn(
            "_hot", F.coalesce(F.col("_hot"), F.lit(False)))
    else:
        staged = staged.withColumn("_hot", F.lit(True))
        hot_rows_df = staged

    n = ranges or range_count(df)
    probs = [i / n for i in range(1, n)]
    row = hot_rows_df.select(F.percentile_approx("_rv", probs, max(10_000, 4 * n)).alias("q")).first()
    cuts = sorted({float(x) for x in (row["q"] or [])
                   if x is not None and math.isfinite(float(x))})
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    staged = Bucketizer(
        splits=splits, inputCol="_rv", outputCol="_bkt", handleInvalid="keep"
    ).transform(staged).drop("_rv")
    # Ranges split hot keys only; every other key stays whole in range 0.
    staged = staged.withColumn("_rng", F.when(F.col("_hot"), F.col("_bkt")).otherwise(0.0)) \
        .drop("_bkt")

    counts = staged.where(F.col("_hot")).groupBy(*keys, "_rng").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f"_n{f}") for f in flags])
    before = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *keys, "_rng", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        *[F.coalesce(F.sum(f"_n{f}").over(before), F.lit(0)).alias(f"_s{f}") for f in flags],
    )
    # One row per (hot key, range); broadcast when that count is known to be small.
    small = not keys or (few and len(found) * n <= BROADCAST_STARTS)
    joined = _null_safe_join(staged, F.broadcast(starts) if small else starts,
                             [*keys, "_rng"], how="left")
    out = _number(joined, order, [*keys, "_rng"], pos_col, running, flags,
                  start=F.coalesce(F.col("_start"), F.lit(0)),
                  flag_starts={f: F.coalesce(F.col(f"_s{f}"), F.lit(0)) for f in flags},
                  rank_by=rank_by)
    return out.drop("_start", "_rng", "_hot", *[f"_s{f}" for f in flags])


def range_count(df: DataFrame) -> int:
    """How many ranges to cut the order into: at least twice the shuffle partitions, and
    enough that a range holds about ``BYTES_PER_RANGE`` of the input files."""
    floor = max(2 * shuffle_partitions(df.sparkSession), 16)
    size = input_bytes(df)
    by_size = (size // BYTES_PER_RANGE + 1) if size else 0
    return int(max(floor, by_size))


def _number(df: DataFrame, order, partition: list[str], pos_col: str, running: dict,
            flags: dict, start: Column, flag_starts: dict,
            rank_by: Column | None = None) -> DataFrame:
    within = Window.partitionBy(*partition).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn(pos_col, (start + F.row_number().over(within) - 1).cast("long"))
    if rank_by is not None:
        ranked = Window.partitionBy(*partition).orderBy(rank_by)
        out = out.withColumn("rank", (start + F.rank().over(ranked)).cast("int"))
    for name in running:
        f = f"_f_{name}"
        out = out.withColumn(name, (flag_starts[f] + F.sum(f).over(upto)).cast("long"))
    return out.drop(*flags)


def _plain_positions(staged: DataFrame, order, keys: list[str], pos_col: str, running: dict,
                     flags: dict, rank_by: Column | None) -> DataFrame:
    """Positions when no key is hot: one ``row_number`` per key."""
    out = _number(staged.drop("_rv"), order, keys, pos_col, running, flags, F.lit(0),
                  {f: F.lit(0) for f in flags}, rank_by)
    return out


def neighbour(positioned: DataFrame, keys: Sequence[str], pos: str, columns: Sequence[str],
              shift: int, suffix: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``{c}{suffix}`` from the row ``shift`` positions away (+1 next, -1 previous) within
    the same key, NULL at the ends. Positions are cut into blocks; the one boundary row a block
    needs from its neighbour is copied in, so the lead or lag runs per (key, block) without a
    self-join and without a whole key in one task."""
    if shift not in (1, -1):
        raise ValueError("shift must be 1 or -1")
    own = F.floor(F.col(pos) / block)
    edge = (F.col(pos) % block) == (0 if shift == 1 else block - 1)
    other = own - 1 if shift == 1 else own + 1
    spread = positioned.withColumn("_own", own).withColumn(
        "_blk", F.explode(F.when(edge, F.array(own, other)).otherwise(F.array(own))))
    w = Window.partitionBy(*keys, "_blk").orderBy(pos)
    fn = F.lead if shift == 1 else F.lag
    out = spread.withColumns({f"{c}{suffix}": fn(c, 1).over(w) for c in columns})
    return out.where(F.col("_blk") == F.col("_own")).drop("_blk", "_own")


def rolling_stats(
    df: DataFrame,
    value: str,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
    size: int = DEFAULT_SIZE,
    stats: Sequence[str] = ("count", "mean", "std"),
    range_value: Column | None = None,
    block: int = DEFAULT_BLOCK,
    positions: str | None = None,
    ranges: int | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Adds ``window_count``, ``rolling_mean``, ``rolling_std`` (population form), ``rolling_sum``,
    ``rolling_min``, ``rolling_max`` and ``rolling_median`` (those named in ``stats``) over the
    last ``size`` records of each key with a non-NULL ``value``. Rows with a NULL value are
    dropped: they take no place and get no statistics.

    When ``positions`` names an existing dense position column, step 1 is skipped.
    """
    unknown = set(stats) - set(ALL_STATS)
    if unknown:
        raise ValueError(f"unknown rolling statistics: {sorted(unknown)}")
    if block < size - 1:
        raise ValueError("block must hold at least size - 1 rows")
    keys = list(keys)
    present = df.where(F.col(value).isNotNull())
    if positions is None:
        present = add_positions(present, order, keys, range_value=range_value, ranges=ranges,
                                hot_rows=hot_rows)
        pos = "_pos"
    else:
        pos = positions
    own = F.floor(F.col(pos) / block)
    tail = (F.col(pos) % block) >= (block - (size - 1))
    blocks = F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))
    spread = present.withColumn("_own", own).withColumn("_blk", F.explode(blocks))

    w = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(-(size - 1), 0)
    v = F.col(value)
    cnt = F.count(v).over(w)
    # A window adds its values in their order, so the sum does not depend on how rows are split.
    added = F.sum(v.cast("double")).over(w)
    out = {}
    if "count" in stats:
        out["window_count"] = cnt.cast("int")
    if "mean" in stats:
        out["rolling_mean"] = added / cnt
    if "std" in stats:
        out["rolling_std"] = F.stddev_pop(v.cast("double")).over(w)
    if "sum" in stats:
        out["rolling_sum"] = added
    if "min" in stats:
        out["rolling_min"] = F.min(v).over(w).cast("double")
    if "max" in stats:
        out["rolling_max"] = F.max(v).over(w).cast("double")
    if "median" in stats:
        out["rolling_median"] = F.percentile(v, 0.5).over(w)
    result = spread.withColumns(out).where(F.col("_blk") == F.col("_own")).drop("_blk", "_own")
    if positions is None:
        result = result.drop("_pos")
    return result


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """|value - mean| / std rounded to 9 places, so that exact ties compare stably; NULL when
    std is 0 or NULL."""
    return F.round(F.try_divide(F.abs(value.cast("double") - mean),
                                F.when(std != 0, std)), 9)


def anomaly_flag(count: Column, std: Column, z: Column, threshold: float = 2.0,
                 min_count: int = 10) -> Column:
    """True when the window holds at least ``min_count`` values, std is not 0 and z exceeds
    ``threshold`` (strictly); never NULL."""
    return F.coalesce((count >= min_count) & (std != 0) & (z > threshold), F.lit(False))
