"""Cleaning operators: missing values, imputation, casting and deduplication.

Fill statistics are computed in one aggregate and attached as a one-row broadcast table (its size
is one row whatever the input), so a fill is one scan for the statistics plus one projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.numbers import canonical_type, parse_number
from rillflow.operators import quantiles

FLOATING = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOATING)


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


def usable_value(df: DataFrame, name: str) -> Column:
    """The value, with NaN turned into NULL."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_floating(df, name) else c


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drops every row with a NULL in any column or NaN in a floating column."""
    return df.dropna(how="any")


def keep_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keeps rows whose ``required`` columns are all non-NULL; other columns may be NULL."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_zero(df: DataFrame) -> DataFrame:
    """NULL (and NaN) in numeric columns becomes 0; text and time columns keep their NULLs."""
    return df.fillna(0, subset=numeric_columns(df))


def fill_constants(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column constants for NULL (and NaN in floating columns); other columns untouched."""
    return df.withColumns({
        c: F.when(missing(df, c), F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, v in defaults.items()
    })


def _apply_fill(df: DataFrame, fills: DataFrame, columns: Sequence[str],
                keep_type: bool = True) -> DataFrame:
    """Replaces missing values of ``columns`` by the same-named column of the one-row ``fills``.
    With ``keep_type`` an integral column takes the fill truncated toward zero; otherwise the
    column is widened to double."""
    renamed = fills.select(*[F.col(c).alias(f"_fill_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(renamed))
    out = {}
    for c in columns:
        dt = df.schema[c].dataType
        fill = F.col(f"_fill_{c}")
        if keep_type:
            value = F.when(missing(df, c), fill.cast(dt)).otherwise(F.col(c))
        else:
            value = F.when(missing(df, c), fill.cast("double")).otherwise(F.col(c).cast("double"))
        # A column with no usable value keeps its missing values as they are.
        out[c] = F.when(fill.isNull(), F.col(c) if keep_type else F.col(c).cast("double")
                        ).otherwise(value)
    return joined.withColumns(out).select(*df.columns)


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None,
                keep_type: bool = True) -> DataFrame:
    """Fills NULL and NaN with the column mean of the usable values (one aggregate pass).

    Integral columns take the mean truncated toward zero (``keep_type``) or become double."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    if not columns:
        raise ValueError("no numeric column to fill")
    fills = df.agg(*[F.avg(usable_value(df, c)).alias(c) for c in columns])
    return _apply_fill(df, fills, columns, keep_type)


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fills NULL and NaN with the exact median (mean of the two middle values for an even
    count); integral columns take it truncated toward zero."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    medians = {c: q[0] for c, q in quantiles.exact_quantiles_of(df, columns, [0.5]).items()}
    fills = spark.createDataFrame(
        [tuple(medians[c] for c in columns)],
        T.StructType([T.StructField(c, T.DoubleType()) for c in columns]),
    )
    return _apply_fill(df, fills, columns)


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fills NULL (and NaN) with the most frequent value of each column, text included; the
    smallest value wins ties."""
    columns = list(columns) if columns is not None else list(df.columns)
    fills = None
    for c in columns:
        one = quantiles.most_frequent(df, c)
        fills = one if fills is None else fills.crossJoin(one)
    return _apply_fill(df, fills, columns)


def impute(df: DataFrame, strategy: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Dispatches on ``strategy``: ``drop``, ``zero``, ``mean``, ``median`` or ``mode``."""
    if strategy == "drop":
        return drop_incomplete(df) if columns is None else df.dropna(subset=list(columns))
    if strategy in ("zero", "fill_zero"):
        return df.fillna(0, subset=list(columns) if columns else numeric_columns(df))
    if strategy == "mean":
        return impute_mean(df, columns)
    if strategy == "median":
        return impute_median(df, columns)
    if strategy == "mode":
        return impute_mode(df, columns)
    raise ValueError(f"unknown fill strategy: {strategy!r}")


def fill_text(df: DataFrame, value: str = "Unknown") -> DataFrame:
    """NULL in every text column becomes ``value``."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna(value, subset=text)


def cast_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Converts text columns by a {column: type name} mapping (names in any letter case).

    Text is trimmed and read as a decimal number, exponent form allowed; integer targets
    truncate toward zero and give NULL out of range; junk gives NULL. Columns absent from the
    table are skipped; unknown type names raise."""
    todo = {c: canonical_type(t) for c, t in mapping.items()}
    present = {c: t for c, t in todo.items() if c in df.columns}
    return df.withColumns({c: parse_number(F.col(c).cast("string"), t)
                           for c, t in present.items()})


def distinct_rows(df: DataFrame) -> DataFrame:
    """Removes exact duplicate rows (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None,
                last: bool = True) -> DataFrame:
    """One whole row per key. With ``order``, the row last (or first) in that order; otherwise
    the smallest row, which keeps the choice deterministic. The aggregate is partial, so a hot
    key is reduced on the map side."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    if order:
        pick = (F.max_by if last else F.min_by)(row, F.struct(*order))
    else:
        pick = F.min(row)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
