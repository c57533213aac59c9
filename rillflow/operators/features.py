"""Feature derivation: bins, labelled bands, ratios, polynomial terms and calendar parts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands with exclusive upper bounds: under 18, under 65, then the rest.
AGE_BANDS = (("minor", 18), ("adult", 65), ("senior", None))
# Salary bands with exclusive upper bounds: under 50,000, under 100,000, then the rest.
SALARY_BANDS = (("Low", 50000), ("Medium", 100000), ("High", None))


def fixed_width_bin(value: Column, width: float = 10) -> Column:
    """floor(value / width) as an integer; NULL stays NULL (the decade for width 10)."""
    return F.floor(value / F.lit(width)).cast("int")


def labelled_band(value: Column, bands: Sequence[tuple[str, float | None]]) -> Column:
    """The label of the first band whose exclusive upper bound exceeds the value; the last band
    has no bound. NULL and NaN give NULL."""
    ok = value.isNotNull() & ~F.isnan(value.cast("double"))
    expr = None
    for label, upper in bands:
        cond = ok if upper is None else ok & (value < F.lit(upper))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def ratio(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or either is NULL."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def polynomial(columns: Mapping[str, str]) -> list[Column]:
    """Squares ``{c}_sq`` of each column and pairwise products ``{a}_x_{b}``, where the mapping
    gives the short name used in product names."""
    squares = [(F.col(c) * F.col(c)).alias(f"{c}_sq") for c in columns]
    products = [(F.col(a) * F.col(b)).alias(f"{columns[a]}_x_{columns[b]}")
                for a, b in combinations(list(columns), 2)]
    return squares + products


def calendar(ts: Column) -> list[Column]:
    """Year, month, day of month, hour (0-23) and weekday (0 Monday to 6 Sunday) of a
    timestamp as written."""
    return [
        F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
        F.weekday(ts).alias("weekday"),
    ]


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, built from its own fields so that the
    session time zone plays no part (``date_trunc`` goes through it)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
