"""What the same key did in a span of time up to each event: how often, how much, with how many.

A sliding window over a busy key would add up a whole span for every event, and hold all events of
the key in one task. Here time is cut into slices, and each event is also sent to the later slices
that reach back to it. A slice of a key then holds all that its own events need, whichever task it is
in. Inside a slice everything is a running total, so the work grows with the events alone. Counts are
differences of two running totals; amounts never are, as that would lose small amounts next to large
ones.

Distinct values are counted by when they come into view and leave it: a value that is seen again
within the span stays in view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions import times
from rillflow.session import input_bytes, shuffle_partitions

SPAN_SECONDS = 3600
# Slices per span. Each event is sent to its own slice and to this many later ones.
SLICES = 1

# Input file bytes per task. Each event becomes some two rows, which windows hold in memory.
TASK_BYTES = 2 << 20


def recent_totals(events: DataFrame, key: str, time: str, amount: str, value: str,
                  span_seconds: int = SPAN_SECONDS, slices: int = SLICES) -> DataFrame:
    """Adds to each event ``recent_count``, ``recent_amount`` (the sum of ``amount``; NULL if there
    is none) and ``recent_values`` (distinct non-NULL ``value``) over the events of the same ``key``
    from ``span_seconds`` before its ``time`` up to that time. Both ends count, and so do other
    events at the same time. ``key`` and ``time`` must not be NULL."""
    span = span_seconds * 1_000_000
    if span % slices:
        raise ValueError("the span must divide into whole microseconds per slice")
    width = span // slices
    # More input makes more tasks, not larger ones.
    size = input_bytes(events)
    tasks = 1 + size // TASK_BYTES if size else shuffle_partitions(events.sparkSession)

    t = times.epoch_micros(F.col(time))
    own_slice = ((t - F.pmod(t, F.lit(width))) / width).cast("long")
    own = F.col("_slice") == own_slice
    # Later slices need only what is added up there.
    needed = {key, time, amount, value}
    sliced = events.withColumn("_slice", F.explode(F.sequence(own_slice, own_slice + slices))).select(
        "_slice", *[c if c in needed else F.when(own, F.col(c)).alias(c) for c in events.columns]
    ).repartition(tasks, key, "_slice").withColumns({"_t": t, "_own": own})

    # A value comes into view at an event and leaves it after the last event within reach.
    seen = Window.partitionBy(key, "_slice", value).orderBy("_t")
    known = F.col(value).isNotNull()
    views = sliced.withColumns({
        "_comes": known & F.coalesce(F.col("_t") - F.lag("_t").over(seen) > span, F.lit(True)),
        "_goes": known & F.coalesce(F.lead("_t").over(seen) - F.col("_t") > span, F.lit(True))})

    one = Window.partitionBy(key, "_slice")
    upto = one.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    out_of_reach = one.orderBy("_t").rangeBetween(Window.unboundedPreceding, -span - 1)
    # From the latest event back to a span before this one.
    within_reach = one.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, span)
    a = F.col(amount).cast("double")
    here = F.sum(F.when(F.col("_own"), a)).over(upto)
    earlier = F.sum(F.when(~F.col("_own"), a)).over(within_reach)
    return views.withColumns({
        "recent_count": F.count(F.lit(1)).over(upto) - F.count(F.lit(1)).over(out_of_reach),
        "recent_amount": F.coalesce(earlier + here, earlier, here),
        "recent_values": F.count_if("_comes").over(upto) - F.count_if("_goes").over(out_of_reach),
    }).where("_own").select(*events.columns, "recent_count", "recent_amount", "recent_values")
