"""Properties on generated inputs: the rolling operator equals a brute-force computation, and
filling and deduplication are idempotent and independent of partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rillflow.operators import clean, rolling

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.integers(-50, 50).map(lambda v: v / 4))),
    min_size=1, max_size=160)


def brute_force(rows, size):
    """Per key (None is a key), for each row with a value, stats over it and the size - 1
    earlier rows of the key that have a value."""
    out = {}
    seen = {}
    for seq, (key, v) in enumerate(rows):
        if v is None:
            continue
        window = (seen.setdefault(key, []) + [v])[-size:]
        seen[key] = window
        n = len(window)
        mean = sum(window) / n
        out[seq] = (n, mean, math.sqrt(sum((x - mean) ** 2 for x in window) / n),
                    min(window), max(window))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(rows=ROWS, size=st.integers(2, 9), block=st.integers(8, 20),
       hot_rows=st.sampled_from([3, 40, rolling.HOT_ROWS]), parts=st.integers(1, 5))
def test_rolling_equals_brute_force(spark, rows, size, block, hot_rows, parts):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                               "seq long, k string, v double").repartition(parts)
    got = rolling.rolling_stats(df, "v", ["seq"], keys=("k",), size=size,
                                stats=("count", "mean", "std", "min", "max"), block=block,
                                ranges=4, hot_rows=hot_rows).collect()
    want = brute_force(rows, size)
    assert len(got) == len(want)
    for r in got:
        n, mean, std, lo, hi = want[r.seq]
        assert r.window_count == n and r.rolling_min == lo and r.rolling_max == hi
        assert math.isclose(r.rolling_mean, mean, abs_tol=1e-9)
        assert math.isclose(r.rolling_std, std, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5)),
                               st.sampled_from([None, 1.5, float("nan"), 2.0])),
                     min_size=1, max_size=40),
       parts=st.integers(1, 4))
def test_fill_and_dedup_are_idempotent(spark, rows, parts):
    def rows_of(frame):
        # NaN never equals itself; compare it by name.
        return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r)
                       for r in frame.collect()), key=str)

    df = spark.createDataFrame(rows, "id int, age int, salary double").repartition(parts)
    once = clean.distinct_rows(clean.impute_mean(df, ["age", "salary"]))
    twice = clean.distinct_rows(clean.impute_mean(once, ["age", "salary"]))
    assert rows_of(once) == rows_of(twice)
    other = clean.distinct_rows(clean.impute_mean(df.repartition(parts + 2), ["age", "salary"]))
    assert rows_of(once) == rows_of(other)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                               st.one_of(st.none(), st.integers(0, 6).map(float))),
                     min_size=1, max_size=60),
       hot_rows=st.sampled_from([2, 25, rolling.HOT_ROWS]))
def test_ranks_equal_brute_force(spark, rows, hot_rows):
    from rillflow.operators import ranking
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)],
                               "id long, g string, v double")
    got = {r.id: (r.row_num, r.rank) for r in ranking.row_number_and_rank_desc(
        df, ["g"], "v", ["id"], hot_rows=hot_rows).collect()}
    dense = {r.id: r.d for r in ranking.dense_rank_desc(
        df, ["g"], df["v"], "d", hot_rows=hot_rows).collect()}
    for i, (g, v) in enumerate(rows):
        same = [(j, w) for j, (h, w) in enumerate(rows) if h == g]
        ordered = sorted(same, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
        row_num = [j for j, _ in ordered].index(i) + 1
        if v is None:
            rank = sum(1 for _, w in same if w is not None) + 1
        else:
            rank = sum(1 for _, w in same if w is not None and w > v) + 1
        d = None if v is None else len({w for _, w in same if w is not None and w > v}) + 1
        assert got[i] == (row_num, rank) and dense[i] == d


EVENT = st.tuples(st.sampled_from(["c", "u", "d", "r", None]), st.integers(0, 4),
                  st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9).map(float)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, min_size=1, max_size=50), copies=st.lists(st.integers(0, 49),
                                                                        max_size=5),
       parts=st.integers(1, 4))
def test_change_capture_equals_brute_force(spark, events, copies, parts):
    """Snapshot, history and diffs equal applying the events one by one in sequence, whatever
    the arrival order, partitioning or redelivered copies."""
    from pyspark.sql import functions as F

    from rillflow.operators import cdc

    # Made-up change events: (op, key, commit ms, value); offsets make the sequence total.
    rows = [(op, key, ms, val, "t", 0, off) for off, (op, key, ms, val) in enumerate(events)]
    dup = [rows[i] for i in copies if i < len(rows)]
    df = spark.createDataFrame(list(reversed(rows)) + dup,
                               "op string, k long, ts_ms long, v double, topic string, "
                               "partition int, offset long").repartition(parts)
    image = F.struct(*[(F.col("k") if f == "id" else F.col("v") if f == "value"
                        else F.lit(None).cast(t)).alias(f) for f, t in cdc.IMAGE_FIELDS])
    changes = df.select(
        "topic", "partition", "offset", F.coalesce("op", F.lit("u")).alias("operation"),
        F.col("k").cast("string").alias("record_key"), F.col("ts_ms").alias("seq_ms"),
        F.when(F.col("op") == "d", image).alias("before"),
        F.when(F.coalesce(F.col("op"), F.lit("u")) != "d", image).alias("after"))

    ordered = sorted(rows, key=lambda r: (r[2], r[4], r[5], r[6]))
    store, versions, diffs, last = {}, {}, {}, {}
    for op, key, ms, val, _, _, off in ordered:
        op = op or "u"
        if op not in ("c", "u", "d"):
            continue
        if op == "u":
            diffs[off] = (key in store, store.get(key))
        if key in last and last[key][0] in versions:
            versions[last[key][0]] = versions[last[key][0]][:2] + (ms,)
        if op == "d":
            store.pop(key, None)
        else:
            store[key] = val
            count = sum(1 for o in versions.values() if o[0] == key) + 1
            versions[off] = (key, count, None)
        last[key] = (off, op)

    snap = {int(r.record_key): r.value for r in cdc.snapshot(changes).collect()}
    assert snap == store
    distinct = changes.dropDuplicates(["topic", "partition", "offset"])
    hist = {(int(r.record_key), r.version): r.valid_to
            for r in cdc.history(distinct).collect()}
    assert len(hist) == len(versions)
    for key, n, nxt in versions.values():
        got = hist[(key, n)]
        assert (got is None) == (nxt is None)
    got_diffs = {r.offset: (r.had_row, r.previous_value)
                 for r in cdc.update_diffs(distinct).collect()}
    assert got_diffs == diffs
