"""Aggregates, sorted lists and joins over small tables."""

from pyspark.sql import functions as F

from rillflow.operators import analytics


def test_aggregates_skip_missing_values(spark):
    df = spark.createDataFrame([("north", 4.5, 2), ("north", None, -7), ("south", 0.5, None),
                                (None, 61.0, 1)], "region string, load double, shift int")
    quick = analytics.quick_metrics(df, "load", 4.5).first()
    assert (quick.records, quick.above, quick.mean_value) == (4, 1, 22.0)
    summary = analytics.numeric_summary(df, ["shift"]).first()
    assert (summary.shift_sum, summary.shift_max) == (-4, 2)
    counts = {r.region: r["count"] for r in analytics.group_count(df, ["region"]).collect()}
    assert counts == {"north": 2, "south": 1, None: 1}


def test_values_are_collected_in_order(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("b", 5.0), ("a", 2.0)],
                               "k string, x double")
    lists = {r.k: r.amounts for r in analytics.collect_sorted(df, "k", "x").collect()}
    assert lists == {"a": [1.0, 2.0, 3.0], "b": [5.0]}


def test_dimension_join_broadcasts_only_below_the_limit(spark):
    facts = spark.range(0, 1000).withColumn("k", F.col("id") % 10)
    dim = spark.range(0, 10).withColumnRenamed("id", "k").withColumn("name", F.lit("x"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = analytics.join_dimension(facts, dim, "k")
        plan = small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and small.count() == 1000
        big = analytics.join_dimension(facts, dim, "k", limit=0)
        plan = big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and big.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
