"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import saved


def _hooked(edges: DataFrame, small: bool) -> DataFrame:
    """One star step: every node u hooks its neighbours to the least node m around it. The large
    step moves the neighbours above u, the small step those below u and u itself."""
    both = edges if small else edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if small:
        moved = moved.select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
    else:
        moved = moved.where(F.col("b") > F.col("a")).select("b", "m")
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, component), where the component is
    its least node.

    ``edges`` has two columns of node numbers, in either order; loops and repeats do no harm.
    Large-star and small-star steps alternate until nothing changes, a number of rounds that
    grows with the logarithm of the graph. A hub's edges are reduced to a minimum before the
    shuffle, but meet that minimum again in one task, as rows of two numbers.
    """
    x, y = edges.columns
    now = saved(edges.where(F.col(x) != F.col(y)).select(
        F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "components")
    seen = None
    while True:
        # Equal sums of mixed edge hashes mean that a round left the edges as they were.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        now = saved(_hooked(_hooked(now, small=False), small=True), "components")
