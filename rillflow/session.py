"""Session-level helpers: where durable intermediate data goes, and small shared constants."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, carried state and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/rillflow/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def size_in_bytes(df) -> int | None:
    """Spark's size estimate of a plan's output (from file sizes and statistics), or None when
    it has none."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def input_bytes(df) -> int | None:
    """Bytes of the files a plan reads, summed over its file-scan leaves; unlike the estimate of
    the plan's output this does not grow through joins. Leaves without a real size (local rows,
    which report Spark's default estimate) count as zero."""
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        it = leaves.iterator()
        total = 0
        while it.hasNext():
            leaf = it.next()
            if "Relation" not in leaf.getClass().getSimpleName():
                continue
            size = int(str(leaf.stats().sizeInBytes()))
            if size < (1 << 60):
                total += size
        return total
    except Exception:
        return None
