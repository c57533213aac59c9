"""Stream sources and the micro-batch runner.

Sources are either topic consumers (``kafka`` format, needs the Spark Kafka connector on the
cluster) or folders of landed Parquet files. Both give the same columns as the landing tables,
so every operator runs unchanged on either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Input bytes of a micro-batch, unless a single file is larger, so that a backlog is worked off in
# steps of a bounded size.
BATCH_BYTES = 64 << 30


def landed_files(spark: SparkSession, folder: str, table: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over one landing table in ``folder``: ``{table}.parquet`` and any further
    ``{table}-*.parquet`` that land there, oldest first. Each may be a file or a folder of part
    files. Raises an error if there is no input yet. A batch takes ``max_files_per_trigger`` files,
    or as many as hold about ``BATCH_BYTES``. Jobs whose results depend on arrival order need files
    that landed in that order."""
    path = f"{folder.rstrip('/')}/{table}{{,-*}}.parquet"
    stored = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema or stored).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)


def topic_records(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw topic records from a broker, subscribed from the earliest position on first start,
    as ``topic, partition, offset, msg_key, value, msg_ts``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
    )


def publish(records: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Writes ``topic, key, value`` rows to their topics (a streaming sink)."""
    return (records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint).start())


def publish_to_files(records: DataFrame, path: str) -> DataFrame:
    """Writes ``topic, key, value`` rows as Parquet, for consumers that read files instead of a
    broker, and returns what is stored there."""
    records.write.parquet(path)
    return records.sparkSession.read.parquet(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", until_idle: bool = True, name: str | None = None):
    """Runs ``handle(batch, batch_id)`` for each micro-batch with progress kept in
    ``checkpoint``. With ``until_idle`` the query processes what is available now and stops;
    otherwise it keeps running and the query handle is returned."""
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if until_idle:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def run_to_sink(stream: DataFrame, path: str, checkpoint: str, until_idle: bool = True,
                partition_by: Sequence[str] | None = None):
    """Appends a stream to a Parquet folder; the file sink and the checkpoint together write
    each record exactly once across restarts."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if until_idle:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()
