"""Stream sources and the runner that drives a query to the end of its input.

Production feeds come from Kafka topics; the same jobs run over a folder of
Parquet files landed by an ingest agent. Both give a streaming DataFrame, so the
transformations downstream do not change with the transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files under ``path`` as a stream with a declared schema (no inference)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def table_stream(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table replayed as a stream of its files.

    The stream source lists files by glob pattern; the one-character class
    ``[t]`` makes ``<name>.parquet`` a pattern that matches exactly that name,
    whether it is a single file or a folder of part files.
    """
    return file_stream(spark, f"{base_dir.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    subscribe_pattern: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Topics matching ``subscribe_pattern`` as a stream of key/value messages.

    Needs the Spark Kafka connector on the classpath. The frame has the same
    columns the file stand-in provides: topic, partition, offset, key, value and
    timestamp.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", subscribe_pattern)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def kafka_messages(kafka: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the message columns the jobs read: topic,
    kafka_partition, msg_offset, msg_key, msg_value, msg_timestamp."""
    return kafka.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
    )


def kafka_trade_feed(kafka: DataFrame) -> DataFrame:
    """Kafka source rows as trade-feed rows: msg_offset, msg_key, payload, ingested_at."""
    return kafka.select(
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("ingested_at"),
    )


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of text from a TCP socket as a stream (``value`` column); for
    development only, as the socket source keeps no replayable offsets."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def start_kafka_sink(
    df: DataFrame, bootstrap_servers: str, topic: str, key: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish each row as a keyed JSON message to ``topic``. Needs the Spark
    Kafka connector; the checkpoint makes restarts resume after the last
    committed batch."""
    messages = df.select(
        F.col(key).cast("string").alias("key"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value")
    )
    writer = (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed all input, re-raising
    any failure of the query."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
