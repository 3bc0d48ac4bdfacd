"""Streaming jobs over the trade feed: routing by label, rolling landing files,
per-micro-batch counts and watermarked window totals.

Every job takes a streaming DataFrame of raw feed rows (msg_offset, msg_key,
payload, ingested_at), so the source can be a Kafka topic or landed files. All
sinks are checkpointed: a restarted query resumes from its last committed batch
and neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.parsing import decode_trade, decode_trades
from lakeshore.session import session_settings
from lakeshore.streaming.windows import watermarked_totals

TRADE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def trade_label(payload: str = "payload") -> F.Column:
    """'buy', 'sell' or 'other' from the trimmed, upper-cased trade type."""
    t = F.upper(F.trim(decode_trade(F.col(payload))["Type"]))
    return F.when(t == "BUY", "buy").when(t == "SELL", "sell").otherwise("other")


def start_type_split(
    feed: DataFrame, out: str, checkpoint: str, trigger: dict, writers: int | None = None
) -> StreamingQuery:
    """Route each message to the folder of its label (``label=buy`` and so on)
    through a checkpointed file sink, which commits each batch exactly once.

    ``writers`` deals each micro-batch over that many tasks first (for a source
    that arrives as one partition)."""
    if writers:
        feed = feed.repartition(writers)
    labelled = feed.select("msg_offset", trade_label().alias("label"), "payload")
    return (
        labelled.writeStream.format("parquet")
        .partitionBy("label")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(out)
    )


def _plain_files(spark: SparkSession) -> dict[str, str]:
    """Settings that write local files without checksum files, unless the cluster names its own file system for them."""
    if spark.conf.get("spark.hadoop.fs.file.impl", None):
        return {}
    return {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def start_landing(
    feed: DataFrame, out: str, checkpoint: str, trigger: dict, rows_per_file: int = 100, writers: int | None = None
) -> StreamingQuery:
    """Land the raw feed unchanged in files of at most ``rows_per_file`` records.

    ``writers`` deals each micro-batch round-robin over that many tasks first;
    leave it unset when the source is already split (one task per topic
    partition), set it when a replayed file arrives as one partition.

    Creating the many small files takes most of the time. On a local or mounted
    disk they are written without a checksum file beside each one, which would
    double their number; Parquet keeps a checksum in every page.
    """
    if writers:
        feed = feed.repartition(writers)
    landing = feed.writeStream.format("parquet").option("maxRecordsPerFile", rows_per_file)
    with session_settings(feed.sparkSession, _plain_files(feed.sparkSession)):
        return landing.option("checkpointLocation", checkpoint).trigger(**trigger).start(out)


def start_microbatch_counts(feed: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Trades per broker within each micro-batch, carrying no state between
    batches. Each batch's counts go to their own folder, replaced whole on a
    replay."""
    trades = decode_trades(feed, keep=())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("broker").agg(F.count(F.lit(1)).alias("trades"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out}/batch-{batch_id}"
        )

    return (
        trades.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_trade_window_stream(
    feed: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    size: str = "15 minutes",
    delay: str = "30 minutes",
) -> StreamingQuery:
    """BUY and SELL totals per tumbling event-time window with a watermark,
    emitting updated windows each trigger (one minute by default).

    Update mode: each batch writes the windows it changed into its own folder;
    the current total of a window is its row from the latest batch. Rows for
    windows that closed more than ``delay`` behind the latest event time of the
    previous batches are dropped and their state evicted.
    """
    trades = decode_trades(feed, keep=())
    totals = watermarked_totals(trades, size, delay)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out}/batch-{batch_id}"
        )

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def latest_window_totals(updates: DataFrame) -> DataFrame:
    """Current totals per window from the update batches of the window stream."""
    return updates.groupBy("window_start", "window_end").agg(
        F.max_by("total_buy", "batch_id").alias("total_buy"), F.max_by("total_sell", "batch_id").alias("total_sell")
    )
