"""Jobs over the trade message feed (``trade_feed``).

Each message has an offset (arrival order), a key and a JSON payload with the
trade's creation time, type (BUY or SELL), amount and broker code. Payloads are
dirty: late and repeated messages, lower-case or padded types, quoted or missing
amounts, day-first dates and truncated JSON. Every job decodes the payload with
the same declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.parsing import TRADE_TIME_FORMAT, decode_trade, decode_trades, parse_once, parse_time
from lakeshore.functions.dates import utc_day
from lakeshore.operators.changes import append_unknown
from lakeshore.operators.running import DEFAULT_CHUNK_WIDTH, running_aggregates
from lakeshore.plans.sqltext import naive_utc
from lakeshore.session import run_folder
from lakeshore.sources.tables import read_table, spread
from lakeshore.streaming.jobs import (
    TRADE_FEED_SCHEMA,
    latest_window_totals,
    start_landing,
    start_microbatch_counts,
    start_trade_window_stream,
    start_type_split,
)
from lakeshore.streaming.sources import run_to_end, table_stream
from lakeshore.streaming.state import RUNNING_OUTPUT_SCHEMA, running_by_broker
from lakeshore.streaming.windows import sliding_totals, tumbling_totals


def trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trade feed with decoded fields next to the offset."""
    feed = spread(read_table(spark, base_dir, "trade_feed"))
    return decode_trades(feed)


def timed_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded trades whose creation time parses; the rest are dropped."""
    return trades(spark, base_dir).where(F.col("created_time").isNotNull())


# --- event-time windows -----------------------------------------------------

def trade_tumbling_totals(spark: SparkSession, base_dir: str, size: str = "15 minutes") -> DataFrame:
    """BUY and SELL totals per 15-minute tumbling window over every trade,
    however late it arrived."""
    return tumbling_totals(timed_trades(spark, base_dir), size)


def trade_sliding_totals(
    spark: SparkSession, base_dir: str, size: str = "15 minutes", slide: str = "5 minutes"
) -> DataFrame:
    """BUY and SELL totals per 15-minute window sliding every 5 minutes."""
    return sliding_totals(timed_trades(spark, base_dir), size, slide)


_TRADES_CTE = """
WITH decoded AS (
  SELECT msg_offset,
         try_strptime(json_extract_string(payload, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS created_time,
         json_extract_string(payload, '$.Type') AS type,
         CASE WHEN json_type(payload, '$.Amount') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.Amount') AS BIGINT) END AS amount,
         json_extract_string(payload, '$.BrokerCode') AS broker
  FROM trade_feed WHERE json_valid(payload)
), timed AS (SELECT * FROM decoded WHERE created_time IS NOT NULL)
"""

TRADE_TUMBLING_TOTALS_SQL = _TRADES_CTE + """
SELECT time_bucket(INTERVAL 15 MINUTE, created_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, created_time) + INTERVAL 15 MINUTE AS window_end,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'BUY'), 0) AS BIGINT) AS total_buy,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'SELL'), 0) AS BIGINT) AS total_sell
FROM timed GROUP BY 1, 2
"""

TRADE_SLIDING_TOTALS_SQL = _TRADES_CTE + """
, starts AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTE, created_time) - INTERVAL (k * 5) MINUTE AS window_start
  FROM timed t, range(0, 3) r(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'BUY'), 0) AS BIGINT) AS total_buy,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'SELL'), 0) AS BIGINT) AS total_sell
FROM starts GROUP BY 1, 2
"""


def trade_window_report(spark: SparkSession, base_dir: str, size: str = "15 minutes", delay_minutes: int = 30) -> DataFrame:
    """BUY and SELL totals per 15-minute window, where a message is too late when its
    window ended 30 minutes before the latest creation time of the messages before it.

    Every message is judged by all that arrived before it, whatever batches they came
    in; ``trade_window_stream`` is the job for a running feed."""
    return arrival_watermarked_totals(timed_trades(spark, base_dir), size, delay_minutes)


def arrival_watermarked_totals(
    timed: DataFrame, size: str = "15 minutes", delay_minutes: int = 30, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Tumbling BUY and SELL totals where each message meets the watermark of the
    messages that arrived before it.

    The watermark a message meets is the greatest creation time among messages
    with a smaller offset. A message whose window ended at or before that
    watermark minus the delay is too late and is not counted. The running
    maximum over the whole feed is computed in offset chunks (see
    ``running_aggregates``), so no task holds the whole feed.
    """
    with_mark = running_aggregates(
        timed,
        keys=[],
        order="msg_offset",
        aggs={"watermark": ("max", F.col("created_time"))},
        chunk_width=chunk_width,
        global_order=True,
        include_current=False,
    )
    window_end = F.window("created_time", size)["end"]
    counted = with_mark.where(
        F.col("watermark").isNull()
        | (window_end > F.col("watermark") - F.make_interval(mins=F.lit(delay_minutes)))
    )
    return tumbling_totals(counted, size)


TRADE_WINDOW_REPORT_SQL = _TRADES_CTE + """
, marked AS (
  SELECT t.*, max(created_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM timed t
), counted AS (
  SELECT * FROM marked
  WHERE watermark IS NULL
     OR time_bucket(INTERVAL 15 MINUTE, created_time) + INTERVAL 15 MINUTE > watermark - INTERVAL 30 MINUTE
)
SELECT time_bucket(INTERVAL 15 MINUTE, created_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, created_time) + INTERVAL 15 MINUTE AS window_end,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'BUY'), 0) AS BIGINT) AS total_buy,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'SELL'), 0) AS BIGINT) AS total_sell
FROM counted GROUP BY 1, 2
"""


# --- parsing ----------------------------------------------------------------

def trade_time_parse(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Parse each message's creation time, telling a missing time from an
    unparsable one and keeping the raw text of failures."""
    feed = spread(read_table(spark, base_dir, "trade_feed"))
    raw = decode_trade(F.col("payload"))["CreatedTime"]
    return (
        feed.select("msg_offset", raw.alias("raw"))
        .withColumn("created_time", parse_time(F.col("raw"), TRADE_TIME_FORMAT, zone))
        .select(
            "msg_offset",
            "created_time",
            F.when(F.col("raw").isNull(), "missing")
            .when(F.col("created_time").isNull(), "error")
            .otherwise("ok")
            .alias("status"),
            F.when(F.col("raw").isNotNull() & F.col("created_time").isNull(), F.col("raw")).alias("error_text"),
        )
    )


TRADE_TIME_PARSE_SQL = """
WITH r AS (
  SELECT msg_offset,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.CreatedTime') END AS raw
  FROM trade_feed
)
SELECT msg_offset,
       try_strptime(raw, '%Y-%m-%d %H:%M:%S') AS created_time,
       CASE WHEN raw IS NULL THEN 'missing'
            WHEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'error' ELSE 'ok' END AS status,
       CASE WHEN raw IS NOT NULL AND try_strptime(raw, '%Y-%m-%d %H:%M:%S') IS NULL THEN raw END AS error_text
FROM r
"""


# --- per-broker aggregates --------------------------------------------------

def broker_type_totals_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker, one map from trade type to total amount.

    Two-level aggregate: (broker, type) totals first, which a hot broker cannot
    skew because partial aggregation runs before the shuffle, then one small map
    per broker.
    """
    t = trades(spark, base_dir).where(F.col("broker").isNotNull())
    per_type = (
        t.where(F.col("type").isNotNull())
        .groupBy("broker", "type")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total"))
    )
    brokers = t.select("broker").distinct()
    maps = per_type.groupBy("broker").agg(
        F.map_from_entries(F.collect_list(F.struct("type", "total"))).alias("totals")
    )
    return brokers.join(maps, "broker", "left").select(
        "broker", F.coalesce("totals", F.create_map().cast("map<string,bigint>")).alias("totals")
    )


def trade_facet_totals(spark: SparkSession, base_dir: str, large_at: int = 1000) -> DataFrame:
    """Totals and averages per broker, type and size class, for a faceted chart."""
    t = trades(spark, base_dir).where(F.col("type").isin("BUY", "SELL") & F.col("amount").isNotNull())
    return (
        t.withColumn("size", F.when(F.col("amount") >= large_at, "large").otherwise("small"))
        .groupBy("broker", "type", "size")
        .agg(
            F.sum("amount").cast("bigint").alias("total"),
            F.avg("amount").alias("avg"),
            F.count(F.lit(1)).alias("n"),
        )
    )


TRADE_FACET_TOTALS_SQL = _TRADES_CTE + """
SELECT broker, type, CASE WHEN amount >= 1000 THEN 'large' ELSE 'small' END AS size,
       CAST(SUM(amount) AS BIGINT) AS total, AVG(amount) AS avg, COUNT(*) AS n
FROM decoded WHERE type IN ('BUY', 'SELL') AND amount IS NOT NULL
GROUP BY 1, 2, 3
"""


def _broker_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return timed_trades(spark, base_dir).where(F.col("broker").isNotNull())


def broker_running_sum(spark: SparkSession, base_dir: str, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per broker, the running sum of amounts in arrival order, one row per trade."""
    t = _broker_trades(spark, base_dir).select("msg_offset", "broker", "amount")
    out = running_aggregates(
        t, ["broker"], "msg_offset", {"running_amount": ("sum", F.col("amount"))}, chunk_width
    )
    return out.select("msg_offset", "broker", "amount", F.col("running_amount").cast("bigint"))


def broker_running_min_max(
    spark: SparkSession, base_dir: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Per broker, the running minimum and maximum amount; the other fields stay
    those of the current trade."""
    t = _broker_trades(spark, base_dir).select("msg_offset", "broker", "created_time", "amount")
    out = running_aggregates(
        t,
        ["broker"],
        "msg_offset",
        {"running_min": ("min", F.col("amount")), "running_max": ("max", F.col("amount"))},
        chunk_width,
    )
    return out.select("msg_offset", "broker", "created_time", "running_min", "running_max")


def broker_running_extreme_record(
    spark: SparkSession, base_dir: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Per broker, the whole earlier-or-current trade holding the running maximum
    amount; the earliest wins ties."""
    t = _broker_trades(spark, base_dir).select("msg_offset", "broker", "created_time", "type", "amount")
    best = F.when(
        F.col("amount").isNotNull(),
        F.struct(
            F.col("amount").alias("amount"),
            (-F.col("msg_offset")).alias("neg_offset"),
            F.col("created_time").alias("created_time"),
            F.col("type").alias("type"),
        ),
    )
    out = running_aggregates(t, ["broker"], "msg_offset", {"best": ("max", best)}, chunk_width)
    return out.select(
        "msg_offset",
        "broker",
        (-F.col("best.neg_offset")).alias("max_offset"),
        F.col("best.created_time").alias("max_created_time"),
        F.col("best.type").alias("max_type"),
        F.col("best.amount").alias("max_amount"),
    )


def broker_running_lowest_record(
    spark: SparkSession, base_dir: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Per broker, the whole earlier-or-current trade holding the running minimum
    amount; the earliest wins ties."""
    t = _broker_trades(spark, base_dir).select("msg_offset", "broker", "created_time", "type", "amount")
    record = F.when(F.col("amount").isNotNull(), F.struct("amount", F.col("msg_offset").alias("offset"), "created_time", "type"))
    out = running_aggregates(t, ["broker"], "msg_offset", {"low": ("min", record)}, chunk_width)
    return out.select(
        "msg_offset",
        "broker",
        F.col("low.offset").alias("min_offset"),
        F.col("low.created_time").alias("min_created_time"),
        F.col("low.type").alias("min_type"),
        F.col("low.amount").alias("min_amount"),
    )


def broker_running_average(
    spark: SparkSession, base_dir: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Per broker, the running mean amount as a keyed reduce of (sum, count)."""
    t = _broker_trades(spark, base_dir).select("msg_offset", "broker", "amount")
    out = running_aggregates(
        t,
        ["broker"],
        "msg_offset",
        {"running_sum": ("sum", F.col("amount")), "running_count": ("count", F.col("amount"))},
        chunk_width,
    )
    return out.select(
        "msg_offset",
        "broker",
        F.col("running_sum").cast("bigint").alias("running_sum"),
        F.col("running_count").cast("bigint").alias("running_count"),
        F.when(F.col("running_count") > 0, F.col("running_sum") / F.col("running_count")).alias("running_avg"),
    )


BROKER_RUNNING_SUM_SQL = _TRADES_CTE + """
SELECT msg_offset, broker, amount,
       CAST(COALESCE(SUM(amount) OVER (PARTITION BY broker ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_amount
FROM timed WHERE broker IS NOT NULL
"""

BROKER_RUNNING_MIN_MAX_SQL = _TRADES_CTE + """
SELECT msg_offset, broker, created_time,
       MIN(amount) OVER w AS running_min, MAX(amount) OVER w AS running_max
FROM timed WHERE broker IS NOT NULL
WINDOW w AS (PARTITION BY broker ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BROKER_RUNNING_AVERAGE_SQL = _TRADES_CTE + """
SELECT msg_offset, broker,
       CAST(COALESCE(SUM(amount) OVER w, 0) AS BIGINT) AS running_sum, COUNT(amount) OVER w AS running_count,
       CASE WHEN COUNT(amount) OVER w > 0 THEN (SUM(amount) OVER w) / (COUNT(amount) OVER w) END AS running_avg
FROM timed WHERE broker IS NOT NULL
WINDOW w AS (PARTITION BY broker ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BROKER_RUNNING_EXTREME_RECORD_SQL = _TRADES_CTE + """
, b AS (SELECT * FROM timed WHERE broker IS NOT NULL)
SELECT m.msg_offset, m.broker, r.msg_offset AS max_offset, r.created_time AS max_created_time,
       r.type AS max_type, r.amount AS max_amount
FROM b m
LEFT JOIN LATERAL (
  SELECT * FROM b p
  WHERE p.broker = m.broker AND p.msg_offset <= m.msg_offset AND p.amount IS NOT NULL
  ORDER BY p.amount DESC, p.msg_offset ASC LIMIT 1
) r ON TRUE
"""

BROKER_RUNNING_LOWEST_RECORD_SQL = _TRADES_CTE + """
, b AS (SELECT * FROM timed WHERE broker IS NOT NULL)
SELECT m.msg_offset, m.broker, r.msg_offset AS min_offset, r.created_time AS min_created_time,
       r.type AS min_type, r.amount AS min_amount
FROM b m
LEFT JOIN LATERAL (
  SELECT * FROM b p
  WHERE p.broker = m.broker AND p.msg_offset <= m.msg_offset AND p.amount IS NOT NULL
  ORDER BY p.amount, p.msg_offset LIMIT 1
) r ON TRUE
"""


# --- streaming sinks ----------------------------------------------------------

def _feed_stream(spark: SparkSession, base_dir: str):
    return table_stream(spark, base_dir, "trade_feed", TRADE_FEED_SCHEMA)


def trade_type_split(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Label each trade buy, sell or other and route it to its label's folder
    through a checkpointed streaming file sink; returns the routed rows."""
    out = out or run_folder(spark, "trades_by_type")
    writers = spark.sparkContext.defaultParallelism
    run_to_end(
        start_type_split(_feed_stream(spark, base_dir), f"{out}/data", f"{out}/_checkpoint", {"availableNow": True}, writers)
    )
    back = spark.read.parquet(f"{out}/data")
    return back.select("msg_offset", "label", "payload")


TRADE_TYPE_SPLIT_SQL = """
SELECT msg_offset,
  CASE upper(trim(CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Type') END))
    WHEN 'BUY' THEN 'buy' WHEN 'SELL' THEN 'sell' ELSE 'other' END AS label,
  payload
FROM trade_feed
"""


def trade_feed_landing(spark: SparkSession, base_dir: str, rows_per_file: int = 100, out: str | None = None) -> DataFrame:
    """Land the trade stream in files of at most ``rows_per_file`` records with a
    checkpoint; returns every landed record."""
    out = out or run_folder(spark, "trade_landing")
    writers = spark.sparkContext.defaultParallelism
    run_to_end(
        start_landing(
            _feed_stream(spark, base_dir), f"{out}/data", f"{out}/_checkpoint", {"availableNow": True}, rows_per_file, writers
        )
    )
    return spark.read.parquet(f"{out}/data").select("msg_offset", "msg_key", "payload", "ingested_at")


TRADE_FEED_LANDING_SQL = naive_utc(
    "SELECT msg_offset, msg_key, payload, ingested_at FROM trade_feed",
    columns=['ingested_at'],
)

def trade_microbatch_counts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Trades per broker within each micro-batch of the feed stream, with no state
    carried between batches; one row per (batch_id, broker)."""
    out = out or run_folder(spark, "trade_batch_counts")
    feed = _feed_stream(spark, base_dir)
    run_to_end(start_microbatch_counts(feed, f"{out}/data", f"{out}/_checkpoint", {"availableNow": True}))
    return spark.read.schema("broker string, trades bigint, batch_id bigint").parquet(f"{out}/data/batch-*").select(
        "batch_id", "broker", "trades"
    )


def trade_window_stream(
    spark: SparkSession, base_dir: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The window report as a running stream: trades replayed from the feed, a
    30-minute event-time watermark, updated windows written each micro-batch,
    and the current totals read back from the update batches.

    Lateness is judged per micro-batch against the watermark of the batches
    before it, so with the whole feed in one batch nothing is late.
    """
    out = out or run_folder(spark, "trade_window_stream")
    feed = table_stream(spark, base_dir, "trade_feed", TRADE_FEED_SCHEMA, files_per_trigger)
    run_to_end(start_trade_window_stream(feed, f"{out}/updates", f"{out}/_checkpoint", {"availableNow": True}))
    updates = spark.read.schema(
        "window_start timestamp, window_end timestamp, total_buy bigint, total_sell bigint, batch_id bigint"
    ).parquet(f"{out}/updates/batch-*")
    return latest_window_totals(updates)


TRADE_WINDOW_STREAM_SQL = TRADE_TUMBLING_TOTALS_SQL


def broker_running_stream(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Per-record running sum, count, minimum, maximum, mean and extreme record
    per broker, computed on the trade stream with keyed state.

    Each micro-batch's emitted rows go to their own folder (replaced whole on a
    replay); the result is every emitted row. Equal to the batch running jobs
    when messages arrive in offset order.
    """
    out = out or run_folder(spark, "broker_running_stream")
    trades_stream = decode_trades(_feed_stream(spark, base_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/data/batch-{batch_id}")

    query = (
        running_by_broker(trades_stream).writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(RUNNING_OUTPUT_SCHEMA).parquet(f"{out}/data/batch-*")


BROKER_RUNNING_STREAM_SQL = _TRADES_CTE + """
, b AS (SELECT * FROM timed WHERE broker IS NOT NULL)
SELECT m.msg_offset, m.broker, m.created_time, m.amount,
       CAST(COALESCE(SUM(m.amount) OVER w, 0) AS BIGINT) AS running_sum, COUNT(m.amount) OVER w AS running_count,
       MIN(m.amount) OVER w AS running_min, MAX(m.amount) OVER w AS running_max,
       CASE WHEN COUNT(m.amount) OVER w > 0 THEN (SUM(m.amount) OVER w) / (COUNT(m.amount) OVER w) END AS running_avg,
       r.msg_offset AS max_offset, r.created_time AS max_created_time, r.type AS max_type, r.amount AS max_amount
FROM b m
LEFT JOIN LATERAL (
  SELECT * FROM b p
  WHERE p.broker = m.broker AND p.msg_offset <= m.msg_offset AND p.amount IS NOT NULL
  ORDER BY p.amount DESC, p.msg_offset ASC LIMIT 1
) r ON TRUE
WINDOW w AS (PARTITION BY m.broker ORDER BY m.msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --- the typed trade table ---------------------------------------------------

# Every field is read as written; the job decides what is valid.
TRADE_TEXT_SCHEMA = "CreatedTime string, Type string, Amount string, BrokerCode string, _invalid string"


def distinct_trades(feed: DataFrame) -> DataFrame:
    """One row per trade of the feed, with its typed fields or the ``reason`` why it has none.

    Messages equal in payload and key are one trade, for which the first one stands.
    ``trade_key`` identifies it in every load. The payload is kept only with a reason.
    """
    first = feed.groupBy("payload", "msg_key").agg(F.min(F.struct("msg_offset", "ingested_at")).alias("m"))
    parsed = parse_once(first, F.from_json("payload", TRADE_TEXT_SCHEMA, {"columnNameOfCorruptRecord": "_invalid"}), "t")
    created = parse_time(F.when(F.col("t.CreatedTime").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.col("t.CreatedTime")))
    kind = F.upper(F.trim("t.Type"))
    amount = F.when(F.col("t.Amount").rlike(r"^-?\d+\z"), F.col("t.Amount").try_cast("bigint"))
    named = F.col("payload").rlike(r'"BrokerCode"\s*:\s*"') & (F.trim("t.BrokerCode") != "")
    is_object = F.col("t._invalid").isNull() & F.col("payload").rlike(r"^\s*\{")
    typed = parsed.select(
        F.unhex(F.md5(F.concat_ws(" ", F.octet_length("payload"), "payload", "msg_key"))).alias("trade_key"),
        F.col("m.msg_offset").alias("msg_offset"),
        F.col("t.BrokerCode").alias("broker"),
        kind.alias("trade_type"),
        amount.alias("amount"),
        created.alias("created_time"),
        F.floor((F.unix_micros("m.ingested_at") - F.unix_micros(created)) / F.lit(1_000_000)).alias("delay_s"),
        F.when(~F.coalesce(is_object, F.lit(False)), "not_an_object")
        .when(created.isNull(), "created_time")
        .when(~F.coalesce(kind.isin("BUY", "SELL"), F.lit(False)), "type")
        .when(amount.isNull(), "amount")
        .when(~F.coalesce(named, F.lit(False)), "broker")
        .alias("reason"),
        "payload",
    )
    bad = F.col("reason").isNotNull()
    return typed.withColumns({"payload": F.when(bad, F.col("payload")), "trade_day": F.when(~bad, utc_day(F.col("created_time")))})


def load_trade_table(feed: DataFrame, path: str) -> DataFrame:
    """Add the trades of ``feed`` to the table at ``path``, partitioned by trade day, and
    return the table's valid trades. Trades that it already holds are left out, whether
    the feed is loaded again or a message was sent again."""
    spark = feed.sparkSession
    # Written once, as loading looks at it twice.
    incoming = distinct_trades(feed).checkpoint()
    append_unknown(incoming, path, "trade_key", "trade_day")
    return _trade_table(spark, path).where("reason IS NULL").select(
        "msg_offset", "broker", "trade_type", "amount", "created_time", "trade_day", "delay_s"
    )


def _trade_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRADE_TABLE_SCHEMA).parquet(path)


TRADE_TABLE_SCHEMA = (
    "trade_key binary, msg_offset bigint, broker string, trade_type string, amount bigint, created_time timestamp, "
    "trade_day date, delay_s bigint, reason string, payload string"
)


def quarantined_trades(spark: SparkSession, path: str) -> DataFrame:
    """The messages that ``load_trade_table`` could not read, with the reason."""
    return _trade_table(spark, path).where("reason IS NOT NULL").select("msg_offset", "payload", "reason")


def trade_table_ingest(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Turn the raw trade feed into a clean, typed trade table: payloads decoded, messages
    sent twice dropped and bad ones kept aside."""
    feed = spread(read_table(spark, base_dir, "trade_feed"))
    return load_trade_table(feed, path or run_folder(spark, "trade_table"))


_VALID_TRADES_CTE = """
WITH m AS (
  SELECT payload, msg_key, min(msg_offset) AS msg_offset, arg_min(ingested_at, msg_offset) AS ingested_at
  FROM trade_feed GROUP BY 1, 2
), f AS (
  SELECT *, payload::JSON ->> 'CreatedTime' AS c, upper(trim(payload::JSON ->> 'Type', ' ')) AS trade_type,
         payload::JSON ->> 'Amount' AS a, payload::JSON ->> 'BrokerCode' AS broker,
         json_type(payload::JSON -> 'BrokerCode') AS broker_type
  FROM m WHERE json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
), v AS (
  SELECT *, try_strptime(c, '%Y-%m-%d %H:%M:%S') AS created_time, TRY_CAST(a AS BIGINT) AS amount FROM f
  WHERE regexp_full_match(c, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') AND regexp_full_match(a, '-?\\d+')
), valid AS (
  SELECT * FROM v WHERE created_time IS NOT NULL AND amount IS NOT NULL AND trade_type IN ('BUY', 'SELL')
    AND broker_type = 'VARCHAR' AND trim(broker, ' ') <> ''
)
"""

TRADE_TABLE_INGEST_SQL = _VALID_TRADES_CTE + """
SELECT msg_offset, broker, trade_type, amount, created_time, CAST(created_time AS DATE) AS trade_day,
       CAST(floor((epoch_us(ingested_at) - epoch_us(created_time)) / 1000000) AS BIGINT) AS delay_s
FROM valid
"""


def broker_daily_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each broker bought and sold on every trading day since its first trade, and
    its position at the end of that day.

    Trades are summed up per broker and day first; only these sums are accumulated and
    spread over the calendar."""
    valid = distinct_trades(spread(read_table(spark, base_dir, "trade_feed"))).where("reason IS NULL")
    sums = [F.sum(F.when(F.col("trade_type") == kind, F.col("amount")).otherwise(0)).alias(out) for kind, out in (("BUY", "bought"), ("SELL", "sold"))]
    daily = valid.groupBy("broker", "trade_day").agg(*sums).checkpoint()
    # One row per calendar day with trades.
    calendar = F.broadcast(daily.select("trade_day").distinct())
    since = daily.groupBy("broker").agg(F.min("trade_day").alias("first_day"))
    days = since.join(calendar, F.col("trade_day") >= F.col("first_day")).join(daily, ["broker", "trade_day"], "left")
    days = days.select("broker", "trade_day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bought", "sold")])
    so_far = Window.partitionBy("broker").orderBy("trade_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("position", F.sum(F.col("bought") - F.col("sold")).over(so_far))


BROKER_DAILY_POSITIONS_SQL = _VALID_TRADES_CTE + """
, d AS (
  SELECT broker, CAST(created_time AS DATE) AS trade_day, COALESCE(sum(amount) FILTER (WHERE trade_type = 'BUY'), 0) AS bought,
         COALESCE(sum(amount) FILTER (WHERE trade_type = 'SELL'), 0) AS sold
  FROM valid GROUP BY 1, 2
), grid AS (
  SELECT b.broker, c.trade_day FROM (SELECT broker, min(trade_day) AS first_day FROM d GROUP BY 1) b
  JOIN (SELECT DISTINCT trade_day FROM d) c ON c.trade_day >= b.first_day
)
SELECT broker, trade_day, CAST(COALESCE(bought, 0) AS BIGINT) AS bought, CAST(COALESCE(sold, 0) AS BIGINT) AS sold,
       CAST(sum(COALESCE(bought, 0) - COALESCE(sold, 0)) OVER (PARTITION BY broker ORDER BY trade_day) AS BIGINT) AS position
FROM grid LEFT JOIN d USING (broker, trade_day)
"""
