"""Event-time window totals of trades, for batch and streaming frames alike.

The same functions serve a replayed table and a live stream: ``F.window`` builds
tumbling or sliding windows, and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _buy_sell_totals(df: DataFrame, window_col) -> DataFrame:
    return (
        df.groupBy(window_col.alias("w"))
        .agg(
            F.sum(F.when(F.col("type") == "BUY", F.col("amount"))).alias("total_buy"),
            F.sum(F.when(F.col("type") == "SELL", F.col("amount"))).alias("total_sell"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.coalesce("total_buy", F.lit(0)).cast("bigint").alias("total_buy"),
            F.coalesce("total_sell", F.lit(0)).cast("bigint").alias("total_sell"),
        )
    )


def tumbling_totals(trades: DataFrame, size: str = "15 minutes", time_col: str = "created_time") -> DataFrame:
    """BUY and SELL amount totals per tumbling event-time window.

    ``trades`` carries ``type``, ``amount`` and an event-time column. Rows with
    no event time fall in no window. Windows are aligned to the epoch, so
    15-minute windows start on the quarter hour.
    """
    kept = trades.where(F.col(time_col).isNotNull())
    return _buy_sell_totals(kept, F.window(time_col, size))


def sliding_totals(
    trades: DataFrame, size: str = "15 minutes", slide: str = "5 minutes", time_col: str = "created_time"
) -> DataFrame:
    """The same totals over windows of ``size`` starting every ``slide``."""
    kept = trades.where(F.col(time_col).isNotNull())
    return _buy_sell_totals(kept, F.window(time_col, size, slide))


def watermarked_totals(
    trades: DataFrame, size: str = "15 minutes", delay: str = "30 minutes", time_col: str = "created_time"
) -> DataFrame:
    """Streaming totals with an event-time watermark: rows for windows that closed
    more than ``delay`` behind the latest event time seen are dropped, and the
    window state is evicted. Meant for ``outputMode('update')``."""
    kept = trades.where(F.col(time_col).isNotNull()).withWatermark(time_col, delay)
    return _buy_sell_totals(kept, F.window(time_col, size))
