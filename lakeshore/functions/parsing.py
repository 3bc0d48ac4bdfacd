"""Column expressions that decode text fields: JSON payloads and date-time text.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a trade message payload. Amount is declared as an integer:
# a quoted, fractional or missing value decodes to null while the other fields
# of the same message are still read.
TRADE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("CreatedTime", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Amount", T.LongType()),
        T.StructField("BrokerCode", T.StringType()),
    ]
)

TRADE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time(text: Column, fmt: str = TRADE_TIME_FORMAT, zone: str = "UTC") -> Column:
    """Parse ``text`` with ``fmt`` as wall time in ``zone``; null when it does not parse."""
    local = F.try_to_timestamp(text, F.lit(fmt))
    if zone == "UTC":
        return local
    return F.to_utc_timestamp(local, zone)


def decode_trade(payload: Column) -> Column:
    """Struct of the trade fields decoded from a JSON payload (null when not JSON)."""
    return F.from_json(payload, TRADE_PAYLOAD_SCHEMA)


def parse_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """``df`` with ``expr`` computed once per row as column ``name``.

    The value is produced by a generator over a one-element array, which the
    optimizer neither inlines into every later reference nor splits per field
    (it would otherwise run one JSON parse per decoded field, plus one for each
    filter pushed below a shuffle).
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def decode_trades(df: DataFrame, payload: str = "payload", keep=("msg_offset",)) -> DataFrame:
    """created_time, type, amount and broker decoded from ``payload`` (one JSON
    parse per row), next to the ``keep`` columns."""
    parsed = parse_once(df.select(*keep, payload), decode_trade(F.col(payload)), "_t")
    return parsed.select(
        *keep,
        parse_time(F.col("_t.CreatedTime")).alias("created_time"),
        F.col("_t.Type").alias("type"),
        F.col("_t.Amount").alias("amount"),
        F.col("_t.BrokerCode").alias("broker"),
    )


def decimal_text(text: Column) -> Column:
    """A number written as text (surrounding spaces ignored) as a double, else null."""
    return F.trim(text).try_cast("decimal(38,10)").cast("double")
