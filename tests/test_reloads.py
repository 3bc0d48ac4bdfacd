"""Loads that are repeated with other rows, and text that file formats tend to lose."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.plans import activity, prices
from lakeshore.session import run_folder


def bar(symbol, year, close=5.0):
    return symbol, dt.date(year, 3, 2), 5.0, 6.0, 4.0, close, 5.0, 100


def load(spark, rows, out):
    base = run_folder(spark, "bars_input")
    spark.createDataFrame(rows, prices.PRICE_BAR_SCHEMA).write.parquet(f"{base}/price_bars.parquet")
    return {(r.symbol, r.year) for r in prices.price_bar_ingest(spark, base, out=out).collect()}


def test_partial_reload_replaces_only_its_own_partitions(spark):
    out = run_folder(spark, "bars")
    assert load(spark, [bar("A", 2024), bar("A", 2025), bar("B", 2024, -1.0), bar("B", 2025)], out) == {
        ("A", 2024), ("A", 2025), ("B", 2025),
    }
    # All bars of A in 2025 are invalid now; everything else stays.
    assert load(spark, [bar("A", 2025, -1.0), bar("A", 2025, -1.0)], out) == {("A", 2024), ("B", 2025)}
    rejected = prices.quarantined_bars(spark, out).select("symbol", F.year("bar_date"), "reason").collect()
    assert sorted(map(tuple, rejected)) == [("A", 2025, "non_positive_price"), ("B", 2024, "non_positive_price")]


def test_blank_partition_values_stay_blank(spark, odd_dir):
    base = run_folder(spark, "activity_input")
    rows = spark.read.parquet(f"{odd_dir}/activity_log.parquet").limit(3).withColumn("technology", F.lit("  "))
    rows.write.parquet(f"{base}/activity_log.parquet")
    assert {r.tech for r in activity.activity_partitioned_write(spark, base).collect()} == {""}
