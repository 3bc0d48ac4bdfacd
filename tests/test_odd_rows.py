"""Jobs without a SQL statement of their result run on the small table set full of nulls, repeated
rows and repeated keys, and keep their basic guarantees there."""

import pytest

from lakeshore.plans import restaurants, trades


def test_microbatch_counts_cover_every_message(spark, odd_dir):
    counts = trades.trade_microbatch_counts(spark, odd_dir)
    total = sum(r.trades for r in counts.collect())
    assert total == spark.read.parquet(f"{odd_dir}/trade_feed.parquet").count()


def test_restaurant_sample_rows_are_source_rows(spark, odd_dir):
    sample = restaurants.restaurant_sample(spark, odd_dir, n=7, seed=3)
    src = spark.read.parquet(f"{odd_dir}/restaurants.parquet").select("restaurant_id", "name", "cuisine")
    assert sample.count() == 7 and sample.exceptAll(src).count() == 0
