"""Previous values, local days and grouped sides against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from lakeshore.operators.joins import cogroup_values
from lakeshore.sources.tables import spread


def test_both_sides_of_a_key_are_listed(spark):
    left = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (2, "x"), (None, "n")], "id long, name string")
    right = spark.createDataFrame([(1, 2.5), (1, 2.5), (3, None), (None, 1.0)], "id long, amount double")
    rows = cogroup_values(left, right, "id", {"names": "name"}, {"amounts": "amount"}).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, [None, "a", "b"], [2.5, 2.5]), (2, ["x"], []), (3, [], [None]), (None, ["n"], [1.0])
    ]


def test_one_row_group_is_dealt_over_all_cores(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(200_000).selectExpr("id", "uuid() AS text").coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        scan = spark.read.parquet(path)
        assert scan.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        used = spread(scan).groupBy(F.spark_partition_id()).count().count()
        assert used == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
