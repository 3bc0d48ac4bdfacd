"""Column functions on small rows the tests build, with hand-computed values."""

import datetime as dt

from pyspark.sql import functions as F
from lakeshore.functions.parsing import decimal_text, parse_time
from lakeshore.functions.sql import register_sql_functions
from lakeshore.operators.documents import array_total, concat_arrays


def test_parse_time_and_numbers(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:00", " 12.50 "), ("02/03/2026 10:00", "n/a"), (None, ""), ("2026-03-02 10:00:00 ", "-")], "t string, n string")
    rows = df.select(parse_time(F.col("t")).alias("t"), decimal_text(F.col("n")).alias("n")).collect()
    assert rows[0].t == dt.datetime(2026, 3, 2, 10, 0) and rows[0].n == 12.5
    assert all(r.t is None and r.n is None for r in rows[1:])


def test_sql_functions(spark):
    register_sql_functions(spark)
    r = spark.sql("SELECT margin(1.5, 4.0) AS m, margin(NULL, 1.0) AS n, byte_length('Crêpe 東') AS b").first()
    assert r.m == 2.5 and r.n is None and r.b == 10


def test_array_helpers(spark):
    df = spark.createDataFrame([([1, None, 3], [4]), (None, [5]), ([], None)], "a array<int>, b array<int>")
    rows = df.select(concat_arrays(F.col("a"), F.col("b")).alias("c"), array_total(F.col("a")).alias("t")).collect()
    assert [r.c for r in rows] == [[1, None, 3, 4], [5], []]
    assert [r.t for r in rows] == [4.0, 0.0, 0.0]
