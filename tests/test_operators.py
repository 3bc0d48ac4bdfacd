"""Operator properties on small tables the tests build, including odd rows
(nulls, ties, repeated keys, empty arrays)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshore.operators import documents as D
from lakeshore.operators.joins import greater_than_any, join_outer_filled, not_in
from lakeshore.operators.relational import page_rows, row_positions, sample_n, top_k_per_group


def _brute_running(rows):
    """Per key, running sum/count/min/max of v in offset order, in plain Python."""
    out = {}
    state = {}
    for off, key, v in sorted(rows, key=lambda r: r[0]):
        s = state.setdefault(key, {"sum": 0, "count": 0, "min": None, "max": None})
        if v is not None:
            s["sum"] += v
            s["count"] += 1
            s["min"] = v if s["min"] is None else min(s["min"], v)
            s["max"] = v if s["max"] is None else max(s["max"], v)
        out[off] = (s["sum"], s["count"], s["min"], s["max"])
    return out


def test_row_positions_are_dense_and_ordered(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1, 2, 3]), rng.choice(["x", "y", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g int, s string").repartition(7)
    order = [F.col("g").desc_nulls_last(), F.col("s").asc_nulls_first(), F.col("id")]
    got = [r["id"] for r in row_positions(df, order).orderBy("pos").collect()]
    want = [r["id"] for r in df.orderBy(*order).collect()]
    assert got == want
    assert sorted(r["pos"] for r in row_positions(df, order).collect()) == list(range(1, 301))


def test_page_rows_positions(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 7) for i in range(50)], "id long, amt int")
    order = [F.col("amt").desc_nulls_last(), F.col("id")]
    page = page_rows(df, order, 10, 5).orderBy("pos").collect()
    full = df.orderBy(*order).collect()
    assert [r["pos"] for r in page] == [11, 12, 13, 14, 15]
    assert [r["id"] for r in page] == [r["id"] for r in full[10:15]]


def test_top_k_per_group_matches_window(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b"]), rng.choice(["n1", "n2", "n3", "n4", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, city string, name string")
    order = [F.col("name"), F.col("id")]
    got = top_k_per_group(df, ["city"], order, 3, F.xxhash64("id"), salts=8, rank="r")
    w = Window.partitionBy("city").orderBy(*order)
    want = df.withColumn("r", F.row_number().over(w)).where("r <= 3")
    assert sorted(got.select("city", "id", "r").collect()) == sorted(want.select("city", "id", "r").collect())


def test_sample_n_is_exact_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"id{i:04d}", i) for i in range(1000)], "rid string, v int")
    a = {r["rid"] for r in sample_n(df.repartition(3), 25, 11, "rid").collect()}
    b = {r["rid"] for r in sample_n(df.repartition(17).orderBy(F.rand(1)), 25, 11, "rid").collect()}
    c = {r["rid"] for r in sample_n(df, 25, 12, "rid").collect()}
    assert len(a) == 25 and a == b and a != c
    assert sample_n(df.limit(3), 25, 11, "rid").count() == 3


def test_not_in_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    sub_plain = spark.createDataFrame([(2,), (3,)], "y long")
    sub_null = spark.createDataFrame([(2,), (None,)], "y long")
    sub_empty = spark.createDataFrame([], "y long")
    assert sorted(r.x for r in not_in(left, "x", sub_plain, "y").collect()) == [1]
    assert not_in(left, "x", sub_null, "y").count() == 0
    assert not_in(left, "x", sub_empty, "y").count() == 3


def test_greater_than_any(spark):
    df = spark.createDataFrame([(1, 5), (2, 10), (3, None), (4, 2)], "id long, amt int")
    sub = spark.createDataFrame([(None,), (4,), (8,)], "amt int")
    assert sorted(r.id for r in greater_than_any(df, "amt", sub, "amt").collect()) == [1, 2]
    empty = spark.createDataFrame([], "amt int")
    assert greater_than_any(df, "amt", empty, "amt").count() == 0


def test_join_outer_filled(spark):
    person = spark.createDataFrame([(1, "ann"), (2, "bo"), (3, None), (4, "dee"), (5, "eve")], "id long, name string")
    place = spark.createDataFrame([(1, "x"), (2, "y"), (4, "z"), (6, "u"), (7, "v"), (8, "w")], "id long, place string")
    out = join_outer_filled(person, place, "id", "id", "id", {"name": "name"}, {"place": "place"})
    rows = {r["id"]: (r["name"], r["place"]) for r in out.collect()}
    assert len(rows) == 8
    assert rows[3] == (None, "NULL")  # a present side keeps its own null
    assert rows[6] == ("NULL", "u")
    assert rows[5] == ("eve", "NULL")


def test_document_array_operators(spark):
    grade = "struct<graded_on:timestamp,grade:string,score:int>"
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        ("r1", [(t0, "Z", 5), (t0, "A", None), (t0, "Z", 7)], ["a", "b", "a", None]),
        ("r2", [], []),
        ("r3", None, ["wifi"]),
    ]
    df = spark.createDataFrame(rows, f"id string, grades array<{grade}>, tags array<string>")
    out = df.select(
        "id",
        D.replace_field(F.col("grades"), "grade", "Z", "C", True).alias("first"),
        D.replace_field(F.col("grades"), "grade", "Z", "C", False).alias("all"),
        D.add_to_set(F.col("tags"), ["a", "wifi", "wifi"]).alias("added"),
        D.pull_all(F.col("tags"), ["a"]).alias("pulled"),
        D.pop_last(F.col("tags")).alias("popped"),
        D.contains_all(F.col("tags"), ["a", "b"]).alias("has_ab"),
        D.any_element(F.col("grades"), lambda g: g["score"] > 6).alias("any6"),
        D.all_elements(F.col("grades"), lambda g: g["score"] > 0).alias("all_pos"),
        D.push_sorted(F.col("grades"), F.struct(F.lit(t0).alias("graded_on"), F.lit("N").alias("grade"), F.lit(5).alias("score")), 0, "score", 3).alias("pushed"),
    )
    r = {row["id"]: row for row in out.collect()}
    assert [g["grade"] for g in r["r1"]["first"]] == ["C", "A", "Z"]
    assert [g["grade"] for g in r["r1"]["all"]] == ["C", "A", "C"]
    assert r["r2"]["first"] == [] and r["r3"]["first"] is None
    assert r["r1"]["added"] == ["a", "b", "a", None, "wifi"]
    assert r["r3"]["added"] == ["wifi", "a"]
    assert r["r1"]["pulled"] == ["b", None]
    assert r["r1"]["popped"] == ["a", "b", "a"] and r["r2"]["popped"] == []
    assert r["r1"]["has_ab"] and not r["r3"]["has_ab"]
    assert r["r1"]["any6"] and not r["r2"]["any6"] and not r["r3"]["any6"]
    assert not r["r1"]["all_pos"] and r["r2"]["all_pos"] and r["r3"]["all_pos"]
    # inserted first, then a stable sort by score descending with nulls last
    assert [(g["grade"], g["score"]) for g in r["r1"]["pushed"]] == [("Z", 7), ("N", 5), ("Z", 5)]
    assert [(g["grade"], g["score"]) for g in r["r3"]["pushed"]] == [("N", 5)]


def test_json_presence_and_type(spark):
    rows = [('{"rating": 3.0}',), ('{"rating": "x", "delivery": null}',), ('{"rating": null}',), ("{}",), ('{"rating": [1]}',)]
    df = spark.createDataFrame(rows, "extras string")
    v = F.try_variant_get(F.try_parse_json("extras"), "$.rating", "variant")
    out = df.select(D.has_key(F.col("extras"), "rating").alias("h"), D.json_value_type(v).alias("t"),
                    D.has_key(F.col("extras"), "delivery").alias("d")).collect()
    assert [(r.h, r.t, r.d) for r in out] == [
        (True, "number", False), (True, "string", True), (True, "null", False), (False, None, False), (True, "array", False)
    ]


def test_city_first_names_keeps_a_null_city_group(spark, tmp_path):
    from lakeshore.plans import sales

    # Made-up salesmen for the test, two of them without a city.
    rows = [(1, "Cara", "X", 0.1), (2, "Abe", None, 0.1), (3, "Bea", None, 0.1), (4, "Dan", "X", None)]
    spark.createDataFrame(rows, "salesman_id long, name string, city string, commission double").write.parquet(
        str(tmp_path / "salesmen.parquet")
    )
    got = {r.city: (r.names, r.n) for r in sales.city_first_names(spark, str(tmp_path), limit=1).collect()}
    assert got == {"X": ("Cara", 2), None: ("Abe", 2)}
