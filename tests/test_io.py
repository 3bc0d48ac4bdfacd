"""Sinks and layouts: written folders read back as the same bag of rows, file
counts and codecs, partition overwrites, imports run twice, and plan shapes."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from lakeshore.plans import activity, prices, staff


def _scratch():
    return tempfile.mkdtemp(prefix="io-", dir="/tmp")


def _data_files(folder, suffix=""):
    return [f for f in glob.glob(os.path.join(folder, "**", "part-*" + suffix), recursive=True)]


def test_compressed_export_run_folder_and_codec(spark, sf_tiny):
    root = _scratch()
    when = dt.datetime(2026, 3, 30, 7, 5, 9)
    for codec, ext in (("gzip", ".gz"), ("bzip2", ".bz2"), ("deflate", ".deflate")):
        back = prices.compressed_export(spark, sf_tiny, codec=codec, run_time=when, root=os.path.join(root, codec))
        folder = os.path.join(root, codec, "20260330-070509")
        assert _data_files(folder) and all(f.endswith(ext) for f in _data_files(folder))
        assert back.count() == spark.read.parquet(os.path.join(sf_tiny, "price_bars.parquet")).count()
    again = prices.compressed_export(spark, sf_tiny, run_time=when, root=os.path.join(root, "gzip"), mode="append")
    assert again.count() == 2 * back.count()


def test_partitioned_write_replaces_only_given_days(spark, sf_tiny):
    out = os.path.join(_scratch(), "by_day")
    full = activity.activity_partitioned_write(spark, sf_tiny, out=out)
    n = full.count()
    days = sorted({r.work_day for r in full.select("work_day").distinct().collect()})
    first = full.where(F.col("work_day") == days[0])
    n_first = first.count()
    # Collected first: the rewrite below replaces the files this frame reads.
    replacement = spark.createDataFrame(first.limit(3).collect(), full.schema)
    activity.write_partitioned(replacement, out, ["work_day", "tech"])
    back = spark.read.schema(full.schema).parquet(out)
    assert back.where(F.col("work_day") == days[0]).count() == 3
    assert back.where(F.col("work_day") != days[0]).count() == n - n_first


def test_store_scan_reads_six_columns_by_name(spark, sf_tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = activity.activity_store_scan(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    fields = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert all(name in fields for name in ("user_name", "technology", "keyboard", "mouse", "boot_time", "date_time"))
    assert fields.count(":") == 7 and "files_changed" not in fields


def test_staff_table_drop_keeps_external_files(spark, sf_tiny):
    location = os.path.join(_scratch(), "emp")
    back = staff.staff_table_load(spark, sf_tiny, location=location)
    assert back.count() == staff.snapshot(spark, sf_tiny, 2).count()
    assert _data_files(location)


def test_price_bar_ingest_quarantines_invalid_rows(spark, odd_dir):
    out = os.path.join(_scratch(), "ingest")
    valid = prices.price_bar_ingest(spark, odd_dir, out=out)
    bad = prices.quarantined_bars(spark, out)
    src = spark.read.parquet(os.path.join(odd_dir, "price_bars.parquet")).distinct()
    assert valid.count() + bad.count() == src.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert {os.path.basename(p).split("=")[0] for p in glob.glob(os.path.join(out, "bars", "*"))} == {"symbol"}


def test_hours_report_scans_the_log_once(spark, sf_tiny):
    report = activity.activity_hours_report(spark, sf_tiny)
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_no_single_partition_windows_in_chunked_jobs(spark, sf_tiny):
    from lakeshore.plans import sales, trades

    for df in (trades.broker_running_sum(spark, sf_tiny), sales.purchase_rankings(spark, sf_tiny),
               activity.idle_streaks(spark, sf_tiny)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan


def test_json_reader_accepts_whole_file_arrays(spark):
    from lakeshore.sources.files import scan_json

    folder = _scratch()
    with open(os.path.join(folder, "bars.json"), "w") as fh:
        fh.write('[\n {"symbol": "AAA", "bar_date": "2025-01-02", "open": 1.5, "volume": 10},\n'
                 ' {"symbol": "BBB", "bar_date": "2025-01-03", "open": null, "volume": 7}\n]\n')
    rows = scan_json(spark, os.path.join(folder, "*.json"), prices.PRICE_BAR_SCHEMA, multiline=True).collect()
    assert [(r.symbol, r.open, r.volume) for r in rows] == [("AAA", 1.5, 10), ("BBB", None, 7)]
    assert rows[0].bar_date == dt.date(2025, 1, 2)


def test_lookup_table_rejects_bad_rows(spark):
    import pytest

    from lakeshore.plans.sales import GRADE_BAND_SCHEMA, lookup_table

    for bad in ([], [(100, None)], [("100", "bronze")], [(100, "bronze", "extra")]):
        with pytest.raises(ValueError):
            lookup_table(spark, bad, GRADE_BAND_SCHEMA)
    assert lookup_table(spark, [(100, "bronze")], GRADE_BAND_SCHEMA).count() == 1


def test_details_join_does_not_shuffle_purchases(spark, sf_tiny):
    from lakeshore.plans import sales

    plan = sales.purchase_details_join(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
