"""Event-time windows and streams on the worked trade example, plus restarts.

The seven trades (in arrival order) are 10:05 BUY 500, 10:12 BUY 300, 10:14 BUY
300, 10:20 BUY 800, 10:40 BUY 900, 10:25 SELL 400 and 10:48 SELL 600.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.parsing import decode_trades
from lakeshore.plans.trades import arrival_watermarked_totals
from lakeshore.streaming.jobs import (
    TRADE_FEED_SCHEMA,
    latest_window_totals,
    start_landing,
    start_trade_window_stream,
    start_type_split,
)
from lakeshore.streaming.sources import file_stream, run_to_end
from lakeshore.streaming.windows import sliding_totals, tumbling_totals

TRADES = [
    ("10:05", "BUY", 500), ("10:12", "BUY", 300), ("10:14", "BUY", 300), ("10:20", "BUY", 800),
    ("10:40", "BUY", 900), ("10:25", "SELL", 400), ("10:48", "SELL", 600),
]


def _payload(hhmm, typ, amount):
    return json.dumps({"CreatedTime": f"2026-03-02 {hhmm}:00", "Type": typ, "Amount": amount, "BrokerCode": "ABX"})


def _feed_rows(trades, first_offset=0):
    t0 = dt.datetime(2026, 3, 2, 12, 0)
    return [(first_offset + i, "ABX", _payload(*t), t0 + dt.timedelta(seconds=first_offset + i)) for i, t in enumerate(trades)]


def _totals(df):
    return {r["window_start"].strftime("%H:%M"): (r["total_buy"], r["total_sell"]) for r in df.collect()}


def _decoded(spark, trades):
    feed = spark.createDataFrame(_feed_rows(trades), TRADE_FEED_SCHEMA)
    return decode_trades(feed)


def test_tumbling_windows(spark):
    got = _totals(tumbling_totals(_decoded(spark, TRADES)))
    assert got == {"10:00": (1100, 0), "10:15": (800, 400), "10:30": (900, 0), "10:45": (0, 600)}


def test_sliding_windows(spark):
    got = _totals(sliding_totals(_decoded(spark, TRADES)))
    assert got == {
        "09:55": (500, 0), "10:00": (1100, 0), "10:05": (1100, 0), "10:10": (1400, 0), "10:15": (800, 400),
        "10:20": (800, 400), "10:25": (0, 400), "10:30": (900, 0), "10:35": (900, 600), "10:40": (900, 600),
        "10:45": (0, 600),
    }


def test_arrival_watermark_batch_rule(spark):
    trades = TRADES + [("10:16", "BUY", 10), ("10:01", "BUY", 1)]
    got = _totals(arrival_watermarked_totals(_decoded(spark, trades), chunk_width=2))
    assert got == {"10:00": (1100, 0), "10:15": (810, 400), "10:30": (900, 0), "10:45": (0, 600)}


def _write_batches(spark, folder, rows_per_file, start_index=0):
    """One Parquet file per batch of rows, with increasing modification times."""
    for i, rows in enumerate(rows_per_file, start=start_index):
        path = os.path.join(folder, f"batch-{i:04d}")
        spark.createDataFrame(rows, TRADE_FEED_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))


def test_watermark_stream_drops_late_row(spark):
    root = tempfile.mkdtemp(prefix="wm-", dir="/tmp")
    src = os.path.join(root, "in")
    os.makedirs(src)
    rows = _feed_rows(TRADES + [("10:16", "BUY", 10), ("10:01", "BUY", 1)])
    _write_batches(spark, src, [[r] for r in rows])
    feed = file_stream(spark, src + "/*", TRADE_FEED_SCHEMA, max_files_per_trigger=1)
    q = start_trade_window_stream(feed, os.path.join(root, "out"), os.path.join(root, "ck"), {"availableNow": True})
    run_to_end(q)
    updates = spark.read.parquet(os.path.join(root, "out", "batch-*"))
    assert _totals(latest_window_totals(updates)) == {
        "10:00": (1100, 0), "10:15": (810, 400), "10:30": (900, 0), "10:45": (0, 600)
    }


def test_type_split_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    src = os.path.join(root, "in")
    os.makedirs(src)
    # Made-up feed rows for the test: types in odd spellings and one broken payload.
    odd = [(100, None, '{"CreatedTime": "2026-03-02 10:00:00", "Type": " buy"', dt.datetime(2026, 3, 2)),
           (101, "X", '{"Type": "HOLD", "Amount": "5"}', dt.datetime(2026, 3, 2))]
    rows = _feed_rows(TRADES) + odd
    _write_batches(spark, src, [rows[:4], rows[4:6]])
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    feed = file_stream(spark, src + "/*", TRADE_FEED_SCHEMA, max_files_per_trigger=1)
    run_to_end(start_type_split(feed, out, ck, {"availableNow": True}))
    _write_batches(spark, src, [rows[6:]], start_index=2)
    feed = file_stream(spark, src + "/*", TRADE_FEED_SCHEMA, max_files_per_trigger=1)
    run_to_end(start_type_split(feed, out, ck, {"availableNow": True}))
    back = spark.read.parquet(out)
    labels = {r["msg_offset"]: r["label"] for r in back.collect()}
    assert back.count() == len(rows) == len(labels)
    assert labels[100] == "other" and labels[101] == "other" and labels[5] == "sell" and labels[0] == "buy"
    assert sorted(os.listdir(out)) == ["_spark_metadata", "label=buy", "label=other", "label=sell"]


@pytest.mark.parametrize("writers", [None, 3])
def test_landing_rolls_files(spark, writers):
    root = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    src = os.path.join(root, "in")
    os.makedirs(src)
    rows = _feed_rows(TRADES * 5)
    _write_batches(spark, src, [rows])
    out = os.path.join(root, "out")
    feed = file_stream(spark, src + "/*", TRADE_FEED_SCHEMA)
    run_to_end(start_landing(feed, out, os.path.join(root, "ck"), {"availableNow": True}, rows_per_file=4, writers=writers))
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    # No checksum file beside a landed one, which would double the files to create.
    assert not [f for f in os.listdir(out) if f.endswith(".parquet.crc")]
    assert spark.conf.get("fs.file.impl", None) is None
    counts = [spark.read.parquet(os.path.join(out, f)).count() for f in files]
    assert max(counts) <= 4 and sum(counts) == len(rows)
    assert sorted(r["msg_offset"] for r in spark.read.parquet(out).collect()) == list(range(len(rows)))


def test_keyed_state_stream_matches_batch_jobs_across_batches(spark, sf_tiny):
    from lakeshore.plans import trades as T
    from lakeshore.streaming.state import running_by_broker

    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    src = os.path.join(root, "in")
    os.makedirs(src)
    feed = spark.read.parquet(os.path.join(sf_tiny, "trade_feed.parquet")).orderBy("msg_offset").collect()
    step = len(feed) // 4 + 1
    _write_batches(spark, src, [feed[i:i + step] for i in range(0, len(feed), step)])
    stream = file_stream(spark, src + "/*", TRADE_FEED_SCHEMA, max_files_per_trigger=1)
    decoded = decode_trades(stream)
    out = os.path.join(root, "out")

    def write_batch(batch, batch_id):
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch-{batch_id}"))

    q = (running_by_broker(decoded).writeStream.outputMode("append").foreachBatch(write_batch)
         .option("checkpointLocation", os.path.join(root, "ck")).trigger(availableNow=True).start())
    run_to_end(q)
    got = {r.msg_offset: r for r in spark.read.parquet(os.path.join(out, "batch-*")).collect()}
    assert len(os.listdir(out)) >= 4
    sums = {r.msg_offset: r.running_amount for r in T.broker_running_sum(spark, sf_tiny).collect()}
    mm = {r.msg_offset: (r.running_min, r.running_max) for r in T.broker_running_min_max(spark, sf_tiny).collect()}
    best = {r.msg_offset: (r.max_offset, r.max_amount, r.max_type) for r in T.broker_running_extreme_record(spark, sf_tiny).collect()}
    assert set(got) == set(sums)
    for off, r in got.items():
        assert r.running_sum == sums[off]
        assert (r.running_min, r.running_max) == mm[off]
        assert (r.max_offset, r.max_amount, r.max_type) == best[off]


def test_running_sums_stay_exact_beyond_double_precision():
    """Sums are whole numbers, also after a restart from saved state."""
    import pandas as pd

    from lakeshore.streaming.state import running_fold

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def frame(offset, amounts):
        n = len(amounts)
        return pd.DataFrame({
            "msg_offset": range(offset, offset + n), "created_time": pd.Timestamp("2026-03-02"), "type": "BUY",
            "amount": [a or 0 for a in amounts], "present": [a is not None for a in amounts],
        })

    state, fold = State(), running_fold()
    (first,) = fold(("X",), iter([frame(0, [None, 2**53, 1])]), state)
    (second,) = fold(("X",), iter([frame(3, [1, None])]), state)
    assert first["running_sum"].tolist() == [0, 2**53, 2**53 + 1]
    assert second["running_sum"].tolist() == [2**53 + 2] * 2
    assert second["max_offset"].tolist() == [1, 1] and second["running_min"].tolist() == [1, 1]


def test_hot_key_is_folded_a_few_records_at_a_time():
    """However many records a key has, few rows are held at once, and cuts change nothing."""
    import numpy as np
    import pandas as pd

    from lakeshore.streaming.state import running_fold

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    rng = np.random.default_rng(3)
    n = 500
    records = pd.DataFrame({
        "msg_offset": rng.permutation(n), "created_time": pd.Timestamp("2026-03-02") + pd.to_timedelta(np.arange(n), "s"),
        "type": rng.choice(["BUY", "SELL", None], n), "amount": rng.integers(-50, 50, n), "present": rng.random(n) < 0.7,
    })
    batches = [records[i : i + 60] for i in range(0, n, 60)]
    whole, cut = State(), State()
    (want,) = running_fold()(("X",), iter(batches), whole)
    got = list(running_fold(rows=7)(("X",), iter(batches), cut))
    assert max(map(len, got)) == 7 and whole.get == cut.get
    pd.testing.assert_frame_equal(pd.concat(got, ignore_index=True), want)
    assert want["msg_offset"].tolist() == list(range(n))
