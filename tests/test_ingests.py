"""Loads of text lines and trade messages: each line and message ends in one place, once."""

import datetime as dt
import json
from decimal import Decimal
from lakeshore.plans import trades
from lakeshore.sources.files import scan_text_records

# Made up: lines with every kind of fault.
GOOD = ["1,2025-01-02,3,4,5.60", "-7,2024-02-29,3,4,-0.05", "9223372036854775807,2025-01-02,3,4,7"]
BAD = {
    "": "field_count", "1,2025-01-02,3,4": "field_count", "1,2025-01-02,3,4,5.60,x": "field_count",
    " 1,2025-01-02,3,4,5.60": "ord_no", "9223372036854775808,2025-01-02,3,4,5": "ord_no", ",2025-01-02,3,4,5": "ord_no",
    "1,2025-02-30,3,4,5": "ord_date", "1,2025-1-02,3,4,5": "ord_date", "1,2025-01-02,x,4,5": "customer_id",
    "1,2025-01-02,3,4.0,5": "salesman_id", "1,2025-01-02,3,4,5.601": "purch_amt", "1,2025-01-02,3,4,12345678901.00": "purch_amt",
    "1,2025-01-02,3,4,5\r": "purch_amt", "1,2025-01-02,3,4,1e3": "purch_amt",
}


def test_optional_fields_may_be_empty(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1||x\n||y\n")
    got = scan_text_records(spark, str(tmp_path), {"id": "int", "n": "int", "s": "string"}, sep="|", optional=["n"])
    assert sorted((r.id or 0, r.n, r.s, r.reason) for r in got.collect()) == [(0, None, "y", "id"), (1, None, "x", None)]


def message(offset, key="ABX", seconds=5, raw=None, **changes):
    body = {"CreatedTime": "2026-03-02 10:00:00", "Type": "BUY", "Amount": 5, "BrokerCode": "ABX", **changes}
    at = dt.datetime(2026, 3, 2, 10, 0, seconds, 500_000)
    return offset, key, raw or json.dumps({k: v for k, v in body.items() if v is not None}), at


def test_trade_table_takes_each_trade_once(spark, tmp_path):
    """Made-up messages: valid ones, faulty ones, and both sent again in a later load."""
    feed = lambda rows: spark.createDataFrame(rows, "msg_offset long, msg_key string, payload string, ingested_at timestamp")
    valid = [message(1), message(3, key=None), message(4, Type=" sell ", Amount="-7"), message(5, CreatedTime="2026-03-01 23:59:59")]
    faulty = {
        10: ("not_an_object", message(10, raw='{"CreatedTime": "2026-03-02 10:00:00", "Type": "BUY", "Amo')),
        11: ("not_an_object", message(11, raw="[1]")), 12: ("created_time", message(12, CreatedTime="02/03/2026 10:00")),
        13: ("type", message(13, Type="HOLD")), 14: ("amount", message(14, Amount=1.5)), 15: ("amount", message(15, Amount=2**63)),
        16: ("broker", message(16, BrokerCode=" ")), 17: ("broker", message(17, BrokerCode=5)), 18: ("amount", message(18, Amount=None)),
    }
    path = str(tmp_path / "trades")
    first = valid[:2] + [row for _, row in faulty.values()] + [message(2, seconds=9)]
    assert sorted(r.msg_offset for r in trades.load_trade_table(feed(first), path).collect()) == [1, 3]
    again = [(r[0] + 100, *r[1:]) for r in first + valid]
    table = trades.load_trade_table(feed(first + again), path)
    table = {r.msg_offset: r for r in table.collect()}
    assert sorted(table) == [1, 3, 104, 105]
    assert (table[104].trade_type, table[104].amount, table[104].delay_s) == ("SELL", -7, 5)
    assert table[105].trade_day == dt.date(2026, 3, 1) and table[105].delay_s == 36006
    assert {r.msg_offset: r.reason for r in trades.quarantined_trades(spark, path).collect()} == {k: v[0] for k, v in faulty.items()}
    assert trades.load_trade_table(feed(again), path).count() == 4
    assert trades.load_trade_table(feed([]), path).count() == 4
