"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else "", str(x)) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


_SCALAR_TYPES = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
    "timestamp": "TIMESTAMP", "date": "DATE", "boolean": "BOOLEAN",
}


def _type_mismatches(spark_df, description):
    out = []
    for (name, spark_type), d in zip(spark_df.dtypes, description):
        if spark_type.startswith(("array", "map", "struct")):
            continue
        want = spark_type.upper().replace(" ", "") if spark_type.startswith("decimal") else _SCALAR_TYPES.get(spark_type)
        got = str(d[1]).replace(" ", "")
        if want is not None and want != got:
            out.append((name, spark_type, got))
    return out


def compare(spark_df, sql: str, base_dir: str) -> None:
    con = duck(base_dir)
    rel = con.execute(sql)
    mismatched = _type_mismatches(spark_df, rel.description)
    assert not mismatched, f"column types differ: {mismatched}"
    want_cols = [d[0] for d in rel.description]
    want = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
