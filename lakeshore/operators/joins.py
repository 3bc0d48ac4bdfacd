"""Joins and subquery forms, planned so the large side is not reshuffled or skewed.

Small dimension tables are broadcast only after their rows and bytes are checked
against a bound; above it the join falls back to a shuffled sort-merge join,
where adaptive execution splits skewed partitions. Subquery forms compile to
semi and anti joins or to one-row scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side within both bounds is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64_000_000


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes in memory: its text, and 8 for each plain value."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        quoted = F.col(f"`{name}`")
        if dtype in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(quoted), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(quoted))), F.lit(0))
    return size


def measure_size(df: DataFrame) -> DataFrame:
    """One row with the ``rows`` and ``bytes`` of ``df``; each task sends one partial sum."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("bytes"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, computed: bool = False) -> DataFrame:
    """``df`` marked for broadcast when it is within ``max_rows`` and ``BROADCAST_MAX_BYTES``.

    Larger inputs are returned unmarked and join by shuffle. With ``computed``,
    ``df`` is the result of an aggregation or join: it is checkpointed, so that
    measuring and joining it computes it once and nothing stays in memory.
    """
    if computed:
        df = df.checkpoint()
    size = measure_size(df).first()
    if size["rows"] <= max_rows and size["bytes"] <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def join_outer_filled(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    key: str,
    left_cols: dict[str, str],
    right_cols: dict[str, str],
    fill: str = "NULL",
    left_present: str | None = None,
    right_present: str | None = None,
    how: str = "full",
) -> DataFrame:
    """Outer join (``how``: full, left or right) with one merged key and a
    placeholder for a missing side.

    ``left_cols`` / ``right_cols`` map output names to source columns. Text
    columns of the absent side become ``fill``; other columns become null. A
    present side keeps its values, nulls included. ``*_present`` name a never-null
    column that tells whether that side exists (defaults to the join key).
    """
    lp = left_present or left_key
    rp = right_present or right_key
    l = left.select(
        F.col(left_key).alias("_lk"), F.col(lp).isNotNull().alias("_lhas"),
        *[F.col(src).alias(f"_l_{out}") for out, src in left_cols.items()],
    )
    r = right.select(
        F.col(right_key).alias("_rk"), F.lit(True).alias("_rhas"),
        *[F.col(src).alias(f"_r_{out}") for out, src in right_cols.items()],
    )
    joined = l.join(r, F.col("_lk") == F.col("_rk"), how)
    lhas = F.coalesce(F.col("_lhas"), F.lit(False))
    rhas = F.coalesce(F.col("_rhas"), F.lit(False))

    def fillable(side_has: Column, name: str, dtype: str) -> Column:
        if dtype == "string":
            return F.when(side_has, F.col(name)).otherwise(F.lit(fill))
        return F.col(name)

    ldt = dict(l.dtypes)
    rdt = dict(r.dtypes)
    return joined.select(
        *[fillable(lhas, f"_l_{o}", ldt[f"_l_{o}"]).alias(o) for o in left_cols],
        F.when(lhas, F.col("_lk")).otherwise(F.col("_rk")).alias(key),
        *[fillable(rhas, f"_r_{o}", rdt[f"_r_{o}"]).alias(o) for o in right_cols],
    )


def cogroup_values(left: DataFrame, right: DataFrame, key: str, left_values: dict[str, str], right_values: dict[str, str]) -> DataFrame:
    """Per ``key`` found on either side, the values of both sides as sorted lists.

    ``left_values`` and ``right_values`` map output names to columns. Lists keep
    repeats and nulls, nulls first, and are empty where a side lacks the key. A null
    key is a key like any other. Both sides are united and collected by a single
    aggregation: nothing is joined, so a key repeated on both sides doesn't multiply.
    """
    sides = [(left, left_values), (right, right_values)]
    types = {out: dict(df.dtypes)[column] for df, values in sides for out, column in values.items()}
    rows = None
    for df, values in sides:
        # A struct around each value tells a null value from the other side's rows.
        side = df.select(
            key,
            *[
                (F.struct(F.col(values[out]).alias("v")) if out in values else F.lit(None).cast(f"struct<v:{dtype}>")).alias(out)
                for out, dtype in types.items()
            ],
        )
        rows = side if rows is None else rows.union(side)
    return rows.groupBy(key).agg(*[F.sort_array(F.collect_list(out))["v"].alias(out) for out in types])


def not_in(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is NOT IN ``sub.sub_col``, with SQL null semantics.

    An empty ``sub`` keeps every row; a null in ``sub`` keeps none; a null
    ``col`` is kept only when ``sub`` is empty. The two facts about ``sub`` are
    one-row scalar subqueries; the membership test is an anti join.
    """
    stats = sub.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(sub_col).isNull()).alias("nulls"))
    n_sub = stats.select("n").scalar()
    n_null = stats.select("nulls").scalar()
    # Distinct values first: partial aggregation removes a hot value's repeats
    # before the shuffle, so no task receives all of them.
    values = sub.select(F.col(sub_col).alias("_sub")).where(F.col("_sub").isNotNull()).distinct()
    absent = df.join(values, F.col(col) == F.col("_sub"), "left_anti")
    # With an empty ``sub`` the anti join already kept every row.
    return absent.where((n_sub == 0) | (F.col(col).isNotNull() & (n_null == 0)))


def greater_than_any(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows with ``col > ANY (sub)``: greater than the smallest non-null value.

    An empty set (or one of only nulls) and a null ``col`` never qualify.
    """
    low = sub.select(F.min(sub_col)).scalar()
    return df.where(F.col(col) > low)


def less_than_any(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows with ``col < ANY (sub)``: less than the greatest non-null value.

    An empty set (or one of only nulls) and a null ``col`` never qualify.
    """
    high = sub.select(F.max(sub_col)).scalar()
    return df.where(F.col(col) < high)


def semi_join(df: DataFrame, sub: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` with at least one match in ``sub`` (IN / EXISTS); each once.

    ``sub`` is reduced to its distinct keys first (partial aggregation before
    the shuffle), so a key repeated across a third of ``sub`` costs one row.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(sub.select(*keys).distinct(), keys, "left_semi")
