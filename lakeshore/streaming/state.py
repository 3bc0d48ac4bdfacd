"""Per-record running aggregates over a stream with keyed state.

Update-mode aggregation emits one row per key per micro-batch; a keyed rolling
reduce emits one row per record. ``applyInPandasWithState`` keeps a
constant-size state per key (sum, count, min, max and the record holding the
maximum) and, for each micro-batch, receives that key's new records as Arrow
batches; they are sorted by the order column and folded into the state with
vectorised numpy prefix operations. Output equals the batch jobs in
``lakeshore.plans.trades`` when records arrive in order across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

RUNNING_OUTPUT_SCHEMA = (
    "msg_offset long, broker string, created_time timestamp, amount long, "
    "running_sum long, running_count long, running_min long, running_max long, running_avg double, "
    "max_offset long, max_created_time timestamp, max_type string, max_amount long"
)

RUNNING_STATE_SCHEMA = (
    "total long, n long, low long, high long, "
    "best_amount long, best_offset long, best_time timestamp, best_type string"
)


def running_fold(rows: int = 100_000):
    """The per-key fold for ``applyInPandasWithState``.

    A key's new records wait for sorting as plain numbers, some thirty bytes each,
    and are folded and emitted ``rows`` at a time, so a key that holds most of a
    micro-batch needs little memory.

    Built inside a function so the closure is shipped to the Python workers by
    value; workers then need only numpy and pandas, not this package.
    """

    def fold_running(key, batches, state):
        """Fold one key's new records into its state and emit one row per record."""
        import numpy as np
        import pandas as pd

        kinds: dict = {}

        def numbers(batch):
            """Copies, as views would keep the whole batch in memory."""
            codes, found = pd.factorize(batch["type"])
            places = np.array([*(kinds.setdefault(kind, len(kinds)) for kind in found), -1], np.int32)
            return (
                batch["msg_offset"].to_numpy().astype(np.int64),
                batch["amount"].to_numpy().astype(np.int64),
                batch["present"].to_numpy().astype(bool),
                batch["created_time"].to_numpy().astype("datetime64[ns]"),
                places[codes],
            )

        parts = [numbers(b) for b in batches if len(b)]
        if not parts:
            return
        columns = [np.concatenate(column) for column in zip(*parts)]
        parts.clear()
        names = np.array([*kinds, None], dtype=object)
        order = np.argsort(columns[0], kind="stable")
        carried = state.get if state.exists else (0, 0, None, None, None, None, None, None)
        least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max

        for start in range(0, len(order), rows):
            offsets, amount, present, times, types = (column[order[start : start + rows]] for column in columns)
            types = names[types]
            total, n, low, high, best_amount, best_offset, best_time, best_type = carried

            # Whole numbers throughout: sums beyond 2**53 are not exact as floating point.
            run_sum = total + np.cumsum(np.where(present, amount, 0))
            run_n = n + np.cumsum(present)
            seen = run_n > 0
            lo = np.minimum(np.minimum.accumulate(np.where(present, amount, most)), most if low is None else low)
            hi = np.maximum(np.maximum.accumulate(np.where(present, amount, least)), least if high is None else high)

            def whole(values, known=seen):
                return pd.arrays.IntegerArray(values.astype(np.int64), ~known)

            # The record holding the running maximum: a record takes over only when it
            # is strictly greater, so the earliest of equal amounts stays.
            before = np.concatenate([[least if high is None else high], hi[:-1]])
            takes_over = present & (amount > before)
            idx = np.maximum.accumulate(np.where(takes_over, np.arange(len(amount)), -1))
            has_new = idx >= 0
            safe = np.where(has_new, idx, 0)

            earlier = np.datetime64("NaT" if best_time is None else best_time, "ns")
            out = pd.DataFrame(
                {
                    "msg_offset": offsets,
                    "broker": key[0],
                    "created_time": times,
                    "amount": whole(amount, present),
                    "running_sum": run_sum,
                    "running_count": run_n.astype("int64"),
                    "running_min": whole(lo),
                    "running_max": whole(hi),
                    "running_avg": np.where(seen, run_sum / np.maximum(run_n, 1), np.nan),
                    "max_offset": whole(np.where(has_new, offsets[safe], best_offset or 0)),
                    "max_created_time": np.where(has_new, times[safe], earlier),
                    "max_type": np.where(has_new, types[safe], best_type),
                    "max_amount": whole(hi),
                }
            )
            last = out.iloc[-1]
            record = (None,) * 6
            if seen[-1]:
                when = pd.Timestamp(last["max_created_time"]).to_pydatetime()
                record = int(lo[-1]), int(hi[-1]), int(hi[-1]), int(last["max_offset"]), when, last["max_type"]
            carried = int(run_sum[-1]), int(run_n[-1]), *record
            state.update(carried)
            yield out

    return fold_running


def running_by_broker(trades: DataFrame) -> DataFrame:
    """Per-record running aggregates per broker from a stream of decoded trades
    (msg_offset, broker, created_time, type, amount)."""
    kept = trades.where(F.col("created_time").isNotNull() & F.col("broker").isNotNull())
    # Nulls would turn the column into floating point on its way to pandas.
    kept = kept.withColumns({"present": F.col("amount").isNotNull(), "amount": F.coalesce("amount", F.lit(0).cast("long"))})
    return kept.groupBy("broker").applyInPandasWithState(
        running_fold(), RUNNING_OUTPUT_SCHEMA, RUNNING_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
