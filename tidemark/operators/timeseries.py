"""Regular-grid time-series operators: calendar spines, gap filling and change measures.

These run windows partitioned by the series keys. They are meant for series that a job has
already bounded (a fixed calendar of slots per series), so every window partition holds at
most one calendar's worth of rows. Unbounded series use ``tidemark.operators.series``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import wall_clock_literal


def calendar_spine(keys: DataFrame, start: dt.datetime, end: dt.datetime, step_hours: int, name: str = "slot_ts") -> DataFrame:
    """Every row of ``keys`` repeated for each slot from ``start`` to ``end`` inclusive.

    Slots are generated per key row by ``explode(sequence(...))``; ``pos`` numbers them.
    """
    slots = F.sequence(
        wall_clock_literal(start),
        wall_clock_literal(end),
        F.make_dt_interval(hours=F.lit(step_hours)),
    )
    return keys.select("*", F.posexplode(slots).alias("pos", name))


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Carry the last non-null value forward; leading nulls stay."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def interpolate_linear(df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str]) -> DataFrame:
    """Fill nulls linearly by row position between known values.

    Leading nulls stay and trailing nulls repeat the last known value. The next known value
    comes from a running frame over the reversed order, so no frame reaches to the end.
    """
    fwd = Window.partitionBy(*keys).orderBy(F.col(pos)).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*keys).orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)
    staged = df
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        staged = staged.withColumn(f"_prev_{c}", F.last(known, ignorenulls=True).over(fwd))
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        staged = staged.withColumn(f"_next_{c}", F.last(known, ignorenulls=True).over(back))
    filled = {}
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(pos) - prev["p"]) / (nxt["p"] - prev["p"])
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNull(), F.lit(None))
            .when(nxt.isNull(), prev["v"])
            .otherwise(between)
        )
    return staged.withColumns(filled).drop(*[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def change_from_first(df: DataFrame, keys: Sequence[str], order: str, col: str) -> dict[str, Column]:
    """``col - first`` and ``(col - first) / first * 100`` with ``first`` the series' first value
    in ``order``; the percentage is null when the first value is 0."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    first = F.first(col).over(w)
    diff = F.col(col) - first
    return {"change_abs": diff, "change_pct": F.try_divide(diff, first) * 100}


def candles(df: DataFrame, keys: Sequence[str], order: str, price: str, rows: int = 5) -> DataFrame:
    """Open = previous price, close = price, high/low = max/min over the row and ``rows - 1``
    before it (null unless all exist)."""
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(1 - rows, 0)
    full = F.count(F.lit(1)).over(frame) == rows
    return df.withColumns(
        {
            "open": F.lag(price).over(w),
            "high": F.when(full, F.max(price).over(frame)),
            "low": F.when(full, F.min(price).over(frame)),
            "close": F.col(price),
        }
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``subset`` (or in any column)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def order_by_time(df: DataFrame, ts: str, tiebreak: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Rows in ascending time order (ties by ``tiebreak``); with ``limit``, only the first rows,
    taken as a distributed top-k."""
    ordered = df.orderBy(ts, *tiebreak)
    return ordered.limit(limit) if limit is not None else ordered
