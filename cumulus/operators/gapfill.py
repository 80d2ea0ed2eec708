"""Filling reporting gaps in sparse cumulative series.

All operators work on a long table with entity key columns and an order
column, over ``Window.partitionBy(keys).orderBy(order)``; several of them on
one table share one shuffle and one sort.  The interpolation axis is the row
position within the entity, not the calendar: uneven spacing of dates does
not change the result.

Anchors of a line are found with ``lag``/``lead ... IGNORE NULLS`` over a
struct ``(x, y)`` that is NULL on unobserved rows, so a whole series is
estimated in one pass without collecting it anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def position(keys: Sequence[str], order: str) -> Column:
    """0-based row position within the entity."""
    return (F.row_number().over(_window(keys, order)) - 1).cast("long")


def forward_fill(value: Column, keys: Sequence[str], order: str) -> Column:
    """Last non-NULL value at or before the row; NULL before the first one."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(w)


def _offset_ignore_nulls(func: str, column: str, offset: int, keys: Sequence[str],
                         order: str) -> Column:
    return F.expr(f"{func}(`{column}`, {offset}) IGNORE NULLS").over(_window(keys, order))


def _line(lo: Column, hi: Column, x: Column) -> Column:
    # (y_hi - y_lo) / (x_hi - x_lo) * (x - x_lo) + y_lo, evaluated in this order.
    slope = (hi["y"] - lo["y"]) / (hi["x"] - lo["x"]).cast("double")
    return slope * (x - lo["x"]).cast("double") + lo["y"]


def with_anchors(df: DataFrame, keys: Sequence[str], order: str, observed: str) -> DataFrame:
    """Add x (row position) and the nearest observations around each row.

    ``observed`` is a double column, NULL where the row is not observed.
    Adds ``__prev1``/``__prev2`` (nearest and second-nearest observation
    strictly before), ``__next1``/``__next2`` (strictly after) as structs
    (x, y), and ``__n_obs`` (observations of the entity).
    """
    df = df.withColumn("__x", position(keys, order))
    df = df.withColumn("__obs", F.when(F.col(observed).isNotNull(),
                                       F.struct(F.col("__x").alias("x"),
                                                F.col(observed).alias("y"))))
    return df.select(
        "*",
        _offset_ignore_nulls("lag", "__obs", 1, keys, order).alias("__prev1"),
        _offset_ignore_nulls("lag", "__obs", 2, keys, order).alias("__prev2"),
        _offset_ignore_nulls("lead", "__obs", 1, keys, order).alias("__next1"),
        _offset_ignore_nulls("lead", "__obs", 2, keys, order).alias("__next2"),
        F.count(F.col(observed)).over(Window.partitionBy(*keys)).alias("__n_obs"),
    )


def linear_estimate(df: DataFrame, keys: Sequence[str], order: str, observed: str,
                    out: str = "estimate", floor: float | None = 0.0) -> DataFrame:
    """Piecewise-linear interpolation and extrapolation at both ends.

    With two or more observations per entity, observed rows keep their value
    and every other row lies on the line through its nearest observations on
    both sides; before the first (after the last) observation the line runs
    through the first two (last two).  The result is floored at ``floor``.
    With fewer than two observations it is the forward fill (NULL before the
    first).  Adds ``out`` (double); the input columns are kept.
    """
    a = with_anchors(df, keys, order, observed)
    prev1, prev2, next1, next2 = (F.col(c) for c in ("__prev1", "__prev2", "__next1", "__next2"))
    x = F.col("__x")
    unobserved = (F.when(prev1.isNotNull() & next1.isNotNull(), _line(prev1, next1, x))
                  .when(prev1.isNull(), _line(next1, next2, x))
                  .otherwise(_line(prev2, prev1, x)))
    line = F.when(F.col(observed).isNotNull(), F.col(observed)).otherwise(unobserved)
    if floor is not None:
        line = F.greatest(line, F.lit(float(floor)))
    carry = forward_fill(F.col(observed), keys, order)
    a = a.withColumn(out, F.when(F.col("__n_obs") >= 2, line).otherwise(carry))
    return a.drop("__x", "__obs", "__prev1", "__prev2", "__next1", "__next2", "__n_obs")


def geometric_interior(df: DataFrame, keys: Sequence[str], order: str, observed: str,
                       out: str = "geometric") -> DataFrame:
    """Fill interior gaps assuming steady relative growth.

    Observed rows (``observed`` above 0) keep their value.  A row between two
    observations gets exp of the line through (x_lo, ln y_lo) and
    (x_hi, ln y_hi); rows before the first or after the last observation get
    NULL.
    """
    logged = df.withColumn("__log", F.when(F.col(observed) > 0, F.ln(F.col(observed))))
    a = with_anchors(logged, keys, order, "__log")
    prev1, next1 = F.col("__prev1"), F.col("__next1")
    value = (F.when(F.col(observed) > 0, F.col(observed).cast("double"))
             .when(prev1.isNotNull() & next1.isNotNull(), F.exp(_line(prev1, next1, F.col("__x")))))
    a = a.withColumn(out, value)
    return a.drop("__log", "__x", "__obs", "__prev1", "__prev2", "__next1", "__next2", "__n_obs")


def relative_change(value: Column, keys: Sequence[str], order: str) -> Column:
    """f / previous f - 1, with f the value carried forward over NULLs.

    NULL on the first row, where f or the previous f is NULL, and where the
    previous f is 0.
    """
    f = forward_fill(value, keys, order)
    # The carried-forward value of the previous row equals the last non-NULL
    # value strictly before the row.
    prev_w = _window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(value, ignorenulls=True).over(prev_w)
    return F.try_divide(f, prev) - F.lit(1.0)
