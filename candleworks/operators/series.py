"""Per-symbol series windows: returns, trailing baselines, rolling volatility
and the trailing median.

Every window uses the same partitioning (symbol) and order (open_time), so
Catalyst stacks them over one exchange and one sort.  Frames count rows,
not hours: a missing hour is bridged, never filled.  A symbol's hourly
series is bounded by its time span (8,784 rows a year), so one symbol per
window partition stays small while the number of symbols carries the scale.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks.functions.columns import MICROS_PER_DAY, floor_time, log_return_of, safe_divide


def series_window(keys: tuple[str, ...] = ("symbol",), order: str = "open_time") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def _neighbour(df: DataFrame, value: str, out: str, bucket_days: int, later: bool) -> DataFrame:
    bucketed = df.withColumn("_nb", floor_time("open_time", bucket_days * MICROS_PER_DAY))
    pick = F.max_by if not later else F.min_by
    edge = (
        bucketed.groupBy("symbol", "_nb")
        .agg(pick(value, "open_time").alias("_edge"))
        .withColumn(
            "_carry",
            (F.lead if later else F.lag)("_edge").over(
                Window.partitionBy("symbol").orderBy("_nb")
            ),
        )
        .drop("_edge")
    )
    w = Window.partitionBy("symbol", "_nb").orderBy(
        F.col("open_time").desc() if later else F.col("open_time").asc()
    )
    neighbour = F.when(F.row_number().over(w) == 1, F.col("_carry")).otherwise(
        F.lag(value).over(w)
    )
    return bucketed.join(edge, ["symbol", "_nb"]).withColumn(out, neighbour).drop("_nb", "_carry")


def with_previous(df: DataFrame, value: str, out: str, bucket_days: int = 30) -> DataFrame:
    """Add ``out``: ``value`` of the symbol's preceding row by open_time, however far back.

    The series is cut into ``bucket_days`` time buckets so that a hot
    symbol spreads over many tasks.  Each bucket's first row takes the
    value from a small table of every bucket's last row (one row per symbol
    and bucket, broadcast by AQE when small); the others from the row
    before them.  NULL on the symbol's first row.
    """
    return _neighbour(df, value, out, bucket_days, later=False)


def with_next(df: DataFrame, value: str, out: str, bucket_days: int = 30) -> DataFrame:
    """Add ``out``: ``value`` of the symbol's following row by open_time (bucketed like ``with_previous``)."""
    return _neighbour(df, value, out, bucket_days, later=True)


def with_returns(
    candles: DataFrame, keys: tuple[str, ...] | None = None, bucket_days: int = 30
) -> DataFrame:
    """Add ``log_return`` = ln(close / previous close) and ``abs_return``.

    The previous candle is the symbol's preceding row by open_time however
    far back it lies.  NULL on the first row, when either close is NULL or
    when the ratio is not positive.

    With ``keys`` (for example row blocks that already carry their
    look-back) the previous row is taken inside those partitions; without,
    it comes from ``with_previous``, which spreads a hot symbol over time
    buckets.
    """
    if keys is not None:
        prev = F.lag("close").over(series_window(keys))
        with_prev = candles.withColumn("_prev_close", prev)
    else:
        with_prev = with_previous(candles, "close", "_prev_close", bucket_days)
    return (
        with_prev.withColumn("log_return", log_return_of("close", "_prev_close"))
        .withColumn("abs_return", F.abs("log_return"))
        .drop("_prev_close")
    )


def with_preceding_moments(
    df: DataFrame, value: str, rows: int, mean: str, deviation: str, keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Add the ``mean`` and sample ``deviation`` of the non-NULL ``value`` over the ``rows`` preceding rows.

    A sliding frame would be summed anew for every row.  Here the series is
    cut into stretches of ``rows`` rows, so that every frame is the end of
    one stretch and the beginning of the next.  Moments of all beginnings
    and all ends are running aggregates; two of them are merged for each
    row, at a cost that does not depend on ``rows``.  Merging adds squares
    only, so large values do not cancel.  Equal values deviate by exactly 0.
    """
    series = series_window(keys)
    stretch = Window.partitionBy(*keys, "_stretch")

    def moments(frame: WindowSpec) -> Column:
        return F.struct(
            F.count(value).over(frame).alias("n"),
            F.avg(value).over(frame).alias("mean"),
            (F.var_pop(value).over(frame) * F.count(value).over(frame)).alias("squares"),
            F.min(value).over(frame).alias("low"),
            F.max(value).over(frame).alias("high"),
        )

    begun = stretch.orderBy("open_time").rowsBetween(Window.unboundedPreceding, -1)
    left = stretch.orderBy(F.col("open_time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    parts = (
        df.withColumn("_stretch", F.floor((F.row_number().over(series) - 1) / F.lit(rows)))
        .withColumn("_left", moments(left))
        .withColumn("_begun", moments(begun))
        .withColumn("_left", F.lag("_left", rows).over(series))
    )

    def both(field: str) -> list[Column]:
        return [F.coalesce(F.col(f"{part}.{field}"), F.lit(0)) for part in ("_left", "_begun")]

    (n_left, n_begun), (mean_left, mean_begun) = both("n"), both("mean")
    n = n_left + n_begun
    apart = F.when((n_left > 0) & (n_begun > 0), mean_begun - mean_left).otherwise(0.0)
    squares = sum(both("squares"), apart * apart * n_left * n_begun / n)
    low, high = F.least("_left.low", "_begun.low"), F.greatest("_left.high", "_begun.high")
    return (
        parts.withColumn(mean, F.when(n > 0, (mean_left * n_left + mean_begun * n_begun) / n))
        .withColumn(deviation, F.when(n > 1, F.when(low == high, high - low).otherwise(F.sqrt(squares / (n - 1)))))
        .drop("_stretch", "_left", "_begun")
    )


def with_volume_baseline(
    df: DataFrame, rows: int = 168, value: str = "quote_volume", keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Mean, sample deviation and z-score of ``value`` against the ``rows`` preceding rows.

    The current row is excluded and there is no warm-up: two earlier values
    already make a baseline.  The z-score is NULL when the deviation is NULL
    or zero, or the value is NULL.
    """
    return with_preceding_moments(df, value, rows, "avg_volume_7d", "std_volume_7d", keys).withColumn(
        "volume_z", safe_divide(F.col(value) - F.col("avg_volume_7d"), F.col("std_volume_7d"))
    )


def with_rolling_volatility(
    df: DataFrame, rows: int = 24, keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """``vol_24h``: sample deviation of log returns over the row and its ``rows - 1`` predecessors."""
    frame = series_window(keys).rowsBetween(-(rows - 1), 0)
    return df.withColumn("vol_24h", F.stddev_samp("log_return").over(frame))


def _trailing_median_fn(value: str, out: str, rows: int):
    def trailing_median(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("open_time", kind="stable")
        prior = pdf[value].astype("float64").shift(1)
        pdf[out] = prior.rolling(rows, min_periods=1).median()
        return pdf

    return trailing_median


def with_trailing_median(
    df: DataFrame,
    value: str = "vol_24h",
    out: str = "vol_median_30d",
    rows: int = 720,
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Exact interpolated median of the non-NULL ``value`` over the ``rows`` preceding rows.

    Spark's ``percentile`` over a sliding frame recomputes the whole frame
    for every row; a grouped pandas step runs an O(log rows) sliding median
    instead.  It consumes the symbol partitioning the preceding windows
    already made, so it adds no exchange.
    """
    schema = T.StructType(
        list(df.schema.fields) + [T.StructField(out, T.DoubleType(), True)]
    )
    return df.groupBy(*keys).applyInPandas(
        _trailing_median_fn(value, out, rows), schema=schema
    )
