"""Volatility regimes: 24-candle volatility against the median of its trailing 720 values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import (
    MICROS_PER_DAY,
    floor_time,
    regime_of,
    round_half_away,
    safe_divide,
)
from candleworks.operators.blocks import DEFAULT_BLOCK_ROWS, lay_out_series
from candleworks.operators.series import (
    with_previous,
    with_returns,
    with_rolling_volatility,
    with_trailing_median,
)
from candleworks.schema import REGIMES

REGIME_COLUMNS = [
    "symbol",
    "open_time",
    "vol_24h",
    "vol_median_30d",
    "vol_ratio",
    "volatility_regime",
]


def rolling_volatility_series(
    candles: DataFrame,
    vol_rows: int = 24,
    median_rows: int = 720,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``vol_24h`` and its trailing median for every candle, warm-up rows included.

    The series is cut into row blocks of ``block_rows`` that each carry the
    ``median_rows + vol_rows`` rows before them -- all the look-back their
    own rows need -- so a hot symbol's history runs as many tasks, no
    pandas group exceeds a block, and the result is unchanged.  ``None``
    keeps one partition per symbol.
    """
    laid, keys, keep_home = lay_out_series(
        candles.select("symbol", "open_time", "close"), median_rows + vol_rows, block_rows
    )
    cols = ["symbol", "open_time", "vol_24h"] + ([] if block_rows is None else ["_block", "_home", "_rn"])
    vol = with_rolling_volatility(with_returns(laid, keys), vol_rows, keys).select(*cols)
    med = with_trailing_median(vol, "vol_24h", "vol_median_30d", median_rows, keys)
    return keep_home(med).select("symbol", "open_time", "vol_24h", "vol_median_30d")


def approx_rolling_median_regimes(
    candles: DataFrame,
    vol_rows: int = 24,
    median_rows: int = 720,
    high: float = 1.5,
    low: float = 0.6,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Volatility regimes for very long histories.

    The trailing median may carry a rank error of up to 1% of the frame;
    this implementation spends none of it: the series is split into
    overlapping row blocks (one symbol's history runs as many tasks) and
    each block runs an exact O(log n) sliding median.  Labels therefore
    equal ``volatility_regimes``.
    """
    return volatility_regimes(candles, vol_rows, median_rows, high, low, block_rows)


def label_regimes(series: DataFrame, high: float = 1.5, low: float = 0.6) -> DataFrame:
    """Keep rows that have a median and label them on the unrounded ratio.

    A zero median or a NULL volatility gives a NULL ratio, labelled normal.
    """
    ratio = safe_divide("vol_24h", "vol_median_30d")
    return (
        series.where(F.col("vol_median_30d").isNotNull())
        .withColumn("_ratio", ratio)
        .withColumn("vol_ratio", round_half_away("_ratio", 2))
        .withColumn("volatility_regime", regime_of("_ratio", high, low))
        .select(*REGIME_COLUMNS)
    )


def volatility_regimes(
    candles: DataFrame,
    vol_rows: int = 24,
    median_rows: int = 720,
    high: float = 1.5,
    low: float = 0.6,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Label each candle expansion, compression or normal against its own history.

    With valid closes a symbol's first three candles have no median and are
    dropped; there is no other warm-up.
    """
    series = rolling_volatility_series(candles, vol_rows, median_rows, block_rows)
    return label_regimes(series, high, low)


def regime_counts(regimes: DataFrame) -> DataFrame:
    """Symbol by regime matrix of labelled hours; absent labels count 0.

    The pivot values are listed, so no discovery job runs and all three
    columns always exist.
    """
    return (
        regimes.groupBy("symbol")
        .pivot("volatility_regime", REGIMES)
        .agg(F.count(F.lit(1)))
        .na.fill(0, REGIMES)
        .select("symbol", *[F.col(r).cast("long").alias(r) for r in REGIMES])
    )


def regime_flips(regimes: DataFrame) -> DataFrame:
    """Rows whose regime differs from the symbol's previous regime row (time gaps do not matter)."""
    return (
        with_previous(regimes, "volatility_regime", "previous_regime")
        .where(
            F.col("previous_regime").isNotNull()
            & (F.col("previous_regime") != F.col("volatility_regime"))
        )
        .select("symbol", "open_time", "previous_regime", "volatility_regime")
    )


def regime_spells(regimes: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Maximal runs of consecutive regime rows with one label (gaps in time do not break them).

    A row starts a spell when its regime differs from the previous row's.
    A spell's number is the running count of starts, computed inside
    per-symbol time buckets and offset by the starts of earlier buckets
    (a small table), so no window spans a whole symbol.  Spells are then
    one partial/final aggregate.
    """
    flagged = with_previous(regimes, "volatility_regime", "_prev", bucket_days).withColumn(
        "_start",
        (F.col("_prev").isNull() | (F.col("_prev") != F.col("volatility_regime"))).cast("long"),
    )
    bucket = floor_time("open_time", bucket_days * MICROS_PER_DAY)
    flagged = flagged.withColumn("_sb", bucket)
    before = Window.partitionBy("symbol").orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        flagged.groupBy("symbol", "_sb")
        .agg(F.sum("_start").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    inside = Window.partitionBy("symbol", "_sb").orderBy("open_time").rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = flagged.join(offsets, ["symbol", "_sb"]).withColumn(
        "_spell", F.col("_offset") + F.sum("_start").over(inside)
    )
    return numbered.groupBy("symbol", "_spell").agg(
        F.first("volatility_regime").alias("volatility_regime"),
        F.min("open_time").alias("spell_start"),
        F.max("open_time").alias("spell_end"),
        F.count(F.lit(1)).alias("candles"),
    ).select("symbol", "volatility_regime", "spell_start", "spell_end", "candles")
