"""Figures of the monitoring report: period, coverage, trend, gaps and context tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_HOUR, regime_of, round_half_away, safe_divide
from candleworks.operators.blocks import DEFAULT_BLOCK_ROWS, lay_out_series
from candleworks.operators.series import (
    with_next,
    with_returns,
    with_rolling_volatility,
    with_trailing_median,
    with_volume_baseline,
)
from candleworks.plans.reference_sql import CURRENT_CANDLES_CTE, RETURNS_CTE


def report_period(candles: DataFrame) -> DataFrame:
    """First and last candle time, the number of symbols and their sorted list.

    Symbols are made distinct in a distributed step first, so the final
    one-row aggregate only sees one row per symbol.
    """
    per_symbol = candles.groupBy("symbol").agg(
        F.min("open_time").alias("first"), F.max("open_time").alias("last")
    )
    return per_symbol.agg(
        F.min("first").alias("first_open_time"),
        F.max("last").alias("last_open_time"),
        F.count("symbol").alias("symbol_count"),
        F.array_join(F.array_sort(F.collect_list("symbol")), ",").alias("symbols"),
    )


def symbol_coverage(candles: DataFrame) -> DataFrame:
    """Candle count and first and last candle time per symbol."""
    return candles.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("open_time").alias("first"),
        F.max("open_time").alias("last"),
    )


def report_trend(candles: DataFrame) -> DataFrame:
    """Later-half over earlier-half ratios of mean quote volume and of return volatility.

    The series splits at the midpoint of its own time span; the midpoint
    row belongs to the later half.  Returns are taken before splitting.
    """
    r = with_returns(candles)
    span = candles.groupBy("symbol").agg(
        F.unix_micros(F.min("open_time")).alias("_first_us"),
        F.unix_micros(F.max("open_time")).alias("_last_us"),
    )
    mid_us = F.col("_first_us") + F.floor((F.col("_last_us") - F.col("_first_us")) / F.lit(2))
    marked = r.join(span, "symbol").withColumn("_later", F.unix_micros("open_time") >= mid_us)
    later = F.col("_later")
    agg = marked.groupBy("symbol").agg(
        F.avg(F.when(later, F.col("quote_volume"))).alias("_vol_late"),
        F.avg(F.when(~later, F.col("quote_volume"))).alias("_vol_early"),
        F.stddev_samp(F.when(later, F.col("log_return"))).alias("_sd_late"),
        F.stddev_samp(F.when(~later, F.col("log_return"))).alias("_sd_early"),
    )
    return agg.select(
        "symbol",
        safe_divide("_vol_late", "_vol_early").alias("volume_ratio"),
        safe_divide("_sd_late", "_sd_early").alias("volatility_ratio"),
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Runs of missing hours between consecutive candles of each symbol."""
    us = F.unix_micros("open_time")
    nxt_us = F.unix_micros("_next")
    start_us = us + F.lit(MICROS_PER_HOUR)
    end_us = nxt_us - F.lit(MICROS_PER_HOUR)
    return (
        with_next(candles.select("symbol", "open_time"), "open_time", "_next")
        .where(nxt_us - us > F.lit(MICROS_PER_HOUR))
        .select(
            "symbol",
            F.timestamp_micros(start_us).alias("gap_start"),
            F.timestamp_micros(end_us).alias("gap_end"),
            (F.floor((end_us - start_us) / F.lit(MICROS_PER_HOUR)) + F.lit(1)).alias(
                "missing_hours"
            ),
        )
    )


def anomaly_regime_context(
    candles: DataFrame,
    rows: int = 168,
    threshold: float = 3.0,
    vol_rows: int = 24,
    median_rows: int = 720,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Each volume anomaly with the volatility regime and ratio of the same hour.

    Both measures come from one pass over the series (one layout, one sort,
    one pandas step), so no join is needed.  An anomaly among a symbol's
    first candles, which have no regime row, gets NULLs.
    """
    overlap = max(rows, median_rows + vol_rows)
    laid, keys, keep_home = lay_out_series(candles, overlap, block_rows)
    extra = [] if block_rows is None else ["_block", "_home", "_rn"]
    series = with_volume_baseline(
        with_rolling_volatility(with_returns(laid, keys), vol_rows, keys), rows, keys=keys
    ).select("symbol", "open_time", "vol_24h", "volume_z", *extra)
    series = keep_home(with_trailing_median(series, "vol_24h", "vol_median_30d", median_rows, keys))
    ratio = safe_divide("vol_24h", "vol_median_30d")
    has_regime = F.col("vol_median_30d").isNotNull()
    return series.where(F.col("volume_z") > F.lit(threshold)).select(
        "symbol",
        "open_time",
        round_half_away("volume_z", 2).alias("volume_z_score"),
        F.when(has_regime, regime_of(ratio)).alias("volatility_regime"),
        F.when(has_regime, round_half_away(ratio, 2)).alias("vol_ratio"),
    )


# Report period and symbols (DuckDB).
REPORT_PERIOD_SQL = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT min(open_time) AS first_open_time, max(open_time) AS last_open_time,
       count(DISTINCT symbol) AS symbol_count,
       string_agg(DISTINCT symbol, ',' ORDER BY symbol) AS symbols
FROM candles
"""

# Coverage per symbol (DuckDB).
SYMBOL_COVERAGE_SQL = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT symbol, count(*) AS rows, min(open_time) AS first, max(open_time) AS last
FROM candles GROUP BY symbol
"""

# Later over earlier half ratios (DuckDB).
REPORT_TREND_SQL = f"""
WITH {RETURNS_CTE},
m AS (
    SELECT *, epoch_us(min(open_time) OVER (PARTITION BY symbol))
              + (epoch_us(max(open_time) OVER (PARTITION BY symbol))
                 - epoch_us(min(open_time) OVER (PARTITION BY symbol))) // 2 AS mid
    FROM ret
),
a AS (
    SELECT symbol,
           avg(quote_volume) FILTER (WHERE epoch_us(open_time) >= mid) AS vl,
           avg(quote_volume) FILTER (WHERE epoch_us(open_time) < mid) AS ve,
           stddev_samp(log_return) FILTER (WHERE epoch_us(open_time) >= mid) AS sl,
           stddev_samp(log_return) FILTER (WHERE epoch_us(open_time) < mid) AS se
    FROM m GROUP BY symbol
)
SELECT symbol, vl / NULLIF(ve, 0) AS volume_ratio, sl / NULLIF(se, 0) AS volatility_ratio FROM a
"""

# Missing-hour runs (DuckDB).
CANDLE_GAPS_SQL = f"""
WITH {CURRENT_CANDLES_CTE},
n AS (SELECT symbol, open_time, lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS nxt FROM candles)
SELECT symbol, open_time + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(open_time)) // 3600000000 - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt > open_time + INTERVAL 1 HOUR
"""


# Current candles with returns (DuckDB).
CANDLE_RETURNS_SQL = f"""
WITH {RETURNS_CTE}
SELECT symbol, open_time, close, log_return, abs_return FROM ret
"""

# Four-hour candles aligned to UTC midnight (DuckDB).
RESAMPLE_KLINES_SQL = f"""
WITH {CURRENT_CANDLES_CTE},
b AS (
    SELECT *, to_timestamp((epoch_us(open_time) // 14400000000) * 14400) AS bucket FROM candles
)
SELECT symbol, bucket AS open_time,
       bucket + INTERVAL 4 HOUR - INTERVAL 1 MILLISECOND AS close_time,
       first(open ORDER BY open_time) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY open_time) AS close,
       sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       CAST(sum(number_of_trades) AS BIGINT) AS number_of_trades,
       sum(taker_buy_base_volume) AS taker_buy_base_volume,
       sum(taker_buy_quote_volume) AS taker_buy_quote_volume,
       count(*) AS candles
FROM b GROUP BY symbol, bucket
"""
