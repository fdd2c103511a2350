"""Volume anomalies: hours far above the symbol's trailing volume baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_HOUR, anomaly_label, round_half_away
from candleworks.operators.blocks import DEFAULT_BLOCK_ROWS, lay_out_series, time_blocks
from candleworks.operators.ranking import top_k
from candleworks.operators.series import with_returns, with_volume_baseline
from candleworks.plans.reference_sql import RETURNS_CTE

ANOMALY_COLUMNS = [
    "symbol",
    "open_time",
    "quote_volume",
    "avg_volume_7d",
    "volume_z_score",
    "abs_return",
    "number_of_trades",
]


def rolling_volume_baseline(
    candles: DataFrame, rows: int = 168, block_rows: int | None = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Trailing ``rows``-candle volume baseline and unrounded z-score for every candle."""
    laid, keys, keep_home = lay_out_series(candles, rows, block_rows)
    out = keep_home(with_volume_baseline(laid, rows, keys=keys))
    return out.select(
        "symbol",
        "open_time",
        "quote_volume",
        "avg_volume_7d",
        "std_volume_7d",
        F.col("volume_z").alias("volume_z_score"),
    )


def volume_anomalies(
    candles: DataFrame,
    rows: int = 168,
    threshold: float = 3.0,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Candles whose quote volume lies more than ``threshold`` deviations above the baseline.

    One-sided and strict on the unrounded z-score; the reported score is
    rounded to 2 places.  A collapse in volume, or a spike after a perfectly
    flat baseline (zero deviation), is never flagged.  Series run in row
    blocks of ``block_rows`` (``None``: one partition per symbol), so a hot
    symbol's 168-row frames spread over many tasks.
    """
    laid, keys, keep_home = lay_out_series(candles, rows, block_rows)
    scored = keep_home(with_volume_baseline(with_returns(laid, keys), rows, keys=keys))
    flagged = scored.where(F.col("volume_z") > F.lit(threshold))
    return flagged.withColumn("volume_z_score", round_half_away("volume_z", 2)).select(
        *ANOMALY_COLUMNS
    )


def anomaly_count(anomalies: DataFrame) -> DataFrame:
    """Number of flagged hours; zero still gives one row."""
    return anomalies.agg(F.count(F.lit(1)).alias("anomalies"))


def anomaly_order() -> list:
    return [F.col("volume_z_score").desc(), F.col("symbol").asc(), F.col("open_time").asc()]


def anomaly_preview(anomalies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` strongest anomalies with all their columns."""
    return top_k(anomalies, anomaly_order(), n).select("position", *ANOMALY_COLUMNS)


def top_anomalies(anomalies: DataFrame, n: int = 15, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` strongest anomalies, of each group ``by`` if given, labelled for the anomaly chart.

    ``symbol_code`` is the symbol's zero-based place in the alphabetical list
    of symbols among these rows; it is computed on at most ``n`` rows.
    """
    head = top_k(anomalies, anomaly_order(), n, by=by)
    code = F.dense_rank().over(Window.partitionBy(*by).orderBy("symbol")) - F.lit(1)
    return head.select(
        *by,
        "position",
        "symbol",
        "open_time",
        "volume_z_score",
        anomaly_label("symbol", "open_time").alias("label"),
        code.cast("long").alias("symbol_code"),
    )


def repeated_anomalies(anomalies: DataFrame, hours: int = 24, min_count: int = 2) -> DataFrame:
    """Anomalies with at least ``min_count`` flags of the same symbol in (t - hours, t].

    A range frame on epoch microseconds measures time, not rows; it runs
    in per-symbol time buckets that carry the last ``hours`` before them.
    """
    us = F.unix_micros("open_time")
    span = hours * MICROS_PER_HOUR
    frame = Window.partitionBy("symbol", "_tb").orderBy(us).rangeBetween(-(span - 1), 0)
    counted = time_blocks(anomalies, span).withColumn(
        "anomalies_24h", F.count(F.lit(1)).over(frame)
    )
    return counted.where(F.col("_home") & (F.col("anomalies_24h") >= min_count)).select(
        "symbol", "open_time", "volume_z_score", "anomalies_24h"
    )


# Baseline of the 168 preceding candles for every candle (DuckDB).
ROLLING_VOLUME_BASELINE_SQL = f"""
WITH {RETURNS_CTE},
base AS (
    SELECT symbol, open_time, quote_volume,
           avg(quote_volume) OVER w AS avg_volume_7d,
           stddev_samp(quote_volume) OVER w AS std_volume_7d
    FROM candles
    WINDOW w AS (PARTITION BY symbol ORDER BY open_time
                 ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT *, (quote_volume - avg_volume_7d) / NULLIF(std_volume_7d, 0) AS volume_z_score
FROM base
"""
