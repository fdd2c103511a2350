"""Trading-session and hour-of-day activity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import safe_divide, trading_session, utc_hour
from candleworks.operators.series import with_returns
from candleworks.plans.reference_sql import CURRENT_CANDLES_CTE, utc_hour_sql
from candleworks.schema import REGIMES

HOURS = list(range(24))


def session_analysis(candles: DataFrame) -> DataFrame:
    """Candle count and mean volume, trades and absolute return per symbol and session.

    Returns are taken over the whole series first, so a session's first
    candle uses the close just before it.
    """
    r = with_returns(candles)
    return r.groupBy("symbol", trading_session("open_time").alias("trading_session")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("quote_volume").alias("avg_quote_volume"),
        F.avg("number_of_trades").alias("avg_trades"),
        F.avg("abs_return").alias("avg_abs_return"),
    )


def session_concentration(candles: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each session's share of the symbol's quote volume; flagged when above ``threshold``."""
    per = candles.groupBy("symbol", trading_session("open_time").alias("trading_session")).agg(
        F.sum("quote_volume").alias("quote_volume")
    )
    total = F.sum("quote_volume").over(Window.partitionBy("symbol"))
    share = safe_divide(F.col("quote_volume"), total)
    return per.withColumn("share", share).withColumn(
        "concentrated", F.coalesce(F.col("share") > F.lit(threshold), F.lit(False))
    )


def thin_sessions(sessions: DataFrame) -> DataFrame:
    """Per symbol, the session with the lowest mean quote volume (ties by name)."""
    w = Window.partitionBy("symbol").orderBy(
        F.col("avg_quote_volume").asc(), F.col("trading_session").asc()
    )
    return (
        sessions.where(F.col("avg_quote_volume").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("symbol", "trading_session", "avg_quote_volume")
    )


def session_regime_mix(regimes: DataFrame) -> DataFrame:
    """Per symbol and trading session, how its labelled hours split across the three regimes.

    ``hours`` counts the session's regime rows; each share is the fraction
    of them in that regime, so the three shares sum to 1.  Shows whether
    wild or calm volatility clusters in one session.
    """
    session = trading_session("open_time")
    counted = regimes.groupBy("symbol", session.alias("trading_session")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[
            F.count(F.when(F.col("volatility_regime") == r, F.lit(1))).alias(f"_{r}")
            for r in REGIMES
        ],
    )
    return counted.select(
        "symbol",
        "trading_session",
        "hours",
        *[(F.col(f"_{r}") / F.col("hours")).alias(f"{r}_share") for r in REGIMES],
    )


def hourly_volume_profile(candles: DataFrame) -> DataFrame:
    """Mean quote volume per symbol and UTC hour of the candle start."""
    return candles.groupBy("symbol", utc_hour("open_time").alias("utc_hour")).agg(
        F.avg("quote_volume").alias("avg_quote_volume")
    )


def hourly_volume_heatmap(candles: DataFrame) -> DataFrame:
    """Symbol by UTC hour matrix of mean quote volume, always 24 columns h00..h23.

    Conditional averages in one aggregate: an hour without candles or with
    only NULL volumes stays NULL.
    """
    hour = utc_hour("open_time")
    cells = [
        F.avg(F.when(hour == F.lit(h), F.col("quote_volume"))).alias(f"h{h:02d}")
        for h in HOURS
    ]
    return candles.groupBy("symbol").agg(*cells)


# Session shares of quote volume (DuckDB).
SESSION_CONCENTRATION_SQL = f"""
WITH {CURRENT_CANDLES_CTE},
s AS (
    SELECT symbol,
           CASE WHEN hour(open_time AT TIME ZONE 'UTC') BETWEEN 0 AND 7 THEN 'Asia'
                WHEN hour(open_time AT TIME ZONE 'UTC') BETWEEN 8 AND 15 THEN 'Europe'
                ELSE 'US' END AS trading_session,
           sum(quote_volume) AS quote_volume
    FROM candles GROUP BY 1, 2
),
t AS (SELECT *, quote_volume / NULLIF(sum(quote_volume) OVER (PARTITION BY symbol), 0) AS share FROM s)
SELECT symbol, trading_session, quote_volume, share, coalesce(share > 0.5, false) AS concentrated
FROM t
"""

# Mean quote volume per symbol and UTC hour (DuckDB).
HOURLY_VOLUME_PROFILE_SQL = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT symbol, {utc_hour_sql('open_time')} AS utc_hour, avg(quote_volume) AS avg_quote_volume
FROM candles GROUP BY 1, 2
"""

# The same as a 24-column matrix (DuckDB).
HOURLY_VOLUME_HEATMAP_SQL = (
    f"""
WITH {CURRENT_CANDLES_CTE}
SELECT symbol, """
    + ",\n       ".join(
        f"avg(quote_volume) FILTER (WHERE hour(open_time AT TIME ZONE 'UTC') = {h}) AS h{h:02d}"
        for h in HOURS
    )
    + """
FROM candles GROUP BY symbol
"""
)
