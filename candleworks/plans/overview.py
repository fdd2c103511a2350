"""Figures across assets: return correlations, the watchlist and the whole market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import lookback, safe_divide
from candleworks.operators.blocks import with_row_numbers
from candleworks.plans import anomalies as anomaly_plans
from candleworks.plans import health, regimes as regime_plans, report, sessions
from candleworks.plans.reference_sql import RETURNS_CTE


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson correlation of hourly returns for every two symbols that share an hour.

    The pairs are the result itself.  They form per hour, so a task holds
    some hours of all symbols, and are summed up there before the shuffle.
    ``correlation`` is NULL with fewer than two shared hours or when a
    symbol's returns never change over them.
    """
    known = returns.where(F.col("log_return").isNotNull())
    a = known.select("open_time", F.col("symbol").alias("symbol_a"), F.col("log_return").alias("_a"))
    b = known.select("open_time", F.col("symbol").alias("symbol_b"), F.col("log_return").alias("_b"))
    sums = (
        a.join(b, "open_time")
        .where(F.col("symbol_a") < F.col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.covar_pop("_a", "_b").alias("_together"),
            F.stddev_pop("_a").alias("_sd_a"),
            F.stddev_pop("_b").alias("_sd_b"),
            ((F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))).alias("_vary"),
        )
    )
    ratio = safe_divide(safe_divide("_together", "_sd_a"), "_sd_b")
    bounded = F.when(ratio > 1.0, 1.0).when(ratio < -1.0, -1.0).otherwise(ratio)
    return sums.select("symbol_a", "symbol_b", "hours", F.when(F.col("_vary"), bounded).alias("correlation"))


def asset_profiles(candles: DataFrame, returns: DataFrame) -> DataFrame:
    """Per symbol: its share of all volume, how it follows the market, and the mean size of its trades.

    The market's return of an hour is the plain mean over all symbols.  ``beta``
    is the covariance with it over its variance, in the hours where the symbol
    has a return; NULL with fewer than two, or if the market's are all equal.
    """
    known = returns.where(F.col("log_return").isNotNull())
    market = known.groupBy("open_time").agg(F.avg("log_return").alias("_market"))  # one row an hour
    moves = known.join(market, "open_time").groupBy("symbol").agg(
        F.when(
            F.min("_market") < F.max("_market"),
            safe_divide(F.covar_pop("log_return", "_market"), F.var_pop("_market")),
        ).alias("beta")
    )
    both = F.col("quote_volume").isNotNull() & F.col("number_of_trades").isNotNull()
    sums = candles.groupBy("symbol").agg(
        F.sum("quote_volume").alias("_volume"),
        safe_divide(
            F.sum(F.when(both, F.col("quote_volume"))), F.sum(F.when(both, F.col("number_of_trades")))
        ).alias("avg_trade_size"),
    )
    total = candles.agg(F.sum("quote_volume").alias("_total"))  # one row
    return (
        sums.crossJoin(F.broadcast(total)).join(moves, "symbol", "left")
        .select("symbol", safe_divide("_volume", "_total").alias("volume_share"), "beta", "avg_trade_size")
    )


def recent_liquidity(candles: DataFrame, rows: int = 24, median_rows: int = 720) -> DataFrame:
    """Per symbol: mean quote volume of the latest ``rows`` candles and that measure's trailing median.

    Only the candles that the two figures reach back to enter a window.
    """
    latest = candles.groupBy("symbol").agg(F.max("open_time").alias("as_of"), F.count(F.lit(1)).alias("_rows"))
    ago = F.col("_rows") - F.lit(1) - F.col("_rn")
    recent = (
        with_row_numbers(candles.select("symbol", "open_time", "quote_volume"))
        .join(latest, "symbol")
        .withColumn("_ago", ago)
        .where(F.col("_ago") < median_rows + rows)
    )
    frame = Window.partitionBy("symbol").orderBy("open_time").rowsBetween(-(rows - 1), 0)
    measured = recent.withColumn("_mean", F.avg("quote_volume").over(frame))
    return measured.groupBy("symbol").agg(
        F.max("as_of").alias("as_of"),
        F.max(F.when(F.col("_ago") == 0, F.col("_mean"))).alias("liquidity_24h"),
        F.median(F.when(F.col("_ago").between(1, median_rows), F.col("_mean"))).alias("liquidity_median_30d"),
    )


def asset_watchlist(
    candles: DataFrame, anomalies: DataFrame, regimes: DataFrame, stress_ratio: float = 0.6
) -> DataFrame:
    """Judge every symbol at its latest candle; what cannot be judged is false.

    ``unusual_activity``: a volume anomaly in the last 24 hours.
    ``volatility_expansion``: the latest candle's regime is expansion.
    ``liquidity_stress``: the last day's mean volume is at most
    ``stress_ratio`` of its usual level.
    """
    liquidity = recent_liquidity(candles)
    as_of = liquidity.select("symbol", "as_of")
    unusual = (
        anomalies.select("symbol", "open_time")
        .join(as_of, "symbol")
        .where(F.col("open_time") > lookback("as_of", hours=24))
        .select("symbol", F.lit(True).alias("_unusual"))
        .distinct()
    )
    expanding = regimes.where(F.col("volatility_regime") == "expansion").select(
        "symbol", F.col("open_time").alias("as_of"), F.lit(True).alias("_expanding")
    )
    ratio = safe_divide("liquidity_24h", "liquidity_median_30d")
    no = F.lit(False)
    return (
        liquidity.withColumn("liquidity_ratio", ratio)
        .join(unusual, "symbol", "left")
        .join(expanding, ["symbol", "as_of"], "left")
        .select(
            "symbol",
            "as_of",
            F.coalesce("_unusual", no).alias("unusual_activity"),
            F.coalesce("_expanding", no).alias("volatility_expansion"),
            "liquidity_24h",
            "liquidity_median_30d",
            "liquidity_ratio",
            F.coalesce(F.col("liquidity_ratio") <= stress_ratio, no).alias("liquidity_stress"),
        )
    )


def market_report(candles: DataFrame, anomalies: DataFrame, regimes: DataFrame, components: DataFrame) -> DataFrame:
    """The report's figures side by side, one row per symbol.

    Each figure is that of the analysis of its own; this only joins them.
    Counts are 0 and other figures NULL where an analysis has no row.
    """
    strongest = F.struct(-F.col("volume_z_score"), F.col("open_time"))
    by_session = sessions.session_concentration(candles).where("concentrated")
    repeated = anomaly_plans.repeated_anomalies(anomalies)
    flips = regime_plans.regime_flips(regimes)
    parts = [
        report.report_trend(candles),
        anomalies.groupBy("symbol").agg(
            F.count(F.lit(1)).alias("anomalies"), F.min_by("open_time", strongest).alias("top_anomaly")
        ),
        repeated.groupBy("symbol").agg(F.count(F.lit(1)).alias("repeated_anomalies")),
        regime_plans.regime_counts(regimes),
        flips.groupBy("symbol").agg(F.count(F.lit(1)).alias("regime_flips")),
        by_session.select("symbol", F.col("trading_session").alias("concentrated_session")),
        sessions.thin_sessions(sessions.session_analysis(candles)).select(
            "symbol", F.col("trading_session").alias("thin_session")
        ),
        health.health_ranking(health.present_scores(components)).withColumnRenamed("rank", "health_rank"),
        health.weakest_assets(components, n=None).select("symbol", "main_weakness"),
    ]
    out = report.symbol_coverage(candles).drop("rows")
    for part in parts:
        out = out.join(part, "symbol", "left")
    counts = ["anomalies", "repeated_anomalies", "compression", "expansion", "normal", "regime_flips"]
    return out.na.fill(0, counts).select(
        "symbol", "first", "last", "volume_ratio", "volatility_ratio",
        "anomalies", "repeated_anomalies", "top_anomaly",
        "compression", "expansion", "normal", "regime_flips",
        "concentrated_session", "thin_session",
        "health_rank", "market_health_score", "main_weakness",
    )


# Correlation of the returns of every two symbols (DuckDB).
RETURN_CORRELATIONS_SQL = f"""
WITH {RETURNS_CTE}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM ret a JOIN ret b ON a.open_time = b.open_time AND a.symbol < b.symbol
WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
GROUP BY 1, 2
"""

# Weight, market sensitivity and trade size of each symbol (DuckDB).
ASSET_PROFILES_SQL = f"""
WITH {RETURNS_CTE},
market AS (SELECT open_time, avg(log_return) AS market FROM ret GROUP BY open_time),
moves AS (
    SELECT symbol, CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta
    FROM ret JOIN market USING (open_time) WHERE log_return IS NOT NULL GROUP BY symbol
)
SELECT symbol, sum(quote_volume) / NULLIF((SELECT sum(quote_volume) FROM candles), 0) AS volume_share,
       any_value(beta) AS beta,
       sum(quote_volume) FILTER (number_of_trades IS NOT NULL)
         / NULLIF(sum(number_of_trades) FILTER (quote_volume IS NOT NULL), 0) AS avg_trade_size
FROM candles LEFT JOIN moves USING (symbol) GROUP BY symbol
"""
