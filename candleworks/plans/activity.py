"""Activity by symbol, month and trading session with all subtotals, from small stored sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import trading_session, utc_day
from candleworks.operators.series import with_returns
from candleworks.plans.reference_sql import RETURNS_CTE

CELL_SCHEMA = (
    "symbol string, day timestamp, trading_session string, candles long, volumes long, quote_volume double, "
    "counted long, trades long, returns long, mean_return double, spread double"
)


def activity_cells(candles: DataFrame) -> DataFrame:
    """Per symbol, UTC day and session: counts and sums, and the mean and spread of the log returns.

    The spread is the sum of squared distances from the mean.  Cells can be
    merged into any larger group without the candles behind them.
    """
    moves = with_returns(candles)
    return moves.groupBy(
        "symbol", utc_day("open_time").alias("day"), trading_session("open_time").alias("trading_session")
    ).agg(
        F.count(F.lit(1)).alias("candles"),
        F.count("quote_volume").alias("volumes"),
        F.sum("quote_volume").alias("quote_volume"),
        F.count("number_of_trades").alias("counted"),
        F.sum("number_of_trades").alias("trades"),
        F.count("log_return").alias("returns"),
        F.avg("log_return").alias("mean_return"),
        (F.var_pop("log_return") * F.count("log_return")).alias("spread"),
    )


def activity_rollup(cells: DataFrame) -> DataFrame:
    """Activity for each set of the dimensions symbol, month and session, from all three to none.

    A null dimension stands for all its values together.  Volatility is the
    sample deviation of the hourly log returns, pooled across the group.
    """
    weighted = F.col("returns") * F.col("mean_return")
    month = F.date_trunc("MONTH", "day")
    totals = (
        cells.withColumn("month", month)
        .cube("symbol", "month", "trading_session")
        .agg(
            F.sum("candles").alias("candles"),
            F.sum("quote_volume").alias("quote_volume"),
            F.sum("trades").alias("trades"),
            F.sum("volumes").alias("_volumes"),
            F.sum("counted").alias("_counted"),
            F.sum("returns").alias("_returns"),
            (
                F.sum("spread") + F.sum(weighted * F.col("mean_return"))
                - F.try_divide(F.sum(weighted) * F.sum(weighted), F.sum("returns"))
            ).alias("_spread"),
        )
    )
    return totals.where("candles > 0").select(
        "symbol", "month", "trading_session", "candles", "quote_volume", "trades",
        F.try_divide("quote_volume", "_volumes").alias("avg_quote_volume"),
        F.try_divide("trades", "_counted").alias("avg_trades"),
        F.when(F.col("_returns") > 1, F.sqrt(F.greatest("_spread", F.lit(0.0)) / (F.col("_returns") - 1))).alias("volatility"),
    )


# Activity for all eight sets of dimensions, straight from the candles (DuckDB).
ACTIVITY_ROLLUP_SQL = f"""
WITH {RETURNS_CTE},
cells AS (
    SELECT *, date_trunc('month', open_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month,
           ['Asia', 'Europe', 'US'][CAST(hour(open_time AT TIME ZONE 'UTC') // 8 + 1 AS INT)] AS trading_session
    FROM ret
)
SELECT symbol, month, trading_session, count(*) AS candles, sum(quote_volume) AS quote_volume,
       CAST(sum(number_of_trades) AS BIGINT) AS trades, avg(quote_volume) AS avg_quote_volume,
       avg(number_of_trades) AS avg_trades, stddev_samp(log_return) AS volatility
FROM cells GROUP BY CUBE (symbol, month, trading_session)
"""
