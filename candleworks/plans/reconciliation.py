"""Loaded hourly candles against the candles that the trades behind them give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.operators.candles import candles_from_trades
from candleworks.schema import CANDLE_COLUMNS, CANDLE_KEY

MEASURES = [c for c in CANDLE_COLUMNS if c not in (*CANDLE_KEY, "close_time")]


def candles_from_agg_trades(agg_trades: DataFrame) -> DataFrame:
    """Hourly candles of aggregate trades, redelivered messages counted once.

    An aggregate trade stands for all single trades from its first to its
    last trade id.
    """
    messages = agg_trades.dropDuplicates(["symbol", "agg_id"]).withColumnRenamed("agg_id", "trade_id")
    return candles_from_trades(
        messages,
        deduplicate=False,
        trades_in_row=F.col("last_trade_id") - F.col("first_trade_id") + F.lit(1),
    )


def _side_by_side(traded: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per symbol and hour with either candle: structs ``traded`` and ``loaded``."""
    values = F.struct("close_time", *MEASURES)
    return traded.select(*CANDLE_KEY, values.alias("traded")).join(
        loaded.select(*CANDLE_KEY, values.alias("loaded")), CANDLE_KEY, "full_outer"
    )


def _agree(measure: str, tolerance: float) -> Column:
    a, b = F.col(f"traded.{measure}"), F.col(f"loaded.{measure}")
    return F.coalesce(F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def reconcile(traded: DataFrame, loaded: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare both candles of every hour from a symbol's first to its last hour with trades.

    ``status`` is 'match', 'differs' (``differing`` then names the measures),
    'no_candle' or 'no_trades'.  A loaded candle without trades matches an
    hour without trades.  A NULL measure agrees with nothing.
    """
    span = traded.groupBy("symbol").agg(F.min("open_time").alias("_first"), F.max("open_time").alias("_last"))
    covered = loaded.join(span, "symbol").where(F.col("open_time").between(F.col("_first"), F.col("_last")))
    differing = F.sort_array(F.array_compact(F.array(*[F.when(~_agree(m, tolerance), m) for m in MEASURES])))
    status = (
        F.when(F.col("loaded").isNull(), "no_candle")
        .when(F.col("traded").isNull() & (F.col("loaded.number_of_trades") == 0), "match")
        .when(F.col("traded").isNull(), "no_trades")
        .when(F.size("_differing") == 0, "match")
        .otherwise("differs")
    )
    return (
        _side_by_side(traded, covered)
        .withColumn("_differing", differing)
        .withColumn("status", status)
        .select(
            *CANDLE_KEY,
            "status",
            F.when(F.col("status") == "differs", F.col("_differing"))
            .otherwise(F.array().cast("array<string>"))
            .alias("differing"),
            F.col("traded.quote_volume").alias("trade_quote_volume"),
            F.col("loaded.quote_volume").alias("candle_quote_volume"),
        )
    )


def repair(traded: DataFrame, loaded: DataFrame) -> DataFrame:
    """Loaded candles with missing hours and NULL measures filled from trades.

    ``source`` is 'trades' for a filled hour, 'completed' for a candle with
    at least one filled measure, else 'loaded'.  Loaded values always stay.
    """
    filled = [F.col(f"loaded.{m}").isNull() & F.col(f"traded.{m}").isNotNull() for m in MEASURES]
    source = (
        F.when(F.col("loaded").isNull(), "trades")
        .when(F.array_contains(F.array(*filled), True), "completed")
        .otherwise("loaded")
    )
    values = [F.coalesce(f"loaded.{c}", f"traded.{c}").alias(c) for c in ("close_time", *MEASURES)]
    return _side_by_side(traded, loaded).select(*CANDLE_KEY, *values, source.alias("source"))
