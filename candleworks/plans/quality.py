"""Data-quality checks: contradictory candles, daily-versus-hourly reconciliation,
and constraint violations per load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_HOUR, utc_day
from candleworks.operators.candles import current_klines
from candleworks.plans.reference_sql import CURRENT_CANDLES_CTE

def ohlc_checks(interval_micros: int = MICROS_PER_HOUR) -> list[tuple[str, Column]]:
    """Sanity checks in name order, each a condition that must not hold."""
    c = F.col
    expected_close = F.unix_micros("open_time") + F.lit(interval_micros - 1000)
    return [
        ("bad_close_time", F.unix_micros("close_time") != expected_close),
        ("close_out_of_range", (c("close") < c("low")) | (c("close") > c("high"))),
        ("high_below_low", c("high") < c("low")),
        (
            "negative_value",
            (c("volume") < 0)
            | (c("quote_volume") < 0)
            | (c("number_of_trades") < 0)
            | (c("taker_buy_base_volume") < 0)
            | (c("taker_buy_quote_volume") < 0),
        ),
        ("open_out_of_range", (c("open") < c("low")) | (c("open") > c("high"))),
        (
            "taker_exceeds_total",
            (c("taker_buy_base_volume") > c("volume"))
            | (c("taker_buy_quote_volume") > c("quote_volume")),
        ),
    ]


def with_sanity_reasons(candles: DataFrame, interval_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Add ``reasons``: the sorted names of the failed checks (a NULL input never fires)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in ohlc_checks(interval_micros)]
    return candles.withColumn("reasons", F.array_sort(F.array_compact(F.array(*flags))))


def ohlc_sanity_check(candles: DataFrame) -> DataFrame:
    """Candles whose values contradict each other, with the failed check names."""
    checked = with_sanity_reasons(candles)
    return checked.where(F.size("reasons") > 0)


def daily_bar_reconciliation(klines: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Compare every current daily candle with the day rebuilt from its current hourly candles.

    Both sides are aggregated to one row per symbol and day before they
    meet, so the join is between two compact tables co-partitioned by key.
    Daily candles start at UTC midnight.
    """
    current = current_klines(klines)
    daily = current.where(F.col("interval") == "1d").select(
        "symbol",
        F.col("open_time").alias("trading_day"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("quote_volume").alias("daily_quote_volume"),
    )
    t = F.col("open_time")
    hourly = (
        current.where(F.col("interval") == "1h")
        .groupBy("symbol", utc_day(t).alias("trading_day"))
        .agg(
            F.count(F.lit(1)).alias("hourly_candles"),
            F.min_by("open", t).alias("h_open"),
            F.max_by("close", t).alias("h_close"),
            F.max("high").alias("h_high"),
            F.min("low").alias("h_low"),
            F.sum("volume").alias("h_volume"),
            F.sum("quote_volume").alias("hourly_quote_volume"),
        )
    )
    joined = daily.join(hourly, ["symbol", "trading_day"], "left")

    def close_enough(a: str, b: str) -> F.Column:
        return F.abs(F.col(a) - F.col(b)) <= F.lit(rel_tol) * F.greatest(
            F.abs(F.col(a)), F.abs(F.col(b))
        )

    agree = (
        (F.col("hourly_candles") == 24)
        & (F.col("open") == F.col("h_open"))
        & (F.col("close") == F.col("h_close"))
        & (F.col("high") == F.col("h_high"))
        & (F.col("low") == F.col("h_low"))
        & close_enough("volume", "h_volume")
        & close_enough("daily_quote_volume", "hourly_quote_volume")
    )
    return joined.select(
        "symbol",
        "trading_day",
        F.coalesce(F.col("hourly_candles"), F.lit(0)).cast("long").alias("hourly_candles"),
        "daily_quote_volume",
        "hourly_quote_volume",
        F.coalesce(agree, F.lit(False)).alias("matches"),
    )


def validate_loads(
    loads: DataFrame,
    required: list[str] | None = None,
    key: list[str] | None = None,
    load_col: str = "ingested_at",
) -> DataFrame:
    """Constraint violations per load: NULL required values, and keys repeated within one load.

    Returns kind, the load, the key columns and ``rows`` (1 for a NULL
    violation, the repeat count for a duplicate key).
    """
    required = required or ["symbol", "interval", "open_time", "close_time"]
    key = key or ["symbol", "interval", "open_time"]
    any_null = None
    for c in required:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    nulls = loads.where(any_null).select(
        F.lit("null_required").alias("kind"), load_col, *key, F.lit(1).cast("long").alias("rows")
    )
    dups = (
        loads.groupBy(load_col, *key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("duplicate_key").alias("kind"), load_col, *key, "rows")
    )
    return nulls.unionByName(dups)


# Contradictory candles (DuckDB).
OHLC_SANITY_CHECK_SQL = f"""
WITH {CURRENT_CANDLES_CTE},
c AS (
    SELECT symbol, open_time, list_sort(list_filter([
        CASE WHEN epoch_us(close_time) <> epoch_us(open_time) + 3599999000 THEN 'bad_close_time' END,
        CASE WHEN close < low OR close > high THEN 'close_out_of_range' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN volume < 0 OR quote_volume < 0 OR number_of_trades < 0
                  OR taker_buy_base_volume < 0 OR taker_buy_quote_volume < 0 THEN 'negative_value' END,
        CASE WHEN open < low OR open > high THEN 'open_out_of_range' END,
        CASE WHEN taker_buy_base_volume > volume OR taker_buy_quote_volume > quote_volume
             THEN 'taker_exceeds_total' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM candles
)
SELECT * FROM c WHERE len(reasons) > 0
"""

# Daily candles against their hours (DuckDB).
DAILY_BAR_RECONCILIATION_SQL = """
WITH cur AS (
    SELECT * FROM klines
    QUALIFY row_number() OVER (PARTITION BY symbol, interval, open_time ORDER BY ingested_at DESC) = 1
),
d AS (SELECT * FROM cur WHERE interval = '1d'),
h AS (
    SELECT d.symbol, d.open_time AS trading_day, count(c.open_time) AS n,
           first(c.open ORDER BY c.open_time) AS h_open, last(c.close ORDER BY c.open_time) AS h_close,
           max(c.high) AS h_high, min(c.low) AS h_low, sum(c.volume) AS h_volume,
           sum(c.quote_volume) AS h_qv
    FROM d LEFT JOIN cur c ON c.interval = '1h' AND c.symbol = d.symbol
         AND c.open_time >= d.open_time AND c.open_time < d.open_time + INTERVAL 24 HOUR
    GROUP BY d.symbol, d.open_time
)
SELECT d.symbol, d.open_time AS trading_day, h.n AS hourly_candles,
       d.quote_volume AS daily_quote_volume, h.h_qv AS hourly_quote_volume,
       coalesce(h.n = 24 AND d.open = h.h_open AND d.close = h.h_close AND d.high = h.h_high
                AND d.low = h.h_low
                AND abs(d.volume - h.h_volume) <= 1e-6 * greatest(abs(d.volume), abs(h.h_volume))
                AND abs(d.quote_volume - h.h_qv) <= 1e-6 * greatest(abs(d.quote_volume), abs(h.h_qv)),
                false) AS matches
FROM d JOIN h ON d.symbol = h.symbol AND d.open_time = h.trading_day
"""

# Constraint violations per load (DuckDB).
VALIDATE_KLINES_SQL = """
SELECT 'null_required' AS kind, ingested_at, symbol, interval, open_time, CAST(1 AS BIGINT) AS rows
FROM klines
WHERE symbol IS NULL OR interval IS NULL OR open_time IS NULL OR close_time IS NULL
UNION ALL
SELECT 'duplicate_key', ingested_at, symbol, interval, open_time, count(*)
FROM klines GROUP BY ingested_at, symbol, interval, open_time HAVING count(*) > 1
"""
