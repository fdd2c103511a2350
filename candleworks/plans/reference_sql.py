"""Shared fragments of the DuckDB reference SQL the tests compare queries with.

The fragments expect views named after the source tables (``klines``,
``trades``, ...).  Times are kept as TIMESTAMPTZ and cut into UTC days and
hours explicitly, so the answers do not depend on the DuckDB time zone.
"""

# Current hourly candles: the latest load of every (symbol, open_time).
CURRENT_CANDLES_CTE = """
candles AS (
    SELECT symbol, open_time, close_time, open, high, low, close, volume,
           quote_volume, number_of_trades, taker_buy_base_volume,
           taker_buy_quote_volume
    FROM klines
    WHERE interval = '1h'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time ORDER BY ingested_at DESC) = 1
)"""

# Candles with log and absolute returns; a non-positive ratio gives NULL.
RETURNS_CTE = (
    CURRENT_CANDLES_CTE
    + """,
priced AS (
    SELECT *, close / NULLIF(lag(close) OVER (
        PARTITION BY symbol ORDER BY open_time), 0) AS price_ratio
    FROM candles
),
ret AS (
    SELECT * EXCLUDE (price_ratio),
           CASE WHEN price_ratio > 0 THEN ln(price_ratio) END AS log_return,
           CASE WHEN price_ratio > 0 THEN abs(ln(price_ratio)) END AS abs_return
    FROM priced
)"""
)


def utc_day_sql(col: str) -> str:
    return f"(date_trunc('day', {col} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def utc_hour_sql(col: str) -> str:
    return f"CAST(hour({col} AT TIME ZONE 'UTC') AS BIGINT)"


def round_sql(expr: str, digits: int) -> str:
    return f"round({expr}, {digits})"
