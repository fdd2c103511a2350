"""Analyses of the raw trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_HOUR, floor_time, safe_divide, utc_hour
from candleworks.operators.candles import dedup_trades


def late_trades(trades: DataFrame, grace_minutes: int = 10) -> DataFrame:
    """Per symbol and hour, trades received more than ``grace_minutes`` after the hour closed.

    Lateness is a property of each message and copies are identical, so
    late messages are picked first and only they are de-duplicated: the
    shuffle carries the late fraction of the feed, not all of it.
    """
    hour = floor_time("trade_time", MICROS_PER_HOUR)
    deadline_us = F.unix_micros(hour) + F.lit(MICROS_PER_HOUR + grace_minutes * 60_000_000)
    late = trades.where(F.unix_micros("received_at") > deadline_us)
    delay = (F.unix_micros("received_at") - F.unix_micros("trade_time")) / F.lit(1e6)
    return (
        dedup_trades(late)
        .groupBy("symbol", floor_time("trade_time", MICROS_PER_HOUR).alias("open_time"))
        .agg(
            F.count(F.lit(1)).alias("late_trades"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def trade_hourly_activity(trades: DataFrame) -> DataFrame:
    """Trade count, quote amount and taker-buy share of quantity per symbol and UTC hour of day."""
    taker_qty = F.when(~F.col("is_buyer_maker"), F.col("qty")).otherwise(F.lit(0.0))
    return (
        dedup_trades(trades)
        .groupBy("symbol", utc_hour("trade_time").alias("utc_hour"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum(F.col("price") * F.col("qty")).alias("quote_amount"),
            safe_divide(F.sum(taker_qty), F.sum("qty")).alias("taker_buy_share"),
        )
    )


def agg_trade_gaps(trades: DataFrame, bucket_ids: int = 1 << 20) -> DataFrame:
    """Stretches of aggregate trade numbers that never arrived, with what was received around them.

    Each message is compared with the next one by number.  That happens within
    buckets of ``bucket_ids`` numbers, so a busy symbol spreads over many
    tasks; the last message of a bucket takes its next one from a small table
    of every bucket's first.
    """
    values = ["agg_id", "trade_time", "first_trade_id"]
    unique = trades.dropDuplicates(["symbol", "agg_id"]).withColumn("_bucket", F.floor(F.col("agg_id") / bucket_ids))
    after = Window.partitionBy("symbol").orderBy("_bucket")
    firsts = unique.groupBy("symbol", "_bucket").agg(F.min_by(F.struct(*values), "agg_id").alias("_first"))
    firsts = firsts.select("symbol", "_bucket", F.lead("_first").over(after).alias("_first"))
    inside = Window.partitionBy("symbol", "_bucket").orderBy("agg_id")
    following = F.coalesce(F.lead(F.struct(*values)).over(inside), F.col("_first"))
    gaps = unique.join(firsts, ["symbol", "_bucket"]).withColumn("_next", following)
    return gaps.where("_next.agg_id > agg_id + 1").select(
        "symbol",
        (F.col("agg_id") + 1).alias("first_missing_id"),
        (F.col("_next.agg_id") - 1).alias("last_missing_id"),
        (F.col("_next.agg_id") - F.col("agg_id") - 1).alias("missing_messages"),
        (F.col("_next.first_trade_id") - F.col("last_trade_id") - 1).alias("missing_trades"),
        F.col("trade_time").alias("last_seen"),
        F.col("_next.trade_time").alias("next_seen"),
    )


_DEDUP_TRADES_CTE = """
t AS (
    SELECT * FROM trades
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at) = 1
)"""

# One row per trade (DuckDB).
TRADE_DEDUP_SQL = f"""
WITH {_DEDUP_TRADES_CTE}
SELECT trade_id, symbol, trade_time, price, qty, quote_qty, is_buyer_maker, received_at FROM t
"""

def candles_from_trades_sql(bucket: str, where: str = "TRUE") -> str:
    """DuckDB SQL for candles of ``bucket`` (an interval literal) from the trades passing ``where``."""
    return f"""
WITH {_DEDUP_TRADES_CTE},
h AS (SELECT *, time_bucket(INTERVAL {bucket}, trade_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS open_time FROM t)
SELECT symbol, open_time, open_time + INTERVAL {bucket} - INTERVAL 1 MILLISECOND AS close_time,
       arg_min(price, (trade_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, trade_id)) AS close,
       sum(qty) AS volume, sum(price * qty) AS quote_volume, count(*) AS number_of_trades,
       coalesce(sum(qty) FILTER (WHERE NOT is_buyer_maker), 0) AS taker_buy_base_volume,
       coalesce(sum(price * qty) FILTER (WHERE NOT is_buyer_maker), 0) AS taker_buy_quote_volume
FROM h WHERE {where} GROUP BY symbol, open_time
"""


# Hourly candles built from trades (DuckDB).
CANDLES_FROM_TRADES_SQL = candles_from_trades_sql("1 HOUR")

# One-minute candles built from trades (DuckDB).
MINUTE_CANDLES_FROM_TRADES_SQL = candles_from_trades_sql("1 MINUTE")

# Late trades per symbol and hour (DuckDB).
LATE_TRADES_SQL = f"""
WITH {_DEDUP_TRADES_CTE},
h AS (SELECT *, time_bucket(INTERVAL 1 HOUR, trade_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS open_time FROM t)
SELECT symbol, open_time, count(*) AS late_trades,
       max(epoch_us(received_at) - epoch_us(trade_time)) / 1e6 AS max_delay_seconds
FROM h WHERE received_at > open_time + INTERVAL 70 MINUTE
GROUP BY symbol, open_time
"""

# Trade activity per symbol and UTC hour of day (DuckDB).
TRADE_HOURLY_ACTIVITY_SQL = f"""
WITH {_DEDUP_TRADES_CTE}
SELECT symbol, CAST(hour(trade_time AT TIME ZONE 'UTC') AS BIGINT) AS utc_hour,
       count(*) AS trades, sum(price * qty) AS quote_amount,
       coalesce(sum(qty) FILTER (WHERE NOT is_buyer_maker), 0) / NULLIF(sum(qty), 0) AS taker_buy_share
FROM t GROUP BY 1, 2
"""


# Missing numbers of the aggregate trade feed, from the set of all numbers in its range (DuckDB).
AGG_TRADE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM agg_trades),
missing AS (
    SELECT symbol, unnest(generate_series(min(agg_id), max(agg_id))) AS id FROM t GROUP BY symbol
    EXCEPT SELECT symbol, agg_id FROM t
),
stretches AS (
    SELECT symbol, min(id) AS first_missing_id, max(id) AS last_missing_id, count(*) AS missing_messages
    FROM (SELECT *, id - row_number() OVER (PARTITION BY symbol ORDER BY id) AS stretch FROM missing)
    GROUP BY symbol, stretch
)
SELECT s.*, b.first_trade_id - a.last_trade_id - 1 AS missing_trades,
       a.trade_time AS last_seen, b.trade_time AS next_seen
FROM stretches s
JOIN t a ON a.symbol = s.symbol AND a.agg_id = s.first_missing_id - 1
JOIN t b ON b.symbol = s.symbol AND b.agg_id = s.last_missing_id + 1
"""
