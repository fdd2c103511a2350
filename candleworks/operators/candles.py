"""Candle construction: latest versions of loaded candles, candles from trades,
and roll-ups to coarser intervals.

All three are hash aggregations with a map-side partial step, so repeated
loads, redelivered messages and hot symbols are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_HOUR, floor_time
from candleworks.schema import CANDLE_COLUMNS, KLINES_KEY, TRADE_COLUMNS

# 10^20 exceeds the whole range of a signed 64-bit id, so time * 10^20 + id
# orders by time first and id second without overlap.
_ID_SPAN = "CAST(100000000000000000000 AS DECIMAL(38,0))"


def latest_versions(
    loads: DataFrame, key: list[str] | None = None, version: str = "ingested_at"
) -> DataFrame:
    """One row per key: the row of the latest ``version`` (a later load wins).

    Rows that tie on key and version are copies, so picking any of them is
    safe.  ``max_by`` per column keeps NULL measures of the winning row and
    runs as a partial/final hash aggregate.
    """
    key = key or KLINES_KEY
    values = [c for c in loads.columns if c not in key and c != version]
    return loads.groupBy(*key).agg(
        *[F.max_by(c, version).alias(c) for c in values],
        F.max(version).alias(version),
    ).select(*loads.columns)


def current_candles(klines: DataFrame, interval: str = "1h") -> DataFrame:
    """The current candles of one interval in the 12-column candle schema.

    Per (symbol, open_time) the version with the latest ``ingested_at`` wins.
    The interval filter reaches the Parquet scan.
    """
    one = klines.where(F.col("interval") == F.lit(interval)).drop("interval")
    return latest_versions(one, key=["symbol", "open_time"]).select(*CANDLE_COLUMNS)


def current_klines(klines: DataFrame) -> DataFrame:
    """Latest version of every (symbol, interval, open_time), all intervals kept."""
    return latest_versions(klines, key=KLINES_KEY)


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id); redelivered copies are identical."""
    return trades.dropDuplicates(["symbol", "trade_id"]).select(*TRADE_COLUMNS)


def trade_order(time_col: str = "trade_time", id_col: str = "trade_id") -> Column:
    """An exact single-value sort key for (trade_time, trade_id).

    A decimal keeps min_by/max_by inside the hash aggregate; a struct key
    would force a sort-based aggregate.
    """
    return F.unix_micros(F.col(time_col)).cast("decimal(38,0)") * F.expr(
        _ID_SPAN
    ) + F.col(id_col).cast("decimal(38,0)")


def trade_candle_aggregates(trades_in_row: Column | None = None) -> list[Column]:
    """The candle measures of a group of trades (hash-aggregate friendly).

    ``trades_in_row`` is how many trades a row stands for (default: one).
    """
    order = trade_order()
    quote = F.col("price") * F.col("qty")
    taker = ~F.col("is_buyer_maker")
    zero = F.lit(0.0)
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(quote).alias("quote_volume"),
        F.sum(F.lit(1) if trades_in_row is None else trades_in_row).alias("number_of_trades"),
        F.sum(F.when(taker, F.col("qty")).otherwise(zero)).alias("taker_buy_base_volume"),
        F.sum(F.when(taker, quote).otherwise(zero)).alias("taker_buy_quote_volume"),
    ]


def candles_from_trades(
    trades: DataFrame,
    interval_micros: int = MICROS_PER_HOUR,
    deduplicate: bool = True,
    trades_in_row: Column | None = None,
) -> DataFrame:
    """Bucket trades into candles of the 12-column schema.

    Buckets are aligned to the epoch (hours start on the hour, UTC); a bucket
    without trades gives no row.  Open and close are the prices of the first
    and last trade by (trade_time, trade_id); quote volume is price * qty.
    Taker buys are trades whose buyer was not the maker.
    """
    if deduplicate:
        trades = dedup_trades(trades)
    bucket = floor_time("trade_time", interval_micros)
    candles = trades.groupBy("symbol", bucket.alias("open_time")).agg(
        *trade_candle_aggregates(trades_in_row)
    )
    close_time = F.timestamp_micros(
        F.unix_micros("open_time") + F.lit(interval_micros - 1000)
    )
    return candles.withColumn("close_time", close_time).select(*CANDLE_COLUMNS)


def resample_candles(candles: DataFrame, hours: int = 4) -> DataFrame:
    """Roll candles up into ``hours``-long candles aligned to UTC midnight.

    Open and close come from the earliest and latest candle even when NULL;
    sums skip NULLs; ``candles`` counts the rows rolled up.
    """
    micros = hours * MICROS_PER_HOUR
    t = F.col("open_time")
    out = candles.groupBy("symbol", floor_time(t, micros).alias("open_time")).agg(
        F.min_by("open", t).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", t).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("number_of_trades").alias("number_of_trades"),
        F.sum("taker_buy_base_volume").alias("taker_buy_base_volume"),
        F.sum("taker_buy_quote_volume").alias("taker_buy_quote_volume"),
        F.count(F.lit(1)).alias("candles"),
    )
    close_time = F.timestamp_micros(F.unix_micros("open_time") + F.lit(micros - 1000))
    return out.withColumn("close_time", close_time).select(*CANDLE_COLUMNS, "candles")


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Stack per-symbol frames by column name, keeping duplicates; missing columns become NULL.

    When the frames are files of one layout, a single multi-file scan is
    cheaper; this is for frames that arrive separately.
    """
    if not frames:
        raise ValueError("no frames to stack")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
