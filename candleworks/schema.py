"""Schemas and fixed vocabularies of the candle data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The typed candle table: key (symbol, open_time), twelve columns.
CANDLE_COLUMNS = [
    "symbol",
    "open_time",
    "close_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
]

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("open_time", T.TimestampType(), False),
        T.StructField("close_time", T.TimestampType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("number_of_trades", T.LongType()),
        T.StructField("taker_buy_base_volume", T.DoubleType()),
        T.StructField("taker_buy_quote_volume", T.DoubleType()),
    ]
)

# Columns that must never be NULL in the candle table, and its key.
REQUIRED_CANDLE_COLUMNS = ["symbol", "open_time", "close_time"]
CANDLE_KEY = ["symbol", "open_time"]

# The loaded candle table keeps every load: interval and load time added.
KLINES_KEY = ["symbol", "interval", "open_time"]

# Column order of one exported CSV file (symbol last).
CSV_EXPORT_COLUMNS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "symbol",
]

# Positions 0..10 of one candle array in a REST response page; position 11
# ("ignore") is dropped.
PAGE_POSITIONS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
]

# The eight measures given as decimal text on the wire and in CSV.
DOUBLE_MEASURES = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
]

TRADE_COLUMNS = [
    "trade_id",
    "symbol",
    "trade_time",
    "price",
    "qty",
    "quote_qty",
    "is_buyer_maker",
    "received_at",
]

# Trading sessions by UTC hour of the candle start: (name, first hour, last hour).
SESSIONS = [("Asia", 0, 7), ("Europe", 8, 15), ("US", 16, 23)]

# Volatility regime labels, in the column order of the regime matrix.
REGIMES = ["compression", "expansion", "normal"]
