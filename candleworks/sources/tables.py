"""Reading the stored Parquet tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {"string": T.StringType, "timestamp": T.TimestampType, "long": T.LongType, "double": T.DoubleType}


def schema_of(columns: str) -> T.StructType:
    """A schema from text like ``symbol string, candles long``; needs no Spark session."""
    fields = [column.split() for column in columns.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]()) for name, kind in fields])


KLINES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("open_time", T.TimestampType()),
        T.StructField("close_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("number_of_trades", T.LongType()),
        T.StructField("taker_buy_base_volume", T.DoubleType()),
        T.StructField("taker_buy_quote_volume", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("quote_qty", T.DoubleType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

KLINE_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

KLINE_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("dir", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

AGG_TRADES_SCHEMA = T.StructType(
    [
        T.StructField("agg_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("first_trade_id", T.LongType()),
        T.StructField("last_trade_id", T.LongType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
    ]
)

SCHEMAS = {
    "klines": KLINES_SCHEMA,
    "trades": TRADES_SCHEMA,
    "agg_trades": AGG_TRADES_SCHEMA,
    "kline_pages": KLINE_PAGES_SCHEMA,
    "kline_csv_lines": KLINE_CSV_LINES_SCHEMA,
}


@dataclass(frozen=True)
class Selection:
    """A folder of tables of which only some symbols or a period count.

    Batch jobs take it in place of the folder; its filters reach the Parquet
    scan.  ``since`` and ``until`` (both included, with a time zone) hold for
    the tables that have times of candles or trades.
    """

    folder: str
    symbols: tuple[str, ...] | None = None
    since: datetime | None = None
    until: datetime | None = None

    def __fspath__(self) -> str:
        return self.folder

    def of(self, rows: DataFrame) -> DataFrame:
        if self.symbols is not None and "symbol" in rows.columns:
            rows = rows.where(F.col("symbol").isin(list(self.symbols)))
        for time in {"open_time", "trade_time"} & set(rows.columns):
            if self.since is not None:
                rows = rows.where(F.col(time) >= F.lit(self.since))
            if self.until is not None:
                rows = rows.where(F.col(time) <= F.lit(self.until))
        return rows


def table_path(tables_dir: str | Selection, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str | Selection, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    rows = reader.parquet(table_path(tables_dir, name))
    return tables_dir.of(rows) if isinstance(tables_dir, Selection) else rows
