"""Split long per-symbol series into row blocks that overlap by a fixed number of rows.

Windows partitioned by symbol put a whole series in one task.  For very
long histories the series is cut into blocks of ``block_rows`` rows; each
block also receives copies of the ``overlap`` rows before it, so a window
looking back at most ``overlap`` rows is exact for the block's own rows.
Windows then partition by (symbol, block), and only each row's home copy
is kept.

Row numbers are found without a whole-series window: candles are counted
per (symbol, time bucket) (a small table), running sums of those counts
give each bucket's first row number, and rows are numbered inside their
bucket.  Counting rows, not time, keeps gaps in the series harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_DAY, floor_time

BLOCK_KEYS = ("symbol", "_block")

# Rows per block for the heavy look-back analyses: large enough that a
# normal series (8,784 hourly candles a year) is one block, small enough
# that a hot series spreads over many tasks and no pandas group grows past
# it plus the look-back.
DEFAULT_BLOCK_ROWS = 50_000


def with_row_numbers(candles: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Add ``_rn``: the 0-based row number of each candle in its symbol's series by open_time."""
    bucket = floor_time("open_time", bucket_days * MICROS_PER_DAY)
    with_bucket = candles.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("symbol", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop(
        "_n"
    )
    inside = Window.partitionBy("symbol", "_bucket").orderBy("open_time")
    return (
        with_bucket.join(offsets, ["symbol", "_bucket"])
        .withColumn("_rn", F.col("_offset") + F.row_number().over(inside) - F.lit(1))
        .drop("_bucket", "_offset")
    )


def series_blocks(candles: DataFrame, overlap: int, block_rows: int = 50_000) -> DataFrame:
    """Lay candles out in overlapping row blocks: adds ``_block``, ``_home`` and ``_rn``.

    A row's home block is ``_rn // block_rows``; the last ``overlap`` rows of
    each block are copied into the next block with ``_home`` false.
    """
    if block_rows < overlap:
        raise ValueError("block_rows must be at least the overlap")
    numbered = with_row_numbers(candles)
    home = F.floor(F.col("_rn") / F.lit(block_rows)).cast("long")
    spills = (F.col("_rn") % F.lit(block_rows)) >= F.lit(block_rows - overlap)
    targets = F.when(spills, F.array(home, home + F.lit(1))).otherwise(F.array(home))
    return (
        numbered.withColumn("_home_block", home)
        .withColumn("_block", F.explode(targets))
        .withColumn("_home", F.col("_block") == F.col("_home_block"))
        .drop("_home_block")
    )


def lay_out_series(candles: DataFrame, overlap: int, block_rows: int | None):
    """Prepare candles for look-back windows; returns (frame, window keys, keep-home step).

    Without ``block_rows`` each symbol is one window partition.  With it,
    the series is cut into overlapping row blocks and the returned step
    keeps only each row's home copy and drops the layout columns.
    """
    if block_rows is None:
        return candles, ("symbol",), lambda df: df
    laid = series_blocks(candles, overlap, block_rows)

    def keep_home(df: DataFrame) -> DataFrame:
        return df.where(F.col("_home")).drop("_block", "_home", "_rn")

    return laid, BLOCK_KEYS, keep_home


def time_blocks(df: DataFrame, lookback_micros: int, bucket_days: int = 30) -> DataFrame:
    """Lay rows out in per-symbol time buckets for windows that look back over time.

    Adds ``_tb`` (the bucket, a window partition key next to the symbol)
    and ``_home``.  A row is also copied, with ``_home`` false, into the
    next bucket when it lies within ``lookback_micros`` of that bucket's
    start, so a range frame of at most that span is exact for every home
    row, and a hot symbol spreads over its buckets.
    """
    span = bucket_days * MICROS_PER_DAY
    if lookback_micros > span:
        raise ValueError("the look-back must fit in one bucket")
    us = F.unix_micros("open_time")
    home = F.floor(us / F.lit(span)).cast("long")
    near_next = (home + F.lit(1)) * F.lit(span) - us <= F.lit(lookback_micros)
    targets = F.when(near_next, F.array(home, home + F.lit(1))).otherwise(F.array(home))
    return (
        df.withColumn("_home_tb", home)
        .withColumn("_tb", F.explode(targets))
        .withColumn("_home", F.col("_tb") == F.col("_home_tb"))
        .drop("_home_tb")
    )
