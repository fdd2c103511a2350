"""Edges of the bucketed layouts: neighbours across empty buckets, frames across bucket starts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from candleworks.operators.blocks import time_blocks, with_row_numbers
from candleworks.operators.series import with_next, with_previous

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _series(spark, hours_and_values):
    rows = [("AAA", T0 + timedelta(hours=h), v) for h, v in hours_and_values]
    return spark.createDataFrame(rows, "symbol string, open_time timestamp, v double")


def test_neighbours_cross_several_empty_buckets(spark):
    # Rows 100 days apart leave whole 30-day buckets empty between them.
    df = _series(spark, [(0, 1.0), (1, None), (2400, 3.0), (4800, 4.0), (4801, 5.0)])
    got = (
        with_next(with_previous(df, "v", "prev", bucket_days=30), "v", "next", bucket_days=30)
        .orderBy("open_time")
        .collect()
    )
    assert [r["prev"] for r in got] == [None, 1.0, None, 3.0, 4.0]
    assert [r["next"] for r in got] == [None, 3.0, 4.0, 5.0, None]


def test_neighbours_equal_plain_lag_and_lead(spark):
    rows = [("S%d" % (i % 3), T0 + timedelta(hours=7 * i + (i % 5)), float(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, v double")
    w = Window.partitionBy("symbol").orderBy("open_time")
    want = df.select("symbol", "open_time", F.lag("v").over(w).alias("prev"), F.lead("v").over(w).alias("next"))
    got = with_next(with_previous(df, "v", "prev", 30), "v", "next", 30).select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_time_blocks_keep_range_frames_exact(spark):
    span = 24 * 3_600_000_000
    # Made-up times around a 30-day bucket start: 2024-01-18 00:00 UTC is
    # day 19,740 since the epoch, a multiple of 30.
    start = datetime(2024, 1, 18, tzinfo=timezone.utc)
    assert (start - datetime(1970, 1, 1, tzinfo=timezone.utc)).days % 30 == 0
    offsets = [-48, -24, -23, -1, 0, 1, 23, 24]
    rows = [("AAA", start + timedelta(hours=h), 1.0) for h in offsets]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, v double")
    us = F.unix_micros("open_time")
    plain = df.withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("symbol").orderBy(us).rangeBetween(-(span - 1), 0))
    )
    laid = time_blocks(df, span).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("symbol", "_tb").orderBy(us).rangeBetween(-(span - 1), 0))
    )
    got = laid.where("_home").select("symbol", "open_time", "v", "n")
    assert sorted(got.collect()) == sorted(plain.collect())


def test_row_numbers_are_dense_per_symbol(spark):
    rows = [("S%d" % (i % 2), T0 + timedelta(hours=13 * i), 1.0) for i in range(500)]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, v double")
    numbered = with_row_numbers(df, bucket_days=7)
    w = Window.partitionBy("symbol").orderBy("open_time")
    check = numbered.withColumn("_want", F.row_number().over(w) - 1)
    assert check.where(F.col("_rn") != F.col("_want")).count() == 0
