"""Hand-made rows for the data-quality checks, gaps and resampling."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from candleworks.operators.candles import resample_candles
from candleworks.plans import quality, report
from candleworks.sources.tables import KLINES_SCHEMA
from tests.candles import T0, hourly


def test_sanity_checks_name_every_contradiction(spark):
    # Made-up candles that contradict themselves in known ways.
    c = hourly(
        spark,
        {
            "AAA": [
                dict(close=10.0, high=9.0, low=8.0),
                dict(open=1.0, close=5.0, high=6.0, low=4.0),
                dict(volume=-1.0),
                dict(taker_buy_base_volume=2.0, volume=1.0),
                dict(close=None, high=None, low=None),
                dict(),
            ]
        },
    )
    late_close = c.where(F.col("open_time") == T0 + timedelta(hours=5)).withColumn(
        "close_time", F.col("close_time") + F.expr("INTERVAL 1 SECOND")
    )
    c = c.where(F.col("open_time") != T0 + timedelta(hours=5)).unionByName(late_close)
    got = {r["open_time"].timestamp(): r["reasons"] for r in quality.ohlc_sanity_check(c).collect()}

    def at(h):
        return (T0 + timedelta(hours=h)).timestamp()

    assert got == {
        at(0): ["close_out_of_range", "open_out_of_range"],
        at(1): ["open_out_of_range"],
        at(2): ["negative_value", "taker_exceeds_total"],
        at(3): ["taker_exceeds_total"],
        at(5): ["bad_close_time"],
    }


def _klines(spark, rows):
    return spark.createDataFrame(rows, KLINES_SCHEMA)


def test_daily_bar_reconciliation(spark):
    day = datetime(2024, 1, 1, tzinfo=timezone.utc)
    load = day + timedelta(days=2)
    hours = [
        ("AAA", "1h", day + timedelta(hours=h), day + timedelta(hours=h + 1), 10.0 + h, 50.0, 1.0, 11.0 + h, 2.0, 20.0, 3, 1.0, 10.0, load)
        for h in range(24)
    ]
    good_day = ("AAA", "1d", day, day + timedelta(days=1), 10.0, 50.0, 1.0, 34.0, 48.0, 480.0, 72, 24.0, 240.0, load)
    short_day = ("BBB", "1d", day, day + timedelta(days=1), 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1, 1.0, 1.0, load)
    got = {r["symbol"]: r for r in quality.daily_bar_reconciliation(_klines(spark, hours + [good_day, short_day])).collect()}
    assert got["AAA"]["matches"] is True and got["AAA"]["hourly_candles"] == 24
    assert got["AAA"]["hourly_quote_volume"] == 480.0
    assert got["BBB"]["matches"] is False and got["BBB"]["hourly_candles"] == 0
    assert got["BBB"]["hourly_quote_volume"] is None


def test_validate_loads_reports_nulls_and_repeats_within_a_load(spark):
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    a, b = t + timedelta(days=1), t + timedelta(days=2)
    row = ("AAA", "1h", t, t + timedelta(hours=1)) + (1.0,) * 6 + (1, 1.0, 1.0)
    rows = [row + (a,), row + (a,), row + (b,), ("AAA", "1h", t, None) + (1.0,) * 6 + (1, 1.0, 1.0, b)]
    got = sorted((r["kind"], r["rows"]) for r in quality.validate_loads(_klines(spark, rows)).collect())
    # The key repeats in load a (a violation); in load b it appears once with a
    # good row and once with a NULL close_time, which is both a NULL violation
    # and a repeat.
    assert got == [("duplicate_key", 2), ("duplicate_key", 2), ("null_required", 1)]


def test_gaps_count_missing_hours(spark):
    c = hourly(spark, {"AAA": [dict(open_time=T0), dict(open_time=T0 + timedelta(hours=1)), dict(open_time=T0 + timedelta(hours=5))]})
    got = [(r["gap_start"].timestamp(), r["gap_end"].timestamp(), r["missing_hours"]) for r in report.candle_gaps(c).collect()]
    assert got == [((T0 + timedelta(hours=2)).timestamp(), (T0 + timedelta(hours=4)).timestamp(), 3)]


def test_resample_to_four_hours(spark):
    values = [dict(open=float(h), close=float(h) + 0.5, high=float(h) + 1, low=float(h) - 1, volume=1.0, quote_volume=None if h == 1 else 10.0) for h in range(6)]
    c = hourly(spark, {"AAA": values}, start=T0 + timedelta(hours=2))
    got = sorted(resample_candles(c, 4).collect(), key=lambda r: r["open_time"])
    first, second = got
    assert first["open_time"].timestamp() == T0.timestamp()
    assert (first["open"], first["close"], first["candles"], first["quote_volume"]) == (0.0, 1.5, 2, 10.0)
    assert (second["open"], second["close"], second["candles"], second["volume"]) == (2.0, 5.5, 4, 4.0)
    assert second["close_time"].timestamp() == (T0 + timedelta(hours=8) - timedelta(milliseconds=1)).timestamp()
