"""Hand-worked cases for the exact semantics of the analyses."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from candleworks import jobs
from candleworks.functions.columns import regime_of, round_half_away, score_label
from candleworks.operators.series import with_trailing_median
from candleworks.plans import anomalies, regimes, sessions
from candleworks.sources.tables import TRADES_SCHEMA
from tests.candles import T0, hourly


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def _anomalies(spark, volumes):
    c = hourly(spark, {"AAA": [dict(quote_volume=v) for v in volumes]})
    return anomalies.volume_anomalies(c).orderBy("open_time").collect()


@pytest.mark.parametrize(
    "volumes, expected",
    [
        ([10, 20, 30, 50], None),
        ([10, 20, 30, 50.04], (20.0, 3.0)),
        ([10, 20, 100], (15.0, 12.02)),
        ([10, 10, 10, 1000], None),
        ([100, 110, 120, 0], None),
        ([1e6] + [10, 20] * 84 + [100], (15.0, 16.95)),
        ([1e6] + ([10, 20] * 84)[:167] + [100], None),
    ],
)
def test_volume_anomaly_edges(spark, volumes, expected):
    got = _anomalies(spark, volumes)
    if expected is None:
        assert got == []
    else:
        assert len(got) == 1
        last = got[0]
        assert last["open_time"].timestamp() == (T0 + timedelta(hours=len(volumes) - 1)).timestamp()
        assert (last["avg_volume_7d"], last["volume_z_score"]) == pytest.approx(expected)


def _regimes(spark, closes):
    c = hourly(spark, {"AAA": [dict(close=v) for v in closes]})
    return regimes.volatility_regimes(c).orderBy("open_time").collect()


@pytest.mark.parametrize(
    "closes, rows, ratio, label",
    [
        ([100, 101, 100], 0, None, None),
        ([100, 101, 100, 120], 1, 7.51, "expansion"),
        ([100, 101, 100, 101], 1, 0.82, "normal"),
        ([100, 100, 100, 120], 1, None, "normal"),
        ([100, 110] + [100] * 24, 23, 0.5, "compression"),
    ],
)
def test_regime_cases(spark, closes, rows, ratio, label):
    got = _regimes(spark, closes)
    assert len(got) == rows
    if rows:
        assert got[-1]["vol_ratio"] == (pytest.approx(ratio) if ratio is not None else None)
        assert got[-1]["volatility_regime"] == label


def test_regime_classifier_thresholds(spark):
    df = spark.createDataFrame([(1.5,), (0.6,), (1.499,), (0.601,), (None,)], "r double")
    labels = [r[0] for r in df.select(regime_of("r")).collect()]
    assert labels == ["expansion", "compression", "normal", "normal", "normal"]


def test_trailing_median_slides_over_720_rows(spark):
    rows = [("AAA", T0 + timedelta(hours=i), float(i + 1)) for i in range(800)]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, v double")
    got = with_trailing_median(df, "v", "m", 720).orderBy("open_time").collect()
    assert got[0]["m"] is None
    assert got[2]["m"] == 1.5
    assert got[720]["m"] == 360.5
    assert got[721]["m"] == 361.5
    assert got[799]["m"] == 439.5


def test_trailing_median_skips_nulls(spark):
    rows = [("AAA", T0 + timedelta(hours=i), v) for i, v in enumerate([None, 4.0, None, 2.0, 9.0])]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, v double")
    got = [r["m"] for r in with_trailing_median(df, "v", "m", 720).orderBy("open_time").collect()]
    assert got == [None, None, 4.0, 4.0, 3.0]


def test_sessions_one_day(spark):
    c = hourly(spark, {"AAA": [dict(quote_volume=float(h)) for h in range(24)]})
    got = {r["trading_session"]: r for r in sessions.session_analysis(c).collect()}
    assert {k: (v["hours"], v["avg_quote_volume"]) for k, v in got.items()} == {
        "US": (8, 19.5),
        "Europe": (8, 11.5),
        "Asia": (8, 3.5),
    }


def _health_input(spark, ccc_start=T0):
    return hourly(
        spark,
        {
            "AAA": [dict(close=c, quote_volume=300.0, number_of_trades=30) for c in (100, 100, 100)],
            "BBB": [dict(close=c, quote_volume=200.0, number_of_trades=20) for c in (100, 110, 100)],
        },
    ).unionByName(
        hourly(spark, {"CCC": [dict(close=c, quote_volume=100.0, number_of_trades=10) for c in (100, 121, 100)]}, start=ccc_start)
    )


def test_rounding_matches_binary_half_away(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (1.255,), (2.5,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 0.28, 1.25, 2.5, -2.5]
    labels = [r[0] for r in spark.createDataFrame([(100.5,), (101.5,), (None,)], "x double").select(score_label("x")).collect()]
    assert labels == ["100", "102", None]


def test_regime_flips_and_spells_ignore_time_gaps(spark):
    rows = [
        ("AAA", T0, "normal"),
        ("AAA", T0 + timedelta(hours=1), "normal"),
        ("AAA", T0 + timedelta(hours=30), "expansion"),
        ("AAA", T0 + timedelta(hours=31), "normal"),
    ]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, volatility_regime string")
    flips = regimes.regime_flips(df).orderBy("open_time").collect()
    assert [(r["previous_regime"], r["volatility_regime"]) for r in flips] == [("normal", "expansion"), ("expansion", "normal")]
    spells = regimes.regime_spells(df).orderBy("spell_start").collect()
    assert [(r["volatility_regime"], r["candles"]) for r in spells] == [("normal", 2), ("expansion", 1), ("normal", 1)]


def test_regime_counts_zero_fill(spark):
    df = spark.createDataFrame([("AAA", T0, "normal")], "symbol string, open_time timestamp, volatility_regime string")
    row = regimes.regime_counts(df).collect()[0]
    assert (row["compression"], row["expansion"], row["normal"]) == (0, 0, 1)


def test_repeated_anomalies_use_time_not_rows(spark):
    rows = [
        ("AAA", T0, 4.0),
        ("AAA", T0 + timedelta(hours=23), 5.0),
        ("AAA", T0 + timedelta(hours=46), 6.0),
        ("AAA", T0 + timedelta(hours=69), 7.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, volume_z_score double")
    got = anomalies.repeated_anomalies(df).orderBy("open_time").collect()
    assert [(r["volume_z_score"], r["anomalies_24h"]) for r in got] == [(5.0, 2), (6.0, 2), (7.0, 2)]
    exactly_24h = spark.createDataFrame([("AAA", T0, 4.0), ("AAA", T0 + timedelta(hours=24), 5.0)], df.schema)
    assert anomalies.repeated_anomalies(exactly_24h).count() == 0


def test_top_anomalies_label_and_code(spark):
    rows = [("BBB", T0, 1.0, 10.0, 9.0, 0.1, 5), ("AAA", T0 + timedelta(hours=5), 1.0, 10.0, 9.0, 0.1, 5), ("CCC", T0, 1.0, 1.0, 4.0, 0.1, 5)]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, quote_volume double, avg_volume_7d double, volume_z_score double, abs_return double, number_of_trades bigint")
    got = anomalies.top_anomalies(df, n=2).orderBy("position").collect()
    assert [(r["position"], r["symbol"], r["label"], r["symbol_code"]) for r in got] == [
        (1, "AAA", "AAA  2024-01-01 05", 0),
        (2, "BBB", "BBB  2024-01-01 00", 1),
    ]


def test_heatmap_has_24_columns_on_sparse_input(spark):
    c = hourly(spark, {"AAA": [dict(quote_volume=5.0)]})
    out = sessions.hourly_volume_heatmap(c)
    assert out.columns == ["symbol"] + [f"h{h:02d}" for h in range(24)]
    row = out.collect()[0]
    assert row["h00"] == 5.0 and row["h01"] is None


def test_functions_keep_nulls_in_ohlc(spark):
    c = hourly(spark, {"AAA": [dict(close=None), dict(close=100.0), dict(close=-5.0), dict(close=10.0)]})
    from candleworks.operators.series import with_returns

    got = [r["log_return"] for r in with_returns(c).orderBy("open_time").collect()]
    assert got[:3] == [None, None, None]
    assert got[3] is None
    assert F is not None


def test_daily_kpis_of_trades(spark, tmp_path):
    # Made-up trades: two hours of one day, one message delivered twice.
    at = lambda hour, minute: datetime(2024, 6, 1, hour, minute)
    rows = [
        (1, "A", at(1, 0), 10.0, 1.0, 10.0, False, at(1, 0)),
        (2, "A", at(1, 30), 20.0, 1.0, 20.0, True, at(1, 30)),
        (2, "A", at(1, 30), 20.0, 1.0, 20.0, True, at(1, 30)),
        (3, "A", at(2, 0), 5.0, 2.0, None, False, at(2, 0)),
    ]
    spark.createDataFrame(rows, TRADES_SCHEMA).write.parquet(f"{tmp_path}/trades.parquet")
    (row,) = jobs.trade_daily_kpis(spark, str(tmp_path)).collect()
    assert row[2:11] == (2, 5.0, 20.0, 10.0, 5.0, 4.0, 40.0, 3, 0.5) and row["realized_volatility"] is None


def test_thin_session_is_the_one_with_the_least_mean_volume(spark):
    hours = [{"quote_volume": 5.0}] * 8 + [{"quote_volume": 2.0}] * 8 + [{"quote_volume": 3.0}] * 8
    assert [tuple(r) for r in sessions.thin_sessions(sessions.session_analysis(hourly(spark, {"A": hours}))).collect()] == [
        ("A", "Europe", 2.0)
    ]
