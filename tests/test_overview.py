"""Hand-worked cases of the cross-asset figures and of candles against their trades."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from candleworks import jobs
from candleworks.plans import anomalies, overview, reconciliation, regimes, report, user_sql
from candleworks.sources.tables import AGG_TRADES_SCHEMA
from tests.candles import T0, hourly
from tests.conftest import assert_same_rows, data_dir


def _returns(spark, series):
    rows = [(s, T0 + timedelta(hours=h), r) for s, values in series.items() for h, r in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, open_time timestamp, log_return double")


def test_correlation_uses_only_hours_known_for_both(spark):
    returns = _returns(
        spark,
        {"A": [None, 1.0, 2.0, 3.0], "B": [9.0, 2.0, 4.0, 6.0], "C": [1.0, -1.0, None, -3.0], "D": [0.5] * 4, "E": [7.0]},
    )
    got = {(r["symbol_a"], r["symbol_b"]): (r["hours"], r["correlation"]) for r in overview.return_correlations(returns).collect()}
    assert got[("A", "B")] == (3, pytest.approx(1.0))
    assert got[("A", "C")] == (2, pytest.approx(-1.0))
    assert got[("A", "D")] == (3, None)
    assert got[("B", "E")] == (1, None)
    assert ("A", "E") not in got and len(got) == 9


def test_watchlist_flags_a_dried_up_market(spark):
    calm = [{"quote_volume": 100.0}] * 30
    dry = [{"quote_volume": 100.0}] * 30 + [{"quote_volume": 0.0}] * 12
    candles = hourly(spark, {"CALM": calm, "DRY": dry, "NEW": [{"quote_volume": None}]})
    got = {
        r["symbol"]: r
        for r in overview.asset_watchlist(
            candles, anomalies.volume_anomalies(candles), regimes.volatility_regimes(candles)
        ).collect()
    }
    assert got["CALM"]["liquidity_ratio"] == 1.0 and not got["CALM"]["liquidity_stress"]
    assert got["DRY"]["liquidity_24h"] == 50.0
    assert got["DRY"]["liquidity_median_30d"] == 100.0 and got["DRY"]["liquidity_stress"]
    assert got["NEW"]["liquidity_ratio"] is None
    assert not any(got["NEW"][flag] for flag in ("unusual_activity", "volatility_expansion", "liquidity_stress"))


def _agg(spark, rows):
    """Made-up aggregate trades: (agg id, hour, price, quantity, first id, last id, buyer is maker)."""
    return spark.createDataFrame(
        [(i, "A", T0 + timedelta(hours=h, minutes=i), p, q, f, l, m) for i, h, p, q, f, l, m in rows], AGG_TRADES_SCHEMA
    )


TRADES = [
    (1, 0, 10.0, 1.0, 1, 3, False),
    (1, 0, 10.0, 1.0, 1, 3, False),
    (2, 0, 12.0, 2.0, 4, 4, True),
    (3, 1, 11.0, 1.0, 5, 5, True),
    (4, 3, 11.0, 1.0, 6, 6, True),
    (5, 5, 11.0, 1.0, 7, 7, True),
]
HOUR0 = dict(open=10, high=12, low=10, close=12, volume=3, quote_volume=34, number_of_trades=4,
             taker_buy_base_volume=1, taker_buy_quote_volume=10)


def _loaded(spark):
    hours = [HOUR0, None, {"number_of_trades": 0}, HOUR0 | {"volume": None}, {"number_of_trades": 3}, {}, {}]
    return hourly(spark, {"A": [h | {"open_time": T0 + timedelta(hours=n)} for n, h in enumerate(hours) if h is not None]})


def test_reconciliation_of_every_kind_of_hour(spark):
    traded = reconciliation.candles_from_agg_trades(_agg(spark, TRADES))
    got = {
        int((r["t"] - T0.timestamp()) // 3600): r
        for r in reconciliation.reconcile(traded, _loaded(spark)).withColumn("t", F.unix_seconds("open_time")).collect()
    }
    assert {h: r["status"] for h, r in got.items()} == {
        0: "match", 1: "no_candle", 2: "match", 3: "differs", 4: "no_trades", 5: "differs"
    }
    assert got[0]["differing"] == [] and got[1]["candle_quote_volume"] is None
    assert "volume" in got[3]["differing"] and got[3]["differing"] == sorted(got[3]["differing"])


def test_repair_fills_gaps_and_keeps_loaded_values(spark):
    traded = reconciliation.candles_from_agg_trades(_agg(spark, TRADES))
    rows = reconciliation.repair(traded, _loaded(spark)).orderBy("open_time").collect()
    assert [r["source"] for r in rows] == ["loaded", "trades", "loaded", "completed", "loaded", "loaded", "loaded"]
    assert rows[1]["close"] == 11.0 and rows[1]["close_time"] is not None
    assert rows[3]["volume"] == 1.0 and rows[3]["close"] == 12.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_report_agrees_with_each_analysis(spark, scale):
    tables = data_dir(scale)
    got = jobs.market_report(spark, tables).cache()
    coverage = jobs.symbol_coverage(spark, tables).select("symbol", "first", "last")
    assert_same_rows(got.select("symbol", "first", "last").collect(), coverage.collect())
    assert got.agg(F.sum("anomalies")).collect()[0][0] == jobs.anomaly_count(spark, tables).collect()[0][0]
    assert got.agg(F.sum("regime_flips")).collect()[0][0] == jobs.regime_flips(spark, tables).count()
    ranks = jobs.health_ranking(spark, tables)
    assert_same_rows(got.select("health_rank", "symbol", "market_health_score").collect(), ranks.collect())
    weak = got.join(jobs.weakest_assets(spark, tables).withColumnRenamed("main_weakness", "_w"), "symbol")
    assert weak.where(~F.col("main_weakness").eqNullSafe(F.col("_w"))).count() == 0


def test_sql_file_over_stacked_frames(spark, tmp_path):
    statement = tmp_path / "count.sql"
    statement.write_text("SELECT symbol, count(*) AS n, max(close) AS top FROM frames GROUP BY symbol")
    frames = [hourly(spark, {"A": [{"close": 1.0}, {"close": 3.0}]}), hourly(spark, {"B": [{}]}).drop("close")]
    held = hourly(spark, {"C": [{"close": 5.0}]}).toPandas()
    got = user_sql.run_sql_file_on_frames(spark, [*frames, held], str(statement), view="frames").collect()
    assert_same_rows(got, [("A", 2, 3.0), ("B", 1, None), ("C", 1, 5.0)])


def test_sql_file_over_frames_held_across_the_cluster(spark, tmp_path, monkeypatch):
    statement = tmp_path / "rows.sql"
    statement.write_text("SELECT symbol, open_time, close, number_of_trades FROM frames")
    candles = hourly(spark, {"A": [{"close": 1.0}, {"close": None, "number_of_trades": None}], "B": [{"close": 2.0}]})
    held = hourly(spark, {"C": [{"close": 5.0}]}).toPandas()
    want = [*candles.collect(), *hourly(spark, {"C": [{"close": 5.0}]}).collect()]
    monkeypatch.setattr(type(candles), "toPandas", None)  # the grouped frames are never gathered
    got = user_sql.run_sql_file_on_frames(spark, [candles.groupBy("symbol"), held], str(statement), view="frames").collect()
    assert_same_rows(got, [(r["symbol"], r["open_time"], r["close"], r["number_of_trades"]) for r in want])


def test_trend_splits_the_series_at_its_middle(spark):
    volumes = [10.0, 20.0, 40.0, 50.0]
    row = report.report_trend(hourly(spark, {"A": [{"quote_volume": v} for v in volumes]})).collect()[0]
    assert row["volume_ratio"] == 3.0 and row["volatility_ratio"] is None
