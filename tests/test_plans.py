"""Plan shape: filters reach the scan, windows share one exchange, no Python on the default path."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest

from candleworks import jobs
from candleworks.sources.tables import Selection

SYMBOL_EXCHANGE = re.compile(r"Exchange hashpartitioning\(symbol#\d+, \d+\)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def setup_module():
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        active.catalog.clearCache()


def test_daily_kpis_plan(spark, sf001):
    plan = _plan(jobs.daily_kpis(spark, sf001))
    # The return window partitions by symbol and time bucket, so a hot
    # symbol spreads over its buckets.
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, _nb#\d+, \d+\)", plan)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert all("taker_buy_base_volume" not in part.split(">")[0] for part in plan.split("ReadSchema:")[1:])


@pytest.mark.parametrize(
    "job", ["daily_kpis", "volume_anomalies", "volatility_regimes", "market_health_score", "health_score_history"]
)
def test_candle_loads_are_read_once(spark, sf001, monkeypatch, job):
    written = []
    keep = jobs.written_once
    monkeypatch.setattr(jobs, "written_once", lambda df, name: written.append(_plan(df)) or keep(df, name))
    plan = _plan(getattr(jobs, job)(spark, sf001))
    assert "klines.parquet" not in plan
    (first,) = written
    scans = [part.split("]")[0] for part in first.split("PushedFilters: [")[1:]]
    assert len(scans) == 1 and "EqualTo(interval,1h)" in scans[0]
    assert "taker_buy_base_volume" not in first


BLOCK_EXCHANGE = re.compile(r"Exchange hashpartitioning\(symbol#\d+, _block#\d+L, \d+\)")


def test_anomaly_windows_share_one_exchange(spark, sf001):
    from candleworks.plans import anomalies

    per_symbol = _plan(anomalies.volume_anomalies(jobs.hourly_candles(spark, sf001), block_rows=None))
    assert len(SYMBOL_EXCHANGE.findall(per_symbol)) == 1
    assert per_symbol.count("Exchange hashpartitioning") == 2
    assert "Python" not in per_symbol
    blocked = _plan(jobs.volume_anomalies(spark, sf001))
    assert len(BLOCK_EXCHANGE.findall(blocked)) == 1
    assert "Python" not in blocked


def test_regimes_run_pandas_step_without_extra_exchange(spark, sf001):
    from candleworks.plans import regimes

    per_symbol = _plan(regimes.volatility_regimes(jobs.hourly_candles(spark, sf001), block_rows=None))
    assert "FlatMapGroupsInPandas" in per_symbol
    assert len(SYMBOL_EXCHANGE.findall(per_symbol)) == 1
    assert per_symbol.count("Exchange hashpartitioning") == 2
    # In blocks, the windows and the pandas median share the one block exchange.
    blocked = _plan(jobs.volatility_regimes(spark, sf001))
    assert "FlatMapGroupsInPandas" in blocked
    assert len(BLOCK_EXCHANGE.findall(blocked)) == 1


def test_trade_candles_use_hash_aggregates(spark, sf001):
    plan = _plan(jobs.candles_from_trades(spark, sf001))
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate") >= 4


def test_symbols_and_period_reach_the_scan(spark, sf001, monkeypatch):
    written = []
    keep = jobs.written_once
    monkeypatch.setattr(jobs, "written_once", lambda df, name: written.append(_plan(df)) or keep(df, name))
    since = datetime(2024, 6, 20, tzinfo=timezone.utc)
    few = Selection(sf001, symbols=("PIXICUSDT",), since=since)
    length = "spark.sql.maxMetadataStringLength"
    spark.conf.set(length, "1000")  # or the plan's text is cut short
    found = jobs.daily_kpis(spark, few)
    spark.conf.unset(length)
    pushed = written[0].split("PushedFilters: [")[1].split("ReadSchema")[0]
    assert "EqualTo(symbol,PIXICUSDT)" in pushed and "GreaterThanOrEqual(open_time" in pushed
    assert {r["symbol"] for r in found.collect()} == {"PIXICUSDT"}
    assert found.agg({"trading_day": "min"}).first()[0].day == 20
