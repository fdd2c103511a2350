"""Properties: results do not depend on layout, later data, or the order of inputs."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from candleworks import jobs
from candleworks.operators.ranking import rank_rows
from candleworks.plans import anomalies, quantiles, regimes
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def candles(spark, sf001):
    df = jobs.hourly_candles(spark, sf001).cache()
    yield df
    df.unpersist()


def test_appending_later_candles_keeps_earlier_rows(spark, candles):
    cut = candles.agg(F.max("open_time")).collect()[0][0] - timedelta(days=3)
    early = candles.where(F.col("open_time") <= F.lit(cut))
    for fn in (anomalies.volume_anomalies, regimes.volatility_regimes):
        full = fn(candles).where(F.col("open_time") <= F.lit(cut))
        assert_same_rows(fn(early).collect(), full.collect(), rel=1e-12)


def test_scores_are_null_or_between_60_and_140(spark, sf001):
    scores = [r[0] for r in jobs.market_health_score(spark, sf001).select("market_health_score").collect()]
    assert all(s is None or 60 <= s <= 140 for s in scores)


def test_rank_rows_numbers_every_row_once(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"), F.col("id").alias("k"))
    ranked = rank_rows(df.repartition(7), [F.col("v").desc(), F.col("k")], "pos")
    rows = ranked.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 1001))
    assert [r["v"] for r in rows] == sorted((r["v"] for r in rows), reverse=True)


def test_quantiles_are_within_the_rank_error(spark, candles):
    from candleworks.operators.series import with_returns

    got = {r["symbol"]: r for r in quantiles.approx_return_quantiles(candles).collect()}
    returns = with_returns(candles).where(F.col("log_return").isNotNull())
    for symbol, row in got.items():
        values = sorted(r[0] for r in returns.where(F.col("symbol") == symbol).select("log_return").collect())
        n = len(values)
        assert row["returns"] == n
        for q, name in quantiles.QUANTILES:
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (symbol, name)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (symbol, name)


def test_blocked_regimes_equal_single_partition(spark, candles):
    exact = regimes.volatility_regimes(candles)
    blocked = regimes.approx_rolling_median_regimes(candles, block_rows=800)
    assert_same_rows(blocked.collect(), exact.collect(), rel=0)
