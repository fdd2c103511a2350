"""Streams over several micro-batches end where the batch queries are, and survive restarts."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candleworks import jobs
from candleworks.operators.candles import candles_from_trades, dedup_trades
from candleworks.plans import ingest, regimes
from candleworks.sources.tables import AGG_TRADES_SCHEMA, KLINE_PAGES_SCHEMA, KLINES_SCHEMA, TRADES_SCHEMA
from candleworks.streaming import loads as L
from candleworks.streaming import pages as P
from candleworks.streaming import trades as S
from candleworks.streaming import watch as W
from candleworks.streaming.files import read_stream
from tests.candles import hourly
from tests.conftest import assert_same_rows, data_dir


def _deliveries(spark, df, order_col, parts, folder, prefix):
    """Split a table into ``parts`` files in ``order_col`` order, as successive deliveries."""
    src = os.path.join(folder, "src")
    os.makedirs(src, exist_ok=True)
    staged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        tmp = os.path.join(folder, f"stage-{i}")
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(tmp, part), os.path.join(src, f"{prefix}-{i:04d}.parquet"))
    return src


@pytest.fixture(scope="module")
def small_tables():
    return data_dir("sf0.01")


def test_candle_load_stream_matches_batch_queries(spark, small_tables, tmp_path):
    klines = spark.read.parquet(f"{small_tables}/klines.parquet")
    src = _deliveries(spark, klines, "ingested_at", 3, str(tmp_path), "load")
    views = [L.AlertView(), L.RegimeView(), L.kpi_view(), L.HealthView()]
    loads = L.CandleLoads(spark, str(tmp_path / "state"), views)
    stream = read_stream(spark, src, KLINES_SCHEMA, "load-*.parquet", max_files_per_trigger=1)
    L.run_load_stream(stream, loads, str(tmp_path / "checkpoint"))
    expected = [
        jobs.volume_anomalies(spark, small_tables),
        jobs.volatility_regimes(spark, small_tables),
        jobs.daily_kpis(spark, small_tables),
        jobs.market_health_score(spark, small_tables),
    ]
    for view, want in zip(views, expected):
        assert_same_rows(view.read(loads.tables).select(*want.columns).collect(), want.collect(), rel=1e-9)


def test_page_stream_merges_runs_finished_in_later_batches(spark, small_tables, tmp_path):
    pages = spark.read.schema(KLINE_PAGES_SCHEMA).parquet(f"{small_tables}/kline_pages.parquet")
    src = _deliveries(spark, pages, "fetched_at", 4, str(tmp_path), "pages")
    ingested = P.PageIngest(spark, str(tmp_path / "state"))
    stream = read_stream(spark, src, KLINE_PAGES_SCHEMA, "pages-*.parquet", max_files_per_trigger=1)
    P.run_page_stream(stream, ingested, str(tmp_path / "checkpoint"))
    want = ingest.candles_from_pages(pages)
    assert_same_rows(ingested.candles().collect(), want.collect(), rel=0)
    assert ingested.failed_runs().select("run_id").distinct().count() == 3
    ingested(pages, 3)  # the last batch delivered again
    assert_same_rows(ingested.candles().collect(), want.collect(), rel=0)


def test_trades_out_of_order_are_kept_once(spark, small_tables, tmp_path):
    trades = spark.read.schema(TRADES_SCHEMA).parquet(f"{small_tables}/trades.parquet")
    src = _deliveries(spark, trades, "received_at", 4, str(tmp_path), "trades")
    names = sorted(os.listdir(src))
    # The last delivery comes first, days ahead of the others; the second run adds what the first had not seen.
    feed = S.TradeFeed(spark, str(tmp_path / "state"))
    for run in ([names[3], names[0]], [names[1], names[2], names[3]]):
        for number, name in enumerate(run):
            feed(spark.read.schema(TRADES_SCHEMA).parquet(f"{src}/{name}"), number)
    got = feed.trades()
    assert_same_rows(got.collect(), dedup_trades(trades).select(*got.columns).collect(), rel=0)


def test_hours_are_published_when_they_are_over(spark, small_tables, tmp_path):
    trades = spark.read.schema(TRADES_SCHEMA).parquet(f"{small_tables}/trades.parquet")
    src = _deliveries(spark, trades, "received_at", 3, str(tmp_path), "trades")
    unique, feed = dedup_trades(trades), S.TradeCandles(spark, str(tmp_path / "state"))
    names = sorted(os.listdir(src))
    feed(spark.read.schema(TRADES_SCHEMA).parquet(f"{src}/{names[0]}"), 0)
    so_far = spark.read.schema(TRADES_SCHEMA).parquet(f"{src}/{names[0]}")
    last = so_far.agg(F.max("received_at")).first()[0]
    over = candles_from_trades(so_far.where(~S.is_too_late() & (S.deadline() < F.lit(last))))
    assert_same_rows(feed.candles().collect(), over.collect())
    stream = read_stream(spark, src, TRADES_SCHEMA, "trades-*.parquet", max_files_per_trigger=1)
    S.run_trade_stream(stream, feed, str(tmp_path / "checkpoint"))
    feed.finish()
    assert feed.late_trades() == unique.where(S.is_too_late()).count() > 0
    want = candles_from_trades(unique.where(~S.is_too_late()))
    assert_same_rows(feed.candles().collect(), want.collect(), rel=1e-9)


def test_late_trades_are_counted_however_late(spark, tmp_path):
    # Made-up trades: one in time, one two days late, and a copy of that one.
    rows = [
        (1, "AAA", datetime(2024, 6, 1, 5, 1), 1.0, 2.0, 2.0, True, datetime(2024, 6, 1, 5, 2)),
        (2, "AAA", datetime(2024, 6, 1, 5, 3), 9.0, 2.0, 18.0, True, datetime(2024, 6, 3, 9, 0)),
    ]
    feed = S.TradeCandles(spark, str(tmp_path))
    for number, batch in enumerate(([rows[0]], [rows[1]], [rows[1]])):
        feed(spark.createDataFrame(batch, TRADES_SCHEMA), number)
    assert feed.late_trades() == 1
    assert [(r["high"], r["number_of_trades"]) for r in feed.candles().collect()] == [(1.0, 1)]


@pytest.mark.parametrize(
    "job", ["stream_trade_dedup", "stream_candles_from_trades", "incremental_daily_kpis", "stream_health_score",
            "stream_volume_anomalies", "stream_volatility_regimes", "stream_kline_pages_ingest"]
)
def test_streams_read_a_table_stored_as_part_files(spark, job, tmp_path):
    source = data_dir("sf0.001")
    for table in ("trades", "klines", "kline_pages"):
        whole = spark.read.parquet(f"{source}/{table}.parquet")
        whole.coalesce(1).write.option("maxRecordsPerFile", whole.count() // 2 + 1).parquet(f"{tmp_path}/{table}.parquet")
    want = getattr(jobs, job)(spark, source).collect()
    assert want
    assert_same_rows(getattr(jobs, job)(spark, str(tmp_path)).collect(), want)


def test_a_close_corrected_to_null_withdraws_its_regime(spark, tmp_path):
    # Made-up candles: the fourth close gives the only regime row, and a later load removes it.
    closes = [100.0, 101.0, 99.0, 102.0, 103.0]
    first = hourly(spark, {"AAA": [{"close": c} for c in closes]})
    second = hourly(spark, {"AAA": [{"close": c} for c in [*closes[:2], None, None, None]]})
    view = L.RegimeView()
    loads = L.CandleLoads(spark, str(tmp_path), (view,))
    for number, candles in enumerate((first, second)):
        load = candles.withColumn("interval", F.lit("1h")).withColumn(
            "ingested_at", F.timestamp_seconds(F.lit(1_800_000_000 + number))
        )
        loads.apply(load)
    assert view.read(loads.tables).count() == regimes.volatility_regimes(second).count()


def test_alerts_come_while_the_hour_runs_and_only_once(spark, tmp_path):
    # Made-up volumes 10, 20 and 30, then a gap: the limit is 20 + 3 * 10 from 03:00 on.
    candles = hourly(spark, {"AAA": [{"quote_volume": v} for v in (10, 20, 30)], "BBB": [{"quote_volume": 5}] * 3})
    normal = W.normal_volumes(candles)
    trade = lambda i, symbol, hour, minute, qty: (i, symbol, datetime(2024, 1, 1, hour, minute), 2.0, qty, i, i, True)
    batches = [
        [trade(1, "AAA", 5, 1, 20.0), trade(1, "BBB", 5, 1, 99.0)],  # 40 so far; BBB never varies
        [trade(1, "AAA", 5, 1, 20.0), trade(2, "AAA", 5, 2, 5.0)],  # a copy, then exactly 50
        [trade(3, "AAA", 5, 3, 1.0), trade(4, "AAA", 5, 4, 1.0)],
        [trade(3, "AAA", 5, 3, 1.0), trade(5, "AAA", 5, 5, 9.0), trade(6, "AAA", 6, 0, 30.0)],
    ]
    seen = []
    for number, batch in enumerate(batches):
        feed = W.VolumeWatch(spark, str(tmp_path), normal)  # a new object each time, as after a stop
        feed(spark.createDataFrame(batch, AGG_TRADES_SCHEMA), number)
        seen.append(sorted((r["alert_time"].minute, r["volume_limit"], r["running_volume"]) for r in feed.alerts().collect()))
    assert seen == [[], [], [(3, 50.0, 52.0)], [(0, 50.0, 60.0), (3, 50.0, 52.0)]]
