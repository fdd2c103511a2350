"""Ingest: dirty pages, paging, CSV round trips, and loads that must be all-or-nothing."""

from __future__ import annotations

import io
import json
import os
import tempfile
import urllib.error
import urllib.request
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import types as T

from candleworks import jobs
from candleworks.plans import charts, ingest
from candleworks.schema import CANDLE_COLUMNS, CANDLE_SCHEMA
from candleworks.sources import rest
from candleworks.sources.store import VersionedTable
from candleworks.sources.tables import KLINE_PAGES_SCHEMA
from tests.candles import hourly
from tests.conftest import assert_same_rows, data_dir

H = 3_600_000
START = 1_704_067_200_000  # 2024-01-01 00:00 UTC in epoch milliseconds


def candle(ms, close="110.0", trades=7, high="112.0"):
    return [ms, "100.0", high, "99.0", close, "2.0", ms + H - 1, "210.0", trades, "1.0", "105.0", "0"]


def page(run_id, page_no, payload, status=200, symbol="AAA", minute=0):
    fetched = datetime(2024, 2, 1, 0, minute, page_no, tzinfo=timezone.utc)
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return (run_id, symbol, "1h", START, START + 100 * H, page_no, fetched, status, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, KLINE_PAGES_SCHEMA)


def test_first_arrival_in_run_and_latest_run_across_runs(spark):
    df = pages_df(
        spark,
        [
            # Run 1 starts first: the same candle twice, first arrival wins inside the run.
            page(1, 0, [candle(START, close="101.0"), candle(START, close="102.0"), candle(START + H, close="103.0")], minute=0),
            page(1, 1, [], minute=0),
            # Run 2 starts later and re-downloads the first hour: it wins that key.
            page(2, 0, [candle(START, close="201.0")], minute=5),
            page(2, 1, [], minute=5),
        ],
    )
    got = {r["open_time"].timestamp(): r["close"] for r in ingest.candles_from_pages(df).collect()}
    assert got == {START / 1000: 201.0, (START + H) / 1000: 103.0}


def _recorded_run(n_candles, limit=1000, status=200, end=START + 10_000 * H):
    """Made-up recorded pages of one run that pages through ``n_candles`` hours."""
    rows, at = [], 0
    while True:
        chunk = [candle(START + i * H) for i in range(at, min(at + limit, n_candles))]
        rows.append((1, "AAA", "1h", START, end, len(rows), datetime(2024, 2, 1), status, json.dumps(chunk)))
        if not chunk:
            return rows
        at += len(chunk)


def _fetch(spark, rows, end=START + 10_000 * H):
    slices = spark.createDataFrame([(1, "AAA", START, end)], "run_id long, symbol string, start_ms long, end_ms long")
    return rest.fetch_held_pages(slices, spark.createDataFrame(rows, KLINE_PAGES_SCHEMA), rest.RecordedRun)


@pytest.mark.parametrize("n_candles", [2160, 0])
def test_paged_source_reads_every_candle_once(spark, n_candles):
    candles = ingest.candles_from_pages(_fetch(spark, _recorded_run(n_candles)))
    assert candles.count() == n_candles
    assert candles.select("open_time").distinct().count() == n_candles


def test_paged_source_fails_on_http_error(spark):
    with pytest.raises(Exception, match="HTTP 503"):
        _fetch(spark, _recorded_run(0, status=503)).collect()


def test_recorded_run_answers_only_the_requests_it_holds():
    columns = [field.name for field in KLINE_PAGES_SCHEMA]
    run = rest.RecordedRun(pd.DataFrame(_recorded_run(1500), columns=columns))
    end, second = START + 10_000 * H, START + 999 * H + 1
    assert len(json.loads(run.get("AAA", "1h", START, end, 1000)[1])) == 1000
    assert len(json.loads(run.get("AAA", "1h", second, end, 1000)[1])) == 500
    for start, until, limit in [(second - 1, end, 1000), (START, end - 1, 1000), (START, end, 999)]:
        assert run.get("AAA", "1h", start, until, limit)[0] == 404


def test_time_slices_do_not_overlap(spark):
    symbols = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    slices = rest.time_slices(symbols, 0, 99, 40).orderBy("symbol", "start_ms").collect()
    assert [(s["symbol"], s["start_ms"], s["end_ms"]) for s in slices] == [
        ("AAA", 0, 39), ("AAA", 40, 79), ("AAA", 80, 99), ("BBB", 0, 39), ("BBB", 40, 79), ("BBB", 80, 99)
    ]
    assert len({s["run_id"] for s in slices}) == 6


def test_rejected_load_keeps_previous_table(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    store = ingest.candle_store(spark, os.path.join(tmp, "candles"))
    good = hourly(spark, {"AAA": [dict(close=1.0), dict(close=2.0)]})
    ingest.replace_candles(store, good)
    dup = good.unionByName(good.limit(1))
    with pytest.raises(ingest.LoadRejected, match="duplicate_key"):
        ingest.replace_candles(store, dup)
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in CANDLE_SCHEMA])
    nulls = spark.createDataFrame([("AAA", None, None) + (None,) * 9], nullable)
    with pytest.raises(ingest.LoadRejected, match="null_required"):
        ingest.merge_candles(store, nulls)
    assert sorted(store.read().collect()) == sorted(good.collect())


def test_merge_replaces_by_key_and_rerun_changes_nothing(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    store = ingest.candle_store(spark, os.path.join(tmp, "candles"))
    ingest.replace_candles(store, hourly(spark, {"AAA": [dict(close=1.0), dict(close=2.0)]}))
    update = hourly(spark, {"AAA": [dict(close=9.0)]})
    ingest.merge_candles(store, update)
    first = sorted(r["close"] for r in store.read().collect())
    ingest.merge_candles(store, update)
    assert first == sorted(r["close"] for r in store.read().collect()) == [2.0, 9.0]


def test_upsert_never_lets_an_older_load_win(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    from candleworks.sources.tables import KLINES_SCHEMA

    table = VersionedTable(spark, os.path.join(tmp, "klines"))
    table.create_if_absent(KLINES_SCHEMA)
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)

    def load(close, at, symbol="AAA"):
        return spark.createDataFrame(
            [(symbol, "1h", t, t + timedelta(hours=1), 1.0, 1.0, 1.0, close, 1.0, 1.0, 1, 1.0, 1.0, at)],
            KLINES_SCHEMA,
        )

    newer, older = load(2.0, t + timedelta(days=2)), load(1.0, t + timedelta(days=1))
    ingest.upsert_latest(table, newer, ["symbol", "interval", "open_time"], "ingested_at")
    assert ingest.upsert_latest(table, older, ["symbol", "interval", "open_time"], "ingested_at") is None
    assert [r["close"] for r in table.read().collect()] == [2.0]
    assert ingest.upsert_latest(table, newer, ["symbol", "interval", "open_time"], "ingested_at") is None
    assert table.read().count() == 1
    delayed = older.unionByName(load(3.0, t + timedelta(days=1), symbol="BBB"))
    ingest.upsert_latest(table, delayed, ["symbol", "interval", "open_time"], "ingested_at")
    assert sorted((r["symbol"], r["close"]) for r in table.read().collect()) == [("AAA", 2.0), ("BBB", 3.0)]


def test_store_ignores_uncommitted_versions(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    table = VersionedTable(spark, os.path.join(tmp, "t"))
    table.commit(spark.createDataFrame([(1,)], "x int"))
    os.makedirs(os.path.join(tmp, "t", "v-000000001"))  # a write that never finished
    assert [r["x"] for r in table.read().collect()] == [1]
    assert list(CANDLE_COLUMNS)[:2] == ["symbol", "open_time"]


def test_endpoint_asks_over_http_and_keeps_error_answers(monkeypatch):
    asked = []

    def answer(url, timeout):
        asked.append(url)
        if "symbol=BAD" in url:
            raise urllib.error.HTTPError(url, 429, "slow down", None, io.BytesIO(b"later"))
        found = io.BytesIO(b"[]")
        found.status = 200
        return found

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    endpoint = rest.HttpEndpoint("https://market.example/candles")
    assert endpoint.get("AAA", "1h", 5, 9, 1000)[:2] == (200, "[]")
    assert endpoint.get("BAD", "1h", 5, 9, 1000)[:2] == (429, "later")
    assert asked[0] == "https://market.example/candles?symbol=AAA&interval=1h&startTime=5&endTime=9&limit=1000"


def test_chart_refresh_stores_four_datasets_of_the_candles(spark):
    tables = data_dir("sf0.01")
    found = {r["dataset"]: r["path"] for r in jobs.chart_refresh(spark, tables).collect()}
    candles = jobs.ingest_kline_pages(spark, tables)
    want = charts.chart_datasets(candles)
    assert found.keys() == want.keys() and len(want) == 4
    for name, path in found.items():
        rows = spark.read.parquet(path)
        assert rows.count() and sorted(rows.columns) == sorted(want[name].columns)
        assert_same_rows(rows.select(*want[name].columns).collect(), want[name].collect())
