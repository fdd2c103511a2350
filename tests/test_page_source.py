"""The paged endpoint read through Spark's data source interface."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from candleworks.plans import ingest
from candleworks.sources import page_source

HOUR = page_source.HOUR_MS
START = page_source.millis("2024-01-01")


def _register(spark):
    class MadeUpPages(page_source.CandlePages):
        """Answers with a made-up candle for every hour, at most 30 a page."""

        def endpoint(self):
            class Endpoint:
                def get(self, symbol, interval, start, end, limit):
                    hours = range(-(-start // HOUR) * HOUR, end + 1, HOUR)[:30]
                    rows = [[t, "1", "2", "1", "2", "5", t + HOUR - 1, "9", 3, "2", "4", "0"] for t in hours]
                    return 200, json.dumps(rows), datetime.now(timezone.utc)

            return Endpoint()

    spark.dataSource.register(MadeUpPages)


def _options(end: str) -> dict:
    return {"url": "unused", "symbols": "AAA, BBB", "start": "2024-01-01", "end": end, "slice_days": "2"}


def test_each_symbol_and_slice_is_a_partition(spark):
    _register(spark)
    pages = spark.read.format("candle_pages").options(**_options("2024-01-06")).load()
    assert pages.rdd.getNumPartitions() == 2 * 3
    candles = ingest.candles_from_pages(pages).collect()
    want = {(s, START + h * HOUR) for s in ("AAA", "BBB") for h in range(5 * 24)}
    assert {(r["symbol"], int(r["open_time"].timestamp() * 1000)) for r in candles} == want
    assert len(candles) == len(want)


def test_a_stream_goes_on_where_the_last_run_ended(spark, tmp_path):
    _register(spark)
    for end in ("2024-01-02", "2024-01-04T06:00"):
        stream = spark.readStream.format("candle_pages").options(**_options(end)).load()
        writer = stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True)
        writer.format("parquet").start(f"{tmp_path}/pages").awaitTermination()
    pages = spark.read.parquet(f"{tmp_path}/pages")
    starts = {(r["symbol"], r["start_ms"]) for r in pages.select("symbol", "start_ms").distinct().collect()}
    assert starts == {(s, START + d * 24 * HOUR) for s in ("AAA", "BBB") for d in (0, 1, 3)}
    assert ingest.candles_from_pages(pages).count() == 2 * (3 * 24 + 6)
