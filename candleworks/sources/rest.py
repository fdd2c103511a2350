"""Candle pages from a paged REST endpoint, for many symbols and time slices in parallel.

A request names a symbol, a start, an end and a limit; the answer holds the
earliest candles in between.  A slice is downloaded by moving the start to
1 ms after the last open time received, until a page is empty or the slice
is covered; any other status than 200 fails the job.  Pages are returned as
they came (status and body text) and decoded by Spark
(``candleworks.sources.pages``).
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_DAY

PAGE_COLUMNS = ["run_id", "symbol", "interval", "start_ms", "end_ms", "page_no", "fetched_at", "status_code", "payload"]
PAGE_SCHEMA = (
    "run_id bigint, symbol string, interval string, start_ms bigint, end_ms bigint, "
    "page_no bigint, fetched_at timestamp, status_code int, payload string"
)
PAGE_LIMIT = 1000
MILLIS_PER_DAY = MICROS_PER_DAY // 1000


class HttpEndpoint:
    """A live endpoint; waits ``pause`` seconds after each request."""

    def __init__(self, url: str, timeout: float = 20, pause: float = 0):
        self.url, self.timeout, self.pause = url, timeout, pause

    def get(self, symbol: str, interval: str, start: int, end: int, limit: int) -> tuple:
        query = urllib.parse.urlencode(
            {"symbol": symbol, "interval": interval, "startTime": start, "endTime": end, "limit": limit}
        )
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as answer:
                status, body = answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            status, body = error.code, error.read().decode("utf-8", "replace")
        time.sleep(self.pause)
        return status, body, datetime.now(timezone.utc)


class RecordedRun:
    """Answers the requests of one recorded download, and no others.

    Page 0 answers a request from the run's start, every other page one
    from 1 ms after the last candle of the page before.
    """

    def __init__(self, pages: pd.DataFrame):
        self.answers, self.end, start = {}, None, None
        for page in pages.drop_duplicates("page_no").sort_values("page_no").itertuples():
            start, self.end = page.start_ms if start is None else start, page.end_ms
            rows = json.loads(page.payload) if page.status_code == 200 else []
            self.answers[start] = (page.status_code, page.payload, page.fetched_at, len(rows))
            start = int(rows[-1][0]) + 1 if rows else start

    def get(self, symbol: str, interval: str, start: int, end: int, limit: int) -> tuple:
        status, body, fetched, rows = self.answers.get(start, (404, "", None, 0))
        if end != self.end or rows > limit:
            return 404, "", None
        return status, body, fetched


def download(endpoint, run: tuple, interval: str = "1h", limit: int = PAGE_LIMIT) -> Iterator[tuple]:
    """All pages of one slice ``(run_id, symbol, start_ms, end_ms)``."""
    run_id, symbol, start, end = run
    cursor, page_no = start, 0
    while cursor <= end:
        status, body, fetched = endpoint.get(symbol, interval, cursor, end, limit)
        if status != 200:
            raise RuntimeError(f"HTTP {status} for {symbol} from {cursor}: {body[:200]}")
        yield run_id, symbol, interval, start, end, page_no, fetched, status, body
        rows = json.loads(body)
        if not rows:
            return
        cursor, page_no = int(rows[-1][0]) + 1, page_no + 1


def _runs(slices: pd.DataFrame) -> Iterator[tuple]:
    return slices[["run_id", "symbol", "start_ms", "end_ms"]].itertuples(index=False, name=None)


def fetch_pages(slices: DataFrame, endpoint, parallel: int = 64) -> DataFrame:
    """Download every slice from ``endpoint``; ``parallel`` tasks at most send requests."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one in _runs(batch):
                for page in download(endpoint, one):
                    yield pd.DataFrame([page], columns=PAGE_COLUMNS)

    return slices.repartition(parallel).mapInPandas(run, PAGE_SCHEMA)


def fetch_held_pages(slices: DataFrame, held: DataFrame, endpoint: Callable[[pd.DataFrame], object]) -> DataFrame:
    """Download every slice from an endpoint made of the rows of ``held`` with the slice's run_id.

    For endpoints whose answers lie in a table, such as recorded runs.
    """

    def run(slices: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        source = endpoint(rows)
        pages = [page for one in _runs(slices) for page in download(source, one)]
        return pd.DataFrame(pages, columns=PAGE_COLUMNS)

    # Slices often stem from ``held``; new columns keep the two sides apart.
    slices = slices.select(*[F.col(c).alias(c) for c in ("run_id", "symbol", "start_ms", "end_ms")])
    held = held.select(*[F.col(c).alias(c) for c in held.columns])
    return slices.groupBy("run_id").cogroup(held.groupBy("run_id")).applyInPandas(run, PAGE_SCHEMA)


def time_slices(symbols: DataFrame, start_ms: int, end_ms: int, slice_ms: int = 60 * MILLIS_PER_DAY) -> DataFrame:
    """Cut [start_ms, end_ms] into slices of at most ``slice_ms`` that do not overlap, per symbol."""
    starts = F.sequence(*[F.lit(ms).cast("long") for ms in (start_ms, end_ms, slice_ms)])
    return symbols.select("symbol", F.explode(starts).alias("start_ms")).select(
        F.xxhash64("symbol", "start_ms").alias("run_id"),
        "symbol",
        "start_ms",
        F.least(F.col("start_ms") + F.lit(slice_ms - 1), F.lit(end_ms)).cast("long").alias("end_ms"),
    )


# Tasks carry this module's code, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
