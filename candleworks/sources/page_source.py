"""The paged candle endpoint as a Spark data source, for batches and streams.

::

    spark.dataSource.register(CandlePages)
    pages = spark.read.format("candle_pages").options(
        url="https://market.example/candles", symbols="AAA,BBB", start="2024-01-01", end="2024-03-01"
    ).load()

Each symbol and slice of time is one partition, downloaded by one task.  With
``spark.readStream`` and no ``end``, every micro-batch downloads the hours that
have ended since the one before.  The pages are decoded like stored ones, for
example by ``plans.ingest.candles_from_pages``.
"""

from __future__ import annotations

import hashlib
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from candleworks.sources.rest import MILLIS_PER_DAY, PAGE_SCHEMA, HttpEndpoint, download

HOUR_MS = 3_600_000


@dataclass
class Slice(InputPartition):
    """The candles of ``symbol`` that open from ``start`` up to and with ``end``, in milliseconds."""

    symbol: str
    start: int
    end: int

    def run(self) -> tuple:
        """The slice as a download run, whose id depends on what it asks for alone."""
        name = hashlib.sha256(f"{self.symbol} {self.start} {self.end}".encode()).digest()
        return int.from_bytes(name[:8], "big", signed=True), self.symbol, self.start, self.end


def millis(text: str) -> int:
    """An ISO date or time as milliseconds; UTC unless it says otherwise."""
    at = datetime.fromisoformat(text)
    return int((at if at.tzinfo else at.replace(tzinfo=timezone.utc)).timestamp() * 1000)


class CandlePages(DataSource):
    """Pages of hourly candles.

    Options: ``url``; ``symbols``, separated by commas; ``start`` and ``end``
    (ISO times, the end is left out; by default the last full hour);
    ``slice_days`` (60) and ``pause``, the seconds to wait after each request
    (0).  Any answer but status 200 fails the task.
    """

    @classmethod
    def name(cls) -> str:
        return "candle_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def endpoint(self):
        return HttpEndpoint(self.options["url"], pause=float(self.options.get("pause", 0)))

    def start(self) -> int:
        return millis(self.options["start"])

    def end(self) -> int:
        """The end asked for, or of the last full hour."""
        over = int(time.time() * 1000) // HOUR_MS * HOUR_MS
        return min(millis(self.options["end"]), over) if "end" in self.options else over

    def slices(self, start: int, end: int) -> list[Slice]:
        step = int(self.options.get("slice_days", 60)) * MILLIS_PER_DAY
        symbols = [s.strip() for s in self.options["symbols"].split(",") if s.strip()]
        return [Slice(s, at, min(at + step, end) - 1) for s in symbols for at in range(start, end, step)]

    def reader(self, schema) -> DataSourceReader:
        return BatchPages(self)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return StreamPages(self)


class BatchPages(DataSourceReader):
    def __init__(self, source: CandlePages):
        self.source = source

    def partitions(self) -> list[Slice]:
        return self.source.slices(self.source.start(), self.source.end())

    def read(self, partition: Slice) -> Iterator[tuple]:
        return download(self.source.endpoint(), partition.run())


class StreamPages(DataSourceStreamReader):
    """The offset is the time up to which candles were asked for."""

    def __init__(self, source: CandlePages):
        self.source = source

    def initialOffset(self) -> dict:
        return {"end": self.source.start()}

    def latestOffset(self) -> dict:
        return {"end": max(self.source.end(), self.source.start())}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        return self.source.slices(start["end"], end["end"])

    def read(self, partition: Slice) -> Iterator[tuple]:
        return download(self.source.endpoint(), partition.run())


# Tasks carry this module's code, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
