"""Download pages as a stream: merge every finished run into the candle table.

Pages of a run arrive over several batches.  They wait until the run's last page
has arrived, an empty page or an error response.  Then the run's candles are
merged by the latest-run rule; failed runs are reported and never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks.config import ensure_utc, shared_dir
from candleworks.plans.ingest import check_load, latest_run_wins, run_candles
from candleworks.schema import CANDLE_COLUMNS, CANDLE_SCHEMA
from candleworks.sources.pages import PAGE_ROWS_TYPE, page_errors
from candleworks.sources.table_set import DAY, WHOLE, TableSet, days_of, with_day
from candleworks.sources.tables import KLINE_PAGES_SCHEMA, schema_of

_CANDLES = T.StructType([*CANDLE_SCHEMA.fields, *schema_of("run_id long, run_started timestamp").fields])
_FAILED = T.StructType(
    [
        *schema_of("run_id long, symbol string, first_bad_page long").fields,
        T.StructField("status_code", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def is_terminal_page() -> F.Column:
    """An error response, or a 200 response with no candles: the run has ended."""
    decoded = F.from_json(F.col("payload"), PAGE_ROWS_TYPE)
    return (F.col("status_code") != 200) | (F.coalesce(F.size(decoded), F.lit(-1)) == 0)


class PageIngest:
    """``foreachBatch`` handler for a stream of download pages."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        shared_dir(spark)
        self.tables = TableSet(spark, folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables, whole = self.tables, F.lit(WHOLE).alias(DAY)
        tables.reload()
        if tables.note is not None and tables.note >= batch_id:
            return  # this batch was committed before the stream noted so
        waiting = tables.read("waiting", KLINE_PAGES_SCHEMA).drop(DAY)
        pages = waiting.unionByName(batch.select(*waiting.columns)).dropDuplicates(["run_id", "page_no"]).checkpoint()
        finished = pages.where(is_terminal_page()).select("run_id").distinct().checkpoint()
        tables.replace("waiting", pages.join(finished, "run_id", "left_anti").select(*waiting.columns, whole), [WHOLE])
        ready = pages.join(finished, "run_id", "left_semi")
        tables.add("failed_runs", page_errors(ready).select(*_FAILED.names, whole))
        candidates = with_day(latest_run_wins(run_candles(ready)), "open_time").checkpoint()
        check_load(candidates)
        if days := days_of(candidates):
            stored = tables.read("candles", _CANDLES, days=days)
            merged = latest_run_wins(stored.drop(DAY).unionByName(candidates.drop(DAY)))
            tables.replace("candles", with_day(merged, "open_time"), days)
        tables.commit(note=batch_id)
        tables.remove_own_unused()

    def candles(self) -> DataFrame:
        return self.tables.read("candles", _CANDLES).select(*CANDLE_COLUMNS)

    def failed_runs(self) -> DataFrame:
        return self.tables.read("failed_runs", _FAILED).drop(DAY)


def run_page_stream(pages: DataFrame, ingest: PageIngest, checkpoint: str) -> None:
    """Process the available pages batch by batch and stop."""
    writer = pages.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
