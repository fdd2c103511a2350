"""Which recent hours no download has covered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.plans.ingest import run_status
from candleworks.sources.pages import classify_pages, parse_pages

_HOUR_MS = 3_600_000


def _hour_from(millis: str) -> F.Column:
    """The first whole hour at or after a time in milliseconds, as a number of hours."""
    return F.expr(f"({millis} + {_HOUR_MS - 1}) div {_HOUR_MS}")


def covered_hours(pages: DataFrame) -> DataFrame:
    """(symbol, first, last): the whole hours, counted from 1970, that each successful run covers.

    A run that ended on an empty page covers all that it asked for, others
    reach to the last candle received.
    """
    runs = pages.groupBy("run_id", "symbol").agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
    ended = classify_pages(pages).groupBy("run_id").agg(F.max(F.size("rows") == 0).alias("ended"))
    received = parse_pages(pages).groupBy("run_id").agg(F.unix_millis(F.max("open_time")).alias("received"))
    good = run_status(pages).where("not failed").select("run_id")
    reach = F.when(F.col("ended"), F.col("end_ms")).otherwise(F.col("received"))
    return (
        runs.join(good, "run_id").join(ended, "run_id").join(received, "run_id", "left")
        .withColumn("reach", reach)
        .select(
            "symbol",
            _hour_from("start_ms").alias("first"),
            F.expr(f"least(reach div {_HOUR_MS}, end_ms div {_HOUR_MS} - 1)").alias("last"),
        )
        .where("first <= last")
    )


def download_backlog(pages: DataFrame, days: int = 90, interval: str = "1h") -> DataFrame:
    """Stretches of the last ``days`` days that no successful run covers, per symbol of the pages.

    The period ends with the latest time that any run asked for.  Coverage is
    kept as spans, not hours; a gap lies between the furthest hour covered so
    far and the next span, so one pass over a symbol's runs finds all.
    """
    pages = pages.where(F.col("interval") == interval)
    end = pages.agg(F.max("end_ms").alias("end_ms"))  # one row
    wanted = end.select(
        _hour_from(f"(end_ms - {days * 24 * _HOUR_MS}L)").alias("_from"), F.expr(f"end_ms div {_HOUR_MS} - 1").alias("_to")
    )
    symbols = pages.select("symbol").distinct().crossJoin(F.broadcast(wanted))
    # Each symbol ends with an empty span just after the period, which closes its last gap.
    spans = covered_hours(pages).unionByName(
        symbols.select("symbol", (F.col("_to") + 1).alias("first"), (F.col("_to") + 1).alias("last"))
    )
    before = Window.partitionBy("symbol").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(F.col("_from"), F.coalesce(F.max("last").over(before) + 1, F.col("_from")))
    gaps = spans.crossJoin(F.broadcast(wanted)).select(
        "symbol", start.alias("start"), F.least(F.col("first") - 1, F.col("_to")).alias("stop")
    )
    return gaps.where("start <= stop").select(
        "symbol",
        F.timestamp_millis(F.col("start") * _HOUR_MS).alias("first_open_time"),
        F.timestamp_millis(F.col("stop") * _HOUR_MS).alias("last_open_time"),
        (F.col("stop") - F.col("start") + 1).alias("hours"),
    )


def _backlog_sql() -> str:
    from candleworks.sources.pages import KLINE_PAGE_ERRORS_SQL, PARSE_KLINE_PAGES_SQL

    return f"""
WITH p AS (SELECT * FROM kline_pages WHERE interval = '1h'),
failed AS ({KLINE_PAGE_ERRORS_SQL}),
candle_rows AS ({PARSE_KLINE_PAGES_SQL}),
runs AS (
    SELECT run_id, symbol, min(start_ms) AS start_ms, max(end_ms) AS end_ms,
           bool_or(TRY_CAST(payload AS JSON) = '[]'::JSON) AS ended
    FROM p WHERE run_id NOT IN (SELECT run_id FROM failed) GROUP BY run_id, symbol
),
reaching AS (
    SELECT r.*, CASE WHEN ended THEN end_ms
                     ELSE (SELECT epoch_ms(max(open_time)) FROM candle_rows c WHERE c.run_id = r.run_id) END AS reach
    FROM runs r
),
period AS (SELECT max(end_ms) AS stop FROM p),
hours AS (
    SELECT symbol, h * 3600000 AS h
    FROM (SELECT DISTINCT symbol FROM p), period,
         generate_series(CAST(ceil((stop - 7776000000) / 3600000) AS BIGINT), stop // 3600000 - 1) AS t(h)
),
open AS (
    SELECT symbol, h FROM hours WHERE NOT EXISTS (
        SELECT 1 FROM reaching r
        WHERE r.symbol = hours.symbol AND r.start_ms <= h AND h <= r.reach AND h + 3600000 <= r.end_ms)
)
SELECT symbol, to_timestamp(min(h) / 1000) AS first_open_time, to_timestamp(max(h) / 1000) AS last_open_time,
       count(*) AS hours
FROM (SELECT *, h // 3600000 - row_number() OVER (PARTITION BY symbol ORDER BY h) AS stretch FROM open)
GROUP BY symbol, stretch
"""


# Hours of the last 90 days without a successful download, tried one by one (DuckDB).
DOWNLOAD_BACKLOG_SQL = _backlog_sql()
