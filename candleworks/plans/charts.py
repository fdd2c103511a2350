"""The chart refresh: candles to a stored table and four chart datasets, once or every week."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import lookback
from candleworks.plans import anomalies, health, ingest, kpis, sessions
from candleworks.schema import CANDLE_COLUMNS
from candleworks.sources.store import written_once
from candleworks.sources.table_set import TableSet, with_day
from candleworks.sources.tables import schema_of

if TYPE_CHECKING:
    from candleworks.streaming.loads import CandleLoads

WEEK = timedelta(days=7)
FIGURES = schema_of(
    "refresh_time timestamp, symbol string, candles long, realized_volatility double, anomalies long, "
    "max_z_score double, market_health_score double"
)


def chart_datasets(candles: DataFrame) -> dict[str, DataFrame]:
    """The four chart datasets: volatility by asset, top anomalies, hourly heatmap, health series."""
    return {
        "volatility_by_asset": kpis.volatility_by_asset(kpis.daily_kpis(candles)),
        "top_anomalies": anomalies.top_anomalies(anomalies.volume_anomalies(candles)),
        "hourly_volume_heatmap": sessions.hourly_volume_heatmap(candles),
        "health_chart_series": health.health_chart_series(health.market_health_score(candles)),
    }


def refresh_charts(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """One run: ingest pages into the candle table, then write the four chart datasets.

    The candles are stored once (validated, then committed) and every
    dataset reads the stored table, not the pages.  Returns one row per
    dataset with its path and row count.
    """
    store = ingest.candle_store(spark, f"{out_dir}/candles")
    ingest.merge_candles(store, ingest.candles_from_pages(pages))
    candles = store.read()
    written = []
    for name, df in chart_datasets(candles).items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        written.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows"
            )
        )
    out = written[0]
    for df in written[1:]:
        out = out.unionByName(df)
    return out


def weekly_refresh_times(first: datetime, last: datetime) -> list[datetime]:
    """The Mondays at 00:00 UTC from the first one at or after ``first`` to the first at or after ``last``."""

    def monday(time: datetime) -> datetime:
        day = time.replace(hour=0, minute=0, second=0, microsecond=0)
        day -= timedelta(days=day.weekday())
        return day if day == time else day + WEEK

    start, end = monday(first), monday(last)
    return [start + n * WEEK for n in range((end - start) // WEEK + 1)]


def _seen_by_refreshes(versions: DataFrame, times: list[datetime], days: int) -> DataFrame:
    """The hourly candles that each refresh looks at, every refresh of a symbol as a series of its own.

    A refresh sees those opened in the ``days`` before it, each in the latest
    version loaded by then.  ``symbol`` holds the refresh time and the symbol,
    so the analyses of single series run over all refreshes at once.
    """
    candle = ["symbol", "open_time"]
    following = F.lead("ingested_at").over(Window.partitionBy(*candle).orderBy("ingested_at"))
    hourly = versions.where("interval = '1h'").dropDuplicates([*candle, "ingested_at"]).withColumn("_next", following)

    def seen(time: Column) -> Column:
        current = (F.col("ingested_at") <= time) & (F.col("_next").isNull() | (F.col("_next") > time))
        return current & F.col("open_time").between(lookback(time, days=days), time)

    refreshes = F.filter(F.array(*[F.lit(time) for time in times]), seen)
    # Stored before each candle is dealt to its refreshes, so the table is no larger than the loads.
    dated = written_once(hourly.select(*CANDLE_COLUMNS, refreshes.alias("_refreshes")).where(F.size("_refreshes") > 0), "refreshes")
    dealt = dated.withColumn("refresh_time", F.explode("_refreshes"))
    return dealt.withColumn("symbol", F.struct("refresh_time", "symbol")).select(*CANDLE_COLUMNS)


def _by_refresh(rows: DataFrame) -> DataFrame:
    """Results of such series with the refresh time and the symbol as columns."""
    return rows.select("symbol.*", *[c for c in rows.columns if c != "symbol"])


def weekly_refreshes(loads: CandleLoads, klines: DataFrame, days: int = 30) -> DataFrame:
    """Refresh the four chart datasets every Monday; return each refresh's figures per symbol.

    The refresh at time T looks at the candles of the ``days`` before T, as the
    loads up to T left them.  All refreshes that are due run together, so a
    long backlog takes as many jobs as one week.  Their datasets and figures
    are stored in one step; then the loads that the stored candle table lacks
    are applied to it.  A later call goes on after the last refresh that was
    finished, and leaves those before it as they are.  Without loads there is
    nothing to refresh.
    """
    tables = TableSet(loads.tables.spark, f"{loads.tables.root}-charts")
    done = tables.read("figures", FIGURES).agg(F.max(F.unix_seconds("refresh_time"))).first()[0]
    ends = klines.agg(F.unix_seconds(F.min("ingested_at")), F.unix_seconds(F.max("ingested_at") + F.expr("INTERVAL '0.999999' SECOND"))).first()
    if ends[0] is None:
        return tables.read("figures", FIGURES).drop("part_day")
    times = weekly_refresh_times(*[datetime.fromtimestamp(end, timezone.utc) for end in ends])
    due = [time for time in times if done is None or time.timestamp() > done]
    if due:
        recent = _seen_by_refreshes(loads.versions(klines, due[0] - timedelta(days=days), due[-1]), due, days)
        alerts = _by_refresh(anomalies.volume_anomalies(recent)).checkpoint()
        volatility = _by_refresh(kpis.volatility_by_asset(kpis.daily_kpis(recent))).checkpoint()
        scores = health.scores_by(_by_refresh(health.recent_window_metrics(recent)), "refresh_time").checkpoint()
        datasets = {
            "volatility_by_asset": volatility,
            "top_anomalies": anomalies.top_anomalies(alerts, by=("refresh_time",)),
            "hourly_volume_heatmap": _by_refresh(sessions.hourly_volume_heatmap(recent)),
            "health_chart_series": health.health_chart_series(scores, by=("refresh_time",)),
        }
        key = ["refresh_time", "symbol"]
        flagged = alerts.groupBy(*key).agg(F.count("*").alias("anomalies"), F.max("volume_z_score").alias("max_z_score"))
        figures = (
            _by_refresh(recent.groupBy("symbol").agg(F.count("*").alias("candles")))
            .join(volatility, key, "left")
            .join(flagged, key, "left")
            .join(scores.select(*key, "market_health_score"), key, "left")
            .withColumn("anomalies", F.coalesce("anomalies", F.lit(0)))
        )
        for name, rows in {**datasets, "figures": figures.select(*FIGURES.names)}.items():
            tables.add(name, with_day(rows, "refresh_time"))
        tables.commit()
    # Also when nothing is due: an earlier call may have been stopped before this step.
    loads.apply(klines, until=times[-1])
    return tables.read("figures", FIGURES).drop("part_day")
