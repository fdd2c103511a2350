"""Candle loads, applied in order to stored tables that stay current.

A load is all rows of the candle table that share one ``ingested_at``.  A
ledger records every load that was applied and what it brought, so a later call
applies only what is new, and a load that is offered again changes nothing.
Each view keeps one analysis current and reads only the candles that the new
loads can reach.  Candles, ledger and views change together in one step (see
``sources.table_set``), so a job that is stopped anywhere can simply run again.

Many loads may be waiting at once.  They are applied together, in one pass of
distributed jobs; what is recorded for each load is what applying them one by
one would give.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks.config import ensure_utc, shared_dir
from candleworks.operators.candles import latest_versions
from candleworks.plans import activity, health, kpis, regimes, replay
from candleworks.schema import CANDLE_COLUMNS, KLINES_KEY
from candleworks.sources.table_set import DAY, WHOLE, TableSet, days_of, with_day
from candleworks.sources.tables import KLINES_SCHEMA, schema_of

_VALUES = [c for c in KLINES_SCHEMA.names if c not in (*KLINES_KEY, "ingested_at")]


_LEDGER = schema_of("ingested_at timestamp, symbol string, rows long, added long, corrected long, unchanged long")
_DAYS = schema_of("symbol string, candles long")


def classified(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Every candle of every load, with its ``outcome``: added, corrected or unchanged.

    Copies within a load count once.  A candle is compared with the version
    the table has when its load's turn comes.  One that is not ``newer`` than
    the stored version leaves the table unchanged.
    """
    versions = loads.dropDuplicates([*KLINES_KEY, "ingested_at"]).withColumn("_stored", F.lit(False))
    key = Window.partitionBy(*KLINES_KEY)
    before = F.lag(F.struct(*_VALUES)).over(key.orderBy("ingested_at", "_stored"))
    newest = F.max(F.when(F.col("_stored"), F.col("ingested_at"))).over(key)
    outcome = (
        F.when(~F.col("newer"), "unchanged")
        .when(F.col("_before").isNull(), "added")
        .when(F.col("_before").eqNullSafe(F.struct(*_VALUES)), "unchanged")
        .otherwise("corrected")
    )
    both = versions.unionByName(stored.withColumn("_stored", F.lit(True)))
    return (
        both.withColumn("_before", before)
        .withColumn("newer", newest.isNull() | (newest < F.col("ingested_at")))
        .withColumn("outcome", outcome)
        .where(~F.col("_stored"))
        .drop("_before", "_stored")
    )


def ledger_rows(loads: DataFrame, candles: DataFrame) -> DataFrame:
    """What each load brought for each symbol."""
    key = ["ingested_at", "symbol"]
    outcomes = [F.count_if(F.col("outcome") == name).alias(name) for name in ("added", "corrected", "unchanged")]
    brought = loads.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).join(candles.groupBy(*key).agg(*outcomes), key)
    return with_day(brought, "ingested_at")


def load_totals(ledger: DataFrame) -> DataFrame:
    """One row per load: what it brought, and the size of the candle table after it."""
    counts = ["rows", "added", "corrected", "unchanged"]
    loads = ledger.groupBy(DAY, "ingested_at").agg(
        F.count_distinct("symbol").alias("symbols"), *[F.sum(c).alias(c) for c in counts]
    )
    # Running sums within each day, on top of the days before: no task holds all loads.
    here = F.sum("added").over(Window.partitionBy(DAY).orderBy("ingested_at"))
    earlier = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    days = ledger.groupBy(DAY).agg(F.sum("added").alias("_day"))
    days = days.select(DAY, F.coalesce(F.sum("_day").over(earlier), F.lit(0)).alias("_before"))
    return loads.withColumn("_here", here).join(days, DAY).select(
        "ingested_at", "rows", "symbols", "added", "corrected", "unchanged", (F.col("_before") + F.col("_here")).alias("table_rows")
    )


def hours_of(candles: DataFrame) -> DataFrame:
    return candles.where("interval = '1h'").drop("interval")


class Update:
    """What a view sees of the loads being applied."""

    def __init__(self, tables: TableSet, before: TableSet, changes: DataFrame):
        #: The tables with the loads' candles, and as they were.
        self.tables, self.before = tables, before
        #: The hourly candles that the loads add or correct, one row per load.
        self.changes = changes

    def spans(self) -> DataFrame:
        """Per symbol the times of its first and last changed candle."""
        return self.changes.groupBy("symbol").agg(F.min("open_time").alias("first"), F.max("open_time").alias("last"))


def around(tables: TableSet, spans: DataFrame, rows: int) -> DataFrame:
    """The candles of each span (symbol, first, last) with at least ``rows`` before and after it.

    Counts per symbol and day tell which days hold them, so the history
    outside is not read.
    """
    by_day = tables.read("days", _DAYS).join(spans, "symbol")
    symbol = Window.partitionBy("symbol")
    first, last = F.to_date("first"), F.to_date("last")
    ahead = F.sum(F.when(F.col(DAY) < first, F.col("candles"))).over(symbol.orderBy(F.desc(DAY)))
    behind = F.sum(F.when(F.col(DAY) > last, F.col("candles"))).over(symbol.orderBy(DAY))
    ranges = (
        by_day.withColumn("_ahead", ahead).withColumn("_behind", behind)
        .groupBy("symbol")
        .agg(
            F.coalesce(F.max(F.when((F.col(DAY) < first) & (F.col("_ahead") >= rows), F.col(DAY))), F.min(DAY)).alias("_from"),
            F.coalesce(F.min(F.when((F.col(DAY) > last) & (F.col("_behind") >= rows), F.col(DAY))), F.max(DAY)).alias("_to"),
        )
        .checkpoint()
    )
    since, until = ranges.agg(F.min("_from"), F.max("_to")).first()
    stored = hours_of(tables.read("candles", KLINES_SCHEMA, [] if since is None else None, since, until))
    return stored.join(ranges, "symbol").where(F.col(DAY).between(F.col("_from"), F.col("_to"))).drop("_from", "_to")


class DayView:
    """An analysis of single days, whose returns also look at the candle before the day.

    A changed candle reaches its own day and the symbol's next day that has
    candles.  Only these are computed again.
    """

    def __init__(self, name: str, schema: str, compute, time: str):
        self.name, self.schema, self.compute, self.time = name, schema_of(schema), compute, time

    def refresh(self, update: Update) -> None:
        touched = update.changes.select("symbol", DAY, F.lit(True).alias("_touched")).distinct()
        order = Window.partitionBy("symbol").orderBy(DAY)
        days = (
            update.tables.read("days", _DAYS)
            .join(touched.select("symbol").distinct(), "symbol")
            .join(touched, ["symbol", DAY], "left")
            .withColumn("reached", F.coalesce(F.col("_touched"), F.lag("_touched").over(order), F.lit(False)))
            .withColumn("read", F.col("reached") | F.lead("reached", 1, False).over(order))
            .where("read")
            .select("symbol", DAY, "reached")
            .checkpoint()
        )
        candles = hours_of(update.tables.read("candles", KLINES_SCHEMA, days=days_of(days)))
        candles = candles.join(days, ["symbol", DAY], "left_semi").select(*CANDLE_COLUMNS)
        reached = days.where("reached").select("symbol", DAY)
        fresh = with_day(self.compute(candles), self.time).join(reached, ["symbol", DAY], "left_semi")
        changed = days_of(reached)
        kept = update.tables.read(self.name, self.schema, days=changed).join(reached, ["symbol", DAY], "left_anti")
        update.tables.replace(self.name, kept.unionByName(fresh.select(*kept.columns)), changed)

    def read(self, tables: TableSet) -> DataFrame:
        return tables.read(self.name, self.schema).drop(DAY)


class SeriesView:
    """An analysis with a row for every candle, which looks back on ``rows`` candles.

    Rows further than that behind the last changed candle stay as they are.
    """

    def __init__(self, name: str, schema: str, compute, rows: int):
        self.name, self.schema, self.compute, self.rows = name, schema_of(schema), compute, rows

    def refresh(self, update: Update) -> None:
        spans = update.spans().checkpoint()
        near = around(update.tables, spans, self.rows).select(*CANDLE_COLUMNS)
        fresh = with_day(self.compute(near), "open_time").join(spans, "symbol").where("open_time >= first")
        fresh = fresh.select(*self.schema.names, DAY).checkpoint()
        days = days_of(fresh)
        kept = update.tables.read(self.name, self.schema, days=days).join(
            fresh.select("symbol", "open_time"), ["symbol", "open_time"], "left_anti"
        )
        update.tables.replace(self.name, kept.select(*fresh.columns).unionByName(fresh), days)

    def read(self, tables: TableSet) -> DataFrame:
        return tables.read(self.name, self.schema).drop(DAY)


class AlertView:
    """The volume alerts, and for each load those it added, withdrew or changed."""

    ALERTS = schema_of(
        "symbol string, open_time timestamp, quote_volume double, avg_volume_7d double, volume_z_score double, "
        "abs_return double, number_of_trades long"
    )
    CHANGES = T.StructType([*schema_of("ingested_at timestamp, change string").fields, *ALERTS.fields])

    def refresh(self, update: Update, rows: int = 168) -> None:
        stored = around(update.before, update.spans(), rows)
        changes = with_day(replay.alert_changes(stored, update.changes, rows), "ingested_at").checkpoint()
        update.tables.add("alert_changes", changes.select(*self.CHANGES.names, DAY))
        last = with_day(latest_versions(changes.drop(DAY), ["symbol", "open_time"]), "open_time")
        days = days_of(last)
        kept = update.tables.read("alerts", self.ALERTS, days=days).join(last, ["symbol", "open_time"], "left_anti")
        present = last.where("change <> 'withdrawn'").select(*kept.columns)
        update.tables.replace("alerts", kept.unionByName(present), days)

    def read(self, tables: TableSet) -> DataFrame:
        return tables.read("alerts", self.ALERTS).drop(DAY)

    def read_changes(self, tables: TableSet) -> DataFrame:
        """One row per load and alert that it changed; applied in order, they give the alerts."""
        names = ["ingested_at", "symbol", "open_time", "change", *self.ALERTS.names[2:]]
        return tables.read("alert_changes", self.CHANGES).select(*names)


class HealthView:
    """The health scores after every load: those of the last one, and a log with all of them.

    The log has a row per load and symbol present by then, as every load can
    move the range that all scores are scaled to.
    """

    METRICS = schema_of("symbol string, volatility double, avg_quote_volume double, avg_trades double")
    SCORES = schema_of("symbol string, volatility double, avg_quote_volume double, market_health_score double")
    LOG = T.StructType([*schema_of("ingested_at timestamp").fields, *SCORES.fields])

    def refresh(self, update: Update, hours: int = 24) -> None:
        symbols = update.changes.select("symbol").distinct()
        ends = update.before.read("days", _DAYS).join(symbols, "symbol").groupBy("symbol").agg(F.max(DAY).alias("last"))
        stored = around(update.before, ends.select("symbol", F.col("last").alias("first"), "last"), hours + 1)
        found = replay.latest_metrics(stored, update.changes, hours)
        known = update.tables.read("metrics", self.METRICS).drop(DAY)
        found = found.unionByName(known, allowMissingColumns=True).checkpoint()
        # Numbered loads; figures hold from their load (0: stored before) up to the symbol's next one.
        loads = found.where("ingested_at is not null").select("ingested_at").distinct()
        loads = loads.withColumn("load", F.row_number().over(Window.orderBy("ingested_at"))).checkpoint()
        count = loads.count()
        following = F.lead("load").over(Window.partitionBy("symbol").orderBy("load"))
        held = (
            found.join(loads, "ingested_at", "left").drop("ingested_at")
            .withColumn("load", F.coalesce("load", F.lit(0)))
            .withColumn("_next", F.coalesce(following, F.lit(count + 1)))
        )
        latest = held.where(F.col("_next") > count)
        reach = F.sequence(F.greatest("load", F.lit(1)), F.col("_next") - 1)
        log = health.scores_by(held.where("_next > 1").withColumn("load", F.explode(reach)), "load").join(loads, "load")
        whole = F.lit(WHOLE).alias(DAY)
        update.tables.add("score_log", with_day(log.select(*self.LOG.names), "ingested_at"))
        update.tables.replace("metrics", latest.select(*self.METRICS.names, whole), [WHOLE])
        scores = health.market_health_score_from_metrics(latest)
        update.tables.replace("scores", scores.select(*self.SCORES.names, whole), [WHOLE])

    def read(self, tables: TableSet) -> DataFrame:
        return tables.read("scores", self.SCORES).drop(DAY)

    def read_log(self, tables: TableSet) -> DataFrame:
        return tables.read("score_log", self.LOG).drop(DAY)


def kpi_view() -> DayView:
    """Daily KPIs per symbol and UTC day."""
    schema = (
        "symbol string, trading_day timestamp, candles long, daily_low double, daily_high double, daily_open double, "
        "daily_close double, base_volume double, quote_volume double, trades long, taker_buy_ratio double, "
        "realized_volatility double"
    )
    return DayView("daily_kpis", schema, kpis.daily_kpis, "trading_day")


def activity_view() -> DayView:
    """Sums of activity per symbol, day and session, from which all totals follow."""
    return DayView("activity", activity.CELL_SCHEMA, activity.activity_cells, "day")


class RegimeView(SeriesView):
    """The rolling volatility of every candle; regimes are labelled on reading.

    720 medians of 24-candle volatilities of returns look back on 744 candles.
    """

    def __init__(self) -> None:
        schema = "symbol string, open_time timestamp, vol_24h double, vol_median_30d double"
        super().__init__("volatility", schema, regimes.rolling_volatility_series, 744)

    def read(self, tables: TableSet) -> DataFrame:
        return regimes.label_regimes(super().read(tables))


class CandleLoads:
    """The candle table, its ledger and its views, kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str, views: tuple = ()):
        ensure_utc(spark)
        shared_dir(spark)
        self.tables, self.views = TableSet(spark, folder), views

    def ledger(self) -> DataFrame:
        """One row per applied load."""
        return load_totals(self.tables.read("ledger", _LEDGER))

    def candles(self) -> DataFrame:
        """The latest version of every candle, all intervals."""
        return self.tables.read("candles", KLINES_SCHEMA).drop(DAY)

    def _unseen(self, loads: DataFrame, whole_loads: bool) -> DataFrame:
        """The rows that were not applied before."""
        known = self.tables.read("ledger", _LEDGER).select("ingested_at").distinct()
        if whole_loads:
            return loads.join(known, "ingested_at", "left_anti")
        held = self.tables.read("candles", KLINES_SCHEMA, days=days_of(loads))
        held = held.select(*KLINES_KEY, F.col("ingested_at").alias("_held"))
        seen = F.coalesce(F.col("_known") & (F.col("_held") >= F.col("ingested_at")), F.lit(False))
        return (
            loads.join(known.withColumn("_known", F.lit(True)), "ingested_at", "left").join(held, KLINES_KEY, "left")
            .where(~seen).drop("_known", "_held")
        )

    def versions(self, klines: DataFrame, since: datetime, until: datetime) -> DataFrame:
        """Candles opened from ``since`` on: the stored ones, and those of every load up to ``until`` not yet applied.

        Of a candle's versions up to any time, the latest is the one that the
        table holds once the loads up to that time are applied.
        """
        loads = klines.select(*KLINES_SCHEMA.names).where(F.col("ingested_at") <= F.lit(until))
        stored = self.tables.read("candles", KLINES_SCHEMA, since=since.date()).drop(DAY)
        return stored.unionByName(self._unseen(loads, whole_loads=True)).where(F.col("open_time") >= F.lit(since))

    def apply(self, klines: DataFrame, until: datetime | None = None, whole_loads: bool = True) -> int:
        """Apply the loads that the ledger lacks, at most those up to ``until``; returns their number.

        With ``whole_loads`` false, ``klines`` may hold a part of a load whose
        other parts come in other calls.  Then every candle is looked up in
        the stored table, not only its load in the ledger.
        """
        tables = self.tables
        tables.reload()
        loads = klines.select(*KLINES_SCHEMA.names)
        if until is not None:
            loads = loads.where(F.col("ingested_at") <= F.lit(until))
        new = self._unseen(with_day(loads, "open_time"), whole_loads).checkpoint()
        days = days_of(new)
        if not days:
            return 0
        before = tables.as_is()
        stored = tables.read("candles", KLINES_SCHEMA, days=days)
        candles = classified(stored, new).checkpoint()
        newer = candles.where("newer").drop("newer", "outcome")
        if newer_days := days_of(newer):
            held = stored.where(F.col(DAY).isin(newer_days)).unionByName(newer)
            tables.replace("candles", latest_versions(held, [*KLINES_KEY, DAY]), newer_days)
        hourly = hours_of(candles.where("outcome <> 'unchanged'"))
        if hourly_days := days_of(hourly):
            counts = hours_of(tables.read("candles", KLINES_SCHEMA, days=hourly_days)).groupBy("symbol", DAY)
            tables.replace("days", counts.agg(F.count(F.lit(1)).alias("candles")), hourly_days)
            for view in self.views:
                view.refresh(Update(tables, before, hourly))
        tables.add("ledger", ledger_rows(new, candles))
        tables.commit()
        tables.remove_own_unused()
        return new.select("ingested_at").distinct().count()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch; what it holds, not its number, tells what is new."""
        self.apply(batch, whole_loads=False)


def run_load_stream(klines: DataFrame, loads: CandleLoads, checkpoint: str, once: bool = True):
    """Apply the loads of a stream as they arrive.

    With ``once`` the available loads are processed and the call returns;
    otherwise the running query is returned and keeps applying new loads.
    """
    writer = klines.writeStream.foreachBatch(loads).option("checkpointLocation", checkpoint)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()



# What each load brings to the candle table (DuckDB).
CANDLE_LOAD_LEDGER_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM klines),
compared AS (
    SELECT ingested_at,
           lag(ingested_at) OVER key AS seen,
           lag(ROW({", ".join(_VALUES)})) OVER key IS DISTINCT FROM ROW({", ".join(_VALUES)}) AS differs
    FROM versions
    WINDOW key AS (PARTITION BY {", ".join(KLINES_KEY)} ORDER BY ingested_at)
),
outcomes AS (
    SELECT ingested_at, count(*) FILTER (seen IS NULL) AS added,
           count(*) FILTER (seen IS NOT NULL AND differs) AS corrected,
           count(*) FILTER (seen IS NOT NULL AND NOT differs) AS unchanged
    FROM compared GROUP BY ingested_at
),
loads AS (SELECT ingested_at, count(*) AS rows, count(DISTINCT symbol) AS symbols FROM klines GROUP BY ingested_at)
SELECT loads.*, added, corrected, unchanged,
       CAST(sum(added) OVER (ORDER BY ingested_at) AS BIGINT) AS table_rows
FROM loads JOIN outcomes USING (ingested_at)
"""
