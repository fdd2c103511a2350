"""Jobs: each reads the stored tables in ``tables_dir`` and returns one result.

A job pins the session to UTC, reads the Parquet tables it needs with
their declared schemas and composes the analysis functions.  Jobs that
keep state (stored tables, merges, streams) write below the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.config import ensure_utc, run_dir, shared_dir
from candleworks.operators.candles import (
    candles_from_trades as build_candles_from_trades,
    current_candles,
    dedup_trades,
    resample_candles,
)
from candleworks.operators.series import with_returns
from candleworks.plans import (
    activity,
    anomalies,
    backlog,
    charts,
    health,
    ingest,
    kpis,
    overview,
    quality,
    quantiles,
    reconciliation,
    regimes,
    report,
    sessions,
    trades,
    user_sql,
)
from candleworks.sources import rest
from candleworks.sources.csv_exports import (
    csv_folder_summary,
    parse_csv_lines,
    scan_csv_dir,
    write_csv_per_symbol,
)
from candleworks.sources.pages import page_errors, parse_pages
from candleworks.sources.store import written_once
from candleworks.sources.tables import (
    AGG_TRADES_SCHEMA,
    KLINE_PAGES_SCHEMA,
    KLINES_SCHEMA,
    TRADES_SCHEMA,
    read_table,
)
from candleworks.streaming import loads as load_streams
from candleworks.streaming import pages as page_streams
from candleworks.streaming import trades as trade_streams
from candleworks.streaming import watch
from candleworks.streaming.files import read_table_stream


def _start(spark: SparkSession) -> None:
    ensure_utc(spark)
    shared_dir(spark)


def _state_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    """The folder where a job keeps what it has done; without one, this call starts from nothing."""
    _start(spark)
    return state_dir or run_dir(spark, job)


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current hourly candles of the loaded candle table."""
    _start(spark)
    return current_candles(read_table(spark, tables_dir, "klines"))


def series_candles(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current hourly candles with only ``columns`` beside their key, de-duplicated once.

    Analyses of neighbouring rows use their input several times (see
    ``operators.series``), so it is written to the shared folder first.
    """
    return written_once(
        hourly_candles(spark, tables_dir).select("symbol", "open_time", *columns), "series_candles"
    )


# Daily KPIs --------------------------------------------------------------


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bar, volumes, trades, taker-buy ratio and realized volatility per symbol and UTC day."""
    measures = ["open", "high", "low", "close", "volume", "quote_volume", "number_of_trades"]
    return kpis.daily_kpis(series_candles(spark, tables_dir, *measures, "taker_buy_quote_volume"))


def kpi_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten daily KPI rows in report order."""
    return kpis.kpi_preview(daily_kpis(spark, tables_dir))


def volatility_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily realized volatility per symbol (the volatility chart's data)."""
    return kpis.volatility_by_asset(daily_kpis(spark, tables_dir))


def trade_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs of the hourly candles built from the raw trade feed."""
    _start(spark)
    return kpis.daily_kpis(written_once(candles_from_trades(spark, tables_dir), "trade_candles"))


# Volume anomalies --------------------------------------------------------


def rolling_volume_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 168-candle volume baseline and z-score of every candle."""
    return anomalies.rolling_volume_baseline(series_candles(spark, tables_dir, "quote_volume"))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles whose quote volume is more than three deviations above their baseline."""
    return anomalies.volume_anomalies(series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades"))


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of volume anomalies (one row, zero included)."""
    return anomalies.anomaly_count(volume_anomalies(spark, tables_dir))


def anomaly_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten strongest volume anomalies with all their columns."""
    return anomalies.anomaly_preview(volume_anomalies(spark, tables_dir))


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen strongest volume anomalies, labelled for the anomaly chart."""
    return anomalies.top_anomalies(volume_anomalies(spark, tables_dir))


def repeated_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies preceded by another of the same symbol within 24 hours."""
    return anomalies.repeated_anomalies(volume_anomalies(spark, tables_dir))


# Volatility regimes ------------------------------------------------------


def rolling_volatility_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-candle volatility and its trailing 720-value median for every candle."""
    return regimes.rolling_volatility_series(series_candles(spark, tables_dir, "close"))


def volatility_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expansion, compression or normal label of every candle that has a median."""
    return regimes.volatility_regimes(series_candles(spark, tables_dir, "close"))


def regime_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol by regime matrix of labelled hours."""
    return regimes.regime_counts(volatility_regimes(spark, tables_dir))


def regime_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles whose regime differs from the symbol's previous regime row."""
    return regimes.regime_flips(written_once(volatility_regimes(spark, tables_dir), "regimes"))


def regime_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of one regime per symbol."""
    return regimes.regime_spells(written_once(volatility_regimes(spark, tables_dir), "regimes"))


# Sessions and hours ------------------------------------------------------


def session_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per symbol in the Asia, Europe and US sessions."""
    return sessions.session_analysis(series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades"))


def session_regime_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each volatility regime per symbol and trading session."""
    return sessions.session_regime_mix(volatility_regimes(spark, tables_dir))


def session_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's share of a symbol's quote volume, flagged above one half."""
    return sessions.session_concentration(hourly_candles(spark, tables_dir))


def thin_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the session with the thinnest mean quote volume."""
    return sessions.thin_sessions(session_analysis(spark, tables_dir))


def hourly_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quote volume per symbol and UTC hour of day."""
    return sessions.hourly_volume_profile(hourly_candles(spark, tables_dir))


def hourly_volume_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol by UTC hour matrix of mean quote volume (the heatmap's data)."""
    return sessions.hourly_volume_heatmap(hourly_candles(spark, tables_dir))


# Health score ------------------------------------------------------------


def recent_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, liquidity, activity and largest move over each symbol's last 24 hours."""
    return health.recent_window_metrics(series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades"))


def market_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-asset health score of every symbol over its own last 24 hours."""
    return health.market_health_score(series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades"))


def health_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health scores in ascending order with whole-number labels (the health chart's data)."""
    return health.health_chart_series(market_health_score(spark, tables_dir))


def health_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols ranked from the highest health score to the lowest."""
    return health.health_ranking(market_health_score(spark, tables_dir))


def weakest_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three lowest scores and the component that cost each the most points."""
    return health.weakest_assets(health.health_components(series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades")))


# Trade feed --------------------------------------------------------------


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return read_table(spark, tables_dir, "trades")


def candles_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles built from the de-duplicated trade feed."""
    return build_candles_from_trades(_trades(spark, tables_dir))


def minute_candles_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles from the trade feed: the same aggregate at a finer bucket."""
    return build_candles_from_trades(_trades(spark, tables_dir), interval_micros=60_000_000)


def trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade feed with redelivered messages removed."""
    return dedup_trades(_trades(spark, tables_dir))


def late_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and hour, trades received more than ten minutes after the hour closed."""
    return trades.late_trades(_trades(spark, tables_dir))


def trade_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade count, quote amount and taker-buy share per symbol and UTC hour of day."""
    return trades.trade_hourly_activity(_trades(spark, tables_dir))


# Candle table views ------------------------------------------------------


def candle_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current candles with returns once, ordered by symbol and time, and read them back.

    Each file holds one range of (symbol, time), so later analyses of a
    symbol or period read few files, and none computes returns again.
    """
    enriched = with_returns(series_candles(spark, tables_dir, "close")).select(
        "symbol", "open_time", "close", "log_return", "abs_return"
    )
    path = run_dir(spark, "candle_returns")
    ordered = enriched.repartitionByRange("symbol", "open_time").sortWithinPartitions("symbol", "open_time")
    ordered.write.parquet(path)
    return spark.read.parquet(path)


def resample_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles rolled up into 4-hour candles aligned to UTC midnight."""
    return resample_candles(hourly_candles(spark, tables_dir), hours=4)


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle count and first and last candle time per symbol."""
    return report.symbol_coverage(hourly_candles(spark, tables_dir))


def report_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last candle time and the sorted list of symbols."""
    return report.report_period(hourly_candles(spark, tables_dir))


def report_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later-half over earlier-half ratios of mean volume and volatility per symbol."""
    return report.report_trend(series_candles(spark, tables_dir, "close", "quote_volume"))


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours inside each symbol's hourly series."""
    return report.candle_gaps(series_candles(spark, tables_dir))


def anomaly_regime_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every volume anomaly with the volatility regime of the same hour."""
    return report.anomaly_regime_context(series_candles(spark, tables_dir, "close", "quote_volume"))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly returns for every pair of symbols."""
    return overview.return_correlations(candle_returns(spark, tables_dir))


def asset_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, whether it now shows unusual volume, expanding volatility or thin liquidity."""
    candles = series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades")
    return overview.asset_watchlist(
        candles, anomalies.volume_anomalies(candles), regimes.volatility_regimes(candles)
    )


def asset_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's share of all volume, how it follows the market, and the size of its trades."""
    candles = series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades")
    return overview.asset_profiles(candles, written_once(with_returns(candles), "returns"))


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All figures of the written market report, one row per symbol."""
    candles = series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades")
    return overview.market_report(
        candles,
        written_once(anomalies.volume_anomalies(candles), "anomalies"),
        written_once(regimes.volatility_regimes(candles), "regimes"),
        written_once(health.health_components(candles), "health_components"),
    )


# Candles against the trades behind them ----------------------------------


def _traded_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return reconciliation.candles_from_agg_trades(read_table(spark, tables_dir, "agg_trades"))


def trade_vs_candle_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles built from trades compared with the loaded ones, hour by hour."""
    traded = written_once(_traded_candles(spark, tables_dir), "traded_candles")
    return reconciliation.reconcile(traded, hourly_candles(spark, tables_dir))


def agg_trade_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of the aggregate trade feed that never arrived."""
    _start(spark)
    return trades.agg_trade_gaps(read_table(spark, tables_dir, "agg_trades"))


def repair_candles_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly candle table with missing hours and values filled from trades."""
    repaired = reconciliation.repair(_traded_candles(spark, tables_dir), hourly_candles(spark, tables_dir))
    return written_once(repaired, "repaired_candles")


# Data quality ------------------------------------------------------------


def ohlc_sanity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing candles, with all their values and reasons, to a quarantine table."""
    failing = quality.ohlc_sanity_check(hourly_candles(spark, tables_dir))
    path = run_dir(spark, "quarantine")
    failing.write.parquet(path)
    return spark.read.parquet(path).select("symbol", "open_time", "reasons")


def daily_bar_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current daily candle compared with the day rebuilt from its hours."""
    _start(spark)
    return quality.daily_bar_reconciliation(read_table(spark, tables_dir, "klines"))


def validate_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of every load of the candle table."""
    _start(spark)
    return quality.validate_loads(read_table(spark, tables_dir, "klines"))


# Ingest and storage ------------------------------------------------------


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return read_table(spark, tables_dir, "kline_pages")


def parse_kline_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed candle rows of every well-formed download page, with run, page and position."""
    return parse_pages(_pages(spark, tables_dir))


def kline_page_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed download runs with their first bad page."""
    return page_errors(_pages(spark, tables_dir)).select(
        "run_id", "symbol", "first_bad_page", "status_code", "reason"
    )


def download_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of the last 90 days that no successful download covers, per symbol."""
    return backlog.download_backlog(_pages(spark, tables_dir))


def ingest_kline_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the candles of every successful download run into a new candle table.

    Failed runs with their first bad page, and the number of candles stored,
    are written beside the table.
    """
    pages = _pages(spark, tables_dir)
    root = run_dir(spark, "ingest_kline_pages")
    page_errors(pages).write.parquet(f"{root}/failed_runs")
    store = ingest.candle_store(spark, f"{root}/candles")
    ingest.merge_candles(store, ingest.candles_from_pages(pages))
    store.read().agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{root}/stored_rows")
    return store.read()


def parse_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed candle rows of every exported CSV line, bound by header name."""
    _start(spark)
    return parse_csv_lines(read_table(spark, tables_dir, "kline_csv_lines"))


def load_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every export folder and leave the table with the last accepted one.

    Each folder is a full refresh, so applying the folders in name order
    ends with the last accepted folder's rows; rejected folders never
    touch the table.  All folders are validated in one distributed pass.
    """
    _start(spark)
    lines = read_table(spark, tables_dir, "kline_csv_lines")
    parsed = parse_csv_lines(lines)
    summary = csv_folder_summary(lines, parsed)
    root = run_dir(spark, "load_csv_exports")
    summary.write.parquet(f"{root}/load_status")
    summary = spark.read.parquet(f"{root}/load_status")
    store = ingest.candle_store(spark, f"{root}/candles")
    last = summary.where(F.col("status") == "accepted").agg(F.max("dir")).collect()[0][0]
    if last is not None:
        ingest.replace_candles(store, parsed.where(F.col("dir") == F.lit(last)))
    return summary


def load_klines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of a typed candle table from the current hourly candles."""
    store = ingest.candle_store(spark, run_dir(spark, "load_klines_table"))
    ingest.replace_candles(store, hourly_candles(spark, tables_dir))
    stored = store.read()
    return stored.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")
    )


def upsert_klines(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge new candle loads into a keyed table where the latest load of a key wins."""
    return _apply_loads(spark, tables_dir, _state_dir(spark, "upsert_klines", state_dir)).candles()


def export_csv_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV per symbol and count the candles read back from the files."""
    path = run_dir(spark, "csv_export")
    write_csv_per_symbol(hourly_candles(spark, tables_dir), path)
    back = scan_csv_dir(spark, path)
    return back.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))


# Streams over the trade feed ---------------------------------------------


def stream_trade_dedup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read the trade feed as a stream and store each trade once."""
    folder = _state_dir(spark, "stream_trade_dedup", state_dir)
    feed = trade_streams.TradeFeed(spark, f"{folder}/tables")
    stream = read_table_stream(spark, tables_dir, "trades", TRADES_SCHEMA)
    trade_streams.run_trade_stream(stream, feed, f"{folder}/checkpoint")
    return feed.trades()


def stream_candles_from_trades(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read the trade feed as a stream and build the candle of each hour when it is over.

    Hours still open when the input ends are closed then.  The state folder
    also holds the number of trades that came too late to count.
    """
    folder = _state_dir(spark, "stream_candles_from_trades", state_dir)
    feed = trade_streams.TradeCandles(spark, f"{folder}/tables")
    stream = read_table_stream(spark, tables_dir, "trades", TRADES_SCHEMA)
    trade_streams.run_trade_stream(stream, feed, f"{folder}/checkpoint")
    feed.finish()
    return feed.candles()


def early_volume_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read aggregate trades as a stream and alert as soon as an hour's volume leaves the normal range."""
    folder = _state_dir(spark, "early_volume_alerts", state_dir)
    normal = watch.normal_volumes(hourly_candles(spark, tables_dir))
    feed = watch.VolumeWatch(spark, f"{folder}/tables", written_once(normal, "normal_volumes"))
    stream = read_table_stream(spark, tables_dir, "agg_trades", AGG_TRADES_SCHEMA)
    trade_streams.run_trade_stream(stream, feed, f"{folder}/checkpoint")
    return feed.alerts()


# Streams over candle loads -----------------------------------------------


def _apply_loads(spark: SparkSession, tables_dir: str, folder: str, *views) -> load_streams.CandleLoads:
    """Apply the candle loads that the tables in ``folder`` do not have yet."""
    loads = load_streams.CandleLoads(spark, f"{folder}/tables", views)
    loads.apply(read_table(spark, tables_dir, "klines"))
    return loads


def _stream_loads(spark: SparkSession, tables_dir: str, folder: str, *views) -> load_streams.CandleLoads:
    """Read the candle loads as a stream and apply them to the tables in ``folder``."""
    loads = load_streams.CandleLoads(spark, f"{folder}/tables", views)
    stream = read_table_stream(spark, tables_dir, "klines", KLINES_SCHEMA)
    load_streams.run_load_stream(stream, loads, f"{folder}/checkpoint")
    return loads


def stream_volume_anomalies(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the list of volume anomalies current as candle loads stream in."""
    view = load_streams.AlertView()
    folder = _state_dir(spark, "stream_volume_anomalies", state_dir)
    return view.read(_stream_loads(spark, tables_dir, folder, view).tables)


def stream_volatility_regimes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep every regime label current as candle loads stream in."""
    view = load_streams.RegimeView()
    folder = _state_dir(spark, "stream_volatility_regimes", state_dir)
    return view.read(_stream_loads(spark, tables_dir, folder, view).tables)


def stream_health_score(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Publish the health scores after every candle load that streams in."""
    view = load_streams.HealthView()
    folder = _state_dir(spark, "stream_health_score", state_dir)
    return view.read(_stream_loads(spark, tables_dir, folder, view).tables)


def incremental_daily_kpis(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply new candle loads to a stored daily KPI table, rewriting only the days they reach."""
    view = load_streams.kpi_view()
    folder = _state_dir(spark, "incremental_daily_kpis", state_dir)
    return view.read(_apply_loads(spark, tables_dir, folder, view).tables)


def candle_load_ledger(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply new candle loads to a stored candle table and list what every load brought."""
    folder = _state_dir(spark, "candle_load_ledger", state_dir)
    return _apply_loads(spark, tables_dir, folder).ledger()


def anomaly_alert_changes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per candle load, the volume alerts that it added, withdrew or changed."""
    view = load_streams.AlertView()
    folder = _state_dir(spark, "anomaly_alert_changes", state_dir)
    return view.read_changes(_apply_loads(spark, tables_dir, folder, view).tables)


def activity_rollup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Volume, trades and volatility by symbol, month and session, with all subtotals."""
    view = load_streams.activity_view()
    folder = _state_dir(spark, "activity_rollup", state_dir)
    return activity.activity_rollup(view.read(_apply_loads(spark, tables_dir, folder, view).tables))


def weekly_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Refresh the charts every Monday with the candles loaded by then, from the first load to the last."""
    folder = _state_dir(spark, "weekly_refresh", state_dir)
    return charts.weekly_refreshes(load_streams.CandleLoads(spark, f"{folder}/tables"), read_table(spark, tables_dir, "klines"))


def stream_kline_pages_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read the download pages as a stream and merge each finished run into the candle table."""
    folder = _state_dir(spark, "stream_kline_pages_ingest", state_dir)
    ingested = page_streams.PageIngest(spark, f"{folder}/tables")
    pages = read_table_stream(spark, tables_dir, "kline_pages", KLINE_PAGES_SCHEMA)
    page_streams.run_page_stream(pages, ingested, f"{folder}/checkpoint")
    return ingested.candles()


# Report extras, long histories and free SQL ---------------------------------


def health_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The health score as it stood at every candle hour, for every symbol present then."""
    return health.health_score_history(series_candles(spark, tables_dir, "close", "quote_volume", "number_of_trades"))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1, 5, 50, 95 and 99% quantiles of each symbol's hourly log returns."""
    return quantiles.approx_return_quantiles(series_candles(spark, tables_dir, "close"))


def approx_rolling_median_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility regimes computed over row blocks, for very long histories."""
    return regimes.approx_rolling_median_regimes(series_candles(spark, tables_dir, "close"))


def run_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the example user statement against the current candle table."""
    return user_sql.run_sql(
        spark, hourly_candles(spark, tables_dir), user_sql.MONTHLY_ACTIVITY_SPARK_SQL
    )


def chart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download pages to candle table to the four chart datasets, in one run."""
    return charts.refresh_charts(spark, _pages(spark, tables_dir), run_dir(spark, "chart_refresh"))


def fetch_paged_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat every successful recorded download through the parallel paged source.

    The recording answers only the requests it holds, so the pages flow
    through the same paging, decoding and de-duplication as live ones.
    """
    pages = _pages(spark, tables_dir)
    good = pages.join(ingest.run_status(pages).where(~F.col("failed")).select("run_id"), "run_id")
    slices = good.groupBy("run_id", "symbol").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    )
    fetched = rest.fetch_held_pages(slices, good, rest.RecordedRun)
    return ingest.candles_from_pages(written_once(fetched, "fetched_pages"))


def download_recent(
    symbols: DataFrame, end: datetime, days: int, fetch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Download the hourly candles of ``symbols`` for ``days`` days up to ``end``; store a CSV file per symbol.

    ``fetch`` downloads slices, for example ``lambda slices:
    rest.fetch_pages(slices, rest.HttpEndpoint(url))``.  Returns the stored
    candles.
    """
    spark = symbols.sparkSession
    _start(spark)
    end_ms = int(end.timestamp() * 1000)
    slices = written_once(rest.time_slices(symbols, end_ms - days * rest.MILLIS_PER_DAY, end_ms), "slices")
    candles = ingest.candles_from_pages(written_once(fetch(slices), "downloaded_pages"))
    path = run_dir(spark, "downloaded_candles")
    write_csv_per_symbol(candles, path)
    return scan_csv_dir(spark, path)
