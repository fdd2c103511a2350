"""Spark-native analytics for market candle (OHLCV) time series.

The package turns raw market data -- a candle table loaded many times,
a raw trade feed, paged REST responses and CSV exports -- into clean
hourly candles and the analyses a market-monitoring team runs on them:
daily KPIs, rolling volume anomalies, volatility regimes, trading-session
profiles, a cross-asset health score and the summary tables of a report.

Every analysis is a function from DataFrame to DataFrame built from
built-in Spark operators, so Catalyst plans it and the work spreads over
the cluster by symbol and time.  ``candleworks.jobs`` wires those
functions to tables stored as Parquet files.
"""

__version__ = "0.1.0"
