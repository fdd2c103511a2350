"""Small made-up candle series for the golden tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from candleworks.schema import CANDLE_SCHEMA

T0 = datetime(2024, 1, 1, 0, 0, tzinfo=timezone.utc)


def hourly(spark, series: dict[str, list[dict]], start: datetime = T0, step_hours: int = 1):
    """A candle DataFrame: per symbol, one candle per hour from ``start`` with the given values.

    Unlisted measures get harmless defaults; a dict may set ``open_time``.
    """
    def f(x):
        return None if x is None else float(x)

    rows = []
    for symbol, values in series.items():
        for i, v in enumerate(values):
            t = v.get("open_time", start + timedelta(hours=i * step_hours))
            close = v.get("close", 100.0)
            trades = v.get("number_of_trades", 10)
            rows.append(
                (
                    symbol,
                    t,
                    t + timedelta(hours=1) - timedelta(milliseconds=1),
                    f(v.get("open", close)),
                    f(v.get("high", close)),
                    f(v.get("low", close)),
                    f(close),
                    f(v.get("volume", 1.0)),
                    f(v.get("quote_volume", 100.0)),
                    None if trades is None else int(trades),
                    f(v.get("taker_buy_base_volume", 0.5)),
                    f(v.get("taker_buy_quote_volume", 50.0)),
                )
            )
    return spark.createDataFrame(rows, CANDLE_SCHEMA)
