"""What each candle load changes in a symbol's results, found by applying the loads in order.

A load changes few candles, and a candle reaches only the rows that look back on
it.  So each symbol's series is held in arrays, the loads are put in one after
the other, and only the rows within reach are computed again.  A symbol has at
most one candle an hour, which bounds the series; symbols run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_HOUR

MEASURES = ["close", "quote_volume", "number_of_trades"]
ALERT_VALUES = ["quote_volume", "avg_volume_7d", "volume_z_score", "abs_return", "number_of_trades"]
#: Rows whose baselines are computed in one step.
STEP_ROWS = 4096


class Series:
    """One symbol's candles by time."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("micros")
        self.micros = rows["micros"].to_numpy(np.int64)
        self.values = rows[MEASURES].to_numpy(np.float64)

    def put(self, rows: pd.DataFrame) -> tuple[int, int]:
        """Add or replace candles; returns the places of the first and the last."""
        rows = rows.sort_values("micros")
        micros, values = rows["micros"].to_numpy(np.int64), rows[MEASURES].to_numpy(np.float64)
        at = np.searchsorted(self.micros, micros)
        held = np.append(self.micros, -1)[at] == micros
        self.values[at[held]] = values[held]
        self.micros = np.insert(self.micros, at[~held], micros[~held])
        self.values = np.insert(self.values, at[~held], values[~held], axis=0)
        return int(np.searchsorted(self.micros, micros[0])), int(np.searchsorted(self.micros, micros[-1]))

    def returns(self, first: int, stop: int) -> np.ndarray:
        """Log returns of the rows from ``first`` up to ``stop``."""
        close = self.values[max(first - 1, 0) : stop, 0]
        if first == 0:
            close = np.append(np.nan, close)
        with np.errstate(all="ignore"):
            ratio = close[1:] / close[:-1]
            return np.log(np.where((ratio > 0) & np.isfinite(ratio), ratio, np.nan))


def _alerts(series: Series, first: int, stop: int, rows: int, threshold: float) -> dict[int, tuple]:
    """The alerts among the rows from ``first`` up to ``stop``, by time."""
    found = {}
    for at in range(first, stop, STEP_ROWS):
        end = min(at + STEP_ROWS, stop)
        start = max(at - rows, 0)
        before = np.concatenate([np.full(rows - (at - start), np.nan), series.values[start : end - 1, 1]])
        frames = np.lib.stride_tricks.sliding_window_view(before, rows)
        count = np.isfinite(frames).sum(1)
        with np.errstate(all="ignore"):
            mean = np.nansum(frames, 1) / count
            deviation = np.sqrt(np.nansum((frames - mean[:, None]) ** 2, 1) / (count - 1))
            flat = np.fmax.reduce(frames, 1) == np.fmin.reduce(frames, 1)
            z = (series.values[at:end, 1] - mean) / np.where(flat | (count < 2), np.nan, deviation)
            hits = np.flatnonzero(z > threshold)
        moves = np.abs(series.returns(at, end))
        for i in hits.tolist():
            volume, trades = series.values[at + i, 1:]
            score = np.floor(z[i] * 100 + 0.5) / 100
            found[int(series.micros[at + i])] = (volume, mean[i], score, moves[i], trades)
    return found


def _same(a: tuple, b: tuple) -> bool:
    return bool(np.isclose(a, b, rtol=1e-9, atol=0, equal_nan=True).all())


def _by_load(rows: pd.DataFrame) -> tuple[Series, Iterator[tuple[int, pd.DataFrame]]]:
    """The series before the loads, and the loads in order."""
    return Series(rows[rows["load_micros"].isna()]), iter(rows.dropna(subset="load_micros").groupby("load_micros"))


def _replayed(stored: DataFrame, changes: DataFrame, step: Callable, schema: str) -> DataFrame:
    columns = ["symbol", F.unix_micros("open_time").alias("micros"), *MEASURES]
    rows = stored.select(*columns, F.lit(None).cast("long").alias("load_micros")).unionByName(
        changes.select(*columns, F.unix_micros("ingested_at").alias("load_micros"))
    )
    return rows.groupBy("symbol").applyInPandas(step, schema)


def alert_changes(stored: DataFrame, changes: DataFrame, rows: int = 168, threshold: float = 3.0) -> DataFrame:
    """The volume alerts that each load adds, withdraws or changes.

    ``changes`` are the candles that the loads add or correct, with their
    ``ingested_at``; ``stored`` are the candles before, from at least ``rows``
    rows ahead of a symbol's first change to as many after its last.  An
    alert is a row of ``anomalies.volume_anomalies`` over what is loaded by
    then.  A withdrawn one has its last values.
    """

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        series, loads = _by_load(pdf)
        alerts = _alerts(series, 0, len(series.micros), rows, threshold)
        out = []
        for load, candles in loads:
            first, last = series.put(candles)
            stop = min(last + rows + 1, len(series.micros))
            low, high = series.micros[first], series.micros[stop - 1]
            old = {t: a for t, a in alerts.items() if low <= t <= high}
            new = _alerts(series, first, stop, rows, threshold)
            for time in sorted(old.keys() | new.keys()):
                if time not in new:
                    change, values = "withdrawn", alerts.pop(time)
                elif time in old and _same(old[time], new[time]):
                    continue
                else:
                    change, values = "changed" if time in old else "added", new[time]
                    alerts[time] = values
                out.append((int(load), pdf["symbol"].iloc[0], time, change, *values))
        return pd.DataFrame(out, columns=["load_micros", "symbol", "micros", "change", *ALERT_VALUES])

    doubles = ", ".join(f"{name} double" for name in ALERT_VALUES)
    found = _replayed(stored, changes, step, f"load_micros long, symbol string, micros long, change string, {doubles}")
    return found.select(
        F.timestamp_micros("load_micros").alias("ingested_at"),
        "symbol",
        F.timestamp_micros("micros").alias("open_time"),
        "change",
        *[F.when(~F.isnan(name), F.col(name)).alias(name) for name in ALERT_VALUES[:-1]],
        F.when(~F.isnan("number_of_trades"), F.col("number_of_trades")).cast("long").alias("number_of_trades"),
    )


def latest_metrics(stored: DataFrame, changes: DataFrame, hours: int = 24) -> DataFrame:
    """Each symbol's figures over its own last ``hours``, after every load that brings it candles.

    ``stored`` are the candles before the loads, at least the latest
    ``hours`` + 1 of each symbol.
    """
    names = ["volatility", "avg_quote_volume", "avg_trades"]

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        series, loads = _by_load(pdf)
        out = []
        for load, candles in loads:
            series.put(candles)
            stop = len(series.micros)
            first = int(np.searchsorted(series.micros, series.micros[-1] - hours * MICROS_PER_HOUR, side="right"))
            moves = pd.Series(series.returns(first, stop))
            recent = pd.DataFrame(series.values[first:, 1:])
            out.append((int(load), pdf["symbol"].iloc[0], moves.std(), *recent.mean()))
        return pd.DataFrame(out, columns=["load_micros", "symbol", *names])

    doubles = ", ".join(f"{name} double" for name in names)
    found = _replayed(stored, changes, step, f"load_micros long, symbol string, {doubles}")
    return found.select(
        F.timestamp_micros("load_micros").alias("ingested_at"),
        "symbol",
        *[F.when(~F.isnan(name), F.col(name)).alias(name) for name in names],
    )
