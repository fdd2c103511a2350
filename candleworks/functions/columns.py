"""Scalar column expressions.

Time arithmetic works on epoch microseconds, so days, hours and buckets
are UTC whatever the session time zone is.  Divisions go through
``try_divide`` because a zero divisor must give NULL, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.schema import SESSIONS

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(_col(a), _col(b))


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, on the scaled double.

    Scaling first and rounding to a whole number rounds the binary value
    the way C's ``round`` does, so 1.005 gives 1.0 (it is stored as
    1.00499...), the same answer other SQL engines give.
    """
    scale = float(10**digits)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def floor_time(ts: Column | str, micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``micros`` since the epoch (UTC)."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_day(ts: Column | str) -> Column:
    """Midnight UTC of the day holding ``ts``."""
    return floor_time(ts, MICROS_PER_DAY)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day 0..23 as a long."""
    us = F.unix_micros(_col(ts))
    return F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))


def trading_session(ts: Column | str) -> Column:
    """Asia (UTC hours 0-7), Europe (8-15) or US (16-23)."""
    hour = utc_hour(ts)
    expr = None
    for name, first, last in SESSIONS:
        cond = hour.between(first, last)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def log_return_of(close: Column | str, previous_close: Column | str) -> Column:
    """ln(close / previous close); NULL when either is NULL or the ratio is not positive."""
    return F.ln(safe_divide(close, previous_close))


def regime_of(ratio: Column | str, high: float = 1.5, low: float = 0.6) -> Column:
    """'expansion' at or above ``high``, 'compression' at or below ``low``, else 'normal'."""
    r = _col(ratio)
    return (
        F.when(r >= F.lit(high), "expansion")
        .when(r <= F.lit(low), "compression")
        .otherwise("normal")
    )


def minmax_scale(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """(x - lo) / (hi - lo); NULL when the range is zero."""
    return safe_divide(_col(x) - _col(lo), _col(hi) - _col(lo))


def lookback(ts: Column | str, hours: int = 0, days: int = 0) -> Column:
    """``ts`` minus a fixed duration (24 hours, 30 days, ...), exact in microseconds."""
    span = (hours + 24 * days) * MICROS_PER_HOUR
    return F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(span))


def anomaly_label(symbol: Column | str, ts: Column | str) -> Column:
    """Symbol, two spaces, then the UTC hour as 'yyyy-MM-dd HH' (needs a UTC session)."""
    return F.concat(_col(symbol), F.lit("  "), F.date_format(_col(ts), "yyyy-MM-dd HH"))


def score_label(score: Column | str) -> Column:
    """Whole-number text of a score, halves to even (100.5 -> '100')."""
    return F.bround(_col(score), 0).cast("long").cast("string")
