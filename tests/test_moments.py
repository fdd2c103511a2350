"""Moments of preceding rows against plain sliding frames."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from candleworks.operators.series import series_window, with_preceding_moments
from tests.candles import hourly

SERIES = {
    "MIXED": [3.0, None, 1e9, 1e9 + 1, 0.0, -4.5, None, None, None, None, 7.25, 1e-9, 5.0, 5.0],
    "EVEN": [0.1] * 12 + [0.2],
    "NONE": [None] * 5,
    "ONE": [2.0],
}


@pytest.mark.parametrize("rows", [1, 2, 3, 4, 5, 13, 40])
def test_moments_equal_those_of_a_sliding_frame(spark, rows):
    candles = hourly(spark, {s: [{"quote_volume": v} for v in values] for s, values in SERIES.items()})
    frame = series_window().rowsBetween(-rows, -1)
    both = with_preceding_moments(candles, "quote_volume", rows, "mean", "deviation").select(
        "mean", "deviation", F.avg("quote_volume").over(frame), F.stddev_samp("quote_volume").over(frame)
    ).collect()
    assert len(both) == sum(map(len, SERIES.values()))
    for mean, deviation, want_mean, want_deviation in both:
        for got, want in ((mean, want_mean), (deviation, want_deviation)):
            assert (got is None) == (want is None)
            assert want is None or math.isclose(got, want, rel_tol=1e-9)


def test_a_jump_after_equal_values_has_no_deviation_to_compare_with(spark):
    candles = hourly(spark, {"EVEN": [{"quote_volume": v} for v in SERIES["EVEN"]]})
    last = with_preceding_moments(candles, "quote_volume", 5, "mean", "deviation").orderBy("open_time").tail(1)[0]
    assert last["deviation"] == 0.0
