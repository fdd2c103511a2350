"""Approximate return quantiles per symbol for risk views over long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.operators.series import with_returns

# Quantile levels and their column names.
QUANTILES = [(0.01, "q01"), (0.05, "q05"), (0.5, "q50"), (0.95, "q95"), (0.99, "q99")]


def approx_return_quantiles(candles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Tail and median quantiles of each symbol's non-NULL hourly log returns.

    ``percentile_approx`` keeps a mergeable sketch per symbol, so the
    aggregate runs partial per task and final per symbol without gathering
    a symbol's returns; its rank error is at most n / ``accuracy`` (0.01% of
    the returns by default), and each answer is one of the returns.
    """
    levels = [q for q, _ in QUANTILES]
    r = with_returns(candles).where(F.col("log_return").isNotNull())
    agg = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("returns"),
        F.percentile_approx("log_return", levels, accuracy).alias("_q"),
    )
    return agg.select(
        "symbol",
        "returns",
        *[F.col("_q")[i].alias(name) for i, (_, name) in enumerate(QUANTILES)],
    )
