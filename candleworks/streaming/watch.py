"""Volume alerts while the hour is still running, from the feed of aggregate trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import MICROS_PER_HOUR, floor_time
from candleworks.operators.series import series_window
from candleworks.plans.reference_sql import CURRENT_CANDLES_CTE
from candleworks.sources.table_set import DAY, days_of, with_day
from candleworks.sources.tables import AGG_TRADES_SCHEMA, schema_of
from candleworks.streaming.trades import TradeFeed

ALERTS = schema_of(
    "symbol string, open_time timestamp, alert_time timestamp, volume_limit double, running_volume double"
)
HOUR = ["symbol", "open_time"]


def normal_volumes(candles: DataFrame, rows: int = 168, deviations: float = 3.0) -> DataFrame:
    """(symbol, open_time, normal): the volume that is still normal after each candle.

    ``normal.volume_limit`` lies ``deviations`` sample deviations above the mean
    of the candle and its ``rows - 1`` predecessors.  It is NULL where they do
    not vary.
    """
    frame = series_window(("symbol",)).rowsBetween(-(rows - 1), 0)
    deviation = F.stddev_samp("quote_volume").over(frame)
    limit = F.when(deviation > 0, F.avg("quote_volume").over(frame) + deviations * deviation)
    return candles.select(*HOUR, F.struct(limit.alias("volume_limit")).alias("normal"))


def limits_of(hours: DataFrame, normal: DataFrame) -> DataFrame:
    """Each hour (symbol, open_time) with the limit set by the last candle before it.

    Hours without a limit are left out.  A symbol has one row an hour, so its
    series fits one task.
    """
    both = normal.unionByName(hours.select(*HOUR), allowMissingColumns=True)
    # At equal times the hour comes first: its own candle does not count.
    earlier = Window.partitionBy("symbol").orderBy("open_time", F.col("normal").isNotNull())
    last = F.last("normal", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    found = both.withColumn("last", last).where("normal IS NULL").select(*HOUR, F.col("last.volume_limit"))
    return found.where("volume_limit IS NOT NULL")


def first_excess(trades: DataFrame, limits: DataFrame) -> DataFrame:
    """The trade of each hour at which the volume so far first exceeds the hour's limit.

    Sums per hour come first, so only the trades of hours with an alert are
    put in order.
    """
    amount = F.col("price") * F.col("qty")
    totals = trades.groupBy(*HOUR).agg(F.sum(amount).alias("total")).join(limits, HOUR)
    # Sums taken in another order may differ in the last digits.
    busy = totals.where(F.col("total") > F.col("volume_limit") * (1 - 1e-9)).drop("total")
    so_far = Window.partitionBy(*HOUR).orderBy("trade_time", "agg_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        trades.join(busy, HOUR).withColumn("running_volume", F.sum(amount).over(so_far))
        .where("running_volume > volume_limit")
        .groupBy(*HOUR, "volume_limit")
        .agg(F.min(F.struct("trade_time", "agg_id", "running_volume")).alias("first"))
        .select(*HOUR, F.col("first.trade_time").alias("alert_time"), "volume_limit", F.col("first.running_volume"))
    )


class VolumeWatch(TradeFeed):
    """Publishes an alert with the batch that lifts an hour's volume above the symbol's normal range.

    An hour has one alert at most.  Once published it stays as it is, also if
    earlier trades of the hour turn up later.
    """

    SCHEMA, KEY = AGG_TRADES_SCHEMA, ["symbol", "agg_id"]

    def __init__(self, spark: SparkSession, folder: str, normal: DataFrame):
        super().__init__(spark, folder)
        self.normal = normal

    def follow(self, new: DataFrame) -> None:
        hour = floor_time("trade_time", MICROS_PER_HOUR).alias("open_time")
        days = days_of(new)
        published = self.tables.read("alerts", ALERTS, days=days)
        hours = new.select("symbol", hour).distinct().join(published, HOUR, "left_anti").checkpoint()
        trades = self.tables.read("trades", self.SCHEMA, days=days).select("*", hour)
        found = first_excess(trades, limits_of(hours, self.normal))
        self.tables.add("alerts", with_day(found, "open_time"))

    def alerts(self) -> DataFrame:
        return self.tables.read("alerts", ALERTS).drop(DAY)


# The trade at which each hour's volume first leaves the symbol's normal range (DuckDB).
EARLY_VOLUME_ALERTS_SQL = f"""
WITH {CURRENT_CANDLES_CTE},
trades AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, trade_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour
    FROM (SELECT DISTINCT * FROM agg_trades)
),
running AS (
    SELECT *, sum(price * qty) OVER (
        PARTITION BY symbol, hour ORDER BY trade_time, agg_id ROWS UNBOUNDED PRECEDING
    ) AS running_volume
    FROM trades
),
earlier AS (
    SELECT h.symbol, h.hour, c.quote_volume,
           row_number() OVER (PARTITION BY h.symbol, h.hour ORDER BY c.open_time DESC) AS age
    FROM (SELECT DISTINCT symbol, hour FROM trades) h
    JOIN candles c ON c.symbol = h.symbol AND c.open_time < h.hour
),
limits AS (
    SELECT symbol, hour, avg(quote_volume) + 3 * stddev_samp(quote_volume) AS volume_limit
    FROM earlier WHERE age <= 168 GROUP BY symbol, hour HAVING stddev_samp(quote_volume) > 0
)
SELECT symbol, hour AS open_time, min(trade_time) AS alert_time, volume_limit,
       arg_min(running_volume, (trade_time, agg_id)) AS running_volume
FROM running JOIN limits USING (symbol, hour)
WHERE running_volume > volume_limit
GROUP BY symbol, hour, volume_limit
"""
