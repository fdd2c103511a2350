"""The trade feed as a stream: every trade kept once, and hourly candles as their hours end.

Each batch adds to a stored table the trades that it lacks.  Copies of a message
have the same trade time, so only the days that a batch brings are looked up.
No trade is dropped, however late or out of order its file arrives, and a batch
that is delivered again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.config import ensure_utc, shared_dir
from candleworks.functions.columns import MICROS_PER_HOUR, floor_time
from candleworks.operators.candles import candles_from_trades
from candleworks.plans.trades import candles_from_trades_sql
from candleworks.schema import CANDLE_SCHEMA
from candleworks.sources.table_set import DAY, WHOLE, TableSet, days_of, with_day
from candleworks.sources.tables import TRADES_SCHEMA, schema_of

ARRIVED = schema_of("received_at timestamp")
LATE = schema_of("late_trades long")


def deadline(grace_minutes: int = 10) -> F.Column:
    """The time until which a trade may arrive to count for its UTC hour."""
    hour = F.unix_micros(floor_time("trade_time", MICROS_PER_HOUR))
    return F.timestamp_micros(hour + F.lit(MICROS_PER_HOUR + grace_minutes * 60_000_000))


def is_too_late(grace_minutes: int = 10) -> F.Column:
    """A trade received more than ``grace_minutes`` after its UTC hour ended."""
    return F.col("received_at") > deadline(grace_minutes)


class TradeFeed:
    """``foreachBatch`` handler that stores each trade once."""

    SCHEMA, KEY = TRADES_SCHEMA, ["symbol", "trade_id"]

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        shared_dir(spark)
        self.tables = TableSet(spark, folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.reload()
        rows = with_day(batch.select(*self.SCHEMA.names), "trade_time").dropDuplicates(self.KEY)
        rows = rows.checkpoint()
        held = self.tables.read("trades", self.SCHEMA, days=days_of(rows)).select(*self.KEY)
        new = rows.join(held, self.KEY, "left_anti").select(*rows.columns).checkpoint()
        if new.isEmpty():
            return
        self.tables.add("trades", new)
        self.follow(new)
        self.tables.commit()
        self.tables.remove_own_unused()

    def follow(self, new: DataFrame) -> None:
        """Bring further tables up to date with the new trades."""

    def trades(self) -> DataFrame:
        return self.tables.read("trades", self.SCHEMA).drop(DAY)


class TradeCandles(TradeFeed):
    """Also keeps the hourly candles of all hours that are over, and counts the trades that came too late.

    An hour is over once the feed has passed its end by ``grace_minutes``.  If a
    file turns up later with trades that were received in time, the hour is
    computed again.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_minutes: int = 10):
        super().__init__(spark, folder)
        self.grace_minutes = grace_minutes

    def _publish(self, days: list, hours_over: F.Column) -> None:
        """Compute the candles of ``days`` from the trades of hours that are over."""
        trades = self.tables.read("trades", TRADES_SCHEMA, days=days)
        counted = trades.where(hours_over & ~is_too_late(self.grace_minutes))
        candles = candles_from_trades(counted, deduplicate=False)
        self.tables.replace("candles", with_day(candles, "open_time"), days)

    def follow(self, new: DataFrame) -> None:
        late = new.where(is_too_late(self.grace_minutes)).groupBy(DAY).agg(F.count("*").alias("late_trades"))
        self.tables.add("late_trades", late)
        known = self.tables.read("arrived", ARRIVED)
        before = known.agg(F.max("received_at").alias("before"))  # one row
        arrived = known.select("received_at").unionByName(new.select("received_at")).agg(F.max("received_at").alias("now"))
        times = before.crossJoin(arrived).checkpoint()
        # Hours that ended since the last batch may lie on the day before the new trades' days.
        open_days = times.select(F.explode(F.sequence(F.to_date(F.coalesce("before", "now")) - 1, F.to_date("now"))).alias(DAY))
        stored = {day for day in self.tables.days["trades"]}
        days = {day for day in {*days_of(new), *days_of(open_days)} if day.isoformat() in stored}
        now = times.select(F.unix_micros("now")).first()[0]
        self._publish(sorted(days), deadline(self.grace_minutes) < F.timestamp_micros(F.lit(now)))
        last = times.select(F.col("now").alias("received_at"), F.lit(WHOLE).alias(DAY))
        self.tables.replace("arrived", last, [WHOLE])

    def finish(self) -> None:
        """Close the hours that are still open, as the input has ended.

        A later run may still add to them.
        """
        now = self.tables.read("arrived", ARRIVED).agg(F.unix_micros(F.max("received_at"))).first()[0]
        if now is not None:
            open_trades = self.tables.read("trades", TRADES_SCHEMA).where(
                deadline(self.grace_minutes) >= F.timestamp_micros(F.lit(now))
            )
            self._publish(days_of(open_trades), F.lit(True))
            self.tables.commit()
            self.tables.remove_own_unused()

    def candles(self) -> DataFrame:
        return self.tables.read("candles", CANDLE_SCHEMA).drop(DAY)

    def late_trades(self) -> int:
        """How many trades were left out because they arrived too late."""
        return self.tables.read("late_trades", LATE).agg(F.sum("late_trades")).first()[0] or 0


def run_trade_stream(trades: DataFrame, feed: TradeFeed, checkpoint: str, once: bool = True):
    """Hand the trades of a stream to ``feed``; with ``once``, those available now."""
    writer = trades.writeStream.foreachBatch(feed).option("checkpointLocation", checkpoint)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


# Hourly candles from the trades that arrived within 10 minutes of their hour's end (DuckDB).
STREAM_CANDLES_FROM_TRADES_SQL = candles_from_trades_sql(
    "1 HOUR", "received_at <= open_time + INTERVAL 70 MINUTE"
)
