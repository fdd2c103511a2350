"""Running a user's own SQL against the candle table."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candleworks.operators.candles import union_frames
from candleworks.schema import CANDLE_SCHEMA

CANDLE_VIEW = "market_klines"

# An example user query in Spark SQL: monthly activity per symbol.
MONTHLY_ACTIVITY_SPARK_SQL = """
SELECT symbol,
       date_trunc('MONTH', open_time) AS month,
       count(*) AS candles,
       min(low) AS month_low,
       max(high) AS month_high,
       sum(quote_volume) AS quote_volume,
       sum(number_of_trades) AS trades
FROM market_klines
GROUP BY symbol, date_trunc('MONTH', open_time)
"""


def run_sql(spark: SparkSession, candles: DataFrame, text: str, view: str = CANDLE_VIEW) -> DataFrame:
    """Expose ``candles`` as the temporary view ``view`` and run ``text`` (Spark SQL) against it.

    The statement goes through Catalyst like any DataFrame query, so
    filters and projections reach the candle scan.
    """
    candles.createOrReplaceTempView(view)
    return spark.sql(text)


def run_sql_file(spark: SparkSession, candles: DataFrame, path: str, view: str = CANDLE_VIEW) -> DataFrame:
    """Like ``run_sql`` with the statement read from a text file."""
    with open(path, encoding="utf-8") as fh:
        return run_sql(spark, candles, fh.read(), view)


def _aligned(frame: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    """A candle frame with the declared columns and types; columns that it lacks are null."""
    times = {c: pd.to_datetime(frame[c], utc=True) for c in ("open_time", "close_time") if c in frame}
    return pa.Table.from_pandas(frame.assign(**times).reindex(columns=schema.names), schema=schema, preserve_index=False)


def stacked_frames(spark: SparkSession, frames: list) -> DataFrame:
    """All rows of candle frames held in memory, as one relation.

    Columns are matched by name and take the declared types; those that a
    frame lacks are null.  The rows go to Spark as one Arrow table, so the
    plan is as small for a thousand frames as for one.
    """
    schema = to_arrow_schema(CANDLE_SCHEMA)
    return spark.createDataFrame(pa.concat_tables([_aligned(frame, schema) for frame in frames]), CANDLE_SCHEMA)


def stacked_groups(groups: GroupedData) -> DataFrame:
    """All rows of candle frames held in memory across the cluster, one pandas frame for each group.

    Each frame is made and stacked, like those of ``stacked_frames``, in the
    task that holds its group; none passes through the driver.
    """
    schema = to_arrow_schema(CANDLE_SCHEMA)

    def stacked(group: pa.Table) -> pa.Table:
        return _aligned(group.to_pandas(), schema)

    return groups.applyInArrow(stacked, CANDLE_SCHEMA)


def run_sql_file_on_frames(spark: SparkSession, frames: list, path: str, view: str = CANDLE_VIEW) -> DataFrame:
    """Stack candle frames and run the SQL file over them as ``view``.

    Frames held in memory (pandas) become one relation; Spark frames may stand
    among them.  More frames than one machine holds come as a grouped Spark
    frame, such as ``candles.groupBy("symbol")``: one pandas frame a group.
    """
    ready = [stacked_groups(f) if isinstance(f, GroupedData) else f for f in frames if isinstance(f, (DataFrame, GroupedData))]
    held = [f for f in frames if not isinstance(f, (DataFrame, GroupedData))]
    if held:
        ready.append(stacked_frames(spark, held))
    return run_sql_file(spark, union_frames(ready), path, view)


def _monthly_activity_sql() -> str:
    from candleworks.plans.reference_sql import CURRENT_CANDLES_CTE

    return f"""
WITH {CURRENT_CANDLES_CTE}
SELECT symbol,
       date_trunc('month', open_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month,
       count(*) AS candles, min(low) AS month_low, max(high) AS month_high,
       sum(quote_volume) AS quote_volume, CAST(sum(number_of_trades) AS BIGINT) AS trades
FROM candles GROUP BY 1, 2
"""


# The example user query over the current candles (DuckDB).
MONTHLY_ACTIVITY_SQL = _monthly_activity_sql()
