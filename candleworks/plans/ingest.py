"""Ingest: downloaded pages and CSV exports into the typed candle table.

Loading is validate-then-commit: constraint checks run as one distributed
pass before anything is written, and the stored table only changes by a
whole committed version, so a rejected load leaves it intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators.candles import latest_versions
from candleworks.plans.quality import validate_loads
from candleworks.schema import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_SCHEMA, REQUIRED_CANDLE_COLUMNS
from candleworks.sources.pages import classify_pages, parse_pages
from candleworks.sources.store import VersionedTable

_SPAN_10 = "CAST(10000000000 AS DECIMAL(38,0))"
_SPAN_20 = "CAST(100000000000000000000 AS DECIMAL(38,0))"


class LoadRejected(ValueError):
    """Raised when a load breaks the candle table's constraints."""


def run_status(pages: DataFrame) -> DataFrame:
    """Per run: whether any page is bad, and when its first page arrived."""
    return classify_pages(pages).groupBy("run_id").agg(
        F.max(F.col("reason").isNotNull()).alias("failed"),
        F.min_by("fetched_at", "page_no").alias("run_started"),
    )


_VALUES = [c for c in CANDLE_COLUMNS if c not in ("symbol", "open_time")]


def run_candles(pages: DataFrame) -> DataFrame:
    """Per successful run, its candles with the run's id and start time.

    Within a run the first arrival per open_time (by page, then position)
    stays: a hash aggregation on an exact decimal arrival key.
    """
    rows = parse_pages(pages)
    runs = run_status(pages).where(~F.col("failed")).drop("failed")
    ok = rows.join(runs, "run_id")
    arrival = F.col("page_no").cast("decimal(38,0)") * F.expr(_SPAN_10) + F.col(
        "position"
    ).cast("decimal(38,0)")
    return ok.groupBy("run_id", "symbol", "open_time").agg(
        F.max("run_started").alias("run_started"),
        *[F.min_by(c, arrival).alias(c) for c in _VALUES],
    )


def latest_run_wins(candidates: DataFrame) -> DataFrame:
    """Per (symbol, open_time) the candle of the run that started last (ties: higher run id).

    Keeps ``run_id`` and ``run_started``, so results merged at different
    times can be merged again with the same rule.
    """
    recency = F.unix_micros("run_started").cast("decimal(38,0)") * F.expr(_SPAN_20) + F.col(
        "run_id"
    ).cast("decimal(38,0)")
    return candidates.groupBy("symbol", "open_time").agg(
        *[F.max_by(c, recency).alias(c) for c in _VALUES + ["run_id", "run_started"]]
    )


def candles_from_pages(pages: DataFrame) -> DataFrame:
    """Typed, de-duplicated candles from the pages of successful runs.

    Within a run the first arrival per open_time stays; across runs the run
    whose first page arrived last wins.  Both choices are hash aggregations
    on exact decimal sort keys, so repeated downloads of the same candle
    are reduced before they are shuffled.
    """
    return latest_run_wins(run_candles(pages)).select(*CANDLE_COLUMNS)


def candle_violations(candles: DataFrame) -> DataFrame:
    """NULL required columns and repeated keys of one candle load."""
    return validate_loads(
        candles.withColumn("_load", F.lit(0)),
        required=REQUIRED_CANDLE_COLUMNS,
        key=CANDLE_KEY,
        load_col="_load",
    ).drop("_load")


def check_load(candles: DataFrame) -> None:
    """Raise ``LoadRejected`` when the load breaks a constraint (one small distributed count)."""
    bad = candle_violations(candles).groupBy("kind").count().collect()
    if bad:
        summary = ", ".join(f"{r['kind']}={r['count']}" for r in bad)
        raise LoadRejected(f"load rejected: {summary}")


def candle_store(spark: SparkSession, path: str) -> VersionedTable:
    """The typed candle table at ``path``, created empty when absent."""
    table = VersionedTable(spark, path)
    table.create_if_absent(CANDLE_SCHEMA)
    return table


def _frozen(candles: DataFrame) -> DataFrame:
    """Compute the incoming candles once (checkpointed in the shared folder).

    Validation and the write then read the same rows instead of each
    recomputing the parse and de-duplication.
    """
    return candles.select(*CANDLE_COLUMNS).checkpoint(eager=True)


def replace_candles(table: VersionedTable, candles: DataFrame) -> str:
    """Full refresh: validate, then commit ``candles`` as the whole new contents."""
    candles = _frozen(candles)
    check_load(candles)
    return table.commit(candles.sortWithinPartitions(*CANDLE_KEY))


def merge_candles(table: VersionedTable, candles: DataFrame, marker: str | None = None) -> str:
    """Validate, then merge by key: incoming candles replace stored ones with the same key.

    The merged table is written as a new version, so the stored version it
    reads from is never overwritten.
    """
    candles = _frozen(candles)
    check_load(candles)
    current = table.read().select(*CANDLE_COLUMNS)
    kept = current.join(candles.select(*CANDLE_KEY), CANDLE_KEY, "left_anti")
    merged = kept.unionByName(candles.select(*CANDLE_COLUMNS))
    return table.commit(merged.sortWithinPartitions(*CANDLE_KEY), marker=marker)


def upsert_latest(table: VersionedTable, loads: DataFrame, key: list[str], version: str) -> str | None:
    """Merge loads into a keyed table where the latest ``version`` of a key wins.

    Each key is decided on its own, so a delayed load still brings the keys
    that the table lacks, an older load never overwrites a newer row, and
    re-applying a load changes nothing.  Returns the new version's path, or
    None if no row is newer than what the table has.
    """
    current = table.read()
    same = F.lit(True)
    held = current.select(*[F.col(c).alias(f"_{c}") for c in [*key, version]])
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    newest = latest_versions(loads, key=key, version=version)
    fresh = newest.join(held, same & (F.col(f"_{version}") >= F.col(version)), "left_anti").checkpoint(eager=True)
    if fresh.isEmpty():
        return None
    merged = latest_versions(current.unionByName(fresh), key=key, version=version)
    return table.commit(merged.sortWithinPartitions(*key))


def _storage_sql():
    from candleworks.plans.reference_sql import CURRENT_CANDLES_CTE

    load = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols FROM candles
"""
    export = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT symbol, count(*) AS rows FROM candles GROUP BY symbol
"""
    return load, export


# Rows and symbols of the refreshed candle table; candles written per symbol (DuckDB).
LOAD_KLINES_TABLE_SQL, EXPORT_CSV_PER_SYMBOL_SQL = _storage_sql()

# Latest load of every (symbol, interval, open_time) (DuckDB).
UPSERT_KLINES_SQL = """
SELECT * FROM klines
QUALIFY row_number() OVER (PARTITION BY symbol, interval, open_time ORDER BY ingested_at DESC) = 1
"""
