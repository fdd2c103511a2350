"""Stored tables that follow candle loads: resuming, order, stops, and what each load changes."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks import jobs
from candleworks.plans import anomalies, charts
from candleworks.operators.candles import current_candles
from candleworks.sources.table_set import TableSet
from candleworks.sources.tables import KLINES_SCHEMA
from candleworks.streaming import loads as L
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def klines(spark):
    return spark.read.schema(KLINES_SCHEMA).parquet(f"{data_dir('sf0.01')}/klines.parquet")


def part_of(klines, folder, condition) -> str:
    """A folder of tables that holds only some of the loads."""
    klines.where(condition).write.mode("append").parquet(f"{folder}/klines.parquet")
    return str(folder)


def files(folder, table, day) -> set[str]:
    return {
        os.path.join(root, name)
        for root, _, names in os.walk(f"{folder}/tables/{table}") if root.endswith(f"part_day={day}")
        for name in names
    }


def test_a_job_goes_on_where_it_stopped(spark, klines, tmp_path):
    state, early = str(tmp_path / "state"), F.col("ingested_at") <= F.lit(datetime(2024, 6, 20, tzinfo=timezone.utc))
    tables = part_of(klines, tmp_path / "in", early)
    first = jobs.incremental_daily_kpis(spark, tables, state).count()
    untouched = files(state, "daily_kpis", "2024-06-03")
    part_of(klines, tmp_path / "in", ~early)
    found = jobs.incremental_daily_kpis(spark, tables, state)
    want = jobs.daily_kpis(spark, data_dir("sf0.01"))
    assert untouched and files(state, "daily_kpis", "2024-06-03") == untouched
    assert found.count() > first
    assert_same_rows(found.collect(), want.select(*found.columns).collect())
    version = L.TableSet(spark, f"{state}/tables").version
    assert_same_rows(jobs.incremental_daily_kpis(spark, tables, state).collect(), found.collect(), rel=0)
    assert L.TableSet(spark, f"{state}/tables").version == version  # nothing new, nothing written


@pytest.mark.parametrize("job", ["stream_volume_anomalies", "stream_volatility_regimes", "stream_health_score"])
def test_streams_go_on_where_they_stopped(spark, klines, tmp_path, job):
    state, early = str(tmp_path / "state"), F.col("ingested_at") <= F.lit(datetime(2024, 6, 25, tzinfo=timezone.utc))
    tables = part_of(klines, tmp_path / "in", early)
    getattr(jobs, job)(spark, tables, state)
    part_of(klines, tmp_path / "in", ~early)
    found = getattr(jobs, job)(spark, tables, state).collect()
    assert_same_rows(found, getattr(jobs, job)(spark, data_dir("sf0.01")).collect())


def test_the_ledger_is_the_same_for_loads_one_by_one_and_together(spark, klines, tmp_path):
    # Made up for the test: a copy, a correction, an unchanged reload, a null measure, and a load that comes late.
    row = klines.where("interval = '1h' and close is not null").limit(1).toPandas().iloc[0].to_dict()
    row = {k: v.tz_localize("UTC").to_pydatetime() if isinstance(v, pd.Timestamp) else v for k, v in row.items()}
    at = lambda n, **new: row | {"ingested_at": row["ingested_at"] + timedelta(minutes=n)} | new
    later = {"open_time": row["open_time"] + timedelta(hours=1)}
    rows = [at(0), at(0), at(1, close=1.0), at(2, close=1.0), at(2, **later), at(3, close=None), at(3, **later)]
    loads = spark.createDataFrame([tuple(r[c] for c in KLINES_SCHEMA.names) for r in rows], KLINES_SCHEMA)
    together = L.CandleLoads(spark, str(tmp_path / "together"))
    assert together.apply(loads) == 4 and together.apply(loads) == 0
    single = L.CandleLoads(spark, str(tmp_path / "single"))
    for n in range(4):
        assert single.apply(loads, until=row["ingested_at"] + timedelta(minutes=n)) == 1
    found = sorted(tuple(r)[1:] for r in together.ledger().collect())
    assert found == sorted([(2, 1, 1, 0, 0, 1), (1, 1, 0, 1, 0, 1), (2, 1, 1, 0, 1, 2), (2, 1, 0, 1, 1, 2)])
    assert_same_rows(single.ledger().collect(), together.ledger().collect())
    assert_same_rows(single.candles().collect(), together.candles().collect())
    assert single.candles().where("close is null").count() == 1
    late = spark.createDataFrame([tuple(at(-5)[c] for c in KLINES_SCHEMA.names)], KLINES_SCHEMA)
    assert single.apply(late) == 1 and single.candles().where("close is null").count() == 1


def test_a_stop_in_the_middle_loses_nothing(spark, klines, tmp_path):
    class Stops:
        def refresh(self, update):
            raise RuntimeError("stopped by the test")

    folder, early = str(tmp_path / "t"), F.col("ingested_at") <= F.lit(datetime(2024, 6, 10, tzinfo=timezone.utc))
    L.CandleLoads(spark, folder).apply(klines.where(early))
    before = L.CandleLoads(spark, folder).candles().collect()
    with pytest.raises(RuntimeError, match="stopped"):
        L.CandleLoads(spark, folder, (Stops(),)).apply(klines)
    again = L.CandleLoads(spark, folder)
    assert_same_rows(again.candles().collect(), before, rel=0)
    assert again.tables.unused()
    again.apply(klines)
    assert_same_rows(again.candles().collect(), jobs.upsert_klines(spark, data_dir("sf0.01")).collect(), rel=0)


def alerts_by_trial(rows: pd.DataFrame) -> dict:
    """The alerts over all candles known by now, each against the rows before it."""
    rows, found = rows.sort_values("open_time"), {}
    times, volume, close = (rows[c].to_numpy() for c in ("open_time", "quote_volume", "close"))
    for i in range(2, len(rows)):
        past = volume[max(i - 168, 0) : i]
        past = past[~np.isnan(past)]
        if len(past) > 1 and past.min() < past.max() and volume[i] > past.mean() + 3 * past.std(ddof=1):
            found[times[i]] = (past.mean(), past.std(ddof=1), np.log(close[i] / close[i - 1]))
    return found


def test_alert_changes_follow_every_load(spark, klines, tmp_path):
    view = L.AlertView()
    loads = L.CandleLoads(spark, str(tmp_path), (view,))
    for day in (12, 13, 30):  # several calls, each with many loads
        loads.apply(klines, until=datetime(2024, 6, day, 0, 10, tzinfo=timezone.utc))
    loads.apply(klines)
    changes = view.read_changes(loads.tables).toPandas()
    one = klines.where("interval = '1h'").toPandas()
    for symbol, versions in one.groupby("symbol"):
        own, before = changes[changes["symbol"] == symbol], {}
        for load in sorted(versions["ingested_at"].unique()):
            known = versions[versions["ingested_at"] <= load].sort_values("ingested_at").drop_duplicates("open_time", keep="last")
            after = alerts_by_trial(known)
            same = lambda t: np.allclose(before[t], after[t], rtol=1e-9, atol=0, equal_nan=True)
            want = {t: "added" for t in after.keys() - before} | {t: "withdrawn" for t in before.keys() - after}
            want |= {t: "changed" for t in after.keys() & before if not same(t)}
            found = own[own["ingested_at"] == load]
            assert dict(zip(found["open_time"].to_numpy(), found["change"])) == want, (symbol, load)
            before = after
    want = anomalies.volume_anomalies(current_candles(klines))
    assert_same_rows(view.read(loads.tables).collect(), want.collect())


def test_waiting_refreshes_run_together_and_see_what_was_loaded_by_then(spark, klines, tmp_path):
    def jobs_for(name: str, rows) -> int:
        tables = part_of(klines, tmp_path / name, rows)
        spark.sparkContext.setJobGroup(name, name)
        try:
            jobs.weekly_refresh(spark, tables, str(tmp_path / f"{name}-state"))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    one = jobs_for("one", F.col("ingested_at") <= F.lit(datetime(2024, 6, 3, tzinfo=timezone.utc)))
    assert jobs_for("six", F.lit(True)) < 2 * one
    stored = TableSet(spark, str(tmp_path / "six-state" / "tables-charts"))
    for time in (datetime(2024, 6, 17, tzinfo=timezone.utc), datetime(2024, 7, 8, tzinfo=timezone.utc)):
        known = current_candles(klines.where(F.col("ingested_at") <= F.lit(time)))
        seen = known.where(F.col("open_time").between(F.lit(time - timedelta(days=30)), F.lit(time))).checkpoint()
        for name, want in charts.chart_datasets(seen).items():
            schema = T.StructType([*want.schema.fields, T.StructField("refresh_time", T.TimestampType())])
            got = stored.read(name, schema).where(F.col("refresh_time") == F.lit(time)).select(*want.columns)
            assert_same_rows(got.collect(), want.collect())
