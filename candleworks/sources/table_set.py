"""Parquet tables, cut by UTC day, that change together in one step.

A write puts its rows into a new folder, next to those in use.  A manifest,
one small text file, lists for each table and day the folders that count.
Writing the next manifest is the one step that makes all changes visible: a job
that stops before it leaves every table as it was, and one that stops after it
has changed them all.  Days that a change does not reach keep their files.

One job at a time may write to a set; any number may read it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks.functions.columns import utc_day

DAY = "part_day"
#: The day under which a table without times is kept.
WHOLE = dt.date(1970, 1, 1)


def with_day(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the partition column: the UTC date of ``ts_col`` (needs a UTC session)."""
    return df.withColumn(DAY, F.to_date(utc_day(ts_col)))


def days_of(rows: DataFrame) -> list[dt.date]:
    """The distinct days of some rows: at most one for each day of the calendar."""
    return [r[0] for r in rows.select(DAY).distinct().collect()]


class TableSet:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: list[tuple[str, str]] = []
        self.reload()

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]).rstrip("/"))

    def _names(self, *parts: str) -> list[str]:
        path = self._path(*parts)
        return [s.getPath().getName() for s in self._files.listStatus(path)] if self._files.exists(path) else []

    def reload(self) -> None:
        """Go back to the last committed state."""
        versions = [int(n.removesuffix(".json")) for n in self._names("manifests") if n.endswith(".json")]
        self.version = max(versions, default=0)
        self.days: dict[str, dict[str, list[str]]] = {}
        #: What the last commit noted, for example the number of the batch it holds.
        self.note: int | None = None
        if self.version:
            stream = self._files.open(self._path("manifests", f"{self.version}.json"))
            try:
                reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                self.days, self.note = json.loads(reader.readLine())
            finally:
                stream.close()

    def as_is(self) -> TableSet:
        """The present state for reading, unmoved by later changes."""
        held = object.__new__(TableSet)
        held.__dict__ = self.__dict__ | {"days": {name: dict(days) for name, days in self.days.items()}}
        return held

    def read(
        self,
        name: str,
        schema: T.StructType,
        days: list[dt.date] | None = None,
        since: dt.date | None = None,
        until: dt.date | None = None,
    ) -> DataFrame:
        """The rows of a table with their day; only the folders of the days asked for are listed."""
        whole = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])
        wanted = None if days is None else {day.isoformat() for day in days}
        paths = [
            f"{self.root}/{name}/commit={commit}/{DAY}={day}"
            for day, commits in self.days.get(name, {}).items()
            if (wanted is None or day in wanted)
            and (since is None or day >= since.isoformat())
            and (until is None or day <= until.isoformat())
            for commit in commits
        ]
        if not paths:
            return self.spark.createDataFrame([], whole)
        reader = self.spark.read.schema(whole).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*paths).select(*whole.names)

    def _write(self, name: str, rows: DataFrame) -> tuple[str, list[str]]:
        """Write rows into a new folder; a large day is split over several tasks."""
        commit = f"{self.version + 1}-{uuid.uuid4().hex[:8]}"
        rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{self.root}/{name}/commit={commit}")
        self._made.append((name, commit))
        found = self._names(name, f"commit={commit}")
        return commit, [n.removeprefix(f"{DAY}=") for n in found if n.startswith(f"{DAY}=")]

    def replace(self, name: str, rows: DataFrame, days: list[dt.date]) -> None:
        """Let ``rows``, which carry their day, be all that ``days`` hold; other days stay."""
        commit, written = self._write(name, rows)
        table = self.days.setdefault(name, {})
        for day in days:
            table.pop(day.isoformat(), None)
        for day in written:
            table[day] = [commit]

    def add(self, name: str, rows: DataFrame) -> None:
        """Add rows, which carry their day, to what the table holds."""
        commit, written = self._write(name, rows)
        table = self.days.setdefault(name, {})
        for day in written:
            table[day] = [*table.get(day, []), commit]

    def commit(self, note: int | None = None) -> None:
        """Make all changes since the last commit visible at once, with a ``note`` for the next run."""
        draft = self._path("manifests", f"draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        try:
            out.write(bytearray(json.dumps([self.days, note]).encode()))
        finally:
            out.close()
        target = self._path("manifests", f"{self.version + 1}.json")
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another job has changed the tables in {self.root}")
        self.version, self.note = self.version + 1, note

    def _in_use(self) -> set[tuple[str, str]]:
        return {(name, c) for name, days in self.days.items() for commits in days.values() for c in commits}

    def unused(self) -> list[str]:
        """Folders that the present state no longer needs; their owner may remove them."""
        used = self._in_use()
        names = [n for n in self._names() if n != "manifests"]
        folders = [(n, f.removeprefix("commit=")) for n in names for f in self._names(n) if f.startswith("commit=")]
        return [f"{self.root}/{name}/commit={commit}" for name, commit in folders if (name, commit) not in used]

    def remove_own_unused(self) -> None:
        """Remove the folders that this object wrote and that later changes have replaced."""
        used = self._in_use()
        for name, commit in self._made:
            if (name, commit) not in used:
                self._files.delete(self._path(name, f"commit={commit}"), True)
        self._made = [made for made in self._made if made in used]
