"""A Parquet table directory whose contents change by whole committed versions.

Each write goes to a new subfolder ``v-<n>``; Spark's commit protocol
writes ``_SUCCESS`` only when every task has finished, and readers take
the newest version that has it.  A failed or interrupted write is never
seen, so "validate, then replace" leaves the previous contents intact on
any failure.  A version may carry a small text marker (for example the
last load it contains) so a restarted job resumes where it stopped.
Older versions are kept; removing them is left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candleworks.config import remove_at_end, run_dir

_PREFIX = "v-"
_MARKER = "_marker"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)

    def _versions(self, committed_only: bool = True) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(_PREFIX) and name[len(_PREFIX) :].isdigit():
                if not committed_only or self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[len(_PREFIX) :]))
        return sorted(out)

    def _committed(self) -> list[int]:
        return self._versions(committed_only=True)

    def _version_path(self, n: int) -> str:
        return f"{self.path}/{_PREFIX}{n:09d}"

    def exists(self) -> bool:
        return bool(self._committed())

    def current_path(self) -> str | None:
        versions = self._committed()
        return self._version_path(versions[-1]) if versions else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(path)

    def marker(self) -> str | None:
        path = self.current_path()
        if path is None:
            return None
        p = self._Path(path, _MARKER)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            return reader.readLine()
        finally:
            stream.close()

    def commit(self, df: DataFrame, marker: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its path.

        ``df`` may read the current version: the new one goes to its own
        folder, so nothing being read is overwritten.
        """
        # A folder left by a failed write is never reused.
        versions = self._versions(committed_only=False)
        n = versions[-1] + 1 if versions else 0
        target = self._version_path(n)
        if marker is not None:
            # The marker lands before the data; the version only becomes
            # visible when Spark writes _SUCCESS at the end of the write.
            out = self._fs.create(self._Path(target, _MARKER), True)
            try:
                out.write(bytearray(marker.encode("utf-8")))
            finally:
                out.close()
        writer = df.write.mode("append" if marker is not None else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def create_if_absent(self, schema: T.StructType) -> None:
        """Commit an empty first version with ``schema`` when the table has none."""
        if not self.exists():
            self.commit(self.spark.createDataFrame([], schema))


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once into a new table in the shared folder, and read from there.

    For rows that the following steps use several times: those steps then
    read the finished columns instead of repeating the work behind them.  The
    table is removed when the application ends.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    remove_at_end(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
