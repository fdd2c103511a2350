"""Files arriving in a folder, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files matching ``file_glob`` in ``folder`` as a stream with a declared schema.

    Files are taken oldest first, so a folder that receives one file per
    delivery is read in arrival order.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(
    spark: SparkSession, tables_dir: str, table: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table as a stream, be it one Parquet file or a folder of part files."""
    name = f"{table}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_stream(spark, f"{tables_dir}/{name}", schema, "*.parquet", max_files_per_trigger)
    return read_stream(spark, tables_dir, schema, name, max_files_per_trigger)
