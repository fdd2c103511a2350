"""Positions in a global order, and top-k cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position", by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position.

    ``limit`` after ``orderBy`` plans as a distributed top-k (each task keeps
    k rows), so only k rows per task ever meet; numbering them afterwards
    touches at most k rows.  With ``by``, the first ``k`` rows of each group of
    those columns; again each task keeps k rows of a group.
    """
    if by:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        head = df.withColumn(position, place).where(F.col(position) <= k)
        return head.withColumn(position, F.col(position).cast("long"))
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_rows(
    df: DataFrame, order: list[Column], position: str = "position", by: tuple[str, ...] = ()
) -> DataFrame:
    """Number every row 1..n in a total ``order`` without gathering them in one task.

    Rows are range-partitioned and sorted within each partition, so a
    partition's row index is its local position.  A running sum over the
    per-partition counts (one row per partition, a proven small table)
    gives each partition's offset.  ``order`` must be total (end it with a
    unique key).  The sorted partitions are checkpointed once, so the
    counts and the local indexes read the very same partitions however
    the range boundaries were sampled.  With ``by``, each group of those columns
    is numbered from 1.
    """
    order = [*by, *order]
    laid = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33))
        .withColumn("_local", F.col("_id") - F.shiftleft("_part", 33) + F.lit(1))
    )
    counts = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    ranked = laid.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(
        position, (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_id", "_part", "_local", "_offset")
    if not by:
        return ranked
    first = ranked.groupBy(*by).agg((F.min(position) - 1).alias("_before"))
    return ranked.join(first, list(by)).withColumn(position, F.col(position) - F.col("_before")).drop("_before")
