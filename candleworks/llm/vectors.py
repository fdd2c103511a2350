"""Helpers for searches over vectors held in array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vec) of the rows that can take part: vectors of finite components, as doubles.

    Vectors that are null or hold null or non-finite components are left
    out, and so are empty ones and rows without an id.
    """
    vec = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        rows.select(F.col("vec_id").cast("long"), vec.alias("vec"))
        .where(F.col("vec_id").isNotNull() & (F.size("vec") > 0) & F.coalesce(finite, F.lit(False)))
    )


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query, highest score first, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
