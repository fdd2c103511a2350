"""Words of Arrow text columns, and the small tables the operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.config import shared_dir

#: Text handled at once inside a task; a single longer text is handled alone.
CHUNK_BYTES = 4 << 20
#: Tasks that share the rows of one key where very many rows may have it.
SPREAD = 16


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder that all executors share."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_spread(rows: DataFrame, facts: DataFrame, key: str, deal_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``facts``, which has one row for each value of ``key``.

    The rows of a value are dealt over ``SPREAD`` tasks by their ``deal_by``,
    each of which gets the facts, so a very frequent value does not meet in one.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part")
    part = F.pmod(F.xxhash64(deal_by), F.lit(SPREAD)).cast("int")
    return rows.withColumn("_part", part).join(facts.select("*", every), [key, "_part"], how).drop("_part")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


@dataclass
class Words:
    """The words of some texts: ``words[code[i]]`` is word i, of text ``text[i]``."""

    words: pa.Array
    code: np.ndarray
    text: np.ndarray
    texts: int


def as_list(column: pa.Array) -> list:
    """The values as Python objects, much faster than ``to_pylist`` for many short texts."""
    return column.to_numpy(zero_copy_only=False).tolist()


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``max_bytes`` of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield start, stop
        start = stop


def split_words(column: pa.Array, lower: bool = True) -> Words:
    """Split texts at ASCII white space; a null text has no words.

    ``lower`` turns A-Z to lower case and leaves all other letters.
    """
    column = pc.fill_null(column, "")
    if lower:
        column = pc.ascii_lower(column)
    lists = pc.ascii_split_whitespace(column)
    found = lists.flatten().dictionary_encode()
    text = np.repeat(
        np.arange(len(column), dtype=np.int32),
        pc.list_value_length(lists).to_numpy(zero_copy_only=False),
    )
    code = found.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(found.dictionary, "").as_py()  # white space at either end of a text
    if blank >= 0:
        full = code != blank
        code, text = code[full], text[full]
    return Words(found.dictionary, code, text, len(column))


def unique_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two non-negative integer arrays, sorted, with counts."""
    keys, counts = np.unique((a.astype(np.int64) << 32) | b.astype(np.int64), return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts
