"""Exact top-k inner products on a bit-sliced index.

Vectors are quantised to integers.  The index holds, for every dimension, one
bitmap per bit: bit i of the bitmap says whether row i has that bit.  A query
adds up the bitmaps that its components call for, with carry-save adders on
whole bitmaps, which yields the scores of all rows as bitmaps again.  The best
rows are then selected from the most significant bitmap downward; only rows
that tie at the boundary are told apart by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.texts import read_table, stored
from candleworks.llm.vectors import matrix, ranked, usable_vectors

SCALE = 1024
TOP = 10
QUERY_STEP = 100
BLOCK_ROWS = 1 << 18
LEAST_BLOCK_ROWS = 1 << 12
QUERY_CHUNK = 2048
#: Rows whose bitmaps are added together; their partial sums stay in the processor's cache.
SLICE_ROWS = 1 << 13


class BitSlices:
    """A bit-sliced index over the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray):
        self.rows = len(rows)
        self.low = rows.min(0)
        self.high = rows.max(0)
        offset = rows - self.low
        self.bits = max(1, int((self.high - self.low).max()).bit_length())
        words = -(-self.rows // 64)
        self.valid = self._pack(np.ones((self.rows, 1), dtype=bool), words)[0]
        self.slices = np.stack([self._pack((offset >> b & 1).astype(bool), words) for b in range(self.bits)], axis=1)

    @staticmethod
    def _pack(flags: np.ndarray, words: int) -> np.ndarray:
        """A bitmap per column."""
        packed = np.zeros((flags.shape[1], words * 8), dtype=np.uint8)
        own = np.packbits(flags.T, axis=1, bitorder="little")
        packed[:, : own.shape[1]] = own
        return packed.view("<u8")

    def add(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps, least significant first, of query . row plus a constant per query.

        A negative component adds the complement of its dimension's slices,
        so that all terms are positive.
        """
        size = np.abs(query)
        levels: dict[int, list[np.ndarray]] = {}
        for bit in range(int(size.max(initial=0)).bit_length()):
            for negative in (False, True):
                dims = np.flatnonzero((size >> bit & 1).astype(bool) & ((query < 0) == negative))
                if len(dims):
                    for b in range(self.bits):
                        part = self.slices[dims, b]
                        levels.setdefault(bit + b, []).append(~part if negative else part)
        sums, level = [], 0
        while levels:
            maps = np.concatenate(levels.pop(level)) if level in levels else np.zeros((0, len(self.valid)), "<u8")
            carried = []
            while len(maps) > 1:  # three bitmaps become a sum here and a carry one level up
                if len(maps) == 2:
                    carried.append((maps[0] & maps[1])[None])
                    maps = (maps[0] ^ maps[1])[None]
                    break
                third = len(maps) // 3
                a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
                odd = a ^ b
                carried.append((a & b) | (c & odd))
                maps = np.concatenate([odd ^ c, maps[3 * third :]])
            if carried:
                levels.setdefault(level + 1, []).extend(carried)
            sums.append(maps[0] if len(maps) else np.zeros_like(self.valid))
            level += 1
        return sums

    def top(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of the ``k`` rows with the highest score; ties go to the first rows."""
        chosen, open_ = np.zeros_like(self.valid), self.valid
        for bitmap in reversed(self.add(query)):
            with_bit = open_ & bitmap
            count = int(np.bitwise_count(chosen | with_bit).sum())
            if count > k:
                open_ = with_bit
            else:
                chosen = chosen | with_bit
                open_ = open_ & ~bitmap
                if count == k:
                    return self._positions(chosen)
        sure = self._positions(chosen)
        return np.concatenate([sure, self._positions(open_)[: k - len(sure)]])

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(len(words), 64)
        word, bit = np.nonzero(bits)
        return words[word] * 64 + bit


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by("vec_id")
            ids, all_ = rows["vec_id"].to_numpy(), matrix(rows["vec"], np.int64)
            asked, wanted = queries["vec_id"].to_numpy(), matrix(queries["vec"], np.int64)
            for start in range(0, len(ids), SLICE_ROWS):
                part, names = all_[start : start + SLICE_ROWS], ids[start : start + SLICE_ROWS]
                index = BitSlices(part)
                for name, query in zip(asked, wanted, strict=True):
                    best = index.top(query, k + 1)  # the query itself may be among them
                    best = best[names[best] != name]
                    out.append((np.full(len(best), name), names[best], part[best] @ query))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        if len(rows) > SLICE_ROWS:  # keep the best of all slices
            order = np.lexsort((columns[1], -columns[2], columns[0]))
            columns = [c[order] for c in columns]
            begins = np.flatnonzero(np.diff(columns[0], prepend=columns[0][0] - 1))
            place = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
            columns = [c[place < k] for c in columns]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every query.

    Both frames have (vec_id, embedding).  Components x become
    floor(scale * x), and scores are sums of products of those integers.  A
    query is compared with all rows but the one that carries its own id, and
    only with vectors of its own length.  Rows and queries meet in cells of
    bounded size: each block of rows sees each chunk of queries once.
    """
    whole = lambda df: usable_vectors(df).select(
        "vec_id", F.transform("vec", lambda x: F.floor(x * scale).cast("long")).alias("vec"), F.size("vec").alias("dims")
    )
    rows, asked = stored(whole(vectors)), stored(whole(queries))
    n, cores = rows.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-n // BLOCK_ROWS), min(cores, n // LEAST_BLOCK_ROWS), 1)
    parts = max(1, -(-asked.count() // QUERY_CHUNK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    cells = ["dims", "block", "part"]
    left = rows.withColumn("block", dealt(blocks)).withColumn("part", every(parts))
    right = asked.withColumn("part", dealt(parts)).withColumn("block", every(blocks))
    found = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    return ranked(found, k)


def top_products_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
