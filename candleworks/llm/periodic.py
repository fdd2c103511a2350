"""Periodic runs of words, found with a dictionary of basic factors.

A run is a stretch of words that repeats with some period at least twice and
cannot be extended.  The dictionary names every factor whose length is a power
of two, so that equal factors of one text have equal names.  For each length L,
the occurrences of a factor that overlap by half or more form an arithmetic
progression, whose step the smaller lengths have dealt with.  What remains are
the steps from an occurrence to the start of the next progression: those from L
up to 2L are proposed as periods.  The names then tell how far each proposal
extends to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.texts import chunks, split_words

LEAST_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


class Factors:
    """Names of the factors of each power-of-two length that occur more than once."""

    def __init__(self, words: int):
        self.words = words
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, at: np.ndarray, names: np.ndarray) -> None:
        """``at`` has the sorted positions where the factors of this length start."""
        self.levels.append((at, names))

    def same(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the factors that start at ``a`` and ``b`` are equal; false outside the texts."""
        at, names = self.levels[level]
        x, y = np.searchsorted(at, a), np.searchsorted(at, b)
        found = (x < len(at)) & (y < len(at))
        x, y = np.where(found, x, 0), np.where(found, y, 0)
        return found & (at[x] == a) & (at[y] == b) & (names[x] == names[y])

    def shared(self, a: np.ndarray, b: np.ndarray, backward: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or before them) are equal."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.levels))):
            size = 1 << level
            shift = -(length + size) if backward else length
            length += size * self.same(level, a + shift, b + shift)
        return length


def _proposals(at: np.ndarray, names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that the factors of length ``size`` propose."""
    order = np.argsort(names, kind="stable")
    at, names = at[order], names[order]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (names[1:] != names[:-1]) | (2 * (at[1:] - at[:-1]) > size)
    first = np.append(np.flatnonzero(begins), 0)
    following = first[np.cumsum(begins)]  # of the last progression: wraps around to a smaller position
    period = at[following] - at
    fits = (names[following] == names) & (period >= size) & (period < 2 * size)
    at, period = at[fits], period[fits]
    order = np.argsort(at, kind="stable")
    at, period = at[order], period[order]
    new = np.ones(len(at), dtype=bool)  # neighbours with one period lie in one run
    new[1:] = (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])
    return at[new], period[new]


def find_runs(codes: np.ndarray, text: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs in some texts, as rows (start, length, period) by start, then period.

    Word i has the number ``codes[i]`` and stands in text ``text[i]``; texts
    follow each other.  No run reaches over the end of a text.
    """
    words = len(codes)
    factors, found = Factors(words), []
    at = np.arange(words, dtype=np.int64)
    keys = (text.astype(np.int64) << 32) | codes.astype(np.int64)
    name = np.full(words, -1, dtype=np.int64)
    size = 1
    while True:
        _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = counts[names] > 1
        at, names = at[again], names[again]
        if not len(at):
            break
        factors.add(at, names)
        found.append(_proposals(at, names, size))
        name[:] = -1
        name[at] = names
        second = name[np.minimum(at + size, words - 1)]
        whole = (at + size < words) & (second >= 0)
        at, keys = at[whole], (names[whole] << 32) | second[whole]
        size *= 2
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    here, period = (np.concatenate(parts) for parts in zip(*found))
    before = factors.shared(here, here + period, backward=True)
    length = before + factors.shared(here, here + period, backward=False) + period
    start = here - before
    long = length >= np.maximum(least_words, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    runs = np.stack([start, length, period], axis=1)[order]
    fresh = np.ones(len(runs), dtype=bool)  # of equal stretches, the smallest period counts
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, words: int) -> np.ndarray:
    """Marks the words that a run repeats: all but its first period."""
    change = np.zeros(words + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs``.

    ``runs`` lists the periodic runs of at least ``least_words`` words by
    start, then period; words are numbered from 0 and end at ASCII white space.
    ``collapsed`` is the text without the words that runs repeat, joined by
    single spaces.  Null and blank texts have no runs and collapse to the
    empty text; rows that repeat or lack an id are handled one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for start, stop in chunks(column):
                words = split_words(column.slice(start, stop - start), lower=False)
                runs = find_runs(words.code, words.text, least_words)
                ends = np.searchsorted(words.text, np.arange(words.texts + 1))
                cuts = np.searchsorted(runs[:, 0], ends).astype(np.int32)
                own = runs[:, 0] - ends[words.text[runs[:, 0]]]
                kept = ~repeated_words(runs, len(words.code))
                offsets = np.append(0, np.cumsum(kept))[ends].astype(np.int32)
                texts = pa.ListArray.from_arrays(offsets, words.words.take(pa.array(words.code[kept])))
                spans = pa.StructArray.from_arrays(
                    [pa.array(own), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pa.ListArray.from_arrays(cuts, spans),
                        pc.binary_join(texts, " "),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return whole.mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_summary(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests.

    The longest run is the one with the smallest start, then period, among
    equals; it is null in documents without runs.  ``runs_sha256`` covers a
    line ``start,length,period`` per run, ``collapsed_sha256`` the collapsed
    text.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    ranked = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("words")))
    return (
        periodic_runs(docs, least_words)
        .withColumn("longest", F.array_min(ranked))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("longest.start"),
            F.col("longest.words").alias("length"),
            F.col("longest.period"),
            F.expr("1000 * longest.words div longest.period").alias("exponent_milli"),
            F.sha2(text.cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
