"""Severity of abuse in documents, by ordinal regression on sparse text features.

A cumulative-link model keeps one weight for each text feature and one
threshold between each two neighbouring grades: the chance that a document's
severity is above grade k is sigmoid(weights . features - threshold_k).  All
thresholds share the weights, so the rarer grades learn from the commoner ones.

Features are the distinct words of the whole text and their leading
characters.  The latter catch the many forms of one insult in languages that
inflect or compound.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.texts import as_list, chunks, read_table, split_words

BUCKETS = 1 << 20
STEMS = (4, 5, 6)
SAMPLE_PER_LABEL = 3000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

SCORES = "doc_id long, severity double, grade int, toxic_chance double, toxic boolean"


@dataclass
class SeverityModel:
    """``weights`` by feature bucket; ``thresholds`` ascend, one less than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        """The chance of a severity above grade 0, 1, ... for sums of weights."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -50, 50)))


def word_features(words: pa.Array) -> np.ndarray:
    """The feature buckets of each word, a row of them per word."""
    bare = as_list(pc.utf8_trim(words, characters=PUNCTUATION))
    crc = zlib.crc32
    out = np.empty((len(bare), 1 + len(STEMS)), dtype=np.int64)
    out[:, 0] = [crc(w.encode()) for w in bare]
    for k, n in enumerate(STEMS, 1):
        out[:, k] = [crc(w[:n].encode(), n) for w in bare]
    return out % BUCKETS


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row of the column, feature bucket) of every distinct feature of each text."""
    found = split_words(column)
    keys = np.unique((found.text.astype(np.int64) << 32) | found.code)
    features = word_features(found.words)[keys & 0xFFFFFFFF]
    pairs = np.unique((keys >> 32)[:, None] * BUCKETS + features)
    return pairs // BUCKETS, pairs % BUCKETS


def _text_sums(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(column))
    for start, stop in chunks(column):
        row, feature = text_features(column.slice(start, stop - start))
        sums[start:stop] = np.bincount(row, weights[feature], minlength=stop - start)
    return sums


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Features of at most ``per_label`` labelled documents of each label.

    The sample is the first by a hash of the id, so it does not depend on
    the order of rows.
    """
    known = labels.select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")
    ).where("_id IS NOT NULL AND _toxic IS NOT NULL")
    order = [F.xxhash64("_id"), F.col("_id")]
    picked = (
        known.where("_toxic = 0").orderBy(*order).limit(per_label)
        .unionByName(known.where("_toxic > 0").orderBy(*order).limit(per_label))
    )
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("_text")
            for start, stop in chunks(column):
                row, feature = text_features(column.slice(start, stop - start))
                ends = np.searchsorted(row, np.arange(stop - start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_toxic").slice(start, stop - start),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32))),
                    ],
                    ["toxic", "features"],
                )

    return texts.join(F.broadcast(picked), "_id").select("_text", "_toxic").mapInArrow(
        features, "toxic int, features array<int>"
    )


def severity_grades(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 from yes/no labels: harmless, abusive, heavily abusive.

    An abusive document is heavily so if it has more of the features that
    occur in abusive documents only than the median abusive document.
    """
    bad = np.bincount(feature, toxic[row] > 0, minlength=BUCKETS)
    all_ = np.bincount(feature, minlength=BUCKETS)
    only_bad = (bad == all_) & (bad >= 5)
    load = np.bincount(row, only_bad[feature], minlength=len(toxic))
    abusive = toxic > 0
    heavy = load > np.median(load[abusive]) if abusive.any() else abusive
    return abusive.astype(int) + (abusive & heavy)


def telling_features(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray, least: float = 12.0) -> np.ndarray:
    """Features whose share among abusive documents differs from that among the others.

    ``least`` is the smallest chi-squared value of the two-by-two table; it
    drops the many rare words that label one or two documents by chance.
    """
    n, bad = len(toxic), int(toxic.sum())
    with_it = np.bincount(feature, minlength=BUCKETS).astype(float)
    bad_with = np.bincount(feature, toxic[row], minlength=BUCKETS)
    expected = with_it * bad / max(n, 1)
    spread = expected * (n - bad) * (n - with_it) / max(n, 1) ** 2
    chi = np.divide((bad_with - expected) ** 2, spread, out=np.zeros(BUCKETS), where=spread > 0)
    return np.flatnonzero(chi >= least)


def fit_severity(
    grades: np.ndarray, row: np.ndarray, feature: np.ndarray, steps: int = 400, penalty: float = 3e-4
) -> SeverityModel:
    """Fit the shared weights and the thresholds by accelerated proximal gradient.

    The penalty on absolute weights leaves most features without weight, so
    the many harmless words of a long document do not add up to a severity.
    """
    n, levels = len(grades), int(grades.max(initial=0))
    model = SeverityModel(np.zeros(BUCKETS, np.float32), np.full(max(levels, 1), 50.0))
    if not levels or not (grades == 0).any():
        return model
    names = telling_features((grades > 0).astype(float), row, feature)
    column = np.full(BUCKETS, -1)
    column[names] = np.arange(len(names))
    kept = column[feature] >= 0
    row, column = row[kept], column[feature[kept]]
    above = grades[:, None] > np.arange(levels)

    def totals(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights[column], minlength=n)

    def back(errors: np.ndarray) -> np.ndarray:
        return np.bincount(column, errors[row], minlength=len(names))

    direction, size = np.ones(len(names)), 1.0  # power iteration for the curvature
    for _ in range(20 if len(names) else 0):
        direction = back(totals(direction))
        size = np.linalg.norm(direction)
        direction /= max(size, 1e-12)
    rate = n / (0.25 * levels * (size + n))
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    now = ahead = np.concatenate([np.zeros(len(names)), np.log((1 - share) / share)])
    t = 1.0
    for _ in range(steps):
        weights, thresholds = ahead[: len(names)], ahead[len(names) :]
        error = 1 / (1 + np.exp(np.clip(thresholds - totals(weights)[:, None], -50, 50))) - above
        step = ahead - rate * np.concatenate([back(error.sum(1)), -error.sum(0)]) / n
        step[: len(names)] = np.sign(step[: len(names)]) * np.maximum(np.abs(step[: len(names)]) - rate * penalty, 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        now, ahead, t = step, step + (t - 1) / t_new * (step - now), t_new
    model.weights[names] = now[: len(names)]
    model.thresholds = np.sort(now[len(names) :])
    return model


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SeverityModel:
    """Fit on at most ``per_label`` documents of each label.

    Without labels of both kinds, no document counts as abusive.
    """
    sample = training_sample(docs, labels, per_label).toArrow()
    toxic = np.asarray(sample["toxic"].to_numpy(), dtype=int)
    lists = sample["features"].combine_chunks()
    sizes = np.asarray(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=int)
    row = np.repeat(np.arange(len(toxic)), sizes)
    feature = lists.flatten().to_numpy(zero_copy_only=False)
    return fit_severity(severity_grades(toxic, row, feature), row, feature)


def score(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """Severity of every document, one row per row of ``docs``.

    ``severity`` is the expected grade, ``grade`` the likeliest one,
    ``toxic_chance`` the chance of any abuse; ``toxic`` says whether that
    chance reaches ``threshold``.  A null or empty text has no features and
    gets the score of a document without known words.  Only ``doc_id`` and
    ``text`` are read; other columns, whatever their names, play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above(_text_sums(batch.column("text"), model.weights))
            chances = np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(above.sum(1)),
                    pa.array(np.argmax(chances[:, :-1] - chances[:, 1:], axis=1).astype(np.int32)),
                    pa.array(above[:, 0]),
                    pa.array(above[:, 0] >= threshold),
                ],
                ["doc_id", "severity", "grade", "toxic_chance", "toxic"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORES)


def keep_harmless(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose chance of abuse is below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above(_text_sums(batch.column("text"), model.weights))
            yield batch.filter(pa.array(above[:, 0] < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, fit(docs, read_table(spark, tables_dir, "labels")))
