"""Scores texts by a hashed maximum-entropy language model.

A word is predicted in two steps: first its class, then the word within the
class.  The class follows from the words before by a softmax over hashed
features: the last word, the last two together, and words further back on
their own (skips).  Within a class the softmax has one feature per word, whose
best weight is known from the word's count.

Classes and counts come from the whole training corpus.  The feature weights
are trained where the text lies: each task updates its own copy by gradient
steps, and the updates are averaged feature by feature after every round.

Counts of the commonest words travel with the tasks, up to a fixed number;
those of all others are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.texts import as_list, chunks, fold, read_table, split_words, stored, unique_pairs

FOLDS, HELD_OUT = 7, 2
CLASSES = 32
#: Buckets for the form of a word, and for a pair of words.
FORMS, PAIR_FORMS = 4096, 16384
CONTEXTS = 32
FEATURES = 3 * FORMS + PAIR_FORMS
COMMON_WORDS = 1 << 18
ROUNDS = 2
STEP_TOKENS = 8192
RATE = 0.5
#: The end of a text; no word is empty.
END = ""


@dataclass
class Tokens:
    """Words of some texts in a row, each text followed by its end."""

    words: list[str]
    code: np.ndarray
    text: np.ndarray
    forms: np.ndarray

    def features(self) -> np.ndarray:
        """Four feature numbers per token, from the words before it in its text."""
        form = self.forms[self.code]
        place = np.arange(len(form)) - np.searchsorted(self.text, self.text)
        back = [np.where(place >= k, np.concatenate([np.zeros(k, np.int64), form])[: len(form)], 0) for k in (1, 2, 3)]
        pair = (back[0] * 1_000_003 + back[1] * 7919) % PAIR_FORMS
        return np.stack([back[0], FORMS + back[1], 2 * FORMS + back[2], 3 * FORMS + pair], axis=1)


def word_form(word: str) -> int:
    """Short words have a form of their own, longer ones share that of their ending."""
    data = word.encode()
    return zlib.crc32(data if len(data) < 6 else data[-4:]) % FORMS


def tokens(column: pa.Array) -> Tokens:
    found = split_words(column)
    words = [*as_list(found.words), END]
    total = len(found.code) + found.texts
    code = np.full(total, len(words) - 1, dtype=np.int64)
    text = np.repeat(np.arange(found.texts), np.bincount(found.text, minlength=found.texts) + 1)
    code[np.arange(len(found.code)) + found.text] = found.code
    return Tokens(words, code, text, np.fromiter(map(word_form, words), np.int64, len(words)))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for start, stop in chunks(batch.column("text")):
            part = batch.slice(start, stop - start)
            yield part, tokens(part.column("text"))


def corpus_counts(training: DataFrame) -> DataFrame:
    """(word, form, context, n): how often each word occurs, and with a null word how often forms follow contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _batches(batches):
            n = np.bincount(found.code, minlength=len(found.words))
            seen = np.flatnonzero(n)
            form = found.forms[found.code]
            inner = found.text[1:] == found.text[:-1]
            context, of, pairs = unique_pairs(form[:-1][inner] % CONTEXTS, form[1:][inner])
            names = pa.array(found.words, pa.string()).take(pa.array(seen))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([names, pa.nulls(len(of), pa.string())]),
                    pa.array(np.concatenate([found.forms[seen], of]).astype(np.int32)),
                    pa.array(np.concatenate([np.full(len(seen), -1), context]).astype(np.int32)),
                    pa.array(np.concatenate([n[seen], pairs]).astype(np.int64)),
                ],
                ["word", "form", "context", "n"],
            )

    rows = training.select("text").mapInArrow(run, "word string, form int, context int, n long")
    return stored(rows.groupBy("word", "form", "context").agg(F.sum("n").alias("n")))


def word_classes(contexts: np.ndarray, seed: int = 5) -> np.ndarray:
    """A class for each form: forms that follow similar words, by k-means on their context shares."""
    weight = contexts.sum(1)
    used = np.flatnonzero(weight)
    out = np.zeros(len(contexts), dtype=np.int64)
    if len(used) < 2:
        return out
    points = np.sqrt((contexts[used] + 0.5 * contexts.sum(0) / contexts.sum()) / (weight[used, None] + 0.5))
    rng = np.random.default_rng(seed)
    centers = points[rng.choice(len(used), min(CLASSES, len(used)), replace=False, p=weight[used] / weight.sum())]
    for _ in range(25):
        own = np.argmax(points @ centers.T - 0.5 * (centers**2).sum(1), axis=1)
        for k in np.unique(own):
            centers[k] = np.average(points[own == k], axis=0, weights=weight[used[own == k]])
    out[used] = own
    return out


@dataclass
class LanguageModel:
    """What tasks need to score text; ``size`` has log10 of each class's total with room for unseen words."""

    classes: np.ndarray
    weights: np.ndarray
    size: np.ndarray
    common: dict[str, int]
    train_tokens: int
    train_words: int

    def class_chances(self, features: np.ndarray) -> np.ndarray:
        """The chance of each class, for a batch of feature rows."""
        energy = self.weights[features[:, 0]]
        for k in range(1, features.shape[1]):
            energy += self.weights[features[:, k]]
        energy += self.weights[FEATURES]
        energy -= energy.max(1, keepdims=True)
        np.exp(energy, out=energy)
        energy /= energy.sum(1, keepdims=True)
        return energy


def train_round(training: DataFrame, model: LanguageModel) -> np.ndarray:
    """Weights after gradient steps over all rows of ``training``, averaged over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(model.classes, model.weights.copy(), model.size, {}, 0, 0)
        squares = np.full(FEATURES + 1, 1.0, dtype=np.float32)
        seen = np.zeros(FEATURES + 1)
        for _, found in _batches(batches):
            features, target = found.features(), own.classes[found.forms[found.code]]
            for at in range(0, len(target), STEP_TOKENS):
                batch = features[at : at + STEP_TOKENS]
                error = own.class_chances(batch)
                error[np.arange(len(batch)), target[at : at + STEP_TOKENS]] -= 1
                for k in range(batch.shape[1]):
                    order = np.argsort(batch[:, k], kind="stable")
                    names = batch[order, k]
                    begins = np.flatnonzero(np.diff(names, prepend=-1))
                    names, counts = names[begins], np.diff(begins, append=len(order))
                    slope = np.add.reduceat(error[order], begins)
                    squares[names] += (slope**2).mean(1)
                    own.weights[names] -= RATE * slope / np.sqrt(squares[names] * CLASSES)[:, None]
                    seen[names] += counts
                slope = error.sum(0)
                squares[FEATURES] += (slope**2).mean()
                own.weights[FEATURES] -= RATE * slope / np.sqrt(squares[FEATURES] * CLASSES)
                seen[FEATURES] += len(batch)
        used = np.flatnonzero(seen)
        moved = (own.weights[used] - model.weights[used]) * seen[used, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(seen[used]), *[pa.array(moved[:, k].astype(np.float64)) for k in range(CLASSES)]],
            ["feature", "n", *[f"c{k}" for k in range(CLASSES)]],
        )

    names = [f"c{k}" for k in range(CLASSES)]
    parts = training.select("text").mapInArrow(run, ", ".join(["feature int", "n double", *[f"{c} double" for c in names]]))
    total = parts.groupBy("feature").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names]).toArrow()
    weights = model.weights.copy()
    if total.num_rows:  # at most one row per feature
        change = np.stack([total[c].to_numpy() for c in names], axis=1) / total["n"].to_numpy()[:, None]
        weights[total["feature"].to_numpy()] += change.astype(np.float32)
    return weights


def train(training: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Train on every row of ``training``, each in one of the ``rounds``; ``counts`` are its ``corpus_counts``."""
    words = counts.where("word IS NOT NULL")
    pairs = counts.where("word IS NULL").select("form", "context", "n").toArrow()  # bounded by the buckets
    contexts = np.zeros((FORMS, CONTEXTS))
    if pairs.num_rows:
        contexts[pairs["form"].to_numpy(), pairs["context"].to_numpy()] = pairs["n"].to_numpy()
    by_form = words.groupBy("form").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toArrow()
    classes = word_classes(contexts)
    n, v = np.zeros(CLASSES), np.zeros(CLASSES)
    if by_form.num_rows:
        np.add.at(n, classes[by_form["form"].to_numpy()], by_form["n"].to_numpy())
        np.add.at(v, classes[by_form["form"].to_numpy()], by_form["v"].to_numpy())
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "n").toArrow()
    model = LanguageModel(
        classes, np.zeros((FEATURES + 1, CLASSES), np.float32),
        np.log10(n + 2 * v + 1),  # one more for every word, and room for as many unseen words as seen ones
        dict(zip(common["word"].to_pylist(), common["n"].to_pylist(), strict=True)), int(n.sum()), int(v.sum()),
    )
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(rounds))
    for k in range(rounds):
        model.weights = train_round(training.where(turn == k), model)
    return model


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of every text, with a unigram score beside it.

    ``base_score`` gives each word its share of the training tokens after
    adding one to every count, the unseen word's included.  A null or empty
    text is an end alone.  One row comes out for every row of ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _batches(batches):
            texts = len(batch)
            features, target = found.features(), model.classes[found.forms[found.code]]
            chance = np.empty(len(target))
            for at in range(0, len(target), STEP_TOKENS):
                part = slice(at, at + STEP_TOKENS)
                all_ = model.class_chances(features[part])
                chance[part] = all_[np.arange(len(all_)), target[part]]
            count = np.fromiter((model.common.get(w, 0) for w in found.words), np.int64, len(found.words))[found.code]
            known = count > 0
            sums = lambda x: np.bincount(found.text, x, minlength=texts)
            text, word, times = unique_pairs(found.text[~known], found.code[~known])
            rows = batch.column("row").to_numpy()
            none = len(text)
            column = lambda own, kind: pa.concat_arrays([pa.array(own, kind), pa.nulls(none, kind)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([rows, rows[text]])),
                    # Rows about whole texts get names that no word has, many of them, to spread the join.
                    pa.concat_arrays([
                        pa.array([f" {r % 9973}" for r in rows.tolist()], pa.string()),
                        pa.array(found.words, pa.string()).take(pa.array(word)),
                    ]),
                    pa.array(np.concatenate([np.zeros(texts, np.int64), times])),
                    pa.concat_arrays([batch.column("doc_id"), pa.nulls(none, pa.int64())]),
                    pa.concat_arrays([batch.column("held_out"), pa.nulls(none, pa.bool_())]),
                    column(sums(None).astype(np.int64), pa.int64()),
                    column(sums(known).astype(np.int64), pa.int64()),
                    column(sums(np.log10(count + 1.0)), pa.float64()),
                    column(sums(np.log10(np.maximum(chance, 1e-30)) - model.size[target]), pa.float64()),
                ],
                ["row", "word", "times", "doc_id", "held_out", "n_tokens", "known", "counted", "shape"],
            )

    schema = (
        "row long, word string, times long, doc_id long, held_out boolean, n_tokens long, "
        "known long, counted double, shape double"
    )
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    rows = docs.select("doc_id", "text").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), held_out, "text"
    ).mapInArrow(run, schema)
    rare = counts.where("word IS NOT NULL").select("word", "n")
    n = F.coalesce("n", F.lit(0))
    sums = rows.join(rare, "word", "left").groupBy("row").agg(
        *[F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "known", "counted", "shape")],
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(n + 1)).alias("more_counted"),
    )
    counted = F.col("counted") + F.col("more_counted")
    base = float(np.log10(model.train_tokens + model.train_words + 1))
    return sums.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(base)).alias("base_score"),
        (counted + F.col("shape")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of those outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    training = docs.where(F.coalesce(fold(F.col("doc_id"), FOLDS) != HELD_OUT, F.lit(True)))
    counts = corpus_counts(training)
    return score(docs, train(training, counts), counts)
