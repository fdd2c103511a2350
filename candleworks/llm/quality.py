"""Document quality by attention-based multiple-instance learning.

Labels judge whole documents, although often only some passages are bad.  A
document is therefore a bag of passages: every passage of the whole text is
encoded, a gated attention weighs the passages against each other, and the
weighted mean of the encodings is scored.  Encoder, attention and score are
learned together from the labels of documents alone.

A passage is described by how it is written (letter case, digits, kinds of
punctuation and their sequence, repeated words), in whatever language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.texts import chunks, fold, read_table

PASSAGE_WORDS = 64
SAMPLE_DOCUMENTS = 6000
#: Text of the documents used in fitting, all together; each takes part with all its passages or not at all.
SAMPLE_BYTES = 64 << 20
HELD_OUT_FOLDS = 5
ACCEPT_SCORE = 0.3
REPEAT_GAPS = (1, 2, 3, 4)

SCORES = "doc_id long, held_out boolean, score double, predicted int"


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 8, dtype=np.int32)  # other punctuation
    kinds[[9, 11, 12, 13, 32]] = 0
    kinds[10] = 1
    kinds[ord("a") : ord("z") + 1] = 2
    kinds[ord("A") : ord("Z") + 1] = 3
    kinds[ord("0") : ord("9") + 1] = 4
    kinds[[ord(c) for c in ".,;:"]] = 5
    kinds[[ord(c) for c in "!?"]] = 6
    kinds[ord("|")] = 7
    kinds[128:] = 9
    return kinds


KINDS = _byte_kinds()
PAIRS = 100
FEATURES = PAIRS + len(REPEAT_GAPS)


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text.

    A text without words is one passage without features.
    """
    column = pc.ascii_ltrim_whitespace(pc.fill_null(column, ""))
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = ends - np.diff(ends, prepend=0)
    data = np.frombuffer("".join(column.to_pylist()).encode(), dtype=np.uint8)
    kind = KINDS[data]
    before = np.empty_like(kind)
    before[1:] = kind[:-1]
    before[starts[starts < len(data)]] = 1  # a text begins like a line
    first_byte = np.flatnonzero((kind > 1) & (before < 2))
    word_text = np.searchsorted(ends, first_byte, side="right")
    words = np.bincount(word_text, minlength=len(column))
    first_word = np.cumsum(words) - words
    counts = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.cumsum(counts) - counts
    total = int(counts.sum())
    word_passage = first[word_text] + (np.arange(len(first_byte)) - first_word[word_text]) // PASSAGE_WORDS
    out = np.zeros((total, FEATURES), dtype=np.float32)
    if not len(first_byte):
        return out, first
    spans = np.diff(first_byte, append=len(data))
    place = np.repeat(word_passage.astype(np.int32), spans)
    out[:, :PAIRS] = np.bincount(place * PAIRS + before * 10 + kind, minlength=total * PAIRS).reshape(total, PAIRS)
    out[:, :PAIRS] /= np.maximum(out[:, :PAIRS].sum(1, keepdims=True), 1)
    within = np.arange(len(data), dtype=np.int32) - np.repeat(first_byte.astype(np.int32), spans)
    odd = (within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    word = np.add.reduceat(np.where(kind > 1, data * odd, np.uint64(0)), first_byte)
    in_passage = np.maximum(np.bincount(word_passage, minlength=total), 1)
    for k, gap in enumerate(REPEAT_GAPS):
        same = (word[gap:] == word[:-gap]) & (word_passage[gap:] == word_passage[:-gap])
        out[:, PAIRS + k] = np.bincount(word_passage[gap:], same, minlength=total) / in_passage
    return np.sqrt(out), first


@dataclass
class BagModel:
    """Passage encoder, gated attention and document score."""

    parts: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fresh(size: int = 24, attention: int = 12, seed: int = 7) -> BagModel:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        return BagModel(
            {
                "encode": normal(FEATURES, size) * 3,
                "encode0": np.zeros(size, np.float32),
                "look": normal(size, attention),
                "gate": normal(size, attention),
                "weigh": normal(attention),
                "score": normal(size),
                "score0": np.zeros(1, np.float32),
            }
        )

    def run(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        bag = np.repeat(np.arange(len(first)), np.diff(first, append=len(x)))
        code = np.tanh(x @ p["encode"] + p["encode0"])
        look = np.tanh(code @ p["look"])
        gate = 1 / (1 + np.exp(-(code @ p["gate"])))
        energy = (look * gate) @ p["weigh"]
        energy = np.exp(energy - np.maximum.reduceat(energy, first)[bag])
        share = energy / np.add.reduceat(energy, first)[bag]
        whole = np.add.reduceat(share[:, None] * code, first)
        chance = 1 / (1 + np.exp(-np.clip(whole @ p["score"] + p["score0"], -30, 30)))
        return dict(bag=bag, code=code, look=look, gate=gate, share=share, whole=whole, chance=chance)

    def slopes(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        p, r = self.parts, self.run(x, first)
        error = (r["chance"] - label) / len(label)
        to_whole = (error[:, None] * p["score"])[r["bag"]]
        pull = (to_whole * r["code"]).sum(1)
        mean = np.add.reduceat(r["share"] * pull, first)[r["bag"]]
        to_energy = (r["share"] * (pull - mean))[:, None]
        to_look = to_energy * p["weigh"] * r["gate"] * (1 - r["look"] ** 2)
        to_gate = to_energy * p["weigh"] * r["look"] * r["gate"] * (1 - r["gate"])
        to_code = r["share"][:, None] * to_whole + to_look @ p["look"].T + to_gate @ p["gate"].T
        to_code *= 1 - r["code"] ** 2
        return {
            "encode": x.T @ to_code,
            "encode0": to_code.sum(0),
            "look": r["code"].T @ to_look,
            "gate": r["code"].T @ to_gate,
            "weigh": (to_energy * r["look"] * r["gate"]).sum(0),
            "score": r["whole"].T @ error,
            "score0": error.sum(keepdims=True),
        }


def fit_bags(x: np.ndarray, first: np.ndarray, label: np.ndarray, epochs: int = 30, batch: int = 128) -> BagModel:
    """Adam over random batches of documents; the rate falls to zero."""
    model, rng = BagModel.fresh(), np.random.default_rng(11)
    if not len(label):
        return model
    ends = np.append(first[1:], len(x))
    mean = {k: np.zeros_like(v) for k, v in model.parts.items()}
    square = {k: np.zeros_like(v) for k, v in model.parts.items()}
    steps, step = epochs * -(-len(label) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            bags = order[at : at + batch]
            sizes = ends[bags] - first[bags]
            begin = np.cumsum(sizes) - sizes
            rows = np.repeat(first[bags] - begin, sizes) + np.arange(sizes.sum())
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for k, slope in model.slopes(x[rows], begin, label[bags]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                move = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                model.parts[k] = (model.parts[k] - rate * (move + 1e-3 * model.parts[k])).astype(np.float32)
    return model


def training_sample(docs: DataFrame, labels: DataFrame, documents: int, size: int) -> DataFrame:
    """(_id, _quality) of labelled documents outside the held-out fold, by the order of a hash.

    There are at most ``documents``, and together they have at most ``size``
    bytes of text; one that would exceed this is passed over.
    """
    picked = (
        labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality"))
        .where(F.col("_id").isNotNull() & F.col("_quality").isNotNull() & (fold(F.col("_id"), HELD_OUT_FOLDS) != 0))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(documents)
    )
    sizes = docs.select(F.col("doc_id").alias("_id"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("_size"))
    sizes = sizes.join(F.broadcast(picked), "_id").groupBy("_id", "_quality").agg(F.sum("_size").alias("_size"))
    held, total = [], 0
    for row in sizes.orderBy(F.xxhash64("_id"), "_id", "_quality").collect():
        if total + row["_size"] <= size:
            held.append((row["_id"], row["_quality"]))
            total += row["_size"]
    return docs.sparkSession.createDataFrame(held, picked.schema)


def training_bags(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The features of all passages of the documents in ``sample``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labelled = batch.column("_quality").to_pylist()
            for start, stop in chunks(batch.column("_text")):
                x, first = passages(batch.column("_text").slice(start, stop - start))
                rows = [part.astype(np.float16).tobytes() for part in np.split(x, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labelled[start:stop], pa.int32()), pa.array(rows, pa.binary())], ["quality", "passages"]
                )

    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    return texts.join(F.broadcast(sample), "_id").select("_text", "_quality").mapInArrow(
        encode, "quality int, passages binary"
    )


def fit(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS, size: int = SAMPLE_BYTES) -> BagModel:
    """Fit on at most ``documents`` labelled documents of at most ``size`` bytes; without any, the model is untrained."""
    sample = training_bags(docs, training_sample(docs, labels, documents, size)).toArrow()
    bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in sample["passages"].to_pylist()]
    if not bags:
        return BagModel.fresh()
    sizes = np.array([len(b) for b in bags])
    label = np.asarray(sample["quality"].to_numpy(), dtype=np.float32)
    return fit_bags(np.concatenate(bags).astype(np.float32), np.cumsum(sizes) - sizes, label)


def _chances(column: pa.Array, model: BagModel) -> np.ndarray:
    out = np.zeros(len(column))
    for start, stop in chunks(column):
        out[start:stop] = model.run(*passages(column.slice(start, stop - start)))["chance"]
    return out


def score(docs: DataFrame, model: BagModel, accept: float = ACCEPT_SCORE) -> DataFrame:
    """The chance that each document is good, one row per row of ``docs``.

    Only the text is an input of the score; a null or empty text is scored
    as one empty passage.  ``held_out`` marks documents whose labels take no
    part in fitting.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = _chances(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(chance), pa.array((chance >= accept).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    held_out = (fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out")
    return docs.select(F.col("doc_id").cast("long"), held_out, "text").mapInArrow(run, SCORES)


def keep_good(docs: DataFrame, model: BagModel, accept: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that score ``accept`` or more.

    Null and empty texts are scored as one empty passage, and go or stay together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_chances(batch.column("text"), model) >= accept))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, fit(docs, read_table(spark, tables_dir, "labels")))
