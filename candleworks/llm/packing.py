"""Packs tokenized documents into as few training sequences as possible.

Documents are cut into pieces of at most one sequence, and the pieces are
grouped by a grouping genetic algorithm.  Its genes are whole sequences:
crossover injects well-filled sequences of one solution into another, removes
the sequences that now hold a piece twice, and puts the displaced pieces back
by best fit.

Pieces are dealt into blocks of bounded size.  Several islands work on each
block; after every epoch an island passes its best solution on to the next.
Only lengths and sequence numbers travel, never text or tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candleworks.llm.texts import as_list, chunks, read_table, split_words, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 12
#: Words whose ids a worker remembers between batches.
REMEMBERED_WORDS = 400_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
TRAILING = ".,!?;:%&$#*|"


class WordIds:
    """Token ids of single words; a worker keeps those it has seen while memory allows."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, dtype="<u4")
        self.sizes = np.zeros(0, dtype=np.int64)

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids known, and where those of each word begin and how many they are."""
        if len(self.slots) > REMEMBERED_WORDS:
            self._forget()
        known = self.slots
        new = [w for w in words if w not in known]
        if new:
            plain = pc.match_substring_regex(pa.array(new, pa.string()), r"^[\p{Ll}À-ÖØ-Þ]+$").to_numpy(zero_copy_only=False)
            joined = [w for w, one in zip(new, plain, strict=True) if one]
            apart = [w for w, one in zip(new, plain, strict=True) if not one]
            known.update(zip(joined + apart, range(len(known), len(known) + len(new)), strict=True))
            self._add(joined, apart)
        slot = np.fromiter((known[w] for w in words), dtype=np.int64, count=len(words))
        begins = np.cumsum(self.sizes) - self.sizes
        return self.ids, begins[slot], self.sizes[slot]

    def _add(self, joined: list[str], apart: list[str]) -> None:
        """Tokenize new words; those that stay one pre-token each go in by the hundred."""
        encode = lambda texts: [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lines = encode([" ".join(joined[at : at + 200]) for at in range(0, len(joined), 200)])
        ids = np.fromiter(chain.from_iterable(lines), dtype="<u4")
        sizes = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        singles = encode(apart)
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(singles), dtype="<u4")])
        self.sizes = np.concatenate([self.sizes, sizes, np.array([len(c) for c in singles], dtype=np.int64)])


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_ids(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text begins.

    White space separates words for the tokenizer, and a run of trailing
    punctuation after a letter is a word of its own.  So each distinct word
    is tokenized once and its ids are copied to all its places.
    """
    found = split_words(column, lower=False)
    words = found.words
    # A-Z can be lowered before the tokenizer does, except before combining marks, which it joins first.
    low = pc.if_else(pc.match_substring_regex(words, r"\p{M}"), words, pc.ascii_lower(words))
    split = pc.extract_regex(low, rf"[a-z0-9](?P<tail>[{TRAILING}]+)$")  # null where nothing trails
    core = pc.if_else(split.is_valid(), pc.utf8_rtrim(low, characters=TRAILING), low)
    tail = pc.fill_null(pc.struct_field(split, "tail"), "")
    parts = pa.concat_arrays([core, tail]).dictionary_encode()
    flat, at, sizes = _word_ids(path).look_up(as_list(parts.dictionary))
    part = parts.indices.to_numpy(zero_copy_only=False).reshape(2, -1)
    used = part[:, found.code].T.ravel()  # core, tail, core, tail, ...
    size = sizes[used]
    ends = np.cumsum(size)
    ids = flat[np.repeat(at[used] - (ends - size), size) + np.arange(int(size.sum()))]
    per_text = np.bincount(found.text, size.reshape(-1, 2).sum(1), minlength=len(column)).astype(np.int64)
    return ids, np.concatenate([[0], np.cumsum(per_text)])


def pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents: ids of the text, then the end id, cut at every ``sequence_tokens``.

    A null text counts as empty and gives a piece with the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, last in chunks(batch.column("text")):
                ids, begin = token_ids(batch.column("text").slice(first, last - first), tokenizer_path)
                rows = []
                for k, doc_id in enumerate(doc_ids[first:last]):
                    own = np.append(ids[begin[k] : begin[k + 1]], np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), sequence_tokens)):
                        part = own[start : start + sequence_tokens]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                columns[0], columns[1] = columns[0].cast(pa.int64()), columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class _Room:
    """Open sequences by the room they have left, for best-fit placement."""

    def __init__(self, capacity: int, left: dict[int, int]):
        self.capacity, self.left, self.mask = capacity, left, 0
        self.by_room: dict[int, list[int]] = {}
        for sequence, room in left.items():
            self._add(sequence, room)

    def _add(self, sequence: int, room: int) -> None:
        self.left[sequence] = room
        self.by_room.setdefault(room, []).append(sequence)
        self.mask |= 1 << room

    def place(self, length: int, fresh: int) -> int:
        """The fullest sequence that takes ``length`` more; ``fresh`` if none does."""
        fitting = self.mask >> length
        if not fitting:
            self._add(fresh, self.capacity - length)
            return fresh
        room = length + (fitting & -fitting).bit_length() - 1
        group = self.by_room[room]
        sequence = group.pop()
        if not group:
            self.mask &= ~(1 << room)
        self._add(sequence, room - length)
        return sequence


def best_fit(lengths: np.ndarray, order: np.ndarray, capacity: int, fixed: np.ndarray | None = None) -> np.ndarray:
    """Put the pieces of ``order`` where the least room stays, beside those ``fixed`` (else -1)."""
    placed = np.full(len(lengths), -1) if fixed is None else fixed.copy()
    used = placed >= 0
    sequences = int(placed.max(initial=-1)) + 1
    filled = np.bincount(placed[used], lengths[used], minlength=sequences)
    room = _Room(capacity, {k: int(capacity - f) for k, f in enumerate(filled) if f})
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        placed[i] = at = room.place(length, sequences)
        sequences += at == sequences
    return np.unique(placed, return_inverse=True)[1]


def crossover(lengths: np.ndarray, into: np.ndarray, of: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled sequences of ``of`` whole; best-fit what they displace."""
    filled = np.bincount(of, lengths)
    good = np.flatnonzero(filled >= np.quantile(filled, 0.5))
    injected = rng.choice(good, max(1, len(good) // 4), replace=False)
    moved = np.isin(of, injected)
    broken = np.isin(into, into[moved])
    child = np.where(broken, -1, into)
    child[moved] = int(into.max()) + 1 + of[moved]
    slack = np.flatnonzero(np.bincount(into, lengths) < capacity)
    loose = rng.choice(slack, min(len(slack), 1 + len(slack) // 8), replace=False) if len(slack) else slack
    child[~moved & np.isin(into, loose)] = -1  # poorly filled sequences dissolve too
    child = np.where(child >= 0, np.unique(child, return_inverse=True)[1], -1)
    displaced = np.flatnonzero(child < 0)
    return best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], capacity, child)


def fitness(lengths: np.ndarray, solution: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences first; among equals, those filled less evenly, which leaves larger gaps."""
    filled = np.bincount(solution, lengths)
    return -len(filled), float(((filled / capacity) ** 2).mean())


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, rng: np.random.Generator) -> np.ndarray:
    """The best solution after some generations, or as soon as no better one can exist."""
    least = -(-int(lengths.sum()) // capacity)
    rank = lambda s: fitness(lengths, s, capacity)
    while len(population) < POPULATION and max(-rank(s)[0] for s in population) > least:
        population.append(best_fit(lengths, rng.permutation(len(lengths)), capacity))
    for _ in range(GENERATIONS):
        population.sort(key=rank, reverse=True)
        if -rank(population[0])[0] <= least:
            break
        a, b = rng.integers(0, len(population), 2)
        population[-1] = crossover(lengths, population[min(a, b)], population[max(a, b)], capacity, rng)
    return max(population, key=rank)


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for block, island, lengths, *elites in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lengths = np.array(lengths, dtype=np.int64)
                rng = np.random.default_rng([block, island, epoch])
                population = [np.array(e) for e in elites if e]
                if not population:
                    population = [best_fit(lengths, np.argsort(-lengths, kind="stable"), capacity)]
                best.append(evolve(lengths, population, capacity, rng))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("island"), batch.column("lengths"), pa.array([b.tolist() for b in best], pa.list_(pa.int32()))],
                ["block", "island", "lengths", "best"],
            )

    return run


def _places(capacity: int):
    """The best solution of each block's islands, with each piece's offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, offsets = [], []
            for lengths, elites in zip(batch.column("lengths").to_pylist(), batch.column("elites").to_pylist(), strict=True):
                lengths = np.array(lengths, dtype=np.int64)
                best = max((np.array(e) for e in elites), key=lambda s: fitness(lengths, s, capacity))
                order = np.argsort(best, kind="stable")
                ends = np.cumsum(lengths[order])
                starts = ends - lengths[order]
                begins = np.flatnonzero(np.diff(best[order], prepend=-1))
                offset = np.empty(len(best), dtype=np.int64)
                offset[order] = starts - np.repeat(starts[begins], np.diff(begins, append=len(best)))
                sequences.append(best.tolist())
                offsets.append(offset.tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), pa.array(sequences, pa.list_(pa.int32())), pa.array(offsets, pa.list_(pa.int64()))],
                ["block", "sequences", "offsets"],
            )

    return run


def pack(parts: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Give every piece a sequence and an offset in it, gapless from 0.

    ``parts`` has the columns of ``pieces``.  Pieces as long as a sequence
    stand alone; the others are dealt by a hash into blocks of about
    ``block_pieces``.  Rows that repeat an id are packed one by one.
    """
    parts = stored(parts)
    full = parts.where(F.col("length") >= sequence_tokens)
    loose = parts.where(F.col("length") < sequence_tokens)
    blocks = max(1, -(-loose.count() // block_pieces))
    item = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    dealt = stored(
        loose.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)).cast("int").alias("block"))
        .agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
    )
    state = dealt.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
    )
    result = "block int, island int, lengths array<long>, best array<int>"
    for epoch in range(EPOCHS):
        if epoch:
            guests = state.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best").alias("guest"))
            state = state.join(guests, ["block", "island"])
        state = stored(state.repartition(blocks * ISLANDS, "block", "island").mapInArrow(_epoch(sequence_tokens, epoch), result))
    elites = state.groupBy("block").agg(F.first("lengths").alias("lengths"), F.collect_list("best").alias("elites"))
    placed = elites.mapInArrow(_places(sequence_tokens), "block int, sequences array<int>, offsets array<long>")
    rows = dealt.join(placed, "block").select(
        "block", F.explode(F.arrays_zip("items", "sequences", "offsets")).alias("p")
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return rows.select(
        *[F.col(f"p.items.{c}").alias(c) for c in columns],
        (F.col("block").cast("long") * F.lit(1 << 20) + F.col("p.sequences")).alias("sequence_id"),
        F.col("p.offsets").alias("offset"),
    ).unionByName(
        full.select(
            *columns,
            (-F.monotonically_increasing_id() - 1).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    )


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_texts(docs: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack ``docs``; see ``pieces`` and ``pack``."""
    return pack(pieces(docs, tokenizer_path or vocabulary_path(), sequence_tokens), sequence_tokens)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 4096 tokens."""
    return pack_texts(read_table(spark, tables_dir, "documents"))
