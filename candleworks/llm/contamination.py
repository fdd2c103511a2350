"""Passages of benchmark items inside documents, found with a suffix automaton.

The automaton accepts every factor of the items' words.  A document's words
are streamed through it; at each word the automaton knows the longest passage
ending there that some item has too.  From the length limit on, the passage
counts as copied.  Items shorter than the limit count when they occur whole.

The items are cut into blocks, one automaton each, so that memory does not grow
with the benchmark.  Every document is read against every block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.texts import read_table, stored

WINDOW = 10
#: Bytes of item text in one automaton: about 170,000 words, 60 MB in each Python worker.
BLOCK_BYTES = 1 << 20
#: Documents whose copied share of words is larger are dropped whole.
MAX_SHARE = 0.5

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_PLAIN = bytes(c if c >= 0x80 or c in _LETTERS else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def split(text: bytes | None) -> list[bytes]:
    """Lower-cased words: letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_PLAIN).split()


class Automaton:
    """A suffix automaton of several word sequences, with the items behind each passage."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.codes: dict[bytes, int] = {}
        coded = [(item, [self.codes.setdefault(w, len(self.codes)) for w in words]) for item, words in items if words]
        self.step: dict[tuple[int, int], int] = {}
        self.link, self.length = [-1], [0]
        self.out: list[list[int]] = [[]]
        pairs = set()
        for _, words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)
            pairs.update(zip(words, words[1:]))
        self.out = []
        self.least = min([min(len(words), window) for _, words in coded], default=window)
        self.pairs = np.array(sorted(a * len(self.codes) + b for a, b in pairs), dtype=np.int64)
        self._name_passages(coded)

    def _new(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.out.append([])
        return len(self.link) - 1

    def _join(self, state: int, word: int, target: int) -> None:
        if (state, word) not in self.step:
            self.out[state].append(word)
        self.step[state, word] = target

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of the passages of ``target`` that are no longer than ``state`` and ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new(self.length[state] + 1, self.link[target])
        for w in self.out[target]:
            self._join(part, w, self.step[target, w])
        self.link[target] = part
        while state >= 0 and self.step.get((state, word)) == target:
            self.step[state, word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: int) -> int:
        if (target := self.step.get((state, word))) is not None:
            return self._split(state, word, target)
        new = self._new(self.length[state] + 1, 0)
        while state >= 0 and (state, word) not in self.step:
            self._join(state, word, new)
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.step[state, word])
        return new

    def _name_passages(self, coded: list[tuple[object, list[int]]]) -> None:
        """Note which items have each passage of ``window`` words, and where short items end."""
        #: The state of the last ``window`` words of a state's passages.
        self.passage = [0] * len(self.link)
        #: The nearest state, itself included, on the way to ever shorter passages that is a short item.
        self.short = [0] * len(self.link)
        self.items: dict[int, set] = {}
        for item, words in coded:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.step[state, word]
                if n >= self.window:
                    at = state
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    self.items.setdefault(at, set()).add(item)
            if len(words) < self.window:
                self.items.setdefault(state, set()).add(item)
                self.short[state] = state
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.link[state]
            self.short[state] = self.short[state] or self.short[above]
            if self.length[state] >= self.window:
                self.passage[state] = self.passage[above] if self.length[above] >= self.window else state

    def _stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches where all neighbouring words are neighbours in some item too."""
        known = codes >= 0
        if not known.any():
            return
        goes_on = known[:-1] & known[1:]
        at = np.flatnonzero(goes_on)
        keys = codes[at] * np.int64(len(self.codes)) + codes[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, keys), max(len(self.pairs) - 1, 0))
        goes_on[at] = self.pairs[place] == keys if len(self.pairs) else False
        first = np.flatnonzero(known & ~np.append(False, goes_on))
        last = np.flatnonzero(known & ~np.append(goes_on, False)) + 1
        long = last - first >= self.least
        yield from zip(first[long].tolist(), last[long].tolist())

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The copied stretches (first word, word after the last), apart and in order, and their items."""
        spans: list[tuple[int, int]] = []
        states: set[int] = set()
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        step, link, length, window = self.step, self.link, self.length, self.window
        for first, last in self._stretches(codes):
            state = matched = 0
            for at, word in enumerate(codes[first:last].tolist(), first + 1):
                while state and (state, word) not in step:
                    state = link[state]
                    matched = length[state]
                state = step[state, word]
                matched += 1
                hit = 0
                if matched >= window:
                    hit = matched
                    states.add(self.passage[state])
                short = self.short[state]
                if short == state and matched < length[state]:
                    short = self.short[link[state]]
                while short:
                    hit = max(hit, length[short])
                    states.add(short)
                    short = self.short[link[short]]
                if hit:
                    start = at - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, set().union(*(self.items[s] for s in states))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def copied_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, text, n_words, spans, items) of every row of ``docs``.

    ``spans`` are the stretches of words (start, length) that lie in a passage
    of ``window`` words of an item, or in a whole item that is shorter; words
    are numbered from 0.  ``items`` are the ids of the items concerned, each
    once.  Null texts and texts without words have neither; items without an id
    or without words match nothing.
    """
    item_type = items.schema["item_id"].dataType
    schema = (
        "doc_id long, text binary, n_words long, spans array<struct<start: long, length: long>>, "
        f"items array<{item_type.simpleString()}>"
    )
    usable = items.where("item_id is not null and text is not null").select(
        "item_id", F.col("text").cast("binary").alias("text")
    )
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    usable = usable.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("binary").alias("text"),
        F.expr("0L").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, length: long>>)").alias("spans"),
        F.expr(f"cast(array() as array<{item_type.simpleString()}>)").alias("items"),
    )
    for block in range(blocks):
        if block:
            rows = stored(rows)
        held = [(r["item_id"], bytes(r["text"])) for r in usable.where(F.col("block") == block).collect()]
        rows = rows.mapInArrow(_reader(held, window), schema)
    return rows


def _reader(held: list[tuple[object, bytes]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([(item, split(text)) for item, text in held], window)
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old, before in zip(batch["text"], batch["spans"], batch["items"]):
                words = split(text.as_py())
                found, names = automaton.matches(words)
                if len(old):
                    found = _merged(found + [(s["start"], s["start"] + s["length"]) for s in old.as_py()])
                if len(before):
                    names |= set(before.as_py())
                counts.append(len(words))
                spans.append([{"start": a, "length": b - a} for a, b in found])
                items.append(list(names))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text"],
                    pa.array(counts, pa.int64()),
                    pa.array(spans, batch.schema.field("spans").type),
                    pa.array(items, batch.schema.field("items").type),
                ],
                names=["doc_id", "text", "n_words", "spans", "items"],
            )

    return run


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of each (start, length) and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, length in spans:
        kept.append(text[at : words[start][0]])
        at = words[start + length - 1][1]
    return b"".join(kept) + text[at:]


def decontaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = MAX_SHARE
) -> DataFrame:
    """(doc_id, text) with all copied passages cut out.

    Documents of which more than ``max_share`` of the words are copied are
    dropped.  All others stay, null and empty texts too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_words(t.as_py(), [(s["start"], s["length"]) for s in spans.as_py()]) if len(spans) else t.as_py()
                for t, spans in zip(batch["text"], batch["spans"])
            ]
            column = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column], ["doc_id", "text"])

    found = copied_passages(docs, items, window)
    copied = F.aggregate("spans", F.expr("0L"), lambda n, s: n + s["length"])
    kept = found.where(copied <= F.lit(max_share) * F.col("n_words"))
    return kept.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, text string")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of benchmark items, and of which."""
    found = copied_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = F.aggregate("spans", F.expr("0L"), lambda n, s: n + s["length"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
