"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint takes the majority of each bit over the hashes of all word
shingles, so texts that share most shingles differ in few bits.  To find all
pairs within a bit distance r, each fingerprint is hashed by 2^(r+1) - 1 bit
masks.  Every bit carries a non-zero vector of r + 1 bits, and mask t leaves
out the bits whose vector is orthogonal to t.  For any r differing bits some t
is orthogonal to all their vectors, so every pair within the distance agrees
under at least one mask: no pair is missed.

A mask leaves out about three bits in seven.  Where many fingerprints agree
under it, the group is masked again by the bits left out, with other vectors;
at the third level no more fingerprints can agree than those few bits allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.components import components
from candleworks.llm.texts import read_table, stored

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
BITS = 64
#: Fingerprints of one group that are compared with each other directly.
GROUP_LIMIT = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; zero if it has no words."""
    words = text.lower().split()  # of bytes: only ASCII letters and white space count
    if not words:
        return 0
    runs = [words[k:] for k in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, zip(*runs, strict=False))], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            bits = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return whole.mapInArrow(run, "doc_id long, bits long")


def _vector(bit: int, level: int, distance: int) -> int:
    """The non-zero vector of a bit; levels spread the bits in other ways."""
    kinds = (1 << (distance + 1)) - 1
    return (bit // kinds**level + (bit % kinds if level > 1 else 0)) % kinds + 1


def masks(level: int, distance: int = DISTANCE) -> list[int]:
    """The bits that each mask of a level keeps."""
    return [
        sum(1 << i for i in range(BITS) if bin(_vector(i, level, distance) & t).count("1") % 2)
        for t in range(1, 1 << (distance + 1))
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _masked(kept: Column, level: int, distance: int) -> Column:
    """One struct for each mask: the bits kept so far and their values."""
    table = [kept.bitwiseOR(F.lit(_signed(m))) for m in masks(level, distance)]
    return F.explode(F.array(*[F.struct(m.alias("kept"), F.col("bits").bitwiseAND(m).alias("key")) for m in table]))


def _close_in_group(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column("group"):
                bits = np.sort(np.asarray(group.values.to_numpy(zero_copy_only=False)))
                root = _smallest_reachable(bits, distance)
                linked = root != bits
                a.append(bits[linked])
                b.append(root[linked])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def _smallest_reachable(bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint of a small group, the least one reachable by close pairs."""
    unsigned = bits.view(np.uint64)
    left, right = [], []
    for at in range(0, len(bits), 256):
        near = np.bitwise_count(unsigned[at : at + 256, None] ^ unsigned[None, :]) <= distance
        x, y = np.nonzero(near)
        left.append(x + at)
        right.append(y)
    x, y = np.concatenate(left), np.concatenate(right)
    root = np.arange(len(bits))
    while True:
        new = root.copy()
        np.minimum.at(new, x, root[y])
        new = new[new]
        if (new == root).all():
            return bits[root]
        root = new


def close_links(prints: DataFrame, distance: int = DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits, directly or over others.

    ``prints`` has distinct ``bits``.  Groups of two are compared in the
    aggregate itself; larger ones give a spanning set of links, not all pairs.
    """
    found = None
    rows = prints.select("bits", F.lit(0).cast("long").alias("kept"))
    for level in range(3):
        masked = rows.select("bits", _masked(F.col("kept"), level, distance).alias("m")).select("bits", "m.*")
        if level:
            masked = masked.distinct()
        groups = masked.groupBy("kept", "key").agg(
            F.count(F.lit(1)).alias("size"), F.min("bits").alias("a"), F.max("bits").alias("b")
        )
        groups = stored(groups.where("size > 1"))
        pairs = groups.where((F.col("size") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        last = level == 2
        sizes = groups.where("size > 2").select("kept", "key", "size")
        if not sizes.isEmpty():
            members = stored(masked.join(sizes, ["kept", "key"]))
            small = members if last else members.where(F.col("size") <= group_limit)
            lists = small.groupBy("kept", "key").agg(F.collect_list("bits").alias("group"))
            pairs = pairs.select("a", "b").unionByName(
                lists.select("group").mapInArrow(_close_in_group(distance), "a long, b long")
            )
            rows = None if last else members.where(F.col("size") > group_limit).select("bits", "kept")
        else:
            rows = None
        pairs = pairs.select("a", "b")
        found = pairs if found is None else found.unionByName(pairs)
        if rows is None or rows.isEmpty():
            return found
    return found


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """(bits, component_id): for each fingerprint the smallest id that links reach."""
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = components(close_links(distinct.select("bits"), distance)).withColumnRenamed("node", "bits")
    rooted = distinct.join(groups, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.select("bits", "root").join(smallest, "root").select("bits", "component_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """Each document with its fingerprint and its group of near duplicates.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included.  Texts without words, null ones too, share the
    fingerprint zero.  One row comes out for every row of ``docs``; rows
    without an id keep a null id and may still carry a link.
    """
    prints = stored(fingerprints(docs, shingle_words))
    return prints.join(_groups(prints, distance), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near duplicates, and all rows that have none.

    A row is known by a hash of its id and text, and the smallest hash of a
    group stays, with all its columns.  So ids may repeat or be null, and of
    rows that are equal in both, one stays.
    """
    key = F.xxhash64("doc_id", "text")
    prints = stored(fingerprints(docs.select(key.alias("doc_id"), "text"), shingle_words))
    kept = _groups(prints, distance).select(F.col("component_id").alias("_key")).distinct()
    again = Window.partitionBy("_key", "doc_id").orderBy("_key")
    return (
        docs.withColumn("_key", key).join(kept, "_key", "left_semi")
        .withColumn("_copy", F.row_number().over(again)).where("_copy = 1").select(*docs.columns)
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
