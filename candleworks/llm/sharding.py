"""Places documents on storage shards by a hierarchical weighted hash tree.

Shards hang in racks, racks in regions.  A document descends the tree: on each
level every branch draws an exponential variate from a hash of the document's
id and the branch's name, divided by the branch's weight, and the smallest
draw wins.  A branch therefore gets a share in proportion to its weight, and a
changed weight only moves documents into or out of that branch.  A shard added
in a region of its own takes documents only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.texts import read_table, stored

SHARDS = 16
RACK_SHARDS = 4
REGION_RACKS = 2
#: Rows numbered together within a shard.
RUN_ROWS = 50_000


@dataclass(frozen=True)
class Shard:
    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Equal shards, filling one rack after the other and one region after the other.

    From one count to the next, the added shard takes documents only into
    itself where it opens a region.  In a region that has shards, the region
    gains weight, and part of what it gains goes to its older shards.
    """
    return [
        Shard(n, n // (RACK_SHARDS * REGION_RACKS), n // RACK_SHARDS % REGION_RACKS) for n in range(shards)
    ]


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The branch with the smallest weighted draw."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = []
    for branch, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{branch}")), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(branch).alias("branch")))
    return F.array_min(F.array(*draws))["branch"]


def _descend(key: Column, path: str, shards: list[Shard], levels: list[str]) -> Column:
    if not levels:
        return _winner(key, path, {s.number: s.weight for s in shards})
    branches: dict[int, list[Shard]] = {}
    for shard in shards:
        branches.setdefault(getattr(shard, levels[0]), []).append(shard)
    chosen = _winner(key, path, {b: sum(s.weight for s in own) for b, own in branches.items()})
    below = [(b, _descend(key, f"{path}/{b}", own, levels[1:])) for b, own in branches.items()]
    return reduce(lambda rest, one: F.when(chosen == one[0], one[1]).otherwise(rest), below[1:], below[0][1])


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard for a key; shards without weight take none.  A null key is a key like any other."""
    usable = [s for s in tree if s.weight > 0]
    if not usable:
        raise ValueError("no shard has a positive weight")
    return _descend(F.coalesce(key.cast("string"), F.lit("")), "", usable, ["region", "rack"]).cast("int")


def place(docs: DataFrame, tree: list[Shard], grown: list[Shard], run_rows: int = RUN_ROWS) -> DataFrame:
    """The shard of every document, its slot there, and its shard in a ``grown`` tree.

    ``size`` is the text's length in UTF-8 plus one; a null text counts as
    empty.  Slots count from 0 in each shard without gaps, in the order of
    bounded runs of rows, so that no task numbers a whole shard.  One row
    comes out for every row of ``docs``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id")
    rows = stored(
        docs.select("doc_id", "text").select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            shard_of(key, tree).alias("shard"),
            shard_of(key, grown).alias("grown_shard"),
        )
    )
    runs = max(1, -(-rows.count() // (run_rows * len(tree))))
    rows = rows.withColumn("_run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_run", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("_within", within).join(begins, ["shard", "_run"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("_begin") + F.col("_within") - 1).cast("long").alias("slot"), "grown_shard",
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 16 shards, and where each would be with one shard more."""
    return place(read_table(spark, tables_dir, "documents"), even_tree(SHARDS), even_tree(SHARDS + 1))
