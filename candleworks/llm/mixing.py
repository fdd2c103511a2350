"""Mixes document sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come) and normalised to its weight.  The
exponent is found by bisection: the flattest mix in which no source has to be
repeated more than a limit allows, or the mix with a wanted entropy.

Weights become documents as follows.  The budget is the number of tokens at
which the source with the most to spare is read exactly once, so no document
is left out.  Every source gets its weight of the budget: whole passes over
its documents, then part of one more.  For the part, the source's blocks of
documents are put in a random but repeatable order and read until the budget
is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.texts import read_table, stored

MOST_REPEATS = 2.0
BLOCK_DOCUMENTS = 1000
#: Exponents tried in one pass, which halves the interval this many times, and passes.
HALVINGS = 5
PASSES = 6
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def token_count(text: Column) -> Column:
    """Words between white space; a text without words still costs one token for its end."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")) + 1


def _exponent(sources: DataFrame, enough: Column) -> float:
    """The smallest exponent for which ``enough`` holds, by bisection.

    ``enough`` is an aggregate over the sources of (tokens, exponent, share)
    that stays true once it is.  Each pass looks at all the exponents that
    ``HALVINGS`` steps of a bisection could reach.
    """
    low, high, steps = 0.0, 1.0, 1 << HALVINGS
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    for _ in range(PASSES):
        width = (high - low) / steps
        tried = sources.select(
            "tokens", F.explode(F.array(*[F.lit(low + k * width) for k in range(steps)])).alias("exponent")
        ).withColumn("share", F.pow(F.col("tokens") / F.lit(total), F.col("exponent")))
        good = tried.groupBy("exponent").agg(enough.alias("enough")).where("enough")
        least = good.agg(F.min("exponent")).first()[0]
        low, high = (high - width, high) if least is None else (max(low, least - width), least)
    return high


def repetition_limit(most_repeats: float) -> Column:
    """No source is read more than ``most_repeats`` times for one pass over the least read."""
    per_token = F.col("share") / F.col("tokens")
    return F.max(per_token) <= F.lit(most_repeats) * F.min(per_token)


def entropy_limit(nats: float) -> Column:
    """The entropy of the weights is at most ``nats``; it falls as the exponent grows."""
    total = F.sum("share")
    return F.log(total) - F.sum(F.col("share") * F.log("share")) / total <= F.lit(nats)


def source_weights(counted: DataFrame, enough: Column) -> DataFrame:
    """Per source: documents, tokens, weight, and the passes over it that the weight asks for.

    ``counted`` has the columns (source, tokens), a row per document.
    """
    sources = stored(
        counted.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens"))
    )
    exponent = _exponent(sources, enough)
    shares = sources.withColumn("share", F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    whole = shares.agg(F.sum("share").alias("all"), F.max(F.col("tokens") / F.col("share")).alias("per_share"))
    return shares.join(F.broadcast(whole)).select(  # one row
        "source", "documents", "tokens", (F.col("share") / F.col("all")).alias("weight"),
        F.greatest(F.lit(1.0), F.col("share") * F.col("per_share") / F.col("tokens")).alias("passes"),
    )


def mix(docs: DataFrame, enough: Column | None = None, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """How often each document is read: (row, doc_id, source, tokens, weight, copies).

    Every row of ``docs`` comes out once, with at least one copy; ``row``
    numbers the rows, repeated ids among them.  A null source is a source of
    its own.
    """
    counted = stored(
        docs.select("doc_id", "source", "text").select(
            F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
            F.col("source").cast("string"), token_count(F.col("text")).cast("long").alias("tokens"),
        )
    )
    weights = stored(source_weights(counted, repetition_limit(MOST_REPEATS) if enough is None else enough))
    blocks = F.ceil(F.col("documents") / F.lit(block_documents))
    plan = weights.select(
        F.col("source").alias("_source"), "weight", "passes", blocks.alias("_blocks"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("_part"),
    )
    rows = counted.join(plan, counted["source"].eqNullSafe(plan["_source"])).withColumn(
        "_block", F.pmod(F.xxhash64("row", F.lit("block")), F.col("_blocks"))
    )
    # The order of blocks, and of documents in a block, is a hash: a permutation that any run repeats.
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64("source", "_block"), "_block")
    begins = (
        rows.groupBy("source", "_block").agg(F.sum("tokens").alias("_tokens"))
        .select(
            F.col("source").alias("_source"), F.col("_block").alias("_of"),
            (F.sum("_tokens").over(shuffled) - F.col("_tokens")).alias("_begin"),
        )
    )
    rows = rows.drop("_source").join(
        begins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of"))
    )
    inside = Window.partitionBy("source", "_block").orderBy(F.xxhash64("row"), "row")
    end = F.col("_begin") + F.sum("tokens").over(inside)
    return rows.select(
        "row", "doc_id", "source", "tokens", "weight",
        (F.floor("passes") + (end <= F.col("_part")).cast("int")).cast("int").alias("copies"),
    )


def mixed(docs: DataFrame, enough: Column | None = None) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for; columns stay as they are.

    Rows that repeat an id are repeated alike; rows without an id stay single.
    """
    more = (
        mix(docs, enough).where("copies > 1").groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max("copies").alias("_copies"))
    )
    rows = docs.select(F.struct("*").alias("doc")).join(more, F.col("doc.doc_id") == F.col("_id"), "left")
    times = F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return rows.select("doc", F.explode(times).alias("_copy")).select("doc.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document so that small sources gain weight, none over twice."""
    return mix(read_table(spark, tables_dir, "documents"))
