"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.texts import join_spread, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, root).

    ``links`` has the columns (a, b), in either direction and with repeats.
    Each pass points the larger neighbours of every node, then the smaller
    ones, to its smallest neighbour, until every component is a star.  Chains
    shorten by half in each pass.  The links of a node are dealt over several
    tasks, each of which gets the node's smallest neighbour, so a node with
    very many links is not gathered in one place.
    """
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = join_spread(both.where("b > a"), low, "a", "b").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = join_spread(larger, low, "a", "b")
        now = stored(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smaller.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
        )
        if (new := _mark(now)) == mark:
            break
        mark = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _mark(links: DataFrame) -> tuple:
    """Changes whenever the links do."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]

