"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.store import join_on_key, stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for each id in the links ``a, b``; the component is its least id.

    In each round every node joins its least neighbour, chains of such steps are
    shortened, and the links between what is left go to the next round.
    """
    links = stored(links.select("a", "b").where("a != b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("up")))
        above = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
        for _ in range(2):
            parent = join_on_key(parent, above, "up").select("a", F.col("top").alias("up"))
        parent = stored(parent)
        if labels is None:
            labels = parent.select(F.col("a").alias("id"), F.col("up").alias("component"))
        else:
            moved = parent.select(F.col("a").alias("component"), "up")
            labels = join_on_key(labels, moved, "component", "left").select("id", F.coalesce("up", "component").alias("component"))
        labels = stored(labels)
        renamed = parent.select(F.col("a").alias("b"), F.col("up").alias("new_b"))
        links = join_on_key(join_on_key(links, parent, "a"), renamed, "b").select(F.col("up").alias("a"), F.col("new_b").alias("b"))
        links = stored(links.where("a != b").distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if labels is None else labels
