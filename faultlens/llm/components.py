"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.storage import stored


def merge_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input.

    A merge join at every size: Spark would otherwise collect the one that looks small in the
    driver, which runs out of memory, and send it to all tasks.
    """
    return left.join(right.hint("merge"), on, how)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the greater neighbours of every node to the least node around it."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return merge_join(around.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = F.when(F.col("b") != F.col("least"), F.col("b")).otherwise(F.col("a"))
    return merge_join(down, least, "a").select(moved.alias("a"), F.col("least").alias("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node, or the least node of its component."""
    ends = links.select(F.inline(F.array(*(F.struct(F.col(end).alias("node"), F.lit(down).alias("down")) for end, down in (("a", 1), ("b", 0))))))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least")).where("down > 1 OR (down = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` has two columns ``a`` and ``b`` of the same orderable type.  The two star
    steps alternate until only stars are left; each keeps the components as they are and works
    on single links, so a node with very many neighbours is no group in memory.  The
    number of steps grows with the logarithm of the largest component.
    """
    links = links.where("a != b").select("a", "b")
    while True:
        links = stored(_small_star(stored(_large_star(links), "large-stars")), "components")
        if _are_stars(links):
            break
    placed = links.select(F.inline(F.array(*(F.struct(F.col(end).alias("node"), F.col("b").alias("component")) for end in ("a", "b")))))
    return placed.groupBy("node").agg(F.min("component").alias("component"))
