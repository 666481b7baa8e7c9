"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import discard, written

# A node with more than one in HUB_SHARE of all link ends is a hub, so there are at most that many.
HUB_SHARE = 1000
PARTS = 64


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has the columns ``a`` and ``b``; a link with a null end is ignored. Each round
    points every node at the smallest node known in its surroundings, first for its larger
    neighbours and then for its smaller ones, until all components are stars. A node's
    minimum is an aggregate that is joined back to its links. Those of a hub are dealt into
    parts for that, so that no task gets them all. Each round is written to the shared
    folder, and the round before it is removed.
    """
    spark = links.sparkSession
    edges, path = written(_ordered(links), "links")
    before, state = None, _state(edges)
    while state != before:
        done = path
        edges, path = written(_to_smaller(_to_larger(edges, state[0]), state[0]), "links")
        discard(spark, done)
        before, state = state, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """The number of links and a sum of their hashes, which tell whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _with_least(edges: DataFrame, end: str, least: DataFrame, n_links: int) -> DataFrame:
    """Add to each link the ``least`` of the node at its ``end``.

    ``least`` has ``node``, ``least`` and ``degree``. The hubs among its nodes are few by
    definition, so their names are broadcast. Each hub's row goes to all parts.
    """
    is_hub = F.col("degree") > 2 * n_links / HUB_SHARE
    hubs = F.broadcast(least.where(is_hub).select(F.col("node").alias("hub")))
    dealt = edges.join(hubs, F.col(end) == F.col("hub"), "left").select(
        "a", "b", F.when(F.col("hub").isNotNull(), F.pmod(F.xxhash64("a", "b"), F.lit(PARTS)).cast("int"))
        .otherwise(0).alias("part"))
    copied = least.select("node", "least", F.explode(F.sequence(
        F.lit(0), F.when(is_hub, PARTS - 1).otherwise(0))).alias("of_part"))
    return dealt.join(copied, (F.col(end) == F.col("node")) & (F.col("part") == F.col("of_part")))


def _to_larger(edges: DataFrame, n_links: int) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it, or to itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(
        F.min(F.least("a", "b")).alias("least"), F.count("*").alias("degree"))
    return _ordered(_with_least(edges, "b", least, n_links).select("a", F.col("least").alias("b")))


def _to_smaller(edges: DataFrame, n_links: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("least"), F.count("*").alias("degree"))
    moved = _with_least(edges, "a", least, n_links).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least.select("node", "least")))
