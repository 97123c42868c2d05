"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.session import join_path
from flowpanel.sources.sinks import write_table


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _linked_to_least(neighbours: DataFrame) -> DataFrame:
    """Each row's neighbour ``b`` with the least node around ``a``, ``a`` included."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    return neighbours.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of every node to its least neighbour."""
    stars = _linked_to_least(_both_ways(edges)).where("b > a")
    return stars.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the least of them (``a > b`` here)."""
    stars = _linked_to_least(edges)
    links = stars.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return links.where("a <> b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The least node reachable from every node that has an edge.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops do not
    matter, and rows with a null end are ignored. Returns ``node`` and
    ``component``. Every node is relinked towards its least neighbour until
    nothing changes, which takes a number of rounds that grows with the
    logarithm of the graph. Each round is written to a new table in ``folder``,
    which all executors share, so lost executors cost no finished round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = write_table(edges.distinct(), join_path(folder, "round-0"))
    before, round_ = None, 0
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct()
            )
        before, round_ = state, round_ + 1
        edges = write_table(_small_star(_large_star(edges)), join_path(folder, f"round-{round_}"))
