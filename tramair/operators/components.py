"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.sources.tables import materialize


def _canonical(a, b) -> list:
    return [F.least(a, b).alias("u"), F.greatest(a, b).alias("v")]


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    nb = _both_ways(edges)
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        nb.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .where(F.col("v") != F.col("m"))
        .select(*_canonical(F.col("v"), F.col("m")))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("v").agg(F.min("u").alias("m"))
    linked = edges.join(low, "v")
    pairs = linked.select(F.col("u").alias("a"), "m").unionByName(linked.select(F.col("v").alias("a"), "m"))
    return pairs.where(F.col("a") != F.col("m")).select(*_canonical(F.col("a"), F.col("m"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash of a distinct edge list; equal for equal lists."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex that has an edge to another one.

    ``edges`` has columns ``u`` and ``v`` of any one orderable type; nulls and
    self-loops are ignored, repeats and both directions are allowed.  Returns
    ``node`` and ``root``, one row per vertex other than the roots themselves.

    Large-star and small-star steps alternate until the edge list no longer
    changes, in O(log n) rounds.  Every round's list is written below the
    shared folder, so lineage stays short and lost executors cost one round.
    """
    current = materialize(
        edges.where(F.col("u") != F.col("v")).select(*_canonical(F.col("u"), F.col("v"))).distinct(),
        "components_edges",
    )
    before = _fingerprint(current)
    while before[0]:
        current = materialize(_small_star(_large_star(current)), "components_round")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("v").alias("node"), F.col("u").alias("root"))
