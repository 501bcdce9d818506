"""Scores and routes that spread through the station network, step by step.

A station's neighbours are the other stations that an edge links it to.  Every
step is a join of the stations reached last with their edges, written below the
shared folder, so plans stay short in networks of any extent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.sources.tables import materialize


def neighbours(edges: DataFrame) -> DataFrame:
    """Distinct pairs ``src``, ``dst`` of different, named stations."""
    named = (F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst"))
    return materialize(edges.where(named).select("src", "dst").distinct(), "neighbours")


def spread_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``estimated_score`` and ``hops`` to ``(station, score)``.

    A station with a score above 0 keeps it.  Any other gets the mean estimate
    of its neighbours that are one step nearer to a scored station, and 0 with
    null ``hops`` if no scored station can be reached.
    """
    pairs = neighbours(edges)
    scores = materialize(scores, "scores")
    scored = scores.where(F.col("score") > 0).select(
        "station", F.col("score").alias("estimated_score"), F.lit(0).alias("hops"))
    levels = [materialize(scored, "score_steps")]
    while not levels[-1].isEmpty():
        # neighbours of the last level lie in it, in the one before, or are new
        reached = reduce(DataFrame.unionByName, levels[-2:]).select("station")
        step = levels[-1].join(pairs, F.col("station") == F.col("src")).select(F.col("dst").alias("station"), "estimated_score")
        new = step.join(reached, "station", "left_anti").groupBy("station").agg(F.avg("estimated_score").alias("estimated_score"))
        levels.append(materialize(new.withColumn("hops", F.lit(len(levels))), "score_steps"))
    return scores.join(reduce(DataFrame.unionByName, levels), "station", "left").select(
        "station", "score", F.coalesce("estimated_score", F.lit(0.0)).alias("estimated_score"), "hops")


def cheapest_routes(costs: DataFrame, edges: DataFrame, origin: str | None) -> DataFrame:
    """The route of lowest total ``cost`` from ``origin`` to every station it reaches, both ends included.

    ``costs`` is ``(station, cost)`` without negative costs.  Stations whose
    best route improved pass it on to their neighbours until none improves; as
    only a strictly lower cost replaces a route, no route visits a station twice.
    """
    pairs = neighbours(edges)
    costs = materialize(costs, "station_costs")
    found = materialize(costs.where(F.col("station") == F.lit(origin)).select(
        "station", F.col("cost").alias("exposure"), F.array("station").alias("route"), F.lit(True).alias("improved")), "routes")
    while not found.where("improved").isEmpty():
        offers = (
            found.where("improved").join(pairs, F.col("station") == F.col("src"))
            .select(F.col("dst").alias("station"), "exposure", "route").join(costs, "station")
            .select("station", F.struct((F.col("exposure") + F.col("cost")).alias("exposure"),
                                        F.concat("route", F.array("station")).alias("route")).alias("offer"))
            .groupBy("station").agg(F.min("offer").alias("offer"))
        )
        better = F.col("offer").isNotNull() & (F.col("exposure").isNull() | (F.col("offer.exposure") < F.col("exposure")))
        found = materialize(found.drop("improved").join(offers, "station", "full").select(
            "station", *[F.when(better, F.col(f"offer.{c}")).otherwise(F.col(c)).alias(c) for c in ("exposure", "route")],
            better.alias("improved")), "routes")
    return found.select(F.lit(origin).cast("string").alias("origin"), "station", "exposure", "route")
