"""The station network: stops, lines, vertex ids, the edge multigraph, components.

A graph is a pair of DataFrames.  The name is a station's identity: names
differing only in surrounding spaces are one vertex, any other difference
(case, accents, inner spaces) makes another.  Edges are built from each
segment's own stop array, so building them needs no shuffle; two directed
edges join every pair of consecutive stops, repeats and self-loops kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.functions.hashing import string_hash32
from tramair.operators.components import component_roots


def union_networks(*segment_tables: DataFrame) -> DataFrame:
    """Concatenate segment tables, keeping repeats; ids must be unique across inputs."""
    out = None
    for df in segment_tables:
        out = df if out is None else out.unionByName(df)
    return out.select(
        "segment_id",
        F.col("reseau").alias("network"),
        F.col("ligne").alias("line"),
        "stops",
        F.size("stops").cast("int").alias("n_stops"),
    )


def route_stops(segments: DataFrame) -> DataFrame:
    """One row per stop position of every segment, names as stored."""
    return segments.select(
        "segment_id",
        F.col("reseau").alias("network"),
        F.col("ligne").alias("line"),
        F.posexplode("stops").alias("pos", "station"),
    ).withColumn("pos", F.col("pos").cast("int"))


def memberships(segments: DataFrame) -> DataFrame:
    """Distinct ``(line, station)`` pairs, names trimmed, empty names skipped."""
    return (
        route_stops(segments)
        .select("line", F.trim("station").alias("station"))
        .where(F.col("station").isNotNull() & (F.col("station") != ""))
        .distinct()
    )


def station_lines(segments: DataFrame) -> DataFrame:
    """Per station: its lines sorted by code point and joined with ' / ', and their count."""
    return (
        memberships(segments)
        .groupBy("station")
        .agg(F.array_sort(F.collect_set("line")).alias("ls"))
        .select("station", F.array_join("ls", " / ").alias("lines"), F.size("ls").cast("int").alias("n_lines"))
    )


def station_ids(names: DataFrame, col: str = "station") -> DataFrame:
    """Add ``station_id``, the 32-bit string hash of the name, as bigint."""
    return names.withColumn("station_id", string_hash32(F.col(col)))


def graph_vertices(segments: DataFrame) -> DataFrame:
    """One vertex per distinct trimmed stop name with its id and line label."""
    return station_ids(station_lines(segments)).select("station_id", "station", "lines")


def graph_edges(segments: DataFrame) -> DataFrame:
    """Two directed edges per consecutive stop pair of each segment, labelled with the line."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("stops") - 2),
        lambda i: F.struct(
            i.cast("int").alias("pos"),
            F.trim(F.get(F.col("stops"), i)).alias("a"),
            F.trim(F.get(F.col("stops"), i + 1)).alias("b"),
        ),
    )
    pairs = F.when(F.size("stops") >= 2, pairs).otherwise(F.array().cast(
        "array<struct<pos:int,a:string,b:string>>"))
    one_way = segments.select("segment_id", F.col("ligne").alias("label"), F.inline(pairs))
    both = one_way.select(
        "segment_id", "pos", "label",
        F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                          F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e"),
    )
    return both.select(
        "segment_id", "pos", F.col("e.src").alias("src"), F.col("e.dst").alias("dst"),
        string_hash32(F.col("e.src")).alias("src_id"), string_hash32(F.col("e.dst")).alias("dst_id"),
        "label",
    )


def station_degree(vertices: DataFrame, edges: DataFrame, lines: DataFrame) -> DataFrame:
    """Per vertex: out-edges (repeats and self-loops included), distinct other neighbours, lines."""
    deg = edges.groupBy(F.col("src").alias("station")).agg(
        F.count(F.lit(1)).alias("out_edges"),
        F.count_distinct(F.when(F.col("dst") != F.col("src"), F.col("dst"))).alias("neighbours"),
    )
    return (
        vertices.select("station")
        .join(deg, "station", "left")
        .join(lines.select("station", "n_lines"), "station", "left")
        .select(
            "station",
            F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"),
            F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
            F.col("n_lines").cast("int"),
        )
    )


def attach_by_name(vertices: DataFrame, values: DataFrame, how: str = "left") -> DataFrame:
    """Left join vertex rows to per-station values on the exact station name."""
    return vertices.join(values, "station", how)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected parts of the undirected station graph, keyed by name.

    ``component`` is the smallest ``station_id`` of the component and
    ``component_size`` its vertex count.
    """
    named = edges.where((F.col("src") != "") & (F.col("dst") != ""))
    roots = component_roots(named.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    labelled = (
        vertices.select("station", "station_id")
        .join(roots.withColumnRenamed("node", "station"), "station", "left")
        .withColumn("root", F.coalesce("root", "station"))
    )
    comp = labelled.groupBy("root").agg(
        F.min("station_id").alias("component"), F.count(F.lit(1)).alias("component_size")
    )
    return labelled.join(comp, "root").select("station", "station_id", "component", "component_size")
