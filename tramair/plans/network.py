"""Network jobs: stops, lines, ids, the station multigraph, scores, profiles and exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.operators import catalog as cat
from tramair.operators import network as net
from tramair.operators import profiles, routes, station_names
from tramair.plans.stages import SensorStages
from tramair.sources import graph_files
from tramair.sources.tables import new_run_dir, read_table


def _segments(spark: SparkSession, data_dir: str, lines=None) -> DataFrame:
    seg = read_table(spark, data_dir, "route_segments")
    return seg if lines is None else seg.where(F.col("ligne").isin(list(lines)))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = cat.prepare_catalog(read_table(spark, data_dir, "station_catalog"))
    return cat.station_max_score(prepared, read_table(spark, data_dir, "name_rules"))


def route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stop position of every route segment."""
    return net.route_stops(_segments(spark, data_dir))


def union_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All networks' segments in one table with their stop counts, repeats kept.

    The segment table already holds every network (Métro, RER, Tramway and
    any other); ``operators.network.union_networks`` also stacks separately
    delivered network tables.
    """
    return net.union_networks(_segments(spark, data_dir))


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line label and line count of every network station."""
    return net.station_lines(_segments(spark, data_dir))


def station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32-bit vertex id of every network station."""
    names = net.memberships(_segments(spark, data_dir)).select("station").distinct()
    return net.station_ids(names)


def station_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex ids shared by two or more distinct station names (network or catalogue)."""
    names = (
        net.memberships(_segments(spark, data_dir)).select("station")
        .unionByName(_scores(spark, data_dir).select("station"))
        .distinct()
    )
    ids = net.station_ids(names)
    return (
        ids.groupBy("station_id")
        .agg(F.array_sort(F.collect_list("station")).alias("names"))
        .withColumn("n_names", F.size("names").cast("int"))
        .where(F.col("n_names") >= 2)
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per station name with id and line label."""
    return net.graph_vertices(_segments(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two directed edges per consecutive stop pair, labelled with the line."""
    return net.graph_edges(_segments(spark, data_dir))


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with their catalogue score, 0.0 when the catalogue lacks the station."""
    v = net.graph_vertices(_segments(spark, data_dir))
    return net.attach_by_name(v, _scores(spark, data_dir)).select(
        "station_id", "station", "lines", F.coalesce("score", F.lit(0.0)).alias("score")
    )


def score_graph_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the scored graph, write its node and edge folders to ``out_dir``, return the vertices."""
    seg = _segments(spark, data_dir)
    vertices = attach_scores(spark, data_dir)
    edges = net.graph_edges(seg)
    graph_files.export_score_nodes(vertices, out_dir)
    graph_files.export_edges(edges, out_dir)
    out_edges = edges.groupBy(F.col("src").alias("station")).agg(F.count(F.lit(1)).alias("out_edges"))
    return vertices.join(out_edges, "station", "left").select(
        "station_id", "station", "lines", "score",
        F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"),
    )


def score_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored station graph; node and edge files are written below the shared folder."""
    return score_graph_to(spark, data_dir, new_run_dir(spark, "score_graph"))


def export_score_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored vertices as a node file and return what reads back."""
    out = new_run_dir(spark, "export_score_nodes")
    path = graph_files.export_score_nodes(attach_scores(spark, data_dir), out)
    return graph_files.read_semicolon(spark, path, graph_files.SCORE_NODE_SCHEMA)


def export_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the directed edges as an edge file and return what reads back."""
    out = new_run_dir(spark, "export_edges")
    path = graph_files.export_edges(net.graph_edges(_segments(spark, data_dir)), out)
    return graph_files.read_semicolon(spark, path, graph_files.EDGE_SCHEMA)


def station_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-edges, distinct neighbours and lines of every station."""
    seg = _segments(spark, data_dir)
    return net.station_degree(net.graph_vertices(seg), net.graph_edges(seg), net.station_lines(seg))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected component of every station of the network."""
    seg = _segments(spark, data_dir)
    return net.connected_components(net.graph_vertices(seg), net.graph_edges(seg))


def catalog_route_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names known only to the catalogue or only to the routes."""
    catalog_names = _scores(spark, data_dir).select("station").distinct()
    route_names = net.memberships(_segments(spark, data_dir)).select("station").distinct()
    return (
        catalog_names.withColumn("c", F.lit(True))
        .join(route_names.withColumn("r", F.lit(True)), "station", "full")
        .where(F.col("c").isNull() | F.col("r").isNull())
        .select("station", F.when(F.col("r").isNull(), "catalog_only").otherwise("route_only").alias("side"))
    )


def line_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: stations, stations with a catalogue score, mean and highest score."""
    seg = _segments(spark, data_dir)
    scored = attach_scores(spark, data_dir).select("station", "score")
    return (
        net.memberships(seg).join(scored, "station", "left")
        .withColumn("score", F.coalesce("score", F.lit(0.0)))
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.count_if(F.col("score") > 0).alias("n_scored"),
            F.avg("score").alias("avg_score"),
            F.max("score").alias("max_score"),
        )
    )


def line_hourly_profile(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Per line and hour: mean of the member stations' hourly means."""
    prof = SensorStages(spark, data_dir, "line_hourly_profile", readings_dir=readings_dir).profile
    return profiles.line_hourly_profile(prof, net.memberships(_segments(spark, data_dir)).select("line", "station").distinct())


def line_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of the highest mean index of each line's profile (earliest on ties)."""
    return profiles.line_peak_hour(line_hourly_profile(spark, data_dir))


def _attach_profiles(st: SensorStages, seg: DataFrame) -> DataFrame:
    v = net.graph_vertices(seg)
    pm = profiles.profile_map(st.profile).select("station", "profile")
    return v.join(pm, "station", "left").select(
        "station_id", "station", "lines",
        F.coalesce("profile", profiles.empty_profile()).alias("profile"),
        F.col("profile").isNotNull().alias("has_profile"),
    )


def attach_profiles(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Vertices with their station's hourly profile map, empty when unmonitored."""
    return _attach_profiles(SensorStages(spark, data_dir, "attach_profiles", readings_dir=readings_dir), _segments(spark, data_dir))


def profile_graph_to(spark: SparkSession, data_dir: str, out_dir: str, lines=None, readings_dir: str | None = None) -> DataFrame:
    """Build the profile graph over ``lines`` (default all), write nodes and edges, return vertices."""
    return write_profile_graph(SensorStages(spark, data_dir, "profile_graph", readings_dir=readings_dir), out_dir, lines)


def write_profile_graph(st: SensorStages, out_dir: str, lines=None) -> DataFrame:
    """Write the profile graph's nodes and edges to ``out_dir`` and return its vertices."""
    seg = _segments(st.spark, st.data_dir, lines)
    wide = profiles.map_to_wide(_attach_profiles(st, seg)).select(
        "station_id", "station", "lines", "has_profile", *profiles.HOUR_COLUMNS
    )
    graph_files.export_profile_nodes(wide, out_dir)
    graph_files.export_edges(net.graph_edges(seg), out_dir, edge_type="connexion")
    return wide


def profile_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph of all lines whose vertices carry 24 hourly means; files below the shared folder."""
    return profile_graph_to(spark, data_dir, new_run_dir(spark, "profile_graph"))


def export_profile_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile-graph node file and return what reads back."""
    out = new_run_dir(spark, "export_profile_nodes")
    profile_graph_to(spark, data_dir, out)
    return graph_files.read_semicolon(spark, f"{out}/nodes", graph_files.PROFILE_NODE_SCHEMA)


def station_overview(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Lines, published scores, measured pollution and worst hour of every station known to any table."""
    st = SensorStages(spark, data_dir, "station_overview", readings_dir=readings_dir)
    prepared = cat.prepare_catalog(read_table(spark, data_dir, "station_catalog"))
    rules = read_table(spark, data_dir, "name_rules")
    air, particles = (cat.station_max_score(prepared, rules, level).withColumnRenamed("score", name)
                      for level, name in (("pollution_air", "air_score"), ("pollution_particules", "particle_score")))
    measured = st.indexed.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("pollution_index").alias("mean_index"))
    tables = (air, particles, measured, profiles.station_peak_hour(st.profile).select("station", "peak_hour"))
    found = net.station_lines(_segments(spark, data_dir)).select("station", "lines")
    for table in tables:
        found = found.join(table, "station", "full")
    return found.where(F.col("station") != "").select("station", "lines", *[
        F.coalesce(c, F.lit(0)).cast(t).alias(c)
        for c, t in (("air_score", "double"), ("particle_score", "double"), ("n_readings", "long"))
    ], "mean_index", "peak_hour")


def estimate_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all network stations, those without catalogue data estimated from the nearest scored ones."""
    return routes.spread_scores(
        attach_scores(spark, data_dir).select("station", "score"), net.graph_edges(_segments(spark, data_dir)))


def cleanest_routes(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """The least polluted route from ``origin``, by default the station with most lines, to every other station."""
    if origin is None:
        busiest = station_lines(spark, data_dir).orderBy(F.desc("n_lines"), "station").first()
        origin = busiest.station if busiest else None
    scores = estimate_missing_scores(spark, data_dir).select("station", F.col("estimated_score").alias("cost"))
    return routes.cheapest_routes(scores, net.graph_edges(_segments(spark, data_dir)), origin)


def link_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a station in the network, the catalogue or the sensor files, with the one to use."""
    found = {
        "in_network": _segments(spark, data_dir).select(F.explode("stops").alias("name")),
        "in_catalog": read_table(spark, data_dir, "station_catalog").select(F.col("nom_de_la_station").alias("name")),
        "in_sensors": read_table(spark, data_dir, "monitor_files").select(F.col("station_name").alias("name")),
    }
    tagged = reduce(DataFrame.unionByName, (names.select(F.trim("name").alias("name"), F.lit(source).alias("source")) for source, names in found.items()))
    names = tagged.where(F.col("name") != "").groupBy("name").agg(*[F.max(F.col("source") == source).alias(source) for source in found])
    linked = station_names.link_names(names, read_table(spark, data_dir, "name_rules"), "in_network")
    return linked.select("name", "station", *found)
