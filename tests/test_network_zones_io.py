"""Graph construction, components, exports, reader and zoning on small tables."""

import random

from pyspark.sql import functions as F

from tramair.operators import catalog, network, zones
from tramair.sources import delimited, graph_files

SEG_SCHEMA = "segment_id bigint, reseau string, ligne string, stops array<string>"


def _segments(spark):
    return spark.createDataFrame(
        [
            (1, "Métro", "M4", ["A", "B", "C"]),
            (2, "Métro", "M4", ["A", "B ", "D"]),
            (3, "Métro", "M11", ["C", "E", "F", "C"]),
            (4, "Métro", "M11", ["G"]),
        ],
        SEG_SCHEMA,
    )


def test_graph_example(spark):
    seg = _segments(spark)
    vertices = network.graph_vertices(seg)
    edges = network.graph_edges(seg)
    assert vertices.count() == 7
    assert edges.count() == 14
    assert edges.select("src", "dst", "label").distinct().count() == 12
    labels = {r.station: r.lines for r in vertices.collect()}
    assert labels["C"] == "M11 / M4"
    pairs = [(r.src, r.dst) for r in edges.collect()]
    assert sorted(pairs) == sorted((b, a) for a, b in pairs)


def test_scores_and_lines(spark):
    seg = _segments(spark)
    prepared = spark.createDataFrame(
        [("A", "M4", "48,1", "2,1", 0.5), ("A", "M4", "48,1", "2,1", 1.0), ("B", "M4", None, None, None),
         ("Z", "M1", "48", "2", 0.75)],
        "nom_de_la_station string, nom_de_la_ligne string, stop_lat string, stop_lon string, pollution_air double",
    )
    rules = spark.createDataFrame([], "rule_order int, pattern string, canonical_name string")
    scores = catalog.station_max_score(prepared, rules)
    scored = {r.station: r.score for r in network.attach_by_name(network.graph_vertices(seg), scores)
              .select("station", F.coalesce("score", F.lit(0.0)).alias("score")).collect()}
    assert scored["A"] == 1.0 and scored["B"] == 0.0 and "Z" not in scored
    assert all(v == 0.0 for k, v in scored.items() if k not in ("A",))


def test_canonical_names_first_rule_wins(spark):
    names = spark.createDataFrame([("Gare du Grand Parvis X",), ("grand parvis x",), ("Grand Parvis X Nord",),
                                   ("Other",), (None,)], "name string")
    rules = spark.createDataFrame([(2, "Parvis X", "Second"), (1, "Grand Parvis X", "Carrefour X")],
                                  "rule_order int, pattern string, canonical_name string")
    got = {r.name: r.canonical_name for r in catalog.canonical_names(names, rules).collect()}
    assert got == {"Gare du Grand Parvis X": "Carrefour X", "grand parvis x": "grand parvis x",
                   "Grand Parvis X Nord": "Carrefour X", "Other": "Other"}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    names = [f"S{i:03d}" for i in range(120)]
    segs = []
    for sid in range(40):
        k = rng.randint(1, 5)
        segs.append((sid, "RER", f"L{sid % 7}", [rng.choice(names) for _ in range(k)]))
    seg = spark.createDataFrame(segs, SEG_SCHEMA)
    vertices = network.graph_vertices(seg)
    comps = {r.station: (r.component, r.component_size)
             for r in network.connected_components(vertices, network.graph_edges(seg)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, _, _, stops in segs:
        for a, b in zip(stops, stops[1:]):
            parent[find(a)] = find(b)
        for s in stops:
            find(s)
    ids = {r.station: r.station_id for r in vertices.collect()}
    groups = {}
    for s in ids:
        groups.setdefault(find(s), []).append(s)
    for members in groups.values():
        want = (min(ids[m] for m in members), len(members))
        assert all(comps[m] == want for m in members)


def test_export_round_trip_with_separators_and_quotes(spark, tmp_path):
    vertices = spark.createDataFrame(
        [(1, 'Gare "Nord"; quai', "M1 / M2", 0.5), (2, "Quai d'Austerlitz", None, 0.0), (3, "Plain", "M3", 1.0)],
        "station_id bigint, station string, lines string, score double",
    )
    path = graph_files.export_score_nodes(vertices, str(tmp_path / "out"))
    back = graph_files.read_semicolon(spark, path, graph_files.SCORE_NODE_SCHEMA)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, 'Gare "Nord"; quai', "M1 / M2", 0.5), (2, "Quai d'Austerlitz", None, 0.0),
                   (3, "Plain", "M3", 1.0)]
    header = open(next(p for p in (tmp_path / "out" / "nodes").iterdir() if p.name.startswith("part"))).readline()
    assert header.strip() == "Id;Label;Ligne;Pollution_Score"


def test_reader_keeps_or_removes_whole_duplicate_rows(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text("Nom;Ville\nAlpha;Paris\nBeta;Lyon\nAlpha;Paris\nAlpha;Lille\n")
    kept = delimited.read_delimited(spark, str(path), sep=";", keep_duplicates=True)
    assert kept.count() == 4 and "Nom" in kept.columns and "Prix" not in kept.columns
    assert delimited.read_delimited(spark, str(path), sep=";", keep_duplicates=False).count() == 3


def test_standardize_and_kmeans_planted(spark):
    rows = [("a", "L", "48,0", "2,0", 0.25), ("b", "L", "48,1", "2,1", 0.25), ("c", "L", "49,0", "3,0", 1.0),
            ("d", "L", "49,1", "3,1", 1.0), ("e", "L", "48,5", None, 0.5)]
    prepared = spark.createDataFrame(
        rows, "nom_de_la_station string, nom_de_la_ligne string, stop_lat string, stop_lon string, pollution_air double")
    std = catalog.standardize_features(catalog.parse_catalog_numbers(prepared))
    assert std.count() == 4
    z = zones.kmeans_zones(std)
    got = {r.station: r.cluster for r in z.collect()}
    assert got == {"a": 0, "b": 0, "c": 1, "d": 1}
    summary = zones.cluster_summary(z).collect()
    assert [(r.cluster, r.n_rows) for r in summary] == [(0, 2), (1, 2)]
    assert abs(summary[0].avg_lat - 48.05) < 1e-9 and abs(summary[1].avg_lon - 3.05) < 1e-9


def test_standardize_one_two_three(spark):
    rows = [(str(i), "L", float(i), float(i), float(i)) for i in (1, 2, 3)]
    nums = spark.createDataFrame(rows, "station string, line string, lat double, lon double, pollution double")
    got = sorted(r.z_lat for r in catalog.standardize_features(nums).collect())
    assert got == [-1.0, 0.0, 1.0]


def test_lookup_join_same_rows_with_and_without_broadcast(spark, monkeypatch):
    from tramair.operators import joins

    fact = spark.range(1000).selectExpr("id % 7 AS k", "id")
    lookup = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k long, v string")
    small = sorted(tuple(r) for r in joins.lookup_join(fact, lookup, "k", "left").collect())
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 1)
    large = joins.lookup_join(fact, lookup, "k", "left")
    assert sorted(tuple(r) for r in large.collect()) == small


def test_union_of_separate_network_tables(spark):
    metro = spark.createDataFrame([(1, "Métro", "M1", ["A", "B"])], SEG_SCHEMA)
    rer = spark.createDataFrame([(2, "RER", "A", ["B", "C"]), (3, "RER", "A", ["B", "C"])], SEG_SCHEMA)
    out = network.union_networks(metro, rer)
    assert sorted((r.segment_id, r.network, r.n_stops) for r in out.collect()) == [
        (1, "Métro", 2), (2, "RER", 2), (3, "RER", 2)]
