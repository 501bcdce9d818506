"""Catalogue and network jobs against their oracle SQL."""

import pytest

from tramair.plans import catalog
from tramair.plans import catalog_sql as C
from tramair.plans import forecasting, network

from compare import assert_same_rows

CASES = [
    (catalog.encode_levels, C.ENCODE_LEVELS_SQL),
    (catalog.prepare_catalog, C.PREPARE_CATALOG_SQL),
    (catalog.parse_catalog_numbers, C.PARSE_CATALOG_NUMBERS_SQL),
    (catalog.canonicalize_stations, C.CANONICALIZE_STATIONS_SQL),
    (catalog.station_max_score, C.STATION_MAX_SCORE_SQL),
    (catalog.line_summary, C.LINE_SUMMARY_SQL),
    (network.catalog_route_mismatch, C.CATALOG_ROUTE_MISMATCH_SQL),
    (network.route_stops, C.ROUTE_STOPS_SQL),
    (network.union_networks, C.UNION_NETWORKS_SQL),
    (network.station_lines, C.STATION_LINES_SQL),
    (network.station_ids, C.STATION_IDS_SQL),
    (network.graph_vertices, C.GRAPH_VERTICES_SQL),
    (network.graph_edges, C.GRAPH_EDGES_SQL),
    (network.attach_scores, C.ATTACH_SCORES_SQL),
    (network.score_graph, C.SCORE_GRAPH_SQL),
    (network.export_score_nodes, C.EXPORT_SCORE_NODES_SQL),
    (network.export_edges, C.EXPORT_EDGES_SQL),
    (network.station_degree, C.STATION_DEGREE_SQL),
    (network.line_network_scores, C.LINE_NETWORK_SCORES_SQL),
    (network.station_id_collisions, C.STATION_ID_COLLISIONS_SQL),
    (catalog.standardize_features, C.STANDARDIZE_FEATURES_SQL),
]

SENSOR_CASES = [
    (network.line_hourly_profile, C.LINE_HOURLY_PROFILE_SQL),
    (catalog.catalog_vs_measured, C.CATALOG_VS_MEASURED_SQL),
    (forecasting.row_counts, C.ROW_COUNTS_SQL),
    (network.line_peak_hour, C.LINE_PEAK_HOUR_SQL),
    (network.profile_graph, C.PROFILE_GRAPH_SQL),
    (network.export_profile_nodes, C.EXPORT_PROFILE_NODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SENSOR_CASES, ids=[c[0].__name__ for c in SENSOR_CASES])
def test_joined_jobs_match_oracle_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
