"""Published datasets, pollution episodes, estimated scores and cleanest routes."""

import itertools
from datetime import datetime, timedelta

import pytest

from tramair.operators import profiles, routes
from tramair.plans import catalog_sql as C
from tramair.plans import network, publishing, sensors
from tramair.plans import sensors_sql as S
from tramair.plans.stages import SensorStages

from compare import assert_same_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sensors.pollution_episodes, S.POLLUTION_EPISODES_SQL), (network.station_overview, C.STATION_OVERVIEW_SQL)])
def test_matches_oracle_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_an_episode_ends_at_a_gap_but_not_at_midnight(spark):
    first = datetime(2023, 3, 25, 22)
    index = {0: 2.0, 1: 1.5, 2: 4.0, 4: 3.0, 5: 1.0}  # by hours after the first
    data = [("A", first + timedelta(hours=h, minutes=7), x) for h, x in index.items()]
    found = profiles.pollution_episodes(spark.createDataFrame(data, "station string, ts timestamp_ntz, pollution_index double"))
    assert rows(found) == [("A", first, 3, 2.5, 4.0), ("A", first + timedelta(hours=4), 1, 3.0, 3.0)]


def test_publishing_again_replaces_and_saved_readings_suffice(spark, data_root, tmp_path):
    data_dir, folder = f"{data_root}/sf0.001", str(tmp_path)
    first = rows(publishing.publish_to(spark, data_dir, folder))
    saved = publishing.dataset_path(spark, folder, "readings")
    again = rows(publishing.publish_to(spark, data_dir, folder, readings_dir=saved))
    assert again == [r for r in first if r[0] not in ("readings", "quarantine")]
    assert publishing.dataset_path(spark, folder, "readings") == saved
    assert_same_rows(spark.read.parquet(saved), S.READINGS_INGEST_SQL, data_dir)
    assert_same_rows(spark.read.parquet(publishing.dataset_path(spark, folder, "profile")), S.HOURLY_PROFILE_SQL, data_dir)
    assert SensorStages(spark, data_dir, readings_dir=saved).readings.count() == sum(r[2] for r in first if r[0] == "readings")


def test_results_start_from_published_datasets_and_replace_earlier_ones(spark, data_root, tmp_path):
    data_dir, datasets, out = f"{data_root}/sf0.001", f"{tmp_path}/datasets", f"{tmp_path}/out"
    first = {r.result: r for r in publishing.publish_results_to(spark, data_dir, datasets, out).collect()}
    # a second run that finds the datasets needs no raw lines: here the folder has none
    for table in ("monitor_files", "station_catalog", "route_segments", "name_rules"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").write.parquet(f"{tmp_path}/tables/{table}.parquet")
    again = {r.result: r for r in publishing.publish_results_to(spark, f"{tmp_path}/tables", datasets, out).collect()}
    assert {k: r.n_rows for k, r in first.items()} == {k: r.n_rows for k, r in again.items()}
    assert set(first) == {"score_nodes", "score_edges", "profile_nodes", "profile_edges", "rmse", "skipped", "sample", "zones"}
    assert all(publishing.dataset_path(spark, out, k) == r.path != first[k].path for k, r in again.items())
    modelled, skipped = ({r.station for r in spark.read.parquet(again[k].path).collect()} for k in ("rmse", "skipped"))
    monitored = {r[0].strip(" ") for r in spark.read.parquet(f"{data_dir}/monitor_files.parquet").select("station_name").collect()}
    assert modelled | skipped == monitored and not modelled & skipped
    assert again["profile_nodes"].n_rows == network.graph_vertices(spark, data_dir).count()
    models = publishing.dataset_path(spark, out, "models")
    assert spark.read.parquet(f"{models}/linear").columns == ["station", "intercept", "coef"]


def both_ways(spark, pairs):
    return spark.createDataFrame([p for a, b in pairs for p in ((a, b), (b, a))], "src string, dst string")


def test_missing_scores_come_from_the_nearest_scored_stations(spark):
    scores = spark.createDataFrame([("A", 1.0), ("B", 0.0), ("C", 0.0), ("D", 0.5), ("X", 0.0), ("E", 0.0)], "station string, score double")
    found = routes.spread_scores(scores, both_ways(spark, ["AB", "BC", "CD", "BC", "AA", "AE", "DE"]))
    assert rows(found) == [("A", 1.0, 1.0, 0), ("B", 0.0, 1.0, 1), ("C", 0.0, 0.5, 1), ("D", 0.5, 0.5, 0),
                           ("E", 0.0, 0.75, 1), ("X", 0.0, 0.0, None)]


def test_routes_equal_the_best_of_all_simple_paths(spark):
    costs = {"A": 1.0, "B": 5.0, "C": 1.0, "D": 1.0, "E": 0.0, "F": 0.0, "X": 2.0}
    pairs = ["AB", "BE", "AC", "CD", "DE", "EF", "FA", "BF"]
    linked = {frozenset(p) for p in pairs}
    paths = [p for n in range(1, 7) for p in itertools.permutations("ABCDEF", n)
             if p[0] == "A" and all(frozenset(q) in linked for q in zip(p, p[1:]))]
    best = {s: min(sum(costs[x] for x in p) for p in paths if p[-1] == s) for s in "ABCDEF"}
    found = routes.cheapest_routes(spark.createDataFrame(list(costs.items()), "station string, cost double"), both_ways(spark, pairs), "A")
    found = {r.station: r for r in found.collect()}
    assert {s: r.exposure for s, r in found.items()} == best
    assert all(tuple(r.route) in paths and sum(costs[x] for x in r.route) == r.exposure for r in found.values())


def test_cleanest_routes_start_at_the_busiest_station(spark, data_root):
    found = network.cleanest_routes(spark, f"{data_root}/sf0.01").collect()
    score = {r.station: r.estimated_score for r in network.estimate_missing_scores(spark, f"{data_root}/sf0.01").collect()}
    assert found and len({r.origin for r in found}) == 1
    for r in found:
        assert (r.route[0], r.route[-1]) == (r.origin, r.station) and len(set(r.route)) == len(r.route)
        assert r.exposure == pytest.approx(sum(score[s] for s in r.route))
