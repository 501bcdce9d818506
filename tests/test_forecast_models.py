"""Lag feature, splits and the per-station learners on generated series."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tramair.operators import forecast

FEATURES = forecast.FEATURES


def test_lag_example(spark):
    rows = [
        (1, 1, "s", datetime.datetime(2024, 1, 7, 8), 20.0, 50.0, 0.25),
        (1, 2, "s", datetime.datetime(2024, 1, 7, 11), 20.0, 50.0, 1.0),
        (1, 3, "s", datetime.datetime(2024, 1, 8, 8), 20.0, 50.0, 0.75),
    ]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, station string, ts timestamp_ntz, "
                                     "TEMP double, HUMI double, pollution_index double")
    got = sorted((r.line_no, r.previous_index) for r in forecast.lag_feature(df).collect())
    assert got == [(2, 0.25), (3, 1.0)]
    feats = forecast.forecast_features(forecast.lag_feature(df)).where("line_no = 2").first()
    assert (feats.hour, feats.month, feats.weekday) == (11, 1, 1)


def test_lag_matches_brute_force_across_days_and_files(spark):
    rng = random.Random(5)
    rows = []
    for station in ("hub", "a", "b"):
        n = 600 if station == "hub" else 40
        for i in range(n):
            ts = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=rng.randint(0, 24 * 30))
            rows.append((rng.randint(1, 3), i, station, ts, 0.0, 0.0, rng.random()))
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, station string, ts timestamp_ntz, "
                                     "TEMP double, HUMI double, pollution_index double").repartition(5)
    got = {(r.file_id, r.line_no, r.station): r.previous_index for r in forecast.lag_feature(df).collect()}
    want = {}
    for station in ("hub", "a", "b"):
        ordered = sorted((r for r in rows if r[2] == station), key=lambda r: (r[3], r[0], r[1]))
        for prev, cur in zip(ordered, ordered[1:]):
            want[(cur[0], cur[1], station)] = prev[6]
    assert got == want


def test_lag_reads_its_rows_twice_only(spark, tmp_path):
    spark.range(100).selectExpr(
        "id AS file_id", "id AS line_no", "'s' AS station", "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) AS ts",
        "id / 7D AS pollution_index").write.parquet(f"{tmp_path}/complete")
    lagged = forecast.lag_feature(spark.read.parquet(f"{tmp_path}/complete"))
    assert lagged.count() == 99
    assert lagged._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2


def test_hash_split_is_about_80_percent_and_stable(spark):
    df = spark.range(20000).select(F.lit(1).cast("bigint").alias("file_id"), F.col("id").alias("line_no"))
    a = forecast.hash_split(df)
    b = forecast.hash_split(df.repartition(3))
    share = a.where("split = 'train'").count() / 20000
    assert 0.79 < share < 0.81
    assert a.exceptAll(b).count() == 0


def _series(spark, stations=("hub", "small"), n=(3000, 600), seed=1):
    rng = random.Random(seed)
    rows = []
    for station, count in zip(stations, n):
        prev = 0.5
        for i in range(count):
            ts = datetime.datetime(2023, 1, 1) + datetime.timedelta(hours=i)
            daily = 0.3 * math.sin(2 * math.pi * ts.hour / 24)
            cur = 0.5 + daily + 0.5 * (prev - 0.5) + rng.gauss(0, 0.05)
            rows.append((1, i, station, ts.hour, ts.month, ts.isoweekday() % 7 + 1, prev, cur))
            prev = cur
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, station string, hour int, month int, "
                                     "weekday int, previous_index double, label double")
    return forecast.hash_split(df)


def _rmse(rows):
    return math.sqrt(sum((r.prediction - r.label) ** 2 for r in rows) / len(rows))


def test_prediction_sample_takes_earliest(spark):
    start = datetime.datetime(2024, 1, 1)
    rows = [(1, i, "s", start + datetime.timedelta(hours=7 * i), 0.1 * i) for i in range(60)]
    rows = [(*r, r[3].hour) for r in rows]
    table = spark.createDataFrame(
        rows, "file_id bigint, line_no bigint, station string, ts timestamp_ntz, label double, hour int")
    assert sorted(r.line_no for r in forecast.earliest_rows(table).collect()) == list(range(20))


def test_sample_from_a_saved_forest(spark, data_root, tmp_path):
    from tramair.plans import forecasting

    tables = f"{data_root}/sf0.001"
    rmse = forecasting.model_rmse(spark, tables, out_dir=f"{tmp_path}/out")
    assert rmse.exceptAll(spark.read.parquet(f"{tmp_path}/out/model_rmse")).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/out/skipped_stations").columns == ["station", "reason"]
    saved = forecasting.prediction_sample(spark, tables, forest_dir=f"{tmp_path}/out/models/forest").collect()
    fitted = {(r.file_id, r.line_no): r.prediction for r in forecasting.prediction_sample(spark, tables).collect()}
    assert len(saved) == len(fitted) > 0
    assert all(math.isclose(r.prediction, fitted[r.file_id, r.line_no], rel_tol=1e-9) for r in saved)
