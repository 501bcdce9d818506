"""Ingestion, index, fences and masking on small hand-built tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tramair.functions.measures import MEASURES
from tramair.operators import fences, ingest
from tramair.operators.readings import add_pollution_index, complete_cases, stack_by_name

READING_SCHEMA = "station string, file_id bigint, line_no bigint, ts timestamp_ntz, " + ", ".join(
    f"{m} double" for m in MEASURES
) + ", measures array<string>"


def _row(station, line_no, measures, **values):
    import datetime

    return (station, 1, line_no, datetime.datetime(2024, 1, 1, 8), *[values.get(m) for m in MEASURES], measures)


def test_pollution_index_cases(spark):
    all7 = list(MEASURES)
    rows = [
        _row("a", 1, all7, NO2=200.0, PM10=50.0, PM2_5=25.0, NO=400.0, CO2=1200.0, TEMP=35.0, HUMI=90.0),
        _row("b", 2, ["PM10", "TEMP", "HUMI"], PM10=100.0, TEMP=20.0, HUMI=50.0),
        _row("c", 3, ["PM10", "PM2_5", "TEMP", "HUMI"], PM10=100.0, TEMP=20.0, HUMI=50.0),
        _row("d", 4, ["PM10", "TEMP", "HUMI"], TEMP=5.0, HUMI=10.0),
        _row("e", 5, ["PM10", "TEMP", "HUMI"]),
        _row("f", 6, ["CO2"], CO2=300.0),
        _row("g", 7, ["CO2"], CO2=800.0),
        _row("h", 8, []),
    ]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    got = {r.station: r.pollution_index for r in add_pollution_index(df).collect()}
    want = {"a": 1.0, "b": 1.2, "c": 0.5, "d": 0.4, "e": 0.0, "f": 0.0, "g": 0.5, "h": 0.0}
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-12), (k, got[k])


def test_index_alone_equals_stacked(spark):
    b = spark.createDataFrame([_row("b", 2, ["PM10", "TEMP", "HUMI"], PM10=100.0, TEMP=20.0, HUMI=50.0)],
                              READING_SCHEMA)
    c = spark.createDataFrame([_row("c", 3, ["PM10", "PM2_5", "TEMP", "HUMI"], PM10=100.0, TEMP=20.0, HUMI=50.0)],
                              READING_SCHEMA)
    alone = add_pollution_index(b).first().pollution_index
    stacked = {r.station: r.pollution_index for r in add_pollution_index(stack_by_name([b, c])).collect()}
    assert alone == stacked["b"] and math.isclose(stacked["c"], 0.5)


def test_complete_cases_ignores_measures_not_carried(spark):
    rows = [
        _row("a", 1, ["PM10", "TEMP", "HUMI"], PM10=10.0, TEMP=20.0, HUMI=50.0),
        _row("a", 2, ["PM10", "TEMP", "HUMI"], TEMP=20.0, HUMI=50.0),
        _row("b", 3, list(MEASURES), PM10=10.0, TEMP=20.0, HUMI=50.0),
    ]
    out = complete_cases(add_pollution_index(spark.createDataFrame(rows, READING_SCHEMA)))
    assert [r.line_no for r in out.collect()] == [1]


def _brute_quartiles(values):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(vals)
    if n == 0:
        return 0, None, None
    return n, vals[-(-n // 4) - 1], vals[-(-3 * n // 4) - 1]


@pytest.mark.parametrize("accuracy", [10_000, 2])
def test_exact_quartiles_match_brute_force(spark, accuracy):
    rng = random.Random(3)
    rows = []
    groups = {
        "wide": [rng.gauss(50, 20) for _ in range(3000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(2000)],
        "const": [7.0] * 50,
        "tiny": [5.0],
        "nan": [1.0, float("nan"), 3.0, None, 2.0],
        "fixture": [-1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0],
    }
    for g, vals in groups.items():
        rows += [(g, v, 2 * v if v else None) for v in vals]
    df = spark.createDataFrame(rows, "station string, PM10 double, TEMP double").repartition(7)
    df = df.withColumns({m: F.lit(None).cast("double") for m in MEASURES if m not in ("PM10", "TEMP")})
    found = fences.exact_quartiles(df, accuracy=accuracy).collect()
    got = {(r.station, r.measure): (r.n_values, r.q_0, r.q_1) for r in found}
    for g, vals in groups.items():
        assert got[g, "PM10"] == _brute_quartiles(vals), g
        assert got[g, "TEMP"] == _brute_quartiles([2 * v if v else None for v in vals]), g
    assert len(got) == 2 * len(groups)


def test_fences_and_masking(spark):
    import datetime

    vals = [-1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0]
    rows = [("s", 1, i, datetime.datetime(2024, 1, 1, i % 24), *[None] * 2, v, None, None, v, None,
             ["PM10", "TEMP", "HUMI"]) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    sets = spark.createDataFrame([(1, "s", ["PM10", "TEMP", "HUMI"])], "file_id bigint, station string, measures array<string>")
    f = {(r.measure): r for r in fences.exact_fences(df, sets).collect()}
    assert (f["PM10"].q1, f["PM10"].q3, f["PM10"].lo, f["PM10"].hi) == (1.0, 5.0, 0.0, 11.0)
    assert (f["TEMP"].lo, f["TEMP"].hi) == (-5.0, 11.0)
    assert f["HUMI"].n_values == 0 and f["HUMI"].lo is None and f["HUMI"].hi is None
    masked = fences.mask_outliers(df, fences.exact_fences(df, sets))
    kept_pm10 = sorted(r.PM10 for r in masked.collect() if r.PM10 is not None)
    kept_temp = sorted(r.TEMP for r in masked.collect() if r.TEMP is not None)
    assert kept_pm10 == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    assert kept_temp == [-1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    assert masked.count() == len(vals)


def test_value_on_fence_survives(spark):
    import datetime

    vals = [-1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 11.0]
    rows = [("s", 1, i, datetime.datetime(2024, 1, 1, 1), None, None, v, None, None, None, None, ["PM10"])
            for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    sets = spark.createDataFrame([(1, "s", ["PM10"])], "file_id bigint, station string, measures array<string>")
    masked = fences.mask_outliers(df, fences.exact_fences(df, sets))
    assert 11.0 in [r.PM10 for r in masked.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_quartiles_within_rank_error(spark, data_root, scale):
    from tramair.plans.stages import SensorStages

    st = SensorStages(spark, f"{data_root}/{scale}", "test_approx", exact=False)
    approx = {(r.station, r.measure): r for r in st.fences.collect()}
    values = st.readings.unpivot("station", list(MEASURES), "measure", "value").where("value IS NOT NULL AND NOT isnan(value)").toPandas()
    for (station, measure), grp in values.groupby(["station", "measure"]):
        vals = sorted(grp["value"])
        n = len(vals)
        r = approx[(station, measure)]
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            exact_rank = math.ceil(p * n)
            lo_rank = vals.index(q) + 1
            hi_rank = n - vals[::-1].index(q)
            assert lo_rank - 0.01 * n <= exact_rank <= hi_rank + 0.01 * n


def test_file_header_check_and_sets(spark):
    files = spark.createDataFrame(
        [
            (1, "S ", "f1", "DATE/HEURE", ["DATE/HEURE", "PM10", "TEMP", "HUMI", "PRESSION"]),
            (2, "T", "f2", "date/heure", ["date/heure", "pm10", "PM10", "humi"]),
            (3, "U", "f3", "DATE/HEURE", ["date/heure", "PRESSION"]),
        ],
        "file_id bigint, station_name string, file_name string, time_header string, header array<string>",
    )
    chk = {r.file_id: r for r in ingest.file_header_check(files).collect()}
    assert chk[1].time_ok and chk[1].unknown == ["PRESSION"] and chk[1].repeated == [] and not chk[1].lower_case
    assert chk[2].time_ok and chk[2].repeated == ["PM10"] and chk[2].lower_case and chk[2].valid
    assert not chk[3].time_ok and not chk[3].valid
    sets = {r.file_id: r for r in ingest.sensor_sets(files).collect()}
    assert sets[1].station == "S" and sets[1].measures == ["PM10", "TEMP", "HUMI"]
    assert math.isclose(sets[1].weight_sum, 0.25)
    assert sets[2].measures == ["PM10", "HUMI"] and sets[3].measures == [] and sets[3].weight_sum == 0.0


def test_distinct_lines_keep_a_file_together_but_for_long_ones(spark, tmp_path):
    copies = spark.range(2).select(F.lit("x").alias("NO"))
    lines = spark.range(4000).selectExpr("id % 40 AS file_id", f"IF(id % 40 = 0, id * {ingest.RUN_LINES}, id) AS line_no").crossJoin(copies)
    lines.repartition(8).write.parquet(f"{tmp_path}/lines")
    found = ingest.distinct_lines(spark.read.parquet(f"{tmp_path}/lines"))
    assert found.columns == lines.columns and found.count() == 4000
    found.write.parquet(f"{tmp_path}/distinct")
    places = spark.read.parquet(f"{tmp_path}/distinct").where("file_id > 0").select("file_id", F.input_file_name()).distinct()
    assert places.count() == 39


@pytest.mark.parametrize("accuracy", [10_000, 2])
def test_exact_quartiles_of_long_histories_match_brute_force(spark, monkeypatch, accuracy):
    monkeypatch.setattr(fences, "WHOLE_ROWS", 0)  # no station is short enough to be sorted in one task
    test_exact_quartiles_match_brute_force(spark, accuracy)


def test_short_histories_need_no_brackets(spark, monkeypatch):
    monkeypatch.setattr(fences, "_bracketed_quartiles", None)
    test_exact_quartiles_match_brute_force(spark, 10_000)
