"""Fixed expected values for odd input of parsing, headers, reports and skipped stations."""

import datetime

from pyspark.sql import functions as F

from tramair.functions.measures import parse_decimal_comma, parse_measure
from tramair.functions.timeparse import parse_wall_clock
from tramair.operators import ingest, quality
from tramair.plans import forecasting
from tramair.plans.stages import SensorStages

RAW = ("file_id bigint, line_no bigint, date_heure string, NO string, NO2 string, PM10 string, "
       "PM2_5 string, CO2 string, TEMP string, HUMI string, received_at timestamp")
FILES = ("file_id bigint, station_name string, file_name string, time_header string, header array<string>, "
         "delimiter string, delivered_at timestamp")
NOW = datetime.datetime(2024, 3, 1, 6, 0)


def test_a_final_line_break_is_not_part_of_a_value(spark):
    rows = [("12", "2024-03-01 08:00:00"), ("12\n", "2024-03-01 08:00:00\n")]
    got = spark.createDataFrame(rows, "v string, t string").select(
        parse_measure(F.col("v")), parse_decimal_comma(F.col("v")), parse_wall_clock(F.col("t"))).collect()
    assert tuple(got[0]) == (12.0, 12.0, datetime.datetime(2024, 3, 1, 8))
    assert tuple(got[1]) == (None, None, None)


def test_empty_header_is_invalid(spark):
    files = spark.createDataFrame([(1, "S", "f", "DATE/HEURE", [], ";", NOW)], FILES)
    row = ingest.file_header_check(files).first()
    assert (row.time_ok, row.valid, row.unknown, row.repeated) == (False, False, [], [])


def test_duplicate_report_counts_lines_and_contents(spark):
    line = lambda n, v: (1, n, "t", None, None, v, None, None, None, None, NOW)
    raw = spark.createDataFrame([line(1, "5"), line(1, "5"), line(2, "5"), line(3, None)], RAW)
    assert tuple(quality.dedup_rows(raw).first()) == (1, 4, 3, 2)


def test_skipped_stations_and_saved_readings(spark, tmp_path):
    header = ["DATE/HEURE", "PM10", "TEMP", "HUMI"]
    files = [(i, name, "f", "DATE/HEURE", header, ";", NOW) for i, name in enumerate(["none", "partial", "single", "many"])]
    line = lambda f, n, temp: (f, n, f"2024-03-01 {n % 24:02}:00:00", None, None, "20", None, None, temp, "40", NOW)
    lines = [(0, 1, "NaT", None, None, "20", None, None, "15", "40", NOW), line(1, 1, None), line(2, 1, "15")]
    lines += [line(3, n, "15") for n in range(24)]
    spark.createDataFrame(files, FILES).write.parquet(f"{tmp_path}/monitor_files.parquet")
    spark.createDataFrame(lines, RAW).write.parquet(f"{tmp_path}/air_readings.parquet")
    got = {r.station: r.reason for r in forecasting.skipped_stations(spark, str(tmp_path)).collect()}
    assert {k: got.get(k) for k in ("none", "partial", "single")} == {
        "none": "no_complete_rows", "partial": "no_complete_rows", "single": "no_previous_reading"}
    first = SensorStages(spark, str(tmp_path))
    want = sorted(map(tuple, first.profile.collect()))
    saved = SensorStages(spark, str(tmp_path), readings_dir=f"{first.run_dir}/lines/table=readings")
    assert sorted(map(tuple, saved.profile.collect())) == want and first.quarantine.count() == 1
