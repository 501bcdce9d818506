"""Delimited station files of any layout, written by the test, read back in one job."""

import datetime

import pytest

from tramair.operators.ingest import READING_COLUMNS
from tramair.plans import forecasting, sensors
from tramair.sources.sensor_files import read_sensor_files


def write(folder, file_id: int, text: str) -> None:
    path = folder / f"file_id={file_id}"
    path.mkdir(parents=True)
    (path / "delivered.csv").write_bytes(text.encode())


@pytest.fixture
def files(spark):
    rows = [(1, "Alpha ", ";"), (2, "Beta", "\t"), (3, "Gamma", "|"), (4, "Delta", ",")]
    return spark.createDataFrame(rows, "file_id bigint, station_name string, delimiter string")


def test_each_file_by_its_own_header(spark, files, tmp_path):
    write(tmp_path, 1, 'DATE/HEURE;PM10;PRESSION;Temp\n2024-01-01 08:00:00;"1;5";;"say ""hi"""\n2024-01-01 09:00:00;;;\n')
    write(tmp_path, 2, "﻿pm10\tdate/heure\r\n<2\t2024-01-01 08:00:00\r\n3,5\t\r\n")
    write(tmp_path, 3, "date/heure|no|NO\n2024-01-01 08:00:00|1|2")
    write(tmp_path, 4, "DATE/HEURE,NO\n")
    write(tmp_path, 9, "DATE/HEURE;NO\n2024-01-01 08:00:00;1\n")  # a file that nobody registered
    got = read_sensor_files(spark, str(tmp_path), files)
    assert sorted(((r.file_id, r.station, r.date_heure, r.NO, r.PM10, r.TEMP) for r in got.collect()), key=str) == [
        (1, "Alpha", "2024-01-01 08:00:00", None, "1;5", 'say "hi"'), (1, "Alpha", "2024-01-01 09:00:00", None, "", ""),
        (2, "Beta", "", None, "3,5", None), (2, "Beta", "2024-01-01 08:00:00", None, "<2", None),
        (3, "Gamma", "2024-01-01 08:00:00", "1", None, None)]
    readings = sensors.readings_from_files(spark, str(tmp_path), files)
    assert {(r.file_id, r.PM10) for r in readings.collect()} == {(1, None), (2, 1.0), (3, None)}


def test_line_breaks_in_fields_of_a_file_read_by_many_tasks(spark, files, tmp_path):
    note = ['"first\n\nlast"', '"a\r\nb;""c"""', "plain", '"\n"', "x"]
    rows = [f"2024-01-01 08:{i // 60:02d}:{i % 60:02d};{note[i * i % 5]};{i}" for i in range(2400)]
    write(tmp_path, 1, "DATE/HEURE;NO;NO2\n" + "\n".join(rows) + "\n")
    want = {i: {'"': note[i * i % 5][1:-1].replace('""', '"')}.get(note[i * i % 5][0], note[i * i % 5]) for i in range(2400)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_sensor_files(spark, str(tmp_path), files)
        assert {int(r.NO2): r.NO for r in got.collect()} == want
        assert got.count() == 2400
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_equal_lines_stay_unless_asked(spark, files, tmp_path):
    write(tmp_path, 1, 'DATE/HEURE;NO\n2024-01-01 08:00:00;1\n2024-01-01 08:00:00;"1"\n2024-01-01 08:00:00;2\n')
    write(tmp_path, 4, "DATE/HEURE,NO\n2024-01-01 08:00:00,1\n")
    assert read_sensor_files(spark, str(tmp_path), files).count() == 4
    assert read_sensor_files(spark, str(tmp_path), files, drop_repeated=True).count() == 3


def test_other_jobs_start_from_the_files(spark, tmp_path):
    start = datetime.datetime(2024, 1, 1)
    lines = [f"{start + datetime.timedelta(hours=i)};{20 + i % 24};{i % 7}" for i in range(200)]
    write(tmp_path / "files", 1, "DATE/HEURE;PM10;TEMP\n" + "\n".join(lines))
    files = spark.createDataFrame([(1, "Alpha", ["DATE/HEURE", "PM10", "TEMP"], ";")],
                                  "file_id bigint, station_name string, header array<string>, delimiter string")
    files.write.parquet(f"{tmp_path}/monitor_files.parquet")
    readings = sensors.readings_from_files(spark, f"{tmp_path}/files", files)
    assert readings.columns == [*READING_COLUMNS, "measures"]
    readings.write.parquet(f"{tmp_path}/readings")
    profile = sensors.hourly_profile(spark, str(tmp_path), readings_dir=f"{tmp_path}/readings")
    assert profile.count() == 24
    assert forecasting.lag_feature(spark, str(tmp_path), readings_dir=f"{tmp_path}/readings").count() == 199
