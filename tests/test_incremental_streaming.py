"""Incremental and streaming ingestion end in the same table as the batch job."""

import datetime

from pyspark.sql import functions as F

from tramair.operators import ingest
from tramair.plans.incremental import load_increments
from tramair.streaming import levels as stream_levels
from tramair.operators import fences
from tramair.operators.profiles import hourly_profile
from tramair.operators.readings import add_pollution_index

RAW_SCHEMA = ("file_id bigint, line_no bigint, date_heure string, NO string, NO2 string, PM10 string, "
              "PM2_5 string, CO2 string, TEMP string, HUMI string, received_at timestamp")
FILE_SCHEMA = ("file_id bigint, station_name string, file_name string, time_header string, header array<string>, "
               "delimiter string, delivered_at timestamp")


def _tables(spark):
    base = datetime.datetime(2024, 3, 1, 6, 0)
    rows = []
    for i in range(120):
        ts = base + datetime.timedelta(hours=i)
        arrive = ts + datetime.timedelta(minutes=5, days=3 if i % 17 == 0 else 0)
        pm10 = "ND" if i % 11 == 0 else f"{20 + (i * 7) % 50},{i % 10}"
        text = ts.strftime("%Y-%m-%dT%H:%M:%S+01:00") if i % 13 else ts.strftime("%Y-%m-%d %H:%M:%S")
        if i == 50:
            text = "NaT"
        rows.append((1 if i % 2 else 2, i, text, None, None, pm10, None, None, f"{15 + i % 9}", "<5", arrive))
    rows += rows[:10]                                   # redelivered copies
    rows.append((99, 1, "2024-03-02 10:00:00", None, None, "1", None, None, None, None, base))  # unknown file
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    files = spark.createDataFrame(
        [(1, "Alpha ", "a.csv", "DATE/HEURE", ["DATE/HEURE", "PM10", "TEMP", "HUMI"], ";", base),
         (2, "Beta", "b.csv", "date/heure", ["date/heure", "pm10", "temp"], ";", base)],
        FILE_SCHEMA,
    )
    return raw, files


def _batch(raw, files):
    readings, quarantine = ingest.ingest_readings(raw, files)
    return readings, quarantine


def _same(a, b):
    cols = b.columns
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(a.select(*cols).collect(), key=key) == sorted(b.collect(), key=key)


def test_lines_arriving_later_on_a_loaded_day_are_added(spark, tmp_path):
    raw, files = _tables(spark)
    want, _ = _batch(raw, files)
    target = str(tmp_path / "open_day")
    load_increments(spark, raw.where(F.hour("received_at") < 12), files, target)
    _same(load_increments(spark, raw, files, target).select(*want.columns), want)


def test_load_with_every_line_rejected_is_empty(spark, tmp_path):
    raw, files = _tables(spark)
    bad = raw.withColumn("date_heure", F.lit("NaT"))
    loaded = load_increments(spark, bad, files, str(tmp_path / "rejected"))
    assert loaded.count() == 0 and "station" in loaded.columns


def test_incremental_load_equals_batch_and_resumes(spark, tmp_path):
    raw, files = _tables(spark)
    want, want_q = _batch(raw, files)
    target = str(tmp_path / "inc")
    partial = load_increments(spark, raw, files, target, days_per_run=2, max_runs=1)
    assert partial.count() < want.count()
    full = load_increments(spark, raw, files, target, days_per_run=2)
    _same(full.select(*want.columns), want)
    again = load_increments(spark, raw, files, target, days_per_run=2, replay_days=[19783, 19786])
    _same(again.select(*want.columns), want)
    q = spark.read.parquet(f"{target}/quarantine").drop("batch_day")
    _same(q.select(*want_q.columns), want_q)


def _land(spark, raw, landing, parts):
    secs = F.unix_seconds("received_at")
    lo, hi = raw.agg(F.min(secs), F.max(secs)).first()
    width = (hi - lo) // parts + 1
    frames = [raw.where(((secs - lo) / width).cast("int") == k) for k in range(parts)]
    return frames


def test_current_levels_in_any_order_and_after_a_restart(spark, tmp_path):
    raw, files = _tables(spark)
    want = {}
    for r in _batch(raw, files)[0].collect():
        for m in ("PM10", "TEMP", "HUMI"):
            if r[m] is not None and (r.station, m) not in want or r[m] is not None and want[r.station, m][0] < (r.ts, r.file_id, r.line_no):
                want[r.station, m] = (r.ts, r.file_id, r.line_no), r[m]
    frames = _land(spark, raw, None, 4)
    for order in ((0, 1, 2, 3), (3, 1, 0, 2)):
        folder = tmp_path / str(order[0])
        for k in order:  # each start goes on from the checkpoint; the first slice is delivered twice
            for frame in (frames[k], frames[order[0]]):
                frame.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
            lines = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landing")
            stream_levels.start_current_levels(lines, files, f"{folder}/levels", f"{folder}/checkpoint").awaitTermination()
        got = stream_levels.current_levels(spark, f"{folder}/levels").collect()
        assert {(r.station, r.measure): (r.ts, r.value) for r in got} == {k: (rank[0], value) for k, (rank, value) in want.items()}


def test_current_levels_keep_one_row_of_state_per_station(spark, tmp_path):
    raw, files = _tables(spark)
    raw.write.parquet(f"{tmp_path}/landing")
    query = stream_levels.start_current_levels(
        spark.readStream.schema(raw.schema).parquet(f"{tmp_path}/landing"), files, f"{tmp_path}/levels", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    rows = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert rows == _batch(raw, files)[0].select("station").distinct().count()
