"""Sensor jobs: ingestion, validation, fences, masking, index and hourly profiles.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  With
``readings_dir``, a readings table saved earlier (by ``publishing``, or read from
station files with ``readings_from_files``), a job starts from it and needs no raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.functions.measures import MEASURES
from tramair.functions.timeparse import parse_wall_clock
from tramair.operators import correlations
from tramair.operators import fences as fence_ops
from tramair.operators import ingest, profiles, quality
from tramair.operators import readings as reading_ops
from tramair.plans.stages import SensorStages
from tramair.sources.sensor_files import read_sensor_files
from tramair.sources.tables import read_table


def readings_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, stacked readings: one row per distinct line of a known file with a readable time.

    Writes one table of all distinct lines, typed, with a reject reason; the
    readings are its kept rows and the quarantine its rejected ones.  A rerun
    writes a new run folder with the same content.
    """
    return SensorStages(spark, data_dir, "readings_ingest").readings_out()


def readings_from_files(spark: SparkSession, folder: str, files: DataFrame, drop_repeated: bool = False) -> DataFrame:
    """Typed readings from delimited station files, each read by its own header; lines without a readable time are left out.

    ``folder`` and ``files`` are as for ``sources.sensor_files``.  Saved as Parquet,
    the result can be any other job's ``readings_dir``.
    """
    lines = ingest.normalize_measures(read_sensor_files(spark, folder, files, drop_repeated))
    readings = lines.withColumn("ts", parse_wall_clock(F.col("date_heure"))).where(F.col("ts").isNotNull())
    return readings.select(*ingest.READING_COLUMNS, "measures")


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rejected lines with raw time text and reason (unknown_file or bad_time)."""
    return SensorStages(spark, data_dir, "quarantine").quarantine


def normalize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven measure columns of every distinct line converted to numbers."""
    lines = ingest.distinct_lines(read_table(spark, data_dir, "air_readings"))
    return ingest.normalize_measures(lines).select("file_id", "line_no", *MEASURES)


def sensor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: station, carried measures, their count and the index weight sum."""
    return ingest.sensor_sets(read_table(spark, data_dir, "monitor_files"))


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header validation of every monitored file."""
    return ingest.file_header_check(read_table(spark, data_dir, "monitor_files"))


def union_stations(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Readings of all stations stacked by column name, tagged with the file's measure list."""
    st = SensorStages(spark, data_dir, "union_stations", readings_dir=readings_dir)
    return reading_ops.union_stations(st.readings, st.files)


def iqr_fences(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Exact quartiles and fences per station and measure."""
    return SensorStages(spark, data_dir, "iqr_fences", exact=True, readings_dir=readings_dir).fences


def iqr_fences_approx(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Sketch quartiles (1% rank error) and fences per station and measure."""
    return SensorStages(spark, data_dir, "iqr_fences_approx", exact=False, readings_dir=readings_dir).fences


def mask_outliers(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Readings with values outside their station's fences masked to null."""
    return SensorStages(spark, data_dir, "mask_outliers", readings_dir=readings_dir).masked_out()


def masked_value_counts(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Values lost to masking per station and measure, with the fences used."""
    st = SensorStages(spark, data_dir, "masked_value_counts", readings_dir=readings_dir)
    return fence_ops.masked_value_counts(st.readings, st.fences)


def pollution_index(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Weighted pollution index of every reading."""
    return SensorStages(spark, data_dir, "pollution_index", readings_dir=readings_dir).index_out()


def complete_cases(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """The forecasting base table: readings whose carried measures all survived masking."""
    return SensorStages(spark, data_dir, "complete_cases", readings_dir=readings_dir).complete


def hourly_profile(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Mean pollution index per station and hour of day, with exact fences."""
    return SensorStages(spark, data_dir, "hourly_profile", readings_dir=readings_dir).profile


def hourly_profile_sketch(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Hourly profile whose fences use sketch quartiles of 1% rank error."""
    return SensorStages(spark, data_dir, "hourly_profile_sketch", exact=False, readings_dir=readings_dir).profile


def station_peak_hour(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Hour of the highest mean index per station (earliest on ties)."""
    return profiles.station_peak_hour(SensorStages(spark, data_dir, "peak_hour", readings_dir=readings_dir).profile)


def profile_map(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Each station's hourly profile packed into one map."""
    return profiles.profile_map(SensorStages(spark, data_dir, "profile_map", readings_dir=readings_dir).profile)


def profile_wide(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Each station's hourly profile over 24 columns, 0.0 for hours without data."""
    return profiles.profile_wide(SensorStages(spark, data_dir, "profile_wide", readings_dir=readings_dir).profile)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: delivered rows, distinct lines and distinct line contents."""
    return quality.dedup_rows(read_table(spark, data_dir, "air_readings"))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitored file: delivery, rejection and cell-quality counts."""
    return quality.reading_quality_report(
        read_table(spark, data_dir, "air_readings"), read_table(spark, data_dir, "monitor_files")
    )


def station_coverage(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Per station: files, rows, time span, hours with data and complete rows."""
    st = SensorStages(spark, data_dir, "station_coverage", readings_dir=readings_dir)
    return quality.station_coverage(st.readings, st.complete)


def station_monthly_profile(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Mean pollution index per station and calendar month, next to the daily profile."""
    return profiles.monthly_profile(SensorStages(spark, data_dir, "monthly_profile", readings_dir=readings_dir).indexed)


def pollution_episodes(spark: SparkSession, data_dir: str, threshold: float = 1.0, readings_dir: str | None = None) -> DataFrame:
    """Unbroken runs of hours in which a station's mean index exceeds ``threshold``."""
    return profiles.pollution_episodes(SensorStages(spark, data_dir, "pollution_episodes", readings_dir=readings_dir).indexed, threshold)


def limit_exceedances(spark: SparkSession, data_dir: str, limits: dict[str, float] | None = None, readings_dir: str | None = None) -> DataFrame:
    """Hours and days above the limits per station, pollutant and year, for air-quality reports."""
    return profiles.limit_exceedances(SensorStages(spark, data_dir, "limit_exceedances", readings_dir=readings_dir).masked, limits)


def station_correlations(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """How closely the pollution of every two stations moves together beyond the common daily cycle."""
    return correlations.station_correlations(SensorStages(spark, data_dir, "station_correlations", readings_dir=readings_dir).indexed)
