"""Shared, materialised stages of the sensor jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.operators import fences as fence_ops
from tramair.operators import forecast, ingest, readings as reading_ops
from tramair.operators.profiles import hourly_profile
from tramair.sources.tables import new_run_dir, read_table


class SensorStages:
    """Builds, once per instance, the stages every sensor job starts from.

    ``exact=True`` uses exact quartiles for the fences; ``exact=False`` uses
    the quantile sketch with ``relative_error`` rank error.  ``readings_dir``
    names a readings table saved by an earlier run, which then takes the place of
    the raw lines.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job: str = "sensors",
                 exact: bool = True, relative_error: float = 0.01, readings_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.exact = exact
        self.relative_error = relative_error
        self.readings_dir = readings_dir
        self.run_dir = new_run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table to the run's folder and read it back."""
        path = f"{self.run_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def raw(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "air_readings")

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "monitor_files")

    @cached_property
    def sets(self) -> DataFrame:
        return ingest.sensor_sets(self.files)

    @cached_property
    def lines(self) -> DataFrame:
        """Every distinct line, typed, written once as two tables: ``readings`` and ``quarantine``."""
        typed = ingest.typed_lines(self.raw, self.files)
        table = F.when(F.col("reason").isNull(), "readings").otherwise("quarantine")
        path = f"{self.run_dir}/lines"
        typed.withColumn("table", table).write.partitionBy("table").parquet(path)
        return self.spark.read.schema(typed.schema.add("table", "string")).parquet(path)

    @cached_property
    def readings(self) -> DataFrame:
        """Typed readings with each file's ``measures`` list."""
        found = self.lines.where(F.col("table") == "readings").drop("table") if self.readings_dir is None else (
            reading_ops.with_measure_sets(self.spark.read.parquet(self.readings_dir), self.files))
        return found.drop("date_heure", "reason")

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejected lines with raw time text and reason."""
        return self.lines.where(F.col("table") == "quarantine").select("file_id", "line_no", "date_heure", "reason")

    @cached_property
    def fences(self) -> DataFrame:
        if self.exact:
            f = fence_ops.exact_fences(self.readings, self.sets)
        else:
            f = fence_ops.approx_fences(self.readings, self.sets, self.relative_error)
        return self.keep(f, "fences")

    @cached_property
    def masked(self) -> DataFrame:
        return fence_ops.mask_outliers(self.readings, self.fences)

    @cached_property
    def indexed(self) -> DataFrame:
        return reading_ops.add_pollution_index(self.masked)

    @cached_property
    def profile(self) -> DataFrame:
        return self.keep(hourly_profile(self.indexed), "hourly_profile")

    @cached_property
    def complete(self) -> DataFrame:
        return self.keep(reading_ops.complete_cases(self.indexed), "complete_cases")

    @cached_property
    def features(self) -> DataFrame:
        """Forecasting table with the hash split, written once."""
        lagged = forecast.lag_feature(self.complete)
        return self.keep(forecast.hash_split(forecast.forecast_features(lagged)), "forecast_features")

    def readings_out(self) -> DataFrame:
        return self.readings.select(*ingest.READING_COLUMNS)

    def masked_out(self) -> DataFrame:
        return self.masked.select("file_id", "line_no", "station", "ts", *ingest.MEASURES)

    def index_out(self) -> DataFrame:
        return self.indexed.select("file_id", "line_no", "station", "ts", "pollution_index")


def train_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "train")


def test_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "test")
