"""Delivery checks on sensor files: repeats, rejects, unusable and censored values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.functions.measures import MEASURES, is_censored, parse_measure
from tramair.operators.ingest import classify_lines, distinct_lines

CONTENT = ("date_heure",) + MEASURES


def dedup_rows(air_readings: DataFrame) -> DataFrame:
    """Per file: delivered rows, distinct line numbers and distinct line contents.

    One scan feeds all three counts.  Distinct values are reduced before they
    are shuffled, so no file's rows are ever gathered in one place.
    """
    return air_readings.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.count_distinct(F.struct(*CONTENT)).alias("distinct_rows"),
    )


def reading_quality_report(air_readings: DataFrame, monitor_files: DataFrame) -> DataFrame:
    """Per monitored file: delivered, distinct and repeated lines, bad times, null, censored, NaN cells."""
    delivered = air_readings.groupBy("file_id").agg(F.count(F.lit(1)).alias("delivered"))
    classified = classify_lines(distinct_lines(air_readings), monitor_files)
    kept = F.col("reason").isNull()
    cell_checks = []
    for m in MEASURES:
        carried = F.array_contains(F.col("measures"), m)
        value = parse_measure(F.col(m))
        cell_checks.append(F.when(kept & carried & value.isNull(), 1).otherwise(0).alias(f"n_{m}"))
        cell_checks.append(F.when(kept & carried & is_censored(F.col(m)), 1).otherwise(0).alias(f"c_{m}"))
        cell_checks.append(F.when(kept & carried & F.isnan(value), 1).otherwise(0).alias(f"x_{m}"))
    flags = classified.where(F.col("reason").isNull() | (F.col("reason") == "bad_time")).select(
        "file_id", F.when(F.col("reason") == "bad_time", 1).otherwise(0).alias("bad"), *cell_checks
    )
    per_file = flags.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bad").alias("bad_time"),
        sum((F.sum(f"n_{m}") for m in MEASURES), F.lit(0)).alias("null_values"),
        sum((F.sum(f"c_{m}") for m in MEASURES), F.lit(0)).alias("censored"),
        sum((F.sum(f"x_{m}") for m in MEASURES), F.lit(0)).alias("nan_values"),
    )
    files = monitor_files.select("file_id")
    out = files.join(delivered, "file_id", "left").join(per_file, "file_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select(
        "file_id",
        z("delivered").alias("delivered"),
        z("lines").alias("lines"),
        (z("delivered") - z("lines")).alias("redelivered"),
        z("bad_time").alias("bad_time"),
        z("null_values").alias("null_values"),
        z("censored").alias("censored"),
        z("nan_values").alias("nan_values"),
    )


def station_coverage(readings: DataFrame, complete: DataFrame) -> DataFrame:
    """Per station: files, rows, first and last time, distinct hours and complete rows."""
    per_file_hour = readings.groupBy(
        "station", "file_id", F.substring(F.col("ts").cast("string"), 1, 13).alias("h")
    ).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    hours = per_file_hour.groupBy("station").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.sum("n").alias("n_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("h").alias("n_hours"),
    )
    comp = complete.groupBy("station").agg(F.count(F.lit(1)).alias("complete_rows"))
    return hours.join(comp, "station", "left").select(
        "station", "n_files", F.col("n_rows").cast("bigint"), "first_ts", "last_ts", "n_hours",
        F.coalesce("complete_rows", F.lit(0)).cast("bigint").alias("complete_rows"),
    )
