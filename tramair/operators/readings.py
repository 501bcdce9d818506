"""Index, complete cases and stacking of typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.functions.measures import MEASURES
from tramair.functions.pollution import INDEX_WEIGHTS, carried_flags, pollution_index
from tramair.operators.ingest import sensor_sets
from tramair.operators.joins import lookup_join


def with_measure_sets(readings: DataFrame, monitor_files: DataFrame) -> DataFrame:
    """Attach each reading's file measure list as ``measures``."""
    if "measures" in readings.columns:
        return readings
    sets = sensor_sets(monitor_files).select("file_id", "measures")
    return lookup_join(readings, sets, "file_id", "left")


def union_stations(readings: DataFrame, monitor_files: DataFrame) -> DataFrame:
    """Stacked readings tagged with their file's measure list, columns matched by name."""
    return with_measure_sets(readings, monitor_files).select(
        "file_id", "line_no", "station", "ts", "measures", *MEASURES
    )


def stack_by_name(tables) -> DataFrame:
    """Stack per-station tables by column name; a missing measure column becomes null."""
    out = None
    for df in tables:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def add_pollution_index(masked: DataFrame, weights=None) -> DataFrame:
    """Append ``pollution_index``; ``masked`` must carry the file's ``measures`` list."""
    weights = weights or INDEX_WEIGHTS
    flags = {f"carries_{m}": flag for m, flag in carried_flags(F.col("measures"), weights).items()}
    index = pollution_index({m: F.col(f"carries_{m}") for m in weights}, weights)
    return masked.withColumns(flags).withColumn("pollution_index", index).drop(*flags)


def complete_cases(indexed: DataFrame) -> DataFrame:
    """Rows whose carried measures all survived masking, reduced to time, TEMP, HUMI and index."""
    complete = F.forall(
        F.col("measures"),
        lambda m: F.coalesce(
            *[F.when(m == F.lit(name), F.col(name).isNotNull()) for name in MEASURES], F.lit(True)
        ),
    )
    return indexed.where(complete).select(
        "file_id", "line_no", "station", "ts", "TEMP", "HUMI", "pollution_index"
    )
