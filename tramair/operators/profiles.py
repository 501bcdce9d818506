"""Hourly pollution profiles.

The profile of a station is its mean pollution index by hour of day, over
all dates and all its files.  It is a plain grouped average, so partial
aggregation on every executor keeps a hub station's share of rows from
landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramair.functions.pollution import LIMITS
from pyspark.sql import types as T

HOURS = tuple(range(24))
HOUR_COLUMNS = tuple(f"P_{h:02d}h" for h in HOURS)


def empty_profile() -> F.Column:
    """A typed empty hour map."""
    return F.create_map().cast(T.MapType(T.IntegerType(), T.DoubleType()))


def hourly_profile(indexed: DataFrame) -> DataFrame:
    """``(station, hour, avg_index)`` for every hour with at least one reading."""
    return (
        indexed.groupBy("station", F.hour("ts").cast("int").alias("hour"))
        .agg(F.avg("pollution_index").alias("avg_index"))
    )


def profile_map(profile: DataFrame) -> DataFrame:
    """Pack each station's hours into one map (at most 24 entries per station)."""
    entries = F.array_sort(F.collect_list(F.struct("hour", "avg_index")))
    return (
        profile.where(F.col("hour").isNotNull())
        .groupBy("station")
        .agg(F.map_from_entries(entries).alias("profile"))
        .withColumn("n_hours", F.size("profile"))
    )


def profile_wide(profile: DataFrame) -> DataFrame:
    """One column per hour, 0.0 where the station has no reading at that hour."""
    cols = [
        F.coalesce(F.max(F.when(F.col("hour") == h, F.col("avg_index"))), F.lit(0.0)).alias(c)
        for h, c in zip(HOURS, HOUR_COLUMNS)
    ]
    return profile.groupBy("station").agg(*cols)


def map_to_wide(df: DataFrame, map_col: str = "profile") -> DataFrame:
    """Spread an hour map over the 24 hour columns, 0.0 for absent hours."""
    return df.withColumns(
        {c: F.coalesce(F.try_element_at(F.col(map_col), F.lit(h)), F.lit(0.0)) for h, c in zip(HOURS, HOUR_COLUMNS)}
    )


def station_peak_hour(profile: DataFrame) -> DataFrame:
    """The hour of highest mean index per station; ties go to the earliest hour."""
    best = F.max(F.struct(F.col("avg_index"), (-F.col("hour")).alias("neg_hour")))
    return profile.groupBy("station").agg(best.alias("b"), F.count("hour").cast("int").alias("n_hours")).select(
        "station",
        (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
        F.col("b.avg_index").alias("peak_index"),
        "n_hours",
    )


def line_hourly_profile(profile: DataFrame, memberships: DataFrame) -> DataFrame:
    """Unweighted mean of member stations' hourly means per line and hour.

    ``memberships`` is ``(line, station)``, one row per pair.
    """
    return (
        memberships.join(profile, "station")
        .groupBy("line", "hour")
        .agg(F.avg("avg_index").alias("avg_index"), F.count("station").alias("n_stations"))
    )


def monthly_profile(indexed: DataFrame) -> DataFrame:
    """``(station, month, avg_index, n_rows)``: mean index per station and calendar month."""
    return indexed.groupBy("station", F.month("ts").cast("int").alias("month")).agg(
        F.avg("pollution_index").alias("avg_index"), F.count(F.lit(1)).alias("n_rows")
    )


def line_peak_hour(line_profile: DataFrame) -> DataFrame:
    """The hour of highest mean index per line; ties go to the earliest hour."""
    best = F.max(F.struct(F.col("avg_index"), (-F.col("hour")).alias("neg_hour")))
    return line_profile.groupBy("line").agg(best.alias("b")).select(
        "line", (-F.col("b.neg_hour")).cast("int").alias("peak_hour"), F.col("b.avg_index").alias("peak_index")
    )


def pollution_episodes(indexed: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Longest runs of consecutive clock hours whose mean index exceeds ``threshold``.

    Hours count from 1970 as written on the clock, so no time zone shifts them.
    Only hourly means are ordered within a station, never its readings.
    """
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    hourly = indexed.groupBy("station", (day * 24 + F.hour("ts")).alias("at")).agg(F.avg("pollution_index").alias("mean"))
    polluted = hourly.where(F.col("mean") > threshold + 1e-9)
    run = F.col("at") - F.row_number().over(Window.partitionBy("station").orderBy("at"))
    start = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.min("at"))
    return polluted.withColumn("run", run).groupBy("station", "run").agg(
        start.alias("start_ts"), F.count(F.lit(1)).alias("n_hours"),
        F.avg("mean").alias("mean_index"), F.max("mean").alias("peak_index"),
    ).drop("run")


def limit_exceedances(masked: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Hours and days per station, measure and year whose mean lies above the measure's limit.

    Readings are averaged within each clock hour first, one row per station and
    hour with a column for each measure; a day's mean weighs its hours alike.
    """
    limits = limits or LIMITS
    hourly = masked.groupBy("station", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(*[F.avg(m).alias(m) for m in limits])
    means = hourly.select("station", "day", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(float(limit)).alias("limit"), F.col(m).alias("mean")) for m, limit in limits.items()])))
    over = F.col("mean") > F.col("limit") + 1e-9
    daily = means.where(F.col("mean").isNotNull()).groupBy("station", "measure", "limit", "day").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(over).alias("hours_over"), F.avg("mean").alias("mean"))
    return daily.groupBy("station", "measure", F.year("day").alias("year")).agg(
        F.sum("hours").alias("n_hours"), F.sum("hours_over").alias("hours_over"),
        F.count(F.lit(1)).alias("n_days"), F.count_if(over).alias("days_over"), F.max("mean").alias("max_day"))
