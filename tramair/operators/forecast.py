"""One-step-ahead forecasting features, splits and evaluation.

The base table is the complete readings (every carried measure survived
masking).  Each row gets the pollution index of the station's previous
complete row, calendar fields become features and the index is the label.

The previous-row lookup must not sort a whole station in one task: a hub
station can hold a large share of all rows.  Rows are therefore ordered
inside ``(station, day)`` partitions, and the first row of each day
takes the last index of the station's previous day with data, found on a
small table of one row per station and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("file_id", "line_no")
FEATURES = ("hour", "month", "weekday", "previous_index")


def _order_struct():
    return F.struct("ts", "file_id", "line_no")


def lag_feature(complete: DataFrame) -> DataFrame:
    """Attach the previous complete row's index per station; drop each station's first row."""
    columns = ["file_id", "line_no", "station", "ts", "pollution_index"]
    base = complete.select(*columns, F.to_date("ts").alias("day"))
    bucket = ["station", "day"]
    within = F.lag("pollution_index").over(Window.partitionBy(*bucket).orderBy("ts", "file_id", "line_no"))
    day_last = base.groupBy(*bucket).agg(F.max_by("pollution_index", _order_struct()).alias("last_index"))
    before = F.lag("last_index").over(Window.partitionBy("station").orderBy("day"))
    ordered = base.withColumn("within", within).join(day_last.select(*bucket, before.alias("before")), bucket, "left")
    return ordered.select(*columns, F.coalesce("within", "before").alias("previous_index")).where(F.col("previous_index").isNotNull())


def forecast_features(lagged: DataFrame) -> DataFrame:
    """Calendar fields and the previous index as features, the index as label."""
    return lagged.select(
        "file_id",
        "line_no",
        "station",
        "ts",
        F.hour("ts").cast("int").alias("hour"),
        F.month("ts").cast("int").alias("month"),
        F.dayofweek("ts").cast("int").alias("weekday"),
        "previous_index",
        F.col("pollution_index").alias("label"),
    )


def hash_split(df: DataFrame, seed: int = 41, train_fraction_hex: str = "cccccccd") -> DataFrame:
    """Add ``split``: 'train' when the MD5 of ``'<seed>:<file_id>:<line_no>'`` sorts low.

    The first eight hex digits below ``cccccccd`` select 80% of rows.  The
    split depends on the row key only, never on order or partitioning.
    """
    digest = F.substring(
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("file_id").cast("string"), F.lit(":"),
                       F.col("line_no").cast("string"))),
        1,
        8,
    )
    return df.withColumn(
        "split", F.when(digest < F.lit(train_fraction_hex), F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(df: DataFrame, seed: int = 41, train_fraction: float = 0.8) -> DataFrame:
    """Add ``split`` drawn at random with the given seed (depends on partitioning)."""
    return df.withColumn(
        "split",
        F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")),
    )


def rmse_by_station(predictions: DataFrame, model: str) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``label`` per station."""
    err = F.col("prediction") - F.col("label")
    return predictions.groupBy("station").agg(
        F.sqrt(F.avg(err * err)).alias("rmse")
    ).withColumn("model", F.lit(model))


def earliest_rows(rows: DataFrame, per_station: int = 20) -> DataFrame:
    """The earliest ``per_station`` rows per station, with all their columns.

    A top-k per station that never ranks a whole station in one task: rows
    are first ranked within (station, day, hour) and only the first
    ``per_station`` of each hour survive; the hours whose earlier hours hold
    fewer than ``per_station`` survivors are then ranked per station.
    """
    columns = rows.columns
    rows = rows.withColumn("day", F.to_date("ts"))
    bucket = ["station", "day", "hour"]
    order = [F.col("ts"), F.col("file_id"), F.col("line_no")]
    pre = rows.withColumn("r", F.row_number().over(Window.partitionBy(*bucket).orderBy(*order))).where(
        F.col("r") <= per_station
    )
    hours = pre.groupBy(*bucket).count()
    running = Window.partitionBy("station").orderBy("day", "hour")
    first_hours = hours.withColumn("before", F.sum("count").over(running) - F.col("count")).where(
        F.col("before") < per_station
    )
    cand = pre.join(first_hours.select(*bucket), bucket, "left_semi")
    top = Window.partitionBy("station").orderBy(*order)
    return (
        cand.withColumn("r", F.row_number().over(top))
        .where(F.col("r") <= per_station)
        .select(*columns)
    )
