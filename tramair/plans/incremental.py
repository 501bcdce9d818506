"""Batch-by-batch loading of sensor lines into the readings table.

Lines arrive over time; a batch is every line received on one UTC calendar
day.  Batches are applied in day order and merged into the target on
``(file_id, line_no)``: a new key is inserted, an existing key is left as
is, since all deliveries of a line are identical.  Each batch's rejected
lines go to a quarantine table.

The target and the quarantine are partitioned by ``batch_day``, the day a
key first arrived, and every write replaces exactly the partitions of the
days it covers.  Replaying a day therefore rewrites the same rows, and a run
stopped between (or during) batches and restarted finishes with the same
table.  Done days are recorded in ``_progress`` with the number of lines they
had; a restart resumes from the first day not recorded, and a day that has
received more lines since is applied again.  Several pending days can be applied in one Spark
job (``days_per_run``); the result is the same as applying them one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.operators import ingest
from tramair.sources.tables import materialize, new_run_dir, read_if_written, read_table

KEY = ["file_id", "line_no"]


def batch_day(received_at: F.Column) -> F.Column:
    """UTC calendar day number of an arrival time."""
    return F.floor(F.unix_seconds(received_at) / F.lit(86400)).cast("int")


def load_increments(
    spark: SparkSession,
    air_readings: DataFrame,
    monitor_files: DataFrame,
    target_dir: str,
    days_per_run: int = 366,
    max_runs: int | None = None,
    replay_days=None,
) -> DataFrame:
    """Apply pending arrival days to the readings table at ``target_dir``.

    ``max_runs`` stops after that many runs (to resume later); ``replay_days``
    re-applies days already done.  Returns the readings table.
    """
    readings_path = f"{target_dir}/readings"
    quarantine_path = f"{target_dir}/quarantine"
    progress_path = f"{target_dir}/_progress"
    lines = air_readings.withColumn("batch_day", batch_day(F.col("received_at")))
    done = read_if_written(spark, progress_path)
    applied = set() if done is None else {tuple(r) for r in done.select("batch_day", "n_lines").distinct().collect()}
    found = {r[0]: r[1] for r in lines.groupBy("batch_day").count().collect()}
    replay = set(replay_days or ())
    pending = sorted(d for d, n in found.items() if (d, n) not in applied or d in replay)
    runs = [pending[i:i + days_per_run] for i in range(0, len(pending), days_per_run)]
    for n, days in enumerate(runs):
        if max_runs is not None and n >= max_runs:
            break
        _apply(spark, lines, monitor_files, days, readings_path, quarantine_path)
        counted = spark.createDataFrame([(d, found[d]) for d in days], "batch_day int, n_lines long")
        counted.write.mode("append").parquet(progress_path)
    readings = read_if_written(spark, readings_path)
    if readings is None:  # no line at all was accepted
        readings = ingest.ingest_readings(air_readings.limit(0), monitor_files)[0]
    return readings.drop("batch_day")


def _apply(spark, lines, monitor_files, days, readings_path, quarantine_path) -> None:
    # the range on the stored column lets Parquet skip files and row groups of other days
    first_time, end_time = (F.timestamp_seconds(F.lit(d * 86400)) for d in (min(days), max(days) + 1))
    arrived = (F.col("received_at") >= first_time) & (F.col("received_at") < end_time)
    chunk = lines.where(arrived & F.col("batch_day").isin(days))
    others = [c for c in chunk.columns if c not in KEY + ["batch_day", "received_at"]]
    # the earliest delivery of each key within these days
    first = (
        chunk.groupBy(*KEY)
        .agg(F.min(F.struct("batch_day", "received_at", *others)).alias("r"))
        .select(*KEY, "r.*")
    )
    for path in (readings_path, quarantine_path):
        existing = read_if_written(spark, path)
        if existing is not None:
            first = first.join(existing.where(~F.col("batch_day").isin(days)).select(*KEY), KEY, "left_anti")
    classified = materialize(ingest.classify_lines(first, monitor_files), "incremental_batch")
    readings = ingest.typed_readings(classified, extra=("batch_day",))
    quarantine = classified.where(F.col("reason").isNotNull()).select(*KEY, "date_heure", "reason", "batch_day")
    for df, path in ((readings, readings_path), (quarantine, quarantine_path)):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_day")
            .parquet(path)
        )


def readings_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all arrival days of the tables in ``data_dir`` into a fresh readings table."""
    target = new_run_dir(spark, "readings_incremental_load")
    out = load_increments(
        spark, read_table(spark, data_dir, "air_readings"), read_table(spark, data_dir, "monitor_files"), target
    )
    return out.select(*ingest.READING_COLUMNS)
