"""The newest value of every station's measures, kept while sensor lines stream in.

The state holds one row per station, with one value for each measure: the one with
the greatest time, then file and line.  A late or repeated line has a smaller or equal rank,
so it changes nothing, in whatever order lines arrive.  A missing value is no
value and never hides an older one.  Each micro-batch writes only the stations it has lines of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tramair.functions.measures import MEASURES
from tramair.operators import ingest
from tramair.streaming.ingest import run_batches, write_batch

KEY = ["station", "measure"]


def newest_levels(lines: DataFrame, monitor_files: DataFrame) -> DataFrame:
    """``station``, ``measure`` and ``newest``, its latest value with time, file and line; for tables and streams."""
    readings = ingest.typed_readings(ingest.classify_lines(lines, monitor_files))
    newest = readings.groupBy("station").agg(*[
        F.max(F.when(F.col(m).isNotNull() & ~F.isnan(m), F.struct("ts", "file_id", "line_no", F.col(m).alias("value")))).alias(m) for m in MEASURES])
    by_measure = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("newest")) for m in MEASURES]))
    return newest.select("station", by_measure).where(F.col("newest").isNotNull())


def start_current_levels(lines: DataFrame, monitor_files: DataFrame, levels_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the table in ``levels_dir`` up to date."""
    def apply(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, batch_id, levels_dir)

    return run_batches(newest_levels(lines, monitor_files), apply, checkpoint_dir, available_now, mode="update")


def current_levels(spark: SparkSession, levels_dir: str) -> DataFrame:
    """The table as of the last finished micro-batch: ``station``, ``measure``, ``value`` and ``ts``."""
    newest = spark.read.parquet(levels_dir).groupBy(*KEY).agg(F.max("newest").alias("newest"))
    return newest.select(*KEY, "newest.value", "newest.ts")
