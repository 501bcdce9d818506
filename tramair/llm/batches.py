"""Python batches of bounded size for columns of long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Rows per Arrow batch; texts are long, so the general default would hold too much at once.
ROWS_PER_BATCH = 512


def small_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of texts small, unless the session already asks for smaller ones."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, ROWS_PER_BATCH)
