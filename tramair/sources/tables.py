"""Loading the input tables and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The input tables of the analysis, one Parquet dataset each.
TABLES = ("air_readings", "monitor_files", "station_catalog", "route_segments", "name_rules")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or nothing if no rows were ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so executors on
    every node see them and a lost executor never loses a materialised step.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tramair/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the plan only once
    and stores it columnar, so later steps scan only the columns they use.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
