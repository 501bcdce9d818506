"""Saving the cleaned sensor datasets and the jobs' results in a chosen folder.

Every run writes new folders and then lists them in the table ``versions``.
Readers take the newest listed version of a dataset, so a run replaces the
datasets at once, when it is complete, and deletes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.operators.joins import lookup_join
from tramair.operators.models import TreeModel
from tramair.plans import catalog, forecasting, network
from tramair.plans.stages import SensorStages
from tramair.sources import graph_files
from tramair.sources.tables import new_run_dir, read_if_written


def dataset_path(spark: SparkSession, folder: str, dataset: str) -> str:
    """Where the newest version of a published dataset lies."""
    versions = spark.read.parquet(f"{folder}/versions").where(F.col("dataset") == dataset)
    newest = versions.agg(F.max(F.struct("published_at", "path"))["path"]).first()[0]
    if newest is None:
        raise ValueError(f"no dataset {dataset} is published in {folder}")
    return f"{folder}/{newest}"


def publish_to(spark: SparkSession, data_dir: str, folder: str, readings_dir: str | None = None) -> DataFrame:
    """Save the datasets below ``folder`` and return their rows per ``dataset`` and ``station``.

    With ``readings_dir``, a saved readings table, the run needs no raw lines
    and saves only what is computed from readings.
    """
    st = SensorStages(spark, data_dir, "publish", readings_dir=readings_dir)
    tables = {} if readings_dir else {"readings": st.readings_out(), "quarantine": st.quarantine}
    tables |= {"fences": st.fences, "index": st.index_out(), "complete": st.complete, "profile": st.profile}
    run, counts = uuid.uuid4().hex, None
    for name, table in tables.items():
        path = f"{name}/{run}"
        table.write.parquet(f"{folder}/{path}")
        saved = spark.read.parquet(f"{folder}/{path}")
        if name == "quarantine":
            saved = lookup_join(saved, st.sets.select("file_id", "station"), "file_id", "left")
        rows = saved.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "station", "n_rows")
        counts = rows if counts is None else counts.unionByName(rows)
    _list_versions(spark, folder, {name: f"{name}/{run}" for name in tables})
    return counts


def _list_versions(spark: SparkSession, folder: str, paths: dict[str, str]) -> None:
    listed = spark.createDataFrame(list(paths.items()), "dataset string, path string")
    listed.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish below the shared folder."""
    return publish_to(spark, data_dir, new_run_dir(spark, "published"))


def published_stages(spark: SparkSession, data_dir: str, folder: str) -> SensorStages:
    """The stages as saved in ``folder``, which is filled first if nothing is published there."""
    if read_if_written(spark, f"{folder}/versions") is None:
        publish_to(spark, data_dir, folder)
    st = SensorStages(spark, data_dir, "published", readings_dir=dataset_path(spark, folder, "readings"))
    for stage in ("fences", "complete", "profile"):
        setattr(st, stage, spark.read.parquet(dataset_path(spark, folder, stage)))
    return st


def publish_results_to(spark: SparkSession, data_dir: str, datasets: str, folder: str) -> DataFrame:
    """Run the graph, forecasting and zoning jobs from the datasets saved in ``datasets`` and save their results in ``folder``.

    Returns ``result``, ``path`` and ``n_rows``.  A later run takes the place of
    an earlier one: ``dataset_path`` names the newest version of a result, and of
    the fitted trees ``models``.
    """
    st = published_stages(spark, data_dir, datasets)
    run = f"runs/{uuid.uuid4().hex}"
    out = f"{folder}/{run}"
    network.score_graph_to(spark, data_dir, f"{out}/score_graph")
    network.write_profile_graph(st, f"{out}/profile_graph")
    forecasting.evaluate_models(st, f"{out}/forecasts")
    forest = TreeModel.load(spark, f"{out}/forecasts/models/forest")
    forecasting.sample_predictions(st, forest).write.parquet(f"{out}/sample")
    catalog.cluster_summary(spark, data_dir).write.parquet(f"{out}/zones")
    graphs = {
        "score_nodes": ("score_graph/nodes", graph_files.SCORE_NODE_SCHEMA), "score_edges": ("score_graph/edges", graph_files.EDGE_SCHEMA),
        "profile_nodes": ("profile_graph/nodes", graph_files.PROFILE_NODE_SCHEMA), "profile_edges": ("profile_graph/edges", graph_files.EDGE_SCHEMA),
    }
    tables = {"rmse": "forecasts/model_rmse", "skipped": "forecasts/skipped_stations", "sample": "sample", "zones": "zones"}
    saved = {name: (path, graph_files.read_semicolon(spark, f"{out}/{path}", schema)) for name, (path, schema) in graphs.items()}
    saved |= {name: (path, spark.read.parquet(f"{out}/{path}")) for name, path in tables.items()}
    _list_versions(spark, folder, {name: f"{run}/{path}" for name, (path, _) in saved.items()} | {"models": f"{run}/forecasts/models"})
    return reduce(DataFrame.unionByName, (
        rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("result"), F.lit(f"{out}/{path}").alias("path"), "n_rows")
        for name, (path, rows) in saved.items()))


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the datasets and the results of all jobs below the shared folder."""
    return publish_results_to(spark, data_dir, new_run_dir(spark, "published"), new_run_dir(spark, "results"))
