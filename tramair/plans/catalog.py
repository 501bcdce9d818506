"""Catalogue jobs: cleaning, level scores, canonical names, summaries and zoning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.operators import catalog as cat
from tramair.operators import zones
from tramair.plans.stages import SensorStages
from tramair.sources.tables import new_run_dir, read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_catalog")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_rules")


def encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every distinct level text of the catalogue."""
    return cat.encode_levels(_catalog(spark, data_dir))


def prepared_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalogue, written once below the shared folder."""
    path = f"{new_run_dir(spark, 'prepare_catalog')}/catalog"
    cat.prepare_catalog(_catalog(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated catalogue with the numeric air score; the written table has the particle score too."""
    return prepared_catalog(spark, data_dir).drop("pollution_particules")


def parse_catalog_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, line, numeric coordinates and score of the cleaned catalogue."""
    return cat.parse_catalog_numbers(cat.prepare_catalog(_catalog(spark, data_dir)))


def canonicalize_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical name of every distinct catalogue station name."""
    return cat.canonical_names(_catalog(spark, data_dir), _rules(spark, data_dir), "nom_de_la_station")


def station_max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per canonical station name, the highest, missing counting as 0.0."""
    return cat.station_max_score(cat.prepare_catalog(_catalog(spark, data_dir)), _rules(spark, data_dir))


def line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and row count per catalogue line."""
    return cat.line_summary(cat.prepare_catalog(_catalog(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable catalogue rows with z-scored latitude, longitude and pollution."""
    return cat.standardize_features(cat.parse_catalog_numbers(cat.prepare_catalog(_catalog(spark, data_dir))))


def kmeans_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means zones (seed 42) of the usable catalogue rows."""
    path = f"{new_run_dir(spark, 'kmeans_zones')}/zones"
    z = zones.kmeans_zones(standardize_features(spark, data_dir))
    z.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean pollution, latitude and longitude of each zone."""
    return zones.cluster_summary(kmeans_zones(spark, data_dir))


def catalog_vs_measured(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Published catalogue score next to the measured mean index of each monitored station."""
    st = SensorStages(spark, data_dir, "catalog_vs_measured", readings_dir=readings_dir)
    measured = st.indexed.groupBy("station").agg(
        F.avg("pollution_index").alias("mean_index"), F.count(F.lit(1)).alias("n_rows")
    )
    scores = cat.station_max_score(cat.prepare_catalog(_catalog(spark, data_dir)), _rules(spark, data_dir))
    return measured.join(scores, "station").select(
        "station", F.col("score").alias("catalog_score"), "mean_index", "n_rows"
    )
