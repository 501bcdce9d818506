"""Zoning catalogue stations with k-means on standardised position and pollution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z_COLUMNS = ("z_lat", "z_lon", "z_pollution")


def kmeans_zones(standardized: DataFrame, k: int = 2, seed: int = 42, max_iter: int = 20,
                 tol: float = 1e-4) -> DataFrame:
    """Assign each row a cluster; clusters are numbered by ascending mean pollution."""
    vec = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(standardized)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                   predictionCol="raw_cluster", distanceMeasure="euclidean").fit(vec)
    assigned = model.transform(vec).drop("features")
    order = assigned.groupBy("raw_cluster").agg(F.avg("pollution").alias("mp"))
    ranks = order.withColumn(
        "cluster", (F.row_number().over(Window.orderBy("mp", "raw_cluster")) - 1).cast("int")
    )
    return assigned.join(F.broadcast(ranks.select("raw_cluster", "cluster")), "raw_cluster").select(
        "station", "line", "lat", "lon", "pollution", "cluster"
    )


def cluster_summary(zones: DataFrame) -> DataFrame:
    """Per cluster: row count and mean pollution, latitude and longitude."""
    return (
        zones.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("pollution").alias("avg_pollution"),
            F.avg("lat").alias("avg_lat"),
            F.avg("lon").alias("avg_lon"),
        )
        .orderBy("avg_pollution")
    )
