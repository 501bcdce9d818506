"""Node and edge files for graph viewers.

Graphs are written as ``;``-separated text with a header, one folder for the
nodes and one for the edges, replacing earlier content.  Text fields holding
the separator or quotes are quoted (quotes doubled), so they read back
unchanged.  Files are written in parallel, one per partition; pass
``single_file=True`` only for small graphs that a viewer must open as one
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {"header": "true", "sep": ";", "quote": '"', "escape": '"'}

SCORE_NODE_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Label", T.StringType()),
        T.StructField("Ligne", T.StringType()),
        T.StructField("Pollution_Score", T.DoubleType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("Source", T.LongType()),
        T.StructField("Target", T.LongType()),
        T.StructField("Type", T.StringType()),
    ]
)

HOUR_COLUMNS = tuple(f"P_{h:02d}h" for h in range(24))

PROFILE_NODE_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Label", T.StringType()),
        T.StructField("Ligne", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in HOUR_COLUMNS]
)


def write_semicolon(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as ``;``-separated text with a header, overwriting ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_semicolon(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by ``write_semicolon``."""
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def export_score_nodes(vertices: DataFrame, out_dir: str, single_file: bool = False) -> str:
    """Write scored vertices (station_id, station, lines, score) to ``<out_dir>/nodes``."""
    path = f"{out_dir.rstrip('/')}/nodes"
    write_semicolon(
        vertices.selectExpr(
            "station_id AS Id", "station AS Label", "lines AS Ligne", "score AS Pollution_Score"
        ),
        path,
        single_file,
    )
    return path


def export_profile_nodes(vertices: DataFrame, out_dir: str, single_file: bool = False) -> str:
    """Write profile vertices (station_id, station, lines, P_00h..P_23h) to ``<out_dir>/nodes``."""
    path = f"{out_dir.rstrip('/')}/nodes"
    cols = ["station_id AS Id", "station AS Label", "lines AS Ligne"] + list(HOUR_COLUMNS)
    write_semicolon(vertices.selectExpr(*cols), path, single_file)
    return path


def export_edges(edges: DataFrame, out_dir: str, edge_type: str | None = None,
                 single_file: bool = False) -> str:
    """Write edges (src_id, dst_id, label) to ``<out_dir>/edges``.

    ``edge_type`` replaces every label with one constant, as the profile graph
    does with ``connexion``.
    """
    path = f"{out_dir.rstrip('/')}/edges"
    kind = F.col("label") if edge_type is None else F.lit(edge_type)
    write_semicolon(
        edges.select(F.col("src_id").alias("Source"), F.col("dst_id").alias("Target"), kind.alias("Type")), path, single_file
    )
    return path
