"""Reading delimited sensor files and catalogues.

Measures are read as text (no schema inference pass) and converted by
``functions.measures``.  The reader can also drop lines equal in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    keep_duplicates: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Read delimited text with a header line.

    ``keep_duplicates=False`` removes rows equal in every column, comparing
    nulls as equal.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", infer_schema)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return df if keep_duplicates else df.dropDuplicates()
