"""Telling rows apart by their content, so that a few can be found again in a large table without copying it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramair.operators.joins import lookup_join

KEY = ["__key", "__key2"]


def with_content_key(rows: DataFrame) -> DataFrame:
    """Add a 128-bit key that only rows equal in every column share; maps, which cannot be hashed, are left out."""
    values = [F.col(f"`{f.name}`") for f in rows.schema.fields if not isinstance(f.dataType, T.MapType)]
    return rows.withColumns({"__key": F.xxhash64(*values), "__key2": F.xxhash64(F.lit(1), *values)})


def without_copies(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row for each key; ``repeated`` lists the keys of several rows, so only those rows are shuffled."""
    if repeated.isEmpty():
        return keyed
    marked = lookup_join(keyed, repeated.select(*KEY, F.lit(True).alias("__repeated")), KEY, "left")
    copies = marked.where(F.col("__repeated")).dropDuplicates(KEY)
    return marked.where(F.col("__repeated").isNull()).unionByName(copies).drop("__repeated")
