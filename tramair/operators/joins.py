"""Joining large fact tables to per-key lookup tables.

A lookup side (per file, per station, per station and measure) is broadcast
only after its size has been bounded: its row count (measured, or a known
upper bound) times an estimate of its row width must stay under a byte
budget.  Beyond that the join is a plain shuffle join; adaptive query
execution then splits skewed partitions, such as a hub station holding a
large share of all readings, across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup table, in rows, that is ever shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

# Largest estimated lookup size, in bytes, that is shipped to every executor.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_width(dtype: T.DataType) -> int:
    """Rough in-memory bytes of one value of ``dtype`` (strings and arrays assumed short)."""
    if isinstance(dtype, T.StructType):
        return sum(estimated_width(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return 16 + 32 * estimated_width(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return 16 + 24 * (estimated_width(dtype.keyType) + estimated_width(dtype.valueType))
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 40
    return 8


def broadcast_row_limit(lookup: DataFrame) -> int:
    """How many rows of ``lookup`` fit the broadcast budget."""
    width = max(1, estimated_width(lookup.schema))
    return min(BROADCAST_ROW_LIMIT, BROADCAST_BYTE_LIMIT // width)


def lookup_join(fact: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int | None = None) -> DataFrame:
    """Join ``fact`` to ``lookup``, broadcasting ``lookup`` only when it is small.

    ``max_rows`` is a known upper bound on the lookup's row count; without it
    the lookup is counted, so it should be cheap to count: a dimension table
    or a materialised aggregate.
    """
    limit = broadcast_row_limit(lookup)
    rows = max_rows if max_rows is not None and max_rows <= limit else lookup.count()
    if rows <= limit:
        return fact.join(F.broadcast(lookup), on, how)
    return fact.join(lookup, on, how)
