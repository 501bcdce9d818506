"""Stations whose pollution rises and falls together.

Each station's hourly means, less its usual value at that hour of the day, form
one series, whose length the calendar bounds.  Stations are dealt to blocks, which are written
once.  Every pair of blocks is read from there and correlated at once with matrix products,
so no row is made for each hour that two stations share and no series is copied for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramair.operators.batches import bounded_batches
from tramair.sources.tables import materialize

# Stations of one block, on average; two blocks of hourly series are correlated at a time.
BLOCK_STATIONS = 64

# Deviations that differ by no more than this count as constant.
CONSTANT = 1e-9

PAIRS = "station_a string, station_b string, n_hours bigint, correlation double"


def hourly_deviations(indexed: DataFrame) -> DataFrame:
    """``station``, ``slot`` (clock hours since 1970) and ``deviation`` of the hour's mean index from the station's usual one."""
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    hourly = indexed.groupBy("station", (day * 24 + F.hour("ts")).alias("slot")).agg(F.avg("pollution_index").alias("mean"))
    usual = F.avg("mean").over(Window.partitionBy("station", F.pmod("slot", F.lit(24))))
    return hourly.where(F.col("mean").isNotNull()).select("station", "slot", (F.col("mean") - usual).alias("deviation"))


def _dense(rows: list[dict], first: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Deviations by station and hour, 0 where there is none, and where there are some."""
    values, known = np.zeros((len(rows), width)), np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        at = np.asarray(row["slots"]) - first
        values[i, at], known[i, at] = row["deviations"], 1.0
    return values, known


def _correlate(left: list[dict], right: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Common hours and correlation (NaN where undefined) of every station of ``left`` with every one of ``right``."""
    slots = [s for row in left + right for s in (np.min(row["slots"]), np.max(row["slots"]))]
    size = min(slots), max(slots) - min(slots) + 1
    (x, in_x), (y, in_y) = _dense(left, *size), _dense(right, *size)
    n = in_x @ in_y.T
    shared = np.maximum(n, 1)
    sum_x, sum_y, square_x, square_y = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
    spread_x, spread_y = square_x - sum_x ** 2 / shared, square_y - sum_y ** 2 / shared
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - sum_x * sum_y / shared) / np.sqrt(spread_x * spread_y)
    # sums lose the digits of small spreads, so these pairs are computed from their own hours
    small = (spread_x <= 1e-6 * square_x + 1e-14 * n) | (spread_y <= 1e-6 * square_y + 1e-14 * n)
    for i, j in np.argwhere(small & (n > 1)):
        both = (in_x[i] > 0) & (in_y[j] > 0)
        a, b = x[i, both], y[j, both]
        constant = min(np.ptp(a), np.ptp(b)) <= CONSTANT
        found[i, j] = np.nan if constant else np.corrcoef(a, b)[0, 1]
    return n.astype(np.int64), np.clip(found, -1.0, 1.0)


def _series(block: pa.ListScalar) -> list[dict]:
    """The stations of a block in order, with their hours and deviations as arrays."""
    names, slots, deviations = (block.values.field(c) for c in ("station", "slots", "deviations"))
    rows = [{"station": name.as_py(), "slots": s.values.to_numpy(), "deviations": d.values.to_numpy()}
            for name, s, d in zip(names, slots, deviations)]
    return sorted(rows, key=lambda r: r["station"])


def station_correlations(indexed: DataFrame, block_stations: int = BLOCK_STATIONS) -> DataFrame:
    """Correlation of the hourly deviations of every two stations with at least two hours in common.

    ``station_a`` comes before ``station_b``; ``correlation`` is null where one
    of the stations does not vary over the common hours.
    """
    series = hourly_deviations(indexed).groupBy("station").agg(F.collect_list(F.struct(F.col("slot").cast("int").alias("slot"), "deviation")).alias("hours"))
    blocks = max(1, -(-indexed.select("station").distinct().count() // block_stations))
    own = F.pmod(F.xxhash64("station"), F.lit(blocks)).cast("int")
    dealt = series.select(own.alias("low"), F.struct("station", F.col("hours.slot").alias("slots"), F.col("hours.deviation").alias("deviations")).alias("s"))
    dealt = materialize(dealt.groupBy("low").agg(F.collect_list("s").alias("left")), "station_blocks")
    pairs = dealt.join(dealt.select(F.col("low").alias("high"), F.col("left").alias("right")), F.col("low") <= F.col("high"))

    def correlate(batches):
        for batch in batches:
            for low, high, left, right in zip(*(batch.column(c) for c in ("low", "high", "left", "right"))):
                left, right = _series(left), _series(right)
                n, found = _correlate(left, right)
                i, j = np.nonzero((n >= 2) & ((low != high) | (np.arange(len(left))[:, None] < np.arange(len(right)))))
                names = [sorted((left[a]["station"], right[b]["station"])) for a, b in zip(i, j)]
                yield pa.RecordBatch.from_pydict({
                    "station_a": pa.array([a for a, _ in names], pa.string()), "station_b": pa.array([b for _, b in names], pa.string()),
                    "n_hours": n[i, j], "correlation": pa.array(found[i, j], from_pandas=True)})

    bounded_batches(indexed.sparkSession)
    return pairs.mapInArrow(correlate, PAIRS)
