"""Outlier fences and masking.

For every station and measure, the quartiles ``q1`` and ``q3`` of the values
over the station's whole history give fences ``lo = q1 - 1.5 IQR`` and
``hi = q3 + 1.5 IQR``; ``lo`` is floored at 0 for every measure except TEMP.
Values strictly outside the fences, and NaN, are masked to null; the row is
kept.

Two quartile flavours are offered:

* ``approx_fences`` -- a mergeable quantile sketch with a given rank error,
  one partial aggregate per partition, with a column for each measure;
* ``exact_fences`` -- observed values at ranks ``ceil(p n)``.  The history of a
  station of up to ``WHOLE_ROWS`` readings is sorted in one task.  For a longer one, a fine sketch
  first brackets each quartile between two values; one more pass counts the
  values below the bracket and aggregates the few values inside it by
  distinct value, and a window over that small table finds the exact rank.
  No task ever holds more than that many readings of a station, however skewed the
  stations are.  A bracket that misses is widened for that group only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramair.functions.measures import MEASURES
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

KEYS = ("station", "measure")
QUARTILES = (0.25, 0.75)

# Readings of one station that a task sorts at once.
WHOLE_ROWS = 100_000


def station_measures(readings: DataFrame, sets: DataFrame) -> DataFrame:
    """``(station, measure)`` pairs carried by some file of a station that has readings."""
    carried = sets.select("station", F.explode("measures").alias("measure")).distinct()
    present = readings.select("station").distinct()
    return carried.join(present, "station", "left_semi")


def _fence_columns(df: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    floored = F.when(F.col("measure") == "TEMP", lo).otherwise(F.greatest(lo, F.lit(0.0)))
    return df.withColumn("lo", F.when(F.col("q1").isNotNull(), floored)).withColumn(
        "hi", F.col("q3") + F.lit(1.5) * iqr
    )


def _finish(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    out = pairs.join(stats, list(KEYS), "left").select(
        "station",
        "measure",
        F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
    )
    return _fence_columns(out)


def _clean(m: str) -> Column:
    """The measure's values that count: neither null nor NaN."""
    return F.when(~F.isnan(m), F.col(m))


def _per_measure(wide: DataFrame, *names: str) -> DataFrame:
    """One row per station and measure from the columns ``<name>_<measure>`` of one row per station."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{n}_{m}").alias(n) for n in names]) for m in MEASURES])
    return wide.select("station", F.inline(cells))


def _sketched(readings: DataFrame, probs, accuracy: int) -> DataFrame:
    """``n_values`` and sketch quantiles ``qs`` per station and measure, from one row per reading."""
    aggregates = [a for m in MEASURES for a in (
        F.count(_clean(m)).alias(f"n_values_{m}"), F.percentile_approx(_clean(m), list(probs), accuracy).alias(f"qs_{m}"))]
    return _per_measure(readings.groupBy("station").agg(*aggregates), "n_values", "qs").where(F.col("n_values") > 0)


def approx_fences(readings: DataFrame, sets: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Fences from sketch quartiles whose rank is within ``relative_error * n``.

    The sketch is built ten times finer, as merging partial sketches adds error.
    """
    stats = _sketched(readings, QUARTILES, int(round(10.0 / relative_error)))
    stats = stats.select(*KEYS, "n_values", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"))
    return _finish(station_measures(readings, sets), stats)


def _inside_brackets(readings: DataFrame, brackets: DataFrame, probs) -> DataFrame:
    """The value at rank ``ceil(p n)`` of every bracket that holds it.

    ``brackets`` has ``KEYS``, ``i`` (which of ``probs``), ``target``, ``lo`` and ``hi``.  A reading stays one
    row while the values below each bracket are counted; only values inside
    a bracket become rows of their own, summed up by distinct value.
    """
    slots = [(m, i) for m in MEASURES for i in range(len(probs))]
    per_station = brackets.groupBy("station").agg(*[
        F.max(F.when((F.col("measure") == m) & (F.col("i") == i), F.struct("lo", "hi"))).alias(f"{m}_{i}") for m, i in slots])
    joined = lookup_join(readings.select("station", *[_clean(m).alias(m) for m in MEASURES]), per_station, "station")
    below = joined.groupBy("station").agg(*[F.count_if(F.col(m) < F.col(f"{m}_{i}.lo")).alias(f"{m}_{i}") for m, i in slots])
    below = below.select("station", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(i).alias("i"), F.col(f"{m}_{i}").alias("below")) for m, i in slots])))
    within = {(m, i): F.col(m).between(F.col(f"{m}_{i}.lo"), F.col(f"{m}_{i}.hi")) for m, i in slots}
    cells = F.array_compact(F.array(*[
        F.when(w, F.struct(F.lit(m).alias("measure"), F.lit(i).alias("i"), F.col(m).alias("value"))) for (m, i), w in within.items()]))
    held = joined.where(reduce(Column.__or__, within.values())).select("station", F.inline(cells)).groupBy(*KEYS, "i", "value").count()
    up_to = F.sum("count").over(Window.partitionBy(*KEYS, "i").orderBy("value")) + F.col("below")
    ranked = held.join(below, [*KEYS, "i"]).join(brackets.select(*KEYS, "i", "target"), [*KEYS, "i"]).withColumn("up_to", up_to)
    reached = (F.col("up_to") >= F.col("target")) & (F.col("below") < F.col("target"))
    return ranked.where(reached).groupBy(*KEYS, "i").agg(F.min("value").alias("q"))


def exact_quartiles(readings: DataFrame, probs=QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles ``q_i`` (observed values at rank ``ceil(p_i n)``) per ``KEYS``.

    Returns ``KEYS, n_values, q_0, q_1, ...``.
    """
    values = readings.select("station", *MEASURES)
    long = materialize(values.groupBy("station").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > WHOLE_ROWS), "long_histories").select("station")
    n_long = long.count()
    if not n_long:
        return _sorted_quartiles(values, probs)
    short = _sorted_quartiles(lookup_join(values, long, "station", "left_anti", max_rows=n_long), probs)
    return short.unionByName(_bracketed_quartiles(lookup_join(values, long, "station", "left_semi", max_rows=n_long), probs, accuracy))


def _sorted_quartiles(values: DataFrame, probs) -> DataFrame:
    """The quantiles of stations whose values fit one task."""
    def ranked(table: pa.Table) -> pa.Table:
        out = []
        for m in MEASURES:
            found = pc.drop_null(table.column(m)).to_numpy()
            found = found[~np.isnan(found)]
            if len(found):
                places = [max(int(np.ceil(p * len(found))), 1) - 1 for p in probs]
                out.append((m, len(found), *np.partition(found, places)[places].tolist()))
        columns = list(zip(*out)) or [()] * (2 + len(probs))
        station = pa.array([table.column("station")[0].as_py()] * len(out), table.schema.field("station").type)
        kinds = [pa.string(), pa.int64(), *[pa.float64()] * len(probs)]
        return pa.table([station, *map(pa.array, columns, kinds)], names)

    names = ["station", "measure", "n_values", *[f"q_{i}" for i in range(len(probs))]]
    schema = T.StructType([values.schema["station"], T.StructField("measure", T.StringType()), T.StructField("n_values", T.LongType()),
                           *[T.StructField(n, T.DoubleType()) for n in names[3:]]])
    return values.groupBy("station").applyInArrow(ranked, schema)


def _bracketed_quartiles(readings: DataFrame, probs, accuracy: int) -> DataFrame:
    """The quantiles of stations of any length.

    A bracket from the sketch that misses its rank is widened tenfold until it holds it.
    """
    margin, found = 3.0 / accuracy, None
    open_ = None
    while open_ is None or not open_.isEmpty():
        bounds = [b for p in probs for b in (max(p - margin, 0.0), min(p + margin, 1.0))]
        rows = readings if open_ is None else readings.join(open_.select("station").distinct(), "station", "left_semi")
        sketch = _sketched(rows, bounds, accuracy)
        limits = F.posexplode(F.array(*[F.struct(
            F.ceil(F.lit(float(p)) * F.col("n_values")).alias("target"),
            (F.lit(float("-inf")) if margin >= 1 else F.col("qs")[2 * i]).alias("lo"),
            (F.lit(float("inf")) if margin >= 1 else F.col("qs")[2 * i + 1]).alias("hi")) for i, p in enumerate(probs)]))
        brackets = sketch.select(*KEYS, "n_values", limits.alias("i", "b")).select(*KEYS, "n_values", "i", "b.*")
        if open_ is not None:
            brackets = brackets.join(open_, [*KEYS, "i"], "left_semi")
        brackets = materialize(brackets, "quartile_brackets")
        ranked = brackets.join(_inside_brackets(rows, brackets, probs), [*KEYS, "i"], "left")
        ranked = materialize(ranked.select(*KEYS, "n_values", "i", "q"), "quartile_ranks")
        found = ranked if found is None else found.unionByName(ranked)
        open_, margin = ranked.where(F.col("q").isNull()).select(*KEYS, "i"), margin * 10
    return found.groupBy(*KEYS).agg(
        F.max("n_values").alias("n_values"), *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q_{i}") for i in range(len(probs))])


def exact_fences(readings: DataFrame, sets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fences from exact quartiles at ranks ``ceil(0.25 n)`` and ``ceil(0.75 n)``."""
    qs = exact_quartiles(readings, QUARTILES, accuracy).select(
        *KEYS, "n_values", F.col("q_0").alias("q1"), F.col("q_1").alias("q3")
    )
    return _finish(station_measures(readings, sets), qs)


def wide_fences(fences: DataFrame) -> DataFrame:
    """One row per station with ``lo_<M>`` and ``hi_<M>`` for each measure."""
    aggs = []
    for m in MEASURES:
        aggs.append(F.max(F.when(F.col("measure") == m, F.col("lo"))).alias(f"lo_{m}"))
        aggs.append(F.max(F.when(F.col("measure") == m, F.col("hi"))).alias(f"hi_{m}"))
    return fences.groupBy("station").agg(*aggs)


def _keep(m: str) -> F.Column:
    return F.col(m).between(F.col(f"lo_{m}"), F.col(f"hi_{m}")) & ~F.isnan(m)


def mask_outliers(readings: DataFrame, fences: DataFrame) -> DataFrame:
    """Null every value outside its station's fences (or NaN); keep every row and column."""
    joined = lookup_join(readings, wide_fences(fences), "station", "left")
    return joined.withColumns({m: F.when(_keep(m), F.col(m)) for m in MEASURES}).select(
        *readings.columns
    )


def masked_value_counts(readings: DataFrame, fences: DataFrame) -> DataFrame:
    """Per station and measure: values lost to masking, next to the fences used."""
    joined = lookup_join(readings, wide_fences(fences), "station", "left")
    lost = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                (F.col(m).isNotNull() & ~F.coalesce(_keep(m), F.lit(False))).alias("lost"),
            )
            for m in MEASURES
        ]
    )
    counts = (
        joined.select("station", F.inline(lost))
        .groupBy("station", "measure")
        .agg(F.count_if("lost").alias("masked"))
    )
    return fences.join(counts, list(KEYS), "left").select(
        "station", "measure", "n_values",
        F.coalesce("masked", F.lit(0)).cast("bigint").alias("masked"), "lo", "hi",
    )
