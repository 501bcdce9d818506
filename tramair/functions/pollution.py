"""The weighted pollution index.

Each carried measure is turned into a score and weighted; the weighted sum is
divided by ``W``, the weight sum of the measures the reading's file carries.
A null value (missing or masked) scores 0 but keeps its weight in ``W``; a
measure the file does not carry is left out of ``W``.  With ``W = 0`` the
index is 0.0.  The index is never null and is not capped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of each measure in the index.
INDEX_WEIGHTS = {
    "NO2": 0.20,
    "PM10": 0.15,
    "PM2_5": 0.35,
    "NO": 0.10,
    "CO2": 0.10,
    "TEMP": 0.05,
    "HUMI": 0.05,
}


def measure_score(measure: str, value: Column) -> Column:
    """Score of one measure value; null stays null."""
    if measure == "NO2":
        return value / F.lit(200.0)
    if measure == "PM10":
        return value / F.lit(50.0)
    if measure == "PM2_5":
        return value / F.lit(25.0)
    if measure == "NO":
        return value / F.lit(400.0)
    if measure == "CO2":
        return F.greatest(value - F.lit(400.0), F.lit(0.0)) / F.lit(800.0)
    if measure == "TEMP":
        return F.abs(value - F.lit(20.0)) / F.lit(15.0)
    if measure == "HUMI":
        return F.abs(value - F.lit(50.0)) / F.lit(40.0)
    raise ValueError(f"unknown measure {measure}")


def carried_flags(measures: Column, names=None) -> dict[str, Column]:
    """For each measure, whether an array column names it."""
    return {m: F.coalesce(F.array_contains(measures, m), F.lit(False)) for m in names or INDEX_WEIGHTS}


def weight_sum(carried: dict[str, Column], weights=None) -> Column:
    """Sum of the weights of the carried measures."""
    weights = weights or INDEX_WEIGHTS
    total = F.lit(0.0)
    for m, w in weights.items():
        total = total + F.when(carried[m], F.lit(w)).otherwise(F.lit(0.0))
    return total


def pollution_index(carried: dict[str, Column], weights=None) -> Column:
    """Index of a row whose measure columns are named as in ``INDEX_WEIGHTS``.

    Each flag of ``carried`` is used several times, so it should be a column rather than a search.
    """
    weights = weights or INDEX_WEIGHTS
    total = F.lit(0.0)
    for m, w in weights.items():
        score = F.coalesce(measure_score(m, F.col(m)), F.lit(0.0))
        total = total + F.when(carried[m], F.lit(w) * score).otherwise(F.lit(0.0))
    w_sum = weight_sum(carried, weights)
    return F.when(w_sum > F.lit(0.0), total / w_sum).otherwise(F.lit(0.0))


# Concentrations above which an hour or a day counts as exceeded.
LIMITS = {"NO": 400.0, "NO2": 200.0, "PM10": 50.0, "PM2_5": 25.0, "CO2": 1200.0}
