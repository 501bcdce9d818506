"""Mixing document sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they are), made to sum to 1.  The
exponent is bisected until the mixture meets a target entropy, or until no
source is repeated more than a limit allows.

The weights are realised exactly: every source is a fixed random permutation
of its documents, read as often as its weight asks, and the mixture is cut into
blocks that each hold every source in proportion.  Unless a token budget is
given, it is the smallest one that uses every document at least once.  A budget
that would repeat a source more than ``max_passes`` times is cut down to that.

Defined results for odd input: a null source is a source of its own; a null
text has no tokens; documents without tokens go where their neighbours in the
permutation go, and a source without any token is used once, spread over the mixture; repeated rows are
documents of their own; an empty table gives an empty mixture.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramair.llm.columns import split_words
from tramair.llm.row_keys import KEY, with_content_key, without_copies
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

MAX_PASSES = 2.0
BLOCK_TOKENS = 1_000_000
SEED = 42

_LEVELS = 4  # bisection steps settled by one pass over the sources
_CELL_ROWS = 10_000


def _totals(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Sums of ``share ** e`` and of ``share ** e * ln(share)`` for each exponent, in one pass."""
    sums = []
    for e in exponents:
        power = F.pow("share", F.lit(e))
        sums += [F.sum(power), F.sum(power * F.log("share"))]
    row = shares.agg(*sums).first()
    return list(zip(row[::2], row[1::2]))


def bisect_exponent(shares: DataFrame, entropy: float | None = None, max_passes: float = MAX_PASSES) -> float:
    """The smallest exponent from 0 to 1 that meets the target.

    ``entropy`` is the mixture's least uneven spread, as a share of the largest
    possible entropy; without it, a source may be read ``max_passes`` times as
    often as the least repeated one.
    """
    ends = shares.agg(F.count(F.lit(1)).alias("n"), F.min("share").alias("low"), F.max("share").alias("high")).first()
    if ends.n < 2:
        return 1.0

    def too_even(e: float, total: float, weighted: float) -> bool:
        if entropy is not None:
            return math.log(total) - e * weighted / total > entropy * math.log(ends.n)
        return (ends.high / ends.low) ** (1 - e) > max_passes

    low, high = 0.0, 1.0
    while high - low > 1e-6:
        inner = [low + (high - low) * i / 2**_LEVELS for i in range(1, 2**_LEVELS)]
        sums = _totals(shares, inner) if entropy is not None else [(1.0, 0.0)] * len(inner)
        for _ in range(_LEVELS):
            middle = len(inner) // 2
            if too_even(inner[middle], *sums[middle]):
                low, inner, sums = inner[middle], inner[middle + 1:], sums[middle + 1:]
            else:
                high, inner, sums = inner[middle], inner[:middle], sums[:middle]
    return high


def source_weights(tokens: DataFrame, entropy: float | None = None, max_passes: float = MAX_PASSES,
                   budget: int | None = None) -> tuple[DataFrame, float]:
    """Per ``source``: ``total`` tokens, ``weight`` and ``passes``; and the mixture's token budget."""
    totals = materialize(tokens.groupBy("source").agg(F.sum("n_tokens").alias("total")), "source_totals")
    everything = float(totals.agg(F.sum("total")).first()[0] or 0)
    shares = totals.where(F.col("total") > 0).withColumn("share", F.col("total") / everything) if everything else None
    exponent = bisect_exponent(shares, entropy, max_passes) if shares is not None else 1.0
    power = F.when(F.col("total") > 0, F.pow(F.col("total") / max(everything, 1.0), F.lit(exponent))).otherwise(0.0)
    weighted = totals.withColumn("power", power)
    norm = float(weighted.agg(F.sum("power")).first()[0] or 1.0)
    weighted = weighted.withColumn("weight", F.col("power") / norm).drop("power")
    if budget is None:
        used_once = weighted.where(F.col("total") > 0).agg(F.max(F.col("total") / F.col("weight"))).first()[0]
        size = float(used_once or 0.0) * (1 + 1e-9)
    else:
        most = weighted.where(F.col("total") > 0).agg(F.max(F.col("weight") / F.col("total"))).first()[0]
        size = min(float(budget), max_passes / most) if most else 0.0
    passes = F.when(F.col("total") > 0, F.col("weight") * size / F.col("total")).otherwise(1.0)
    return weighted.withColumn("passes", passes), size


def _draw(*columns: str | Column) -> Column:
    return F.xxhash64(*columns, F.lit(SEED))


def mixture(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
            entropy: float | None = None, max_passes: float = MAX_PASSES, budget: int | None = None,
            block_tokens: int = BLOCK_TOKENS, carry: Sequence[str] = ()) -> DataFrame:
    """The mixture's order: one row for each reading of a document.

    ``pass`` counts a document's readings from 0, ``block`` and ``position``
    give its place in the mixture, and ``weight`` its source's share of it.
    Columns named in ``carry`` are handed on.
    """
    tokens = materialize(docs.select(
        F.col(doc_id), *carry, F.col(source).alias("source"), F.size(split_words(F.col(text))).cast("long").alias("n_tokens"),
        _draw(doc_id, text).alias("draw"),
    ), "document_tokens")
    weights, size = source_weights(tokens, entropy, max_passes, budget)
    weights = materialize(weights, "source_weights")

    # a document's place in its source's permutation, in tokens: sums of cells, then sums within a cell
    cells = tokens.count() // _CELL_ROWS + 1
    placed = tokens.withColumn("cell", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(cells)))
    by_cell = placed.groupBy("source", "cell").agg(F.sum("n_tokens").alias("cell_tokens"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    by_cell = by_cell.withColumn("offset", F.coalesce(F.sum("cell_tokens").over(earlier), F.lit(0))).drop("cell_tokens")
    by_cell = by_cell.withColumnsRenamed({"source": "__source", "cell": "__cell"})
    within = Window.partitionBy("source", "cell").orderBy("draw", doc_id).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    placed = placed.join(by_cell, F.col("source").eqNullSafe(F.col("__source")) & (F.col("cell") == F.col("__cell")))
    weights = weights.withColumnRenamed("source", "__weighted")
    placed = lookup_join(placed, weights, F.col("source").eqNullSafe(F.col("__weighted")))

    share = F.when(F.col("total") > 0, (F.col("offset") + F.col("before")) / F.col("total")).otherwise(
        F.shiftrightunsigned("draw", 11) / float(1 << 53))
    last = F.ceil(F.col("passes") - share).cast("int") - 1  # readings start at pass + share < passes
    read = placed.withColumn("share", share).where(last >= 0).withColumn("pass", F.explode(F.sequence(F.lit(0), last)))
    blocks = max(1, math.ceil(size / block_tokens))
    block = F.least(F.floor((F.col("pass") + F.col("share")) / F.col("passes") * blocks), F.lit(blocks - 1))
    order = Window.partitionBy("block").orderBy(_draw("draw", "pass"), doc_id, "pass")
    return read.withColumn("block", block).withColumn("position", F.row_number().over(order) - 1).select(
        doc_id, *carry, F.col("source").alias(source), "pass", "block", "position", "n_tokens", "weight")


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The mixture with all columns of the documents, and ``pass``, ``block`` and ``position``.

    Columns of the documents that have these names are replaced.
    """
    rows = with_content_key(docs.drop("pass", "block", "position"))
    order = materialize(mixture(rows, doc_id, carry=KEY, **options).select(*KEY, "pass", "block", "position"), "mixture")
    # each of several equal rows has readings of its own, all taken from one of them
    repeated = materialize(rows.groupBy(*KEY).count().where(F.col("count") > 1), "repeated_documents")
    return without_copies(rows, repeated).join(order, KEY).drop(*KEY)
