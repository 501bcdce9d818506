"""Scores for the catalogue's free-text pollution levels.

The text is upper-cased with full Unicode case mapping, then the first rule
whose substring occurs anywhere decides the score.  Anything else, ``pas de
données`` included, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level rules in priority order: substring of the upper-cased text, score.
LEVEL_RULES = (
    ("ÉLEVÉE", 1.0),
    ("MOYENNE", 0.75),
    ("FAIBLE", 0.5),
    ("AÉRIENNE", 0.25),
    ("AERIENNE", 0.25),
)


def level_score(text: Column, rules=LEVEL_RULES) -> Column:
    """Map a level text to its score, or null when no rule matches."""
    upper = F.upper(text)
    expr = None
    for needle, score in rules:
        cond = upper.contains(needle)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(None).cast("double"))
