"""Linking the spellings of a station's name.

Two names are one station if they share a plain form: letters and digits only,
in lower case and without accents.  A name has the plain form of its own
and that of its canonical name, and links pass on from name to name.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tramair.operators.catalog import canonical_names
from tramair.operators.components import component_roots


def plain_form(name: str) -> str:
    """Letters and digits of a name, in lower case and without accents."""
    apart = unicodedata.normalize("NFD", name.lower())
    return "".join(c for c in apart if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(StringType())
def _plain_forms(names: pd.Series) -> pd.Series:
    return names.map(plain_form)


def link_names(names: DataFrame, rules: DataFrame, preferred: str) -> DataFrame:
    """Add ``station``, the spelling to use for each ``name`` and all names linked to it.

    It is the first by code point among those where the boolean column
    ``preferred`` holds, or among all if there are none.  Every name is linked to the
    first one of its plain form only, so common forms make no pairs.
    """
    canonical = canonical_names(names, rules)
    forms = canonical.select("name", F.explode(F.array("name", "canonical_name")).alias("spelling"))
    forms = forms.select("name", _plain_forms("spelling").alias("form")).where(F.col("form") != "")
    first = forms.groupBy("form").agg(F.min("name").alias("first"))
    edges = forms.join(first, "form").select(F.col("first").alias("u"), F.col("name").alias("v"))
    rooted = names.join(component_roots(edges).withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    chosen = rooted.groupBy("root").agg(F.coalesce(F.min(F.when(F.col(preferred), F.col("name"))), F.min("name")).alias("station"))
    return rooted.join(chosen, "root").drop("root")
