"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a text's most frequent 1- to 3-letter sequences in
order of frequency.  A document is given the language whose profile lies
nearest in out-of-place distance: the sum, over the document's own profile, of
how far each n-gram is from its place in the language's profile, with the
profile length for an n-gram that is missing there.

Defined results for odd input: a null text, or one without a letter, has the
language ``und`` and score 0; ties go to the alphabetically first language; an
empty training table leaves every text ``und``; repeated rows and extra
columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramair.llm.batches import small_batches

PROFILE_LENGTH = 400
UNDETERMINED = "und"

# The profiles are sent to every executor; one language takes a few kilobytes.
MAX_LANGUAGES = 10_000

_BITS = 21  # a code point fits in 21 bits, so three of them fit in one long


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def text_ngrams(text: str | None) -> np.ndarray:
    """Every 1- to 3-letter sequence of a text, words padded with a space, packed into longs."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True  # one space before every word and after the last one
    codes, letter = np.where(letter, codes, 32)[keep], letter[keep]
    pairs = (codes[:-1] << _BITS) | codes[1:]
    triples = (pairs[:-1] << _BITS) | codes[2:]
    return np.concatenate([codes[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]])


def _profile(grams: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by the n-gram itself."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:length]]


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                      length: int = PROFILE_LENGTH) -> DataFrame:
    """One row ``(lang, gram, place)`` for each of a language's ``length`` most frequent n-grams.

    Counts come from every labelled row; each task sums its own texts first,
    so a language that holds most rows costs no more to merge than a rare one.
    """
    small_batches(labelled.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, pd.Series] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                values, counts = np.unique(np.concatenate([text_ngrams(t) for t in texts]), return_counts=True)
                new = pd.Series(counts, index=values)
                totals[name] = totals[name].add(new, fill_value=0) if name in totals else new
        for name, total in totals.items():
            yield pd.DataFrame({"lang": name, "gram": total.index, "n": total.to_numpy().astype("int64")})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length).drop("n")


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text", length: int = PROFILE_LENGTH,
             into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add a language and a score to every row, in columns named by ``into``.

    The score is 1 minus the distance to the chosen profile as a share of the
    largest possible one: 1 for a text ranked exactly like its language, 0 for
    one that shares no n-gram with it.
    """
    spark = docs.sparkSession
    small_batches(spark)
    table = profiles.limit(MAX_LANGUAGES * length + 1).toPandas()
    if len(table) > MAX_LANGUAGES * length:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: the label column does not hold language names")
    names = sorted(table["lang"].unique())
    grams = np.unique(table["gram"].to_numpy("int64"))
    places = np.full((len(grams) + 1, len(names)), -1, "int32")  # last row: in no profile
    places[np.searchsorted(grams, table["gram"]), np.searchsorted(names, table["lang"])] = table["place"] - 1
    model = spark.sparkContext.broadcast((names, grams, places))

    def nearest(text: str | None) -> tuple[str, float]:
        names, grams, places = model.value
        own = _profile(text_ngrams(text), length)
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        at = np.searchsorted(grams, own)
        at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
        theirs = places[at]
        away = np.where(theirs < 0, length, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return names[best], 1.0 - float(away[best]) / (length * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    # marked so that a filter on the result does not compute it twice
    found = docs.withColumn("__language", predict.asNondeterministic()(F.col(text)))
    return found.withColumns({into[0]: F.col("__language.lang_pred"), into[1]: F.col("__language.score")}).drop("__language")
