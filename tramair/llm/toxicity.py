"""Toxicity scores from class-conditional Kneser-Ney word models.

Toxic and ordinary documents each get the probability of a word after the word
before it.  An absolute discount moves weight from rarely seen pairs to the
word's own distribution, so expressions made of ordinary words count as well as
single words do.  That distribution is built on continuation counts: the number
of different words that a word follows, not how often it occurs.  Its own
discount goes to a distribution that both classes share; a word seen in no more
than ``DISCOUNT`` contexts of either class therefore says the same for both.

Only words, preceding words and pairs that say more than their defaults are
kept in the model, as summands of one table.  Every executor gets one sorted copy
of it as files, which its tasks map into memory together.  Only a table of more than
``MODEL_ENTRIES`` is joined to the words of each text, which shuffles far more than the texts.

A document's evidence is the largest mean difference of the two log
likelihoods over a window of words, so one insult counts in a long text too.
It is taken twice, from pairs and from the words' own distributions, since few
labelled texts tell little about pairs.  A logistic curve, fitted on labelled
documents that the counts leave out, weighs both into a probability.  When all
texts of a class fall together, counts and curve learn from the same ones.

Defined results for odd input: null and empty texts and texts without a word
get the score of a document without evidence; unlabelled rows are ignored in
training; when one class has no labelled text with a word, every score is the share of
toxic labels (0 without labels); repeated rows are kept.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramair.llm.batches import small_batches
from tramair.llm.words import plain_words
from tramair.sources.tables import materialize

DISCOUNT = 2
WINDOW_WORDS = 8
CALIBRATION_FOLDS = 6  # one of them fits the curve, the others the counts
CALIBRATION_ROWS = 20_000  # about half of each class; the curve has four parameters; this many rows fix them
MODEL_ENTRIES = 200_000_000  # entries of a table that every executor stores, at 12 bytes each
SLICE_ENTRIES = 10_000_000  # entries that pass through the driver at once

MEASURES = ["word_evidence", "pair_evidence", "log_words"]

_SEED = 42
_START, _ANY = 0, 1  # stand for the word before a text's first, and for any word


def _hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w, _SEED) for w in words), np.uint64, len(words))


def _before(words: np.ndarray) -> np.ndarray:
    """The word before each word."""
    return np.concatenate([np.array([_START], np.uint64), words])[:-1]


def _keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of word pairs in the model's table, as ``_key`` makes them."""
    return ((before << np.uint64(21) | before >> np.uint64(43)) ^ word).view("int64")


def _key(before: Column, word: Column) -> Column:
    return F.shiftleft(before, 21).bitwiseOR(F.shiftrightunsigned(before, 43)).bitwiseXOR(word)


def _text_keys(words: np.ndarray) -> np.ndarray:
    """For each word the keys of itself, of the word before it and of both, in three rows."""
    any_word = np.full(len(words), _ANY, np.uint64)
    before = _before(words)
    return np.stack([_keys(any_word, words), _keys(before, any_word), _keys(before, words)])


@dataclass
class WordModel:
    """Log-likelihood differences, toxic less ordinary: ``unseen`` for any word, plus the ``value`` of its keys.

    ``sent`` names the files of the sorted keys and their values if ``table`` is small enough.
    """

    table: DataFrame
    sent: tuple[str, str] | None
    unseen: float


def pair_counts(labelled: DataFrame, text: str = "text", label: str = "toxic") -> DataFrame:
    """How often each word hash follows another in ``toxic`` and in ``ordinary`` documents."""
    small_batches(labelled.sparkSession)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for toxic, texts in batch.groupby(batch["label"] != 0)["text"]:
                words = [_hashes(plain_words(t)) for t in texts]
                before = np.concatenate([_before(w) for w in words])
                rows = pd.DataFrame({"word": np.concatenate(words).view("int64"), "before": before.view("int64")})
                rows = rows.groupby(["word", "before"], sort=False).size().reset_index(name="n")
                found.append(rows.assign(ordinary=rows["n"] * (not toxic), toxic=rows["n"] * toxic).drop(columns="n"))
            if found:
                yield pd.concat(found)

    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text")).dropna()
    return rows.mapInPandas(pairs, "word long, before long, ordinary long, toxic long").groupBy("word", "before").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def word_model(pairs: DataFrame, discount: float = DISCOUNT, max_sent: int = MODEL_ENTRIES) -> WordModel | None:
    """The model of pair counts, sent to the executors up to ``max_sent`` entries; None if a class has no words."""
    classes = ("ordinary", "toxic")
    pairs = materialize(pairs, "word_pairs")
    words = materialize(pairs.groupBy("word").agg(*[F.count_if(F.col(c) > 0).alias(c) for c in classes]),
                        "continuation_counts")
    sizes = words.agg(F.count(F.lit(1)).alias("words"), *[F.sum(c).alias(c) for c in classes],
                      *[F.sum(F.least(c, F.lit(discount))).alias(f"{c}_cut") for c in classes]).first()
    if not sizes.ordinary or not sizes.toxic:
        return None
    shared = (F.col("ordinary") + F.col("toxic") + 1) / F.lit(float(sizes.ordinary + sizes.toxic + sizes.words))
    moved = {c: sizes[f"{c}_cut"] / sizes[c] for c in classes}  # share of the weight that the discount moves
    unseen = math.log(moved["toxic"] / moved["ordinary"])

    telling = F.greatest(*classes) > discount

    def kept(column: str) -> Column:
        return F.greatest(F.col(column) - discount, F.lit(0))

    def difference(name: str) -> Column:
        return F.log(F.col(f"toxic_{name}") / F.col(f"ordinary_{name}"))

    words = words.select("word", telling.alias("telling"), *[
        (kept(c) / float(sizes[c]) + shared * moved[c]).alias(f"{c}_p") for c in classes])
    before = pairs.groupBy("before").agg(F.max(telling).alias("telling"), *[F.sum(c).alias(c) for c in classes],
                                         *[F.sum(F.least(c, F.lit(discount))).alias(f"{c}_cut") for c in classes])
    before = materialize(before.where("telling").select("before", *[f"{c}_cut" for c in classes], *[
        F.when(F.col(c) > 0, F.col(f"{c}_cut") / F.col(c)).otherwise(1.0).alias(f"{c}_moved") for c in classes]), "preceding_words")
    # how far a pair's own count lifts it above what the word's distribution gives it
    lift = {c: F.log1p(kept(c) / (F.greatest(f"{c}_cut", F.lit(1)) * F.col(f"{c}_p"))) for c in classes}
    table = materialize(
        words.where("telling").select(_key(F.lit(_ANY), F.col("word")).alias("key"), (difference("p") - unseen).alias("value"))
        .unionByName(before.select(_key(F.col("before"), F.lit(_ANY)).alias("key"), difference("moved").alias("value")))
        .unionByName(pairs.where(telling).join(words.drop("telling"), "word").join(before, "before").select(
            _key(F.col("before"), F.col("word")).alias("key"), (lift["toxic"] - lift["ordinary"]).alias("value")))
        .withColumn("value", F.col("value").cast("float")), "word_model")
    entries = table.count()
    return WordModel(table, _sent(table, entries) if entries <= max_sent else None, unseen)


def _sent(table: DataFrame, entries: int) -> tuple[str, str]:
    """Add the table's sorted keys and their values to the session's files, slice by slice; Spark removes them when it stops."""
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    names = tuple(f"{part}-{uuid.uuid4().hex}" for part in ("keys", "values"))
    slices = max(1, -(-entries // SLICE_ENTRIES))
    bounds = [i * (1 << 64) // slices - (1 << 63) for i in range(slices + 1)]  # keys are hashes, so slices are about equal
    with open(f"{folder}/{names[0]}", "wb") as keys_file, open(f"{folder}/{names[1]}", "wb") as values_file:
        for low, end in zip(bounds, bounds[1:]):
            found = table.where(F.col("key").between(low, end - 1)).toArrow()
            keys = found["key"].to_numpy()
            order = np.argsort(keys)
            keys[order].tofile(keys_file)
            found["value"].to_numpy()[order].tofile(values_file)
    for name in names:
        table.sparkSession.sparkContext.addFile(f"{folder}/{name}")
    return names


def _mapped(name: str, dtype: str) -> np.ndarray:
    path = SparkFiles.get(name)
    return np.asarray(np.memmap(path, dtype, "r")) if os.path.getsize(path) else np.empty(0, dtype)


def _with_entries(docs: DataFrame, table: DataFrame, text: str) -> DataFrame:
    """Add ``__entries``, the rows of ``table`` for the keys of each text, by a join."""
    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for digest, t in zip(batch["digest"], batch["text"]):
                yield pd.DataFrame({"__digest": digest, "key": np.unique(_text_keys(_hashes(plain_words(t))))})

    digest = F.md5(F.col(text))
    keys = docs.select(digest.alias("digest"), F.col(text).alias("text")).dropna().mapInPandas(wanted, "__digest string, key long")
    entries = keys.join(table, "key").groupBy("__digest").agg(F.sort_array(F.collect_set(F.struct("key", "value"))).alias("__entries"))
    return docs.join(entries, digest == F.col("__digest"), "left").drop("__digest")


def with_evidence(docs: DataFrame, model: WordModel, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Add the largest mean log-likelihood difference of a window, and the logarithm of the text's length.

    The difference is ``__word_evidence`` for words on their own and
    ``__pair_evidence`` for words after the word before; ``__log_words`` is the length.
    """
    small_batches(docs.sparkSession)
    sent, unseen = model.sent, model.unseen

    def evidence(text: str | None, known: np.ndarray, values: np.ndarray) -> tuple[float, ...]:
        own = _hashes(plain_words(text))
        if not len(own):
            return 0.0, 0.0, 0.0
        each = np.zeros((3, len(own)))
        if len(known):
            keys = _text_keys(own)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            each = np.where(known[at] == keys, values[at], 0.0)
        n = min(window, len(own))
        total = np.cumsum(np.pad([each[0] + unseen, each.sum(axis=0) + unseen], ((0, 0), (1, 0))), axis=1)
        return *((total[:, n:] - total[:, :-n]).max(axis=1) / n).tolist(), math.log(len(own))

    result = ", ".join(f"{c} double" for c in MEASURES)
    if sent is not None:
        @F.pandas_udf(result)
        def measure(texts: pd.Series) -> pd.DataFrame:
            known, values = _mapped(sent[0], "int64"), _mapped(sent[1], "float32")
            return pd.DataFrame([evidence(t, known, values) for t in texts], columns=MEASURES)

        found = docs.withColumn("__toxicity", measure(F.col(text)))
    else:
        @F.pandas_udf(result)
        def measure_joined(texts: pd.Series, keys: pd.Series, values: pd.Series) -> pd.DataFrame:
            none = np.empty(0, "int64")
            return pd.DataFrame([evidence(t, *((none, none) if k is None else (k, v))) for t, k, v in zip(texts, keys, values)],
                                columns=MEASURES)

        found = _with_entries(docs, model.table, text).withColumn(
            "__toxicity", measure_joined(F.col(text), F.col("__entries.key"), F.col("__entries.value"))).drop("__entries")
    return found.withColumns({f"__{c}": F.col(f"__toxicity.{c}") for c in MEASURES}).drop("__toxicity")


def fit_curve(measures: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge so that separable labels stay finite."""
    x = np.column_stack([np.ones(len(toxic)), measures])
    ridge, w = np.diag([1e-6] + [1e-2] * measures.shape[1]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + ridge, x.T @ (weight * (toxic - p)) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _calibration_fold(sizes: dict[tuple[int, int], int]) -> int | None:
    """The first fold with both classes in it and outside it, from the rows by fold and class."""
    folds = [{f for f, c in sizes if c == toxic} for toxic in (0, 1)]
    return min((f for f in folds[0] & folds[1] if all(len(x) > 1 for x in folds)), default=None)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic") -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic), learned from ``labelled`` texts."""
    labels = labelled.select((F.col(label).cast("int") != 0).cast("int").alias("toxic"), F.col(text).alias("text")).dropna()
    rows = labels.where(F.col("text").rlike(r"[A-Za-z0-9]|[^\x00-\x7F]")).withColumns({  # texts with a word
        "fold": F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)).cast("int"),  # copies of a text fall in one fold
        "draw": F.shiftrightunsigned(F.xxhash64(F.lit(_SEED), "text"), 11) / float(1 << 53)})
    found = rows.groupBy("fold", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("first")).collect()
    if len({r.toxic for r in found}) < 2:
        share = labels.agg(F.avg("toxic")).first()[0]
        return docs.withColumn("score", F.lit(float(share or 0.0)))

    fold = _calibration_fold({(r.fold, r.toxic): r.n for r in found})
    counted, fitted = (rows, rows) if fold is None else (rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold))
    model = word_model(pair_counts(counted))
    # each class gives the texts first in hash order, and its weight is that of all its rows
    own = [[r for r in found if r.toxic == toxic and fold in (None, r.fold)] for toxic in (0, 1)]
    sizes = [sum(r.n for r in part) for part in own]
    until = [max(CALIBRATION_ROWS / 2 / n, min(r.first for r in part)) for n, part in zip(sizes, own)]
    drawn = fitted.where(F.col("draw") <= F.when(F.col("toxic") == 1, until[1]).otherwise(until[0]))
    columns = [f"__{c}" for c in MEASURES]
    sample = with_evidence(drawn, model).select("toxic", *columns).toPandas()
    toxic = sample["toxic"].to_numpy("int64")
    w = fit_curve(sample[columns].to_numpy("float64"), toxic, (np.array(sizes) / np.bincount(toxic))[toxic]).tolist()
    power = sum((F.col(c) * x for c, x in zip(columns, w[1:])), F.lit(w[0]))
    return with_evidence(docs, model, text).withColumn("score", 1 / (1 + F.exp(-power))).drop(*columns)
