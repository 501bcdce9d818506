"""Finding benchmark items inside training documents.

The items form an inverted index with BM25 weights, each divided by the item's
score against itself, so an item quoted in full scores 1.  Every document is
read as overlapping passages, and every passage is a query: all items above the
threshold are retrieved with block maxima and then checked word for word, the
question and the answer each on its own.

Retrieval follows block-max WAND, a batch of passages at a time.  Frequent words
have long posting lists, which are not read: a table of their largest weight in
each block of items bounds what they can add.  Short lists are read in full,
and only items whose sum and bound reach the threshold are scored exactly.

Defined results for odd input: null and empty documents hold no item; null and
empty items are never found; repeated items are each reported; an empty
benchmark gives no matches.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.llm.batches import small_batches
from tramair.llm.words import plain_words

K1, B = 1.2, 0.75
MIN_SCORE = 0.75
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5

# Items of one index; a larger benchmark is searched in several indexes, one after the other.
INDEX_ITEMS = 50_000
BLOCKS = 64
LONG_LIST = 16


@dataclass
class Index:
    """Items and their posting lists; ``lists`` are slices of ``items`` and ``weights`` by word."""

    terms: dict[bytes, int]
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    most: np.ndarray  # per term, its largest weight
    block_max: np.ndarray  # per frequent term and block of items, the largest weight
    block: np.ndarray  # per item
    span: int  # words of the longest item
    parts: list[tuple[list[bytes], list[bytes]]]


def build_index(items: list[tuple[str | None, str | None]]) -> Index:
    """Index ``(question, answer)`` texts by their words."""
    parts = [(plain_words(q), plain_words(a)) for q, a in items]
    counts = [Counter(q + a) for q, a in parts]
    lengths = [sum(c.values()) for c in counts]
    mean = max(1.0, sum(lengths) / max(1, len(lengths)))
    found = Counter(t for c in counts for t in c)
    ranked = sorted(found, key=lambda t: (found[t] <= LONG_LIST, t))  # words with long lists come first
    terms = {t: i for i, t in enumerate(ranked)}
    long = sum(n > LONG_LIST for n in found.values())
    idf = {t: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for t, n in found.items()}
    rows = []
    for i, c in enumerate(counts):
        own = {t: idf[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[i] / mean)) for t, n in c.items()}
        total = sum(own.values())
        rows += [(terms[t], i, w / total) for t, w in own.items()]
    rows.sort()
    term, item = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
    weight = np.array([r[2] for r in rows])
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    block = np.arange(len(items)) * BLOCKS // max(1, len(items))
    most = np.zeros(len(terms))
    np.maximum.at(most, term, weight)
    block_max = np.zeros((long, BLOCKS), np.float32)
    held = term < long
    # rounded up, so that a bound in single precision stays a bound
    np.maximum.at(block_max, (term[held], block[item[held]]), weight[held].astype(np.float32) * np.float32(1.000001))
    return Index(terms, starts, np.diff(starts), item, weight, most, block_max, block, max([1, *lengths]), parts)


def _exact_score(index: Index, passage: set[bytes], item: int) -> float:
    score = 0.0
    for word in passage & {*index.parts[item][0], *index.parts[item][1]}:
        lo, hi = index.starts[(t := index.terms[word]):t + 2]
        score += index.weights[lo + np.searchsorted(index.items[lo:hi], item)]
    return float(score)


def _shingles(words: list[bytes], size: int) -> set[bytes]:
    return {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


def _overlap(part: list[bytes], passage: dict[int, set[bytes]]) -> float:
    """Share of a part's shingles that the passage holds.

    A part shorter than a shingle has to be there as a whole phrase; an empty one always is.
    ``passage`` has the passage's shingles by their number of words.
    """
    if not part:
        return 1.0
    size = min(len(part), SHINGLE_WORDS)
    own = _shingles(part, size)
    return len(own & passage[size]) / len(own)


def candidates(index: Index, texts: list[list[bytes]], min_score: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (passage, item) whose upper bound reaches the threshold, for a batch of texts.

    Texts are cut into spans as long as the longest item, with an empty span
    after each text; passage ``p`` holds the words of spans ``p`` and ``p + 1``,
    so an item lies in one passage.  Also returns the first span of every text.
    """
    n, long = len(index.parts), len(index.block_max)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.concatenate([[0], np.cumsum(sizes // index.span + 2)])
    ids = np.fromiter(map(index.terms.get, chain.from_iterable(texts), repeat(-1)), np.int32, sizes.sum())
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    span = place // index.span + np.repeat(firsts[:-1], sizes)
    held = np.zeros((firsts[-1] + 1, long + 1), bool)
    held[span, np.minimum(ids, long)] = True  # missing and rare words share the last column
    bound = (held[:-1, :long] | held[1:, :long]).astype(np.float32) @ index.block_max
    # rare words' largest weights tell which passages can reach the threshold at all
    at = np.flatnonzero(ids >= long)
    ids, span = ids[at], span[at]
    most = np.bincount(span, index.most[ids], len(bound) + 1)
    open_ = most[:-1] + most[1:] + bound.max(axis=1, initial=0) >= min_score
    ids, passage = np.concatenate([ids, ids]), np.concatenate([span, span - 1])
    use = (passage >= 0) & open_[passage]
    ids, passage = ids[use], passage[use]
    pair = total = np.zeros(0, int)
    if len(ids):
        first, sizes = index.starts[ids], index.sizes[ids]
        posting = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pair = np.repeat(passage, sizes) * n + index.items[posting]
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        new = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
        pair, total = pair[new], np.add.reduceat(index.weights[posting[order]], new)
        total = total + bound[pair // n, index.block[pair % n]]
    found = [pair[total >= min_score]]
    for p, b in np.argwhere(bound >= min_score):  # frequent words alone may suffice in these blocks
        found.append(p * n + np.flatnonzero(index.block == b))
    pair = np.unique(np.concatenate(found))
    return np.stack([pair // n, pair % n], axis=1), firsts


def search(index: Index, texts: list[str | None], min_score: float = MIN_SCORE,
           min_overlap: float = MIN_OVERLAP) -> list[dict[int, tuple[float, float, float, int]]]:
    """Items inside each text: per item its best score, both overlaps and the passage's first word."""
    words, best = [plain_words(t) for t in texts], [{} for _ in texts]
    if not index.terms:
        return best
    pairs, firsts = candidates(index, words, min_score)
    of_text = np.searchsorted(firsts, pairs[:, 0], "right") - 1
    last, passage, shingles = -1, set(), {}
    for (p, item), k in zip(pairs.tolist(), of_text.tolist()):
        at = (p - int(firsts[k])) * index.span
        if p != last:
            part = words[k][at:at + 2 * index.span]
            last, passage, shingles = p, set(part), {}
        score = _exact_score(index, passage, item)
        if score < min_score or score <= best[k].get(item, (0.0,))[0]:
            continue
        question, answer = index.parts[item]
        for size in {min(len(x), SHINGLE_WORDS) for x in (question, answer)} - shingles.keys():
            shingles[size] = _shingles(part, size)
        overlaps = _overlap(question, shingles), _overlap(answer, shingles)
        if min(overlaps) >= min_overlap:
            best[k][item] = (score, *overlaps, at)
    return best


def _matcher(items: DataFrame, min_score: float, min_overlap: float):
    """A function of a text column that lists the matches among ``items``."""
    id_type = items.schema["item_id"].dataType.simpleString()
    rows = items.toPandas().astype(object)
    rows = rows.where(rows.notna(), None)
    index = build_index(list(zip(rows["question"], rows["answer"])))
    sent = items.sparkSession.sparkContext.broadcast((rows["item_id"].tolist(), index))

    @F.pandas_udf(f"array<struct<item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double, word: int>>")
    def matches(texts: pd.Series) -> pd.Series:
        ids, index = sent.value
        names = ("item_id", "score", "question_overlap", "answer_overlap", "word")
        return pd.Series([
            [dict(zip(names, (ids[i], *found))) for i, found in items.items()]
            for items in search(index, list(texts), min_score, min_overlap)
        ], dtype=object)

    return matches


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", min_score: float = MIN_SCORE,
                 min_overlap: float = MIN_OVERLAP, index_items: int = INDEX_ITEMS, into: str = "matches") -> DataFrame:
    """Add the column ``into``: an array of the benchmark items that each document holds.

    ``benchmark`` has ``item_id``, ``question`` and ``answer``.  A match has at
    least ``min_score`` of the item's own BM25 score and ``min_overlap`` of the
    question's and of the answer's five-word shingles in one passage.
    """
    small_batches(docs.sparkSession)
    items = benchmark.select("item_id", "question", "answer")
    parts = max(1, -(-items.count() // index_items))
    part = F.pmod(F.xxhash64("question", "answer", "item_id"), F.lit(parts))
    found = [_matcher(items.where(part == k), min_score, min_overlap)(F.col(text)) for k in range(parts)]
    return docs.withColumn(into, F.concat(*found))


def quoted_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds, with score and overlaps; clean documents have none."""
    found = with_matches(docs.select(doc_id, text), benchmark, text)
    return found.select(doc_id, F.explode("matches").alias("match")).select(doc_id, "match.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns."""
    return with_matches(docs, benchmark, text, into="__matches").where(F.size("__matches") == 0).drop("__matches")


def split_items(benchmark: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """Question and answer of items published as one text: its last words, by share, are the answer."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * (1 - answer_share)).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, cut), " ").alias("question"),
        F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"),
    )
