"""Near-duplicate groups of documents by SimHash and a Gray-order hierarchical index.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in at most ``max_bits`` bits are linked, and linked documents form
groups.  Links are searched among distinct fingerprints only, so exact copies
cost nothing, and no list of pairs within a group is ever made.

Finding links: two fingerprints within ``max_bits`` bits agree on at least one
of ``max_bits + 1`` bands of bits.  Each band's value deals fingerprints to
tasks, and a band value shared by too many is divided again by bands of the
remaining bits until its parts are small.  Inside a task fingerprints are
sorted by Gray rank, which puts similar ones side by side, and a tree is laid
over them whose nodes hold the bits that all fingerprints below share.  Pairs
of nodes are followed from the top; the shared bits in which two nodes differ
rule out all pairs below them at once.

Defined results for odd input: null and empty texts and texts without a word
have fingerprint 0, linked like any other; repeated rows are kept; a null id
takes part in its group but never names it unless all ids there are null.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramair.llm.batches import small_batches
from tramair.llm.row_keys import KEY, with_content_key, without_copies
from tramair.operators.components import component_roots
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64

# Fingerprints that one band value may bring into a task, and rows that a task's table should hold.
GROUP_ROWS = 200_000
TABLE_ROWS = 40_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FAN_OUT = 8
_PAIRS_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[len(words) - n:].tolist())],
                      "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``fp``, the text's fingerprint as a long."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fp", fp(F.col(text)))


def hex_fingerprint(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the reflected binary (Gray) order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of every pair ``a[i], b[i]``; a label is the smallest member."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low < high
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while not np.array_equal(up := labels[labels], labels):
            labels = up
    return labels


def linked_classes(values: np.ndarray, groups: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of fingerprints linked within their group.

    Returns the order in which the fingerprints were indexed and, for each
    place in that order, the place of its class's first member.
    """
    order = np.lexsort((gray_rank(values), groups))
    values, groups = values[order], groups[order]
    labels = np.arange(len(values))
    # levels[k]: per node the bits set in all and in any fingerprint below it, and its first and last group
    levels = [(values, values, groups, groups)]
    while len(levels[-1][0]) > _FAN_OUT:
        every, some, first, last = levels[-1]
        at = np.arange(0, len(every), _FAN_OUT)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at),
                       first[at], last[np.minimum(at + _FAN_OUT, len(every)) - 1]))
    step = np.arange(_FAN_OUT)
    top = np.arange(len(levels[-1][0]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    waiting = [(len(levels) - 1, a[a <= b], b[a <= b])]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > _PAIRS_AT_ONCE:
            waiting += [(level, a[_PAIRS_AT_ONCE:], b[_PAIRS_AT_ONCE:]), (level, a[:_PAIRS_AT_ONCE], b[:_PAIRS_AT_ONCE])]
            continue
        every, some, first, last = levels[level]
        shared = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        near = (np.bitwise_count((every[a] ^ every[b]) & shared) <= max_bits) & (last[a] >= first[b])
        a, b = a[near], b[near]
        if level == 0:
            labels = _merge(labels, a, b)
            continue
        # leave out pairs of nodes whose fingerprints are all in one class already
        width = _FAN_OUT ** level
        at = np.arange(0, len(labels), width)
        low, high = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        todo = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[todo], b[todo]
        size = len(levels[level - 1][0])
        for same in (False, True):  # pairs within one node come off the stack first and join most of a dense class
            x, y = a[(a == b) == same], b[(a == b) == same]
            x = np.repeat(x[:, None] * _FAN_OUT + step, _FAN_OUT, axis=1).ravel()
            y = np.tile(y[:, None] * _FAN_OUT + step, (1, _FAN_OUT)).ravel()
            valid = (x <= y) & (x < size) & (y < size)
            if valid.any():
                waiting.append((level - 1, x[valid], y[valid]))
    return order, labels


def _bands(mask: int, parts: int) -> list[int]:
    """The bits outside ``mask`` dealt into ``parts`` bands, each returned together with ``mask``."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[k::parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _small_groups(distinct: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """Each fingerprint with its value in every band, large groups divided again by bands of their remaining bits."""
    def with_values(rows: DataFrame, masks: Column) -> DataFrame:
        return rows.select("fp", F.explode(masks).alias("mask")).withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))

    masks = _bands(0, max_bits + 1)
    found = with_values(distinct, F.array(*[F.lit(_signed(m)) for m in masks]))
    while masks := [m for m in masks if BITS - m.bit_count() > max_bits]:
        large = found.groupBy("mask", "value").count().where(F.col("count") > group_rows).drop("count")
        large = materialize(large.where(F.col("mask").isin([_signed(m) for m in masks])), "large_bands")
        if large.isEmpty():
            break
        finer = {m: _bands(m, max_bits + 1) for m in masks}
        next_bands = F.create_map(*[x for m, parts in finer.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(p)) for p in parts]))])
        divided = with_values(found.join(large, ["mask", "value"]), next_bands[F.col("mask")])
        found = materialize(found.join(large, ["mask", "value"], "left_anti").select("fp", "mask", "value")
                            .unionByName(divided), "bands")
        masks = [p for parts in finer.values() for p in parts]
    return found


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Edges ``u``, ``v`` that connect exactly the distinct ``fp`` linked by near fingerprints.

    Each task's classes come back as stars, one edge for a fingerprint and band at most.
    """
    found = _small_groups(distinct, max_bits, group_rows)
    tables = max(1, -(-distinct.count() * (max_bits + 1) // TABLE_ROWS))

    def search(table: pd.DataFrame) -> pd.DataFrame:
        groups = pd.factorize(pd.MultiIndex.from_frame(table[["mask", "value"]]))[0]
        values = table["fp"].to_numpy("int64")
        order, labels = linked_classes(values.view("uint64"), groups, max_bits)
        members = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"u": values[order[labels[members]]], "v": values[order[members]]})

    dealt = found.withColumn("part", F.pmod(F.xxhash64("mask", "value"), F.lit(tables)))
    return dealt.groupBy("part").applyInPandas(search, "u long, v long")


def _classes(own: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Per distinct ``fp``: ``root``, which names its group, and the smallest ``first`` of its rows."""
    distinct = own.groupBy("fp").agg(F.min(first).alias("first"))
    roots = component_roots(fingerprint_links(distinct.select("fp"), max_bits))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fp`` and ``component_id``, the smallest id of its group."""
    own = materialize(fingerprints(docs.select(doc_id, text), text, shingle_words).drop(text), "fingerprints")
    classes = _classes(own, F.col(doc_id), max_bits)
    names = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return own.join(classes.join(names, "root").select("fp", "component_id"), "fp").select(doc_id, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of every group, with all its columns: the one with the smallest id, null last.

    Only keys of the rows to drop are joined to the documents, whose texts stay where they are.
    """
    rows = with_content_key(docs)
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), *KEY)
    own = materialize(fingerprints(rows.select(order.alias("__order"), text), text).drop(text), "fingerprints")
    firsts = _classes(own, F.col("__order"), MAX_BITS).groupBy("root").agg(F.min("first").alias("first"))
    kept = firsts.select("first.*").select(*KEY, F.lit(True).alias("__kept"))
    counted = own.groupBy(*[F.col(f"__order.{k}").alias(k) for k in KEY]).agg(F.count(F.lit(1)).alias("__rows"))
    marked = materialize(counted.join(kept, KEY, "left").where(F.col("__kept").isNull() | (F.col("__rows") > 1)), "repeated_documents")
    left = lookup_join(rows, marked.where(F.col("__kept").isNull()).select(*KEY), KEY, "left_anti")
    return without_copies(left, marked.where(F.col("__kept")).select(*KEY)).select(docs.columns)
