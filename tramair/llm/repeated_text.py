"""Removing text that repeats across a collection, byte for byte.

A byte is repeated if a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.  All of
the collection is compared, and documents are never joined end to end.

Sorting every suffix would take a tuple for each byte of text.  Only sampled
suffixes are compared here, and the rest follow from them.  Every string of
``length`` bytes, called a window, is represented by the smallest hash among
its seeds, its shorter substrings.  Neighbouring windows mostly share that
seed, and such a stretch is one row: its seed, a hash of all its text, and its
place.  Equal windows have equal seeds wherever they stand, so

1. stretches whose seed occurs once have no repeated window and are left out;
2. of stretches with equal text all but the first are repeated whole;
3. the first ones of each text are compared window by window with stretches
   that share the seed but differ elsewhere, as at the edges of a passage.

Rows are spread by hash and reduced before they are shuffled; Spark's sort and
its spill files hold what exceeds memory.

Defined results for odd input: null and empty texts have no bytes, and texts
shorter than ``length`` no repeated ones; a null id comes before all others;
rows with the same id and text are one document and get the same spans, and
different texts under one id, or without any, are documents of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.llm.batches import small_batches
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

LENGTH = 100
SEED_BYTES = 24

# Stretches that one task compares at once; a seed with more different ones is spread over many tasks.
CROWDED = TABLE_PIECES = 20_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _Hasher:
    """Hashes of any substring of one text, equal for equal bytes."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(self.powers) <= n:
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                each = np.full(2 * n + 1, base, np.uint64)
                each[0] = 1
                setattr(_Hasher, name, np.cumprod(each, dtype=np.uint64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * self.powers[:n], out=sums[1:])
        self.sums = sums

    def all(self, size: int) -> np.ndarray:
        """Hashes of every substring of ``size`` bytes."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.inverses[:n]

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach, low = 1, values
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[: len(low) - width + reach], low[width - reach:]) if width > reach else low


def stretches(data: bytes, length: int, seed_bytes: int) -> tuple[np.ndarray, ...]:
    """Columns seed, text hash, first window and number of windows of one text's stretches.

    Windows that repeat an earlier one of the same text come as stretches with seed 0.
    """
    hasher = _Hasher(data)
    seeds = hasher.all(seed_bytes)
    seeds ^= seeds >> np.uint64(32)
    seeds *= _MIX
    seeds ^= seeds >> np.uint64(29)
    seed = _sliding_min(np.maximum(seeds, np.uint64(1)), length - seed_bytes + 1)
    windows = hasher.all(length)
    ordered = np.sort(windows)
    if (ordered[1:] == ordered[:-1]).any():
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        seed[order[1:][same]] = 0
    starts = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]]))
    ends = np.concatenate([starts[1:], [len(seed)]])
    return seed[starts].view("int64"), hasher.at(starts, ends + length - 1).view("int64"), starts, ends - starts


def _rows(docs: DataFrame, length: int, seed_bytes: int) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc"], batch["text"]):
                data = (text or "").encode("utf-8", "replace")
                if len(data) >= length:
                    parts = stretches(data, length, seed_bytes)
                    found.append((np.full(len(parts[0]), doc), *parts))
            if found:
                yield pd.DataFrame(dict(zip(("doc", "seed", "content", "start", "windows"), map(np.concatenate, zip(*found)))))

    return docs.mapInPandas(split, "doc long, seed long, content long, start int, windows int")


def _pieces(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of every stretch in ``places``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch["doc"], batch["text"], batch["places"]):
                data = text.encode("utf-8", "replace")
                rows += [(p["seed"], p["crowded"], doc, p["start"], data[p["start"]:p["start"] + p["windows"] + length - 1])
                         for p in places]
            yield pd.DataFrame(rows, columns=["seed", "crowded", "doc", "start", "data"])

    wanted = places.groupBy("doc").agg(F.collect_list(F.struct("seed", "crowded", "start", "windows")).alias("places"))
    return docs.join(wanted, "doc").select("doc", "text", "places").mapInPandas(
        cut, "seed long, crowded boolean, doc long, start int, data binary")


def _windows(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """One row per window of the pieces, with its hash."""
    hashes = [_Hasher(data).all(length).view("int64") for data in pieces["data"]]
    sizes = np.array([len(h) for h in hashes])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return pd.DataFrame({
        "doc": np.repeat(pieces["doc"].to_numpy(), sizes),
        "start": (np.repeat(pieces["start"].to_numpy(), sizes) + np.arange(sizes.sum()) - first).astype("int32"),
        "hash": np.concatenate(hashes),
    })


def _repeated_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Windows of the pieces that also start earlier.

    Equal windows share a seed, so seeds are dealt to tasks whole and compared
    there; windows of seeds that very many pieces share are spread by their own hash.
    """
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = _windows(part, length).sort_values(["hash", "doc", "start"])
        earliest = found.groupby("hash")[["doc", "start"]].transform("first")
        later = found.loc[(found[["doc", "start"]] != earliest).any(axis=1), ["doc", "start"]]
        later = later.drop_duplicates().sort_values(["doc", "start"])
        run = ((later["doc"].diff() != 0) | (later["start"].diff() != 1)).cumsum()
        return later.groupby(run).agg(doc=("doc", "first"), start=("start", "first"), windows=("start", "size"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _windows(batch, length)

    parts = F.lit(pieces.count() // TABLE_PIECES + 1)
    few = pieces.where(~F.col("crowded")).withColumn("part", F.pmod(F.xxhash64("seed"), parts))
    crowded = pieces.where("crowded").mapInPandas(spread, "doc long, start int, hash long")
    return few.groupBy("part").applyInPandas(compare, "doc long, start int, windows int").unionByName(
        _all_but_first(crowded, "hash").select("doc", "start", F.lit(1).alias("windows")))


def _all_but_first(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose key also occurs earlier in the collection."""
    first = rows.groupBy(*key).agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    return rows.join(first.where(F.col("n") > 1).drop("n"), list(key)).where(F.struct("doc", "start") != F.col("first"))


def _with_document_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Add ``__doc``, a number for each different id and text, in the order of the ids with null first."""
    digest = F.md5(text)
    keys = materialize(docs.select(F.col(doc_id).alias("__id"), digest.alias("__digest")).distinct(), "document_keys")
    if docs.schema[doc_id].dataType.typeName() in ("byte", "short", "integer", "long"):
        own = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
        ids = keys.select(F.coalesce(F.col("__id").cast("long"), F.lit(-(1 << 63)))).distinct()
        if ids.count() == keys.count():  # the ids tell all texts apart
            return docs.withColumn("__doc", own)
    keys = keys.orderBy(F.asc_nulls_first("__id"), F.asc_nulls_first("__digest"))
    keys = materialize(keys.withColumn("__doc", F.monotonically_increasing_id()), "document_keys")
    same = F.col(doc_id).eqNullSafe(F.col("__id")) & digest.eqNullSafe(F.col("__digest"))
    return materialize(lookup_join(docs, keys, same).drop("__id", "__digest"), "keyed_documents")


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   seed_bytes: int = SEED_BYTES, into: str = "repeated") -> DataFrame:
    """Add the column ``into``: a document's repeated byte ranges, ``(start, end)`` in order, apart from each other."""
    small_batches(docs.sparkSession)
    docs = _with_document_key(docs, doc_id, text)
    texts = docs.select(F.col("__doc").alias("doc"), F.col(text).alias("text"))
    rows = _rows(texts, length, seed_bytes)
    shared = rows.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | (F.col("seed") == 0))
    found = materialize(rows.join(shared.select("seed"), "seed"), "shared_stretches")

    own = found.where(F.col("seed") == 0)
    other = found.where(F.col("seed") != 0)
    firsts = other.groupBy("seed", "content", "windows").agg(F.min(F.struct("doc", "start")).alias("first"))
    varied = firsts.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    open_ = firsts.join(varied, "seed").select("seed", (F.col("n") > CROWDED).alias("crowded"), "first.*", "windows")
    pieces = materialize(_pieces(texts, open_, length), "stretch_texts")
    spans = (
        own.select("doc", "start", "windows")
        .unionByName(_all_but_first(other, "seed", "content", "windows").select("doc", "start", "windows"))
        .unionByName(_repeated_windows(pieces, length))
    )

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def merged(places: pd.Series) -> pd.Series:
        return pd.Series([_merge(p, length) for p in places], dtype=object)

    by_doc = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    by_doc = by_doc.select(F.col("doc").alias("__doc"), merged("places").alias("__repeated"))
    return (
        docs.join(by_doc, "__doc", "left").withColumn(into, F.coalesce("__repeated", F.array().cast("array<struct<start: int, end: int>>")))
        .drop("__doc", *({"__repeated"} - {into}))
    )


def _merge(places: list, length: int) -> list[dict]:
    """Byte ranges covered by windows, in order and joined where they touch."""
    start, windows = (np.array([p[k] for p in places]) for k in ("start", "windows"))
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + windows + length - 1)[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(end) - 1]])
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[last])]


def remaining_bytes(text: str | None, repeated: list) -> bytes:
    """What is left of a text's UTF-8 bytes without the given ranges."""
    data, at, kept = (text or "").encode("utf-8", "replace"), 0, []
    for span in repeated:
        kept.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]])


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut repeated strings out of every text; characters cut in half at an edge go too."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else remaining_bytes(t, s).decode("utf-8", "ignore") for t, s in zip(texts, spans)],
                         dtype=object)

    found = repeated_spans(docs, doc_id, text, length, into="__repeated")
    return found.withColumn(text, cut(text, "__repeated")).drop("__repeated")


def repetition_digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its bytes, how many are repeated in how many runs, and the SHA-256 of the rest."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, repeated in zip(texts, spans):
            kept, removed = remaining_bytes(text, repeated), sum(s["end"] - s["start"] for s in repeated)
            rows.append((len(kept) + removed, removed, len(repeated), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = repeated_spans(docs.select(doc_id, text), doc_id, text)
    return found.select(doc_id, digest(text, "repeated").alias("digest")).select(doc_id, "digest.*")
