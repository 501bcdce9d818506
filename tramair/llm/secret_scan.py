"""Secrets in texts: strong patterns on their own, weak ones by linking the parts of a credential.

Assigned passwords and tokens, cloud access ids and long hexadecimal keys are
reported wherever they stand.  A bare random-looking token is only a candidate:
it is reported, with kind ``linked``, if an access identifier or an endpoint
lies within ``SCOPE`` characters of it in the same document.

Positions count code points, ends are exclusive.  Defined results for odd
input: a null text counts as empty; every row is a document
of its own, whether its id is null, repeated or neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramair.llm.columns import find_matches, replace_spans
from tramair.llm.row_keys import KEY, with_content_key
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

SCOPE = 200

# Kinds in the order in which spans with one start are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "linked")

WEAK_SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
IDENTIFIER = r"""AKIA[A-Z0-9]{8,}|(?i:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""
ENDPOINT = r"""(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""
PARTS = f"{IDENTIFIER}|{ENDPOINT}"

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _spans(text: Column, pattern: str, kind: int, valid=None) -> Column:
    """Spans of a pattern's matches."""
    found = find_matches(text, pattern)
    found = found if valid is None else F.filter(found, lambda m: valid(m["match"]))
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def _assigned(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document with ``base`` and ``spans``, the strong spans and all spans, ordered by start and kind."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = materialize(docs.select(
        F.col(doc_id), F.monotonically_increasing_id().alias("__part_of"),
        F.array_sort(F.concat(_spans(body, ASSIGN, 0, _assigned), _spans(body, ACCESS, 1), _spans(body, HEX, 2))).alias("base"),
        _spans(body, WEAK_SECRET, 3).alias("weak"),
        _spans(body, PARTS, 3).alias("parts"),
    ), "secret_parts")

    # interval join in cells as long as the scope: both sides lie in every cell they touch, parts with the scope around them
    weak = found.where(F.size("parts") > 0).select("__part_of", F.explode("weak").alias("w"))
    weak = weak.withColumn("cell", F.explode(F.sequence(F.floor(F.col("w.start") / scope), F.floor(F.col("w.end") / scope))))
    part = found.where(F.size("weak") > 0).select(F.col("__part_of").alias("__id"), F.explode("parts").alias("p"))
    part = part.withColumn("__cell", F.explode(F.sequence(
        F.floor((F.col("p.start") - scope) / scope), F.floor((F.col("p.end") + scope) / scope))))
    near = (F.col("p.start") <= F.col("w.end") + scope) & (F.col("p.end") >= F.col("w.start") - scope)
    apart = (F.col("p.start") >= F.col("w.end")) | (F.col("p.end") <= F.col("w.start"))
    linked = weak.join(part, (F.col("__part_of") == F.col("__id")) & (F.col("cell") == F.col("__cell")) & near & apart,
                       "left_semi")
    linked = linked.groupBy("__part_of").agg(F.collect_set("w").alias("linked"))
    joined = found.select(doc_id, "__part_of", "base").join(linked, "__part_of", "left")
    covered = F.filter(F.coalesce("linked", F.array().cast(_SPANS)), lambda w: ~F.exists(
        F.col("base"), lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return joined.select(doc_id, "base", F.array_sort(F.concat("base", covered)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    return replace_spans(text, spans, lambda span: F.lit(mask))


def redact_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with the secrets in their texts masked.

    Only documents that hold secrets meet their spans in a join; the others stay where they are.
    """
    rows = with_content_key(docs)
    found = find_secrets(rows.select(F.struct(*KEY).alias("__doc"), text), "__doc", text).where(F.size("spans") > 0)
    found = materialize(found.select("__doc.*", F.col("spans").alias("__spans")).dropDuplicates(KEY), "documents_with_secrets")
    marked = lookup_join(rows, found.select(*KEY, F.lit(True).alias("__hit")), KEY, "left")
    hits = lookup_join(marked.where(F.col("__hit")), found, KEY)
    masked = hits.withColumn(text, redact(F.col(text), F.col("__spans"))).select(docs.columns)
    return marked.where(F.col("__hit").isNull()).select(docs.columns).unionByName(masked)
