"""Personal data in texts: identifiers by pattern, and the terms that give them away.

E-mail and IP addresses, card and phone numbers are protected entities.  Masking
them is not enough if a word beside them, such as a name, points to the same
person wherever it stands.  The corpus tells which words do.  The information
that hides an entity from a reader who sees a term is

    IC(entity) - PMI(entity; term) = -log2 p(entity nearby | term)

bits, estimated from the documents that hold the term and those that hold it
near the entity.  Terms that leave at most ``GENERALISE_BITS`` are generalised to
their kind, and those that leave at most ``REMOVE_BITS`` are removed, in all
documents.  A term counts only after ``MIN_PASSAGES`` different passages, so
that copies of one passage prove nothing.

Positions count code points, ends are exclusive.  Defined results for odd
input: a null text counts as empty; rows with the same id and text have the
same result, one for each row, and any other row is a document of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramair.llm.columns import find_matches, let, replace_spans
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

SCOPE = 60  # characters on each side of an identifier
MIN_PASSAGES = 3
GENERALISE_BITS = 1.0
REMOVE_BITS = 0.25

KINDS = ("email", "ip", "card", "phone", "term")

# The possessive quantifiers and the looks behind change no match; they keep the time in proportion to the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{N}]{3,}+"

KEY = ["key", "key2"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    """Whether all four numbers of an IP address are at most 255."""
    return match.rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)(\.|$)){4}$")


def _passes_luhn(match: Column) -> Column:
    def total(digits: Column) -> Column:
        def value(i: Column) -> Column:
            digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
            return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

        return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i))

    return let(_digits(match), lambda d: F.when(F.length(d).between(13, 19), total(d) % 10 == 0).otherwise(False))


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def identifiers(text: Column, scope: int = SCOPE) -> Column:
    """All identifiers of a text by kind and place, each with its value and the text around it."""
    def of_kind(kind: int, pattern: str, valid, value) -> Column:
        return F.transform(F.filter(find_matches(text, pattern, scope), lambda m: valid(m["match"])), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            F.concat(F.lit(f"{KINDS[kind]}:"), value(m["match"])).alias("entity"), m["before"].alias("before"), m["after"].alias("after")))

    return F.concat(of_kind(0, EMAIL, lambda m: F.lit(True), F.lower), of_kind(1, IP, _small_parts, lambda m: m),
                    of_kind(2, CARD, _passes_luhn, _digits), of_kind(3, PHONE, _phone_length, _digits))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _nearby_terms(mention: Column, scope: int) -> Column:
    """Terms around an identifier, without words that the end of the scope cuts."""
    before, after = mention["before"], mention["after"]
    before = F.when(F.length(before) < scope, before).otherwise(F.regexp_replace(before, r"^[\p{L}\p{N}]++", ""))
    after = F.when(F.length(after) < scope, after).otherwise(F.regexp_replace(after, r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++$", ""))
    return _terms(F.concat(before, F.lit(" "), after))


def _with_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``body`` and a key that rows share only if they have the same id and text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"), F.xxhash64(F.col(doc_id), body).alias("key"),
                       F.xxhash64(body, F.lit(1)).alias("key2"))


def disclosing_terms(texts: DataFrame, mentions: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``term`` and ``bits``, what it leaves hidden of the entity it reveals most, for all terms to be replaced.

    ``texts`` has ``body`` and the key, ``mentions`` the key and a ``mention`` of an identifier each.
    """
    m = F.col("mention")
    near = mentions.select(*KEY, m["entity"].alias("entity"), F.xxhash64(m["before"], m["after"]).alias("passage"),
                           F.explode(_nearby_terms(m, scope)).alias("term"))
    # one row per entity, term and document first, so that a frequent entity is summed up before it is dealt
    together = near.groupBy("entity", "term", *KEY).agg(F.min("passage").alias("passage")).groupBy("entity", "term", "passage").count()
    together = together.groupBy("entity", "term").agg(F.sum("count").alias("together"), F.count(F.lit(1)).alias("passages"))
    likely = materialize(together.where(F.col("passages") >= MIN_PASSAGES).groupBy("term").agg(F.max("together").alias("together")), "nearby_terms")
    if likely.isEmpty():
        return likely.select("term", F.lit(0.0).alias("bits"))
    # all terms are counted before the join: common ones would make more rows the larger the corpus is
    holding = texts.select(F.explode(_terms(F.col("body"))).alias("term")).groupBy("term").count().join(likely, "term")
    return materialize(holding.select("term", F.log2(F.col("count") / F.col("together")).alias("bits")).where(F.col("bits") <= GENERALISE_BITS),
                       "disclosing_terms")


def _revealing_places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of disclosing terms, one row per document that has any."""
    words = texts.select(*KEY, F.explode(_terms(F.col("body"))).alias("term"))
    hits = lookup_join(words, terms, "term").groupBy(*KEY).agg(F.collect_set(F.struct("term", "bits")).alias("terms"))
    # texts are read again for these documents only
    found = lookup_join(texts.select(*KEY, "body"), materialize(hits, "documents_with_terms"), KEY)
    bits = let(F.map_from_entries("terms"), lambda known: F.transform(find_matches(F.col("body"), TERM), lambda m: F.struct(
        F.lit(4).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.try_element_at(known, F.lower(m["match"])).alias("bits"))))
    return found.select(*KEY, F.filter(bits, lambda p: p["bits"].isNotNull()).alias("places")).dropDuplicates(KEY)


def find_private_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document: its id, ``base``, the identifiers, and ``spans``, the disclosing terms outside them too.

    Both are ordered by kind and start; ``bits`` says how much a term leaves hidden.
    """
    texts = _with_key(docs, doc_id, text)
    found = materialize(texts.select("doc_id", *KEY, identifiers(F.col("body"), scope).alias("mentions")), "identifiers")
    terms = disclosing_terms(texts, found.select(*KEY, F.explode("mentions").alias("mention")), scope)
    base = F.transform("mentions", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                                                      F.lit(None).cast("double").alias("bits")))
    found = found.withColumn("base", base).drop("mentions")
    if terms.isEmpty():
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    joined = found.join(_revealing_places(texts, terms), KEY, "left")
    outside = F.filter("places", lambda p: ~F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"])))
    return joined.select("doc_id", "base", F.when(F.col("places").isNull(), F.col("base")).otherwise(F.concat("base", outside)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with identifiers and terms generalised to their kind, and terms that hide nearly nothing removed."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["bits"].alias("bits"))))
    return replace_spans(text, by_start, lambda s: F.when(s["bits"] <= REMOVE_BITS, "").otherwise(F.get(names, s["kind"])))
