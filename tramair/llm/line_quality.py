"""Line-first cleaning: bad lines are removed, and documents that lose too much are rejected.

A line stays if it ends like a sentence, is not a navigation bar and holds no
boilerplate phrase.  A document is kept if its remaining lines hold at least
``MIN_KEPT_SHARE`` of its characters.  Counts over the whole text catch what
lines do not show: too few words, and text made of repeated phrases.

Defined results for odd input: a null text counts as empty, has no words and is
rejected; repeated rows and extra columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramair.llm.columns import WHITE_SPACE, let, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_SHARE = 0.5

SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
# A navigation bar has two separators between words, or nothing but words that a separator follows.
SEPARATOR = r"\S\s*+[|›»•·]\s*+\S"
MENU = r"^\s*+(?:[^\s|>›»]*+\s*+[|>›»]\s*+)++$"
BOILERPLATE = (
    r"(?i)all rights reserved|cookie policy|privacy policy|terms of (use|service)|enable javascript|"
    r"lorem ipsum|click here|subscribe to our|sign up for|skip to (main )?content"
)

_PLACE_BITS = 31  # of a packed window: its place in the text, as large as an array can be; the rest holds bits of its hash


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    return line.rlike(SENTENCE_END) & (F.regexp_count(line, F.lit(SEPARATOR)) < 2) & ~line.rlike(MENU) & ~line.rlike(BOILERPLATE)


def _repeated_places(windows: Column) -> Column:
    """Places, in order, of the window hashes that occur more than once.

    Sorting longs that hold part of the hash and the place brings likely
    repeats together; only those are compared by their whole hash.
    """
    def neighbours(sorted_: Column, key) -> Column:
        return F.filter(sorted_, lambda x, i: F.coalesce(key(x) == key(F.get(sorted_, i - 1)), F.lit(False))
                        | F.coalesce(key(x) == key(F.get(sorted_, i + 1)), F.lit(False)))

    packed = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(h, _PLACE_BITS).bitwiseOR(i.cast("long"))))
    likely = let(packed, lambda p: neighbours(p, lambda x: F.shiftright(x, _PLACE_BITS)))
    whole = F.transform(likely, lambda x: x.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int"))
    whole = F.sort_array(F.transform(whole, lambda i: F.struct(F.get(windows, i).alias("hash"), i.alias("place"))))
    return F.sort_array(F.transform(let(whole, lambda w: neighbours(w, lambda x: x["hash"])), lambda x: x["place"]))


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs at least twice."""
    def count(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - size + 1, F.lit(0))),
                             lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(_repeated_places(h), covered)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.coalesce(F.least(F.get(places, i + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(words, count)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Columns that have these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "word_chars", "n_repeat_words", "n_symbols", "n_dup_lines")]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = let(split_words(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    return docs.withColumns({
        "__counts": counts,
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).select(*kept, "__counts.*", "n_symbols", "n_dup_lines")


def with_clean_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``clean_text``, the good lines of each text, and ``kept_share``, their part of its characters."""
    body = F.coalesce(F.col(text), F.lit(""))
    cleaned = docs.withColumn("clean_text", F.array_join(F.filter(F.split(body, "\n"), good_line), "\n"))
    return cleaned.withColumn("kept_share", F.length("clean_text") / F.greatest(F.length(body), F.lit(1)))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, ``clean_text``, ``kept_share``, ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = with_clean_text(with_counts(docs, text), text).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= MIN_KEPT_SHARE))
