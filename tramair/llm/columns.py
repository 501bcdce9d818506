"""Column helpers shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; no words for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return let(inner, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, everything up to it put together by an associative function.

    Each pass reaches twice as far back, so the work grows with n log n.
    """
    reach = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda back: back < F.size(values))
    return F.aggregate(reach, values, lambda done, back: F.transform(
        done, lambda x, i: F.when(i >= back, combine(F.get(done, i - back), x)).otherwise(x)))


def find_matches(text: Column, pattern: str, scope: int = 0) -> Column:
    """All matches of a pattern with their places in code points, ends exclusive.

    ``before`` and ``after`` hold up to ``scope`` characters around the match, as
    far as the next match.
    """
    def place(matches: Column, pieces: Column) -> Column:
        lengths = F.zip_with(F.slice(pieces, 1, F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m))
        return let(running(lengths, lambda a, b: a + b), lambda ends: F.transform(matches, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"),
            F.right(F.get(pieces, i), F.lit(scope)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(scope)).alias("after"))))

    none = F.array().cast("array<struct<start: int, end: int, match: string, before: string, after: string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.when(F.size(matches) == 0, none).otherwise(
        let(F.split(text, pattern), lambda pieces: place(matches, pieces))))


def replace_spans(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """The text with every span, in order of start, replaced by its mask; of overlapping spans the first one's.

    The text is cut into blocks once, so that a piece is found without reading all before it.
    """
    block = 4096

    def rebuild(blocks: Column, ends: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / block).cast("int")
            around = F.array_join(F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1), "")
            return F.substr(around, start - first * block + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(span["start"] >= done, F.concat(cut(done, span["start"]), mask(span))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, piece), ""), cut(F.element_at(ends, -1), F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(blocks, lambda b: let(ends, lambda e: rebuild(b, e)))).otherwise(text)
