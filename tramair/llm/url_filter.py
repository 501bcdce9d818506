"""URL filtering: path rules first, and a character language-model ratio for the rest.

Rules look at host and path, the model at the whole URL with its query and
fragment.  URLs that the rules decide teach two variable-order Markov models, one for
accepted and one for rejected URLs.  The probability of a character after its
``ORDER`` predecessors is smoothed with the one after fewer, down to a uniform
distribution.  A URL's score is the difference of its two log likelihoods per
character, and the threshold is the one that best separates URLs that were held
out from teaching (or all, where a class has too few to hold any out).

Defined results for odd input: a null URL, or one without ``://``, has an empty
host and path and fits no rule; a null or empty URL scores 0; repeated URLs teach once; without
accepted or rejected URLs every score is 0 and every undecided URL is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramair.llm.row_keys import KEY, with_content_key
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

ORDER = 4
SMOOTHING = 2.0  # weight of the shorter context, in characters
ALPHABET = 128
HOLD_OUT_ONE_IN = 5
MIN_HELD_OUT = 20  # of each class; fewer would leave the threshold to chance

# (verdict, host and start of the path); a rule covers all subdomains, and the longest fitting one decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_PAD = "\x02"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, in lower case, and ``path``, without query and fragment."""
    text = F.coalesce(F.col(url), F.lit(""))
    at = F.locate("://", text)
    rest = F.when(at > 0, F.substr(text, at + 3)).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def _fits(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``rule``, the longest fitting rule, and ``__ruling``, its verdict; both null if none fits."""
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    columns = {"rule": 1, "__ruling": 0}
    return pages.withColumns({
        name: F.coalesce(F.lit(None).cast("string"), *[F.when(_fits(r[1]), F.lit(r[k])) for r in ranked])
        for name, k in columns.items()
    })


def _contexts(texts: DataFrame, order: int) -> DataFrame:
    """Every character of every text with its ``order`` predecessors; the text itself stays behind."""
    padded = F.concat(F.lit(_PAD * order), F.col("text"))
    places = F.sequence(F.lit(1), F.length("text"))
    return texts.where(F.length("text") > 0).select(
        *[c for c in texts.columns if c != "text"], F.explode(F.transform(places, lambda i: F.substr(padded, i, F.lit(order + 1)))).alias("gram"))


def character_ratios(texts: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """Log ratio of accepted to rejected probability for every context and character in ``texts``.

    ``texts`` has ``text``, ``accepted`` and ``rejected`` (0 or 1).  Texts with
    neither teach nothing, but their contexts get a ratio too.
    """
    classes = ("accepted", "rejected")
    sums = [F.sum(c).alias(c) for c in classes]
    levels = [materialize(_contexts(texts, order).groupBy("gram").agg(*sums), "url_contexts")]
    for size in range(order, 0, -1):
        levels.append(levels[-1].groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(*sums))
    shorter = None
    for size, level in enumerate(reversed(levels)):
        seen = level.groupBy(F.left("gram", F.lit(size)).alias("context")).agg(*[F.sum(c).alias(f"{c}_all") for c in classes])
        rows = level.withColumns({"context": F.left("gram", F.lit(size)), "last": F.right("gram", F.lit(size))}).join(seen, "context")
        rows = rows.withColumns({f"p_{c}": F.lit(1 / ALPHABET) for c in classes}) if shorter is None else rows.join(shorter, "last")
        shorter = rows.select(F.col("gram").alias("last"), *[
            ((F.col(c) + smoothing * F.col(f"p_{c}")) / (F.col(f"{c}_all") + smoothing)).alias(f"p_{c}") for c in classes])
    return shorter.select(F.col("last").alias("gram"), F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def score_texts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``text`` with its ``score`` per character; ``texts`` as for ``character_ratios``, each text once."""
    ratios = materialize(character_ratios(texts, order), "url_ratios")
    keyed = with_content_key(texts.select("text"))
    scores = lookup_join(_contexts(keyed, order), ratios, "gram").groupBy(*KEY).agg(F.avg("ratio").alias("score"))
    return keyed.join(scores, KEY).select("text", "score")


def best_threshold(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected texts, from each class's percentiles."""
    steps = [i / 100 for i in range(101)]
    found = scored.agg(*[F.percentile_approx(F.when(F.col(c) == 1, F.col("score")), steps, 10_000).alias(c)
                         for c in ("accepted", "rejected")]).first()
    if not found.accepted or not found.rejected:
        return 0.0

    def separation(at: float) -> float:
        return sum(x >= at for x in found.accepted) + sum(x < at for x in found.rejected)

    seen = sorted({*found.accepted, *found.rejected})
    return max(((a + b) / 2 for a, b in zip(seen, seen[1:])), key=separation, default=seen[0])


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``) to every row."""
    ruled = with_rule(with_host_and_path(pages, url), rules).withColumn("__text", F.coalesce(F.col(url), F.lit("")))
    texts = ruled.groupBy(F.col("__text").alias("text")).agg(*[
        F.max((F.coalesce("__ruling", F.lit("")) == verdict).cast("int")).alias(name)
        for verdict, name in (("allow", "accepted"), ("block", "rejected"))])
    texts = materialize(texts, "url_texts")
    held_out = F.pmod(F.xxhash64("text"), F.lit(HOLD_OUT_ONE_IN)) == 0
    taught, held = ([F.sum(F.when(side, F.col(c)).otherwise(0)) for c in ("accepted", "rejected")] for side in (~held_out, held_out))
    counts = [n or 0 for n in texts.agg(*taught, *held).first()]
    both = counts[0] + counts[2] > 0 and counts[1] + counts[3] > 0
    enough = min(counts) >= MIN_HELD_OUT
    if not enough:
        held_out = F.lit(False)
    lessons = texts.withColumns({c: F.when(held_out, 0).otherwise(F.col(c)) for c in ("accepted", "rejected")})
    scored = materialize(texts.join(score_texts(lessons), "text"), "url_scores")
    threshold = best_threshold(scored.where(held_out) if enough else scored) if both else 0.0
    score = F.coalesce("__score", F.lit(0.0)) if both else F.lit(0.0)
    scores = scored.select(F.col("text").alias("__text"), F.col("score").alias("__score"))
    judged = ruled.join(scores, "__text", "left").withColumn("score", score)
    verdict = F.coalesce("__ruling", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return judged.withColumn("verdict", verdict).drop("__text", "__score", "__ruling")
