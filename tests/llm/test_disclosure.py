"""Personal data and masking against plain Python, on invented texts; all addresses and numbers are made up for the tests."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tramair.llm import columns, disclosure, secret_scan

WORDS = "amber basil cedar delta ember fjord grove haven inlet".split()

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> str:
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text or "") if valid(kind, m[0]))


ODD_TEXTS = [
    None, "", "no data", "a@b.c_d@e.f g@h", "x@@y.z a@b@c.d .@-.-", "é😀 ann@mail.example.com😀", "1.2.3.4.5.6.7.8 256.1.1.1 0.00.000.0255 01.2.3.004",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 49927398716 5500000000000004", "+1 (555) 010-0199. +44 20 7946 0018) +1 2 +1234567890123456",
    "+4111111111111111", "a" * 30_000, "1" * 30_000, "b@c" + ".d" * 20_000, "0 " * 20_000, "9.9" * 3_000,
]


def test_identifiers_match_plain_patterns(spark):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, key string, bits int")
    got = disclosure.find_private_data(table).select("doc_id", disclosure.span_list(F.col("base")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in got} == {i: plain_spans(t) for i, t in enumerate(ODD_TEXTS)}


@pytest.fixture(scope="module")
def letters(spark):
    """Zorvath's address stands beside the name in five texts; the name alone in two more; common words everywhere."""
    rows = [(i, f"{WORDS[i]} reply to Zorvath at zor@mail.example.com about the {WORDS[i + 1]}") for i in range(5)]
    rows += [(10 + i, f"the {WORDS[i]} of Zorvath {'and more ' * 30}") for i in range(2)]
    rows += [(20 + i, f"please reply to us about the {WORDS[i % 9]} at noon") for i in range(40)]
    # copies of one passage prove nothing about the words in it
    rows += [(70 + i, "Quillon wrote from qui@mail.example.com yesterday") for i in range(6)]
    return spark.createDataFrame(rows + rows[:1] + [(None, None)], "doc_id long, text string").repartition(3)


def test_terms_that_reveal_an_entity(letters):
    found = disclosure.find_private_data(letters).join(letters.dropDuplicates(), "doc_id").dropDuplicates(["doc_id"])
    clean = {r.doc_id: r for r in found.select("doc_id", "text", "spans", disclosure.sanitised(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean[0].clean == "amber reply to [term] at [email] about the basil"
    assert clean[10].clean.startswith("the amber of [term] and more")
    assert clean[70].clean == "Quillon wrote from [email] yesterday"
    assert all(clean[20 + i].clean == clean[20 + i].text for i in range(40))
    assert [s.bits for s in clean[10].spans] == [pytest.approx(math.log2(8 / 5))]  # eight rows hold the name, five documents beside the address


def test_every_row_has_a_result(letters):
    assert disclosure.find_private_data(letters).count() == letters.count()
    assert disclosure.find_private_data(letters.limit(0)).count() == 0


def test_running_and_replaced_spans(spark):
    text = "".join(chr(97 + i % 26) if i % 7 else "é😀"[i % 2] for i in range(20_000))
    spans = [(s, s + n) for s, n in ((0, 3), (2, 5), (4090, 12), (4100, 1), (8192, 4096), (12_287, 4), (19_990, 10))]
    row = spark.createDataFrame([(text, spans, [3, 1, 2, 5, 4])], "text string, spans array<struct<start: int, end: int>>, numbers array<int>").select(
        columns.replace_spans(F.col("text"), F.col("spans"), lambda s: F.lit("#")).alias("text"),
        columns.running(F.col("numbers"), lambda a, b: a + b).alias("sums"), columns.running(F.col("numbers"), F.greatest).alias("highest"),
        columns.running(F.array().cast("array<int>"), F.greatest).alias("none")).first()
    want, done = "", 0
    for start, end in spans:
        if start >= done:
            want += text[done:start] + "#"
        done = max(done, end)
    assert row.text == want + text[done:]
    assert (row.sums, row.highest, row.none) == ([3, 4, 6, 11, 15], [3, 3, 3, 5, 5], [])


def test_secrets_of_a_text_with_thousands(spark):
    text = " ".join(f"token: k{i:07d} é" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).first()
    assert [(s.start, s.end) for s in found.base] == [m.span() for m in re.finditer(r"token: k\d+", text)]
    assert secret_scan.redact_secrets(docs).first().text == re.sub(r"token: k\d+", "[secret]", text)
