"""Very long lines, many equal rows and sources without words."""

import numpy as np
from pyspark.sql import functions as F

from tramair.llm import chat_format, decontamination, line_quality, mixing, near_duplicates, secret_scan, url_filter


def test_long_navigation_lines(spark):
    path = " > ".join(f"a{i}" for i in range(100_000))  # ">" makes a menu only where the line ends with it
    lines = {path + " .": True, path + " >": False, "|" * 50_000 + ".": False, "Home | News | Contact.": False,
             "One » two.": True, "a  |  b  ends.": True, "Plain sentence.": True, "Plain words": False, "x > y > z.": True}
    table = spark.createDataFrame([(t,) for t in lines], "line string").withColumn("good", line_quality.good_line(F.col("line")))
    assert {r.line[:40]: r.good for r in table.where("length(line) < 100000").collect()} == {t[:40]: g for t, g in lines.items() if len(t) < 100_000}
    assert sorted(r.good for r in table.where("length(line) >= 100000").collect()) == [False, True]


def test_repeated_words_beyond_a_few_bits(spark):
    words = [f"w{i % 65_000}" for i in range(130_000)]
    table = spark.createDataFrame([(" ".join(words),)], "text string")
    assert line_quality.with_counts(table).first().n_repeat_words == 130_000


def test_equal_rows_in_the_stages(spark):
    # the password is made up for the test
    rows = [(1, "password: hunter2222 and more", "s")] * 3 + [(2, "nothing here to hide", "s"), (None, "", None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = sorted(r.text for r in secret_scan.redact_secrets(docs).collect())
    assert masked == ["", ""] + ["[secret] and more"] * 3 + ["nothing here to hide"]
    assert near_duplicates.drop_near_duplicates(docs).count() == 3
    mixed = mixing.mix_documents(docs).where("pass = 0").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {1: 3, 2: 1, None: 2}


def test_sources_without_words_spread_over_the_mixture(spark):
    draw = np.random.default_rng(1)
    rows = [(i, " ".join("abc" for _ in range(draw.integers(20, 40))), "words") for i in range(300)]
    rows += [(1000 + i, " ", "blank") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blank = mixing.mixture(docs, block_tokens=900).where("source = 'blank'").groupBy("block").count().collect()
    assert len(blank) >= 9 and max(r["count"] for r in blank) < 60


def test_no_source_is_repeated_beyond_the_limit(spark):
    rows = [(i, "one two three four", "small" if i < 20 else "large") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for budget in (100, 1_000, 100_000):
        passes = mixing.mixture(docs, budget=budget, max_passes=2.0).groupBy("doc_id").count().agg(F.max("count")).first()[0]
        assert passes <= 2


def test_parts_join_into_the_whole_dialogue(spark):
    # all turns are made up for the test
    names = ("system", "ann", "bob", "cy")
    rows = [(7, t, names[t % 4 if t % 50 else 0], f"turn {t} é😀 " * (t % 5)) for t in range(200)] + [(7, None, "bob", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {r.speaker: r for r in chat_format.render_perspectives(table.where("turn IS NOT NULL"), part_turns=1000).collect()}
    parts = chat_format.render_perspectives(table, part_turns=64).where("part >= 0").orderBy("part").collect()
    assert set(whole) == {"ann", "bob", "cy"} and len(parts) == 12
    for speaker, dialogue in whole.items():
        text, masks = "", []
        for r in (r for r in parts if r.speaker == speaker):
            masks += [(m.start - r.opening_chars + len(text), m.end - r.opening_chars + len(text)) for m in r.masks]
            text += r.text[r.opening_chars:]
        assert text == dialogue.text and masks == [(m.start, m.end) for m in dialogue.masks]


def test_short_items_are_found_as_phrases_only():
    filler = " ".join(f"filler{i}" for i in range(80))
    items = [("name the capital city", "paris"), (" ".join(f"long{i}" for i in range(300)), "end")]
    index = decontamination.build_index(items)
    apart = f"name the {filler} capital {filler} city paris"
    texts = [apart, "quiz: Name the capital city? Paris!", "name the capital cityscape paris", f"{items[1][0]} end"]
    assert [set(found) for found in decontamination.search(index, texts)] == [set(), {0}, set(), {1}]


def test_url_threshold_fits_urls_that_taught_nothing(spark):
    draw = np.random.default_rng(2)

    def word(letters: str) -> str:
        return "".join(draw.choice(list(letters), 9))

    # invented hosts: one kind of word below allowed hosts, the other below blocked ones, both below a host without a rule
    rows = [(f"http://{h}/{word(k)}",) for h, k in (("a.org", "abcd"), ("x.com/de", "wxyz")) for _ in range(150)]
    undecided = [(f"http://new.net/{word(k)}", k) for k in ("abcd", "wxyz") for _ in range(60)]
    pages = spark.createDataFrame(rows + [(u,) for u, _ in undecided], "url string")
    verdicts = {r.url: r.verdict for r in url_filter.judge_urls(pages).collect()}
    right = sum((verdicts[u] == "allow") == (k == "abcd") for u, k in undecided)
    assert right >= 0.9 * len(undecided)
