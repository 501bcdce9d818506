"""Training-data operators against brute-force versions, on small invented rows with odd ones among them."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tramair.llm import (
    chat_format,
    decontamination,
    language_id,
    line_quality,
    mixing,
    near_duplicates,
    repeated_text,
    secret_scan,
    toxicity,
    url_filter,
)

# the extra columns clash with names that operators add or use inside
DOCS = "doc_id long, text string, source string, fp string, matches int"


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefghij"), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    page = prose(1, 400)
    texts = [
        page, page, page.replace(page[50:55], "zzzzz", 1), prose(2, 300) + " " + page[300:600] + " " + prose(3, 50),
        None, "", "  \n\t ", "x", "a b c", "aaaa " * 300, "é" * 150 + page[10:130], "a" * 500, prose(4, 60) + ".\n" + prose(5, 60) + ".",
    ]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def as_dict(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


# --- near duplicates

def test_simhash_matches_bitwise_count():
    import xxhash
    text = "The quick BROWN fox\njumps over  the lazy dog É"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash(text) % 2**64 == want
    assert near_duplicates.simhash(None) == near_duplicates.simhash(" \n") == 0
    assert near_duplicates.simhash("One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**64, 40, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (600, 3)).astype(np.uint64), axis=1)
    values = np.unique(centres[draw.integers(0, 40, 600)] ^ flips)
    links = [(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 4]
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = low
    distinct = spark.createDataFrame([(int(v),) for v in values.view("int64")], "fp long")
    for group_rows in (10**6, 40):  # the second divides large band values again
        found = near_duplicates.fingerprint_links(distinct, group_rows=group_rows)
        roots = near_duplicates.component_roots(found)
        got = {r.node: r.root for r in roots.collect()}
        classes = defaultdict(set)
        for i, v in enumerate(values.view("int64").tolist()):
            classes[root[i]].add(got.get(v, v))
        assert all(len(c) == 1 for c in classes.values())
        assert len({next(iter(c)) for c in classes.values()}) == len(classes)


def test_near_duplicate_groups_and_removal(docs):
    got = as_dict(near_duplicates.near_duplicate_groups(docs))
    assert len(got) == 13
    assert got[0].component_id == got[1].component_id == 0
    assert got[4].component_id == got[5].component_id == got[6].component_id == 4
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 4, 7} <= ids and not {1, 5, 6} & ids


# --- repeated text

def brute_force_repeats(texts: dict, length: int) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        covered, new = [False] * len(data), []
        for k in range(len(data) - length + 1):
            if (w := data[k:k + length]) in seen:
                covered[k:k + length] = [True] * length
            seen.add(w)
        out[i] = bytes(b for b, c in zip(data, covered) if not c)
    return out


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_text_matches_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    want = brute_force_repeats({r.doc_id: r.text for r in docs.collect()}, 100)
    got = as_dict(repeated_text.repetition_digest(docs))
    assert {i: r.kept_sha256 for i, r in got.items()} == {i: hashlib.sha256(b).hexdigest() for i, b in want.items()}
    assert all(r.n_bytes - r.n_removed == len(want[i]) for i, r in got.items())
    cut = repeated_text.remove_repeated(docs)
    assert cut.columns == docs.columns and as_dict(cut)[1].text == "" and as_dict(cut)[4].text is None


def test_repeats_among_texts_without_an_id_of_their_own(spark):
    a, b = prose(31, 40), prose(32, 40)
    texts = [(None, a + prose(33, 50)), (None, a + prose(34, 50)), (None, prose(35, 100)), (None, None), (None, "short"),
             (5, b + prose(36, 50)), (5, b + prose(37, 50)), (5, prose(38, 100)), (6, prose(39, 60)), (6, prose(39, 60))]
    found = repeated_text.repeated_spans(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    got = {r.text: [(s.start, s.end) for s in r.repeated] for r in found}
    for first, second, shared in ((0, 1, a), (5, 6, b)):  # one of the two keeps what both begin with
        assert sorted([got[texts[first][1]], got[texts[second][1]]]) == [[], [(0, len(shared))]]
    assert not any(got[texts[i][1]] for i in (2, 3, 4, 7, 8))


# --- language

def test_languages_on_held_out_texts(spark):
    vowels, consonants = "aeiou", "bcdfg"
    draw = np.random.default_rng(3)
    def word(lang): return "".join(draw.choice(list(vowels if (k % 2) ^ (lang == "xx") else consonants + "ñ" * (lang == "yy"))) for k in range(5))
    rows = [(i, " ".join(word(lang) for _ in range(60)), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    table = spark.createDataFrame(rows + [(99, None, "xx"), (98, "123 !!", None)], "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(table.where("doc_id < 20"))
    found = as_dict(language_id.identify(table.withColumn("score_", F.lit(1)), profiles))
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows)
    assert (found[99].lang_pred, found[99].score, found[98].lang_pred) == ("und", 0.0, "und")
    nothing = language_id.identify(table, language_id.language_profiles(table.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


# --- benchmark items

def test_benchmark_items_are_found_and_clean_texts_left(spark, docs):
    items = [(i, prose(100 + i, 25), prose(200 + i, 6)) for i in range(80)] + [(80, None, None), (81, "", "x y")]
    bench = spark.createDataFrame(items, "item_id long, question string, answer string")
    quoted = " ".join(items[7][1:]).upper()
    held = docs.union(spark.createDataFrame(
        [(50, prose(9, 333) + " " + quoted + ", " + prose(8, 40), "s", "x", 1), (51, items[3][1], "s", "x", 1)], DOCS))
    for index_items in (1000, 30):
        found = decontamination.with_matches(held, bench, index_items=index_items).where(F.size("matches") > 0).collect()
        assert [(r.doc_id, [m.item_id for m in r.matches]) for r in found] == [(50, [7])]  # 51 lacks the answer
    assert decontamination.quoted_items(docs, bench.limit(0)).count() == 0
    clean = decontamination.drop_contaminated(held, bench)
    assert clean.count() == held.count() - 1 and clean.columns == held.columns and clean.first().matches == 1


# --- toxicity

def test_toxicity_finds_marked_documents(spark):
    rows = [(i, prose(i, 80) + (" vile brute " if i % 4 == 0 else " ") + prose(1000 + i, 20), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(table.drop("toxic").union(spark.createDataFrame([(999, None)], "doc_id long, text string")),
                                      table.where("doc_id < 300"))
    found = as_dict(scored)
    held_out = [(found[i].score >= 0.3) == bool(label) for i, _, label in rows[300:]]
    assert sum(held_out) >= 97 and 0 <= found[999].score < 0.3
    one_class = toxicity.toxicity_scores(table, table.where("toxic = 0"))
    assert {r.score for r in one_class.collect()} == {0.0}


@pytest.mark.parametrize("max_sent", [10**6, 0])  # the second joins the model instead of sending it
def test_toxic_expressions_of_ordinary_words(spark, max_sent):
    def text(i, toxic):  # all texts hold both words, only toxic ones side by side
        words = prose(i, 60).split()
        return " ".join([*words[:20], "paper", *([] if toxic else words[20:40]), "tiger", *words[40:]])

    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(999, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.word_model(toxicity.pair_counts(table.where("doc_id < 150")), max_sent=max_sent)
    assert (model.sent is None) == (max_sent == 0)
    found = as_dict(toxicity.with_evidence(table.where("doc_id >= 150"), model))
    toxic = [found[i]["__pair_evidence"] for i, _, label in rows[150:200] if label]
    assert min(toxic) > max(found[i]["__pair_evidence"] for i, _, label in rows[150:200] if not label)
    assert found[999]["__pair_evidence"] == 0


def test_word_model_is_sent_in_sorted_slices(spark, monkeypatch):
    rows = [(prose(i, 60) + (" vile brute" if i % 2 else ""), i % 2) for i in range(60)]
    pairs = toxicity.pair_counts(spark.createDataFrame(rows, "text string, toxic int"))
    monkeypatch.setattr(toxicity, "SLICE_ENTRIES", 1)
    model = toxicity.word_model(pairs)
    keys, values = toxicity._mapped(model.sent[0], "int64"), toxicity._mapped(model.sent[1], "float32")
    assert len(keys) > 2 and (keys[1:] > keys[:-1]).all()
    assert dict(zip(keys.tolist(), values.tolist())) == {r.key: r.value for r in model.table.collect()}


def test_toxicity_curve_sees_both_classes(spark, monkeypatch):
    rows = [(i, prose(i, 80) + (" vile brute" if i >= 300 else ""), int(i >= 300)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)

    def gap(labelled):
        found = as_dict(toxicity.toxicity_scores(table, labelled))
        return min(found[i].score for i in range(300, 400)) - max(found[i].score for i in range(300))

    fold = F.pmod(F.xxhash64("text"), F.lit(toxicity.CALIBRATION_FOLDS))
    assert gap(table.where((F.col("toxic") == 0) | (fold != 0))) > 0  # the first fold has no toxic text
    assert gap(table.where((F.col("toxic") == 0) | (fold == 3))) > 0  # one fold has all of them
    monkeypatch.setattr(toxicity, "CALIBRATION_ROWS", 20)
    assert gap(table) > 0  # rows stored by label, more than the curve is fitted on


# --- secrets; all credentials are made up for the test

def test_secret_spans_and_linking(spark):
    key = "AKIA" + "ABCDEFGH12345678"
    far = "word " * 100
    texts = {
        1: f'é password = "hunter22" and {key}', 2: "token=ab token: abcdef1", 3: None, 4: "0123456789abcdef01234567 x",
        5: "user: bob at https://db.example.com with Zx81Qw92Er73Ty64 here", 6: "only Zx81Qw92Er73Ty64 here",
        7: f"user: bob {far} Zx81Qw92Er73Ty64",
    }
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, spans int")
    found = {r.doc_id: r.s for r in secret_scan.find_secrets(table).select(
        "doc_id", secret_scan.span_list(F.col("spans")).alias("s")).collect()}
    assert found[1] == f"assign:2:22,access:28:{28 + len(key)}"
    assert found[2] == "assign:9:23"
    assert found[3] == found[6] == found[7] == ""
    assert found[4] == "hex:0:24"
    assert found[5] == f"linked:{texts[5].index('Zx81')}:{texts[5].index(' here')}"
    masked = as_dict(secret_scan.redact_secrets(table))
    assert masked[1].text == 'é [secret]" and [secret]' and masked[3].text is None and masked[6].text == texts[6]


def test_long_secrets_are_linked(spark):
    long, late = "aB3/" * 250, "Abcdefgh" * 8 + "7"
    texts = [f"{long} for https://db.example.com", f"user: bob {late} end", f"https://db.example.com {late[::-1]} end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = as_dict(secret_scan.redact_secrets(table))
    assert [masked[i].text for i in range(3)] == [
        "[secret] for https://db.example.com", "user: bob [secret] end", "https://db.example.com [secret] end"]


# --- quality

def test_quality_counts_match_brute_force(docs):
    got = as_dict(line_quality.judge_documents(docs))
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert got[12].kept and not got[4].kept and not got[9].kept


def test_bad_lines_go_first(spark):
    text = "A sentence.\nHome | About | Contact | Help\nAll rights reserved.\nno end\nA sentence."
    row = line_quality.judge_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == "A sentence.\nA sentence." and row.n_dup_lines == 1


# --- URLs

def test_urls(spark):
    rows = [(i, f"https://{h}.org/good/{i}") for i, h in enumerate(["a", "b"] * 20)]
    rows += [(100 + i, f"http://x.com/de/spam{i}") for i in range(40)]
    rows += [(200, "http://new.net/good/7"), (201, "http://new.net/spam9"), (202, None), (203, "no scheme"),
             (204, "HTTPS://Sub.Example.ORG/es/1?q#f"), (205, "http://notorg/x"), (200, "http://new.net/good/7")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumns({"text": F.lit("t"), "score": F.lit(5)})
    got = as_dict(url_filter.judge_urls(pages), "page_id")
    assert (got[0].rule, got[0].verdict, got[100].rule, got[100].verdict) == ("org/", "allow", "com/de/", "block")
    assert (got[200].rule, got[200].verdict, got[201].verdict) == (None, "allow", "block")
    assert (got[202].host, got[202].path, got[203].host) == ("", "", "")
    assert (got[204].host, got[204].path, got[204].rule) == ("sub.example.org", "/es/1", "example.org/es/")
    assert got[205].rule is None
    assert url_filter.judge_urls(pages).count() == len(rows)


def test_queries_and_urls_without_scheme_are_scored(spark):
    rows = [(i, f"https://a.org/p?good={i}") for i in range(40)] + [(100 + i, f"http://x.com/de/p?spam={i}") for i in range(40)]
    rows += [(200, "http://new.net/p?good=7"), (201, "http://new.net/p?spam=7"), (202, "new.net/p?spam=8"), (203, None)]
    got = as_dict(url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")), "page_id")
    assert got[200].path == got[201].path == "/p" and got[200].score > got[201].score
    assert got[202].score < 0 == got[203].score


# --- mixing

def test_mixture_follows_weights(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else None) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture(table, max_passes=3.0, block_tokens=500).collect()
    readings = Counter(r.doc_id for r in got)
    assert set(readings) == set(range(2000)) and max(readings.values()) <= 4
    tokens = Counter()
    for r in got:
        tokens[r.source] += r.n_tokens
    weights = {r.source: r.weight for r in got}
    assert all(abs(tokens[s] / sum(tokens.values()) - w) < 0.01 for s, w in weights.items())
    places = defaultdict(list)
    for r in got:
        places[r.block].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert mixing.mixture(table.limit(0)).count() == 0
    even = mixing.source_weights(spark.createDataFrame([("a", 900), ("b", 100)], "source string, n_tokens long"), entropy=0.9)[0]
    p = [r.weight for r in even.collect()]
    assert abs(-sum(x * np.log(x) for x in p) / np.log(2) - 0.9) < 1e-4


# --- conversations; all turns are made up for the test

def test_every_speaker_becomes_the_assistant(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "cy", None),
            (2, 0, "system", "alone"), (3, None, None, "lost")]
    got = chat_format.render_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.speaker): r for r in got.collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "cy"), (3, "unknown")}
    bob = found[1, "bob"]
    assert bob.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n")
    assert [bob.text[m.start:m.end] for m in bob.masks] == ["Hello<|im_end|>"]


def test_parts_keep_instructions_and_null_conversations(spark):
    rows = [(None, 0, "system", "Be kind."), (None, 1, "ann", "Hi"), (None, 2, "bob", "Hello"), (None, 3, "system", "Be brief."),
            (None, 4, "ann", "Bye"), (None, None, "bob", "lost"), (1, 0, "ann", "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker, r.part): r for r in chat_format.render_perspectives(table, part_turns=2).collect()}
    assert set(got) == {(None, s, p) for s in ("ann", "bob") for p in (-1, 0, 1, 2)} | {(1, "ann", 0)}
    said = {p: re.findall(r"\n(.*?)<.im_end", got[None, "ann", p].text) for p in (-1, 0, 1, 2)}
    assert said == {-1: ["Be kind.", "Be brief.", "lost"], 0: ["Be kind.", "Hi"], 1: ["Be kind.", "Hello", "Be brief."],
                    2: ["Be kind.", "Be brief.", "Bye"]}
    last = got[None, "ann", 2]
    assert [last.text[m.start:m.end] for m in last.masks] == ["Bye<|im_end|>"]
