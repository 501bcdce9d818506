"""The corpus pipeline on small invented documents, odd rows among them."""

import numpy as np

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefghij"), 5)) for _ in range(words))


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(77, 40)
    # the password is made up for the test
    texts = {0: prose(0, 300), 1: prose(0, 300), 2: prose(2, 200) + " " + item, 3: prose(3, 200) + " password: hunter2222",
             4: None, 5: "12345 !!", 6: prose(6, 200), 7: ""}
    rows = [(i, t, None if i == 6 else "en", None if i == 3 else "s", None, 9) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id: r for r in result}
    assert set(found) == {0, 3, 6}
    assert "hunter2222" not in found[3].text and found[3].n_chars == len(found[3].text)
    assert found[0].text == texts[0] and found[6].lang == "en" and found[0].score == 9


def test_documents_without_an_id_of_their_own(spark, tmp_path):
    # the passwords are made up for the test
    texts = [prose(i, 200) + f" password: hunter{i}{i}{i}{i}" for i in range(6)]
    rows = [(None if i < 3 else 7, t, "en", "s", None) for i, t in enumerate([*texts, texts[0]])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = sorted({r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()})
    assert found == sorted(t[:t.index("password")] + "[secret]" for t in texts)


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
