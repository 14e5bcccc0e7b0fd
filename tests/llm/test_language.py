"""Language identification on made-up languages of different letters."""

import random

from tabfit.llm import language

SYLLABLES = {"aa": ["the", "ing", "er", "an"], "bb": ["ßch", "ung", "ein", "ge"], "cc": ["ción", "ñ", "os", "la"]}


def say(lang, n):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    random.seed(1)
    rows = [(i, say(lang, random.randint(20, 90)), lang, "x") for i in range(300) for lang in [random.choice("abc") * 2]]
    rows += [(900, None, "aa", "x"), (901, "", None, "x"), (902, "12 !?", "bb", "x"), (903, "漢字 " * 40, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit(docs.where("doc_id < 200"))
    p = language.predict(model, docs.text)
    got = {r.doc_id: r for r in docs.select("doc_id", "lang", p.alias("p")).select("doc_id", "lang", "p.*").collect()}
    assert all(got[i].lang_pred == got[i].lang and 0.3 < got[i].score <= 1 for i in range(200, 300))
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[903].lang_pred in SYLLABLES and got[903].rejected
    assert sum(got[i].rejected for i in range(300)) < 15


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit(empty).predict("some text") == ("und", 0.0, True)
