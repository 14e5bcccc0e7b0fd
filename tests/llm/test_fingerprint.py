"""I-Match fingerprints on small made-up texts."""

import random

from pyspark.sql import functions as F

from tabfit.llm import fingerprint
from tabfit.llm.texts import byte_words, count_words


def test_alike_texts_share_hashes(spark):
    random.seed(2)
    text = lambda: " ".join(f"w{random.randint(0, 3000)}" for _ in range(120))
    base = [text() for _ in range(150)]
    near = base[0].rsplit(" ", 6)[0] + " w1 w2 w3"
    rows = [(i, t, "x") for i, t in enumerate([*base, base[0], near, None, "", "unheard of"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    known = fingerprint.build_lexicon(docs)
    assert known == sorted(set(known)) and 2000 < len(known) <= 3001
    got = docs.select("doc_id", fingerprint.fingerprints(F.col("text"), known).alias("f"))
    f = {r.doc_id: r.f for r in got.collect()}
    assert f[0] == f[150] and f[152] == f[153] != f[154]
    pairs = spark.createDataFrame([(f[0], f[150]), (f[0], f[151]), (f[0], f[1]), (f[152], f[154])], "a string, b string")
    same, alike, other, none = [r[0] for r in pairs.select(fingerprint.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and alike > 0.4 and other < 0.2 and none == 0


def test_near_copies_in_large_groups_and_rare_languages(spark):
    random.seed(3)
    text = lambda kind: " ".join(f"{kind}{random.randint(0, 3000)}" for _ in range(120))
    copied, rare = text("c"), text("r")
    edited = lambda t, i: t.rsplit(" ", 4)[0] + f" e{i} f{i}"
    rows = [text("w") for _ in range(100)] + [copied] * 30 + [edited(copied, i) for i in range(40)] + [rare]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    known = fingerprint.build_lexicon(docs)
    pairs = spark.createDataFrame([(copied, edited(copied, 1)), (rare, edited(rare, 1)), (copied, rare)], "a string, b string")
    a, b = (fingerprint.fingerprints(F.col(c), known) for c in "ab")
    one, two, other = [r[0] for r in pairs.select(fingerprint.likeness(a, b)).collect()]
    assert one > 0.4 and two > 0.4 and other < 0.2


def test_one_changed_word_leaves_a_text_alike():
    words = [f"w{i}" for i in range(68)]
    for known in (0, 7, 8, 40, 68):
        own = fingerprint.Lexicon("\n".join(sorted(words[:known])))
        changed = [own.fingerprint(" ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(68)]
        assert fingerprint.shares([own.fingerprint(" ".join(words))] * 68, changed).min() > 0.3


def test_copies_count_once(spark):
    docs = spark.createDataFrame([("a b",)] * 50 + [("a c",), ("d",), (None,)], "text string")
    assert fingerprint.build_lexicon(docs) == ["a"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint.build_lexicon(docs) == []
    assert docs.select(fingerprint.fingerprints(F.col("text"), [])).count() == 0


def test_missing_fingerprint_is_like_nothing(spark):
    held = "12ab" * 2 * len(fingerprint.NUMBERS)
    pairs = spark.createDataFrame([(held, None), (None, held), (None, None), (held, held)], "a string, b string")
    assert [r[0] for r in pairs.select(fingerprint.likeness(F.col("a"), F.col("b"))).collect()] == [0, 0, 0, 1]


def test_word_counts(spark):
    rows = [("a b\x0ba\xa0a", True), ("b c d", False), (None, True), ("", False), ("b b", True)]
    found = count_words(spark.createDataFrame(rows, "text string, counts boolean"), byte_words)
    assert {r.word: r.n for r in found.collect()} == {"a": 1, "b": 3, "a\xa0a": 1, "b c": 0, "d": 0}
