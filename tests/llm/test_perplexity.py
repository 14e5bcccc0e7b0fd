"""The language model's base counts by hand, and what its probabilities must satisfy."""

import random
from collections import Counter
from math import ceil, exp, log, log2, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm import perplexity


def test_scores(spark):
    random.seed(4)
    word = lambda: "".join(random.choices(["ka", "lo", "mi", "tu"], k=random.randint(1, 4)))
    rows = [(i, " ".join(word() for _ in range(60)), "x") for i in range(80)]
    rows += [(80, None, "x"), (81, " ", "x"), (82, "Ka LO zzzz\x0bqwrt", "x"), (83, "zz" * 5000, "x"), (84, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r.doc_id: r for r in perplexity.score_texts(docs, F.col("doc_id") < 70).collect()}
    seen = Counter(w for i, t, _ in rows[:70] for w in [*t.split(), "\n"])
    total, kinds = sum(seen.values()), len(seen)
    for i, text, _ in rows:
        found = [*"".join(" " if c == "\x0b" else c for c in (text or "")).lower().split(), "\n"]
        assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(w in seen for w in found))
        assert got[i].held_out == (i >= 70) and got[i].train_tokens == total
        assert got[i].base_score == pytest.approx(sum(log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in found))
    per_word = lambda i: got[i].score / got[i].n_tokens
    assert all(-2.6 < per_word(i) < -0.5 for i in range(70, 80))
    assert per_word(82) < min(map(per_word, range(80))) and got[84].score == pytest.approx(got[0].score)
    assert perplexity.score_texts(docs.where("doc_id > 100"), F.col("doc_id") < 70).count() == 0


def small_model(spark):
    rows = ["ab ba ab ca", "ab ba", "ca ab ba", None]
    words = perplexity.Words({b"ab": 4, b"ba": 3, b"ca": 2, b"\n": 4, b"": 1})
    texts = spark.createDataFrame([(t,) for t in rows], "text string")
    counted = [r.text for r in texts.where(~perplexity.teaches_weights(F.col("text"))).collect()]
    assert len(counted) > 1
    return counted, words, perplexity.learn(texts, words, 3, 13)


def test_probabilities_of_all_next_words_sum_to_one(spark):
    _, words, model = small_model(spark)
    found = [[b"ab", b"ba", word] for word in words.ids]
    symbols, before, sizes = words.read(found)
    scores = perplexity.adapted(model.guess(symbols, before)[0], *perplexity.used_before(symbols, sizes), model.strength)
    # Codes of whole bits leave a little room unused.
    assert 0.9 < np.exp(scores[2::3]).sum() < 1 + 1e-6


def test_guesses_equal_a_plain_mixer(spark):
    """Counts, gates and the mixed guess of every bit, worked out word by word and bit by bit."""
    rows, words, model = small_model(spark)
    code = {w: format(int(words.bits[i]), "040b")[: words.length[i]] for w, i in words.ids.items()}
    seen = Counter()

    def contexts(found):
        for before, word in zip([b"\n", *found], found):
            yield word, [None, before[-1:], (before,)]

    for text in rows:
        for word, kinds in contexts(perplexity.text_tokens(text)):
            seen.update((kind, code[word][: i + 1]) for kind in kinds for i in range(len(code[word])))
    level = lambda n: min(7, ceil(log2(1 + n) * 0.7))
    for text in [*rows, "ca ca new ab"]:
        found = perplexity.text_tokens(text)
        plain = []
        for word, kinds in contexts([w if w in words.ids else b"" for w in found]):
            plain.append(0)
            for i, bit in enumerate(code[word]):
                counts = [(seen[kind, code[word][:i] + "0"], seen[kind, code[word][:i] + "1"]) for kind in kinds]
                gate = level(sum(counts[1])) * 8 + level(sum(counts[2]))
                mixed = sum(w[gate] * log((one + 0.1) / (zero + 0.1)) for w, (zero, one) in zip(model.weights, counts))
                plain[-1] -= log(1 + exp(-mixed if bit == "1" else mixed))
        symbols, before, _ = words.read([found])
        assert model.guess(symbols, before)[0] == pytest.approx(plain, abs=1e-4)


def test_order_of_words_counts(spark):
    random.seed(5)
    follow = dict(zip(names := ["kalo", "mitu", "sera", "pono", "dyge", "wuxi"], names[1:] + names[:1]))

    def text(n):
        found = [random.choice(names)]
        while len(found) < n:
            found.append(follow[found[-1]])
        return found

    rows = [(i, " ".join(text(40))) for i in range(60)]
    mixed = text(40)
    rows += [(60, " ".join(mixed)), (61, " ".join(random.sample(mixed, 40)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in perplexity.score_texts(docs, F.col("doc_id") < 60).collect()}
    assert got[60].bits_per_byte < 0.5 * got[61].bits_per_byte
    assert got[60].n_bytes == len(rows[60][1]) and got[60].base_score == pytest.approx(got[61].base_score)


def test_every_training_word_counts(spark):
    docs = spark.createDataFrame([("the cat " * 50,), ("rareword",), (None,)], "text string")
    words = spark.sparkContext.broadcast(perplexity.Words({b"the": 50, b"cat": 50, b"\n": 3, b"": 1}))
    counted = perplexity.count_contexts(docs, words)
    assert counted.agg(F.sum("n")).first()[0] == (101 + 3) * 3  # three ends, three contexts


def test_repeated_rows_and_case(spark):
    random.seed(6)
    common = "aa bb cc dd " * 3000
    rows = [(1, common), (2, "aa rare words"), (2, "aa rare words"), (3, "AA Rare wordS"), (None, "aa rare words"), (None, "aa"), (None, None)]
    got = perplexity.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.coalesce("doc_id", F.lit(0)) < 3).collect()
    same = [(r.n_known, round(r.base_score, 9), round(r.score, 4)) for r in got if r.n_tokens == 4]
    assert len(got) == 7 and len(same) == 4 and len(set(same)) == 1


def test_rare_pairs_count_as_frequent_ones(spark, monkeypatch):
    """Each word has four followers; no pair is frequent enough for the tasks' own tables, or all are."""
    random.seed(7)
    names = [f"{a}{b}a" for a in "bcdfgh" for b in "eiouy"]
    after = {name: [names[(i + step) % 30] for step in (1, 7, 12, 22)] for i, name in enumerate(names)}

    def text(n):
        found = [random.choice(names)]
        while len(found) < n:
            found.append(random.choice(after[found[-1]]))
        return found

    rows = [(i, " ".join(text(50))) for i in range(200)]
    ordered = text(50)
    rows += [(200, " ".join(ordered)), (201, " ".join(random.sample(ordered, 50)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = lambda: {r.doc_id: r.score for r in perplexity.score_texts(docs, F.col("doc_id") < 200).collect()}
    full = score()
    monkeypatch.setattr(perplexity, "FREQUENT", 0.018)
    monkeypatch.setattr(perplexity, "FREQUENT_PAIR", 0.018)
    rare = score()
    assert rare[200] == pytest.approx(full[200], rel=0.1)
    assert rare[200] > 0.6 * rare[201]
