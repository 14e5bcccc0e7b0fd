"""Spelling variants against a comparison of every pair of words."""

import random

from tabfit.llm import spelling


def near(a, b):
    """Whether one letter put in, left out or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain(counts):
    found = {}
    for w, n in counts.items():
        others = [(-counts[v], v) for v in counts if near(w, v)]
        best = min(others, default=None)
        form = best[1] if best and -best[0] >= 2 * n else None
        found[w] = [form, w, n, len(others), counts[form] if form else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {w: tuple(row) for w, row in found.items()}


def made_up_words(seed, letters, sizes, n):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(n)}
    for w in list(words)[: n // 2]:
        at = rng.randrange(len(w))
        words |= {w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1 :]}
    return {w: int(3 * 2 ** rng.uniform(0, 12)) for w in words if len(w) >= 5}


def test_equals_comparison_of_all_pairs(spark):
    counts = made_up_words(1, "abcé", range(5, 8), 250) | made_up_words(2, "ab", range(5, 13), 150) | made_up_words(3, "etaoinshr", range(5, 20), 250)
    counts |= {"straße": 40, "strasse": 40, "strase": 20, "zzzzz": 3, "zzzzzz": 3, "zzzzzzz": 6}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == plain(counts)


def test_words_of_texts(spark):
    texts = ["Gelassen gelassen GELASSEN", "gelasen,gelasen.gelasen-kurz kurz kurz", None, "", "Ärgern ärgern ärgern Ärgern Ärgern", "gelassen gelassen gelassen seltenes"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: (r.form, r.n) for r in spelling.document_spellings(docs).collect()}
    assert got == {"gelassen": (None, 6), "gelasen": ("gelassen", 3), "Ärgern": (None, 3)}


def test_no_words(spark):
    assert spelling.document_spellings(spark.createDataFrame([(None,)], "text string")).count() == 0
    assert spelling.document_spellings(spark.createDataFrame([], "text string")).count() == 0
