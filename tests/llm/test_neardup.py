"""Near duplicates and components against brute force on small tables."""

import random

import pytest

from tabfit.llm import graphs, neardup


def brute(rows, size):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_rows():
    random.seed(8)
    word = lambda: f"w{random.randint(0, 500)}"
    rows, n = [(0, None), (1, ""), (2, "a b"), (3, "A  b"), (4, "a b c")], 5
    for _ in range(12):
        base = [word() for _ in range(random.randint(30, 120))]
        for _ in range(random.randint(1, 25)):
            text = list(base)
            for _ in range(random.choice([0, 0, 1, 1, 2, 3])):
                text[random.randrange(len(text))] = word()
            rows.append((n, " ".join(text)))
            n += 1
            if random.random() < 0.2:
                base = text
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1000, 4])
def test_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, 4).collect()}
    assert got == brute(rows, 4)
    if block == 4:
        left = neardup.drop_near_duplicates(docs)
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == {i for i, (_, c) in brute(rows, 5).items() if i == c}
        assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 3), (9, 7)]
    got = graphs.components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(i, 100) for i in range(100, 161)} | {(3, 3), (7, 3), (9, 3)}
