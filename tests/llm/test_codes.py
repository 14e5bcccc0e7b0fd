"""Vector codes against a plain fit that compares every part with every entry."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tabfit.llm import codes


def plain(rows):
    """Codes, errors, errors by label and digest, by the rules alone."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    w = len(kept[0][1]) // 8
    part = lambda v, j: v[j * w : (j + 1) * w]
    books = [[part(v, j) for _, v, _ in kept[:16]] for j in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda v, j: min(range(len(books[j])), key=lambda e: (distance(part(v, j), books[j][e]), e))
    for _ in range(6):
        groups = defaultdict(list)
        for _, v, _ in kept:
            for j in range(8):
                groups[j, pick(v, j)].append(part(v, j))
        for (j, e), held in groups.items():
            books[j][e] = [sum(c) // len(held) for c in zip(*held)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found, by_label = {}, defaultdict(int)
    for i, v, label in kept:
        code = [pick(v, j) for j in range(8)]
        error = sum(distance(part(v, j), books[j][e]) for j, e in enumerate(code))
        found[i] = ("".join(f"{e:02x}" for e in code), error, label)
        by_label[label] += error
    return {i: (c, e, by_label[label], digest) for i, (c, e, label) in found.items()}


def table(spark, tmp_path, rows, extra=""):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return {r.vec_id: tuple(r)[1:] for r in codes.vector_codes(spark, str(tmp_path)).collect()}


def test_equals_plain_fit(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 24))
    rows = [(i * 7, (centres[i % 6] + rng.normal(size=24) * 0.2).astype("float32").tolist(), i % 4 or None) for i in range(400)]
    rows += [(i, rows[3][1], 1) for i in range(1, 7)]  # copies
    rows += [(9000, None, 1), (9001, [None] + [0.0] * 23, 1), (9002, [math.nan] * 24, 2), (9003, [math.inf] + [0.0] * 23, 2)]
    assert table(spark, tmp_path, rows) == plain(rows)


def test_ties_and_few_vectors(spark, tmp_path):
    rows = [(i, [float(i % 3 - 1)] * 8, None) for i in range(9)]
    assert table(spark, tmp_path, rows) == plain(rows)


def test_large_tree_prunes_and_stays_exact():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-9, 9, (900, 2)) + c for c in ([0, 0], [500, 0], [0, 500])])
    entries = np.array([[0, 0], [2, 2], [500, 1], [1, 500], [2, 2]])
    tree = codes.build_tree(points, codes.LEAF)
    found, count, total = codes.nearest(tree, entries)
    want = ((tree.points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert (found == want).all() and (count == np.bincount(want, minlength=5)).all()
    assert (total == [tree.points[want == e].sum(axis=0) for e in range(5)]).all()


def test_empty_table(spark, tmp_path):
    assert table(spark, tmp_path, []) == {}
    assert table(spark, tmp_path / "null", [(1, None, 2)]) == {}


def test_lengths_must_agree(spark, tmp_path):
    with pytest.raises(Exception, match="one length"):
        table(spark, tmp_path, [(1, [1.0] * 8, 0), (2, [1.0] * 16, 0), (3, [1.0] * 7, 0)])
