"""Source mixing and uniform sharding on small tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm import mixing, sharding


def test_budget_is_shared_by_weight_up_to_the_limit():
    assert mixing.share_budget([100, 100], [1, 3], 200, 3) == [50, 150]
    assert mixing.share_budget([10, 190], [3, 1], 200, 3) == [30, 170]
    assert mixing.share_budget([], [], 0, 3) == []
    assert mixing.share_budget([0, 5], [1, 1], 5, 3) == [0, 5]


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 40)
    rng = np.random.default_rng(3)
    sources = [None, "a", "b", "ü", "B"]
    rows = [(i, " w" * int(rng.integers(0, 60)) if i % 50 else None, sources[min(4, int(rng.exponential(1.2)))], "x")
            for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    measured = mixing._measured(docs)
    plan = {r.name: r for r in mixing.plan_mix(measured, mixing.cyclic_weight).collect()}
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = ["B", "a", "b", "ü", None]
    want = mixing.share_budget([sizes[s] for s in order], [1, 2, 3, 1, 2], sum(sizes.values()), 3)
    assert [plan[s].target for s in order] == pytest.approx(want)

    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    assert all(abs(taken[s] - t) <= 60 for s, t in zip(order, want))
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 3
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_documents(docs).collect()))
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_better_documents_come_first(spark):
    rows = spark.range(4000).select(F.col("id"), F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.25).alias("quality"))
    first = rows.orderBy(mixing.exponential_key(F.col("id"), F.col("quality"))).limit(500)
    assert 0.75 < first.where("quality = 1").count() / 500 < 0.85  # 4 of 5 expected


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    got = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    want = np.random.default_rng(2).hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(got) - 6) < 0.05 and abs(np.var(got) - np.var(want)) < 0.15
    big = sharding.hypergeometric(rng, 2 * 10**9, 3 * 10**10, 3 * 10**6)
    assert abs(big - 187_500) < 3000
    assert [sharding.hypergeometric(rng, 5, 0, 3), sharding.hypergeometric(rng, 0, 5, 3)] == [3, 0]


def test_shards_have_exact_sizes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 30)
    ids = [None, None, 5, 5] + list(range(10, 1013))
    rows = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, part string")
    dealt = sharding.into_shards(rows, "doc_id", 7).collect()
    assert Counter(r.doc_id for r in dealt) == Counter(ids)
    slots = {s: sorted(r.slot for r in dealt if r.shard == s) for s in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(x) for x in slots.values()} == {143, 144}
    assert sharding.into_shards(rows.limit(0), "doc_id", 7).count() == 0
    assert sharding.into_shards(rows.limit(3), "doc_id", 7).count() == 3


def test_shards_leave_other_columns_alone(spark):
    rows = spark.sql("select id % 4 as doc_id, 'own' as shard, map('a', id) as slot from range(30)")
    dealt = sharding.into_shards(rows, "doc_id", 3)
    assert dealt.columns == ["doc_id", "shard", "slot", "shard_", "slot_"]
    got = dealt.collect()
    assert {r.shard for r in got} == {"own"} and sorted(r.slot["a"] for r in got) == list(range(30))
    assert sorted((r.shard_, r.slot_) for r in got) == [(s, i) for s in range(3) for i in range(10)]
