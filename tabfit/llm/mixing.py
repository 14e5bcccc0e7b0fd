"""Mix document sources to target weights.

Each source gets a share of the token budget. A share larger than the source repeats it: whole
epochs first, then a part of it. The part is a weighted sample without replacement after Efraimidis
and Spirakis: every document draws an exponential key divided by its quality weight, and the
documents with the smallest keys are taken until the budget is reached.

The sorted keys are never gathered in one place. Key ranges hold the sum of their sizes, a running
sum over the ranges finds the one in which a source's budget ends, and only that range is sorted.
What comes out is one key limit per source, so documents are chosen where they lie.

Defined results: a null source is a source of its own, the last in order. Documents of size 0 or
null cost nothing. Rows with the same id share a key and are taken together. Reruns choose the same
documents. An empty table stays empty. One row per source reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tabfit.llm.quality import SYMBOLS, share
from tabfit.llm.storage import stored
from tabfit.llm.texts import documents, fresh_names, words

#: Rows that one key range should hold at most, on average.
RANGE_ROWS = 50_000


def share_budget(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Targets in proportion to the weights, none above ``most`` times its size.

    What a full source cannot take goes to the others by weight, until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), min(float(budget), most * sum(sizes))
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if per_weight * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else per_weight * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def exponential_key(doc_id: Column, quality: Column, seed: int = 7) -> Column:
    """Sampling key of a document: an exponential draw, fixed by id and seed, over its quality."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(2**53)
    return -F.log(unit) / quality


def plan_mix(
    rows: DataFrame, weight_of: Callable[[int], float], most: float = 3.0, budget: float | None = None
) -> DataFrame:
    """One row per source: its size, target, whole epochs and the key limit of its last, partial epoch.

    ``rows`` has the columns source, size and key. ``weight_of`` gives the weight of the source at
    a position in code point order. The budget defaults to the size of all sources together.
    """
    spark = rows.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] or 0 for r in totals]
    weights = [weight_of(i) for i in range(len(totals))]
    targets = share_budget(sizes, weights, sum(sizes) if budget is None else budget, most)
    plan = []
    for row, size, target in zip(totals, sizes, targets):
        epochs = int(target / size + 1e-9) if size else 0
        plan.append((row.source, size, target, epochs, max(0.0, target - epochs * size)))
    sources = spark.createDataFrame(plan, "name string, source_size long, target double, epochs int, rest double")

    ranges = 1 + max((r.n for r in totals), default=0) // RANGE_ROWS
    ranged = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .join(F.broadcast(sources), F.expr("source <=> name"))
        .where("rest > 0 and before <= rest and rest < before + held")
        .select("name", F.col("range").alias("last"), "before", "rest")
    )
    # The document at the end of the budget is taken when that brings the sum closer to it.
    by_key = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    left_out = F.when(2 * F.col("upto") - F.col("size") > 2 * F.col("rest"), F.col("key"))
    limits = (
        ranged.join(F.broadcast(ends), F.expr("source <=> name and range = last"))
        .select("source", "key", F.coalesce("size", F.lit(0)).alias("size"), "before", "rest")
        .withColumn("upto", F.col("before") + F.sum("size").over(by_key))
        .groupBy("source")
        .agg(F.coalesce(F.min(left_out), F.max("key") * (1 + 4e-16)).alias("limit"))
    )
    return sources.join(limits, F.expr("name <=> source"), "left").select(*sources.columns, "limit")


def with_copies(docs: DataFrame, plan: DataFrame, source: Column, key: Column) -> DataFrame:
    """Adds source_size, target and copies (how often the mix takes the row) to the documents."""
    small = plan.select(
        F.struct("name").alias("planned"),
        F.col("source_size"), F.col("target"), F.col("epochs"), F.col("limit"),
    )
    (held,) = fresh_names(docs, "key")
    keyed = docs.withColumn(held, key)
    extra = F.coalesce(F.col(held) < F.col("limit"), F.lit(False)).cast("int")
    joined = keyed.join(F.broadcast(small), source.eqNullSafe(F.col("planned.name")), "left")
    return joined.withColumn("copies", F.col("epochs") + extra).drop("planned", "epochs", "limit", held)


def cyclic_weight(position: int) -> float:
    """Weights 1, 2, 3, repeating over the sources in order."""
    return float(1 + position % 3)


def _quality(text: Column) -> Column:
    """Sampling weight from 0.1 to 1 that falls with the share of markup symbols."""
    return 1 - F.least(F.lit(0.9), F.coalesce(10 * share(text, SYMBOLS), F.lit(0.0)))


def _measured(docs: DataFrame) -> DataFrame:
    """Id, source, size in words and sampling key of each document, written once."""
    text = F.col("text")
    return stored(
        docs.select(
            "doc_id",
            F.col("source"),
            F.size(words(text)).cast("bigint").alias("size"),
            exponential_key(F.col("doc_id"), _quality(text)).alias("key"),
        ),
        "mixing",
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: documents with their columns unchanged, repeated as often as the mix takes them."""
    plan = plan_mix(_measured(docs), cyclic_weight)
    taken = with_copies(
        docs.select(F.struct("*").alias("doc")), plan, F.col("doc.source"),
        exponential_key(F.col("doc.doc_id"), _quality(F.col("doc.text"))),
    )
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, in words, with its source's size and target."""
    rows = _measured(documents(spark, tables_dir))
    mixed = with_copies(rows, plan_mix(rows, cyclic_weight), F.col("source"), F.col("key"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
