"""Near-duplicate documents by circulant MinHash.

A text is the set of its word shingles. Two permutations of the 32-bit numbers sign it: the first
scatters the shingles, the second orders them, and shifting it by k places gives the k-th minimum.
Texts that agree in a whole band of minima become candidates. With bands of four, a pair at the threshold
of 0.8 escapes all 24 bands about three times in a million.

Equal sets are folded into one first, so copies cost nothing more. Candidates that hang together form a
cluster, and inside it every link is confirmed on the full sets. Clusters are cut into blocks of at most
about ``BLOCK`` texts. A second pass compares what a block could not tie to its cluster's first text with
the other blocks, so large clusters lose no link and no task holds a whole one.

Defined results: texts without words are linked with nothing. Texts with fewer words than a shingle are
one shingle. A null text has no words. Rows with the same id count as one document. Rows without an id are
their own component. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabfit.llm.graphs import components
from tabfit.llm.storage import stored
from tabfit.llm.texts import documents, let, words
from tabfit.llm.urls import LOWER, UPPER

#: Bands of minima, minima in a band, and texts in a block on average.
BANDS, ROWS, BLOCK = 24, 4, 1000
#: Similarity in percent from which texts are linked.
PERCENT = 80


def shingles(text: Column, size: int) -> Column:
    """Sorted distinct hashes of the text's word shingles."""

    def windows(h: Column) -> Column:
        rolled = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, size)]),
        )
        short = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(h) >= size, rolled).otherwise(short)

    hashed = F.transform(words(F.translate(text, UPPER, LOWER)), lambda w: F.xxhash64(w))
    return F.sort_array(F.array_distinct(let(hashed, windows)))


def permuted(x: np.ndarray, factor: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(factor)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signature(found: np.ndarray) -> np.ndarray:
    """Minima of a set of shingle hashes under all shifts of the second permutation."""
    scattered = permuted((found ^ (found >> 32)).astype(np.uint32), 0x7FEB352D)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    least = [permuted(scattered[i : i + 512] - shifts, 0x2C1B3C6D).min(axis=1) for i in range(0, len(scattered), 512)]
    return np.minimum.reduce(least)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature(found).astype(np.uint64).reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.astype(np.int64)


def linked(queries: list[np.ndarray], members: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each query set, the members that are similar enough, by way of an index from shingles to members."""
    sizes = np.array([len(m) for m in members])
    items, owners = np.concatenate(members), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(items, kind="stable")
    items, owners = items[order], owners[order]
    for i, query in enumerate(queries):
        low, high = np.searchsorted(items, query), np.searchsorted(items, query, side="right")
        n = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(members))
        yield i, np.flatnonzero(100 * common >= PERCENT * (sizes + len(query) - common))


def tie(group: pd.DataFrame) -> pd.DataFrame:
    """Labels each text of a block with the smallest id it is linked to within the block."""
    group = group.sort_values("doc_id")
    sets, ids = list(group["set"]), group["doc_id"].to_numpy()
    label = np.arange(len(sets))
    for i, found in linked(sets, sets) if len(sets) > 1 else ():
        least = label[found].min(initial=label[i])
        label[np.isin(label, np.append(label[found], label[i]))] = least
    return pd.DataFrame({"doc_id": ids, "label": ids[label], "cluster": group["cluster"].to_numpy()})


def cross(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the loose texts and the members of two blocks, one for each pair of labels."""
    loose, members = group[group["loose"]], group[~group["loose"]]
    if loose.empty or members.empty:
        return pd.DataFrame({"a": [], "b": []}).astype("int64")
    own, other = loose["label"].to_numpy(), members["label"].to_numpy()
    pairs = {(own[i], b) for i, found in linked(list(loose["set"]), list(members["set"])) for b in other[found] if b != own[i]}
    return pd.DataFrame(sorted(pairs), columns=["a", "b"]).astype("int64")


def confirm(members: DataFrame) -> DataFrame:
    """Component of each text by links confirmed on full sets; takes doc_id, cluster, set and blocks."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    first = F.col("doc_id") == F.col("cluster")  # the cluster's first text joins every block
    spread = members.withColumn(
        "block", F.explode(F.when(first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block)))
    )
    labels = stored(spread.groupBy("cluster", "block").applyInPandas(tie, "doc_id long, label long, cluster long"), "labels").distinct()
    large = members.where("blocks > 1").join(labels.drop("cluster"), "doc_id")
    numbers = F.sequence(F.lit(0), F.col("blocks") - 1)
    crossed = (
        large.where("label <> cluster").select("cluster", "label", "set", F.lit(True).alias("loose"), block.alias("q"), F.explode(numbers).alias("m"))
        .unionByName(large.select("cluster", "label", "set", F.lit(False).alias("loose"), F.explode(numbers).alias("q"), block.alias("m")))
        .groupBy("cluster", "q", "m")
        .applyInPandas(cross, "a long, b long")
    )
    links = labels.select(F.col("doc_id").alias("a"), F.col("label").alias("b")).union(crossed)
    return components(links)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id reachable over links) and kept (id = component)."""

    @F.pandas_udf("array<bigint>")
    def keys(sets: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in sets:
            yield pd.Series([band_keys(s) if len(s) else None for s in batch], dtype=object)

    found = docs.select(F.col(id_col).alias("doc_id"), shingles(F.col(text_col), shingle_words).alias("set"))
    signed = stored(
        found.select(
            "doc_id",
            F.size("set").cast("bigint").alias("n_shingles"),
            F.struct(F.xxhash64(F.lit(1), "set"), F.xxhash64("set", F.lit(2))).alias("same"),
            keys("set").alias("bands"),
        ),
        "signatures",
    )
    whole = signed.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    whole = stored(whole, "distinct-sets")
    banded = whole.where("first is not null").select("first", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    clusters = components(banded.join(buckets, "band").select(F.col("first").alias("a"), F.col("least").alias("b")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(members.hint("merge"), "doc_id")
    sets = stored(texts.select("doc_id", "cluster", "blocks", shingles(F.col("text"), shingle_words).alias("set")), "candidates")
    confirmed = confirm(sets.dropDuplicates(["doc_id"])).select(F.col("node").alias("first"), "component")

    folded = whole.select("same", "first").join(confirmed, "first", "left").select(
        F.col("same").alias("own"), F.coalesce("component", "first").alias("component")
    )
    return signed.join(folded, signed.same == folded.own, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with one left of each group of near duplicates and columns unchanged."""
    gone = near_duplicates(docs, id_col=id_col, text_col=text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on four-word shingles."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=4)
