"""Shuffle documents into shards of exact sizes, every arrangement equally likely.

The rows lie in blocks by a hash of their id. How many rows each block sends to each shard is drawn
from the multivariate hypergeometric distribution, which is the law those counts follow under a
uniform shuffle. Then every block is permuted by itself and cut by its counts, the pieces are
exchanged, and every shard is permuted again. No step sorts more than a block or a slice of a shard.

Defined results: shard sizes differ by one at most. Null ids share a block. Rows that are alike are
interchangeable. An empty table stays empty. Reruns give the same shards.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tabfit.llm.texts import documents, fresh_names

#: Rows in a block or in a slice of a shard, on average. Beyond MOST_BLOCKS blocks, the blocks grow.
BLOCK_ROWS, MOST_BLOCKS = 50_000, 10_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good items among ``draws`` items taken from ``good + bad``, for counts of any size.

    Inverts the distribution over its mode and 40 standard deviations to both sides.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mode = (good + 1) * (draws + 1) // (total + 2)
    spread = int(40 * (draws * good / total * bad / total) ** 0.5) + 40
    low, high = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(upto, rng.random() * upto[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; both margins are met exactly."""
    rng, room, matrix = np.random.default_rng(seed), list(shards), []
    for rows in blocks:
        sent, left = [], sum(room)
        for free in room:
            left -= free
            sent.append(hypergeometric(rng, free, left, rows) if rows else 0)
            rows -= sent[-1]
        room = [free - n for free, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _slice(seed: int, key: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(slices))


def into_shards(rows: DataFrame, id_col: str, shards: int, seed: int = 11) -> DataFrame:
    """Adds shard (from 0) and slot (place in the shard, from 0) to every row.

    Where the table has columns of these names, the new ones get an underscore more.
    """
    total = rows.count()
    blocks = min(MOST_BLOCKS, 1 + total // BLOCK_ROWS)
    slices = 1 + total // shards // BLOCK_ROWS
    shard, slot, block, part, place, cuts = fresh_names(rows, "shard", "slot", "block", "part", "place", "cuts")
    # Maps have no order of their own.
    key, content = F.col(id_col), [F.col(f.name).cast("string") if "map<" in f.dataType.simpleString() else F.col(f.name) for f in rows.schema]

    held = rows.groupBy(_slice(seed, key, blocks).alias("block")).count().collect()  # one row for each block
    by_block = {r["block"]: r["count"] for r in held}
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([by_block.get(b, 0) for b in range(blocks)], sizes, seed)
    upto = F.from_json(F.lit(json.dumps(np.cumsum(matrix, axis=1).tolist())), "array<array<bigint>>")

    local = Window.partitionBy(block).orderBy(F.xxhash64(F.lit(seed + 1), key), *content)
    sent = (
        rows.withColumn(block, _slice(seed, key, blocks))
        .withColumn(place, F.row_number().over(local))
        .withColumn(cuts, F.get(upto, F.col(block).cast("int")))
        .withColumn(shard, F.size(F.filter(cuts, lambda n: n < F.col(place))))
        .drop(block, place, cuts)
        .withColumn(part, _slice(seed + 2, key, slices))
    )
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sent.groupBy(shard, part)
        .count()
        .select(shard, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(place))
    )
    again = Window.partitionBy(shard, part).orderBy(F.xxhash64(F.lit(seed + 3), key), *content)
    return (
        sent.withColumn(cuts, F.row_number().over(again))
        .join(F.broadcast(starts), [shard, part])
        .withColumn(slot, F.col(place) + F.col(cuts) - 1)
        .select(*rows.columns, shard, slot)
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, dealt uniformly into 16 shards of equal row counts."""
    text = F.col("text")
    rows = documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    dealt = into_shards(rows, "doc_id", 16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
