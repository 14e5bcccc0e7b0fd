"""Compress vectors to short codes with a codebook for each part of a vector.

Every vector is cut into equal consecutive parts. A part is told by its nearest entry in the codebook of its
position, and the codebooks come from Lloyd's rounds: assign all parts, then move each entry to the mean of its
parts. All numbers are integers (components times ``SCALE``, rounded down), so a fit depends neither on
partitioning nor on the order of rows.

A round uses two trees. Blocks of vectors are sorted once into a tree for each position, whose nodes know their
bounding box and the sum of their parts; the entries of a codebook form a tree of boxes, too. Both are descended
together: an entry node goes where it is farther from every part of a node than some entry is at most. A node
with one entry left is assigned as a whole by its cached sum. Only parts in leaves where several entries
remain are compared one by one.

Tasks send a sum for each entry, so the driver sees codebooks and nothing that grows with the data.

Defined results: a vector that is null, or has a null or non-finite component, is left out. The codebooks start with
the smallest ids; with fewer vectors than entries, they have as many entries as vectors. An empty table gives no rows.
Repeated rows count each time. Ties go to the lower entry. Rows with a null label count as one label. Vectors of
different lengths, a length that the parts don't divide, and components beyond 2^11 in size raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.storage import stored

#: What components are multiplied by, parts of a vector, entries of a codebook, and rounds of a fit.
SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Vectors in one block at most, and parts in a leaf of its trees.
BLOCK, LEAF = 4096, 16
LARGEST = 1 << 23


def to_integers(flat: np.ndarray) -> np.ndarray:
    found = np.floor(flat.astype(np.float64) * SCALE)
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // SCALE}")
    return found.astype(np.int64)


def cuts(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin in n sorted rows, and the end of the last."""
    return np.arange((1 << level) + 1) * n >> level


def depth(n: int, leaf: int) -> int:
    """Levels below the root until no node has more than ``leaf`` of n rows."""
    return max(0, int(np.ceil(np.log2(n / leaf)))) if n else 0


@dataclass
class Tree:
    """Points in tree order, and box and sum of each node by level."""

    order: np.ndarray
    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]


def build_tree(points: np.ndarray, leaf: int) -> Tree:
    """Halves nodes at the median of their widest side until they are small."""
    n, levels = len(points), depth(len(points), leaf)
    order = np.arange(n)
    for level in range(levels):
        start = cuts(n, level)
        node = np.repeat(np.arange(1 << level), np.diff(start))
        held = points[order]
        widest = (np.maximum.reduceat(held, start[:-1]) - np.minimum.reduceat(held, start[:-1])).argmax(axis=1)
        order = order[np.lexsort((held[np.arange(n), widest[node]], node))]
    return measured(order, points[order], levels)


def measured(order: np.ndarray, points: np.ndarray, levels: int) -> Tree:
    starts = [cuts(len(points), level)[:-1] for level in range(levels + 1)]
    by_level = lambda f: [f.reduceat(points, s) for s in starts]
    return Tree(order, points, by_level(np.minimum), by_level(np.maximum), by_level(np.add))


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each part in tree order, and the number and sum of the parts of each entry."""
    n, k, levels = len(tree.points), len(entries), len(tree.low) - 1
    book = build_tree(entries, 1)
    deepest = len(book.low) - 1
    found, count, total = np.full(n, -1), np.zeros(k, np.int64), np.zeros(entries.shape, np.int64)
    node, other, level, book_level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while len(node):
        low, high = tree.low[level][node], tree.high[level][node]
        low_, high_ = book.low[book_level][other], book.high[book_level][other]
        near = (np.maximum(0, np.maximum(low - high_, low_ - high)) ** 2).sum(axis=1)
        far = (np.maximum(high - low_, high_ - low) ** 2).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))  # pairs are sorted by node
        reach = np.repeat(np.minimum.reduceat(far, first), np.diff(first, append=len(node)))
        node, other = node[near <= reach], other[near <= reach]
        start = cuts(n, level)
        if book_level == deepest:
            single = np.bincount(node, minlength=1 << level)[node] == 1
            whole, entry = node[single], book.order[cuts(k, deepest)[other[single]]]
            np.add.at(count, entry, start[whole + 1] - start[whole])
            np.add.at(total, entry, tree.total[level][whole])
            for a, b, e in zip(start[whole].tolist(), start[whole + 1].tolist(), entry.tolist()):
                found[a:b] = e
            node, other = node[~single], other[~single]
            if level == levels:
                break
        if book_level < deepest:
            node, other, book_level = np.repeat(node, 2), (2 * other[:, None] + [0, 1]).ravel(), book_level + 1
            ends = cuts(k, book_level)
            filled = ends[other + 1] > ends[other]
            node, other = node[filled], other[filled]
        if level < levels:
            halves = np.concatenate([2 * node, 2 * node + 1])
            order = np.argsort(halves, kind="stable")
            node, other, level = halves[order], np.tile(other, 2)[order], level + 1
    open_ = np.flatnonzero(found < 0)
    if len(open_):
        # Entries that were ruled out for a leaf are farther than the nearest, so that comparing with them is safe.
        kept = np.unique(book.order[cuts(k, deepest)[other]])
        parts = tree.points[open_]
        distance = np.stack([((parts - entries[e]) ** 2).sum(axis=1) for e in kept])
        found[open_] = kept[distance.argmin(axis=0)]
        np.add.at(count, found[open_], 1)
        np.add.at(total, found[open_], parts)
    return found, count, total


def pack(trees: list[Tree]) -> dict[str, bytes]:
    """Trees of equal shape as bytes: row order, and parts in that order."""
    return {
        "orders": np.stack([t.order for t in trees]).astype("<u2").tobytes(),
        "points": np.stack([t.points for t in trees]).astype("<i4").tobytes(),
        "nodes": np.stack([np.concatenate([np.concatenate(s) for s in (t.low, t.high, t.total)]) for t in trees]).astype("<i8").tobytes(),
    }


def unpack(row: dict) -> list[Tree]:
    orders = np.frombuffer(row["orders"], "<u2").reshape(PARTS, -1).astype(np.int64)
    n = orders.shape[1]
    points = np.frombuffer(row["points"], "<i4").reshape(PARTS, n, -1).astype(np.int64)
    levels = depth(n, LEAF)
    sides = np.frombuffer(row["nodes"], "<i8").reshape(PARTS, 3, (2 << levels) - 1, -1)
    ends = np.cumsum([1 << level for level in range(levels)])
    return [Tree(o, p, *(np.split(side, ends) for side in s)) for o, p, s in zip(orders, points, sides)]


def into_blocks(vectors: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    """Blocks of vectors with a tree for each position; the columns ``keep`` become arrays in row order."""
    held = [f"{c} array<{vectors.schema[c].dataType.simpleString()}>" for c in keep]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                n, flat = batch.num_rows, batch.column(vector_col).flatten().to_numpy(zero_copy_only=False)
                widths = np.diff(batch.column(vector_col).offsets.to_numpy())
                if widths.min() != widths.max() or widths[0] % PARTS:
                    raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
                parts = to_integers(flat).reshape(n, PARTS, -1)
                packed = pack([build_tree(parts[:, i], LEAF) for i in range(PARTS)])
                lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([b], pa.binary()) for b in packed.values())], [*keep, *packed])

    return vectors.select(vector_col, *keep).mapInArrow(build, ", ".join([*held, "orders binary, points binary, nodes binary"]))


def refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round over all blocks."""
    _, k, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, k, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for i, tree in enumerate(unpack(row)):
                    _, count, total = nearest(tree, books[i])
                    sums[i] += np.column_stack([count, total])
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])

    sums = np.zeros(PARTS * k * (width + 1), np.int64)
    found = blocks.select("orders", "points", "nodes").mapInArrow(assign, "cell long, total long")
    for row in found.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row.cell] = row.total
    sums = sums.reshape(PARTS, k, width + 1)
    count = sums[..., :1]
    return np.where(count > 0, sums[..., 1:] // np.maximum(count, 1), books)


def fit_codebooks(vectors: DataFrame, blocks: DataFrame, id_col: str, vector_col: str) -> np.ndarray:
    """Codebooks as an array of part, entry and place; they start with the vectors of the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last(id_col), vector_col).limit(ENTRIES).collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = to_integers(np.array([r[vector_col] for r in first])).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        books = refined(blocks, books)
    return books


def encode_blocks(blocks: DataFrame, books: np.ndarray, keep: list[str]) -> DataFrame:
    """One row for each vector: the columns ``keep``, its code, and its squared distance to what the code stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.select(["orders", "points", "nodes"]).to_pylist()):
                trees = unpack(row)
                codes, error = np.empty((len(trees[0].order), PARTS), np.uint8), np.zeros(len(trees[0].order), np.int64)
                for i, tree in enumerate(trees):
                    entry, _, _ = nearest(tree, books[i])
                    codes[tree.order, i] = entry
                    error[tree.order] += ((tree.points - books[i][entry]) ** 2).sum(axis=1)
                digits = codes.tobytes().hex()
                text = [digits[j : j + 2 * PARTS] for j in range(0, len(digits), 2 * PARTS)]
                columns = [batch.column(c).slice(at, 1).flatten() for c in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(text, pa.string()), pa.array(error)], [*keep, "code", "error"])

    held = [f"{c} {blocks.schema[c].dataType.elementType.simpleString()}" for c in keep]
    return blocks.select(*keep, "orders", "points", "nodes").mapInArrow(encode, ", ".join([*held, "code string, error long"]))


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ("vec_id",)
) -> tuple[DataFrame, np.ndarray]:
    """The columns ``keep``, code and error of every usable vector, and the codebooks."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col(vector_col).isNotNull() & finite)
    blocks = stored(into_blocks(usable, vector_col, list(keep)), "vector-blocks")
    books = fit_codebooks(usable, blocks, id_col, vector_col)
    return encode_blocks(blocks, books, list(keep)), books


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    coded, books = compress_vectors(vectors, keep=("vec_id", "label"))
    coded = stored(coded, "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.alias("c").join(errors.alias("e"), F.expr("c.label <=> e.label")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
