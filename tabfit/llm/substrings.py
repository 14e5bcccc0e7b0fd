"""Remove long passages that already stand earlier in the corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with a
smaller id, or earlier in the same one. Windows of that length are compared in three steps.

1. The least hash of the short grams inside a window marks it. Equal windows have equal marks, and
   neighbouring windows mostly share one, so a text turns into a few marked runs of windows. Only marks
   that occur twice matter further.
2. Runs with equal content are settled at once: all but the first go.
3. Different runs with a common mark may share some windows. They are sorted by suffix: each shard of
   runs has its Burrows-Wheeler transform, and the transforms are merged by refining their interleaving
   by a few letters at a time. Once ``LENGTH`` letters are used, the suffixes that still lie together are
   equal windows.
4. A common line marks many runs that all differ. Where the runs of one mark are too much for a task, each of
   their windows is looked up by its own hash instead, so that they spread over all tasks.

Marks meet in joins and sums over all documents. Tasks receive only bitmaps of a fixed size, which say
which marks may be worth a look; a wrong yes costs work and no result.

Defined results: a null text counts as empty. Texts shorter than ``LENGTH`` stay whole. Of repeated rows with
one id, each is treated like the first. An empty table stays empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabfit.llm.storage import stored
from tabfit.llm.texts import documents, fresh_names

#: Bytes of a repeated string, of the grams that mark it, and letters in one step of a merge.
LENGTH, GRAM, STEP = 100, 32, 4
#: Bits of a bitmap as a power of 2; bytes of runs that one task merges, on average, and at most for one mark; bytes in one shard.
BITMAP_BITS, GROUP_BYTES, SHARD_BYTES = 27, 300_000, 100_000
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
    power = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base))])
    return power(ODD), power(inverse)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, mark and content hash of each run of windows with one mark."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    power, inverse = _powers(max(1 << 17, 1 << len(text).bit_length()))
    summed = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * power[: len(text)], out=summed[1:])
    grams = mixed((summed[GRAM:] - summed[:-GRAM]) * inverse[: len(text) - GRAM + 1])
    least, reach, span = grams, 1, LENGTH - GRAM + 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    # A run also ends when its least gram drops out at the left and an equal one takes over.
    moved = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    starts = np.concatenate([[0], np.flatnonzero(moved) + 1])
    sizes = np.diff(np.append(starts, len(least)))
    content = (summed[starts + sizes + LENGTH - 1] - summed[starts]) * inverse[starts] + sizes.astype(np.uint64)
    return starts, sizes, least[starts].view(np.int64), mixed(content).view(np.int64)


def bitmap(keys: DataFrame) -> np.ndarray:
    """Bits at the top BITMAP_BITS bits of the column ``key``, a hash; the size is fixed."""
    bit = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    parts = keys.groupBy(F.bitmap_bucket_number(bit + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits"))
    found = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        found[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def place_hash(doc_id: int, starts: np.ndarray) -> np.ndarray:
    """Hash of places in a document."""
    return mixed(mixed(np.full(1, doc_id, np.int64).view(np.uint64)) + starts.astype(np.uint64) * ODD).view(np.int64)


def _each_text(docs: DataFrame, schema: str, rows: Callable[[int, bytes], list[np.ndarray]]) -> DataFrame:
    """Rows of the columns that ``rows`` returns for each document."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first : first + 200]
                found = [rows(i, t.encode("utf-8", "replace")) for i, t in zip(part["doc_id"], part["text"])]
                yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*found))})

    return docs.mapInPandas(run, schema)


def letter_groups(fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of the texts, each closed by an end: the rank of its first STEP letters, and its length.

    Letters are byte values plus 1, which UTF-8 keeps below 256; an end and what follows it are 0.
    """
    sizes = np.array([len(f) + 1 for f in fragments])
    letters = np.frombuffer(b"\0".join(fragments) + b"\0" * STEP, np.uint8).astype(np.uint32) + 1
    total = sizes.sum()
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(total)
    packed = np.zeros(total, np.uint32)
    for i in range(STEP):
        packed = packed << 8 | np.where(left > i + 1, letters[i : i + total], 0)
    kinds, rank = np.unique(packed, return_inverse=True)
    return rank.astype(np.uint16 if len(kinds) < 1 << 16 else np.uint32), left  # small numbers sort in linear time


def transform(group: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of a shard's suffixes, and its Burrows-Wheeler transform with groups of STEP letters.

    The transform has 1 + the rank of the letters before each suffix, or 0 near the start of a text.
    Ranks of suffixes are doubled in length until they cover the longest text.
    """
    rank, depth = group.astype(np.int64), STEP
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-depth] = np.where(left[:-depth] > depth, rank[depth:] + 1, 0)
        key = rank * (max(len(rank), 1 << 16) + 2) + ahead
        order = np.argsort(key, kind="stable")
        if (depth := 2 * depth) > left.max():
            break
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
    before = np.zeros(len(rank), np.int64)
    before[STEP:] = np.where(left[:-STEP] > STEP, group[:-STEP].astype(np.int64) + 1, 0)
    return order, before[order]


def equal_windows(fragments: list[bytes], shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes that share a block, in merged order: the place in the joined fragments and the number of the block.

    ``shard`` numbers the fragments' shards in rising order. Suffixes share a block when their first LENGTH
    letters are equal and none of them is an end. One that is alone in its block is dropped at once: whatever stands
    before it, the longer suffix is alone, too.
    """
    group, left = letter_groups(fragments)
    cuts = np.cumsum([len(f) + 1 for f in fragments])[np.flatnonzero(np.diff(shard, append=-1))]
    parts = [transform(group[a:b], left[a:b]) for a, b in zip([0, *cuts], cuts)]
    before = np.concatenate([b for _, b in parts])
    before = before.astype(np.uint16 if before.max() < 1 << 16 else np.uint32)  # small numbers sort in linear time
    places = np.concatenate([order + start for (order, _), start in zip(parts, [0, *cuts])]).astype(np.int32)
    # From a suffix's row in the transforms to the row of the one that starts STEP letters earlier.
    row = np.empty(len(places), np.int32)
    row[places] = np.arange(len(places), dtype=np.int32)
    ahead = row[places - STEP]
    row, block = np.arange(len(places), dtype=np.int32), np.zeros(len(places), np.int32)
    for _ in range(LENGTH // STEP):
        letters = before[row]
        go = np.flatnonzero(letters)
        go = go[np.argsort(letters[go], kind="stable")]
        letters, block, row = letters[go], block[go], ahead[row[go]]
        new = np.ones(len(row) + 1, bool)  # where a block begins, and behind the last
        new[1:-1] = (block[1:] != block[:-1]) | (letters[1:] != letters[:-1])
        kept = ~(new[:-1] & new[1:])
        row, block = row[kept], np.cumsum(new[:-1], dtype=np.int32)[kept]
    return places[row].astype(np.int64), block


def joined(doc_id: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Windows as runs of neighbours: doc_id, start and their number n."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(start)), bool), (np.diff(start) != 1) | (np.diff(doc_id) != 0)]))
    return pd.DataFrame({"doc_id": doc_id[first], "start": start[first], "n": np.diff(first, append=len(start))})


def repeated_windows(group: pd.DataFrame) -> pd.DataFrame:
    """Windows of the group's runs that also start earlier, as doc_id, start and number of neighbours."""
    group = group.sort_values(["doc_id", "start"], ignore_index=True)
    fragments = list(group["content"])
    size = np.array([len(f) + 1 for f in fragments])
    shard = (np.cumsum(size) - size) // SHARD_BYTES
    places, block = equal_windows(fragments, shard)
    owner = np.repeat(np.arange(len(fragments)), size)[places]
    offset = places - (np.cumsum(size) - size)[owner]
    real = offset < group["n"].to_numpy()[owner]
    places, block, owner, offset = places[real], block[real], owner[real], offset[real]
    first = np.full(block.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, block, places)  # places follow document and start
    later = places > first[block]
    start = group["start"].to_numpy()[owner[later]] + offset[later]
    return joined(group["doc_id"].to_numpy()[owner[later]], start)


def window_hashes(pieces: DataFrame) -> DataFrame:
    """Each window of the runs by doc_id and start, with its mark and the hash of its content."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.iloc[first : first + 2000]
                text, n = b"".join(part["content"]), part["n"].to_numpy()
                power, inverse = _powers(max(1 << 17, 1 << len(text).bit_length()))
                summed = np.zeros(len(text) + 1, np.uint64)
                np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * power[: len(text)], out=summed[1:])
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                size = n + LENGTH - 1
                at = np.repeat(np.cumsum(size) - size, n) + offset
                content = mixed((summed[at + LENGTH] - summed[at]) * inverse[at]).view(np.int64)
                own = {c: np.repeat(part[c].to_numpy(), n) for c in ("doc_id", "start", "mark")}
                yield pd.DataFrame(own | {"content": content}).assign(start=own["start"] + offset)

    return pieces.select("doc_id", "start", "n", "mark", "content").mapInPandas(run, "doc_id long, start long, mark long, content long")


def later_windows(pieces: DataFrame) -> DataFrame:
    """Windows of the runs that also start earlier, found by their hashes."""
    found = stored(window_hashes(pieces), "windows")
    firsts = found.groupBy("mark", "content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"))
    later = found.join(firsts.where("copies > 1"), ["mark", "content"]).where(F.struct("doc_id", "start") > F.col("first"))
    return later.select("doc_id", "start", F.lit(1).cast("long").alias("n"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Runs of ``n`` windows from ``start`` on, by doc_id, whose text also starts earlier in the corpus."""
    context = docs.sparkSession.sparkContext
    marks = _each_text(docs, "key long", lambda i, t: [runs(t)[2]])
    shared = marks.groupBy("key").count().where("count > 1").select("key")
    known = context.broadcast(bitmap(shared))

    def candidates(doc_id: int, text: bytes) -> list[np.ndarray]:
        start, n, mark, content = runs(text)
        at = marked(known.value, mark)
        return [np.full(at.sum(), doc_id), start[at], n[at], mark[at], content[at]]

    found = stored(_each_text(docs, "doc_id long, start long, n long, mark long, content long", candidates), "runs")
    firsts = stored(
        found.groupBy("mark", "content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies")), "first-runs"
    )
    copies = found.join(firsts.where("copies > 1").select("mark", "content", "first"), ["mark", "content"]).where(
        F.struct("doc_id", "start") > F.col("first")
    )
    several = firsts.groupBy("mark").count().where("count > 1").select("mark")
    open_ = firsts.join(several, "mark").select(F.col("first.doc_id").alias("doc_id"), F.col("first.start").alias("start"))

    @F.pandas_udf("long")
    def place(doc_id: pd.Series, start: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *(place_hash(i, np.array([s])) for i, s in zip(doc_id, start))]))

    wanted = context.broadcast(bitmap(open_.select(place("doc_id", "start").alias("key"))))

    def contents(doc_id: int, text: bytes) -> list[np.ndarray]:
        start, n, mark, _ = runs(text)
        at = marked(known.value, mark) & marked(wanted.value, place_hash(doc_id, start))
        cut = np.array([text[s : s + m + LENGTH - 1] for s, m in zip(start[at], n[at])], object)
        return [np.full(at.sum(), doc_id), start[at], n[at], mark[at], cut]

    pieces = stored(_each_text(docs, "doc_id long, start long, n long, mark long, content binary", contents), "open-runs")
    volumes = stored(pieces.groupBy("mark").agg(F.sum(F.length("content")).alias("volume")), "volumes")
    large = F.broadcast(volumes.where(F.col("volume") > GROUP_BYTES).select("mark"))  # at most one for each GROUP_BYTES
    volume = volumes.where(F.col("volume") <= GROUP_BYTES).agg(F.coalesce(F.sum("volume"), F.lit(0))).first()[0]
    groups = 1 + volume // GROUP_BYTES
    windows = pieces.join(large, "mark", "left_anti").groupBy(F.pmod(F.xxhash64("mark"), F.lit(groups))).applyInPandas(repeated_windows, "doc_id long, start long, n long")
    return copies.select("doc_id", "start", "n").union(windows).union(later_windows(pieces.join(large, "mark", "left_semi")))


def spans(ranges: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes under ranges of windows, given as rows of start and n."""
    found: list[tuple[int, int]] = []
    for start, n in ranges[np.argsort(ranges[:, 0], kind="stable")].tolist():
        end = start + n + LENGTH - 1
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def with_spans(docs: DataFrame, name: str = "removed") -> DataFrame:
    """Adds a column with an array of byte spans (start and end) to take out of each document."""

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def join(ranges: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in spans(np.array([(r["start"], r["n"]) for r in found]))] for found in ranges], dtype=object)

    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    return docs.join(ranges.select("doc_id", join("ranges").alias(name)), "doc_id", "left")


def cut(text: str | None, removed: list | None) -> bytes:
    """The bytes that stay."""
    data, at, kept = (text or "").encode("utf-8", "replace"), 0, []
    for span in removed if removed is not None else ():
        kept.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; columns stay, and n_chars follows the text if present.

    A letter that loses some of its bytes goes as a whole. Documents that lose all their text stay, empty.
    """

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([cut(t, r).decode("utf-8", "ignore") for t, r in zip(texts, removed)], dtype=object)

    name = fresh_names(docs, "removed")[0]
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(shorten("text", name))
    found = with_spans(docs, name).withColumn("text", text).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes and spans of every document, with a digest of what stays."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, removed in batches:
            rows = []
            for text, found in zip(texts, removed):
                kept, n = cut(text, found), len((text or "").encode("utf-8", "replace"))
                rows.append((n, n - len(kept), 0 if found is None else len(found), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = documents(spark, tables_dir).select("doc_id", "text")
    return with_spans(docs).select("doc_id", digest("text", "removed").alias("d")).select("doc_id", "d.*")
