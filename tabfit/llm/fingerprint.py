"""Document fingerprints after I-Match.

Of a text's words, only those within a band of document frequency count: words that are too common
tell nothing and words that are too rare change with every typo. The distinct words that remain are
sorted and hashed together. One such hash breaks with a single changed word, so a fingerprint holds
the hashes under several random subsets of the lexicon. Two texts are as alike as the share of
subsets whose hashes agree. Subsets of several densities serve short and long texts.

The lexicon is sent to all tasks. At most (mean distinct words of a document) / LEAST_SHARE words can
reach the lower bound of the band, so its size does not grow with the number of documents.

Copies of a text count once in the document frequencies. A second half of the fingerprint treats all words of a text
alike. It tells texts with few words of the lexicon, as in a rare language or a large group of near copies.

Defined results: a null text counts as empty. A text without words is hashed whole. Equal
texts get equal fingerprints, and repeated rows and extra columns do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tabfit.llm.bpe import Words
from tabfit.llm.storage import stored
from tabfit.llm.substrings import bitmap, marked
from tabfit.llm.texts import byte_words, count_words

#: Band of document frequency, as shares of all documents; words of a single document never count.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
#: A subset of density d holds one in 4^d words; so many subsets have each density in each half.
DENSITIES, SUBSETS = (1, 2, 3, 4, 5, 6), 4
#: Hexadecimal digits of one subset's hash.
DIGITS = 4
EMPTY = "-" * DIGITS
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def build_lexicon(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Sorted words whose document frequency over all distinct texts lies in the band.

    All texts are counted where they lie. Of texts that occur several times, one each is counted again to take off the surplus;
    a bitmap of fixed size finds them, so that no other text is shuffled, or hardly any.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("hash"), F.length(text).alias("size"))
    kinds = stored(texts.groupBy("hash", "size").count(), "text-hashes")
    total, copied = kinds.count(), kinds.where("count > 1")
    known = docs.sparkSession.sparkContext.broadcast(bitmap(copied.select(F.col("hash").alias("key"))))

    @F.pandas_udf("boolean")
    def maybe_copied(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(known.value, hashes.to_numpy()))

    surplus = texts.where(maybe_copied("hash")).dropDuplicates(["hash", "size"]).join(copied, ["hash", "size"])
    counted = texts.select("text", F.lit(1).cast("long").alias("counts")).union(surplus.select("text", 1 - F.col("count")))
    seen = count_words(counted, lambda text: set(byte_words(text)))
    band = seen.where(F.col("n").between(max(2, LEAST_SHARE * total), max(2, MOST_SHARE * total)))
    return sorted(r.word for r in band.select("word").collect())


def word_hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest())


#: A number for each subset.
NUMBERS = np.arange(1, len(DENSITIES) * SUBSETS + 1, dtype=np.uint64)
#: Bits of a mixed hash that are 0 for the words of each subset, counted from the top.
SHIFTS = 64 - 2 * np.repeat(np.array(DENSITIES, np.uint64), SUBSETS)


def subsets(hashes: np.ndarray) -> np.ndarray:
    """A row for each word, which tells the subsets that hold it."""
    mixed = (hashes[:, None] ^ NUMBERS) * ODD
    return (mixed ^ (mixed >> np.uint64(29))) * MIX >> SHIFTS == 0


def codes(hashes: np.ndarray, held: np.ndarray) -> str:
    """DIGITS hexadecimal digits for the words in each subset; dashes where it has none."""
    subset, term = np.nonzero(held.T)
    first = np.flatnonzero(np.diff(subset, prepend=-1))
    place = np.arange(len(subset)) - np.repeat(first, np.diff(first, append=len(subset)))
    found = np.full(len(NUMBERS), EMPTY.encode())
    if len(first):
        # Hash of each subset's sorted words: a polynomial of their hashes, cut to its upper bits.
        mixed = np.add.reduceat(hashes[term] * np.cumprod(np.full(len(hashes), ODD))[place], first)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX >> np.uint64(64 - 4 * DIGITS)
        found[subset[first]] = [b"%0*x" % (DIGITS, code) for code in mixed.tolist()]
    return found.tobytes().decode()


class Lexicon:
    """Words with their hashes and, as bits, the subsets that hold them."""

    def __init__(self, joined: str):
        found = joined.encode("utf-8", "replace").split()
        self.place = {w: i for i, w in enumerate(found)}
        self.hash = Words(word_hash)
        self.hashes = np.array([word_hash(w) for w in found], np.uint64)
        self.held = subsets(self.hashes)

    def fingerprint(self, text: str | None) -> str:
        """Codes of the text's words in the lexicon, then of all its words."""
        text = text or ""
        found = set(byte_words(text))
        if not found:
            return blake2b(text.encode("utf-8", "replace"), digest_size=DIGITS // 2).hexdigest() * 2 * len(NUMBERS)
        terms = np.fromiter(map(self.place.get, found, repeat(-1)), np.int32, len(found))
        terms = np.sort(terms[terms >= 0])
        hashes = np.sort(np.fromiter(map(self.hash.__getitem__, found), np.uint64, len(found)))
        return codes(self.hashes[terms], self.held[terms]) + codes(hashes, subsets(hashes))


@lru_cache(maxsize=1)
def lexicon(joined: str) -> Lexicon:
    """The lexicon of a Python worker, built once."""
    return Lexicon(joined)


def fingerprints(text: Column, lexicon_words: list[str]) -> Column:
    """Fingerprint of a text column."""
    joined = "\n".join(lexicon_words)

    @F.pandas_udf("string")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = lexicon(joined)
        for batch in texts:
            yield pd.Series([own.fingerprint(t) for t in batch], dtype=object)

    return run(text)


def shares(one: pd.Series, other: pd.Series) -> np.ndarray:
    """Share of the subsets with equal hashes, among those with a word in either text."""
    x, y = (np.frombuffer("".join(s).encode(), f"S{DIGITS}").reshape(len(s), 2 * len(NUMBERS)) for s in (one, other))
    told = (x != EMPTY.encode()) | (y != EMPTY.encode())
    return ((x == y) & told).sum(axis=1) / np.maximum(told.sum(axis=1), 1)


def likeness(a: Column, b: Column) -> Column:
    """``shares`` of two columns of fingerprints; 0 if one is missing."""
    share = F.pandas_udf(lambda one, other: pd.Series(shares(one, other)), "double")
    nothing = F.lit(EMPTY * 2 * len(NUMBERS))
    return F.when(a == b, 1.0).otherwise(share(F.coalesce(a, nothing), F.coalesce(b, nothing)))
