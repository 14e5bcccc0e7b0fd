"""Byte-pair encoding and decoding of texts with a given vocabulary.

A word starts as one symbol per byte. A segment tree holds the merge rank of every adjacent pair, so
its root is the leftmost pair of the lowest rank. That pair merges, the ranks of its neighbours are
updated in logarithmic time, and this repeats until no pair at the root can merge. Long runs without
a break therefore cost n log n steps and need no shortcut.

The vocabulary is a ``tokenizers`` JSON file of the kind "lower case, words end in ``</w>``". Spark's
driver reads it and the tasks receive its text, so executors need no file.

Defined results: a null or empty text has no tokens and decodes to an empty text. Repeated rows get
equal tokens. Extra columns are carried along. An empty table stays empty.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.texts import documents, fresh_names, slices

#: What the vocabulary's files call the words that are encoded one by one; white space is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
#: Encoded words that a task remembers at most.
REMEMBERED = 600_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Words(dict):
    """Remembers what ``make`` returns for a key, up to a number of keys."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Codec:
    """Encodes texts to token ids and back."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in [*vocab.items(), *self.special.items()]}
        self.inner = [vocab[c] for c in byte_letters()]
        self.last = [vocab[c + WORD_END] for c in byte_letters()]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Ids stay in their decimal form until someone needs numbers: joining texts is cheap.
        self.encoded = Words(lambda piece: " ".join(map(str, self.merge(piece))))
        self.decoded = Words(lambda ids: " ".join(self.tokens[int(i)] for i in ids.split(" ")))

    def merge(self, piece: str) -> list[int]:
        """Token ids of one word."""
        data = piece.encode("utf-8", "surrogatepass")
        symbols = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        n, merges = len(symbols), self.merges
        width = 1 << (n - 1).bit_length()
        never = len(merges) * width
        tree = [never] * (2 * width)

        def key(left: int, right: int) -> int:
            found = merges.get((symbols[left], symbols[right]))
            return found[0] * width + left if found else never

        for i in range(n - 1):
            tree[width + i] = key(i, i + 1)
        for k in range(width - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def put(leaf: int, value: int) -> None:
            k = width + leaf
            tree[k] = value
            while k > 1:
                k >>= 1
                best = min(tree[2 * k], tree[2 * k + 1])
                if tree[k] == best:
                    return
                tree[k] = best

        while n > 1 and tree[1] < never:
            left = tree[1] % width
            right = after[left]
            symbols[left], symbols[right] = merges[symbols[left], symbols[right]][1], -1
            end = after[left] = after[right]
            put(right, never)
            put(left, key(left, end) if end < n else never)
            if end < n:
                before[end] = left
            if before[left] >= 0:
                put(before[left], key(before[left], left))
        return [s for s in symbols if s >= 0]

    def encode_words(self, text: str | None) -> list[str]:
        """Decimal ids, joined by blanks, of each word of a text."""
        parts = self.split.split(text or "") if self.split and "<" in (text or "") else [text or ""]
        found = []
        for part in parts:
            if part in self.special:
                found.append(str(self.special[part]))
            elif part:
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()  # no final sigma
                found += map(self.encoded.__getitem__, PIECES.findall(lower))
        return found

    def encode(self, text: str | None) -> np.ndarray:
        return np.array(" ".join(self.encode_words(text)).split(), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts, separated by blanks: this vocabulary keeps no white space."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(vocabulary: str) -> Codec:
    """The codec of a Python worker, built once."""
    return Codec(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """Text of the vocabulary file; the default is word_bpe_49k.json in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")


def encode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Adds token_ids and decoded, the text that the ids stand for; a name that is taken gets a ``_`` at its end."""

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary)
        for part in slices(texts):
            ids = [own.encode(text) for text in part]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": [own.decode(i.tolist()) for i in ids]})

    found, ids, decoded = fresh_names(docs, "found", "token_ids", "decoded")
    coded = docs.withColumn(found, encode(text_col))
    return coded.select(*(F.col(f"`{c}`") for c in docs.columns), F.col(f"{found}.ids").alias(ids), F.col(f"{found}.decoded").alias(decoded))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for each document."""

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary)
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in texts:
            rows = []
            for text in batch:
                words = own.encode_words(text)
                ids = " ".join(words)
                decoded = " ".join(map(own.decoded.__getitem__, words))
                rows.append((ids.count(" ") + bool(ids), sha(ids), sha(decoded)))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens under the lower-case word vocabulary."""
    return token_digests(documents(spark, tables_dir), read_vocabulary())
