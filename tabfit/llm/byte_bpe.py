"""Byte-level byte-pair encoding by dynamic programming over prefixes.

Whatever follows, a prefix of some bytes has one encoding, and that of a longer prefix is the encoding of a
shorter one plus one token. It is therefore enough to store the last token of every prefix. A token may end a
prefix if it fits behind the last token of the prefix before it, that is if no merge across their border
would have come before the merges that built the two. Exactly one token does.

Bytes can be appended without looking at the earlier ones again, and after a change only the prefixes near it are
worked out anew (``Prefixes``).

The vocabulary is a file of ranks: a token in base64 and its rank on every line. Spark's driver reads it and
the tasks receive its text, so executors need no file. A text is split by a pattern first; its pieces are
encoded one by one.

Defined results: a null or empty text has no tokens and decodes to nothing. Repeated rows get equal tokens.
Extra columns are carried along, also when they are named like a new one. An empty table stays empty.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.bpe import Words
from tabfit.llm.texts import documents, fresh_names, slices

#: Pieces of a text that are encoded one by one, as the vocabulary's files state them.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pairs of tokens that a task remembers at most.
REMEMBERED = 300_000


class Codec:
    """Encodes texts to token ids and back."""

    def __init__(self, ranks: str, pattern: str = PIECES):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        # The library's white space has no U+001C to U+001F.
        self.pieces = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.encoded = Words(self.encode_piece)
        self.decoded = Words(lambda ids: b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())))
        # Every ending of a token, with the rank of the token that it is itself if merges make that one, else -1.
        self.endings: dict[bytes, int] = {}
        for token in self.ranks:
            for at in range(len(token)):
                end = token[at:]
                if end in self.endings:
                    break
                rank = self.ranks.get(end, -1)
                self.endings[end] = rank if rank >= 0 and self.made(rank) else -1

    def last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte or a token that no merge makes."""
        if token not in self.halves:
            data, found = self.tokens[token], None
            for at in range(1, len(data)):
                left, right = self.ranks.get(data[:at], inf), self.ranks.get(data[at:], inf)
                if max(left, right) < token and self.made(left) and self.made(right) and self.border_holds(left, right, token):
                    found = left, right
                    break
            self.halves[token] = found
        return self.halves[token]

    def made(self, token: int) -> bool:
        """Whether the token is the encoding of its own bytes."""
        return len(self.tokens[token]) == 1 or self.last_merge(token) is not None

    def border_holds(self, left: int, right: int, before: float = inf) -> bool:
        """Whether no merge of a rank under ``before`` joins two tokens across their border.

        The merges that built both tokens are undone, latest first. What then lies at the border stood there until
        the merge just undone, so a merge of a lower rank would have joined it. Of equal ranks, the one further
        left comes first.
        """
        tokens, ranks = self.tokens, self.ranks
        while True:
            if ranks.get(tokens[left] + tokens[right], inf) < before:
                return False
            a = left if len(tokens[left]) > 1 else -1
            b = right if len(tokens[right]) > 1 else -1
            if a == b == -1:
                return True
            if a > b:
                before, left = a, self.last_merge(a)[1]
            else:
                before, right = b + 1, self.last_merge(b)[0]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            known = self.fitting[left, right] = self.border_holds(left, right)
        return known

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """Last token of the prefix up to ``end``; ``last`` holds those of all shorter prefixes, by length."""
        endings, fitting = self.endings, self.fitting
        start, found = end - 1, []
        while start >= 0 and (token := endings.get(data[start:end])) is not None:
            if token >= 0:
                found.append((start, token))
            start -= 1
        for start, token in reversed(found):  # the longest is the likeliest
            if not start:
                return token
            pair = last[start], token
            fits = fitting.get(pair)
            if fits or fits is None and self.fits(*pair):
                return token
        raise ValueError("the vocabulary lacks some bytes")

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian 32-bit numbers."""
        data = piece.encode("utf-8", "replace")
        # A piece that is a token as a whole stays one, even if no merge makes it.
        ids = [self.ranks[data]] if data in self.ranks else Prefixes(self, data).ids()
        return np.array(ids, "<u4").tobytes()

    def encode_pieces(self, text: str | None) -> list[bytes]:
        """Ids of each piece of a text as little-endian 32-bit numbers."""
        return list(map(self.encoded.__getitem__, self.pieces.findall(text or "")))

    def decode_pieces(self, ids: list[bytes]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.decoded.__getitem__, ids))


class Prefixes:
    """Some bytes with the last token of each of their prefixes."""

    def __init__(self, codec: Codec, data: bytes = b""):
        self.codec, self.data, self.last = codec, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Adds bytes at the end; no earlier prefix is looked at again."""
        self.data += data
        last, last_token = self.last, self.codec.last_token
        for end in range(len(last), len(self.data) + 1):
            last.append(last_token(self.data, end, last))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Puts ``data`` in place of the bytes from ``start`` to ``end``; returns how many prefixes were worked out.

        Once as many last tokens in a row as the longest token has bytes are what they were before, all later ones are.
        """
        old = self.last[end:]
        self.data = self.data[:start] + data + self.data[end:]
        self.last = self.last[: start + 1]
        moved, same = start + len(data), 0
        for at in range(start + 1, len(self.data) + 1):
            self.last.append(self.codec.last_token(self.data, at, self.last))
            same = same + 1 if at > moved and self.last[at] == old[at - moved] else 0
            if same == self.codec.longest:
                self.last += old[at - moved + 1 :]
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding: last tokens from the end to the start."""
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.codec.tokens[found[-1]])
        return found[::-1]


@lru_cache(maxsize=1)
def codec(ranks: str) -> Codec:
    """The codec of a Python worker, built once."""
    return Codec(ranks)


def read_ranks(path: str | None = None) -> str:
    """Text of the file of ranks; the default is byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).read_text("ascii")


def encode_documents(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """Adds token_ids to the documents, or token_ids_ if there is such a column."""

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks)
        for part in slices(texts):
            yield pd.Series([np.frombuffer(b"".join(own.encode_pieces(text)), "<i4") for text in part], dtype=object)

    return docs.withColumn(fresh_names(docs, "token_ids")[0], encode(text_col))


def decode_ids(docs: DataFrame, ranks: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds decoded, the text that a column of ids stands for; bytes that are no UTF-8 become U+FFFD."""

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks)
        for batch in ids:
            yield pd.Series(["" if i is None else b"".join(map(own.tokens.__getitem__, i)).decode("utf-8", "replace") for i in batch], dtype=object)

    return docs.withColumn(fresh_names(docs, "decoded")[0], decode(ids_col))


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for each document."""

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(ranks)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for part in slices(texts):
            rows = []
            for text in part:
                pieces = own.encode_pieces(text)
                ids = b"".join(pieces)
                rows.append((len(ids) // 4, sha(ids), sha(own.decode_pieces(pieces))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens under the byte-level vocabulary for many languages."""
    return token_digests(documents(spark, tables_dir), read_ranks())
