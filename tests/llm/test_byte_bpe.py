"""Byte-level encoding against the library that the vocabulary is made for."""

import random

import numpy as np
import pytest
import tiktoken

from tabfit.llm import byte_bpe


@pytest.fixture(scope="module")
def own():
    return byte_bpe.Codec(byte_bpe.read_ranks())


@pytest.fixture(scope="module")
def library(own):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=own.ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    letters = "abcdeinrstu  \n\t\r\x1c  '’.,-0123éßñжд日本語😀́"
    texts = ["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(1500)]
    return texts + ["", " ", "a" * 9000, " " * 3000 + "x", "\n" * 500, "don't I'LL we've", "<|endoftext|>", "日" * 2000]


def test_ids_equal_library(own, library):
    for text in odd_texts():
        ids = b"".join(own.encode_pieces(text))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert own.decode_pieces(own.encode_pieces(text)) == text.encode()


def test_appends_and_edits_equal_new_encoding(own):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdeinrst ", k=n)).encode()
    for _ in range(200):
        data, new = text(rng.randrange(400)), text(rng.randrange(6))
        start = rng.randrange(len(data) + 1)
        end = min(len(data), start + rng.randrange(6))
        changed = byte_bpe.Prefixes(own, data)
        changed.replace(start, end, new)
        changed.append(b"tion")
        assert changed.last == byte_bpe.Prefixes(own, data[:start] + new + data[end:] + b"tion").last
    assert byte_bpe.Prefixes(own, text(5000)).replace(100, 101, b"x") < 300


def test_documents(spark, own, library, tmp_path):
    texts = ["Ein Text, zweimal.", "Ein Text, zweimal.", None, "", "x" * 30_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    ranks = byte_bpe.read_ranks()
    coded = byte_bpe.decode_ids(byte_bpe.encode_documents(docs, ranks), ranks, "token_ids_").orderBy("doc_id").collect()
    assert [r.token_ids for r in coded] == ["kept"] * 5
    assert [r.token_ids_ for r in coded] == [library.encode_ordinary(t or "") for t in texts]
    assert [r.decoded for r in coded] == [t or "" for t in texts]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(byte_bpe.byte_encoded_documents(spark, str(tmp_path)).collect())
    assert [r.n_tokens for r in rows] == [len(r.token_ids_) for r in coded] and rows[0][1:] == rows[1][1:]
    assert rows[2].ids_sha256 == rows[2].decoded_sha256 == rows[3].ids_sha256
