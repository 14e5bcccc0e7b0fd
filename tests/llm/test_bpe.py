"""The encoder against the tokenizers library with the same vocabulary."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tabfit.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


# Made-up texts: contractions, special tokens as text, odd white space, scripts and cases.
TEXTS = [
    "", " ", "a", "it's we'll I'M 'Re", "Hello  World's 123 ab!!", "<|startoftext|> a<|endoftext|>b <|ENDOFTEXT|>",
    "ΑΣ ΟΔΟΣ İstanbul ǅ ß ﬁ é 한글", "x y\x85z\x1cq​w\x00", "antidisestablishmentarianism" * 40, "aaaa" * 3000,
]


def test_ids_and_text_equal_the_library(library):
    random.seed(5)
    own = bpe.Codec(bpe.read_vocabulary())
    chars = [chr(c) for c in (*range(0x20, 0x250), *range(0x370, 0x400), *range(0x4E00, 0x4E20), 0x1F600, 0x2003)]
    drawn = ["".join(random.choices(chars, k=random.randint(1, 60))) for _ in range(1500)]
    for text in TEXTS + drawn:
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == want, text[:80]
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)


def test_documents_with_odd_rows(spark, library):
    rows = [(1, None, "x"), (2, "", "y"), (2, "", "y"), (None, "Two words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = bpe.encode_documents(docs, bpe.read_vocabulary()).collect()
    assert [(len(r.token_ids_), r.decoded) for r in got] == [(0, ""), (0, ""), (0, ""), (2, "two</w> words</w>")]
    digests = bpe.token_digests(docs, bpe.read_vocabulary()).collect()
    ids = library.encode("Two words", add_special_tokens=False).ids
    assert digests[3].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert digests[0].n_tokens == 0 and digests[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert bpe.token_digests(docs.limit(0), bpe.read_vocabulary()).count() == 0


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "Two words", "mine"), (2, None, None)], "doc_id long, text string, decoded string")
    rows = bpe.encode_documents(docs, bpe.read_vocabulary()).orderBy("doc_id").collect()
    assert [(r.decoded, len(r.token_ids), r.decoded_) for r in rows] == [("mine", 2, "two</w> words</w>"), (None, 0, "")]
