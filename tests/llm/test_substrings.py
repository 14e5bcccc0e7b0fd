"""Removal of repeated passages against brute force on small made-up texts."""

import hashlib
import random

import pytest

from tabfit.llm import substrings


def brute(rows):
    seen, found = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    return found


@pytest.fixture(scope="module")
def rows():
    random.seed(6)
    text = lambda n: "".join(random.choices("abcdeé ñ", k=n))
    passages = [text(n) for n in (80, 99, 100, 101, 150, 700)]
    found = [(i, text(random.randint(0, 300)) + random.choice(passages) + text(random.randint(0, 200))) for i in range(60)]
    near = text(1500)
    for i in range(60, 80):
        at = random.randrange(1400)
        found.append((i, near[:at] + random.choice("xyz") + near[at + 1 :]))
    found += [(80, None), (81, ""), (82, "ab" * 400), (83, "a" * 2000), (84, found[3][1]), (85, "\0" * 150 + "\0x")]
    random.shuffle(found)
    return found


@pytest.mark.parametrize("small", [False, True])
def test_removal_equals_brute_force(spark, rows, monkeypatch, tmp_path, small):
    if small:  # many groups and shards
        monkeypatch.setattr(substrings, "GROUP_BYTES", 20_000)
        monkeypatch.setattr(substrings, "SHARD_BYTES", 2_000)
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, removed_by string").write.parquet(path)
    got = {r.doc_id: tuple(r)[1:] for r in substrings.document_repeats(spark, str(tmp_path)).collect()}
    want = brute(rows)
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {} and len(got) == len(rows)


def test_runs_of_a_common_line_are_split(spark, monkeypatch, tmp_path):
    random.seed(7)
    text = lambda n: "".join(random.choices("abcdefgh ", k=n))
    line, longer = "one made-up line in very many documents", text(90)
    rows = [(i, text(120) + line + (longer if i % 40 == 0 else "") + text(120)) for i in range(1500)]
    merge = substrings.repeated_windows

    def bounded(group):
        assert group["content"].map(len).sum() < 100_000
        return merge(group)

    monkeypatch.setattr(substrings, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(substrings, "repeated_windows", bounded)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in substrings.document_repeats(spark, str(tmp_path)).collect()}
    assert got == brute(rows) and sum(r[1] for r in got.values()) > 0


def test_rows_keep_their_columns(spark):
    line = "the same long line of made-up text, which is over a hundred bytes long, stands in both of these documents. "
    docs = spark.createDataFrame([(2, line + "tail", 9), (1, line, 9), (3, None, 9)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: tuple(r)[1:] for r in substrings.remove_repeats(docs).collect()}
    assert got == {1: (line, len(line)), 2: ("tail", 4), 3: (None, None)}
    assert substrings.remove_repeats(docs.limit(0)).count() == 0
