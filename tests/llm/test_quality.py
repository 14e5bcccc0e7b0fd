"""Text statistics against a plain count, and the verdicts of the rule cascade."""

from collections import Counter

from pyspark.sql import functions as F

from tabfit.llm import quality

# Made-up texts: odd white space, repeated phrases and lines, symbols, nothing at all.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c a b c",
    "a b c d a b c\nx\nx\n \nx",
    "no break stays\x0bone\x0cword",
    "## $$ <b> | & %",
    "the cat sat " * 60,
    " ".join(f"w{i} w{i + 1} w{i % 40}" for i in range(400)),
    " ".join(f"q{i % 200}" for i in range(500)),
    "x" * 100_000,
]


def plain(text):
    text = text or ""
    tokens = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (
        len(tokens), sum(map(len, tokens)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
    )


def test_statistics_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("tokens", F.lit("kept"))
    got = {r.doc_id: tuple(r)[3:] for r in quality.text_statistics(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert quality.text_statistics(docs.limit(0)).count() == 0


def test_cascade_keeps_clean_rows_whatever_the_order(spark):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} other" for i in range(100))
    texts = [clean, clean, clean.replace("other", "***$$$"), "line of text\n" * 50, None, "1 2 3, " * 40, "", " \n"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, extra string")
    assert [r.doc_id for r in quality.keep_good(docs).orderBy("doc_id").collect()] == [0, 1]
    names = list(quality.DEFAULT_RULES)
    for order in (names, names[::-1]):
        kept = docs.where(quality.cascade(F.col("text"), quality.DEFAULT_RULES, order))
        assert kept.count() == 2
    assert quality.keep_good(docs.limit(0)).count() == 0
    assert sorted(quality.order_rules(docs, quality.DEFAULT_RULES)) == sorted(names)


def test_productive_rules_run_first(spark):
    docs = spark.createDataFrame([(f"text {i} " * 200,) for i in range(400)], "text string").repartition(2)
    slow = lambda text: F.length(F.regexp_replace(F.repeat(text, 40), "[a-t]+", "")) > 0
    rules = {"slow": slow, "seldom": lambda text: text.startswith("text 7 "), "cheap": lambda text: F.length(text) > 0}
    order = quality.order_rules(quality.draw(docs), rules)
    assert order[0] == "cheap" and set(order) == set(rules)
    assert quality.order_rules(docs, {"slow": slow, "cheap": rules["cheap"]}) == ["cheap", "slow"]


def test_query_judges_every_document(spark, tmp_path):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} other" for i in range(100))
    texts = [*TEXTS, clean, clean, clean.replace("other", "***$$$")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality.quality_rules(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        words, *_, repeated = plain(text)
        assert got[i].base_failed == (words < 50 or 100 * repeated > 50 * words)
    assert [i for i, r in got.items() if r.kept and i >= len(TEXTS)] == [len(TEXTS), len(TEXTS) + 1]
    assert not any(r.kept and r.base_failed for r in got.values())


def test_short_documents_go(spark):
    rows = [(n, " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(n))) for n in (3, 49, 50, 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {50, 90}
