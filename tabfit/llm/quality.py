"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a condition on text statistics that marks a document as bad. A document is kept
when no rule rejects it, so the order of the rules changes the work and never the result. The order
comes from a sample: each rule's cost (seconds to evaluate it) and selectivity (share of the sample
that it rejects) give the rejections per second, and the most productive rule runs first. ``CASE
WHEN`` then stops at the first rule that rejects.

Defined results: a null text has no words; a text without words is rejected. Null conditions do not reject. Repeated rows are judged
alike. An empty table stays empty. Extra columns are carried along.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabfit.llm.texts import SPACES, documents, fresh_names, let, words

SYMBOLS = r"[#*$%&|<>]+"
#: Words that a document needs.
LEAST_WORDS = 50
#: Rows on which rules are measured.
SAMPLE_ROWS = 2000

#: Name and condition of each rule; the conditions take the text column.
Rules = dict[str, Callable[[Column], Column]]


def share(text: Column, pattern: str) -> Column:
    """Share of a text's characters that match a pattern of runs."""
    return 1 - F.try_divide(F.length(F.regexp_replace(text, pattern, "")), F.length(text))


def _repeated_line_share(text: Column) -> Column:
    """Share of a text's characters that stand in lines equal to an earlier line."""
    lines = F.split(text, "\n")
    return 1 - F.try_divide(F.length(F.array_join(F.array_distinct(lines), "\n")), F.length(text))


#: Thresholds follow public web-text filters, widened for languages with long compound words.
DEFAULT_RULES: Rules = {
    "few words": lambda text: F.size(words(text)) < LEAST_WORDS,
    "symbols": lambda text: share(text, SYMBOLS) > 0.05,
    "digits and marks": lambda text: share(text, r"[!-@\[-`{-~]+") > 0.3,
    "repeated lines": lambda text: _repeated_line_share(text) > 0.3,
    "repeated words": lambda text: let(
        words(text), lambda tokens: repeated_window_words(tokens) > 0.5 * F.size(tokens)
    ),
}


def draw(docs: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 7) -> DataFrame:
    """About ``rows`` random rows from all over the table."""
    return docs.sample(min(1.0, rows / max(1, docs.count())), seed)


def order_rules(sample: DataFrame, rules: Rules, text_col: str = "text") -> list[str]:
    """Rule names by falling rejections per second of work, measured on a sample.

    The cost of a rule is the fastest of three runs, less that of a run without a rule.
    """
    sample = sample.persist()
    try:
        rows = sample.count()
        if not rows:
            return list(rules)

        def measure(condition: Column) -> tuple[float, int]:
            runs = []
            for _ in range(3):
                began = time.perf_counter()
                rejected = sample.agg(F.count_if(condition)).first()[0]
                runs.append(time.perf_counter() - began)
            return min(runs), rejected

        idle, _ = measure(F.col(text_col).isNull())
        gain = {}
        for name, rule in rules.items():
            seconds, rejected = measure(rule(F.col(text_col)))
            gain[name] = (rejected + 1) / (rows + 1) / max(seconds - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def cascade(text: Column, rules: Rules, order: list[str]) -> Column:
    """True when no rule rejects the text; evaluation stops at the first that does."""
    steps = ((rules[name](text), F.lit(False)) for name in order)
    empty = ~F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return reduce(lambda case, step: case.when(*step), steps, F.when(empty, False)).otherwise(True)


def repeated_window_words(tokens: Column) -> Column:
    """Number of words that lie in three-word windows found at least twice in the text.

    Windows are compared by 64-bit hash. Sorted hashes show which windows repeat. A few of them are
    looked up directly; for many, sorting (hash, position) pairs puts equal windows side by side.
    """
    few = 32

    def windows(single: Column) -> Column:
        return F.transform(
            F.slice(single, 1, F.greatest(F.size(single) - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(single, i + 1), F.get(single, i + 2)),
        )

    def twice(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, i: h == F.get(ordered, i + 1)))

    def neighbours(pairs: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        found = F.filter(pairs, lambda p, i: same(p, F.get(pairs, i + 1)) | same(p, F.get(pairs, i - 1)))
        return F.sort_array(F.transform(found, lambda p: p["i"]))

    def starts(hashes: Column, repeated: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(repeated) <= few, F.array_compact(at)).otherwise(let(F.sort_array(pairs), neighbours))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - i, F.lit(3))))
        return F.aggregate(step, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        return let(
            let(F.sort_array(hashes), twice),
            lambda repeated: F.when(F.size(repeated) == 0, F.lit(0).cast("bigint")).otherwise(
                let(starts(hashes, repeated), covered)
            ),
        )

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds words, characters in words, symbols, repeated lines and repeated words to each row.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (all bigint).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    (tokens,) = fresh_names(docs, "tokens")
    split = docs.withColumn(tokens, words(text))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return split.withColumns(
        {
            "n_words": F.size(tokens).cast("bigint"),
            "word_chars": F.length(F.array_join(tokens, "")).cast("bigint"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("bigint"),
            "n_repeat_words": repeated_window_words(F.col(tokens)),
        }
    ).drop(tokens)


def keep_good(docs: DataFrame, text_col: str = "text", rules: Rules | None = None) -> DataFrame:
    """Rows of the documents that pass every rule, with their columns unchanged."""
    rules = DEFAULT_RULES if rules is None else rules
    return docs.where(cascade(F.col(text_col), rules, order_rules(draw(docs), rules, text_col)))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the rules for every document.

    A document with under LEAST_WORDS words, or with over half of its words in repeated three-word windows,
    fails before the cascade starts.
    """
    counted = DEFAULT_RULES | {  # three rules can use what is counted anyway
        "few words": lambda text: F.col("base_failed"),
        "symbols": lambda text: F.col("n_symbols") > 0.05 * F.length(text),
        "repeated words": lambda text: F.col("base_failed"),
    }
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = lambda rows: text_statistics(rows).withColumn("base_failed", failed)
    docs = documents(spark, tables_dir).select("doc_id", "text")
    verdict = cascade(F.col("text"), counted, order_rules(judged(draw(docs)), counted))
    return judged(docs).withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict)).drop("text")
