"""Filter urls by rules and, where no rule fits, by what their words suggest.

Spam hosts often run words together. Each part of a host is split by a Viterbi search for its most
probable sequence of words, with word frequencies from the text of all pages. A multinomial naive Bayes
model then weighs the words of host and path. It learns from the urls that a rule judges, and carries their
verdicts over to urls with the same words. Words that no such url has say nothing.

All counts cover all pages. Parts of hosts meet the word counts in joins, so no vocabulary has to
fit into one place.

Defined results: a null url, or one without ``://``, has an empty host and path, and the larger class
decides. Repeated urls get equal verdicts, whatever their page_id. If no rule fits any url, all are allowed. An
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabfit.llm.storage import stored

#: Host and path prefix with verdict; a rule covers its host and all hosts below it.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Longest word that segmentation looks up.
MOST_LETTERS = 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """Host with port and user, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest rule that fits and its verdict; null where none fits."""
    case = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        case = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(case)
    return case


def best_words(text: str, counts: dict[str, int], total: int) -> list[str]:
    """Most probable split of a text into words; an unknown word is ten times rarer with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        found = []
        for start in range(max(0, end - MOST_LETTERS), end):
            n = counts.get(text[start:end])
            score = log(n / total) if n else -log(total) - 2.3 * (end - start)
            found.append((best[start][0] + score, start))
        best.append(max(found))
    ends, end = [], len(text)
    while end:
        ends.append((best[end][1], end))
        end = best[end][1]
    return [text[a:b] for a, b in reversed(ends)]


def segment(parts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Splits each distinct ``part`` into ``words``; word_counts has the columns word and n."""

    @F.pandas_udf("array<string>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(
                [list({t[i:j] for i in range(len(t)) for j in range(i + 1, min(len(t), i + MOST_LETTERS) + 1)}) for t in batch],
                dtype=object,
            )

    total = word_counts.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([best_words(t, {k["word"]: k["n"] for k in found}, total) for t, found in zip(texts, known)], dtype=object)

    candidates = parts.select("part", F.explode_outer(pieces("part")).alias("word"))
    found = candidates.join(word_counts, "word", "left").groupBy("part").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known")
    )
    return found.select("part", split("part", "known").alias("words"))


def count_words(pages: DataFrame) -> DataFrame:
    """How often each lower-case word stands in the pages' text."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    found = pages.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where(
        F.length("word").between(1, MOST_LETTERS)
    )
    return found.groupBy("word").agg(F.count("*").alias("n"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Adds host, path, rule, verdict and log_odds (above 0: unwanted) to page_id, url and html."""
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    fits = matching_rule(F.col("host"), F.col("path"), rules)
    # Rows get numbers of their own, as a page_id may be missing or stand twice.
    parsed = stored(parsed.select(F.monotonically_increasing_id().alias("row"), "*", fits.alias("fits")), "urls")
    blocked, allowed = (F.coalesce(F.col("fits.verdict") == verdict, F.lit(False)).cast("long") for verdict in ("block", "allow"))
    classes = [F.coalesce(F.sum(n), F.lit(0)).alias(name) for n, name in ((blocked, "bad"), (allowed, "good"))]

    hosts = parsed.groupBy("host").agg(*classes)
    parts = hosts.select("*", F.explode(F.split("host", r"[^\p{L}]+")).alias("part")).where("part <> ''")
    words = segment(parts.select("part").distinct(), stored(count_words(pages), "word-counts"))
    host_words = stored(
        parts.join(words, "part").select("host", "bad", "good", F.explode("words").alias("word")), "host-words"
    ).select("host", "bad", "good", F.concat(F.lit("host "), "word").alias("token"))
    pieces = F.split(F.regexp_replace(F.lower("path"), r"[0-9]+", "0"), r"[^\p{L}0]+")
    path_words = parsed.select("row", "fits", F.explode(F.array_remove(pieces, "")).alias("word")).select(
        "row", "fits", F.concat(F.lit("path "), "word").alias("token")
    )

    taught = path_words.where("fits is not null").groupBy("token").agg(*classes)
    tokens = host_words.select("token", "bad", "good").union(taught).where("bad + good > 0")
    tokens = stored(tokens.groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "url-words")
    kinds, bad, good = ((n or 0) for n in tokens.agg(F.count("*"), F.sum("bad"), F.sum("good")).first())
    weight = F.log((F.col("bad") + 1) / F.lit(bad + kinds + 0.0)) - F.log((F.col("good") + 1) / F.lit(good + kinds + 0.0))
    weights = tokens.select("token", weight.alias("weight"))
    pages_bad, pages_good = parsed.agg(*classes).first()

    by_host = host_words.join(weights, "token").groupBy("host").agg(F.sum("weight").alias("host_odds"))
    by_path = path_words.join(weights, "token").groupBy("row").agg(F.sum("weight").alias("path_odds"))
    odds = F.lit(log((1 + pages_bad) / (1 + pages_good))) + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0))
    return (
        parsed.join(by_host, "host", "left")
        .join(by_path, "row", "left")
        .withColumn("log_odds", odds)
        .select(
            "page_id", "host", "path", "fits.rule",
            F.coalesce("fits.verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")).alias("verdict"),
            "log_odds",
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
