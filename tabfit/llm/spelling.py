"""Group spelling variants: words that differ by one letter put in, left out or replaced.

An index of variable-length grams finds the pairs. Its dictionary holds the grams that many words share; a word
is cut into the shortest grams, one from each of its letters on, that the dictionary does not hold. Frequent
beginnings thus grow into longer, rarer grams, and no gram's list of words is long.

One edit changes only the grams that cover its place. For each place the grams that it can't affect are known, and a word
with that edit has them, too, counted from the same end. The lists of the rarest of them are merged: words meet
if they agree in all, and every pair that meets is verified. Words of five letters or more always keep a gram.

A word's form is its most frequent variant, if that is at least ``RATIO`` times as frequent as the word. Following forms
leads to a root, in few steps, as frequencies at least double on the way.

Defined results: a null or empty text has no words. Repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil, log2

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tabfit.llm.storage import stored
from tabfit.llm.texts import count_words

#: Letters of a word, from which A-Z are lower-cased and no others.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
#: Letters and occurrences that a word has at least.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: Letters of the shortest and longest grams; gram lists that are merged for one place.
SHORTEST, LONGEST, MERGED = 2, 4, 3
#: A gram is frequent if it begins at more than (all places of all words)^0.5 / SPREAD places. So the dictionary has at
#: most 3 * SPREAD * places^0.5 grams, which grows far more slowly than the corpus.
SPREAD = 40
#: How many times as frequent as a word its form is at least.
RATIO = 2
#: Stand for the ends of a word.
OPEN, CLOSE = "^", "$"


def frequent_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of the texts that are long and frequent enough, with ``n``, how often they occur."""
    find = lambda text: LETTERS.findall((text or "").translate(TO_LOWER))
    seen = count_words(docs.select(F.col(text_col).alias("text"), F.lit(True).alias("counts")), find)
    return seen.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Frequent grams with the number of places where they begin."""
    padded = F.concat(F.lit(OPEN), "word", F.lit(CLOSE))
    places = words.select(padded.alias("w"), F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
    grams = places.select(F.explode(F.array(*(F.substr("w", F.col("at"), F.lit(size)) for size in range(SHORTEST, LONGEST + 1)))).alias("gram"))
    total = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    # At a word's end the same gram is cut out for several sizes, which makes it count as more frequent than it is.
    found = grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > total**0.5 / SPREAD)
    return {r.gram: r.n for r in found.collect()}


def variable_grams(word: str, dictionary: dict[str, int]) -> list[tuple[int, str, int, int]]:
    """Frequency (0 if rare), text, start and end of the gram from each letter on, the rarest first."""
    found, size = [], len(word)
    for start in range(size - 1):
        end = start + SHORTEST
        while end < size and end - start < LONGEST and word[start:end] in dictionary:
            end += 1
        gram = word[start:end]
        found.append((dictionary.get(gram, 0), gram, start, end))
    return sorted(found)


def merged_lists(word: str, dictionary: dict[str, int]) -> set[str]:
    """For each place of one edit, the rarest grams that it leaves alone, each with its distance from its end of the word.

    They begin with the length of what both words have in common.
    """
    word = OPEN + word + CLOSE
    grams, size = variable_grams(word, dictionary), len(word)

    def rarest(edit: int, after: int, common: int) -> str:
        kept = [f"{common}"]
        for _, gram, start, end in grams:
            if end <= edit or start >= after:
                kept.append(f"{gram}{start if end <= edit else start - size}")
                if len(kept) > MERGED:
                    break
        return " ".join(kept)

    other = {rarest(at, at + 1, size - 1) for at in range(1, size - 1)}  # this letter is replaced or left out
    return other | {rarest(at, at, size) for at in range(1, size)}  # a letter is put in before this one


def near_words(words: DataFrame) -> DataFrame:
    """Each ``word`` with each word ``near`` it, and how often that one occurs, ``near_n``."""
    dictionary = gram_dictionary(words)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(lists=[list(merged_lists(w, dictionary)) for w in batch["word"]])

    listed = words.select("word", "n").mapInPandas(index, "word string, n long, lists array<string>")
    entries = stored(listed.select("word", "n", F.explode(F.transform("lists", lambda x: F.xxhash64(x))).alias("list")), "gram-lists")
    one, other = entries.alias("a"), entries.alias("b")
    meets = (F.col("a.list") == F.col("b.list")) & (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = one.join(other, meets)
    both = F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
    )
    return pairs.select(F.inline(both)).distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds root, where following ``form`` from each ``word`` ends; ``n`` at least doubles with each step."""
    most = forms.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    steps = max(1, log2(most))
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):  # each pass doubles the steps that are behind a word
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Form, root and number of variants of each ``word``, given with ``n``, how often it occurs."""
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best_n = -F.col("best.col1")
    chosen = best_n >= RATIO * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, best_n).alias("form_n"),
    )
    return with_roots(stored(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Spelling variants among all words of a table of texts."""
    return spelling_variants(frequent_words(docs, text_col))
