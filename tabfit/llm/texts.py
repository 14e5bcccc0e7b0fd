"""Column helpers that the text operators share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: White space between words: blank and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: Distinct words that a task counts before it passes them on.
COUNTED = 300_000
#: Letters of text that a task turns into tokens at a time.
SLICE = 2_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words(text: Column) -> Column:
    """Words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def byte_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8. Bytes are split at the white space above and no other."""
    return (text or "").encode("utf-8", "replace").split()


def count_words(texts: DataFrame, find: Callable[[str | None], Iterable[bytes | str]]) -> DataFrame:
    """Each ``word`` that ``find`` sees in a text, with ``n``, how often, each text counting ``counts`` times.

    ``texts`` has the columns text and counts, a number or boolean. Tasks add up what they see, so a frequent word is shuffled rarely.
    """

    def table(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series([w.decode() if isinstance(w, bytes) else w for w in seen], dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text, counts in zip(batch["text"], batch["counts"]):
                found = find(text)
                if counts == 1:
                    seen.update(found)
                else:
                    for word in found:
                        seen[word] += counts
                if len(seen) > COUNTED:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    return texts.select("text", "counts").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def slices(batches: Iterable[pd.Series]) -> Iterator[list[str | None]]:
    """The texts of some batches in order, in lists of about ``SLICE`` letters, so that results stay small."""
    for batch in batches:
        part, held = [], 0
        for text in batch:
            part.append(text)
            held += len(text or "")
            if held >= SLICE:
                yield part
                part, held = [], 0
        if part:
            yield part


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like the given ones that the table does not use yet."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found
