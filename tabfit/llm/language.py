"""Language identification by the nearest centroid.

A text becomes a vector of hashed three-byte grams, weighted by TF-IDF and scaled to length one. Each
language has several centroids, found by clustering its sample, since one language holds texts of
several kinds. A text gets the language of the centroid with the largest cosine. It is rejected when
it lies farther from that centroid than nearly all texts that formed it.

The classifier learns from ``SAMPLE_DOCS`` documents of each language, chosen by a hash of their id.

Defined results: null texts and texts without a letter are ``und`` with score 0, and so is every text
when there is nothing to learn from. Repeated texts get equal results. Ties go to the language that
sorts first. One small vector for each language reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabfit.llm.texts import documents

#: Documents of each language to learn from, on average; hashed dimensions; centroids of a language.
SAMPLE_DOCS, DIMENSIONS, CENTROIDS = 1000, 4096, 4
UNKNOWN = "und"
#: ASCII marks, digits and control characters count as a blank.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: str | None) -> np.ndarray:
    """Counts of the text's three-byte grams by hashed dimension."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace").translate(LETTERS_ONLY), np.uint8)
    code = data.astype(np.uint32)
    grams = (code[:-2] << 16 | code[1:-1] << 8 | code[2:])[data[1:-1] != 32]
    return np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def vector(text: str | None, idf: np.ndarray) -> np.ndarray:
    return unit(np.log1p(gram_counts(text)) * idf)


def spherical_clusters(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to k unit centroids of unit rows, started far apart, and each row's cluster."""
    centres = [unit(rows.mean(axis=0))]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[np.argmin((rows @ np.array(centres).T).max(axis=1))])
    found = np.array(centres)
    for _ in range(rounds):
        nearest = (rows @ found.T).argmax(axis=1)
        found = np.array([unit(rows[nearest == c].mean(axis=0)) if (nearest == c).any() else found[c] for c in range(len(found))])
    return found, (rows @ found.T).argmax(axis=1)


@dataclass
class Model:
    """Centroids by row, each with its language and the least cosine that it accepts."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ vector(text, self.idf)
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < self.limits[best])


def fit(docs: DataFrame) -> Model:
    """Learns from the columns doc_id, text and lang; rows without a text or a language are skipped."""
    known = docs.where("lang is not null and text is not null")
    held = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row for each language
    if not held:
        return Model(np.zeros(0), [], np.zeros((0, DIMENSIONS)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in held.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id"), 11) / float(2**53)
    sample = known.where(draw < F.element_at(share, F.col("lang")))

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        seen = sum((gram_counts(t) > 0).astype(np.int64) for t in group["text"])
        return pd.DataFrame({"n": [len(group)], "seen": [seen]})

    seen = sample.groupBy("lang").applyInPandas(spread, "n long, seen array<long>").collect()
    n = sum(r.n for r in seen)
    idf = np.log((1 + n) / (1 + sum((np.array(r.seen) for r in seen), np.zeros(DIMENSIONS)))).astype(np.float32)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.array([vector(t, idf) for t in group.sort_values("doc_id")["text"]])
        centres, nearest = spherical_clusters(rows, CENTROIDS)
        used = np.unique(nearest)
        limits = [float(np.quantile((rows[nearest == c] @ centres[c]), 0.01)) - 0.05 for c in used]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres[used]), "limit": limits})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>, limit double").collect()
    found.sort(key=lambda r: r.lang)
    centroids = np.array([r.centre for r in found], np.float32).reshape(-1, DIMENSIONS)
    return Model(idf, [r.lang for r in found], centroids, np.array([r.limit for r in found]))


def predict(model: Model, text: Column) -> Column:
    """Struct of lang_pred, score (the cosine) and rejected for a text."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(map(model.predict, batch), columns=["lang_pred", "score", "rejected"])

    return run(text)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the document is kept from training: one fold of the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = documents(spark, tables_dir)
    apart = held_out(F.col("doc_id"), 3, 1)
    model = fit(docs.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"), predict(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )
