"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Every stage takes all that the stage before it kept. Its result is written as Parquet and read again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.llm.bpe import encode_documents, read_vocabulary
from tabfit.llm.mixing import mix_documents
from tabfit.llm.neardup import drop_near_duplicates
from tabfit.llm.quality import keep_good
from tabfit.llm.storage import stored
from tabfit.llm.substrings import remove_repeats
from tabfit.llm.texts import documents


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out long passages that stand in an earlier document too."""
    return remove_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or samples documents until every source has its share of the words."""
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of every text and the text that they decode to."""
    return encode_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
