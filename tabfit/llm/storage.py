"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabfit.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read back.

    Use it for rows that several later steps need, so that none of them repeats the work before it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
