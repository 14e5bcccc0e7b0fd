"""Readers for raw uploaded text files, sharing the landing-table parsers.

Each reader returns the valid rows; pass ``rejects=True`` to get the quarantine instead. Line ids
are unique within one read (they come from ``monotonically_increasing_id``), and ``file_name``
is the source file of each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.sources import census, libsvm, song, vectors
from tabfit.sources.landing import read_text_lines


def read_labeled_csv(spark: SparkSession, path: str, width: int = song.DEFAULT_WIDTH, rejects: bool = False) -> DataFrame:
    """Headerless ``label,f1,...,f<width>`` lines: ``line_id, label, features`` (features rounded to 4 decimals)."""
    lines = read_text_lines(spark, path)
    return song.song_line_rejects(lines, width) if rejects else song.song_points(lines, width)


def read_census(spark: SparkSession, path: str, split: str, rejects: bool = False) -> DataFrame:
    """15-field census lines of one split: typed records (or rejects)."""
    lines = read_text_lines(spark, path).withColumn("split", F.lit(split))
    return census.census_line_rejects(lines) if rejects else census.census_records(lines)


def read_libsvm(spark: SparkSession, path: str, rejects: bool = False, num_features: int | None = None) -> DataFrame:
    """LIBSVM lines: ``line_id, label, indices, values`` (0-based indices).

    With ``num_features``, lines with a higher index are rejected, so that several files share one width.
    """
    lines = read_text_lines(spark, path)
    return libsvm.sparse_line_rejects(lines, num_features) if rejects else libsvm.sparse_points(lines, num_features)


def read_vectors(spark: SparkSession, path: str, width: int = vectors.DEFAULT_WIDTH, rejects: bool = False) -> DataFrame:
    """Single-space separated vectors of ``width`` numbers: ``line_id, features``."""
    lines = read_text_lines(spark, path)
    return vectors.vector_line_rejects(lines, width) if rejects else vectors.dense_vectors(lines, width)
