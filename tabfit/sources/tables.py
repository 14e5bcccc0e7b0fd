"""Small durable tables on the shared file system: existence checks and keyed merges.

A keyed table is a folder of numbered versions (``v=000001``, ...). A merge reads the newest
committed version, replaces or inserts rows by key (an anti-join plus union, shuffled on the
key), writes the result as the next version and then records that version in a commit log;
readers always take the newest logged version. Older versions are left in place for readers in
flight.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def try_read(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """Read a table if it exists, else None."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return None
        raise


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a keyed table, ascending (from its commit log)."""
    log = try_read(spark, f"{root}/commits/*", "text")
    if log is None:
        return []
    return sorted({int(r["value"]) for r in log.collect()})


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/v={versions[-1]:06d}")


def merge_by_key(spark: SparkSession, root: str, updates: DataFrame, key: str) -> DataFrame:
    """Insert new keys and replace existing ones; returns the newly committed version.

    ``updates`` may repeat a key only with identical rows (they are de-duplicated first). The new
    version is written completely before its number is appended to the commit log, so a failed
    merge leaves the previous version current.
    """
    updates = updates.dropDuplicates([key])
    current = read_keyed(spark, root)
    merged = updates if current is None else current.join(updates.select(key), key, "left_anti").unionByName(updates)
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root}/v={nxt:06d}"
    merged.repartition(F.col(key)).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(str(nxt),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root}/commits/{nxt:06d}"
    )
    return spark.read.parquet(path)
