"""Raw text files read back through the file readers equal the landing-table parsers (round trip)."""

import os
import tempfile

from tabfit.plans import census, song, sparse, vectors
from tabfit.sources import files


def _write_lines(spark, tables, table, folder, where=None):
    df = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
    if where:
        df = df.where(where)
    texts = [r["line"] for r in df.orderBy("line_id").select("line").collect() if r["line"] is not None]
    path = os.path.join(folder, f"{table}.txt")
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(t.replace("\n", " ") for t in texts) + "\n")
    return path


def _multiset(rows, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in rows)


def test_text_files_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-files-", dir="/tmp")
    p = _write_lines(spark, tables, "song_lines", folder)
    assert _multiset(files.read_labeled_csv(spark, p).collect(), ["label", "features"]) == _multiset(
        song.song_points(spark, tables).collect(), ["label", "features"]
    )
    p = _write_lines(spark, tables, "sparse_lines", folder)
    assert _multiset(files.read_libsvm(spark, p).collect(), ["label", "indices", "values"]) == _multiset(
        sparse.sparse_points(spark, tables).collect(), ["label", "indices", "values"]
    )
    p = _write_lines(spark, tables, "vector_lines", folder)
    assert _multiset(files.read_vectors(spark, p).collect(), ["features"]) == _multiset(
        vectors.dense_vectors(spark, tables).collect(), ["features"]
    )
    lines = spark.read.parquet(os.path.join(tables, "census_lines.parquet")).dropDuplicates(["line_id"])
    lines.where("split = 'train'").select("line").write.mode("overwrite").text(os.path.join(folder, "census_train"))
    got = files.read_census(spark, os.path.join(folder, "census_train"), "train")
    want = census.census_records(spark, tables).where("split = 'train'")
    cols = ["age", "workclass", "fnlwgt", "income"]
    assert _multiset(got.collect(), cols) == _multiset(want.collect(), cols)
