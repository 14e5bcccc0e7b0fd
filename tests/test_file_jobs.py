"""Jobs on plain text files, and line numbers through several files."""

import pytest

from tabfit.operators.positions import numbered_lines
from tabfit.plans.file_jobs import classify_census_files, score_prediction_files

# Made-up census lines; the third field from the end carries a CR in some.
RICH = "50,Private,1,Masters,14,Married-civ-spouse,Exec-managerial,Husband,White,Male,0,0,60,United-States,>50K"
POOR = "20,Private,1,11th,7,Never-married,Other-service,Own-child,White,Female,0,0,20,United-States,<=50K"


def write(folder, files):
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("model", ["naive_bayes", "tree", "logistic"])
def test_income_from_two_paths(spark, tmp_path, model):
    train = write(tmp_path / "train", {"a.txt": f"{RICH}\r\n{POOR}\n" * 10 + "|a comment\n", "b.txt": f"{POOR}\n\n{RICH}"})
    test = write(tmp_path / "test", {"a.txt": f"{RICH}.\n{RICH}\r\n" * 3 + f"{POOR}\n{POOR}\rx,1\n"})
    got = classify_census_files(spark, train, test, model, f"{tmp_path}/out").first()
    assert (got.train_rows, got.test_rows, got.accuracy) == (22, 7, 1.0)
    rejects = sorted((r.split, r.reason) for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect())
    assert rejects == [("test", "wrong_field_count"), ("train", "empty"), ("train", "wrong_field_count")]
    assert spark.read.parquet(f"{tmp_path}/out/predictions").count() == 7


def test_no_test_lines(spark, tmp_path):
    train, test = write(tmp_path / "train", {"a.txt": f"{RICH}\n{POOR}\n"}), write(tmp_path / "test", {"a.txt": "|nothing\n"})
    assert tuple(classify_census_files(spark, train, test).first()) == (2, 0, None)
    with pytest.raises(ValueError, match="unknown model"):
        classify_census_files(spark, train, train, "forest")


def test_pairs_follow_the_lines(spark, tmp_path):
    labels = [float(i % 3) for i in range(5000)]
    predictions = [float(i % 5) for i in range(5000)]
    cut = lambda values, at: {f"part-{k}.txt": "".join(f"{v}\n" for v in values[a:b]) for k, (a, b) in enumerate(zip([0, *at], [*at, None]))}
    paths = write(tmp_path / "labels", cut(labels, [10, 4000])), write(tmp_path / "predictions", cut(predictions, [2500, 2500, 4999]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # files are read in many blocks
    try:
        got = score_prediction_files(spark, *paths, out=f"{tmp_path}/out").orderBy("position").collect()
        assert numbered_lines(spark, paths[0], f"{tmp_path}/numbered").select("position").distinct().count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in got] == list(zip(range(5000), labels, predictions))
    assert spark.read.parquet(f"{tmp_path}/out/error").first().wrong == sum(a != b for a, b in zip(labels, predictions))
    short = write(tmp_path / "short", {"a.txt": "1.0\n"})
    with pytest.raises(ValueError, match="can't be paired"):
        score_prediction_files(spark, paths[0], short)
