"""The year regression on lines of another width."""

from pyspark.sql import functions as F

from tabfit.plans.jobs import run_year_regression
from tests.conftest import lines_frame


def test_regression_on_twelve_features(spark, tmp_path):
    # Made-up songs: the label follows the first feature.
    texts = [",".join(map(str, [i % 7, (i % 7) / 10, *((i * k % 11) / 10 for k in range(2, 13))])) for i in range(200)]
    out = str(tmp_path / "reports")
    fits = run_year_regression(spark, lines_frame(spark, [*texts, "1,2,3"]), out, width=12)
    assert fits.count() == 8 and fits.where("chosen").count() == 1
    assert [r.reason for r in spark.read.parquet(f"{out}/song_line_rejects").collect()] == ["wrong_width"]
    terms = [r.term for r in spark.read.parquet(f"{out}/chosen_coefficients").collect()]
    assert sorted(terms) == sorted([*(f"f{j}" for j in range(12)), "intercept"])
    best = spark.read.parquet(f"{out}/song_label_correlations").orderBy(F.desc("r")).first()
    assert best.feature == 0 and best.r > 0.999
