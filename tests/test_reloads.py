"""Reload counts per upload date on made-up deliveries."""

from datetime import date

from tabfit.plans.census import census_reload_profile


def test_reloads_per_upload_date(spark, tmp_path):
    a, b, c = "landing/census/train/2026-06-01/upload-1.csv", "landing/census/2026-02-30/x.csv", "loose.csv"
    rows = [(1, a), (1, a), (1, a), (2, a), (2, a), (3, a), (4, b), (4, b), (5, c), (6, "2026-06-02/y.csv")]
    path = str(tmp_path / "census_lines.parquet")
    spark.createDataFrame([(i, f, 1, None, None, "train") for i, f in rows],
                          "line_id long, file_name string, line_no int, arrived_at timestamp, line string, split string").write.parquet(path)
    got = {tuple(r) for r in census_reload_profile(spark, str(tmp_path)).collect()}
    assert got == {(date(2026, 6, 1), 2, 3), (None, 1, 1), (date(2026, 6, 2), 0, 0)}
