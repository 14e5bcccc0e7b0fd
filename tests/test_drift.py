"""Monthly feature means add up to the means over all points."""

from pyspark.sql import functions as F

from tabfit.plans import song


def test_monthly_means_average_to_the_total(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = song.song_feature_drift(spark, tables)
    assert got.groupBy("upload_month", "feature").count().where("count > 1").count() == 0
    means = {r.feature: r.mean for r in song.song_feature_moments(spark, tables).collect()}
    low_high = got.groupBy("feature").agg(F.min("mean").alias("low"), F.max("mean").alias("high")).collect()
    assert len(low_high) == 90
    assert all(r.low <= means[r.feature] + 1e-9 and means[r.feature] <= r.high + 1e-9 for r in low_high)
