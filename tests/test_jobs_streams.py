"""Restartable jobs: resumable tuning, keyed merges and streaming runs that stop and resume."""

import os
import tempfile
import time

import numpy as np
import pandas as pd
import pytest

from tabfit.plans import census, jobs
from tabfit.plans import song as song_plan
from tabfit.sources import song as song_source
from tabfit.streaming import census as census_stream
from tabfit.streaming import song as song_stream
from tabfit.streaming.landing import CENSUS_LINE_SCHEMA, LINE_SCHEMA, read_landing_stream


def _song_table(folder, n=120, seed=0):
    """Write a made-up song_lines table: n lines of 91 numbers plus a few bad ones."""
    rng = np.random.RandomState(seed)
    lines = []
    for i in range(n):
        year = 1950 + (i % 60)
        feats = rng.normal(size=90) + 0.01 * year
        lines.append(",".join([str(year)] + [f"{v:.5f}" for v in feats]))
    lines += ["year,f1", "", None, "2001,1,2"]
    df = pd.DataFrame(
        {
            "line_id": np.arange(len(lines), dtype="int64") + 100,
            "file_name": [f"landing/songs/upload-{i % 3}.csv" for i in range(len(lines))],
            "line_no": np.arange(len(lines), dtype="int32") + 1,
            "arrived_at": pd.to_datetime(["2026-06-01"] * len(lines)).tz_localize("UTC"),
            "line": lines,
        }
    )
    os.makedirs(folder, exist_ok=True)
    df.to_parquet(os.path.join(folder, "song_lines.parquet"), index=False, coerce_timestamps="us")
    return df


def test_tuning_resumes_after_stops(spark):
    folder = tempfile.mkdtemp(prefix="run-songs-", dir="/tmp")
    _song_table(folder)
    state = tempfile.mkdtemp(prefix="run-state-", dir="/tmp")
    for stop in (2, 3):
        with pytest.raises(jobs.StopRequested):
            jobs.song_tuning_resume(spark, folder, state=state, stop_after=stop)
    # 5 fits are recorded; the final run adds the remaining 3
    done = jobs.FitLedger(spark, f"{state}/fits")
    assert len(done._done) == 5
    resumed = sorted(map(tuple, jobs.song_tuning_resume(spark, folder, state=state).collect()), key=str)
    fresh = sorted(map(tuple, jobs.song_year_regression_job(spark, folder).collect()), key=str)
    assert resumed == fresh
    assert len(resumed) == 8 and sum(r[-1] for r in resumed) == 1


def test_regression_job_matches_queries(spark):
    folder = tempfile.mkdtemp(prefix="run-songs-", dir="/tmp")
    _song_table(folder, seed=1)
    rows = {(r["stage"], r["reg"], r["step"], r["iterations"]): r for r in jobs.song_year_regression_job(spark, folder).collect()}
    tune = song_plan.song_reg_tuning(spark, folder).collect()
    for t in tune:
        stage = "baseline" if t["candidate"] == 1 else "reg"
        r = rows[(stage, t["reg"], t["step"], t["iterations"])]
        assert r["mse"] == pytest.approx(t["mse"]) and r["chosen"] == t["chosen"]
    sweep = song_plan.song_step_iteration_sweep(spark, folder).collect()
    chosen_reg = next(t["reg"] for t in tune if t["chosen"])
    for s in sweep:
        r = rows[("sweep", chosen_reg, s["step"], s["iterations"])]
        assert r["iterations_run"] == s["iterations_run"]


def test_upsert_never_duplicates(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    table = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp") + "/predictions"
    first = jobs.census_score_upsert(spark, tables, table=table)
    second = jobs.census_score_upsert(spark, tables, table=table)
    assert second.count() == second.select("line_id").distinct().count() == first.count()
    want = {r["line_id"]: r["prediction"] for r in census.census_naive_bayes_predictions(spark, tables).collect()}
    got = {r["line_id"]: r["prediction"] for r in second.collect()}
    assert got == want


def _publish(landing, pdf, i):
    path = os.path.join(landing, f"part-{i:03d}.parquet")
    pdf.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    t = time.time() - 1000 + i
    os.utime(path, (t, t))


def test_song_stream_resumes_without_loss_or_repeats(spark):
    folder = tempfile.mkdtemp(prefix="run-songs-", dir="/tmp")
    pdf = _song_table(folder, n=40)
    pdf = pd.concat([pdf, pdf.iloc[[0, 41]].assign(line_id=[900, 901])])  # the same text again under new ids
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    os.makedirs(landing)
    chunks = np.array_split(pdf, 4)
    for i in range(2):
        _publish(landing, chunks[i], i)
    stream = lambda: song_stream.start_song_validation(read_landing_stream(spark, landing, LINE_SCHEMA, 1), out, ckpt)
    stream().awaitTermination()
    for i in range(2, 4):
        _publish(landing, chunks[i], i)
    stream().awaitTermination()
    stream().awaitTermination()  # nothing new: a no-op restart
    batch = spark.read.parquet(f"{folder}/song_lines.parquet")
    batch = batch.unionByName(spark.createDataFrame(pdf.iloc[-2:]).select(*batch.columns))
    want_rej = sorted(map(tuple, song_source.song_line_rejects(batch).collect()))
    got_rej = sorted(map(tuple, song_stream.song_rejects_output(spark, out).collect()))
    assert got_rej == want_rej
    pts = song_stream.song_points_output(spark, out)
    assert pts.count() == pts.select("line_id").distinct().count() == song_source.song_points(batch).count()


def test_year_counts_stream(spark):
    folder = tempfile.mkdtemp(prefix="run-songs-", dir="/tmp")
    pdf = _song_table(folder, n=30, seed=3)
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    os.makedirs(landing)
    chunks = np.array_split(pdf, 3)
    _publish(landing, chunks[0], 0)
    run = lambda: song_stream.start_year_counts(read_landing_stream(spark, landing, LINE_SCHEMA, 1), out, ckpt)
    run().awaitTermination()
    _publish(landing, chunks[1], 1)
    _publish(landing, chunks[2], 2)
    run().awaitTermination()
    got = {r["label"]: r["points"] for r in song_stream.year_counts_output(spark, out).collect()}
    want = pdf.dropna().line.str.split(",").map(len).eq(91)
    years = pdf.dropna()[want].line.str.split(",").map(lambda f: float(f[0])).value_counts().to_dict()
    assert got == years


def test_census_stream_scoring(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(f"{tables}/census_lines.parquet").select(*[f.name for f in CENSUS_LINE_SCHEMA.fields])
    pdf = lines.toPandas()
    enc = census.census_encoded(spark, tables)
    model = census.fit_nb(enc)
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    os.makedirs(landing)
    chunks = np.array_split(pdf.sample(frac=1.0, random_state=0), 4)
    for i, c in enumerate(chunks[:2]):
        _publish(landing, c, i)
    run = lambda: census_stream.start_census_scoring(read_landing_stream(spark, landing, CENSUS_LINE_SCHEMA, 1), model, out, ckpt)
    run().awaitTermination()
    for i, c in enumerate(chunks[2:], start=2):
        _publish(landing, c, i)
    run().awaitTermination()
    got = sorted(map(tuple, census_stream.scored_output(spark, out).collect()))
    want = sorted(map(tuple, census.census_naive_bayes_predictions(spark, tables).collect()))
    assert got == want
    rejects = census_stream.quarantine_output(spark, out)
    assert rejects.count() == census.census_line_rejects(spark, tables).count()
