"""Recommendations, backtests and refreshes against plain Python versions, on small ratings made up for the tests."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlog.operators import backtest
from starlog.operators.backtest import yearly_errors
from starlog.plans import modelling, profiling
from starlog.plans.common import Job
from starlog.plans.refresh import Publication, refresh
from starlog.session import Workspace
from starlog.sources.tables import SCHEMAS


def write_tables(spark, folder, **rows) -> str:
    """Source tables in ``folder``; those without rows are empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("crowd_rows", [500_000, 20])
def test_yearly_errors_equal_separate_fits(spark, monkeypatch, crowd_rows):
    monkeypatch.setattr(backtest, "CROWD_ROWS", crowd_rows)
    draw = np.random.default_rng(3)
    keys = ["movie_id", "user_id", "time_phase", "genres", "days_i"]
    rows = [(float(draw.integers(1, 11)) / 2, int(draw.integers(0, 6 + y)), int(draw.integers(0, 9 + y)), ["70er", None][draw.integers(2)],
             "abc"[draw.integers(3)], "1000", 2000 + y + (y > 2)) for y in range(4) for _ in range(40)]
    table = spark.createDataFrame(rows, "rating double, movie_id long, user_id long, time_phase string, genres string, days_i string, year int")
    found = {r.year: r for r in yearly_errors(table, keys, 5.0, Workspace(spark)).collect()}
    assert sorted(found) == [2001, 2002, 2004]
    for year, r in found.items():
        fit, score = [x for x in rows if x[-1] < year], [x for x in rows if x[-1] == year]
        mu = sum(x[0] for x in fit) / len(fit)
        left, pred = [x[0] - mu for x in fit], [mu] * len(score)
        for k in range(1, 6):
            groups: dict = {}
            for x, value in zip(fit, left):
                groups.setdefault(x[k], []).append(value)
            b = {key: sum(v) / (len(v) + 5) for key, v in groups.items()}
            left = [value - b[x[k]] for x, value in zip(fit, left)]
            known = {x[1] for x in fit}
            pred = [p + (b.get(x[k], 0) if k < 5 or x[1] in known else 0) for x, p in zip(score, pred)]
        rmse = math.sqrt(sum((x[0] - p) ** 2 for x, p in zip(score, pred)) / len(score))
        assert (r.n_fit, r.n_scored) == (len(fit), len(score))
        assert r.n_new_movie == sum(x[1] not in {f[1] for f in fit} for x in score)
        assert r.n_new_user == sum(x[2] not in {f[2] for f in fit} for x in score)
        assert r.rmse == pytest.approx(rmse, abs=1e-9)


def test_a_second_refresh_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    publication = Publication(spark, Workspace(spark).path("published"))
    assert publication.latest("ratings") is None
    runs = []
    for _ in range(2):
        predictions = refresh(Job(spark, folder, "refresh"), publication)
        runs.append([predictions] + [publication.latest(n) for n in ("ratings", "movie_catalog", "rating_quarantine")])
    for before, after in zip(*runs):
        rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in before.dtypes]
        assert before.count() == after.count() > 0
        assert before.select(rounded).exceptAll(after.select(rounded)).isEmpty()
    lost = Workspace(spark)
    with pytest.raises(ValueError, match="lacks"):
        publication.publish(lost)


def test_box_statistics_by_phase_join_no_ages(spark, data_dir):
    plan = profiling.box_stats_by_phase(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "first_ts" not in plan and "user_origins" not in plan


@pytest.fixture(scope="module")
def small_log(spark, tmp_path_factory):
    """Ratings and a catalogue made up for the tests below; one movie is not in the catalogue."""
    draw = np.random.default_rng(8)
    ratings = [(u, m, float(draw.integers(1, 11)) / 2, int(draw.integers(10 ** 9, 10 ** 9 + 10 ** 8)))
               for u in range(30) for m in range(20) if draw.random() < 0.7]
    movies = [(m, f"Movie {m} ({1950 + 3 * m})", ["Drama", "War|Drama", "Comedy"][m % 3]) for m in range(19)]
    return write_tables(spark, tmp_path_factory.mktemp("tables") / "log", ratings=ratings, movie_catalog=movies)


def test_tables_that_only_a_split_reads_go_once_it_is_written(spark, small_log, tmp_path):
    job = Job(spark, small_log, workspace=Workspace(spark, root=str(tmp_path)))
    n = job.tuning_split().count()
    assert n == job.dev().count() > 0
    left = set(os.listdir(job.ws.root))
    assert {"usable_ratings", "validation_split", "tuning_split"} <= left
    assert not left & {"validation_flagged", "dev_genres", "tuning_flagged"}
    os.mkdir(job.ws.path("foreign"))
    job.ws.drop("foreign")
    assert os.path.isdir(job.ws.path("foreign"))


def test_shuffle_files_go_with_the_query_that_wrote_them(spark, tmp_path):
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    files = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    shuffled = lambda: {name for name in files().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    rows.write.parquet(f"{tmp_path}/first")
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert len(rows.collect()) == len(rows.collect()) == 7


def test_refit_without_the_tuning_holdout_learns_from_the_same_rows(spark, small_log, monkeypatch):
    seen = {}
    board = modelling.leaderboard
    def spy(job, lambdas, fit, name):
        seen[name] = (job, fit)
        return board(job, lambdas, fit, name)
    monkeypatch.setattr(modelling, "leaderboard", spy)
    found = modelling.leaderboard_by_refit_rows(spark, small_log)
    assert found.count() == 12
    job, kept = seen["leaderboard_train_returned"]
    _, dev = seen["leaderboard_dev"]
    pairs = job.tuning_split().where("split != 'holdout'").select("user_id", "movie_id")
    expected = dev.join(pairs, ["user_id", "movie_id"], "left_semi").select(*kept.columns)
    assert kept.count() == expected.count() > 0
    assert kept.exceptAll(expected).count() == 0
