"""Whole jobs: streams against their batch equivalents over several
micro-batches, resumable ingest against one-shot ingest, split coverage,
and the model comparison's invariants."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from helpers import assert_same, duck
from starlog.plans import ingest, modelling
from starlog.plans.common import Job
from starlog.streaming import jobs as stream_jobs

RATING_COLS = ["user_id", "movie_id", "rating", "ts"]


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """A table of ratings delivered as three files, the last one holding late
    and superseding rows; made up for the tests."""
    folder = tmp_path_factory.mktemp("deliveries")
    rng = np.random.default_rng(5)
    parts = []
    for i in range(3):
        n = 300
        parts.append(pd.DataFrame({
            "user_id": rng.integers(1, 25, n).astype("int64"),
            "movie_id": rng.integers(1, 18, n).astype("int64"),
            "rating": rng.choice([0.5, 1.0, 3.0, 3.5, 4.0, 5.0, 2.7], n),
            "ts": rng.integers(800_000_000, 1_200_000_000, n).astype("int64") - (i == 2) * 300_000_000,
        }))
    parts[2].loc[0, "movie_id"] = None
    table = folder / "ratings"
    table.mkdir()
    for i, part in enumerate(parts):
        part["movie_id"] = part["movie_id"].astype("Int64")
        part.to_parquet(table / f"part-{i}.parquet", index=False)
    everything = pd.concat(parts, ignore_index=True)
    return str(folder), everything


def _usable(pdf: pd.DataFrame) -> pd.DataFrame:
    ok = (pdf["movie_id"].notna() & pdf["ts"].gt(0) & pdf["ts"].lt(4102444800)
          & pdf["rating"].isin([x / 2 for x in range(1, 11)]))
    return pdf[ok]


def test_stream_movie_stats_equal_batch(spark, delivered, tmp_path):
    folder, pdf = delivered
    got = stream_jobs.movie_stats_stream(spark, folder, str(tmp_path / "state"), max_files=1).toPandas()
    u = _usable(pdf)
    expected = u.groupby("movie_id").agg(
        n_rows=("rating", "size"), n_users=("user_id", "nunique"),
        avg_rating=("rating", "mean"), last_ts=("ts", "max")).reset_index()
    expected["movie_id"] = expected["movie_id"].astype("int64")
    assert_same(got[list(expected.columns)], expected)


def test_stream_latest_ratings_equal_batch_cleaning(spark, delivered, tmp_path):
    folder, pdf = delivered
    got = stream_jobs.latest_ratings_stream(spark, folder, str(tmp_path / "state"), max_files=1).toPandas()
    u = _usable(pdf).sort_values(["ts", "rating"])
    expected = u.groupby(["user_id", "movie_id"]).tail(1)[RATING_COLS]
    expected["movie_id"] = expected["movie_id"].astype("int64")
    assert_same(got[RATING_COLS], expected)


def test_stream_user_first_seen_moves_back_for_late_rows(spark, delivered, tmp_path):
    folder, pdf = delivered
    got = stream_jobs.user_first_seen_stream(spark, folder, str(tmp_path / "state"), max_files=1).toPandas()
    u = _usable(pdf)
    expected = u.groupby("user_id").agg(first_ts=("ts", "min"), n_movies=("movie_id", "nunique")).reset_index()
    assert_same(got[list(expected.columns)], expected)


def test_stream_restart_neither_loses_nor_repeats(spark, delivered, tmp_path):
    folder, pdf = delivered
    state = str(tmp_path / "state")
    stream_jobs.daily_counts_stream(spark, folder, state, max_files=1)
    again = stream_jobs.daily_counts_stream(spark, folder, state, max_files=1).toPandas()
    u = _usable(pdf).assign(day=lambda d: pd.to_datetime(d["ts"], unit="s").dt.date)
    assert again["n_rows"].sum() == len(u)
    assert len(again) == u["day"].nunique()


def test_incremental_ingest_equals_one_shot(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    once = ingest.ingest_rating_lines(spark, folder).toPandas()
    resumed = ingest.incremental_rating_ingest(spark, folder, first_run_files=2).toPandas()
    cols = list(once.columns)
    assert_same(resumed[cols], once)


def test_validation_split_is_covered_and_stratified(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    job = Job(spark, folder, "split_test")
    split = job.validation_split().toPandas()
    usable = job.usable().count()
    assert len(split) == usable
    train, held = split[split["split"] == "train"], split[split["split"] == "holdout"]
    assert set(held["user_id"]) <= set(train["user_id"])
    assert set(held["movie_id"]) <= set(train["movie_id"])
    share = (split["split"] != "train").mean()
    assert 0.08 <= share <= 0.11
    again = Job(spark, folder, "split_test_again").validation_split().toPandas()
    assert_same(again, split)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_leaderboard_equals_each_models_holdout_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    board = modelling.model_leaderboard(spark, folder).toPandas()
    assert len(board) == 6
    jobs = [modelling.predict_global_mean, modelling.predict_movie_effect, modelling.predict_user_effect,
            modelling.predict_phase_effect, modelling.predict_genre_effect, modelling.predict_age_effect]
    assert list(board["lambda"].iloc[1:]) == modelling.DEFAULT_LAMBDAS and pd.isna(board["lambda"].iloc[0])
    for row, job in zip(board.itertuples(), jobs):
        preds = job(spark, folder).toPandas()
        missing = int(preds["pred"].isna().sum())
        assert row.n_missing == missing
        if missing:
            assert pd.isna(row.rmse)
        else:
            assert row.rmse == pytest.approx(np.sqrt(((preds["rating"] - preds["pred"]) ** 2).mean()), rel=1e-9)
    assert board["rmse"].iloc[0] > board["rmse"].iloc[2]
