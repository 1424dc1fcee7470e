"""Jobs write no table with a row per rating that only sums are taken of."""

from __future__ import annotations

import pytest

from starlog.plans import features, modelling, profiling, scoring
from starlog.session import Workspace


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up ratings of 20 users for 6 movies, and one request."""
    rows = [(u, m, float((u * 7 + m * 3) % 5 + 1), 10**9 + 86400 * (u * 40 + m)) for u in range(20) for m in range(6)]
    spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint").write.parquet(str(tmp_path / "ratings.parquet"))
    spark.createDataFrame([(m, f"A (199{m})", "Drama") for m in range(6)], "movie_id bigint, title string, genres string").write.parquet(
        str(tmp_path / "movie_catalog.parquet"))
    spark.sql("SELECT 1L request_id, 1L user_id, 2L movie_id, timestamp '2001-12-01' requested_at").write.parquet(str(tmp_path / "score_requests.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [features.count_by_age_bucket, profiling.profile_report, modelling.predict_user_effect,
                                 modelling.predict_age_effect, modelling.additive_effects, scoring.score_requests_additive])
def test_features_of_ratings_are_not_written(spark, folder, monkeypatch, job):
    written, save = [], Workspace.save
    monkeypatch.setattr(Workspace, "save", lambda self, df, name, *more: written.append(name) or save(self, df, name, *more))
    assert job(spark, folder).count()
    assert "usable_ratings" in written
    assert not {"rating_features", "validation_fit_rows", "fit_rows"} & set(written)
