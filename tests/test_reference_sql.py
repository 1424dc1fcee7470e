"""Each job against the reference SQL that states what it returns, over the
sf0.01 tables and over the small tables with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duck
from starlog.plans import cleaning, features, modelling, profiling, sql

CASES = [
    (cleaning.usable_ratings, sql.USABLE_RATINGS_SQL),
    (cleaning.global_mean, sql.GLOBAL_MEAN_SQL),
    (cleaning.user_rating_summary, sql.USER_RATING_SUMMARY_SQL),
    (cleaning.movie_rating_summary, sql.MOVIE_RATING_SUMMARY_SQL),
    (cleaning.preview_rows, sql.PREVIEW_ROWS_SQL),
    (cleaning.ratings_with_catalog, sql.RATINGS_WITH_CATALOG_SQL),
    (cleaning.orphan_movie_ratings, sql.ORPHAN_MOVIE_RATINGS_SQL),
    (features.release_year, sql.RELEASE_YEAR_SQL),
    (features.release_phase, sql.RELEASE_PHASE_SQL),
    (features.genre_flags, sql.GENRE_FLAGS_SQL),
    (features.movie_first_rating, sql.MOVIE_FIRST_RATING_SQL),
    (features.user_first_rating, sql.USER_FIRST_RATING_SQL),
    (features.movie_age_buckets, sql.MOVIE_AGE_BUCKETS_SQL),
    (features.user_age_buckets, sql.USER_AGE_BUCKETS_SQL),
    (features.rating_features, sql.RATING_FEATURES_SQL),
    (features.count_by_age_bucket, sql.COUNT_BY_AGE_BUCKET_SQL),
    (features.mean_by_release_year, sql.MEAN_BY_RELEASE_YEAR_SQL),
    (features.column_ranges, sql.COLUMN_RANGES_SQL),
    (features.count_genre_combinations, sql.COUNT_GENRE_COMBINATIONS_SQL),
    (profiling.top_genres, sql.TOP_GENRES_SQL),
    (profiling.top_genres_by_mean, sql.TOP_GENRES_BY_MEAN_SQL),
    (profiling.top_genre_ratings, sql.TOP_GENRE_RATINGS_SQL),
    (modelling.validation_holdout_split, sql.VALIDATION_HOLDOUT_SPLIT_SQL),
    (modelling.tuning_holdout_split, sql.TUNING_HOLDOUT_SPLIT_SQL),
    (modelling.predict_global_mean, sql.PREDICT_GLOBAL_MEAN_SQL),
    (modelling.predict_movie_effect, sql.PREDICT_MOVIE_EFFECT_SQL),
    (modelling.predict_user_effect, sql.PREDICT_USER_EFFECT_SQL),
    (modelling.predict_phase_effect, sql.PREDICT_PHASE_EFFECT_SQL),
    (modelling.predict_genre_effect, sql.PREDICT_GENRE_EFFECT_SQL),
    (modelling.predict_age_effect, sql.PREDICT_AGE_EFFECT_SQL),
    (modelling.lambda_sweep, sql.LAMBDA_SWEEP_ONLY_SQL),
    (modelling.best_lambda, sql.BEST_LAMBDA_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, reference):
    folder = os.path.join(data_dir, scale)
    actual = job(spark, folder).toPandas()
    expected = duck(folder).execute(reference).df()
    assert_same(actual, expected)
