"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the source tables registered as
views under their own names (ratings, movie_catalog, rating_lines,
movie_lines, score_requests).  They restate the definitions in plain,
single-machine SQL (windows over whole tables, correlated lookups) and serve
as independent checks of the distributed jobs in tests.  Shared pieces are
CTE prefixes that end inside a WITH list.
"""

# usable: valid rows, one latest rating per (user, movie)
USABLE_CTE = """
WITH usable AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT user_id, movie_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND ts > 0 AND ts < 4102444800
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  ) WHERE rn = 1
)"""

USABLE_RATINGS_SQL = USABLE_CTE + """
SELECT user_id, movie_id, rating, ts FROM usable"""

GLOBAL_MEAN_SQL = USABLE_CTE + """
SELECT avg(rating) AS mu, count(*) AS n FROM usable"""

USER_RATING_SUMMARY_SQL = USABLE_CTE + """
SELECT user_id, count(*) AS n, avg(rating) AS avg_rating FROM usable GROUP BY user_id"""

MOVIE_RATING_SUMMARY_SQL = USABLE_CTE + """
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM usable GROUP BY movie_id"""

PREVIEW_ROWS_SQL = USABLE_CTE + """
SELECT user_id, movie_id, rating, ts FROM usable ORDER BY user_id, movie_id LIMIT 6"""

RATINGS_WITH_CATALOG_SQL = USABLE_CTE + """
SELECT u.user_id, u.movie_id, u.rating, u.ts, c.title, c.genres
FROM usable u LEFT JOIN movie_catalog c ON u.movie_id = c.movie_id"""

ORPHAN_MOVIE_RATINGS_SQL = USABLE_CTE + """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM usable WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog)
GROUP BY movie_id"""

MOVIE_FIRST_RATING_SQL = USABLE_CTE + """
SELECT movie_id, min(ts) AS first_ts, to_timestamp(min(ts)) AS first_rated_at, count(*) AS n_ratings
FROM usable GROUP BY movie_id"""

USER_FIRST_RATING_SQL = USABLE_CTE + """
SELECT user_id, min(ts) AS first_ts, to_timestamp(min(ts)) AS first_rated_at, count(*) AS n_ratings
FROM usable GROUP BY user_id"""

# per-movie catalogue attributes: release year and period
CATALOG_CTE = """,
cat AS (
  SELECT movie_id, title, genres,
         CASE WHEN length(title) >= 5
                   AND regexp_full_match(substring(title, length(title) - 4, 4), '[0-9]{4}')
              THEN CAST(substring(title, length(title) - 4, 4) AS INTEGER) END AS years
  FROM movie_catalog
),
cat_phase AS (
  SELECT movie_id, title, genres, years,
         CASE WHEN years <= 1950 THEN '40er or less' WHEN years <= 1960 THEN '50er'
              WHEN years <= 1970 THEN '60er' WHEN years <= 1980 THEN '70er'
              WHEN years <= 1990 THEN '80er' WHEN years <= 2000 THEN '90er'
              WHEN years <= 2004 THEN 'early 2000' WHEN years > 2004 THEN 'late 2000' END AS time_phase
  FROM cat
)"""

RELEASE_YEAR_SQL = "WITH x AS (SELECT 1)" + CATALOG_CTE + """
SELECT movie_id, title, years FROM cat"""

RELEASE_PHASE_SQL = "WITH x AS (SELECT 1)" + CATALOG_CTE + """
SELECT movie_id, years, time_phase FROM cat_phase"""

GENRE_FLAGS_SQL = """
SELECT movie_id,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Comedy') AS INTEGER) END AS gComedy,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Action') AS INTEGER) END AS gAction,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Crime') AS INTEGER) END AS gCrime,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Thriller') AS INTEGER) END AS gThriller,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Sci_Fi') AS INTEGER) END AS gSci_Fi,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Drama') AS INTEGER) END AS gDrama,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Fantasy') AS INTEGER) END AS gFantasy,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Adventure') AS INTEGER) END AS gAdventure,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'War') AS INTEGER) END AS gWar,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Children') AS INTEGER) END AS gChildren,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Romance') AS INTEGER) END AS gRomance,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Animation') AS INTEGER) END AS gAnimation,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Mystical') AS INTEGER) END AS gMystical,
  CASE WHEN genres IS NOT NULL THEN CAST(contains(genres, 'Musical') AS INTEGER) END AS gMusical
FROM movie_catalog"""

# features of every usable rating
FEATURES_CTE = USABLE_CTE + CATALOG_CTE + """,
mfirst AS (SELECT movie_id, min(ts) AS first_ts FROM usable GROUP BY movie_id),
ufirst AS (SELECT user_id, min(ts) AS first_ts FROM usable GROUP BY user_id),
feat0 AS (
  SELECT u.user_id, u.movie_id, u.rating, u.ts, c.genres, c.years, c.time_phase,
         CAST(round_even(CAST(u.ts - m.first_ts AS DOUBLE) / 86400, 0) AS BIGINT) AS movie_age_days,
         CAST(round_even(CAST(u.ts - f.first_ts AS DOUBLE) / 86400, 0) AS BIGINT) AS user_age_days
  FROM usable u
  LEFT JOIN cat_phase c ON u.movie_id = c.movie_id
  LEFT JOIN mfirst m ON u.movie_id = m.movie_id
  LEFT JOIN ufirst f ON u.user_id = f.user_id
),
feat AS (
  SELECT user_id, movie_id, rating, to_timestamp(ts) AS rated_at, genres, years, time_phase,
         movie_age_days,
         CASE WHEN movie_age_days <= 1000 THEN '1000' WHEN movie_age_days <= 2000 THEN '2000'
              WHEN movie_age_days <= 3000 THEN '3000' WHEN movie_age_days <= 4000 THEN '4000'
              WHEN movie_age_days <= 5000 THEN '5000' WHEN movie_age_days > 5000 THEN '6000' END AS days_i,
         user_age_days,
         CASE WHEN user_age_days <= 1000 THEN '1000' WHEN user_age_days <= 2000 THEN '2000'
              WHEN user_age_days <= 3000 THEN '3000' WHEN user_age_days <= 4000 THEN '4000'
              WHEN user_age_days > 4000 THEN '5000' END AS days_u
  FROM feat0
)"""

RATING_FEATURES_SQL = FEATURES_CTE + """
SELECT * FROM feat"""

MOVIE_AGE_BUCKETS_SQL = FEATURES_CTE + """
SELECT user_id, movie_id, movie_age_days AS age_days, days_i FROM feat"""

USER_AGE_BUCKETS_SQL = FEATURES_CTE + """
SELECT user_id, movie_id, user_age_days AS age_days, days_u FROM feat"""

COUNT_BY_AGE_BUCKET_SQL = FEATURES_CTE + """
SELECT 'days_i' AS dimension, days_i AS bucket, count(*) AS n,
       count(*) / (SELECT count(*) FROM feat) AS share
FROM feat GROUP BY days_i
UNION ALL
SELECT 'days_u', days_u, count(*), count(*) / (SELECT count(*) FROM feat) FROM feat GROUP BY days_u"""

MEAN_BY_RELEASE_YEAR_SQL = FEATURES_CTE + """
SELECT years, count(*) AS n, avg(rating) AS avg_rating FROM feat GROUP BY years"""

COLUMN_RANGES_SQL = FEATURES_CTE + """
SELECT 'years' AS column_name, CAST(min(years) AS BIGINT) AS min_value, CAST(max(years) AS BIGINT) AS max_value FROM feat
UNION ALL SELECT 'movie_age_days', min(movie_age_days), max(movie_age_days) FROM feat
UNION ALL SELECT 'user_age_days', min(user_age_days), max(user_age_days) FROM feat"""

COUNT_GENRE_COMBINATIONS_SQL = FEATURES_CTE + """
SELECT count(*) AS n_genres FROM (SELECT DISTINCT genres FROM feat)"""

TOP_GENRES_CTE = FEATURES_CTE + """,
top AS (
  SELECT genres, n, avRating, CAST(row_number() OVER (ORDER BY n DESC, genres ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT genres, count(*) AS n, avg(rating) AS avRating FROM feat GROUP BY genres)
  QUALIFY rank <= 10
)"""

TOP_GENRES_SQL = TOP_GENRES_CTE + """
SELECT genres, n, avRating, rank FROM top"""

TOP_GENRES_BY_MEAN_SQL = TOP_GENRES_CTE + """
SELECT genres, avRating,
       CAST(row_number() OVER (ORDER BY avRating ASC, genres ASC NULLS LAST) AS INTEGER) AS mean_rank
FROM top"""

TOP_GENRE_RATINGS_SQL = TOP_GENRES_CTE + """
SELECT f.user_id, f.movie_id, f.rating, f.genres
FROM feat f JOIN top t ON f.genres IS NOT DISTINCT FROM t.genres"""

# the 90/10 validation split
SPLIT_CTE = USABLE_CTE + """,
cutvals AS (
  SELECT DISTINCT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS c FROM usable
),
strat AS (
  SELECT u.*, 1 + (SELECT count(*) FROM cutvals
                   WHERE c > (SELECT min(c) FROM cutvals) AND c < u.rating) AS stratum
  FROM usable u
),
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY stratum
                               ORDER BY md5('1:' || user_id || ':' || movie_id), user_id, movie_id)
            <= ceil(count(*) OVER (PARTITION BY stratum) * 0.1) AS hold
  FROM strat
),
vtrain AS (SELECT * FROM flagged WHERE NOT hold),
vsplit AS (
  SELECT user_id, movie_id, rating, ts,
         CASE WHEN NOT hold THEN 'train'
              WHEN user_id IN (SELECT user_id FROM vtrain)
               AND movie_id IN (SELECT movie_id FROM vtrain) THEN 'holdout'
              ELSE 'returned' END AS split
  FROM flagged
)"""

VALIDATION_HOLDOUT_SPLIT_SQL = SPLIT_CTE + """
SELECT user_id, movie_id, rating, ts, split FROM vsplit"""

# dev and holdout rows with model features, ages from the dev rows' first ts
VALIDATION_MODEL_CTE = SPLIT_CTE + CATALOG_CTE + """,
dev AS (SELECT * FROM vsplit WHERE split <> 'holdout'),
dev_first AS (SELECT movie_id, min(ts) AS first_ts FROM dev GROUP BY movie_id),
vrows AS (
  SELECT s.user_id, s.movie_id, s.rating, s.split, c.genres, c.time_phase,
         CASE WHEN a <= 1000 THEN '1000' WHEN a <= 2000 THEN '2000' WHEN a <= 3000 THEN '3000'
              WHEN a <= 4000 THEN '4000' WHEN a <= 5000 THEN '5000' WHEN a > 5000 THEN '6000' END AS days_i
  FROM (SELECT s.*, CAST(round_even(CAST(s.ts - d.first_ts AS DOUBLE) / 86400, 0) AS BIGINT) AS a
        FROM vsplit s LEFT JOIN dev_first d ON s.movie_id = d.movie_id) s
  LEFT JOIN cat_phase c ON s.movie_id = c.movie_id
),
fit AS (SELECT * FROM vrows WHERE split <> 'holdout'),
score AS (SELECT * FROM vrows WHERE split = 'holdout'),
mu AS (SELECT avg(rating) AS mu FROM fit)"""

PREDICT_GLOBAL_MEAN_SQL = VALIDATION_MODEL_CTE + """
SELECT user_id, movie_id, rating, mu AS pred FROM score, mu"""

PREDICT_MOVIE_EFFECT_SQL = VALIDATION_MODEL_CTE + """,
b1 AS (SELECT movie_id, sum(rating - mu) / (count(*) + 2.25) AS b1 FROM fit, mu GROUP BY movie_id)
SELECT s.user_id, s.movie_id, s.rating, mu + b1.b1 AS pred
FROM score s CROSS JOIN mu LEFT JOIN b1 ON s.movie_id = b1.movie_id"""

# movie then user effect at a penalty of 4.75 (the 'lam' CTE)
USER_EFFECT_CTE = """,
lam AS (SELECT 4.75 AS lam),
e1 AS (SELECT movie_id, sum(rating - mu) / (count(*) + lam) AS b1 FROM fit, mu, lam GROUP BY movie_id, lam),
r1 AS (SELECT f.*, e1.b1 FROM fit f JOIN e1 ON f.movie_id = e1.movie_id),
e2 AS (SELECT user_id, sum(rating - mu - b1) / (count(*) + lam) AS b2 FROM r1, mu, lam GROUP BY user_id, lam)"""

PHASE_EFFECT_CTE = USER_EFFECT_CTE + """,
r2 AS (SELECT r1.*, e2.b2 FROM r1 JOIN e2 ON r1.user_id = e2.user_id),
e3 AS (SELECT time_phase, sum(rating - mu - b1 - b2) / (count(*) + lam) AS b3
       FROM r2, mu, lam GROUP BY time_phase, lam)"""

GENRE_EFFECT_CTE = PHASE_EFFECT_CTE + """,
r3 AS (SELECT r2.*, e3.b3 FROM r2 JOIN e3 ON r2.time_phase IS NOT DISTINCT FROM e3.time_phase),
e4 AS (SELECT genres, sum(rating - mu - b1 - b2 - b3) / (count(*) + lam) AS b4
       FROM r3, mu, lam GROUP BY genres, lam)"""

AGE_EFFECT_CTE = GENRE_EFFECT_CTE + """,
r4 AS (SELECT r3.*, e4.b4 FROM r3 JOIN e4 ON r3.genres IS NOT DISTINCT FROM e4.genres),
e5 AS (SELECT days_i, sum(rating - mu - b1 - b2 - b3 - b4) / (count(*) + lam) AS b5
       FROM r4, mu, lam GROUP BY days_i, lam)"""

SCORE_JOINS = """
FROM score s CROSS JOIN mu
LEFT JOIN e1 ON s.movie_id = e1.movie_id
LEFT JOIN e2 ON s.user_id = e2.user_id"""

PREDICT_USER_EFFECT_SQL = VALIDATION_MODEL_CTE + USER_EFFECT_CTE + """
SELECT s.user_id, s.movie_id, s.rating, mu + b1 + b2 AS pred""" + SCORE_JOINS

PREDICT_PHASE_EFFECT_SQL = VALIDATION_MODEL_CTE + PHASE_EFFECT_CTE + """
SELECT s.user_id, s.movie_id, s.rating, mu + b1 + b2 + b3 AS pred""" + SCORE_JOINS + """
LEFT JOIN e3 ON s.time_phase IS NOT DISTINCT FROM e3.time_phase"""

PREDICT_GENRE_EFFECT_SQL = VALIDATION_MODEL_CTE + GENRE_EFFECT_CTE + """
SELECT s.user_id, s.movie_id, s.rating, mu + b1 + b2 + b3 + b4 AS pred""" + SCORE_JOINS + """
LEFT JOIN e3 ON s.time_phase IS NOT DISTINCT FROM e3.time_phase
LEFT JOIN e4 ON s.genres IS NOT DISTINCT FROM e4.genres"""

PREDICT_AGE_EFFECT_SQL = VALIDATION_MODEL_CTE + AGE_EFFECT_CTE.replace("4.75 AS lam", "5.0 AS lam") + """
SELECT s.user_id, s.movie_id, s.rating, mu + b1 + b2 + b3 + b4 + b5 AS pred""" + SCORE_JOINS + """
LEFT JOIN e3 ON s.time_phase IS NOT DISTINCT FROM e3.time_phase
LEFT JOIN e4 ON s.genres IS NOT DISTINCT FROM e4.genres
LEFT JOIN e5 ON s.days_i IS NOT DISTINCT FROM e5.days_i"""

# the 80/20 tuning split of the dev rows, covering users, movies and genres
TUNING_SPLIT_CTE = SPLIT_CTE + """,
tdev AS (
  SELECT v.user_id, v.movie_id, v.rating, v.ts, c.genres
  FROM vsplit v LEFT JOIN movie_catalog c ON v.movie_id = c.movie_id
  WHERE v.split <> 'holdout'
),
tcutvals AS (
  SELECT DISTINCT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS c FROM tdev
),
tstrat AS (
  SELECT d.*, 1 + (SELECT count(*) FROM tcutvals
                   WHERE c > (SELECT min(c) FROM tcutvals) AND c < d.rating) AS stratum
  FROM tdev d
),
tflagged AS (
  SELECT *, row_number() OVER (PARTITION BY stratum
                               ORDER BY md5('1234:' || user_id || ':' || movie_id), user_id, movie_id)
            <= ceil(count(*) OVER (PARTITION BY stratum) * 0.2) AS hold
  FROM tstrat
),
ttrain AS (SELECT * FROM tflagged WHERE NOT hold),
tsplit AS (
  SELECT f.user_id, f.movie_id, f.rating, f.ts, f.genres,
         CASE WHEN NOT f.hold THEN 'train'
              WHEN f.user_id IN (SELECT user_id FROM ttrain)
               AND f.movie_id IN (SELECT movie_id FROM ttrain)
               AND EXISTS (SELECT 1 FROM ttrain t WHERE t.genres IS NOT DISTINCT FROM f.genres) THEN 'holdout'
              ELSE 'returned' END AS split
  FROM tflagged f
)"""

TUNING_HOLDOUT_SPLIT_SQL = TUNING_SPLIT_CTE + """
SELECT user_id, movie_id, rating, ts, genres, split FROM tsplit"""

# all five models at 41 penalties on the tuning split; ages from the tuning rows' first ts
LAMBDA_SWEEP_SQL = TUNING_SPLIT_CTE + CATALOG_CTE + """,
tfirst AS (SELECT movie_id, min(ts) AS first_ts FROM tsplit GROUP BY movie_id),
trows AS (
  SELECT s.user_id, s.movie_id, s.rating, s.split, c.genres, c.time_phase,
         CASE WHEN a <= 1000 THEN '1000' WHEN a <= 2000 THEN '2000' WHEN a <= 3000 THEN '3000'
              WHEN a <= 4000 THEN '4000' WHEN a <= 5000 THEN '5000' WHEN a > 5000 THEN '6000' END AS days_i
  FROM (SELECT s.*, CAST(round_even(CAST(s.ts - t.first_ts AS DOUBLE) / 86400, 0) AS BIGINT) AS a
        FROM tsplit s LEFT JOIN tfirst t ON s.movie_id = t.movie_id) s
  LEFT JOIN cat_phase c ON s.movie_id = c.movie_id
),
lams AS (SELECT i * 0.25 AS lam FROM range(0, 41) t(i)),
fit AS (SELECT * FROM trows WHERE split = 'train'),
score AS (SELECT * FROM trows WHERE split = 'holdout'),
mu AS (SELECT avg(rating) AS mu FROM fit),
e1 AS (SELECT lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b1
       FROM fit, mu, lams GROUP BY lam, movie_id),
r1 AS (SELECT f.*, e1.lam, e1.b1 FROM fit f JOIN e1 ON f.movie_id = e1.movie_id),
e2 AS (SELECT lam, user_id, sum(rating - mu - b1) / (count(*) + lam) AS b2 FROM r1, mu GROUP BY lam, user_id),
r2 AS (SELECT r1.*, e2.b2 FROM r1 JOIN e2 ON r1.user_id = e2.user_id AND r1.lam = e2.lam),
e3 AS (SELECT lam, time_phase, sum(rating - mu - b1 - b2) / (count(*) + lam) AS b3
       FROM r2, mu GROUP BY lam, time_phase),
r3 AS (SELECT r2.*, e3.b3 FROM r2 JOIN e3 ON r2.time_phase IS NOT DISTINCT FROM e3.time_phase AND r2.lam = e3.lam),
e4 AS (SELECT lam, genres, sum(rating - mu - b1 - b2 - b3) / (count(*) + lam) AS b4
       FROM r3, mu GROUP BY lam, genres),
r4 AS (SELECT r3.*, e4.b4 FROM r3 JOIN e4 ON r3.genres IS NOT DISTINCT FROM e4.genres AND r3.lam = e4.lam),
e5 AS (SELECT lam, days_i, sum(rating - mu - b1 - b2 - b3 - b4) / (count(*) + lam) AS b5
       FROM r4, mu GROUP BY lam, days_i),
preds AS (
  SELECT s.rating, l.lam, mu + e1.b1 AS p1, mu + e1.b1 + e2.b2 AS p2, mu + e1.b1 + e2.b2 + e3.b3 AS p3,
         mu + e1.b1 + e2.b2 + e3.b3 + e4.b4 AS p4, mu + e1.b1 + e2.b2 + e3.b3 + e4.b4 + e5.b5 AS p5
  FROM score s CROSS JOIN lams l CROSS JOIN mu
  LEFT JOIN e1 ON s.movie_id = e1.movie_id AND e1.lam = l.lam
  LEFT JOIN e2 ON s.user_id = e2.user_id AND e2.lam = l.lam
  LEFT JOIN e3 ON s.time_phase IS NOT DISTINCT FROM e3.time_phase AND e3.lam = l.lam
  LEFT JOIN e4 ON s.genres IS NOT DISTINCT FROM e4.genres AND e4.lam = l.lam
  LEFT JOIN e5 ON s.days_i IS NOT DISTINCT FROM e5.days_i AND e5.lam = l.lam
),
long AS (
  SELECT 'M1' AS model, lam, rating, p1 AS p FROM preds UNION ALL
  SELECT 'M2', lam, rating, p2 FROM preds UNION ALL
  SELECT 'M3', lam, rating, p3 FROM preds UNION ALL
  SELECT 'M4', lam, rating, p4 FROM preds UNION ALL
  SELECT 'M5', lam, rating, p5 FROM preds
),
sweep AS (
  SELECT model, CAST(lam AS DOUBLE) AS "lambda",
         CASE WHEN count(*) FILTER (WHERE p IS NULL) = 0 THEN sqrt(avg((rating - p) ^ 2)) END AS rmse,
         count(*) FILTER (WHERE p IS NULL) AS n_missing
  FROM long GROUP BY model, lam
)"""

LAMBDA_SWEEP_ONLY_SQL = LAMBDA_SWEEP_SQL + """
SELECT model, "lambda", rmse, n_missing FROM sweep"""

BEST_LAMBDA_SQL = LAMBDA_SWEEP_SQL + """
SELECT model, CASE WHEN rmse IS NOT NULL THEN "lambda" END AS "lambda", rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY rmse ASC NULLS LAST, "lambda" ASC) AS rn FROM sweep
) WHERE rn = 1"""
