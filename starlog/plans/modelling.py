"""Additive-model jobs: holdout predictions, the leaderboard, penalty sweeps,
k-fold penalty selection and the published effect tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.functions.hashing import hash_fold
from starlog.operators.effects import (
    EFFECT_ORDER, ID_KEYS, MODEL_LABELS, AdditiveModel, global_mean, lambda_grid, sweep_errors,
)
from starlog.operators.features import first_rating, model_features
from starlog.operators.metrics import rmse
from starlog.plans.common import Job

# Penalties of the five models when they are not tuned (movie; + user; + phase; + genres; + age).
DEFAULT_LAMBDAS = [2.25, 4.75, 4.75, 4.75, 5.0]

PRED_COLUMNS = ["user_id", "movie_id", "rating", "pred"]


def holdout_predictions(job: Job, n_effects: int, lam: float) -> DataFrame:
    """Holdout rows with ``pred`` from the first ``n_effects`` effects fitted on dev rows."""
    if n_effects == 0:
        mu = global_mean(job.dev())
        return job.holdout().select("user_id", "movie_id", "rating", F.lit(mu).cast("double").alias("pred"))
    keys = EFFECT_ORDER[:n_effects]
    model = AdditiveModel(keys, lam).fit(job.dev(), saver=job.ws, name=f"m{n_effects}", describe=job.described)
    score = job.holdout() if ID_KEYS.issuperset(keys) else job.described(job.holdout())
    return model.transform(score).select(*PRED_COLUMNS)


def predict_global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every validation rating by the mean development rating."""
    return holdout_predictions(Job(spark, folder, "predict_global_mean"), 0, 0.0)


def predict_movie_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Movie effect (lambda 2.25) fitted on development rows, scored on the holdout."""
    return holdout_predictions(Job(spark, folder, "predict_movie_effect"), 1, DEFAULT_LAMBDAS[0])


def predict_user_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Movie and user effects (lambda 4.75)."""
    return holdout_predictions(Job(spark, folder, "predict_user_effect"), 2, DEFAULT_LAMBDAS[1])


def predict_phase_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Movie, user and release-phase effects (lambda 4.75)."""
    return holdout_predictions(Job(spark, folder, "predict_phase_effect"), 3, DEFAULT_LAMBDAS[2])


def predict_genre_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Movie, user, phase and genre-combination effects (lambda 4.75)."""
    return holdout_predictions(Job(spark, folder, "predict_genre_effect"), 4, DEFAULT_LAMBDAS[3])


def predict_age_effect(spark: SparkSession, folder: str) -> DataFrame:
    """All five effects, the last being the movie-age bucket (lambda 5)."""
    return holdout_predictions(Job(spark, folder, "predict_age_effect"), 5, DEFAULT_LAMBDAS[4])


def leaderboard(job: Job, lambdas: list[float | None], fit: DataFrame | None = None, name: str = "leaderboard") -> DataFrame:
    """model, lambda, rmse, n_missing for the mean and the five additive models.

    ``lambdas`` holds None for the mean, then the penalty of M1..M5 (None
    fits without a penalty).  Model k is the first k effects of the fixed
    effect order, so one array-valued fit over the distinct penalties scores
    every model: one aggregate per effect instead of one fit per model.
    ``fit`` replaces the development rows as what the models learn from.
    """
    dev, score = job.validation_model_rows()
    fit = dev if fit is None else fit
    used = [0.0 if lam is None else float(lam) for lam in lambdas[1:]]
    errors = sweep_errors(fit, score, EFFECT_ORDER, sorted(set(used)), saver=job.ws, name=name)
    picks = job.spark.createDataFrame(
        [(k, used[k - 1], MODEL_LABELS[k], lambdas[k], k) for k in range(1, 6)],
        "k int, _lam double, model string, lambda double, _order int",
    )
    additive = errors.join(picks, (errors["k"] == picks["k"]) & (errors["lambda"] == picks["_lam"])).select(
        "model", picks["lambda"],
        F.when(F.col("n_missing") == 0, F.sqrt(F.try_divide(F.col("sse"), F.col("n_scored")))).alias("rmse"),
        F.col("n_missing").cast("long"), "_order",
    )
    mean = rmse(score.select("rating", F.lit(global_mean(fit)).cast("double").alias("pred"))).select(
        F.lit(MODEL_LABELS[0]).alias("model"), F.lit(lambdas[0]).cast("double").alias("lambda"),
        "rmse", "n_missing", F.lit(0).alias("_order"),
    )
    out = mean.unionByName(additive)
    return job.ws.save(out, name).orderBy("_order").drop("_order")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of the mean and the five additive models at their default penalties."""
    job = Job(spark, folder, "model_leaderboard")
    return leaderboard(job, [None] + DEFAULT_LAMBDAS)


def sweep_table(job: Job, lambdas: list[float] | None = None) -> DataFrame:
    """model ('M1'..'M5'), lambda, rmse, n_missing on the tuning split."""
    grid = lambdas or lambda_grid()
    fit, score = job.tuning_model_rows()
    errors = sweep_errors(fit, score, EFFECT_ORDER, grid, saver=job.ws, name="sweep")
    out = errors.select(
        F.concat(F.lit("M"), F.col("k").cast("string")).alias("model"),
        F.col("lambda"),
        F.when(F.col("n_missing") == 0, F.sqrt(F.try_divide(F.col("sse"), F.col("n_scored")))).alias("rmse"),
        F.col("n_missing").cast("long"),
    )
    return job.ws.save(out, "lambda_sweep")


def lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Tuning-holdout error of models M1..M5 at 41 penalties from 0 to 10."""
    return sweep_table(Job(spark, folder, "lambda_sweep"))


def pick_best(curve: DataFrame, group: str = "model", value: str = "rmse", param: str = "lambda") -> DataFrame:
    """Per group, the parameter with the least non-NULL value, the smaller parameter on ties.

    Groups whose values are all NULL keep one row with NULL parameter and value.
    """
    order = Window.partitionBy(group).orderBy(F.col(value).asc_nulls_last(), F.col(param).asc())
    ranked = curve.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1)
    return ranked.select(
        group,
        F.when(F.col(value).isNotNull(), F.col(param)).alias(param),
        F.col(value),
    )


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Per additive model, the penalty with the least tuning-holdout error."""
    job = Job(spark, folder, "best_lambda")
    return pick_best(sweep_table(job))


def additive_effects(spark: SparkSession, folder: str) -> DataFrame:
    """The full five-effect model (lambda 5) fitted on development rows, as one table."""
    job = Job(spark, folder, "additive_effects")
    model = AdditiveModel(EFFECT_ORDER, DEFAULT_LAMBDAS[4]).fit(job.dev(), saver=job.ws, name="full", describe=job.described)
    return job.ws.save(model.effect_table(), "additive_effects")


def leaderboard_by_refit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard with models fitted on all development rows, and without the tuning holdout.

    Shows what the ratings that a tuning split sets aside are worth if they
    are left out of the final fit, too.
    """
    job = Job(spark, folder, "leaderboard_by_refit_rows")
    dev, _ = job.validation_model_rows()
    # the split holds the development rows themselves, so they only need the facts about their movies again
    kept = job.tuning_split().where("split != 'holdout'").select("user_id", "movie_id", "rating", "ts")
    kept = model_features(kept, job.catalog(), first_rating(job.dev(), "movie_id"), job.ws, "refit_movies")
    fits = {"dev": dev, "train_returned": job.ws.save(kept, "train_returned")}
    boards = [leaderboard(job, [None] + DEFAULT_LAMBDAS, fit, f"leaderboard_{name}").select(
        F.lit(name).alias("refit_on"), "model", F.lit(fit.count()).cast("long").alias("n_fit"), "rmse", "n_missing")
        for name, fit in fits.items()]
    return job.ws.save(boards[0].unionByName(boards[1]), "by_refit_rows")


def fold_errors(job: Job, n_folds: int = 5) -> DataFrame:
    """fold, lambda, n_scored, n_missing, rmse of the movie-and-user model, fitted on the other folds' development rows.

    Each fold's fit covers all 41 penalties in one pass per effect; the
    error counts the rows that have a prediction.
    """
    dev = job.dev().withColumn("_fold", hash_fold("cv", n_folds, F.col("user_id"), F.col("movie_id")))
    dev = job.ws.save(dev, "dev_folds")
    folds = []
    for f in range(n_folds):
        fit, score = dev.filter(F.col("_fold") != f), dev.filter(F.col("_fold") == f)
        errors = sweep_errors(fit, score, ["movie_id", "user_id"], lambda_grid(), saver=job.ws, name=f"fold{f}")
        folds.append(job.ws.save(errors.where("k = 2").select(
            F.lit(f).alias("fold"), "lambda", "n_scored", "n_missing",
            F.sqrt(F.try_divide("sse", F.when(F.col("n_scored") > 0, F.col("n_scored")))).alias("rmse")), f"fold{f}_errors"))
    return reduce(DataFrame.unionByName, folds)


def lambda_sweep_kfold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The error of every fold at every penalty, to chart how far the folds agree."""
    return fold_errors(Job(spark, folder, "lambda_sweep_kfold_curve"))


def kfold_lambda_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated penalty of the movie-and-user model on development rows."""
    job = Job(spark, folder, "kfold_lambda_selection")
    cv = fold_errors(job).groupBy("lambda").agg(F.avg("rmse").alias("cv_rmse"))
    order = Window.orderBy(F.col("cv_rmse").asc_nulls_last(), F.col("lambda").asc())
    # 41 rows: a global window over the tiny curve is fine
    out = cv.withColumn("chosen", F.row_number().over(order) == 1)
    return job.ws.save(out.select("lambda", "cv_rmse", "chosen"), "kfold_lambda_selection")


def joint_bias_model(spark: SparkSession, folder: str, lam: float = 4.75) -> DataFrame:
    """Movie and user effects minimizing the penalized squared error jointly on development rows."""
    from starlog.operators.joint import fit_joint_biases
    job = Job(spark, folder, "joint_bias_model")
    _, movies, users, _ = fit_joint_biases(job.dev(), lam, job.ws)
    out = movies.select(F.lit("movie_id").alias("effect"), "id", "b").unionByName(
        users.select(F.lit("user_id").alias("effect"), "id", "b"))
    return job.ws.save(out, "joint_biases")


def validation_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ratings labelled 'train', 'holdout' or 'returned'; writes the dev and validation tables."""
    job = Job(spark, folder, "validation_holdout_split")
    split = job.validation_split()
    job.ws.save(job.dev(), "dev")
    job.ws.save(job.holdout(), "validation")
    return split


def tuning_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Development rows with genres labelled by the 80/20 tuning split."""
    job = Job(spark, folder, "tuning_holdout_split")
    return job.tuning_split().select("user_id", "movie_id", "rating", "ts", "genres", "split")
