"""Regularized additive effects: a mean plus one shrunken effect per key.

    mu      = mean(rating) over the fit rows
    b_j(v)  = sum(rating - mu - b_1 - ... - b_{j-1}) over fit rows with key_j = v
              ------------------------------------------------------------------
                              count(rows with key_j = v) + lambda
    pred    = mu + b_1(key_1) + ... + b_m(key_m)

Effects are fitted in one sequential pass, in key order; NULL key values form
their own group (joins use null-safe equality); a prediction is NULL when any
of its key values is absent from the fit rows, unless ``unseen='zero'``.

Every fit is one grouped aggregate per effect (combined map-side, so a very
popular movie never gathers in one task) and a join of the fit rows to the
effects fitted so far.  Each effect table is written to the run's workspace
before the next step, which keeps plans linear and lets the optimizer see
the real table sizes: effect tables of fixed small keys (release phase, age
bucket) are broadcast, while genre, user and movie tables, which grow with
the data, are left to AQE to broadcast or shuffle by their measured size.

After movies and users, the remaining keys take few values together.  What the
rows leave over is then summed once for each combination of them, and the
remaining effects are fitted on these sums; no residuals of rows are stored.

The same code fits many penalties at once: with a list of L lambdas each
row carries its residuals as one array of L values, every effect table holds
an array ``b`` of L effects, and residual updates are one ``zip_with``.
Sums per key and penalty are L sums in one map-side combined aggregate.
``sweep_errors`` needs errors only, for far more penalties, and gets them
without such arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECT_ORDER = ["movie_id", "user_id", "time_phase", "genres", "days_i"]

MODEL_LABELS = [
    "Average",
    "Movie effect and reg",
    "Movie effect, user effect and reg",
    "Movie effect, user effect, time phase effect and reg",
    "Movie effect, user effect, time phase effect, genre effect and reg",
    "Movie effect, user effect, time phase effect, genre effect, age effect and reg",
]

# Keys with a fixed, tiny value set (8 release periods, 6 age buckets): their
# effect tables are always broadcast.  Genre strings grow with the catalogue,
# so their table is left to Spark's size-checked broadcast (the saved table's
# file size and AQE runtime statistics), with a shuffle join beyond it.
SMALL_KEYS = {"time_phase", "days_i"}
# Keys with so many values that rows are not summed over their combinations.
ID_KEYS = {"movie_id", "user_id"}

# Ratings of the users that a sweep looks at together, on average.
CROWD_ROWS = 500_000
# Of a group of rows: fitted rows, scored rows, those with a known movie, and with a known user too; then what movie and
# user leave over of the fitted rows, squared errors of the movie's effect, and sum and squares of what both leave over.
SUMS = {"n_fit": "long", "n_score": "long", "n_one": "long", "n_two": "long",
        "s_fit": "double", "e_one": "double", "s_two": "double", "e_two": "double"}


def lambda_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Evenly spaced penalties, computed from integers so every value is exact."""
    n = int(round((stop - start) / step))
    return [start + i * step for i in range(n + 1)]


def global_mean(rows: DataFrame, label: str = "rating") -> float | None:
    """Mean of the label over the rows, as a Python number."""
    row = rows.agg(F.avg(label).alias("mu")).first()
    return None if row is None else row["mu"]


def _attach(rows: DataFrame, effect: DataFrame, key: str, alias: str) -> DataFrame:
    """Left-join an effect table's ``b`` array to rows on ``key`` (null-safe) as ``alias``."""
    eff = effect.select(F.col("key").alias("_key"), F.col("b").alias(alias))
    if key in SMALL_KEYS:
        eff = F.broadcast(eff)
    return rows.join(eff, rows[key].eqNullSafe(eff["_key"]), "left").drop("_key")


class _DefaultSaver:
    def __init__(self, spark):
        from starlog.session import Workspace
        self.ws = Workspace(spark, name="effects")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return self.ws.save(df, name)


def shrunken_sums(rows: DataFrame, key: str, lambdas: list[float]) -> DataFrame:
    """key, n, b: per key value, b[l] = sum(_r[l]) / (n + lambdas[l]), with n the sum of ``_n``.

    One grouped aggregate with a count and one sum per penalty, read straight
    from the residual array: partial sums are combined map-side, so the
    shuffle carries one row per key and task whatever the number of rows.
    """
    agg = rows.groupBy(F.col(key).alias("key")).agg(
        F.sum("_n").alias("n"),
        *[F.sum(F.col("_r")[l]).alias(f"_s{l}") for l in range(len(lambdas))],
    )
    return agg.select(
        "key", F.col("n").cast("long").alias("n"),
        F.array(*[F.col(f"_s{l}") / (F.col("n") + F.lit(float(lam))) for l, lam in enumerate(lambdas)]).alias("b"),
    )


def fit_effects(rows: DataFrame, keys: list[str], lambdas: list[float], mu: float | None,
                label: str = "rating", saver=None, name: str = "effect",
                describe: Callable[[DataFrame], DataFrame] | None = None) -> list[DataFrame]:
    """Fit the sequential effects for every penalty in ``lambdas``.

    Returns one table per key with columns key, n, b (array of L effects);
    without rows, and so without a mean, the tables are empty.  ``describe``
    adds the keys other than movies and users to rows that lack them; it is
    called when the effects of movies and users are known, so that their
    steps need not carry these keys along.
    """
    saver = saver or _DefaultSaver(rows.sparkSession)
    n_l = len(lambdas)
    current = rows.select(
        *(rows.columns if describe else sorted(set(keys) | {label})),
        F.array_repeat((F.col(label) - F.lit(mu or 0.0)).cast("double"), n_l).alias("_r"), F.lit(1).cast("long").alias("_n"),
    )
    effects: list[DataFrame] = []
    summed = False
    for j, key in enumerate(keys):
        if j > 0:
            current = _attach(current, effects[j - 1], keys[j - 1], "_bprev")
            current = current.withColumn("_r", F.zip_with("_r", "_bprev", lambda r, b: r - F.col("_n") * b)).drop("_bprev")
        if not summed and not ID_KEYS & set(keys[j:]):
            current = describe(current) if describe else current
            sums = current.groupBy(*keys[j:]).agg(F.sum("_n").alias("_n"), *[F.sum(F.col("_r")[l]).alias(f"_s{l}") for l in range(n_l)])
            current = saver.save(sums.select(*keys[j:], "_n", F.array(*[f"_s{l}" for l in range(n_l)]).alias("_r")), f"{name}_{j}_sums")
            summed = True
        effects.append(saver.save(shrunken_sums(current, key, lambdas), f"{name}_{j}_{key}"))
    return effects


def attach_effects(rows: DataFrame, keys: list[str], effects: list[DataFrame]) -> DataFrame:
    """Rows with array columns _b0.._b{m-1}, NULL when the key value was not fitted."""
    out = rows
    for j, (key, eff) in enumerate(zip(keys, effects)):
        out = _attach(out, eff, key, f"_b{j}")
    return out


class AdditiveModel:
    """Estimator for the sequential regularized additive model at one penalty."""

    def __init__(self, keys: list[str] | None = None, lam: float = 5.0, label: str = "rating"):
        self.keys = list(keys if keys is not None else EFFECT_ORDER)
        self.lam = float(lam)
        self.label = label

    def fit(self, rows: DataFrame, saver=None, name: str = "effect",
            describe: Callable[[DataFrame], DataFrame] | None = None) -> "FittedAdditive":
        mu, n = rows.agg(F.avg(self.label), F.count(F.lit(1))).first()
        n = n if mu is not None else 0
        effects = fit_effects(rows, self.keys, [self.lam], mu, self.label, saver, name, describe)
        return FittedAdditive(self.keys, self.lam, mu, n, effects)


class FittedAdditive:
    """A fitted additive model: the mean and one effect table per key."""

    def __init__(self, keys: list[str], lam: float, mu: float, n: int, effects: list[DataFrame]):
        self.keys, self.lam, self.mu, self.n, self.effects = keys, lam, mu, n, effects

    def transform(self, rows: DataFrame, pred_col: str = "pred", unseen: str = "null") -> DataFrame:
        """Add ``pred_col``; NULL when a key value was not fitted (or 0 with unseen='zero')."""
        joined = attach_effects(rows, self.keys, self.effects)
        pred = F.lit(self.mu).cast("double")
        for j in range(len(self.keys)):
            b = F.col(f"_b{j}")[0]
            pred = pred + (F.coalesce(b, F.lit(0.0)) if unseen == "zero" else b)
        helper = [f"_b{j}" for j in range(len(self.keys))]
        return joined.withColumn(pred_col, pred).drop(*helper)

    def effect_table(self) -> DataFrame:
        """effect, key_value (text; NULL for the NULL group), b, n; first the 'mu' row."""
        spark = self.effects[0].sparkSession
        parts = []
        for key, eff in zip(self.keys, self.effects):
            parts.append(eff.select(
                F.lit(key).alias("effect"), F.col("key").cast("string").alias("key_value"),
                F.col("b")[0].alias("b"), F.col("n").cast("long").alias("n"),
            ))
        head = spark.createDataFrame([("mu", None, self.mu, self.n)], "effect string, key_value string, b double, n bigint")
        out = head
        for p in parts:
            out = out.unionByName(p)
        return out


def numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, int]:
    """Each row's value as a number from 0, NULL being a value of its own, and how many values there are."""
    coded = column.combine_chunks().dictionary_encode("encode")
    return coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)


def grouped(rows: pa.Table, keys: list[str]) -> tuple[np.ndarray, pa.Table]:
    """Each row's group of equal ``keys`` as a number from 0, and the keys of each group."""
    group = np.zeros(rows.num_rows, np.int64)
    for key in keys:
        number, values = numbered(rows[key])
        group = group * values + number
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    # without keys, a table of no columns would lose the one group
    return group, rows.select(keys or rows.column_names[:1]).take(pa.array(first))


def crowd_sums(lambdas: list[float], rest: list[str]):
    """What the effects after the second one and all errors need to know of one crowd of users.

    Rows hold ``_user``, ``_value`` (the rating less the mean), ``_s`` and
    ``_n`` (sum and count of the movie's fitted values), ``_fit`` and the keys
    in ``rest``.  For each group of equal ``rest`` and each penalty come back
    the counts and sums named in SUMS.
    """
    def run(rows: pa.Table) -> pa.Table:
        column = lambda name: rows[name].to_numpy()
        fit, value, s, n = column("_fit").astype(bool), column("_value"), column("_s").astype(float), column("_n").astype(float)
        user, users = numbered(rows["_user"])
        group, groups = grouped(rows, rest)
        rated = np.bincount(user[fit], minlength=users)
        one = ~fit & ~np.isnan(n)
        two = one & (rated[user] > 0)
        count = lambda mask: np.bincount(group[mask], minlength=len(groups))
        total = lambda mask, x: np.bincount(group[mask], x[mask], len(groups)).astype(float)  # of no rows, whole numbers
        counts = [count(fit), count(~fit), count(one), count(two)]
        parts = []
        for i, lam in enumerate(lambdas):
            left = value - s / (n + lam)
            effect = np.bincount(user[fit], left[fit], users) / np.where(rated > 0, rated + lam, 1)
            rest_of = left - effect[user]
            sums = [total(fit, rest_of), total(one, left ** 2), total(two, rest_of), total(two, rest_of ** 2)]
            parts.append(pa.table([*(groups[key] for key in rest), pa.array(np.full(len(groups), i, np.int32)), *counts, *sums],
                                  names=[*rest, "_l", *SUMS]))
        return pa.concat_tables(parts)

    return run


def sweep_errors(fit_rows: DataFrame, score_rows: DataFrame, keys: list[str],
                 lambdas: list[float], label: str = "rating", saver=None,
                 name: str = "sweep") -> DataFrame:
    """Holdout errors of the nested models M1..Mk at every penalty.

    Model Mk uses the first k keys, movies and users first.  Returns one row
    per (k, lambda): k, lambda, sse (sum of squared errors over rows with a
    prediction), n_scored, n_missing.

    Rows never carry a value for each penalty.  A movie's effect at any penalty
    follows from one sum and one count, which its rows take along to their
    user's crowd.  There the users' effects are worked out one penalty after
    the other, and only sums for each group of equal further keys leave it.
    The effects of these keys and all squared errors follow from those sums.
    """
    saver = saver or _DefaultSaver(fit_rows.sparkSession)
    spark = fit_rows.sparkSession
    movie, user, *rest = keys
    mu, n_fit = fit_rows.agg(F.avg(label), F.count(F.lit(1))).first()
    value = (F.col(label) - F.lit(mu or 0.0)).cast("double")
    movies = saver.save(fit_rows.groupBy(F.col(movie).alias("_key")).agg(
        F.sum(value).alias("_s"), F.count(F.lit(1)).cast("double").alias("_n")), f"{name}_{movie}")
    part = lambda rows, fit: rows.select(movie, F.col(user).alias("_user"), value.alias("_value"), F.lit(fit).alias("_fit"), *rest)
    rows = part(fit_rows, True).unionByName(part(score_rows, False))
    number, named = [], lambda table: table
    if rest:
        # texts of further keys stay behind: a row takes the number of its combination along
        number = ["_cell"]
        cell = saver.save(rows.select(*[F.col(key).alias(f"_of_{key}") for key in rest]).distinct().withColumn(
            "_cell", F.monotonically_increasing_id()), f"{name}_cells")
        rows = rows.join(cell, reduce(and_, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in rest])).drop(*rest, *[f"_of_{key}" for key in rest])
        named = lambda table: table.join(cell.withColumnsRenamed({f"_of_{key}": key for key in rest}), "_cell").drop("_cell")
    crowds = (n_fit + score_rows.count()) // CROWD_ROWS + 1
    known = rows.join(movies, F.col(movie).eqNullSafe(F.col("_key")), "left").drop(movie, "_key")
    sums = known.withColumn("_crowd", F.pmod(F.xxhash64("_user"), F.lit(crowds))).groupBy("_crowd").applyInArrow(
        crowd_sums([float(lam) for lam in lambdas], number),
        ", ".join([*(f"{c} long" for c in number), "_l int", *(f"{c} {t}" for c, t in SUMS.items())]))
    cells = saver.save(named(sums.groupBy(*number, "_l").agg(*[F.sum(c).alias(c) for c in SUMS])), f"{name}_sums")

    lams = spark.createDataFrame([(i, float(lam)) for i, lam in enumerate(lambdas)], "_l int, lambda double")
    cells = cells.join(F.broadcast(lams), "_l").withColumn("_c", F.lit(0.0))
    errors = [(F.sum("n_one"), F.sum("e_one")), (F.sum("n_two"), F.sum("e_two"))]
    scored = [cells.groupBy("_l").agg(F.lit(k).alias("k"), F.sum("n_score").alias("_all"), n.alias("n_scored"), sse.alias("sse"))
              for k, (n, sse) in enumerate(errors, start=1)]
    for k, key in enumerate(rest, start=3):
        # _c: the sum of the effects after the user's, NULL once a key value was not fitted
        effect = cells.where("n_fit > 0").groupBy(F.col(key).alias("_key"), F.col("_l").alias("_el")).agg(
            (F.sum(F.col("s_fit") - F.col("n_fit") * F.col("_c")) / (F.sum("n_fit") + F.first("lambda"))).alias("_b"))
        effect = saver.save(effect, f"{name}_{key}")
        cells = cells.join(effect, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_l") == F.col("_el")), "left").withColumn(
            "_c", F.col("_c") + F.col("_b")).drop("_key", "_el", "_b")
        scored.append(cells.groupBy("_l").agg(
            F.lit(k).alias("k"), F.sum("n_score").alias("_all"), F.sum(F.when(F.col("_c").isNotNull(), F.col("n_two"))).alias("n_scored"),
            F.sum(F.col("e_two") - 2 * F.col("_c") * F.col("s_two") + F.col("n_two") * F.col("_c") ** 2).alias("sse")))
    models = spark.range(1, len(keys) + 1).select(F.col("id").cast("int").alias("k")).crossJoin(lams)
    count = F.coalesce("n_scored", F.lit(0))
    return models.join(reduce(DataFrame.unionByName, scored), ["k", "_l"], "left").select(
        "k", "lambda", F.coalesce("sse", F.lit(0.0)).alias("sse"), count.alias("n_scored"),
        (F.coalesce("_all", F.lit(0)) - count).alias("n_missing"))


def nested_predictions(fit_rows: DataFrame, score_rows: DataFrame, keys: list[str], lambdas: list[float],
                       saver=None, name: str = "nested") -> DataFrame:
    """``score_rows`` with the predictions m1..mk of the nested models, the k-th at penalty ``lambdas[k - 1]``.

    All models come from one fit over the distinct penalties.  A key value
    that was not fitted adds nothing, so every prediction is a number.
    """
    mu = global_mean(fit_rows) or 0.0
    used = sorted(set(map(float, lambdas)))
    joined = attach_effects(score_rows, keys, fit_effects(fit_rows, keys, used, mu, saver=saver, name=name))
    preds = {}
    for k, lam in enumerate(lambdas, start=1):
        effects = [F.coalesce(F.col(f"_b{j}")[used.index(float(lam))], F.lit(0.0)) for j in range(k)]
        preds[f"m{k}"] = sum(effects, F.lit(mu))
    return joined.withColumns(preds).drop(*[f"_b{j}" for j in range(len(keys))])
