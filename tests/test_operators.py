"""Operators on small hand-built rows, each checked against a brute-force
computation in plain Python.  The rows are made up for the tests and include
odd cases: NULL keys, repeated pairs, ties, values off the rating scale."""

from __future__ import annotations

import io
import math
import os
import zipfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlog.operators import cleaning, effects, merge, profile
from starlog.sources import lines as L
from starlog.sources.archives import read_archive_lines

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def test_usable_ratings_keeps_latest_valid_rating_per_pair(spark):
    rows = [
        (1, 10, 4.0, 100), (1, 10, 3.0, 200),          # later rating wins
        (1, 11, 2.0, 300), (1, 11, 4.5, 300),          # same ts: greater rating wins
        (2, 10, 3.7, 100),                             # off the half-star scale
        (2, 11, None, 100), (2, 12, 5.0, None),        # NULL rating, NULL ts
        (3, None, 4.0, 100),                           # NULL movie
        (3, 10, 0.5, 0), (3, 11, 0.5, 4102444800),     # ts out of range
        (4, 10, 5.0, 50), (4, 10, 5.0, 50),            # exact copies
        (5, 10, 1.0, 10), (5, 10, 3.5, 5), (5, 10, 4.0, 1),
    ]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    got = sorted(tuple(r) for r in cleaning.usable_ratings(df).collect())
    assert got == [(1, 10, 3.0, 200), (1, 11, 4.5, 300), (4, 10, 5.0, 50), (5, 10, 1.0, 10)]


def test_usable_ratings_of_a_user_lie_together(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS user_id", "id AS movie_id", "4.0D AS rating", "id + 1 AS ts").repartition(5)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        places = cleaning.usable_ratings(rows).select("user_id", F.spark_partition_id().alias("place")).distinct().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(places) == 100 and len({r.place for r in places}) > 1


def test_fitted_effects_store_no_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 7, i % 5, "ab"[i % 2], "xyz"[i % 3], "1000", float(i % 4)) for i in range(60)],
                                 "movie_id long, user_id long, time_phase string, genres string, days_i string, rating double")
    monkeypatch.setattr(type(rows), "persist", lambda *_: pytest.fail("rows were stored"))
    found = effects.fit_effects(rows, effects.EFFECT_ORDER, [1.0, 5.0], 1.5)
    assert [sum(r.n for r in table.collect()) for table in found] == [60] * 5


def test_rating_lines_parse_or_quarantine_every_line(spark):
    # made-up delivery lines, including damaged ones
    lines = [
        ("a.dat", 1, "1::10::4.5::978300760"),
        ("a.dat", 2, "﻿2::11::3::978300761"),      # leading BOM
        ("a.dat", 3, " 3 :: 12 :: 0.5 :: 978300762\r"), # padded fields, CR
        ("a.dat", 4, ""),
        ("a.dat", 5, "4::13::4.5"),
        ("a.dat", 6, "-5::13::4.5::978300760"),
        ("a.dat", 7, "6::x::4.5::978300760"),
        ("a.dat", 8, "7::14::abc::978300760"),
        ("a.dat", 9, "8::15::3.7::978300760"),
        ("a.dat", 10, "9::16::4::1.5"),
        ("a.dat", 11, "10::17::4::0"),
        ("a.dat", 12, "11::18::4::1::extra"),
    ]
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    valid, bad = L.ingest_rating_lines(df)
    got = sorted(tuple(r) for r in valid.collect())
    assert got == [("a.dat", 1, 1, 10, 4.5, 978300760), ("a.dat", 2, 2, 11, 3.0, 978300761),
                   ("a.dat", 3, 3, 12, 0.5, 978300762)]
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {
        4: "blank line",
        5: "expected 4 fields, found 3",
        6: "user_id is not a positive integer",
        7: "movie_id is not a positive integer",
        8: "rating is not a decimal number",
        9: "rating is off the half-star scale",
        10: "timestamp is not an integer",
        11: "timestamp out of range",
        12: "expected 4 fields, found 5",
    }
    assert valid.count() + bad.count() == len(lines)


def test_movie_lines_split_into_three_fields(spark):
    # made-up catalogue lines
    lines = [
        ("m.dat", 1, "1::Toy Story (1995)::Animation|Children's|Comedy"),
        ("m.dat", 2, "2::Odd::Title (2001)::Drama::Extra"),
        ("m.dat", 3, "3::No genres"),
        ("m.dat", 4, "x::Bad id::Drama"),
        ("m.dat", 5, "::Missing id::Drama"),
    ]
    valid, bad = L.ingest_movie_lines(spark.createDataFrame(lines, LINES_SCHEMA))
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in valid.collect()}
    assert got == {
        1: ("Toy Story (1995)", "Animation|Children's|Comedy"),
        2: ("Odd", "Title (2001)::Drama::Extra"),
        3: ("No genres", ""),
    }
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5]


def _box_brute(values: list[float]) -> dict:
    v = np.sort(np.array(values))
    q1, med, q3 = (float(np.quantile(v, p)) for p in (0.25, 0.5, 0.75))
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = v[(v >= lo_f) & (v <= hi_f)]
    return {"n": len(v), "whisker_low": float(inside.min()), "q1": q1, "median": med, "q3": q3,
            "whisker_high": float(inside.max()), "n_outliers": int(len(v) - len(inside)),
            "mean": float(v.mean())}


def test_box_stats_match_numpy_quantiles(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 37), (None, 11)):
        for x in rng.choice([0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 5.0], size=n, p=[.02, .03, .05, .3, .2, .3, .1]):
            rows.append((g, float(x)))
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, rating double")
    got = {r["g"]: r.asDict() for r in profile.box_stats(df, "g").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "rating"]).dropna(subset=["rating"])
    for g, part in pdf.groupby("g", dropna=False):
        key = None if (isinstance(g, float) and math.isnan(g)) else g
        expected = _box_brute(part["rating"].tolist())
        for col, value in expected.items():
            assert got[key][col] == pytest.approx(value), (key, col)


def test_mean_histogram_covers_every_value(spark):
    values = [0.5, 1.0, 1.0, 2.25, 3.0, 4.99, 5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    hist = profile.mean_histogram(df, "x", bins=30).orderBy("bin").toPandas()
    assert len(hist) == 30 and hist["n"].sum() == 7
    for v in values[:-1]:
        inside = hist[(hist["lower"] < v + 1e-9) & (v <= hist["upper"] + 1e-9)]
        assert inside["n"].sum() >= 1


def _sequential_effects(pdf: pd.DataFrame, keys: list[str], lam: float) -> tuple[float, list[dict]]:
    mu = pdf["rating"].mean()
    resid = pdf["rating"] - mu
    tables = []
    for key in keys:
        grp = pd.DataFrame({"k": pdf[key], "r": resid}).groupby("k", dropna=False)["r"]
        b = (grp.sum() / (grp.count() + lam)).to_dict()
        tables.append(b)
        resid = resid - pdf[key].map(lambda k, b=b: b.get(k, b.get(np.nan, 0.0)) if not pd.isna(k) else
                                     next(v for kk, v in b.items() if pd.isna(kk)))
    return mu, tables


def test_additive_effects_match_sequential_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 400
    pdf = pd.DataFrame({
        "movie_id": rng.integers(1, 15, n),
        "user_id": rng.integers(1, 40, n),
        "time_phase": rng.choice(["50er", "90er", "late 2000"], n),
        "rating": rng.choice([1.0, 2.0, 3.0, 3.5, 4.0, 5.0], n),
    })
    df = spark.createDataFrame(pdf)
    keys = ["movie_id", "user_id", "time_phase"]
    fitted = effects.AdditiveModel(keys, 2.5).fit(df)
    mu, tables = _sequential_effects(pdf, keys, 2.5)
    assert fitted.mu == pytest.approx(mu)
    for key, table, eff in zip(keys, tables, fitted.effects):
        got = {r["key"]: r["b"][0] for r in eff.collect()}
        assert set(got) == set(table)
        for k, b in table.items():
            assert got[k] == pytest.approx(b)
    pred = fitted.transform(df).toPandas()
    brute = mu + sum(pdf[key].map(table) for key, table in zip(keys, tables))
    merged = pred.merge(pdf.assign(brute=brute), on=list(pdf.columns))
    assert np.allclose(merged["pred"], merged["brute"])


def test_penalty_sweep_matches_one_fit_per_penalty(spark):
    rng = np.random.default_rng(11)
    n = 300
    pdf = pd.DataFrame({
        "movie_id": rng.integers(1, 12, n), "user_id": rng.integers(1, 30, n),
        "rating": rng.choice([0.5, 2.0, 3.0, 4.0, 5.0], n),
    })
    fit, score = pdf.iloc[:240], pdf.iloc[240:]
    lams = [0.0, 1.5, 7.0]
    sweep = effects.sweep_errors(spark.createDataFrame(fit), spark.createDataFrame(score),
                                 ["movie_id", "user_id"], lams).toPandas()
    for k in (1, 2):
        for lam in lams:
            mu, tables = _sequential_effects(fit, ["movie_id", "user_id"][:k], lam)
            pred = mu + sum(score[key].map(t) for key, t in zip(["movie_id", "user_id"], tables))
            ok = pred.notna()
            row = sweep[(sweep["k"] == k) & (sweep["lambda"] == lam)].iloc[0]
            assert row["n_scored"] == ok.sum() and row["n_missing"] == (~ok).sum()
            assert row["sse"] == pytest.approx(((score["rating"][ok] - pred[ok]) ** 2).sum())


def test_merge_latest_ratings_is_order_free(spark):
    current = spark.createDataFrame([(1, 10, 3.0, 100), (2, 10, 4.0, 100)], RATINGS_SCHEMA)
    delivered = spark.createDataFrame([(1, 10, 5.0, 50), (2, 10, 1.0, 300), (3, 11, 2.0, 7)], RATINGS_SCHEMA)
    once = merge.merge_latest_ratings(current, delivered)
    twice = merge.merge_latest_ratings(once, delivered)
    expected = [(1, 10, 3.0, 100), (2, 10, 1.0, 300), (3, 11, 2.0, 7)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_upsert_catalog_takes_newest_delivered_line(spark):
    catalog = spark.createDataFrame([(1, "Old (1990)", "Drama"), (2, None, None)],
                                    "movie_id bigint, title string, genres string")
    parsed = spark.createDataFrame(
        [("a", 1, 1, "First (1990)", "Comedy"), ("b", 1, 1, "Second (1990)", "Horror"),
         ("a", 9, 3, "New (2001)", "Drama")],
        "file_name string, line_no bigint, movie_id bigint, title string, genres string")
    got = sorted(tuple(r) for r in merge.upsert_catalog(catalog, parsed).collect())
    assert got == [(1, "Second (1990)", "Horror"), (2, None, None), (3, "New (2001)", "Drama")]


def test_archive_lines_round_trip(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    members = {
        "one.zip": {"ratings.dat": "1::2::3::4\n5::6::7::8\n", "movies.dat": "﻿1::T (1995)::Drama\r\n\n"},
        "two.zip": {"more.dat": "last line without newline"},
    }
    for archive, content in members.items():
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for name, text in content.items():
                zf.writestr(name, text.encode("utf-8"))
        (folder / archive).write_bytes(buf.getvalue())
    (folder / "ignored.txt").write_text("not an archive")
    got = sorted(tuple(r) for r in read_archive_lines(spark, str(folder)).collect())
    assert got == sorted([
        ("one.zip", "ratings.dat", 1, "1::2::3::4"), ("one.zip", "ratings.dat", 2, "5::6::7::8"),
        ("one.zip", "movies.dat", 1, "﻿1::T (1995)::Drama\r"), ("one.zip", "movies.dat", 2, ""),
        ("two.zip", "more.dat", 1, "last line without newline"),
    ])


def test_joint_biases_solve_the_penalized_least_squares(spark, tmp_path):
    from starlog.operators.joint import fit_joint_biases
    from starlog.session import Workspace

    rng = np.random.default_rng(17)
    n, lam = 500, 4.75
    pdf = pd.DataFrame({"user_id": rng.integers(1, 40, n), "movie_id": rng.integers(1, 25, n),
                        "rating": rng.choice([0.5, 1.5, 3.0, 4.0, 5.0], n)})
    mu, movies, users, _ = fit_joint_biases(spark.createDataFrame(pdf), lam,
                                            Workspace(spark, root=str(tmp_path), name="joint"))
    m_ids, u_ids = sorted(pdf["movie_id"].unique()), sorted(pdf["user_id"].unique())
    x = np.zeros((n, len(m_ids) + len(u_ids)))
    x[np.arange(n), pdf["movie_id"].map({k: i for i, k in enumerate(m_ids)})] = 1
    x[np.arange(n), len(m_ids) + pdf["user_id"].map({k: i for i, k in enumerate(u_ids)})] = 1
    y = pdf["rating"].to_numpy() - pdf["rating"].mean()
    b = np.linalg.solve(x.T @ x + lam * np.eye(x.shape[1]), x.T @ y)
    assert mu == pytest.approx(pdf["rating"].mean())
    got_m = {r["id"]: r["b"] for r in movies.collect()}
    got_u = {r["id"]: r["b"] for r in users.collect()}
    for i, k in enumerate(m_ids):
        assert abs(got_m[k] - b[i]) <= 1e-5 + 1e-3 * abs(b[i])
    for i, k in enumerate(u_ids):
        assert abs(got_u[k] - b[len(m_ids) + i]) <= 1e-5 + 1e-3 * abs(b[len(m_ids) + i])


def test_joint_biases_of_movies_with_the_same_users_need_few_passes(spark, tmp_path):
    from starlog.operators.joint import fit_joint_biases
    from starlog.session import Workspace

    rng = np.random.default_rng(3)
    size, lam = 60, 0.5
    user, movie = np.nonzero(rng.random((size, size)) < 0.9)
    rating = np.clip(np.round(6 - movie / 15 - user / 20 + rng.normal(0, 0.5, len(user))), 1, 5)
    rows = spark.createDataFrame(pd.DataFrame({"user_id": user, "movie_id": movie, "rating": rating}))
    _, movies, users, passes = fit_joint_biases(rows, lam, Workspace(spark, root=str(tmp_path), name="joint"))
    x = np.zeros((len(user), 2 * size))
    x[np.arange(len(user)), movie] = x[np.arange(len(user)), size + user] = 1
    b = np.linalg.solve(x.T @ x + lam * np.eye(2 * size), x.T @ (rating - rating.mean()))
    got = {r["id"]: r["b"] for r in movies.collect()} | {size + r["id"]: r["b"] for r in users.collect()}
    assert max(abs(got[i] - b[i]) for i in range(2 * size)) <= 5e-6
    assert passes <= 20


def test_penalty_sweep_of_all_effects_over_several_crowds(spark, monkeypatch):
    monkeypatch.setattr(effects, "CROWD_ROWS", 60)
    rng = np.random.default_rng(12)
    n = 500
    pdf = pd.DataFrame({
        "movie_id": rng.integers(1, 12, n), "user_id": rng.integers(1, 40, n), "time_phase": rng.choice(["50er", "90er"], n),
        "genres": rng.choice(["Drama", "War", None], n), "days_i": rng.choice(["0", "1000", "2000"], n),
        "rating": rng.choice([0.5, 2.0, 3.0, 4.0, 5.0], n),
    })
    fit, score = pdf.iloc[:400].copy(), pdf.iloc[400:].copy()
    score.iloc[0, 0], score.iloc[1, 1], score.iloc[2, 3] = 99, 99, "Comedy"  # values that the fitted rows lack
    keys, lams = effects.EFFECT_ORDER, [0.0, 2.5, 9.0]
    schema = "movie_id long, user_id long, time_phase string, genres string, days_i string, rating double"
    sweep = effects.sweep_errors(spark.createDataFrame(fit, schema), spark.createDataFrame(score, schema), keys, lams)
    plan = sweep._jdf.queryExecution().analyzed().toString()
    assert "zip_with" not in plan and "array_repeat" not in plan
    found = {(r.k, r["lambda"]): r for r in sweep.collect()}
    assert len(found) == 15
    for lam in lams:
        mu, tables = _sequential_effects(fit, keys, lam)
        pred = pd.Series(mu, score.index)
        for k, (key, table) in enumerate(zip(keys, tables), start=1):
            null = next((b for value, b in table.items() if pd.isna(value)), np.nan)
            pred = pred + score[key].map(lambda v, t=table, null=null: null if pd.isna(v) else t.get(v, np.nan))
            row, ok = found[k, lam], pred.notna()
            assert (row.n_scored, row.n_missing) == (ok.sum(), (~ok).sum())
            assert row.sse == pytest.approx(((score["rating"][ok] - pred[ok]) ** 2).sum())
