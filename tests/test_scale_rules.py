"""Behaviour that must not depend on where tables lie, how large ids are, or which keys are hot."""

from __future__ import annotations

import io
import zipfile
from contextlib import contextmanager

import pandas as pd
import pytest
from pyspark.sql import functions as F
from starlog.operators.features import movie_ages, rating_features
from starlog.session import Workspace
from starlog.sources import archives
from starlog.sources.lines import parse_movie_lines
from starlog.streaming.core import table_stream

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


@contextmanager
def small_joins(spark):
    """Settings under which small tables are joined and split like large ones."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_stream_reads_a_folder_named_by_a_uri(spark, tmp_path):
    for part in range(3):
        spark.range(part * 10, part * 10 + 10).write.mode("append").parquet(str(tmp_path / "numbers"))
    stream = table_stream(spark, f"file://{tmp_path}", "numbers", "id bigint")
    query = stream.writeStream.format("memory").queryName("numbers").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.id for r in spark.table("numbers").collect()) == list(range(30))


def test_stream_of_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        table_stream(spark, str(tmp_path), "nowhere", "id bigint")


def test_a_blockbuster_is_split_in_the_feature_join(spark):
    hot = spark.range(200_000).select(
        F.col("id").alias("user_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 500).cast("long").alias("movie_id"),
        F.lit(4.0).alias("rating"), F.col("id").alias("ts"))
    catalog = spark.createDataFrame([(1, "A (1999)", "Drama")], "movie_id bigint, title string, genres string")
    with small_joins(spark):
        workspace = Workspace(spark)
        out = rating_features(workspace.save(hot.repartition(20), "hot"), catalog, saver=workspace)
        assert len(out.collect()) == 200_000
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()


def test_texts_of_movies_are_joined_last(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 10)], RATINGS)
    catalog = spark.createDataFrame([(1, "A (1999)", "Drama")], "movie_id bigint, title string, genres string")
    plan = rating_features(ratings, catalog, saver=Workspace(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "movie_id" in next(line for line in plan.splitlines() if "Join" in line)


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", 1, "1::A (1999)::Drama\r\r"), ("f", 2, "2::B (1999)::Drama\r")],
                                  "file_name string, line_no bigint, line string")
    assert [r.genres for r in parse_movie_lines(lines).sort("line_no").collect()] == ["Drama\r", "Drama"]


def test_archive_members_are_read_in_batches(monkeypatch):
    monkeypatch.setattr(archives, "BATCH_CHARS", 50)
    texts = {"a.dat": "﻿one\r\n\ntwo\x0bthree four\n" + "line\n" * 100, "b.dat": "last without an end", "c.dat": ""}
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        for name, text in texts.items():
            zf.writestr(name, text)
    found = list(archives.archive_members_to_lines(iter([pd.DataFrame({"path": ["/x/y.zip"], "content": [packed.getvalue()]})])))
    assert max(len(part) for part in found) < 30
    rows = pd.concat(found)
    for name, text in texts.items():
        lines = rows[rows.member == name]
        assert lines.line.tolist() == text.removesuffix("\n").split("\n") if text else lines.empty
        assert lines.line_no.tolist() == list(range(1, len(lines) + 1))


def test_a_blockbuster_is_split_in_the_age_join(spark):
    hot = spark.range(200_000).select(
        F.col("id").alias("user_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 500).cast("long").alias("movie_id"),
        F.lit(4.0).alias("rating"), F.col("id").alias("ts"))
    with small_joins(spark):
        workspace = Workspace(spark)
        out = movie_ages(workspace.save(hot.repartition(20), "hot"), workspace)
        assert len(out.collect()) == 200_000
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
