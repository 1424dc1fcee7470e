"""Parsing of delivered '::'-delimited text lines into typed rows.

Every line is parsed with native column expressions.  A line that breaks a
rule is not dropped: it goes to a quarantine with the first rule it breaks,
so valid plus quarantined lines always account for every delivered line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.ratings import TS_UPPER, on_scale
from starlog.functions.text import (
    decimal_number, field_or_empty, positive_long, strip_bom, strip_ws,
)

RATING_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "ts"]
MOVIE_COLUMNS = ["file_name", "line_no", "movie_id", "title", "genres"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add parsed fields and a ``reason`` (NULL for a valid line) to each line.

    A valid line has exactly four fields after dropping one leading BOM,
    splitting on '::' and trimming each field: positive integer user and
    movie ids, a decimal rating on the half-star scale and an integer
    timestamp with 0 < ts < 2100-01-01.
    """
    parts = F.transform(F.split(strip_bom(F.col("line")), "::"), strip_ws)
    # the split runs once per line: filters on the parsed fields (valid rows,
    # quarantine) would otherwise be pushed below this projection and repeat
    # it for every field they test, and Catalyst keeps filters on a
    # generator's output above the generator
    staged = lines.select(*lines.columns, F.explode(F.array(parts)).alias("_parts"))
    uid = positive_long(F.col("_parts")[0])
    mid = positive_long(F.col("_parts")[1])
    rating = decimal_number(F.col("_parts")[2])
    ts_text = F.col("_parts")[3]
    ts = F.when(ts_text.rlike("^[0-9]+$"), ts_text.try_cast("long"))
    n = F.size("_parts")
    staged = staged.select(
        *lines.columns,
        n.alias("_n"),
        F.when(n == 4, uid).alias("user_id"),
        F.when(n == 4, mid).alias("movie_id"),
        F.when(n == 4, rating).alias("rating"),
        F.when(n == 4, ts).alias("ts"),
        F.when(n == 4, F.col("_parts")[2]).alias("_rating_text"),
    )
    reason = (
        F.when(F.trim(F.col("line")) == "", F.lit("blank line"))
        .when(F.col("_n") != 4, F.concat(F.lit("expected 4 fields, found "), F.col("_n").cast("string")))
        .when(F.col("user_id").isNull(), F.lit("user_id is not a positive integer"))
        .when(F.col("movie_id").isNull(), F.lit("movie_id is not a positive integer"))
        .when(F.col("rating").isNull(), F.lit("rating is not a decimal number"))
        .when(~on_scale(F.col("rating")), F.lit("rating is off the half-star scale"))
        .when(F.col("ts").isNull(), F.lit("timestamp is not an integer"))
        .when((F.col("ts") <= 0) | (F.col("ts") >= TS_UPPER), F.lit("timestamp out of range"))
    )
    return staged.withColumn("reason", reason).drop("_n", "_rating_text")


def valid_rating_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*RATING_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantine) from raw rating lines."""
    parsed = parse_rating_lines(lines)
    return valid_rating_rows(parsed), quarantined_rows(parsed)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Split catalogue lines into id, title and genres at the first two '::'.

    One trailing carriage return and one leading BOM are dropped.  The id is
    trimmed; title and genres are kept as delivered, and the genres field
    keeps any further '::'.  Missing fields are ''.  Lines whose id is not a
    positive integer get a ``reason``.
    """
    text = strip_bom(F.regexp_replace(F.col("line"), r"\r\z", ""))
    parts = F.split(text, "::", 3)
    # evaluated once per line, as in parse_rating_lines
    staged = lines.select(*lines.columns, F.explode(F.array(parts)).alias("_parts"))
    id_text = strip_ws(field_or_empty(F.col("_parts"), 1))
    movie_id = positive_long(id_text)
    reason = (
        F.when(id_text == "", F.lit("missing movie id"))
        .when(movie_id.isNull(), F.lit("movie id is not a positive integer"))
    )
    return staged.select(
        *lines.columns,
        movie_id.alias("movie_id"),
        field_or_empty(F.col("_parts"), 2).alias("title"),
        field_or_empty(F.col("_parts"), 3).alias("genres"),
        reason.alias("reason"),
    )


def ingest_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed valid catalogue rows, quarantine) from raw catalogue lines."""
    parsed = parse_movie_lines(lines)
    valid = parsed.filter(F.col("reason").isNull()).select(*MOVIE_COLUMNS)
    bad = parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, bad
