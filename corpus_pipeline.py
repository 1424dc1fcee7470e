"""From raw documents to token ids: a training-data pipeline in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes
what a stage keeps as Parquet and hands it to the next one, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.byte_pairs import encode_texts
from starlog.llm.languages import UNKNOWN, language_of, sample_languages
from starlog.llm.mixing import in_mixed_order
from starlog.llm.near_duplicates import one_of_each
from starlog.llm.personal_data import redacted
from starlog.session import Workspace


def name_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any words, and names the language of those without a label."""
    samples = sample_languages(docs, F.col("lang"), F.col("text"), F.col("doc_id"))
    found = docs.withColumn("lang", F.struct(F.col("lang").alias("given"), language_of(samples)(F.col("text")).alias("found")))
    # with no labelled document to learn from, a text with letters keeps its place
    kept = found.where((F.col("lang.found.lang") != UNKNOWN) | F.lit(not samples) & F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.coalesce("lang.given", "lang.found.lang"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each(docs, Workspace(spark, name="near-duplicates"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; n_chars follows the new texts."""
    clean = redacted(docs, Workspace(spark, name="personal-data"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives the documents positions that interleave the sources at their target weights."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return in_mixed_order(docs, Workspace(spark, name="mixing"), partitions, "position")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with the number of bytes that they decode to, sorted by position."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # files are not read in the order in which they were written
    docs = docs.repartitionByRange(partitions, "position").sortWithinPartitions("position")
    encoded = encode_texts(docs.withColumn("doc_id", F.struct("doc_id", "position")))
    return encoded.select("id.doc_id", "id.position", "ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("languages", name_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("byte pairs", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    workspace = Workspace(spark, name="pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
