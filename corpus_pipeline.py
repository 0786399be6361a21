"""Prepares a corpus for training: from the documents table to token ids.

Each stage works on all that the one before kept. Its result is written as Parquet and read
again, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.llm.decontaminate import drop_contaminated
from geotrend.llm.jobs import documents, pieces_of
from geotrend.llm.near_duplicates import drop_near_duplicates
from geotrend.llm.outliers import drop_low_quality
from geotrend.llm.personal_data import redact
from geotrend.session import scratch_path
from geotrend.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves or are outliers among their peers."""
    return drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of near-equal texts."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that hold an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets; n_chars follows the new text."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turns the texts into SentencePiece ids."""
    return pieces_of(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table in tables_dir."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
