"""From raw documents to a training mixture, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.llm import decontamination, language_id, mixing, near_duplicates, secret_scan
from tramair.sources.tables import materialize, read_table

# Texts less like their nearest language than this are not prose of any known one.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a recognisable language, and label the others with the one found."""
    found = language_id.identify(docs, language_id.language_profiles(docs), into=("__lang", "__score"))
    known = (F.col("__lang") != language_id.UNDETERMINED) & (F.col("__score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).withColumn("lang", F.col("__lang")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents as a mixture that reads small sources more often."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
