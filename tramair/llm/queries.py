"""Jobs over the input tables, one per operator: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramair.llm import (
    chat_format,
    decontamination,
    disclosure,
    language_id,
    line_quality,
    merkle_manifest,
    mixing,
    near_duplicates,
    orchard_clusters,
    repeated_text,
    secret_scan,
    toxicity,
    url_filter,
)
from tramair.llm.columns import lower_ascii
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize, read_table

LANGUAGE_FOLDS = 5
LANGUAGE_HELD_OUT = 0
TOXICITY_FOLDS = 4
TOXICITY_HELD_OUT = 2
TOXIC_FROM = 0.3


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed, even split of documents by id; a null id falls in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with profiles learned outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    profiles = language_id.language_profiles(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", near_duplicates.hex_fingerprint(F.col("fp")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.quoted_items(read_table(spark, data_dir, "documents"), items)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(docs, lookup_join(docs.where(~held_out), labels, "doc_id"))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    return repeated_text.repetition_digest(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether line-first cleaning keeps it."""
    judged = line_quality.judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    counts = [secret_scan.count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's URL is allowed, and by which rule."""
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which a training run reads the documents, sources mixed by temperature."""
    return mixing.mixture(read_table(spark, data_dir, "documents"))


def speaker_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each of its speakers."""
    return chat_format.render_perspectives(read_table(spark, data_dir, "conversations"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against its row after a change of letter case in every third one."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars").cast("long")]
    leaf = merkle_manifest.row_digest([*fields, F.col("text")])
    changed = merkle_manifest.row_digest([*fields, lower_ascii(F.col("text"))])
    rows = materialize(docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(_fold("doc_id", 3) == 0, changed).alias("changed")), "leaves")
    proven = merkle_manifest.with_proofs(merkle_manifest.build_manifest(rows, "lang", "doc_id"))
    folded = merkle_manifest.fold(F.coalesce("changed", "leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with its distance and a digest of its centroid."""
    assigned, clusters = orchard_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    facts = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                            orchard_clusters.centroid_digest(F.col("centroid")).alias("centroid_sha256"))
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document, with the terms that reveal it."""
    found = disclosure.find_private_data(read_table(spark, data_dir, "documents"))
    counts = [disclosure.count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(disclosure.span_list(F.col("base")), 256).alias("base_sha256"),
                        disclosure.span_list(F.col("spans")).alias("spans"))
