"""Named queries that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.decontamination import with_benchmark_overlaps
from tilth.llm.domains import fit_domain_classifier
from tilth.llm.language_id import fit_language_model, with_language
from tilth.llm.likelihood import fit_likelihood_model, score_documents
from tilth.llm.mixing import mixing_rates
from tilth.llm.near_duplicates import near_duplicate_classes
from tilth.llm.neighbours import nearest_neighbours
from tilth.llm.perspectives import render_perspectives
from tilth.llm.repeated_passages import remove_repeated_passages
from tilth.llm.surrogates import replace_personal_data
from tilth.llm.tables import DOMAIN_TARGETS, read_corpus_table, read_domain_labels
from tilth.llm.tokens import Tokenizer
from tilth.llm.training_shards import write_training_shards
from tilth.sources.scratch import create_scratch_folder

SURROGATE_KEY_VARIABLE = "TILTH_SURROGATE_KEY"


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates keyed by ``TILTH_SURROGATE_KEY``."""
    key = os.environ.get(SURROGATE_KEY_VARIABLE, "")
    if not key:
        logging.getLogger("tilth").warning(
            "%s is not set: anyone can test guesses against the surrogates.",
            SURROGATE_KEY_VARIABLE,
        )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key.encode())


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates for a mix of 90% clean, 7% low-quality and 3% toxic tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_domain_classifier(docs, read_domain_labels(spark, data_dir))
    return mixing_rates(docs, classifier, DOMAIN_TARGETS)


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with token ids and loss masks."""
    return render_perspectives(
        read_corpus_table(spark, data_dir, "conversations"), Tokenizer()
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_benchmark_overlaps(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", _in_fold(2, 7).alias("held_out"), "text")
    return score_documents(docs, fit_likelihood_model(docs.filter(~F.col("held_out"))))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards to a scratch folder, and return the index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_training_shards(
        docs, create_scratch_folder(spark, "shards"), Tokenizer()
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
