"""Pipeline that turns raw documents into token shards in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Every stage except the last returns unmodified rows
of ``docs`` with all columns preserved, regardless of their names. Empty input yields empty output.
Each result is materialized as Parquet in the shared directory, so losing an executor does not
recompute earlier stages.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tilth.llm.decontamination import drop_contaminated
from tilth.llm.domains import fit_domain_classifier
from tilth.llm.language_id import fit_language_model, filter_by_language_score
from tilth.llm.mixing import mix_documents
from tilth.llm.near_duplicates import drop_near_duplicates
from tilth.llm.tables import DOMAIN_TARGETS, read_corpus_table, read_domain_labels
from tilth.llm.tokens import Tokenizer
from tilth.llm.training_shards import write_training_shards
from tilth.session import build_session
from tilth.sources.scratch import materialize, create_scratch_folder

SHARDS_DIR_CONFIG_KEY = "spark.tilth.shards.dir"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on rows with a ``lang`` and keep documents in a known language.

    Drops texts that are null, contain no letters or are mostly in an unknown script. Rows with a
    null ``lang`` are scored like any other. If no row is labelled, all texts with letters are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping each cluster's lowest ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each domain in ``labels`` meets its target token share.

    The expected token count is preserved. If no document is labelled, each is kept exactly once.
    """
    classifier = fit_domain_classifier(docs, read_domain_labels(spark, sf_dir))
    return mix_documents(docs, classifier, DOMAIN_TARGETS)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to shuffled token shards and return the index, one row per sequence.

    Shards are written to ``spark.tilth.shards.dir``, which must be a new directory. If it is unset,
    they are written to a scratch directory that lasts for the lifetime of the application.
    """
    shards_dir = spark.conf.get(SHARDS_DIR_CONFIG_KEY, None) or create_scratch_folder(
        spark, "shards"
    )
    return write_training_shards(docs, shards_dir, Tokenizer())


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_domains),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the shard index."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="From raw documents to token shards in training order."
    )
    parser.add_argument(
        "tables_dir", help="the folder of documents, benchmark and labels"
    )
    parser.add_argument("shards_dir", help="a new folder for the shards")
    args = parser.parse_args()
    index = run(
        build_session(settings={SHARDS_DIR_CONFIG_KEY: args.shards_dir}),
        args.tables_dir,
    )
    print(f"{index.count()} sequences are in {args.shards_dir}")


if __name__ == "__main__":
    main()
