"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target fraction of training tokens for each domain derived from ``labels``.
DOMAIN_TARGETS = {"clean": 0.90, "low_quality": 0.07, "toxic": 0.03}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels`` as (doc_id, domain). The domain is null if a label it depends on is missing."""
    quality, toxic = F.col("quality"), F.col("toxic")
    non_toxic_domain = F.when(quality == 1, "clean").when(quality == 0, "low_quality")
    domain = F.when(toxic == 1, "toxic").when(toxic == 0, non_toxic_domain)
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
