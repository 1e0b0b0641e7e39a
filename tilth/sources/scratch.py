"""Temporary storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.files import make_session_folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made ready for Spark's checkpoints.

    Only a local session without the setting falls back to a temporary folder, which goes away
    with the application: on a cluster the executors could not reach it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        folder = f"{tempfile.gettempdir()}/tilth-{uuid.uuid4().hex}"
        make_session_folder(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{ensure_checkpoint_folder(spark)}/tilth-{purpose}-{uuid.uuid4().hex}"
    make_session_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a scan of it.

    This truncates the lineage so that reused results are computed only once. Unlike a cache, the
    table survives executor loss, and Spark uses its actual size to choose later join strategies.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
