"""Manage folders and small metadata files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class OwnedFolders:
    """Track the folders that a writer has created, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def claim(self, spark: SparkSession, path: str) -> str:
        """Register ownership of a path that does not exist yet, and return it."""
        if exists(spark, path):
            raise FileExistsError(path)
        self._paths.add(path)
        return path

    def delete_except(self, spark: SparkSession, retained_paths: Iterable[str]) -> None:
        """Delete the owned folders that are not in ``retained_paths``."""
        for path in self._paths.difference(retained_paths):
            file_system, hadoop_path = _get_filesystem_and_path(spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.remove(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` listing any missing input paths."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_session_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document, returning ``None`` if it is missing or partially written."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str | None:
    """Hash the paths, sizes and modification times of the data files under ``paths``.

    Return ``None`` if any path is missing. Spark lists the files without opening them.
    """
    if not all(exists(spark, path) for path in paths):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
