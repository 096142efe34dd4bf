"""Helpers for distributing code and files to executors and materializing intermediate results."""

import hashlib
import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import workspace
from tripmart.sources.filesystem import Folder, hadoop_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def distribute_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Distribute a file to all current and future executors, and return its `SparkFiles` name."""
    sc = spark.sparkContext
    name = f"{hashlib.sha256(content).hexdigest()[:16]}-{name}"
    if not any(path.endswith(name) for path in sc.listFiles):
        folder = Folder(spark, workspace.new_folder_path(spark, "file"))
        folder.create(name, content)
        file_system, path = hadoop_path(spark, folder.location)
        file_system.deleteOnExit(path)
        (sc.addPyFile if name.endswith(".zip") else sc.addFile)(folder.path(name))
    return name


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, whether or not it is installed there."""
    distribute_file(spark, "tripmart.zip", _build_library_archive())


@cache
def _build_library_archive() -> bytes:
    def add_python_files(folder: Traversable, prefix: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_python_files(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        add_python_files(files("tripmart"), "tripmart")
    return buffer.getvalue()


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and clean up its shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return workspace.materialize(df, label)


def save_with_metrics(
    df: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `save`, but also compute named SQL aggregates during the write."""
    with _shuffle_cleanup(df.sparkSession):
        return workspace.materialize_with_metrics(df, label, **aggregates)


def save_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    with _shuffle_cleanup(df.sparkSession):
        return workspace.materialize_with_count(df, label)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup; files otherwise accumulate until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
