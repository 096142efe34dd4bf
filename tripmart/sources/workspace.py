"""Intermediate tables in the cluster's shared checkpoint directory.

Reused results are written to Parquet instead of cached. They survive executor loss, use no
storage memory, and still support column pruning and predicate pushdown.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.sources.filesystem import Folder, hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROW_LIMIT = 1_000_000


class _ManagedFolder:
    """A uniquely named directory for one table, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.location = f"{_get_table_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        self.is_retained = False
        self._fs, self._path = hadoop_path(spark, self.location)

    def write(self, df: DataFrame, partition_by: tuple[str, ...]) -> None:
        try:
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(
                self.location
            )
        except BaseException:
            self.remove()
            raise
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class Scope:
    """Tracks the intermediate tables created within one `temporary_tables` block."""

    def __init__(self, outer: "Scope | None") -> None:
        self._outer = outer
        self.folders: set[_ManagedFolder] = set()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup and move it to the enclosing scope, if any."""
        self.folders.discard(_folders[table])
        if self._outer is not None:
            self._outer.folders.add(_folders[table])
        return table


_folders: WeakKeyDictionary[DataFrame, _ManagedFolder] = WeakKeyDictionary()
_scope: ContextVar[Scope | None] = ContextVar("scope", default=None)


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path that is accessible to all executors."""
    return f"{_get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise ConfigError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{(root or _get_local_root()).rstrip('/')}/tripmart"


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tripmart-")


def get_session_id(spark: SparkSession) -> str:
    return spark._jsparkSession.sessionUUID()


def _get_table_root(spark: SparkSession) -> str:
    """Return a per-session root directory, so that each session can list its own tables."""
    return f"{_get_shared_root(spark)}/tables-{get_session_id(spark)}"


def get_persisted_names(spark: SparkSession) -> set[str]:
    """Return the names of the session's materialized tables and of all cached RDDs."""
    cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
    return {
        *Folder(spark, _get_table_root(spark)).find("*"),
        *(f"cached-{rdd_id}" for rdd_id in cached_rdds),
    }


def materialize(
    df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    The data is deleted on `release`, or when its `temporary_tables` block or the application exits.
    """
    spark = df.sparkSession
    folder = _ManagedFolder(spark, purpose)
    if (scope := _scope.get()) is not None:
        scope.folders.add(folder)
    folder.write(df, partition_by)
    table = spark.read.schema(df.schema).parquet(folder.location)
    if partition_by:
        table = table.select(*df.columns)
    _folders[table] = folder
    return table


def retain(table: DataFrame) -> DataFrame:
    """Exempt a materialized table from all `temporary_tables` cleanup; free it with `release`."""
    _folders[table].is_retained = True
    return table


def folder_name(table: DataFrame) -> str:
    """Return a materialized table's directory name, as listed by `get_persisted_names`."""
    return _folders[table].location.rpartition("/")[2]


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if table in _folders:
            _folders.pop(table).remove()


@contextmanager
def temporary_tables() -> Iterator[Scope]:
    """Release tables materialized in the block when it exits or fails, unless kept or retained."""
    scope = Scope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            if not folder.is_retained:
                folder.remove()


def materialize_with_metrics(
    df: DataFrame, purpose: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect named SQL aggregates as metrics during the write."""
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return materialize(df.observe(observation, *metric_exprs), purpose), observation.get


def materialize_with_count(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    table, metrics = materialize_with_metrics(df, purpose, rows="count(*)")
    return table, metrics["rows"]


def can_broadcast(narrow_row_count: int) -> bool:
    return narrow_row_count <= BROADCAST_ROW_LIMIT


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table within the row limit. Larger ones are shuffled, and AQE handles skew."""
    return F.broadcast(table) if can_broadcast(rows) else table


def prepare_lookup_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize and count a narrow lookup table, adding a broadcast hint if it is small."""
    return broadcast_if_small(*materialize_with_count(df, purpose))
