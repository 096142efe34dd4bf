"""Tests for stored and intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.compare import collect_sorted_rows
from tripmart.errors import ConfigError
from tripmart.sources import workspace
from tripmart.sources.spines import create_local_table


def table(spark, *rows):
    return create_local_table(spark, rows, "part int, value string")


def read_stored_table(spark, location):
    """Read table "t" as plain Parquet and return its sorted rows."""
    df = spark.read.parquet(f"{location}/t")
    assert sorted(df.columns) == ["part", "value"]
    return collect_sorted_rows(df, "part", "value")


def list_internal_files(location):
    return list(Path(location).glob("_*/**/*.parquet"))


def test_materializes_intermediate_tables_in_shared_checkpoint_dir(spark):
    materialized_df, row_count = workspace.materialize_with_count(
        spark.range(5), "numbers"
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert row_count == materialized_df.count() == 5
    assert all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )


def test_temporary_tables_are_released_on_failure_unless_retained(new_session):
    caller_df = workspace.materialize(new_session.range(1), "callers")
    persisted_before = workspace.get_persisted_names(new_session)
    with pytest.raises(KeyboardInterrupt), workspace.temporary_tables() as scope:
        workspace.materialize(new_session.range(2), "scratch")
        retained_df = scope.keep(workspace.materialize(new_session.range(3), "result"))
        raise KeyboardInterrupt
    assert workspace.get_persisted_names(new_session) - persisted_before == {
        workspace.folder_name(retained_df)
    }
    assert (caller_df.count(), retained_df.count()) == (1, 3)
    workspace.release(retained_df)
    assert workspace.get_persisted_names(new_session) <= persisted_before


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        workspace.new_folder_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "silver"
        )
