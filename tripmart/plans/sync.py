"""Incrementally sync a store with a landing folder so that it matches a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import FILE_MONTH, FLEET, TRIP_SCHEMA
from tripmart.config import STANDARD, MonthlyFile, RunConfig
from tripmart.errors import DamagedFileError, NoReadableFileError
from tripmart.plans.manifest import LoadedFile, Manifest, read_manifest, write_manifest
from tripmart.plans.marts import both_marts
from tripmart.plans.stored import (
    GOLD_TABLE,
    SILVER_TABLE,
    TRIP_PARTITIONS,
    has_mart,
    open_store,
    store_gold,
    store_mart,
)
from tripmart.plans.trips import union_with_file_metadata
from tripmart.plans.upkeep import DELETED, INSERTED, merge_rows
from tripmart.sources.files import LOADED, Parts, list_parts, open_parts
from tripmart.sources.spines import create_local_table
from tripmart.sources.stacking import union
from tripmart.sources.store import Change, Store
from tripmart.sources.workspace import temporary_tables

SYNC_LOG_TABLE = "silver_syncs"
_CHANGE_COUNTS = {"inserted_rows": INSERTED, "deleted_rows": DELETED}


def landing_folder_sync(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
) -> DataFrame:
    """Sync stored Silver, Gold and both marts with the landing folder, and return the sync log.

    Covers every fleet's file for every month of the period. If a file only has new parts, just
    those are read. Files with modified or removed parts are reloaded, and unchanged files are
    skipped. Trips from a removed file are deleted unless another file also contains them.
    """
    store = open_store(spark, location, config)
    sync_store(store, source, config)
    return store.read(SYNC_LOG_TABLE)


def sync_store(store: Store, source: str, config: RunConfig = STANDARD) -> None:
    """Run one sync and commit it atomically with its row counts, so it is safe to retry.

    A corrupt file or an empty folder fails the sync instead of being treated as a deletion.
    """
    previous_manifest = read_manifest(store, SILVER_TABLE)
    landed_files = _list_landed_files(store.spark, source, previous_manifest, config)
    manifest = {
        key: entry
        for key, entry in previous_manifest.items()
        if key.fleet not in config.fleets
    }
    pending_paths, retained_files = {}, set(manifest)
    for file, parts in landed_files.items():
        key, loaded_parts = file.first_issue, frozenset()
        manifest[key] = LoadedFile(file, config.period, frozenset(parts))
        if key in previous_manifest and _is_append_only(
            previous_manifest[key], manifest[key]
        ):
            loaded_parts = previous_manifest[key].parts
            retained_files.add(key)
        if paths := [path for part, path in parts.items() if part not in loaded_parts]:
            pending_paths[file] = paths
    stale_files = previous_manifest.keys() - retained_files

    with temporary_tables(), store.change() as change:
        changes_by_type = {}
        if pending_paths or stale_files:
            result = merge_rows(
                change,
                _read_parts(store.spark, pending_paths),
                config,
                pending_paths,
                stale_files,
            )
            changes_by_type = {
                name: result.changes.filter(condition)
                for name, condition in _CHANGE_COUNTS.items()
            }
        if not change.has(GOLD_TABLE):
            store_gold(change)
        for mart in both_marts(config):
            if not has_mart(change, mart):
                store_mart(change, mart, change.read(GOLD_TABLE))
        write_manifest(change, SILVER_TABLE, manifest)
        _log_sync(change, changes_by_type)


def _list_landed_files(
    spark: SparkSession, source: str, manifest: Manifest, config: RunConfig
) -> dict[MonthlyFile, Parts]:
    """List one version per monthly file: the loaded one if it still exists, else the original."""
    loaded_files = [
        entry.file for entry in manifest.values() if entry.file.fleet in config.fleets
    ]
    files = [
        *config.candidate_files,
        *(file.first_issue for file in loaded_files),
        *loaded_files,
    ]
    parts = list_parts(spark, source, dict.fromkeys(files))
    if not parts:
        raise NoReadableFileError(f"{source} holds no monthly file of the period")
    active_versions = {file.first_issue: file for file in parts}
    return {file: parts[file] for file in active_versions.values()}


def _is_append_only(old: LoadedFile, new: LoadedFile) -> bool:
    return (old.file, old.period) == (new.file, new.period) and old.parts <= new.parts


def _read_parts(
    spark: SparkSession, paths_by_file: dict[MonthlyFile, Sequence[str]]
) -> DataFrame:
    load_results = [
        open_parts(spark, file, paths) for file, paths in paths_by_file.items()
    ]
    if errors := [
        f"{r.file.name}: {r.cause}" for r in load_results if r.status != LOADED
    ]:
        raise DamagedFileError("; ".join(errors))
    if load_results:
        return union_with_file_metadata(load_results)
    columns = {**TRIP_SCHEMA, FLEET: "string", FILE_MONTH: "int"}
    return create_local_table(spark, [], ", ".join(map(" ".join, columns.items())))


def _log_sync(change: Change, changes_by_type: dict[str, DataFrame]) -> None:
    """Log changed and total trip counts per fleet and month, reading only partition columns."""
    sync_no = change.notes(SYNC_LOG_TABLE).get("syncs", 0) + 1
    layer_dfs = {
        "silver_rows": change.read(SILVER_TABLE),
        "gold_rows": change.read(GOLD_TABLE),
    }
    trips_df = union(
        df.select(*TRIP_PARTITIONS, F.lit(name).alias("counted_as"))
        for name, df in (changes_by_type | layer_dfs).items()
    )
    count_exprs = (
        F.count_if(F.col("counted_as") == n).alias(n)
        for n in (*_CHANGE_COUNTS, *layer_dfs)
    )
    counts_df = trips_df.groupBy(*TRIP_PARTITIONS).agg(*count_exprs)
    change.append(
        SYNC_LOG_TABLE, counts_df.select(F.lit(sync_no).alias("sync_no"), "*")
    )
    change.note(SYNC_LOG_TABLE, "syncs", sync_no)
