"""Incrementally update stored layers and marts, handling late, out-of-order and duplicate files.

Loads are insert-only and read just the new or changed parts of a monthly file, identified by name,
size and timestamp. Each load commits atomically, so it is safe to retry.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import FILE_NAME, FLEET, MONTH, TOTAL_TRIPS
from tripmart.config import STANDARD, MonthlyFile, RunConfig
from tripmart.errors import NoReadableFileError
from tripmart.plans.manifest import LoadedFile, read_manifest, write_manifest
from tripmart.plans.marts import Mart, revenue_mart
from tripmart.plans.stored import (
    GOLD_TABLE,
    NEW_TRIPS,
    SILVER_TABLE,
    build_silver,
    has_mart,
    open_store,
    store_gold,
    upsert_mart,
)
from tripmart.plans.trips import union_with_file_metadata, to_gold
from tripmart.plans.upkeep import LOAD_COUNTS, merge_rows
from tripmart.sources.files import LOADED, list_parts, open_parts
from tripmart.sources.spines import create_local_table
from tripmart.sources.stacking import union
from tripmart.sources.store import Change, Store
from tripmart.sources.workspace import temporary_tables

log = logging.getLogger(__name__)

LOAD_LOG_TABLE = "silver_loads"
# The file in the standard period that is excluded from the file selection.
SKIPPED_FILE = MonthlyFile("green", 2023, 4)

_LOAD_LOG_SCHEMA = ", ".join(
    [
        "load_no int",
        f"{FILE_NAME} string",
        *(f"{name} bigint" for name in (*LOAD_COUNTS, "silver_rows")),
    ]
)


def history_table(mart: Mart) -> str:
    return f"{mart.name}_history"


def load_files(
    store: Store,
    source: str,
    files: Sequence[MonthlyFile],
    config: RunConfig = STANDARD,
    new_marts: Collection[Mart] = (),
    again: bool = False,
) -> None:
    """Insert the new trips from each file in turn, recording load counts and mart snapshots.

    Files with no new or changed parts are skipped unless `again` forces a reload or the period has
    changed. Files that are missing, unreadable or superseded by a reissue are also skipped.
    """
    parts_by_file = list_parts(store.spark, source, files)
    has_usable_file = False
    for missing in (file for file in files if file not in parts_by_file):
        log.warning("Skipped a file. %s is missing", missing.name)
    for file, parts in parts_by_file.items():
        previous = read_manifest(store, SILVER_TABLE).get(file.first_issue)
        loaded_parts = previous.parts if previous else frozenset()
        is_current = previous and previous.period == config.period and not again
        paths = [
            path
            for part, path in parts.items()
            if not (is_current and part in loaded_parts)
        ]
        if previous and previous.file != file:
            log.warning(
                "Skipped a file. %s stands in place of %s",
                previous.file.name,
                file.name,
            )
        elif paths:
            result = open_parts(store.spark, file, paths)
            if result.status != LOADED:
                log.warning(
                    "Skipped a file. %s is unreadable: %s", file.name, result.cause
                )
                continue
            entry = LoadedFile(file, config.period, loaded_parts.union(parts))
            _load_file(
                store, union_with_file_metadata([result]), entry, config, new_marts
            )
        has_usable_file = True
    if not has_usable_file:
        names = ", ".join(file.name for file in files)
        raise NoReadableFileError(f"none of {names} in {source} can be read")


def _load_file(
    store: Store,
    df: DataFrame,
    entry: LoadedFile,
    config: RunConfig,
    marts: Collection[Mart],
) -> None:
    with temporary_tables(), store.change() as change:
        merge_result = merge_rows(
            change, df, config, added=[entry.file], new_marts=marts
        )
        manifest = read_manifest(change, SILVER_TABLE) | {entry.file.first_issue: entry}
        write_manifest(change, SILVER_TABLE, manifest)

        load_no = change.notes(LOAD_LOG_TABLE).get("loads", 0) + 1
        counts = [
            *map(merge_result.counts.get, LOAD_COUNTS),
            change.notes(SILVER_TABLE)["rows"],
        ]
        log_df = create_local_table(
            change.spark, [(load_no, entry.file.name, *counts)], _LOAD_LOG_SCHEMA
        )
        change.append(LOAD_LOG_TABLE, log_df)
        change.note(LOAD_LOG_TABLE, "loads", load_no)
        for mart, mart_df in merge_result.marts.items():
            _append_mart_history(change, load_no, mart, mart_df)


def _append_mart_history(
    change: Change, load_no: int, mart: Mart, mart_df: DataFrame
) -> None:
    action = f"IF({NEW_TRIPS} = {TOTAL_TRIPS}, 'insert', IF({NEW_TRIPS} > 0, 'update', 'unchanged'))"
    snapshot_df = mart_df.selectExpr(
        f"{load_no} AS load_no",
        mart.bucket,
        mart.mean,
        TOTAL_TRIPS,
        NEW_TRIPS,
        f"{action} AS action",
    )
    change.append(history_table(mart), snapshot_df)


def silver_incremental_merge(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    redelivered: Sequence[MonthlyFile] = (),
) -> DataFrame:
    """Merge the available files into stored Silver one at a time and return the load log.

    New and changed parts are detected automatically. Files in `redelivered` are then reread in
    full even if unchanged, inserting only trips that were not already loaded.
    """
    store = open_store(spark, location, config)
    load_files(store, source, config.selected_files, config)
    for file in redelivered:
        load_files(store, source, [file], config, again=True)
    if not store.has(LOAD_LOG_TABLE):
        return create_local_table(spark, [], _LOAD_LOG_SCHEMA)
    return store.read(LOAD_LOG_TABLE)


def monthly_revenue_upsert(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
) -> DataFrame:
    """Upsert the stored revenue mart after each monthly file and return its snapshot per load."""
    store = open_store(spark, location, config)
    mart = revenue_mart(config)
    load_files(
        store, source, config.for_revenue().selected_files, config, new_marts=[mart]
    )
    if not has_mart(store, mart) or not store.has(history_table(mart)):
        # All files were already loaded, so start the history at the latest load.
        with store.change() as change:
            mart_df = upsert_mart(
                change, mart, to_gold(change.read(SILVER_TABLE)), F.lit(False)
            )
            _append_mart_history(
                change, change.notes(LOAD_LOG_TABLE).get("loads", 0), mart, mart_df
            )
    return store.read(history_table(mart))


def skipped_file_backfill(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    file: MonthlyFile = SKIPPED_FILE,
) -> DataFrame:
    """Backfill a skipped file into stored Silver and Gold, returning monthly before/after counts.

    If the store has no layers yet, they are first built from the selected files of the same fleet.
    """
    store = open_store(spark, location, config)
    with store.change() as change:
        if not change.has(SILVER_TABLE):
            build_silver(change, source, config.for_fleets([file.fleet]))
        if not change.has(GOLD_TABLE):
            store_gold(change)
    # A load only adds files, so these DataFrames keep reading the pre-load snapshot.
    silver_before_df = store.read(SILVER_TABLE)
    gold_before_df = store.read(GOLD_TABLE)
    load_files(store, source, [file], config)
    snapshots = {
        "silver_before": silver_before_df,
        "silver_after": store.read(SILVER_TABLE),
        "gold_before": gold_before_df,
        "gold_after": store.read(GOLD_TABLE),
    }
    trips_df = union(
        df.filter(F.col(FLEET) == file.fleet).select(MONTH, F.lit(state).alias("state"))
        for state, df in snapshots.items()
    )
    return trips_df.groupBy(MONTH).agg(
        *(F.count_if(F.col("state") == s).alias(s) for s in snapshots)
    )
