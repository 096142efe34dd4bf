"""Persist the layers as tables and resume interrupted runs from the last completed layer."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    FILE_MONTH,
    FLEET,
    HOLDING_FILES,
    MONTH,
    PASSENGERS,
    PICKUP,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.errors import StoreConflictError
from tripmart.functions import money
from tripmart.plans.manifest import (
    Manifest,
    read_manifest,
    build_manifest,
    write_manifest,
)
from tripmart.plans.marts import TOTAL, Mart, both_marts, union_marts
from tripmart.plans.trips import (
    clean_trips_with_lineage,
    union_with_file_metadata,
    to_gold,
)
from tripmart.sources.files import FileLoadResult, filter_loaded, open_files
from tripmart.sources.layouts import conformed_columns
from tripmart.sources.stacking import union_by_name, union
from tripmart.sources.store import Change, Store, Tables
from tripmart.sources.workspace import materialize_with_count, temporary_tables

log = logging.getLogger(__name__)

SILVER_TABLE = "silver_trips"
GOLD_TABLE = "gold_trips"
TRIP_PARTITIONS = (FLEET, MONTH)
SILVER_COLUMNS = (*TRIP_SCHEMA, *TRIP_PARTITIONS)
# Nearly every trip appears only in the source file for its pickup month. The lineage table stays
# small by storing only the exceptions, each with a bitmask of its source files.
LINEAGE_TABLE = "silver_holders"
DEFAULT_LINEAGE_MASK = f"shiftleft(1, {MONTH})"
NEW_TRIPS = "new_trips"
LAYERS = ("bronze", "silver", "gold", "marts")
_RUN_METADATA_KEY = "stored_run"


def bronze_table(fleet: str) -> str:
    return f"bronze_{fleet}"


def open_store(spark: SparkSession, location: str | None, config: RunConfig) -> Store:
    """Open the store for a run. Tables are keyed by month without year, so it holds one year."""
    store = Store(spark, location)
    year = store.notes("period").get("year", config.year)
    if year != config.year:
        raise StoreConflictError(
            f"{store.folder.location} holds {year}, not {config.year}"
        )
    with store.change() as change:
        change.note("period", "year", year)
    return store


def store_gold(change: Change) -> None:
    change.replace(GOLD_TABLE, to_gold(change.read(SILVER_TABLE)), TRIP_PARTITIONS)


def store_totals(change: Change, mart: Mart, totals_df: DataFrame) -> DataFrame:
    """Write a mart from its totals and record the Gold slice it covers in the table metadata."""
    stored_df = change.replace(mart.name, mart.with_mean(totals_df))
    change.note(mart.name, "slice", mart.slice_value)
    return stored_df


def has_mart(store: Tables, mart: Mart) -> bool:
    """Return whether the store has this mart for the same slice (fleet or month)."""
    return store.notes(mart.name).get("slice") == mart.slice_value


def store_mart(change: Change, mart: Mart, gold_df: DataFrame) -> DataFrame:
    return store_totals(change, mart, mart.totals(gold_df))


def upsert_mart(
    change: Change,
    mart: Mart,
    new_gold_df: DataFrame,
    retain_condition: Column | None = None,
) -> DataFrame:
    """Upsert trips into a stored mart and return it with the number of new trips per bucket.

    If `retain_condition` is given, only the existing buckets that match it are carried over.
    """
    totals_df = mart.totals(new_gold_df).withColumn(NEW_TRIPS, F.col(TOTAL_TRIPS))
    if has_mart(change, mart):
        existing_df = change.read(mart.name).select(mart.bucket, TOTAL, TOTAL_TRIPS)
        existing_df = (
            existing_df
            if retain_condition is None
            else existing_df.filter(retain_condition)
        )
        grouped = union([totals_df, existing_df]).groupBy(mart.bucket)
        totals_df = grouped.agg(
            money.merge(TOTAL).alias(TOTAL),
            F.sum(TOTAL_TRIPS).alias(TOTAL_TRIPS),
            F.zeroifnull(F.sum(NEW_TRIPS)).alias(NEW_TRIPS),
        )
    return store_totals(change, mart, totals_df)


def store_marts(change: Change, config: RunConfig) -> None:
    gold_df = change.read(GOLD_TABLE)
    for mart in both_marts(config):
        store_mart(change, mart, gold_df)


def open_selected_files(
    spark: SparkSession, source: str, config: RunConfig
) -> tuple[list[FileLoadResult], Manifest]:
    """Open the selected files and return the readable ones with their Silver manifest."""
    manifest = build_manifest(spark, source, config.selected_files, config)
    load_results = filter_loaded(open_files(spark, source, config.selected_files))
    return load_results, {
        r.file: manifest[r.file] for r in load_results if r.file in manifest
    }


def store_silver(
    change: Change, trips_df: DataFrame, row_count: int, manifest: Manifest
) -> DataFrame:
    """Overwrite Silver, its lineage table and its metadata from materialized trips with lineage."""
    overrides_df = trips_df.filter(f"{HOLDING_FILES} <> {DEFAULT_LINEAGE_MASK}").select(
        *SILVER_COLUMNS, HOLDING_FILES
    )
    change.replace(
        LINEAGE_TABLE, overrides_df.hint("rebalance", *TRIP_PARTITIONS), TRIP_PARTITIONS
    )
    silver_df = change.replace(
        SILVER_TABLE, trips_df.select(*SILVER_COLUMNS), TRIP_PARTITIONS
    )
    change.note(SILVER_TABLE, "rows", row_count)
    write_manifest(change, SILVER_TABLE, manifest)
    return silver_df


def build_silver(change: Change, source: str, config: RunConfig) -> None:
    """Overwrite stored Silver from the selected files and rebuild existing downstream layers."""
    load_results, manifest = open_selected_files(change.spark, source, config)
    with temporary_tables():
        trips_and_count = materialize_with_count(
            clean_trips_with_lineage(union_with_file_metadata(load_results), config),
            "held-trips",
        )
        rebuild_downstream_layers(
            change, store_silver(change, *trips_and_count, manifest), config
        )


def rebuild_downstream_layers(
    change: Change, silver_df: DataFrame, config: RunConfig
) -> None:
    """Rebuild any existing Gold and mart tables from the newly written `silver_df`."""
    if change.has(GOLD_TABLE):
        store_gold(change)
    for mart in both_marts(config):
        if change.has(mart.name):
            store_mart(change, mart, to_gold(silver_df))


def run_stored_pipeline(
    store: Store, source: str, config: RunConfig = STANDARD, until: str = LAYERS[-1]
) -> list[str]:
    """Persist the layers up to and including `until`, and return the names of those built.

    Each layer is committed atomically with its completion marker. If the previous run had the
    same configuration and did not finish, it resumes after the last completed layer without
    rereading `source`. Otherwise a new run starts and overwrites every layer.
    """
    last_run = store.notes(_RUN_METADATA_KEY)
    should_resume = (
        last_run.get("config") == repr(config) and last_run["finished"] != LAYERS[-1]
    )
    start_index = LAYERS.index(last_run["finished"]) + 1 if should_resume else 0
    pending_layers = LAYERS[start_index : LAYERS.index(until) + 1]
    builders = {
        "bronze": lambda change: _store_bronze(change, source, config),
        "silver": lambda change: _store_silver(change, config),
        "gold": store_gold,
        "marts": lambda change: store_marts(change, config),
    }
    for layer in pending_layers:
        with store.change() as change:
            builders[layer](change)
            change.note(_RUN_METADATA_KEY, "config", repr(config))
            change.note(_RUN_METADATA_KEY, "finished", layer)
        log.info("Stored the %s layer in %s", layer, store.folder.location)
    return list(pending_layers)


def _store_bronze(change: Change, source: str, config: RunConfig) -> None:
    load_results, manifest = open_selected_files(change.spark, source, config)
    write_manifest(change, _RUN_METADATA_KEY, manifest)
    for fleet in config.fleets:
        change.drop(bronze_table(fleet))
        fleet_results = [
            result for result in load_results if result.file.fleet == fleet
        ]
        if file_dfs := [
            r.rows.withColumn(FILE_MONTH, F.lit(r.file.month)) for r in fleet_results
        ]:
            change.append(bronze_table(fleet), union_by_name(file_dfs))


def _store_silver(change: Change, config: RunConfig) -> None:
    fleets = [fleet for fleet in config.fleets if change.has(bronze_table(fleet))]
    bronze_tables = {fleet: change.read(bronze_table(fleet)) for fleet in fleets}
    conformed_df = union(
        df.select(*conformed_columns(df.schema, fleet), FILE_MONTH)
        for fleet, df in bronze_tables.items()
    )
    with temporary_tables():
        trips_and_count = materialize_with_count(
            clean_trips_with_lineage(conformed_df, config), "held-trips"
        )
        store_silver(change, *trips_and_count, read_manifest(change, _RUN_METADATA_KEY))


def resumable_run(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
) -> DataFrame:
    """Persist every layer and both marts, resuming an unfinished run if there is one."""
    store = open_store(spark, location, config)
    run_stored_pipeline(store, source, config)
    marts_df = union_marts({mart: store.read(mart.name) for mart in both_marts(config)})
    return marts_df.orderBy("mart", "bucket")


def layers_partitioned_write(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
) -> DataFrame:
    """Overwrite Silver and Gold, partitioned by fleet and month, and summarize each partition.

    Trips are not repartitioned by month, so even the largest month is written by all tasks.
    """
    store = open_store(spark, location, config)
    with store.change() as change:
        build_silver(change, source, config)
        if not change.has(GOLD_TABLE):
            store_gold(change)
    layers_df = union(
        store.read(table).withColumn("layer", F.lit(layer))
        for layer, table in (("silver", SILVER_TABLE), ("gold", GOLD_TABLE))
    )
    return layers_df.groupBy("layer", FLEET, MONTH).agg(
        F.count("*").alias("trips"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.sum(PASSENGERS).alias("passenger_sum"),
        money.exact_sum(AMOUNT).alias("amount_sum"),
    )
