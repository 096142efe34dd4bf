"""Quarantine every raw row rejected from Silver, so that it can be inspected and replayed."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    FILE_MONTH,
    FILE_NAME,
    FLEET,
    HOLDING_FILES,
    REJECT_REASON,
    TRIP_SCHEMA,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.names import quote_identifier
from tripmart.operators.cleaning import group_trips
from tripmart.operators.rules import Rules, first_failed_rule, passes, silver_rules
from tripmart.operators.sifting import IS_MARKED, PART, POSITION, mark_rows_by_position
from tripmart.plans.stored import (
    SILVER_TABLE,
    open_selected_files,
    open_store,
    rebuild_downstream_layers,
    store_silver,
)
from tripmart.plans.trips import file_bit, with_month
from tripmart.plans.upkeep import INSERTED, merge_rows
from tripmart.sources.files import FileLoadResult
from tripmart.sources.layouts import conformed_columns
from tripmart.sources.spines import collect_to_local_table
from tripmart.sources.stacking import union_by_name, union
from tripmart.sources.store import Change, Store
from tripmart.sources.workspace import materialize_with_count, temporary_tables

QUARANTINE_TABLE = "quarantine"
DUPLICATE = "duplicate"
JANUARY_TO_JUNE = RunConfig(last_month=6)
# Each raw row has a unique, deterministic key: a hash of its Parquet part's path, and its position,
# which is its row index within that part with the file's month in the high bits.
_ROWS_PER_PART = 2**48


def rejected_trips_quarantine(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
) -> DataFrame:
    """Split the raw rows into stored Silver and quarantine tables, and return the quarantined rows.

    Deduplication keeps one row per trip, from the earliest month's file. It aggregates the narrow
    columns, so a heavily duplicated trip does not skew a single task. The wide raw rows are
    filtered by position as they are read and are never shuffled.
    """
    store = open_store(spark, location, config)
    _store_silver_and_quarantine(store, source, config)
    return store.read(QUARANTINE_TABLE).select(
        FILE_NAME, FLEET, *TRIP_SCHEMA, REJECT_REASON
    )


def quarantine_replay(
    spark: SparkSession,
    source: str,
    config: RunConfig = JANUARY_TO_JUNE,
    location: str | None = None,
) -> DataFrame:
    """Move newly valid trips from quarantine to Silver and return before/after quarantine counts.

    A monthly file ends with trips from the next month, which are rejected until the period is
    extended to include it. Raw files are read only if the store is empty, in which case it is
    first initialized with the period ending one month earlier.
    """
    store = open_store(spark, location, config)
    rules = silver_rules(config)
    if not store.has(QUARANTINE_TABLE) and not store.has(SILVER_TABLE):
        previous_month = max(config.last_month - 1, config.passenger_month)
        _store_silver_and_quarantine(
            store, source, replace(config, last_month=previous_month)
        )
    before_df = store.read(QUARANTINE_TABLE)
    valid_df = before_df.filter(passes(rules) & (F.col(REJECT_REASON) != DUPLICATE))
    with temporary_tables(), store.change() as change:
        inserted_df = merge_rows(change, valid_df, config).changes.filter(INSERTED)
        join_key = F.struct(*TRIP_SCHEMA, FLEET)
        keys_df = inserted_df.select(join_key.alias("new"))
        replayed_df = _deduplicate_keep_first(valid_df).join(
            keys_df, join_key == F.col("new"), "left_semi"
        )
        remaining_dfs = (
            df.filter(~F.col(IS_MARKED))
            for df in mark_rows_by_position(before_df, replayed_df)
        )
        _store_quarantine(change, remaining_dfs, rules)
        union_df = union(
            [
                before_df.withColumn("earlier", F.lit(True)),
                change.read(QUARANTINE_TABLE),
            ]
        )
        counts_df = union_df.groupBy(FLEET, REJECT_REASON).agg(
            F.count("earlier").alias("rows_before"),
            F.count_if(F.isnull("earlier")).alias("rows_after"),
        )
        return collect_to_local_table(counts_df)


def raw_rows(quarantine_df: DataFrame, fleet: str) -> DataFrame:
    """Return a fleet's quarantined rows in their original Bronze form, for inspection or repair."""
    return quarantine_df.filter(F.col(FLEET) == fleet).select(
        f"{_raw_column_name(fleet)}.*"
    )


def _raw_column_name(fleet: str) -> str:
    return f"raw_{fleet}"


def _store_silver_and_quarantine(store: Store, source: str, config: RunConfig) -> None:
    rules = silver_rules(config)
    load_results, manifest = open_selected_files(store.spark, source, config)
    fleets = dict.fromkeys(result.file.fleet for result in load_results)
    conformed_df = union(
        _conform_with_positions(load_results, fleet) for fleet in fleets
    )
    valid_df = conformed_df.filter(passes(rules))
    with temporary_tables(), store.change() as change:
        deduped_df, count = materialize_with_count(
            _deduplicate_keep_first(valid_df), "first-copies"
        )
        rebuild_downstream_layers(
            change, store_silver(change, deduped_df, count, manifest), config
        )
        # Retained rows appear twice and cancel out, leaving only the positions of duplicates.
        positions_df = union(df.select(PART, POSITION) for df in (valid_df, deduped_df))
        is_rejected = F.col(IS_MARKED) | first_failed_rule(rules).isNotNull()
        batches = (
            df.filter(is_rejected)
            for df in mark_rows_by_position(conformed_df, positions_df)
        )
        _store_quarantine(change, batches, rules)


def _store_quarantine(
    change: Change, batches: Iterable[DataFrame], rules: Rules
) -> None:
    """Overwrite the quarantine table. Rows that fail no rule are labelled as duplicates."""
    reason = F.coalesce(first_failed_rule(rules), F.lit(DUPLICATE))
    change.drop(QUARANTINE_TABLE)
    for df in batches:
        change.append(
            QUARANTINE_TABLE,
            df.drop(IS_MARKED).withColumn(REJECT_REASON, reason),
            [FLEET],
        )


def _conform_with_positions(
    load_results: list[FileLoadResult], fleet: str
) -> DataFrame:
    """Return a fleet's conformed rows with their source positions and a struct of raw values."""
    row_index = F.col("_metadata.row_index")
    metadata_cols = (FILE_NAME, FILE_MONTH, PART, POSITION)
    bronze_df = union_by_name(
        [
            scan.rows.select(
                "*",
                F.lit(result.file.name).alias(FILE_NAME),
                F.lit(result.file.month).alias(FILE_MONTH),
                F.xxhash64("_metadata.file_path").alias(PART),
                (row_index + result.file.month * _ROWS_PER_PART).alias(POSITION),
            )
            for result in load_results
            if result.file.fleet == fleet
            for scan in result.scans
        ]
    )
    raw_struct = F.struct(
        [quote_identifier(c) for c in bronze_df.columns if c not in metadata_cols]
    )
    typed_cols = conformed_columns(bronze_df.schema, fleet)
    return bronze_df.select(
        *metadata_cols, *typed_cols, raw_struct.alias(_raw_column_name(fleet))
    )


def _deduplicate_keep_first(df: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping each trip's first position and a bitmask of its source files."""
    trips_df = group_trips(df, [*TRIP_SCHEMA, FLEET]).agg(
        F.min_by(PART, POSITION).alias(PART),
        F.min(POSITION).alias(POSITION),
        F.bit_or(file_bit()).alias(HOLDING_FILES),
    )
    return with_month(trips_df)
