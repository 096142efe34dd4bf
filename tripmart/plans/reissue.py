"""Apply a reissued monthly file to stored Silver and restate the marts.

The store tracks the source files of each trip, so no other raw file needs to be read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import FILE_NAME, TRIP_SCHEMA, TOTAL_TRIPS
from tripmart.config import STANDARD, MonthlyFile, RunConfig
from tripmart.operators.cleaning import clean
from tripmart.operators.rules import silver_rules
from tripmart.plans.manifest import read_manifest, build_manifest, write_manifest
from tripmart.plans.marts import Mart, revenue_mart
from tripmart.plans.stored import (
    SILVER_COLUMNS,
    SILVER_TABLE,
    build_silver,
    open_store,
    store_mart,
)
from tripmart.plans.trips import (
    read_gold,
    read_rows,
    read_rows_by_file,
    to_gold,
    with_month,
)
from tripmart.plans.upkeep import DELETED, INSERTED, merge_rows
from tripmart.sources.spines import collect_to_local_table
from tripmart.sources.stacking import union
from tripmart.sources.store import Change, Store
from tripmart.sources.workspace import temporary_tables

CHANGES_TABLE = "silver_changes"
# The file in the standard period that was reissued.
REISSUED_FILE = MonthlyFile("yellow", 2023, 3, "reissue")


def restatement_table(mart: Mart) -> str:
    return f"{mart.name}_restatement"


def superseded_table(mart: Mart) -> str:
    return f"{mart.name}_superseded"


def apply_reissue(
    store: Store, source: str, file: MonthlyFile, config: RunConfig = STANDARD
) -> DataFrame:
    """Replace the month's previous file, if any, with `file` and return the inserts and deletes.

    The changes are also appended to the change log under the next `change_no`. Unchanged months
    are not rewritten, so applying a file is idempotent. Gold and the marts are kept in sync if
    they exist in the store.
    """
    reissue_manifest = build_manifest(store.spark, source, [file], config)
    reissue_df = read_rows_by_file(store.spark, source, [file])
    change_no = store.notes(CHANGES_TABLE).get("changes", 0) + 1
    with temporary_tables(), store.change() as change:
        result = merge_rows(change, reissue_df, config, cleared=[file])
        write_manifest(
            change, SILVER_TABLE, read_manifest(change, SILVER_TABLE) | reissue_manifest
        )
        if (
            result.counts["inserted_rows"]
            or result.deleted_rows
            or not change.has(CHANGES_TABLE)
        ):
            changes_df = result.changes.filter(f"{INSERTED} OR {DELETED}").select(
                F.expr(f"IF({INSERTED}, 'insert', 'delete') AS change_type"),
                *SILVER_COLUMNS,
                F.lit(file.name).alias(FILE_NAME),
                F.lit(change_no).alias("change_no"),
            )
            change.append(CHANGES_TABLE, changes_df)
            change.note(CHANGES_TABLE, "changes", change_no)
            for mart, new_df in result.marts.items():
                _record_restatement(
                    change, mart, store.read(mart.name), new_df, file.name
                )
    return store.read(CHANGES_TABLE).filter(F.col("change_no") == change_no)


def _record_restatement(
    change: Change, mart: Mart, old_df: DataFrame, new_df: DataFrame, superseded_by: str
) -> None:
    """Store each bucket's old and new values, and archive replaced rows with `superseded_by`."""
    comparison_df = change.replace(
        restatement_table(mart), _compare_marts(mart, old_df, new_df)
    )
    superseded_df = comparison_df.filter("restated AND old_trips > 0").select(
        mart.bucket,
        F.col("old_mean").alias(mart.mean),
        F.col("old_trips").alias(TOTAL_TRIPS),
        F.lit(superseded_by).alias("superseded_by"),
    )
    change.append(superseded_table(mart), superseded_df)


def _compare_marts(mart: Mart, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df, new_df = (
        df.selectExpr(
            mart.bucket,
            f"{TOTAL_TRIPS} AS {prefix}_trips",
            f"{mart.mean} AS {prefix}_mean",
        )
        for prefix, df in (("old", old_df), ("new", new_df))
    )
    joined_df = old_df.join(new_df, mart.bucket, "full").fillna(
        0, ["old_trips", "new_trips"]
    )
    return joined_df.selectExpr(
        mart.bucket,
        *("old_trips", "new_trips", "old_mean", "new_mean"),
        "old_trips <> new_trips OR old_mean IS DISTINCT FROM new_mean AS restated",
    )


def reissued_file_merge(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    file: MonthlyFile = REISSUED_FILE,
) -> DataFrame:
    """Merge a reissued file into stored Silver and return the inserted and deleted trips.

    If the store has no Silver table, it is first built from the fleet's original files.
    """
    store = open_store(spark, location, config)
    if not store.has(SILVER_TABLE):
        with store.change() as change:
            build_silver(change, source, config.for_fleets([file.fleet]))
    return apply_reissue(store, source, file, config).select(
        "change_type", *TRIP_SCHEMA
    )


def reissued_file_restatement(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    file: MonthlyFile = REISSUED_FILE,
) -> DataFrame:
    """Restate the stored revenue mart after a file is reissued and return its old and new values.

    If the store has Silver, the reissue is applied there and propagated to the mart. Otherwise the
    mart is rebuilt from raw files. A missing mart is first initialized to its pre-reissue state.
    """
    store = open_store(spark, location, config)
    mart = revenue_mart(config)
    if not store.has(mart.name):
        with store.change() as change:
            if change.has(SILVER_TABLE):
                store_mart(change, mart, to_gold(change.read(SILVER_TABLE)))
            else:
                store_mart(change, mart, read_gold(spark, source, config.for_revenue()))
    old_df = collect_to_local_table(mart.figures(store.read(mart.name)))
    if store.has(SILVER_TABLE):
        apply_reissue(store, source, file, config)
    else:
        with store.change() as change:
            gold_df = _gold_after_reissue(spark, source, file, config.for_revenue())
            _record_restatement(
                change, mart, old_df, store_mart(change, mart, gold_df), file.name
            )
    return _compare_marts(mart, old_df, store.read(mart.name)).withColumnsRenamed(
        {"old_mean": "old_avg_amount", "new_mean": "new_avg_amount"}
    )


def _gold_after_reissue(
    spark: SparkSession, source: str, file: MonthlyFile, config: RunConfig
) -> DataFrame:
    # Read the reissue separately so that it raises an error if unreadable instead of being skipped.
    dfs = [read_rows(spark, source, [file])]
    replaced_file = MonthlyFile(file.fleet, file.year, file.month)
    if other_files := [
        other for other in config.selected_files if other != replaced_file
    ]:
        dfs.append(read_rows(spark, source, other_files))
    return to_gold(with_month(clean(union(dfs), silver_rules(config))))
