"""Reconcile stored tables with the raw files after batch loads, streaming runs or restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import STANDARD, RunConfig
from tripmart.functions.hashing import row_hash
from tripmart.operators.cleaning import clean
from tripmart.operators.rules import silver_rules
from tripmart.plans.manifest import read_manifest
from tripmart.plans.marts import both_marts
from tripmart.plans.stored import GOLD_TABLE, SILVER_TABLE, TRIP_PARTITIONS, open_store
from tripmart.plans.sync import sync_store
from tripmart.plans.trips import read_rows, to_gold, with_month
from tripmart.sources.stacking import union


def compare_tables(
    expected_df: DataFrame, stored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return both row counts per group and whether the rows match on the columns of `expected_df`.

    Each side is aggregated to a count and an order-independent checksum, so only aggregates are
    shuffled.
    """
    slice_label = F.concat_ws(
        "/", *(F.col(name).cast("string") for name in group_cols)
    ).alias("table_slice")
    summary_dfs = [
        df.groupBy(*group_cols).agg(
            F.count("*").alias(f"{side}_rows"),
            F.bit_xor(row_hash(expected_df.columns)).alias(f"{side}_checksum"),
        )
        for side, df in (("expected", expected_df), ("stored", stored_df))
    ]
    joined_df = summary_dfs[0].join(summary_dfs[1], list(group_cols), "full").fillna(0)
    is_match = F.expr(
        "expected_rows = stored_rows AND expected_checksum = stored_checksum"
    )
    return joined_df.select(
        slice_label, "expected_rows", "stored_rows", is_match.alias("in_step")
    )


def layer_reconciliation(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
) -> DataFrame:
    """Reconcile stored Silver with its source files, and Gold and the marts with Silver.

    Source files include backfills, and a reissue supersedes the file it replaced. If Silver was
    written by a stream, the selected files are used. A missing table is reported as one row with
    the slice "absent". An empty store is first populated by a sync and then reconciled.
    """
    store = open_store(spark, location, config)
    marts = both_marts(config)
    if not any(
        map(store.has, (SILVER_TABLE, GOLD_TABLE, *(mart.name for mart in marts)))
    ):
        sync_store(store, source, config)
    loaded_files = [entry.file for entry in read_manifest(store, SILVER_TABLE).values()]
    source_df = read_rows(spark, source, loaded_files or config.selected_files)
    silver_df = with_month(clean(source_df, silver_rules(config)))
    gold_df = to_gold(
        store.read(SILVER_TABLE) if store.has(SILVER_TABLE) else silver_df
    )
    expectations = {
        SILVER_TABLE: (silver_df, TRIP_PARTITIONS),
        GOLD_TABLE: (gold_df, TRIP_PARTITIONS),
        **{mart.name: (mart.build(gold_df), [mart.bucket]) for mart in marts},
    }

    def reconcile_table(
        table_name: str, expected_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        if store.has(table_name):
            return compare_tables(expected_df, store.read(table_name), group_cols)
        return expected_df.selectExpr(
            "'absent' AS table_slice",
            "count(*) AS expected_rows",
            "0L AS stored_rows",
            "false AS in_step",
        )

    return union(
        reconcile_table(table_name, *expectation).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, expectation in expectations.items()
    )
