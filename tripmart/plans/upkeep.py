"""Incremental merge into stored Silver, shared by all loads, reissues, replays and syncs.

Trips have no primary key, so a correction is a delete plus an insert, and a trip removed from one
file must be retained if another file contains it. A merge therefore compares each trip's lineage
mask (one bit per monthly file) before and after. It reads only the affected partitions and
rewrites only those with deletes. Changes propagate to Gold and the marts if they exist.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.columns import (
    COPIES,
    FLEET,
    HOLDING_FILES,
    MONTH,
    REJECT_REASON,
    TRIP_SCHEMA,
)
from tripmart.config import MonthlyFile, RunConfig
from tripmart.errors import StoreConflictError
from tripmart.functions.hashing import row_hash
from tripmart.operators.cleaning import IS_VALID, with_reject_reason, group_trips
from tripmart.operators.rules import GOLD_RULES, passes, silver_rules
from tripmart.plans.marts import Mart, both_marts
from tripmart.plans.stored import (
    GOLD_TABLE,
    LINEAGE_TABLE,
    SILVER_COLUMNS,
    SILVER_TABLE,
    TRIP_PARTITIONS,
    DEFAULT_LINEAGE_MASK,
    has_mart,
    upsert_mart,
)
from tripmart.plans.trips import file_bit, to_gold, with_month
from tripmart.sources.stacking import union
from tripmart.sources.store import (
    STREAM_BATCH,
    Change,
    Partitions,
    Tables,
    in_partitions,
)
from tripmart.sources.workspace import can_broadcast, materialize_with_metrics

INSERTED, DELETED = "before = 0", "after = 0"
LOAD_COUNTS = {
    "raw_rows": f"sum({COPIES})",
    "rejected_rows": f"sum(IF({IS_VALID}, 0, {COPIES}))",
    "file_duplicates": f"sum(IF({IS_VALID} AND {COPIES} > 0, {COPIES} - 1, 0))",
    "already_stored": f"count_if({COPIES} > 0 AND before <> 0)",
    "inserted_rows": f"count_if({IS_VALID} AND {INSERTED})",
}
_IS_GOLD = " AND ".join(GOLD_RULES.values())
_WAS_UNUSUAL, _IS_UNUSUAL = (
    f"{column} NOT IN (0, {DEFAULT_LINEAGE_MASK})" for column in ("before", "after")
)


@dataclass(frozen=True)
class MergeResult:
    """Trips whose lineage mask changed from `before` to `after`, row counts and updated marts."""

    changes: DataFrame
    counts: dict[str, int]
    deleted_rows: int
    marts: dict[Mart, DataFrame]


def merge_rows(
    change: Change,
    incoming_df: DataFrame,
    config: RunConfig,
    added: Collection[MonthlyFile] = (),
    cleared: Collection[MonthlyFile] = (),
    new_marts: Collection[Mart] = (),
) -> MergeResult:
    """Remove the `cleared` files from all trips' lineage and merge in the conformed `incoming_df`.

    Rows must have a `file_month`. `added` lists the other files that most rows come from. Marts
    in `new_marts` are created if missing. Must be called within `temporary_tables`.
    """
    _check_mergeable(change, config)
    rules = silver_rules(config)
    incoming_df = with_month(incoming_df)
    merge_inputs = [
        with_reject_reason(
            incoming_df.select(*SILVER_COLUMNS, file_bit().alias("gained")), rules
        )
    ]
    merge_inputs += _read_merge_candidates(
        change, incoming_df.filter(passes(rules)), added, cleared
    )
    # A single aggregation deduplicates incoming rows and matches them to stored rows (null-safe).
    before_mask = F.expr(f"coalesce(max({HOLDING_FILES}), max(usual_holders), 0)")
    compared_df = group_trips(
        union(merge_inputs), [*SILVER_COLUMNS, REJECT_REASON]
    ).agg(
        F.expr(
            f"count_if({HOLDING_FILES} IS NULL AND usual_holders IS NULL) AS {COPIES}"
        ),
        before_mask.alias("before"),
        before_mask.bitwiseAND(F.bitwise_not(_file_bitmask(cleared)))
        .bitwiseOR(F.zeroifnull(F.bit_or("gained")))
        .alias("after"),
    )

    # Observe metrics in the write stage, where Spark counts each task once even if it is retried.
    observation = Observation()
    metric_exprs = (
        F.expr(f"coalesce({expr}, 0) AS {name}") for name, expr in LOAD_COUNTS.items()
    )
    changes_df, metrics = materialize_with_metrics(
        compared_df.observe(observation, *metric_exprs)
        .filter("before <> after")
        .drop(REJECT_REASON, COPIES),
        "changes",
        deleted=f"count_if({DELETED})",
        unusual=f"count_if({_IS_UNUSUAL})",
        silver=_collect_partitions_expr(DELETED),
        gold=_collect_partitions_expr(f"{DELETED} AND {_IS_GOLD}"),
        holders=_collect_partitions_expr(_WAS_UNUSUAL),
    )
    inserted_count = observation.get["inserted_rows"]
    inserts_df = changes_df.filter(INSERTED).select(*SILVER_COLUMNS)
    deletes_df = changes_df.filter(DELETED)
    if inserted_count or metrics["silver"] or not change.has(SILVER_TABLE):
        _apply_changes(change, SILVER_TABLE, inserts_df, deletes_df, metrics["silver"])
        if change.has(GOLD_TABLE):
            _apply_changes(
                change, GOLD_TABLE, to_gold(inserts_df), deletes_df, metrics["gold"]
            )
    if metrics["unusual"] or metrics["holders"] or not change.has(LINEAGE_TABLE):
        overrides_df = changes_df.filter(_IS_UNUSUAL).select(
            *SILVER_COLUMNS, F.col("after").alias(HOLDING_FILES)
        )
        _apply_changes(
            change,
            LINEAGE_TABLE,
            overrides_df,
            changes_df.filter(_WAS_UNUSUAL),
            metrics["holders"],
        )
    previous_count = change.notes(SILVER_TABLE).get("rows", 0)
    change.note(
        SILVER_TABLE, "rows", previous_count + inserted_count - metrics["deleted"]
    )

    marts = {
        mart: _update_mart(change, mart, inserts_df, metrics["gold"])
        for mart in both_marts(config)
        if change.has(mart.name) or mart in new_marts
    }
    return MergeResult(changes_df, observation.get, metrics["deleted"], marts)


def _check_mergeable(store: Tables, config: RunConfig) -> None:
    """Raise if a target table is written by a stream or exists without Silver.

    The merge requires that a trip new to Silver is also new to every table it is added to.
    """
    for table in (
        SILVER_TABLE,
        GOLD_TABLE,
        *(mart.name for mart in both_marts(config)),
    ):
        if store.has(table) and (
            STREAM_BATCH in store.notes(table) or not store.has(SILVER_TABLE)
        ):
            raise StoreConflictError(
                f"'{table}' in {store.folder.location} is not fed by loads"
            )


def _file_bitmask(files: Collection[MonthlyFile]) -> Column:
    """Return the lineage mask of the `files` that belong to each row's fleet."""
    bits = (
        F.when(F.col(FLEET) == file.fleet, 1 << file.month).otherwise(0)
        for file in files
    )
    return sum(bits, F.lit(0))


def _collect_partitions_expr(condition: str) -> str:
    return f"collect_set(IF({condition}, struct({', '.join(TRIP_PARTITIONS)}), NULL))"


def _read_merge_candidates(
    store: Tables,
    incoming_df: DataFrame,
    added: Collection[MonthlyFile],
    cleared: Collection[MonthlyFile],
) -> list[DataFrame]:
    """Read a superset of the stored trips whose lineage may change, with their lineage masks.

    The files' own month partitions are read in full. Out-of-month rows are rare, so if their hashes
    can be broadcast, a semi join filters the other partitions to avoid shuffling them in full.
    """
    if not store.has(SILVER_TABLE):
        null_columns = dict.fromkeys(
            (HOLDING_FILES, "usual_holders"), F.lit(None).cast("int")
        )
        return [incoming_df.select(*SILVER_COLUMNS).withColumns(null_columns).limit(0)]
    lineage_df = store.read(LINEAGE_TABLE)
    silver_df = store.read(SILVER_TABLE).withColumn(
        "usual_holders", F.expr(DEFAULT_LINEAGE_MASK)
    )
    existing_df = union([silver_df, lineage_df])
    in_file_partitions = in_partitions(
        TRIP_PARTITIONS, [(f.fleet, f.month) for f in (*added, *cleared)]
    )
    cleared_df = lineage_df.filter(
        _file_bitmask(cleared).bitwiseAND(F.col(HOLDING_FILES)) != 0
    )
    affected_df = union([incoming_df, cleared_df]) if cleared else incoming_df
    out_of_month_df, metrics = materialize_with_metrics(
        affected_df.filter(~in_file_partitions).select(
            *TRIP_PARTITIONS, row_hash(TRIP_SCHEMA).alias("hash")
        ),
        "strays",
        rows="count(*)",
        partitions=_collect_partitions_expr("true"),
    )
    other_months_df = existing_df.filter(
        in_partitions(TRIP_PARTITIONS, metrics["partitions"])
    )
    if can_broadcast(metrics["rows"]):
        hashes_df = F.broadcast(out_of_month_df.select("hash"))
        other_months_df = other_months_df.join(
            hashes_df, row_hash(TRIP_SCHEMA) == F.col("hash"), "left_semi"
        )
    return [existing_df.filter(in_file_partitions), other_months_df]


def _apply_changes(
    change: Change,
    table: str,
    added: DataFrame,
    removed: DataFrame,
    partitions_with_deletes: Partitions,
) -> None:
    """Append the `added` rows and rewrite `partitions_with_deletes` without the `removed` rows."""
    if partitions_with_deletes:
        existing_df = change.read(table).filter(
            in_partitions(TRIP_PARTITIONS, partitions_with_deletes)
        )
        delete_keys_df = removed.select(F.struct(*SILVER_COLUMNS).alias("gone"))
        retained_df = existing_df.join(
            delete_keys_df, F.struct(*SILVER_COLUMNS) == F.col("gone"), "left_anti"
        )
        added = union([retained_df, added])
    change.replace_partitions(table, added, TRIP_PARTITIONS, partitions_with_deletes)


def _update_mart(
    change: Change,
    mart: Mart,
    inserts_df: DataFrame,
    partitions_with_deletes: Partitions,
) -> DataFrame:
    """Add inserted trips to a mart's totals and recompute the months that had deletes.

    A mart that is missing, or was stored for another fleet or month, is built from all of Silver.
    """
    if not has_mart(change, mart):
        return upsert_mart(change, mart, to_gold(change.read(SILVER_TABLE)))
    stale_months = [
        month
        for fleet, month in partitions_with_deletes
        if mart.slice_value in (fleet, month)
    ]
    if not stale_months:
        return upsert_mart(change, mart, to_gold(inserts_df))
    is_stale = F.col(MONTH).isin(stale_months)
    trips_df = union(
        [change.read(SILVER_TABLE).filter(is_stale), inserts_df.filter(~is_stale)]
    )
    retain_condition = ~is_stale if mart.bucket == MONTH else F.lit(False)
    return upsert_mart(change, mart, to_gold(trips_df), retain_condition)
