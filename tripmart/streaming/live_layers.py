"""Streaming jobs for Bronze, Silver, the quality audit and refund matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    FILE_NAME,
    FLEET,
    PASSENGERS,
    PICKUP,
    REJECT_REASON,
    TIME_SCHEMA,
    TRIP_SCHEMA,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.operators.rules import first_failed_rule, silver_rules
from tripmart.plans.stored import SILVER_TABLE, TRIP_PARTITIONS, bronze_table
from tripmart.plans.trips import with_month
from tripmart.sources.layouts import conformed_columns
from tripmart.sources.spines import build_fleet_spine
from tripmart.sources.stacking import union_by_name, union
from tripmart.sources.store import Change
from tripmart.streaming.arrivals import AVAILABLE_NOW, SourceStreams, Pacing
from tripmart.streaming.sightings import (
    deduplicate_stream,
    is_new,
    aggregate_seen_range,
    was_seen,
    with_batch_time,
)
from tripmart.streaming.sink import stream_to_table

AUDIT_TABLE = "quality_audit"
REFUNDED_TABLE = "refunded_trips"


def stream_bronze_landing(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Append the revenue fleet's raw rows to the Bronze table and return per-file statistics."""
    fleet = config.revenue_fleet
    arrivals = SourceStreams(spark, source, config.for_revenue(), pacing)

    def append_batch(change: Change, batch_df: DataFrame) -> None:
        change.append(bronze_table(fleet), batch_df)

    bronze_df = stream_to_table(
        arrivals,
        _union_raw_streams,
        bronze_table(fleet),
        append_batch,
        config,
        location,
    )
    typed_cols = conformed_columns(
        bronze_df.schema, fleet, {**TIME_SCHEMA, PASSENGERS: "double"}
    )
    airport_fee = (
        F.col("airport_fee") if "airport_fee" in bronze_df.columns else F.lit(None)
    )
    by_file = bronze_df.select(
        FILE_NAME, *typed_cols, airport_fee.alias("airport_fee")
    ).groupBy(FILE_NAME)
    return by_file.agg(
        F.count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.sum(PASSENGERS).alias("passenger_sum"),
        F.count("airport_fee").alias("airport_fee_rows"),
    )


def _union_raw_streams(arrivals: SourceStreams) -> DataFrame:
    streams = arrivals.files().items()
    return union_by_name(
        [df.withColumn(FILE_NAME, F.lit(file.name)) for file, df in streams]
    )


def stream_silver_trips(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and deduplicate incoming trips of all fleets and append them to the Silver table."""

    def deduplicate_valid_trips(arrivals: SourceStreams) -> DataFrame:
        return deduplicate_stream(arrivals.passing())

    def append_batch(change: Change, batch_df: DataFrame) -> None:
        change.append(SILVER_TABLE, with_month(batch_df), TRIP_PARTITIONS)

    arrivals = SourceStreams(spark, source, config, pacing)
    return stream_to_table(
        arrivals, deduplicate_valid_trips, SILVER_TABLE, append_batch, config, location
    )


def stream_quality_audit(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Update the per-fleet quality audit table so that counts reconcile after every micro-batch.

    Every row increments a running count for its fleet and validation outcome. Valid rows also
    update a per-trip state entry, which distinguishes new trips from duplicates.
    """
    reasons = list(silver_rules(config))

    def merge_batch(change: Change, batch_df: DataFrame) -> None:
        existing_df = change.read(AUDIT_TABLE) if change.has(AUDIT_TABLE) else None
        change.replace(
            AUDIT_TABLE,
            _merge_audit_updates(batch_df, existing_df, reasons, config.fleets),
        )

    arrivals = SourceStreams(spark, source, config, pacing)
    return stream_to_table(
        arrivals, _build_audit_updates, AUDIT_TABLE, merge_batch, config, location
    )


def _build_audit_updates(arrivals: SourceStreams) -> DataFrame:
    df = arrivals.rows().withColumn(
        REJECT_REASON, first_failed_rule(silver_rules(arrivals.config))
    )
    is_valid = F.col(REJECT_REASON).isNull()
    is_count = F.col("is_count")
    exploded_df = (
        df.withColumn("is_count", F.explode(F.lit([True, False])))
        .filter(is_count | is_valid)
        .withColumns({name: F.when(~is_count, F.col(name)) for name in TRIP_SCHEMA})
    )
    return (
        with_batch_time(exploded_df)
        .groupBy(FLEET, REJECT_REASON, *TRIP_SCHEMA)
        .agg(
            F.count_if(is_count).alias("rows"),
            aggregate_seen_range(~is_count).alias("seen"),
        )
        .select(
            FLEET, REJECT_REASON, "rows", is_new(F.col("seen")).alias("is_new_trip")
        )
    )


def _merge_audit_updates(
    updates_df: DataFrame,
    existing_df: DataFrame | None,
    reasons: list[str],
    fleets: tuple[str, ...],
) -> DataFrame:
    """Merge running counts by max, since they only increase, and add new trips to `clean_rows`."""
    outcome = F.coalesce(REJECT_REASON, F.lit("passing_rows"))
    outcomes = [*reasons, "passing_rows"]
    dfs = [
        build_fleet_spine(updates_df.sparkSession, fleets),
        updates_df.select(
            FLEET,
            *(F.when(outcome == name, F.col("rows")).alias(name) for name in outcomes),
            F.col("is_new_trip").cast("bigint").alias("clean_rows"),
        ),
    ]
    if existing_df is not None:
        dfs.append(
            existing_df.withColumn(
                "passing_rows", F.col("duplicates") + F.col("clean_rows")
            )
        )
    counts = {name: F.zeroifnull(F.max(name)) for name in outcomes}
    clean_rows = F.zeroifnull(F.sum("clean_rows"))
    by_fleet = union(dfs).groupBy(FLEET)
    return by_fleet.agg(
        sum(counts.values()).alias("raw_rows"),
        *(counts[reason].alias(reason) for reason in reasons),
        (counts["passing_rows"] - clean_rows).alias("duplicates"),
        clean_rows.alias("clean_rows"),
    )


def stream_refund_matching(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Store each fully refunded trip once, as soon as both its charge and its refund have arrived.

    The state key uses the absolute amount, so the charge and refund can arrive in either order.
    """

    def append_batch(change: Change, batch_df: DataFrame) -> None:
        change.append(REFUNDED_TABLE, batch_df)

    arrivals = SourceStreams(spark, source, config.for_revenue(), pacing)
    return stream_to_table(
        arrivals,
        _get_new_refund_matches,
        REFUNDED_TABLE,
        append_batch,
        config,
        location,
    )


def _get_new_refund_matches(arrivals: SourceStreams) -> DataFrame:
    amount = F.col(AMOUNT)
    is_charge = F.col("is_charge")
    nonzero_df = arrivals.passing().filter(amount != 0)
    abs_amount_df = with_batch_time(nonzero_df).withColumns(
        {"is_charge": amount > 0, AMOUNT: F.abs(amount)}
    )
    trips_df = abs_amount_df.groupBy(*TRIP_SCHEMA).agg(
        aggregate_seen_range(is_charge).alias("charge"),
        aggregate_seen_range(~is_charge).alias("refund"),
    )
    charge, refund = F.col("charge"), F.col("refund")
    is_new_match = (
        was_seen(charge) & was_seen(refund) & (is_new(charge) | is_new(refund))
    )
    return trips_df.filter(is_new_match).select(*TRIP_SCHEMA)
