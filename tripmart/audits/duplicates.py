"""Audits of exact duplicates, partial duplicates and near-duplicates with shifted timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    COPIES,
    DROPOFF,
    FILE_MONTH,
    FLEET,
    PICKUP,
    ROUTE_SCHEMA,
    TIME_SCHEMA,
    TRIP_SCHEMA,
    VENDOR,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import clock
from tripmart.functions.names import quote_identifier
from tripmart.operators.cleaning import group_trips
from tripmart.operators.proximity import find_proximity_clusters
from tripmart.operators.rules import passes, silver_rules
from tripmart.plans.bronze import union_files_by_fleet
from tripmart.plans.trips import file_bit, read_rows_by_file, read_silver
from tripmart.sources.files import open_files
from tripmart.sources.layouts import conformed_columns
from tripmart.sources.spines import fill_spine, build_fleet_spine
from tripmart.sources.stacking import union

RESEND_WINDOW_SECONDS = 10
# Columns that do not change when a trip is resent.
_RESEND_KEY = {VENDOR: "bigint", **ROUTE_SCHEMA, AMOUNT: "double"}


def duplicate_groups(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Return the Silver trips delivered more than once, with their copy counts and source files."""
    files = config.selected_files
    file_name_map = F.map_from_arrays(
        F.lit([f"{file.fleet} {file.month}" for file in files]),
        F.lit([f.name for f in files]),
    )

    def get_file_name(month: Column) -> Column:
        return file_name_map[F.concat_ws(" ", FLEET, month.cast("string"))]

    rows = read_rows_by_file(spark, source, files).filter(passes(silver_rules(config)))
    metrics = {
        COPIES: F.count("*"),
        "file_count": F.bit_count(F.bit_or(file_bit())),
        "first_file": get_file_name(F.min(FILE_MONTH)),
        "last_file": get_file_name(F.max(FILE_MONTH)),
    }
    trips = group_trips(rows, [FLEET, *TRIP_SCHEMA]).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return trips.filter(F.col(COPIES) > 1).select(FLEET, *TRIP_SCHEMA, *metrics)


def full_row_dedup_audit(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Count exact duplicates separately from distinct records merged by Silver's five-column key."""
    is_valid = passes(silver_rules(config))

    def count_record_copies(fleet: str, df: DataFrame) -> DataFrame:
        raw_cols = [quote_identifier(name) for name in df.columns]
        copy_counts = df.groupBy(raw_cols).agg(F.count("*").alias(COPIES))
        return copy_counts.select(*conformed_columns(df.schema, fleet), COPIES).filter(
            is_valid
        )

    bronze_by_fleet = union_files_by_fleet(
        open_files(spark, source, config.selected_files)
    )
    all_records = union(
        count_record_copies(fleet, df) for fleet, df in bronze_by_fleet.items()
    )
    trips = group_trips(all_records, [FLEET, *TRIP_SCHEMA]).agg(
        F.sum(COPIES).alias(COPIES), F.count("*").alias("records")
    )
    valid_count = F.sum(COPIES)
    distinct_count = F.sum("records")
    silver_count = F.count("*")
    counts = trips.groupBy(FLEET).agg(
        valid_count.alias("passing_rows"),
        distinct_count.alias("distinct_records"),
        silver_count.alias("silver_rows"),
        (valid_count - distinct_count).alias("exact_repeats"),
        (distinct_count - silver_count).alias("merged_records"),
    )
    return fill_spine(build_fleet_spine(spark, config.fleets), counts)


def resent_trip_clusters(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Find paid trips resent with slightly shifted timestamps, which Silver does not deduplicate.

    Records are linked if they match on vendor, zones and amount, and their pickup and dropoff
    times are each within ten seconds. Every record in a connected component is returned with the
    timestamps of the component's earliest record. Distinct records are searched in 30-minute
    buckets, which bounds the rows per task for meters that report whole seconds.
    """
    keys = [FLEET, *_RESEND_KEY]
    period_start = clock.midnight(config.start)
    records = read_silver(
        spark, source, config.for_metered(), _RESEND_KEY | TIME_SCHEMA
    )
    points = records.filter(F.col(AMOUNT) > 0).select(
        *keys,
        clock.micros_since(config.start, PICKUP).alias("x"),
        clock.micros_since(config.start, DROPOFF).alias("y"),
    )

    def offset_to_timestamp(offset_col: str) -> Column:
        return F.timestamp_add("MICROSECOND", offset_col, period_start)

    return find_proximity_clusters(
        points.dropna(subset=keys), keys, RESEND_WINDOW_SECONDS * clock.SECOND
    ).select(
        *keys,
        offset_to_timestamp("x").alias(PICKUP),
        offset_to_timestamp("y").alias(DROPOFF),
        "cluster_size",
        offset_to_timestamp("first_x").alias("kept_pickup"),
        offset_to_timestamp("first_y").alias("kept_dropoff"),
    )
