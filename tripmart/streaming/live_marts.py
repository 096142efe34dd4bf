"""Incrementally update marts from streams. Each batch adds its new trips to the stored totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    FLEET,
    PICKUP_ZONE_SCHEMA,
    PICKUP,
    PICKUP_ZONE,
    TIME_SCHEMA,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import RIDE_APP_FLEET, STANDARD, RunConfig
from tripmart.functions.clock import trip_seconds
from tripmart.plans.marts import Mart, passenger_mart, revenue_mart
from tripmart.plans.stored import upsert_mart
from tripmart.plans.trips import to_gold, with_month
from tripmart.sources.stacking import union
from tripmart.sources.store import Change
from tripmart.sources.workspace import materialize
from tripmart.streaming.arrivals import AVAILABLE_NOW, SourceStreams, Pacing
from tripmart.streaming.sightings import deduplicate_stream
from tripmart.streaming.sink import stream_to_table

ZONE_DEMAND_TABLE = "zone_demand"
_WINDOW_DAY = "window_day"
_ZONE_WINDOW_KEYS = (PICKUP_ZONE, "window_start", "window_end")


def _maintain_mart(
    arrivals: SourceStreams, mart: Mart, config: RunConfig, location: str | None
) -> DataFrame:
    def build_trip_stream(arrivals: SourceStreams) -> DataFrame:
        """Filter to the mart's trips before deduplicating, so only they enter the state store."""
        filtered_df = to_gold(with_month(arrivals.passing())).filter(mart.covers())
        return deduplicate_stream(filtered_df.select(FLEET, *TRIP_SCHEMA))

    def upsert_batch(change: Change, batch_df: DataFrame) -> None:
        upsert_mart(change, mart, to_gold(with_month(batch_df)))

    return mart.figures(
        stream_to_table(
            arrivals, build_trip_stream, mart.name, upsert_batch, config, location
        )
    )


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the revenue mart, correcting earlier months for late-arriving trips."""
    arrivals = SourceStreams(spark, source, config.for_revenue(), pacing)
    return _maintain_mart(arrivals, revenue_mart(config), config, location)


def stream_hourly_passengers(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the passenger mart from the metered fleets' streams."""
    arrivals = SourceStreams(spark, source, config.for_metered(), pacing)
    return _maintain_mart(arrivals, passenger_mart(config), config, location)


def stream_zone_demand(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    location: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate ride-app demand per pickup zone over one-hour windows sliding every 30 minutes."""
    arrivals = SourceStreams(spark, source, config.for_fleets([RIDE_APP_FLEET]), pacing)
    demand_df = stream_to_table(
        arrivals,
        _deduplicate_rides,
        ZONE_DEMAND_TABLE,
        _upsert_zone_demand,
        config,
        location,
    )
    avg_minutes = F.col("seconds") / F.col(TOTAL_TRIPS) / 60
    return demand_df.select(
        *_ZONE_WINDOW_KEYS, TOTAL_TRIPS, avg_minutes.alias("avg_minutes")
    )


def _deduplicate_rides(arrivals: SourceStreams) -> DataFrame:
    schema = TIME_SCHEMA | PICKUP_ZONE_SCHEMA
    return deduplicate_stream(
        arrivals.passing(schema).select(*schema).dropna(subset=[PICKUP_ZONE])
    )


def _upsert_zone_demand(change: Change, trips: DataFrame) -> None:
    """Merge new trips into the stored window totals, overwriting only affected day partitions."""
    windowed_df = trips.withColumn(
        "window", F.window(PICKUP, "1 hour", "30 minutes")
    ).select(
        PICKUP_ZONE,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.lit(1).cast("bigint").alias(TOTAL_TRIPS),
        trip_seconds().alias("seconds"),
    )
    totals_df, affected_days = _sum_windows(windowed_df), []
    if change.has(ZONE_DEMAND_TABLE):
        batch_totals_df = materialize(totals_df, "zone-demand")
        affected_days = batch_totals_df.agg(F.collect_set(_WINDOW_DAY)).first()[0]
        existing_df = change.read(ZONE_DEMAND_TABLE).filter(
            F.col(_WINDOW_DAY).isin(affected_days)
        )
        totals_df = _sum_windows(union([batch_totals_df, existing_df]))
    # A day has at most 48 rows per zone regardless of trip volume, so write one file per day.
    partitioned_df = totals_df.repartition(_WINDOW_DAY)
    change.replace_partitions(
        ZONE_DEMAND_TABLE,
        partitioned_df,
        [_WINDOW_DAY],
        [(day,) for day in affected_days],
    )


def _sum_windows(df: DataFrame) -> DataFrame:
    totals_df = df.groupBy(*_ZONE_WINDOW_KEYS).agg(
        *(F.sum(c).alias(c) for c in (TOTAL_TRIPS, "seconds"))
    )
    return totals_df.withColumn(_WINDOW_DAY, F.to_date("window_start"))
