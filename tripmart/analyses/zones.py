"""Pickup and dropoff zone analyses. Zone names are joined after aggregation to avoid join skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    DROPOFF_ZONE,
    FLEET,
    MONTH,
    PICKUP_ZONE_SCHEMA,
    PICKUP_ZONE,
    ROUTE_SCHEMA,
    TIME_SCHEMA,
    TRIP_SCHEMA,
    TOTAL_TRIPS,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import clock, money
from tripmart.operators.pagerank import page_rank
from tripmart.plans.trips import filter_by_month, read_gold, read_silver
from tripmart.sources.zones import UNKNOWN_BOROUGH, ZONE_ID, read_zones


def top_zones_by_month(
    spark: SparkSession, source: str, config: RunConfig = STANDARD, top: int = 10
) -> DataFrame:
    """Return the top pickup zones by revenue per fleet and month, with names and revenue shares.

    The monthly total is ranked together with the zones and sorts first, at rank 0. This gives the
    shares without a second pass and lets each task keep only its local top rows.
    """
    trips = read_gold(
        spark, source, config.for_metered(), TRIP_SCHEMA | PICKUP_ZONE_SCHEMA
    )
    keys = [FLEET, MONTH, PICKUP_ZONE]
    zone_totals = (
        trips.filter(F.col(PICKUP_ZONE).isNotNull())
        .groupBy(keys)
        .agg(
            F.count("*").alias(TOTAL_TRIPS), money.partial_sum(AMOUNT).alias("amounts")
        )
    )
    with_monthly_totals = zone_totals.groupingSets([keys, [FLEET, MONTH]], *keys).agg(
        F.sum(TOTAL_TRIPS).alias(TOTAL_TRIPS),
        money.merge_partial_sums("amounts").alias("revenue"),
    )
    rank_window = Window.partitionBy(FLEET, MONTH).orderBy(
        F.col(PICKUP_ZONE).isNotNull(), F.desc("revenue"), PICKUP_ZONE
    )
    top_zones = (
        with_monthly_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top + 1)
        .withColumn(
            "revenue_share", F.col("revenue") / F.first("revenue").over(rank_window)
        )
        .withColumn("zone_rank", F.col("place") - 1)
        .filter(F.col("zone_rank") > 0)
    )
    zone_lookup = read_zones(spark, source)
    return top_zones.join(
        zone_lookup, F.col(PICKUP_ZONE) == F.col(ZONE_ID), "left"
    ).select(
        FLEET,
        MONTH,
        "zone_rank",
        PICKUP_ZONE,
        "borough",
        "zone_name",
        TOTAL_TRIPS,
        "revenue",
        "revenue_share",
    )


def borough_flows(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Return trip counts and average duration per fleet and borough pair in the passenger month."""
    trips = filter_by_month(
        read_silver(spark, source, config, TRIP_SCHEMA | ROUTE_SCHEMA),
        config.passenger_month,
    )
    routes = trips.groupBy(FLEET, *ROUTE_SCHEMA).agg(
        F.count("*").alias(TOTAL_TRIPS), F.sum(clock.trip_seconds()).alias("seconds")
    )
    zone_lookup = read_zones(spark, source).select(ZONE_ID, "borough")
    borough_cols = {PICKUP_ZONE: "pickup_borough", DROPOFF_ZONE: "dropoff_borough"}
    for zone_col, borough_col in borough_cols.items():
        routes = routes.join(zone_lookup.toDF(zone_col, borough_col), zone_col, "left")
    flows = (
        routes.fillna(UNKNOWN_BOROUGH, list(borough_cols.values()))
        .groupBy(FLEET, *borough_cols.values())
        .agg(
            F.sum(TOTAL_TRIPS).alias(TOTAL_TRIPS),
            (F.sum("seconds") / F.sum(TOTAL_TRIPS) / 60).alias("avg_minutes"),
        )
    )
    origin_total = F.sum(TOTAL_TRIPS).over(Window.partitionBy(FLEET, "pickup_borough"))
    return flows.withColumn("origin_share", F.col(TOTAL_TRIPS) / origin_total)


def zone_flow_rank(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Compute each zone's PageRank on the route graph, weighted by trip count across all fleets."""
    trips = read_silver(spark, source, config, TIME_SCHEMA | ROUTE_SCHEMA).dropna(
        subset=list(ROUTE_SCHEMA)
    )
    edges = (
        trips.groupBy(PICKUP_ZONE, DROPOFF_ZONE)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).withColumnsRenamed(
        {"node": ZONE_ID, "weight_out": "trips_out", "weight_in": "trips_in"}
    )
