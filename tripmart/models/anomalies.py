"""Peer-group anomaly detection for meter faults that pass all static validation rules."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import (
    AMOUNT,
    DISTANCE,
    FLEET,
    DISTANCE_SCHEMA,
    PICKUP,
    ROUTE_SCHEMA,
    TRIP_SCHEMA,
)
from tripmart.config import STANDARD, RunConfig
from tripmart.functions import labels
from tripmart.functions.clock import trip_minutes
from tripmart.functions.scales import log_bucket
from tripmart.operators.cleaning import group_trips
from tripmart.operators.peers import with_peer_z_scores
from tripmart.plans.trips import read_valid_rows
from tripmart.sources.workspace import materialize

ANOMALY_THRESHOLD = 5.0
# The grouping columns that define the peer group for each signal.
_PEER_GROUP_KEYS = {
    "amount": (FLEET, "distance_band", "duration_band"),
    "duration": ("distance_band", "day_period"),
    "distance": tuple(ROUTE_SCHEMA),
}
# Applied on the log scale, so differences under 10% never exceed one standard deviation.
_MIN_STD_DEV = 0.1


def _log_magnitude(value: Column) -> Column:
    """Return log1p of the absolute value, so a refund has the same magnitude as its charge."""
    return F.log1p(F.abs(value))


def trip_anomaly_scores(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    largest_peer: float = 1e6,
) -> DataFrame:
    """Score each metered Silver trip for inconsistent amount, duration, distance and zones.

    Three z-scores are computed: amount given distance and duration, duration given distance and
    time of day, and distance given the pickup and dropoff zones. A missing value gives a null
    z-score. `anomaly_score` is their Euclidean norm, and `main_signal` names the one with the
    largest magnitude. If duplicates of a trip differ in distance or zones, the one with the
    greatest distance is kept.

    Each trip is scored on its own uncapped values. Values are capped at `largest_peer` when
    computing peer statistics, so one extreme outlier cannot mask other faults in its peer group.
    """
    valid_df = read_valid_rows(
        spark,
        source,
        config.for_metered(),
        TRIP_SCHEMA | DISTANCE_SCHEMA | ROUTE_SCHEMA,
    )
    silver = (
        group_trips(valid_df, [*TRIP_SCHEMA, FLEET])
        .agg(F.max(F.struct(DISTANCE, *ROUTE_SCHEMA)).alias("route"))
        .select(FLEET, *TRIP_SCHEMA, "route.*", trip_minutes().alias("trip_minutes"))
    )
    minutes = F.col("trip_minutes")
    miles = F.col(DISTANCE)
    trips = materialize(silver, "routed-trips").withColumns(
        {
            "amount": _log_magnitude(F.col(AMOUNT)),
            "duration": _log_magnitude(minutes),
            "distance": _log_magnitude(miles),
            "distance_band": log_bucket(miles, 2),
            "duration_band": log_bucket(minutes, 1),
            "day_period": labels.day_period(F.hour(PICKUP)),
        }
    )
    abs_z_scores = {
        signal: F.abs(F.zeroifnull(f"{signal}_z")) for signal in _PEER_GROUP_KEYS
    }
    score = F.sqrt(sum(z * z for z in abs_z_scores.values()))
    main_signal = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in abs_z_scores.items()
        )
    )
    return with_peer_z_scores(
        trips, _PEER_GROUP_KEYS, _MIN_STD_DEV, math.log1p(largest_peer)
    ).select(
        *silver.columns,
        *(f"{signal}_z" for signal in _PEER_GROUP_KEYS),
        score.alias("anomaly_score"),
        main_signal["name"].alias("main_signal"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )
