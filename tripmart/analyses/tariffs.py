"""Price comparison between metered cabs and ride apps on comparable rides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.analyses.charges import TIP_AMOUNT
from tripmart.analyses.revenue import RIDE_APP_FARE
from tripmart.columns import AMOUNT, HOUR, PICKUP, ROUTE_SCHEMA, TIME_SCHEMA
from tripmart.config import RIDE_APP_FLEET, STANDARD, RunConfig
from tripmart.functions import clock, money
from tripmart.operators.cleaning import deduplicate
from tripmart.operators.filters import filter_without_pushdown
from tripmart.operators.nearest import join_nearest
from tripmart.plans.trips import filter_by_month, read_valid_rows
from tripmart.sources.workspace import broadcast_if_small
from tripmart.sources.zones import ZONE_ID, read_service_zone_ids

# Mandatory ride-app charges on top of the base fare. Both cab and app prices exclude tips.
_APP_CHARGES = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee")


def matched_ride_prices(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    within_minutes: int = 60,
) -> DataFrame:
    """Compare each cab ride's price with that of the app ride nearest in time on the same route.

    Covers rides between service zones in `config.passenger_month`, priced without tips. For each
    pickup hour, returns the number of cab rides, how many have a match, how many are cheaper than
    their match, and the average prices of the matched pairs.
    """
    zones = read_service_zone_ids(spark, source)
    zones = broadcast_if_small(zones, zones.count())

    def read_priced_rides(
        fleet: str, fare_col: str, sign: str, adjustment_cols: Sequence[str]
    ) -> DataFrame:
        schema = (
            TIME_SCHEMA
            | ROUTE_SCHEMA
            | dict.fromkeys([fare_col, *adjustment_cols], "double")
        )
        rows = read_valid_rows(spark, source, config.for_fleets([fleet]), schema)
        rows = filter_by_month(rows, config.passenger_month).filter(F.col(fare_col) > 0)
        for zone_col in ROUTE_SCHEMA:
            rows = rows.join(zones, F.col(zone_col) == F.col(ZONE_ID), "left_semi")
        price = money.row_sum(
            [
                fare_col,
                *(f"{sign}coalesce({col_name}, 0)" for col_name in adjustment_cols),
            ]
        )
        priced = rows.select(*TIME_SCHEMA, *ROUTE_SCHEMA, price.alias("price"))
        deduplicated = deduplicate(
            filter_without_pushdown(priced, "price", F.col("price") > 0)
        )
        return deduplicated.withColumn(
            "moment", clock.micros_since(config.start, PICKUP)
        )

    cab_rides = read_priced_rides(config.revenue_fleet, AMOUNT, "-", [TIP_AMOUNT])
    cab_rides = cab_rides.select(
        *ROUTE_SCHEMA, "moment", F.hour(PICKUP).alias(HOUR), F.col("price").alias("cab")
    )
    app_rides = read_priced_rides(
        RIDE_APP_FLEET, RIDE_APP_FARE, "+", _APP_CHARGES
    ).withColumnRenamed("price", "app")
    pairs = join_nearest(
        cab_rides,
        app_rides,
        list(ROUTE_SCHEMA),
        "moment",
        "app",
        within_minutes * clock.MINUTE,
    )
    match_count = F.count("app")
    by_hour = pairs.withColumn(
        "matched_cab", F.expr("IF(app IS NULL, NULL, cab)")
    ).groupBy(HOUR)
    return by_hour.agg(
        F.count("*").alias("cab_rides"),
        match_count.alias("matched_rides"),
        F.count_if(F.col("cab") < F.col("app")).alias("cab_cheaper"),
        F.try_divide(money.exact_sum("matched_cab"), match_count).alias(
            "avg_cab_price"
        ),
        F.try_divide(money.exact_sum("app"), match_count).alias("avg_app_price"),
    )
