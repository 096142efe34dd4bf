"""Gold: a single table of business-valid trips, shared by all metrics and models."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import STANDARD, RunConfig
from tripmart.plans.bronze import publish_bronze
from tripmart.plans.silver import publish_lazy_silver
from tripmart.plans.trips import to_gold
from tripmart.sources.views import GOLD_VIEW, SILVER_VIEW, publish, read_view


def publish_gold(spark: SparkSession) -> DataFrame:
    """Filter the published Silver table to business-valid trips and publish them as Gold."""
    return publish(to_gold(read_view(spark, SILVER_VIEW)), GOLD_VIEW)


def gold_trips(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Publish all three layers and return the Gold trips.

    Fleets that do not report amounts or passenger counts have no Gold trips. Refunds are dropped
    but do not cancel the trips they reverse.
    """
    publish_bronze(spark, source, config)
    publish_lazy_silver(spark, config)
    return publish_gold(spark)
