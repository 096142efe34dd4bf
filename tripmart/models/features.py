"""Features shared by multiple models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.columns import HOUR, PICKUP
from tripmart.functions.clock import is_weekend

WEEKEND = "is_weekend"


def with_time_of_week(trips: DataFrame) -> DataFrame:
    return trips.withColumns({HOUR: F.hour(PICKUP), WEEKEND: is_weekend(PICKUP)})
