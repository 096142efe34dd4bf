"""The zone lookup table, stored with the monthly files. Trips may reference unlisted zones."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.files import read_table

ZONES_FILE = "taxi_zones.parquet"
ZONE_ID = "locationid"
UNKNOWN_BOROUGH = "Unknown"


def read_zones(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per `locationid`, with its `borough` and `zone_name`."""
    return read_table(spark, source, ZONES_FILE).select(ZONE_ID, "borough", "zone_name")


def read_service_zone_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return each `locationid` with a non-null service zone, which excludes placeholder zones."""
    return (
        read_table(spark, source, ZONES_FILE)
        .filter("service_zone IS NOT NULL")
        .select(ZONE_ID)
    )
