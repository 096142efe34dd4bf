"""Enforce the trip schema on a feed whose columns are all strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart.columns import REJECT_REASON, TRIP_SCHEMA
from tripmart.config import STANDARD, RunConfig
from tripmart.functions.casts import safe_cast
from tripmart.operators.rules import first_failed_rule, silver_rules
from tripmart.sources.files import read_table
from tripmart.sources.layouts import conform

TEXT_FEED = "yellow_text_export.parquet"
_CAST_OUTCOMES = ("null_values", "blank_values", "converted_values", "failed_values")
_NULL, _BLANK, _CONVERTED, _FAILED = range(len(_CAST_OUTCOMES))


def text_trips_conform(
    spark: SparkSession,
    source: str,
    config: RunConfig = STANDARD,
    feed: str = TEXT_FEED,
) -> DataFrame:
    """Cast a text feed to the trip schema, nulling bad values, and add the first failed rule."""
    trips_df = conform(read_table(spark, source, feed), feed.partition("_")[0])
    return trips_df.select(
        *TRIP_SCHEMA, first_failed_rule(silver_rules(config)).alias(REJECT_REASON)
    )


def text_cast_failures(
    spark: SparkSession, source: str, feed: str = TEXT_FEED
) -> DataFrame:
    """Count nulls, blanks, successful casts and failed casts for each column."""
    outcomes_df = read_table(spark, source, feed).select(
        *(
            _cast_outcome(name, data_type).alias(name)
            for name, data_type in TRIP_SCHEMA.items()
        ),
        *(F.length(name).alias(f"{name}_length") for name in TRIP_SCHEMA),
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                F.expr(f"count_if({name} = {code}) AS {label}")
                for code, label in enumerate(_CAST_OUTCOMES)
            ),
            F.expr(
                f"max({name}_length) FILTER (WHERE {name} = {_FAILED}) AS longest_failure"
            ),
        )
        for name in TRIP_SCHEMA
    ]
    return outcomes_df.agg(F.array(column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _cast_outcome(column: str, target_type: str) -> Column:
    return F.expr(f"""
        CASE WHEN {column} IS NULL THEN {_NULL}
             WHEN trim({column}) = '' THEN {_BLANK}
             WHEN {safe_cast(column, StringType(), target_type)} IS NOT NULL THEN {_CONVERTED}
             ELSE {_FAILED} END
    """)
