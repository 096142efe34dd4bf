"""Stateful stream deduplication across micro-batches and restarts.

Streaming `dropDuplicates` shuffles every duplicate of a row to the same task. A streaming
aggregation is used instead because it partially aggregates before the shuffle. Its state stores
each key's first and last batch timestamps, and a key is new if both match the current batch's.
Spark logs the batch timestamp before running the batch, so replays are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_TIME = "batch_time"


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    return stream_df.withColumn(_BATCH_TIME, F.current_timestamp())


def aggregate_seen_range(condition: Column | None = None) -> Column:
    """Aggregate a group's first and last batch timestamps, optionally filtered by `condition`."""
    batch_time = (
        F.col(_BATCH_TIME)
        if condition is None
        else F.when(condition, F.col(_BATCH_TIME))
    )
    return F.struct(F.min(batch_time).alias("first"), F.max(batch_time).alias("last"))


def was_seen(seen_range: Column) -> Column:
    return seen_range["first"].isNotNull()


def is_new(seen_range: Column) -> Column:
    return (seen_range["first"] == F.current_timestamp()) & (
        seen_range["last"] == F.current_timestamp()
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    grouped_df = (
        with_batch_time(stream_df)
        .groupBy(stream_df.columns)
        .agg(aggregate_seen_range().alias("seen"))
    )
    return grouped_df.filter(is_new(F.col("seen"))).drop("seen")
