"""Joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the non-key columns of `lookup` with a null-safe left join. Unmatched rows get nulls."""
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())
