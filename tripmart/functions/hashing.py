"""Row hashing and deterministic hash-based sampling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of `columns`, including null flags because Spark's hash skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'isnull({name}), {name}' for name in columns)})"
    )


def is_sampled(columns: Iterable[str], chance: float) -> Column:
    """Return true with probability `chance`. Rows with equal `columns` get the same result."""
    if not 0 <= chance <= 1:
        raise ValueError(f"chance must be between 0 and 1, got {chance}")
    return F.shiftrightunsigned(row_hash(columns), 11) < int(chance * 2**53)
