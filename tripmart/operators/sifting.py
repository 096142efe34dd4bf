"""Flag rows of a wide table by position, without shuffling the table.

A row is identified by its `source_part` and `source_position`. The positions to flag are packed
into two bytes each and broadcast. If they exceed the broadcast limit, the table is processed in
batches, each covering a range of Parquet parts whose positions fit the limit. Spark skips the
files outside that range, so each row is still read only once.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources import workspace

PART, POSITION = "source_part", "source_position"
IS_MARKED = "is_marked"
# A packed chunk covers 2 ** 12 positions. Batches split only between groups of 2 ** 24 positions.
_CHUNK_BITS, _STRETCH_BITS = 12, 24
# Number of packed positions that take as much space as one narrow row.
_POSITIONS_PER_ROW = 32


def mark_rows_by_position(
    df: DataFrame, positions_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield all rows of `df` in batches, with `is_marked` set for those in `positions_df`.

    A position listed twice cancels out (XOR), so a set difference needs no join.
    """
    chunks_df = workspace.materialize(_pack_positions(positions_df), "places")
    offset = (F.col(POSITION) % (1 << _CHUNK_BITS)).cast("smallint")
    is_marked = F.coalesce(F.array_contains("offsets", offset), F.lit(False))
    df = df.withColumn("chunk", F.shiftright(POSITION, _CHUNK_BITS))
    for start, end in pairwise([None, *_batch_starts(chunks_df), None]):
        in_batch = _is_at_or_after(start) if start else F.lit(True)
        if end:
            in_batch &= (F.col(PART) <= end[0]) & ~_is_at_or_after(end)
        lookup_df = F.broadcast(chunks_df.filter(in_batch))
        batch_df = df.filter(in_batch).join(lookup_df, [PART, "chunk"], "left")
        yield batch_df.withColumn(IS_MARKED, is_marked).drop("chunk", "offsets")


def _pack_positions(positions_df: DataFrame) -> DataFrame:
    """Pack positions into an `offsets` array per `chunk`, shuffling them as 64-bit bitmaps."""
    bit = F.expr(f"shiftleft(1L, int({POSITION} % 64))")
    words = positions_df.groupBy(PART, F.shiftright(POSITION, 6).alias("word"))
    words = words.agg(F.bit_xor(bit).alias("bits")).filter("bits <> 0")
    offsets_sql = f"""transform(
        filter(sequence(0, 63), n -> bit_get(bits, n) = 1),
        n -> smallint((word * 64 + n) % {1 << _CHUNK_BITS})
    )"""
    by_chunk = words.groupBy(PART, F.shiftright("word", _CHUNK_BITS - 6).alias("chunk"))
    return by_chunk.agg(F.flatten(F.collect_list(F.expr(offsets_sql))).alias("offsets"))


def _chunk_group() -> Column:
    return F.shiftright("chunk", _STRETCH_BITS - _CHUNK_BITS)


def _is_at_or_after(boundary: tuple[int, int]) -> Column:
    part, group = boundary
    return (F.col(PART) >= part) & ((F.col(PART) > part) | (_chunk_group() >= group))


def _batch_starts(chunks_df: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield the start of each batch after the first. Collects about one row per Parquet part."""
    size_col = F.sum(1 + F.size("offsets") / _POSITIONS_PER_ROW)
    batch_size = 0
    for part, group, size in sorted(
        chunks_df.groupBy(PART, _chunk_group()).agg(size_col).collect()
    ):
        if batch_size and not workspace.can_broadcast(batch_size + size):
            yield part, group
            batch_size = 0
        batch_size += size
