"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.workspace import prepare_lookup_table


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name = f"_{name}"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    row_id = F.col(id_col).cast("long")
    key = F.struct(
        F.coalesce(row_id, F.lit(0)), F.xxhash64(row_id, F.col(text_col).cast("string"))
    )
    # Match the type read back from storage so that joins with stored keys preserve partitioning.
    return key.cast("struct<id:bigint,digest:bigint>")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in (0, 1), deterministic across retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        2**52
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top `n` rows per key. Spark also applies the limit before the shuffle."""
    row_number_col = rank_col or unique_column_name(df, "rank")
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    top_n_df = ranked_df.filter(F.col(row_number_col) <= n)
    return top_n_df if rank_col else top_n_df.drop(row_number_col)


def with_row_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index to a Parquet table, in the order Spark wrote the rows.

    Uses file metadata because scans do not preserve file order. For other tables the index is null.
    """
    metadata_col = unique_column_name(df, "place")
    try:
        metadata_df = df.withColumn(metadata_col, df.metadataColumn("_metadata"))
    except AnalysisException:
        return df.withColumn(output_col, F.lit(None).cast("long"))
    file_col = unique_column_name(df, "file")
    offset_col = unique_column_name(df, "offset")
    metadata_df = metadata_df.withColumn(file_col, F.col(metadata_col)["file_name"])
    preceding_rows = F.sum("count").over(
        Window.orderBy(F.length(file_col), file_col)
    ) - F.col("count")
    offsets_df = prepare_lookup_table(
        metadata_df.groupBy(file_col)
        .count()
        .select(file_col, preceding_rows.alias(offset_col)),
        "files",
    )
    row_position = F.col(offset_col) + F.col(metadata_col)["row_index"]
    return (
        metadata_df.join(offsets_df, file_col)
        .withColumn(output_col, row_position)
        .drop(metadata_col, file_col, offset_col)
    )


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite values."""
    is_finite = F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return F.coalesce(is_finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))
