"""Detect a source's layout from its column names and conform it to a typed schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmart.columns import DROPOFF, FLEET, PICKUP, TIME_SCHEMA, TRIP_SCHEMA, Schema
from tripmart.errors import UnknownLayoutError
from tripmart.functions.casts import safe_cast
from tripmart.functions.names import quote_identifier

# The pickup and dropoff column prefix for each layout, in order of precedence.
LAYOUTS = {"tpep": "tpep_", "lpep": "lpep_", "unprefixed": ""}
_SOURCE_COLUMN_NAMES = {
    PICKUP: [f"{prefix}pickup_datetime" for prefix in LAYOUTS.values()],
    DROPOFF: [f"{prefix}dropoff_datetime" for prefix in LAYOUTS.values()],
}


def detect_layout(columns: Iterable[str]) -> str | None:
    """Return the first layout whose pickup column is present (case-insensitive), or None."""
    column_names = {name.lower() for name in columns}
    candidates = zip(LAYOUTS, _SOURCE_COLUMN_NAMES[PICKUP], strict=True)
    return next(
        (layout for layout, pickup_col in candidates if pickup_col in column_names),
        None,
    )


def source_fields(raw_schema: StructType, column: str) -> list[StructField]:
    """Return the raw fields that map to `column`: none if absent, several if layouts are mixed."""
    fields = {field.name.lower(): field for field in raw_schema}
    return [
        fields[name]
        for name in _SOURCE_COLUMN_NAMES.get(column, [column])
        if name in fields
    ]


def conformed_columns(
    raw_schema: StructType, fleet: str, schema: Schema = TRIP_SCHEMA
) -> list[Column]:
    """Build expressions for the `schema` columns and the fleet. Missing columns become null."""
    for time_col in TIME_SCHEMA:
        if not source_fields(raw_schema, time_col):
            raise UnknownLayoutError(
                f"source '{fleet}' has none of the columns {_SOURCE_COLUMN_NAMES[time_col]}, only {raw_schema.names}"
            )
    typed_cols = [
        _coalesce_as_type(source_fields(raw_schema, name), dtype, name)
        for name, dtype in schema.items()
    ]
    return [*typed_cols, F.lit(fleet).alias(FLEET)]


def conform(raw_df: DataFrame, fleet: str, schema: Schema = TRIP_SCHEMA) -> DataFrame:
    """Rename, cast and add missing columns in a batch or streaming DataFrame, keeping all rows."""
    return raw_df.select(conformed_columns(raw_df.schema, fleet, schema))


def _coalesce_as_type(fields: list[StructField], dtype: str, name: str) -> Column:
    casts = [
        safe_cast(quote_identifier(field.name), field.dataType, dtype)
        for field in fields
    ]
    return F.expr(
        f"coalesce({', '.join([*casts, f'CAST(NULL AS {dtype})'])}) AS {quote_identifier(name)}"
    )
