"""SQL casts that return null for invalid values, regardless of session ANSI mode or time zone."""

from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Spark's casts also accept other formats ("1d", "2023-5", a time zone suffix), so strings are
# validated first. Possessive quantifiers keep matching linear on long malformed input.
_NUMBER_PATTERN = "[+-]?([0-9]++([.][0-9]*+)?|[.][0-9]++)([eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?"
_INTEGER_BITS = {"int": 32, "bigint": 64}


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null. Adding zero normalises -0.0 to 0.0 for hashing."""
    return f"IF(abs({expr}) < double('Infinity'), {expr} + 0D, NULL)"


def safe_cast(expr: str, source_type: DataType, target_type: str) -> str:
    """Convert a value of type `source` to int, bigint, double, timestamp_ntz or string."""
    if isinstance(source_type, NullType) or target_type == "string":
        return f"CAST({expr} AS {target_type})"
    if target_type == "timestamp_ntz":
        return _to_timestamp_ntz(expr, source_type)
    if target_type == "double":
        return finite_or_null(_to_double(expr, source_type))
    return _to_integer(expr, source_type, target_type)


def _extract_full_match(expr: str, pattern: str) -> str:
    """Return the trimmed string if it fully matches `pattern`, otherwise null.

    Uses a negative lookahead because a "$" anchor would accept a trailing newline.
    """
    return f"IF(trim({expr}) RLIKE '(?s)^{pattern}(?!.)', trim({expr}), NULL)"


def _to_double(expr: str, source_type: DataType) -> str:
    if isinstance(source_type, StringType):
        expr = _extract_full_match(expr, _NUMBER_PATTERN)
    return f"try_cast({expr} AS double)"


def _to_integer(expr: str, source_type: DataType, target_type: str) -> str:
    """Cast to an integer type, truncating toward zero and returning null on overflow.

    Uses a range check because `try_cast` incurs the cost of an exception for each overflow.
    """
    if source_type.simpleString() == target_type:
        return expr
    limit = 2 ** (_INTEGER_BITS[target_type] - 1)
    if isinstance(source_type, IntegralType):
        in_range = f"{expr} >= {-limit} AND {expr} <= {limit - 1}"
    else:
        expr = _to_double(expr, source_type)
        in_range = f"{expr} > {-limit - 1}D AND {expr} < {limit}D"
    return f"IF({in_range}, CAST({expr} AS {target_type}), NULL)"


def _to_timestamp_ntz(expr: str, source_type: DataType) -> str:
    if isinstance(source_type, TimestampNTZType):
        return expr
    if isinstance(source_type, TimestampType):
        # A plain cast would use the session time zone, but writers store wall-clock times as UTC.
        return f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01')"
    if isinstance(source_type, StringType):
        expr = _extract_full_match(expr, _TIMESTAMP_PATTERN)
    return f"try_cast({expr} AS timestamp_ntz)"
