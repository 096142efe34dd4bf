"""Arithmetic on wall-clock (`timestamp_ntz`) timestamps.

`timestampdiff`, `date_trunc` and `unix_timestamp` convert through the session time zone, which
shifts timestamps that fall in a daylight saving time gap. Subtraction and `timestampadd` do not.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.columns import DROPOFF, PICKUP

SECOND = 1_000_000
MINUTE = 60 * SECOND


def midnight(day: date) -> Column:
    return F.expr(_midnight_sql(day))


def micros_between(start: str, end: str) -> Column:
    return F.expr(_micros_between_sql(start, end))


def micros_since(origin: date, timestamp: str) -> Column:
    return F.expr(_micros_between_sql(_midnight_sql(origin), timestamp))


def time_bucket(timestamp: str, origin: date, width_micros: int) -> Column:
    """Return the zero-based index of the timestamp's fixed-width bucket, counted from `origin`."""
    return F.expr(
        f"{_micros_between_sql(_midnight_sql(origin), timestamp)} div {width_micros}"
    )


def trip_seconds() -> Column:
    return F.expr(f"{_micros_between_sql(PICKUP, DROPOFF)} / {SECOND}")


def trip_minutes() -> Column:
    return F.expr(f"{_micros_between_sql(PICKUP, DROPOFF)} / {MINUTE}")


def iso_weekday(timestamp: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def is_weekend(timestamp: str) -> Column:
    return iso_weekday(timestamp) >= 6


def _midnight_sql(day: date) -> str:
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"


def _micros_between_sql(start: str, end: str) -> str:
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"
