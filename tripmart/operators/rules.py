"""Data quality rules for the Silver layer and business rules for the Gold layer.

A rule set maps each reject reason to a SQL condition that rows must satisfy. A rule fails if its
condition is false or null, and a row's reject reason is the first rule it fails.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.columns import AMOUNT, DISTANCE, DROPOFF, PASSENGERS, PICKUP
from tripmart.config import RunConfig
from tripmart.functions.clock import trip_minutes

Rules = Mapping[str, str]

GOLD_RULES: Rules = {
    "null_amount": f"{AMOUNT} IS NOT NULL",
    "negative_amount": f"{AMOUNT} >= 0",
    "zero_amount": f"{AMOUNT} > 0",
    "null_passengers": f"{PASSENGERS} IS NOT NULL",
    "no_passengers": f"{PASSENGERS} > 0",
}

MAX_PLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_MINUTES = 180


def silver_rules(config: RunConfig) -> Rules:
    return {
        "null_pickup": f"{PICKUP} IS NOT NULL",
        "invalid_year": (
            f"{PICKUP} >= TIMESTAMP_NTZ '{config.year}-01-01' "
            f"AND {PICKUP} < TIMESTAMP_NTZ '{config.year + 1}-01-01'"
        ),
        "invalid_month": f"month({PICKUP}) IN ({', '.join(map(str, config.months))})",
        "invalid_duration": f"{DROPOFF} > {PICKUP}",
    }


def passes(rules: Rules) -> Column:
    return F.expr(" AND ".join(f"({condition})" for condition in rules.values()))


def fails_rule(condition: str) -> Column:
    return F.expr(f"({condition}) IS NOT TRUE")


def first_failed_rule(rules: Rules) -> Column:
    """Return the reject reason of the first failed rule, or null if all rules pass."""
    return F.coalesce(
        *(F.when(fails_rule(condition), reason) for reason, condition in rules.items())
    )


def has_plausible_distance() -> Column:
    """Check that the trip distance is within the plausible range.

    Out-of-range values are meter faults. All layers keep them, but distance analyses exclude them.
    """
    return F.expr(f"{DISTANCE} > 0 AND {DISTANCE} <= {MAX_PLAUSIBLE_MILES}")


def is_plausible_ride() -> Column:
    return has_plausible_distance() & (trip_minutes() <= MAX_PLAUSIBLE_MINUTES)
