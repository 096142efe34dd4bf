"""Exact arithmetic on monetary doubles, treating each as its printed decimal value.

Floating-point sums depend on row order, so a mean that should be exactly 10.075 can round either
way. Casting every row to a decimal is exact but slow, as it goes through a string, and no single
decimal type can represent every amount. Whole-cent amounts, which are nearly all of them, are
therefore summed as integers, and the rest in tiers by magnitude, so extreme outliers never affect
the sum of regular amounts. Only magnitudes below 1e-9 or at least 1e25 are summed as doubles, each
in their own tier.

A *partial sum* is a struct with one sum per tier. It can be stored and merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bigint can hold the sum, in cents, of nine trillion amounts below this limit.
_INTEGER_LIMIT = 10_000
_DECIMAL_SCALE = 18
# (inclusive lower bound, exclusive upper bound, decimal scale) for each tier.
# Each tier can sum at least a trillion amounts.
_MAGNITUDE_TIERS = {
    "tiny": ("0D", "1e-9D", None),
    "small": ("1e-9D", "1e7D", _DECIMAL_SCALE),
    "large": ("1e7D", "1e16D", 10),
    "vast": ("1e16D", "1e25D", 0),
    "beyond": ("1e25D", None, None),
}
_PARTIAL_SUM_FIELDS = ("cents", *_MAGNITUDE_TIERS)

# SQL over a partial sum `t`. Adjacent tiers may cancel out, so they are added largest first.
_LARGE_TIERS_SUM = " + ".join(
    f"try_cast(nvl(t.{tier}, 0) AS decimal(37, 10))" for tier in ("vast", "large")
)
_REGULAR_TIERS_SUM = "nvl(t.cents, 0) * 0.01BD + nvl(t.small, 0)"
_DECIMAL_SUM = f"try_cast({_LARGE_TIERS_SUM} AS decimal(37, 17)) + try_cast({_REGULAR_TIERS_SUM} AS decimal(37, 17))"
_NEAREST_DOUBLE = f"""(
    coalesce(double({_DECIMAL_SUM}), double({_LARGE_TIERS_SUM}) + double({_REGULAR_TIERS_SUM}), double(t.vast))
    + nvl(t.beyond, 0) + nvl(t.tiny, 0)
)"""


def partial_sum(amount: str) -> Column:
    """Aggregate amounts into a partial sum."""
    return F.expr(_partial_sum_sql(amount))


def merge(partial_sum_expr: str) -> Column:
    """Merge partial sums into a single partial sum."""
    return F.expr(_merge_partial_sums_sql(partial_sum_expr))


def exact_sum(amount: str) -> Column:
    """Sum amounts and return the nearest double, or null if there are no amounts."""
    return F.expr(_apply_to_partial_sum(_partial_sum_sql(amount), _NEAREST_DOUBLE))


def merge_partial_sums(partial_sum_expr: str) -> Column:
    """Merge partial sums and return the double nearest to their total."""
    return F.expr(
        _apply_to_partial_sum(
            _merge_partial_sums_sql(partial_sum_expr), _NEAREST_DOUBLE
        )
    )


def exact_mean(amount: str, over_clause: str = "") -> Column:
    """Return the mean amount, rounded half up to cents, optionally over a window."""
    return mean_from_partial_sum(
        _partial_sum_sql(amount, over_clause), f"count({amount}) {over_clause}"
    )


def mean_from_partial_sum(partial_sum_expr: str, count_expr: str) -> Column:
    """Divide a partial sum by a count, rounding half up to cents."""
    decimal_mean = (
        f"IF(nvl(t.beyond, 0) = 0, round(try_divide({_DECIMAL_SUM}, n), 2), NULL)"
    )
    mean = (
        f"coalesce(double({decimal_mean}), round(try_divide({_NEAREST_DOUBLE}, n), 2))"
    )
    return F.expr(_apply_to_partial_sum(partial_sum_expr, mean, count_expr))


def row_sum(amounts: Sequence[str], places: int = _DECIMAL_SCALE) -> Column:
    """Sum amounts exactly within a row, after rounding each to `places` (half away from zero)."""

    def build_tier_sum(tier: str) -> str:
        if tier == "cents" or (tier == "tiny" and places < _DECIMAL_SCALE):
            return "0"
        tier_scale = _MAGNITUDE_TIERS[tier][2]
        sql_type = (
            "double"
            if tier_scale is None
            else f"decimal(37, {min(tier_scale, places)})"
        )
        return f"""aggregate(
            filter(terms, term -> {_in_tier("term", tier)}),
            CAST(0 AS {sql_type}),
            (so_far, term) -> CAST(so_far + CAST(term AS {sql_type}) AS {sql_type})
        )"""

    tiered_sum = _apply_to_partial_sum(
        _build_tier_struct(build_tier_sum), _NEAREST_DOUBLE
    )
    return F.expr(f"""
        CASE WHEN {" AND ".join(map(_is_whole_cents, amounts))}
             THEN ({" + ".join(map(_to_cents, amounts))}) / 100
             ELSE transform(
                 array(array({", ".join(amounts)})),
                 terms -> IF(exists(terms, term -> term IS NULL), NULL, {tiered_sum})
             )[0] END
    """)


def _to_cents(amount: str) -> str:
    return f"rint(({amount}) * 100D)"


def _is_whole_cents(amount: str) -> str:
    return f"({_to_cents(amount)} / 100 = ({amount}) AND abs(double({amount})) < {_INTEGER_LIMIT})"


def _in_tier(amount: str, tier: str) -> str:
    lower_bound, upper_bound, _ = _MAGNITUDE_TIERS[tier]
    magnitude = f"abs(double({amount}))"
    return f"{magnitude} >= {lower_bound}" + (
        f" AND {magnitude} < {upper_bound}" if upper_bound else ""
    )


def _partial_sum_sql(amount: str, over_clause: str = "") -> str:
    def build_tier_sum(tier: str) -> str:
        if tier == "cents":
            return f"sum(IF({_is_whole_cents(amount)}, bigint({_to_cents(amount)}), NULL)) {over_clause}"
        scale = _MAGNITUDE_TIERS[tier][2]
        cast_amount = f"try_cast({amount} AS {'double' if scale is None else f'decimal(38, {scale})'})"
        tier_condition = _in_tier(amount, tier)
        if tier == "small":
            tier_condition += f" AND NOT {_is_whole_cents(amount)}"
        return f"sum(IF({tier_condition}, {cast_amount}, NULL)) {over_clause}"

    return _build_tier_struct(build_tier_sum)


def _merge_partial_sums_sql(partial_sum_expr: str) -> str:
    return _build_tier_struct(lambda tier: f"sum({partial_sum_expr}.{tier})")


def _build_tier_struct(build_tier_sum: Callable[[str], str]) -> str:
    return f"named_struct({', '.join(f'{tier!r}, {build_tier_sum(tier)}' for tier in _PARTIAL_SUM_FIELDS)})"


def _apply_to_partial_sum(
    partial_sum_expr: str, formula: str, count_expr: str = "0"
) -> str:
    """Build SQL to evaluate `formula` on partial sum `t` and count `n`; null if all tiers are null."""
    result_expr = f"IF({' AND '.join(f't.{tier} IS NULL' for tier in _PARTIAL_SUM_FIELDS)}, NULL, {formula})"
    return f"zip_with(array({partial_sum_expr}), array({count_expr}), (t, n) -> {result_expr})[0]"
