"""Apply data quality rules, deduplicate, and reconcile row counts."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.columns import COPIES, FLEET, PICKUP, REJECT_REASON
from tripmart.functions.labels import count_label
from tripmart.operators.rules import Rules, first_failed_rule, passes
from tripmart.sources.spines import fill_spine, build_fleet_spine, create_local_table

IS_VALID = f"{REJECT_REASON} IS NULL"


def group_trips(df: DataFrame, keys: Iterable[str]) -> GroupedData:
    """Group duplicate trips by `keys`. Partial aggregation before the shuffle avoids hot keys.

    An aggregation that spills sorts by its first key, so the highest-cardinality key goes first.
    """
    return df.groupBy(*sorted(keys, key=lambda name: name != PICKUP))


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`. Nulls compare equal."""
    row_counts = group_trips(df, df.columns).agg(F.expr(f"count(*) AS {COPIES}"))
    return row_counts.selectExpr(*df.columns, COPIES)


def deduplicate(df: DataFrame) -> DataFrame:
    return count_copies(df).drop(COPIES)


def clean(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct rows that pass all rules."""
    return deduplicate(df.filter(passes(rules)))


def with_reject_reason(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the reject reason and null out rejected rows so they group by fleet and reason."""
    value_cols = [name for name in df.columns if name != FLEET]
    masked_cols = {name: F.expr(f"IF({IS_VALID}, {name}, NULL)") for name in value_cols}
    return df.withColumn(REJECT_REASON, first_failed_rule(rules)).withColumns(
        masked_cols
    )


def count_trips_and_rejects(df: DataFrame, rules: Rules) -> DataFrame:
    """Count occurrences of each valid trip, and rejected rows per fleet and reason.

    This single aggregation costs the same as `clean` and yields both clean trips and audit counts.
    """
    return count_copies(with_reject_reason(df, rules))


def select_clean_trips(row_counts: DataFrame) -> DataFrame:
    return row_counts.filter(IS_VALID).drop(REJECT_REASON, COPIES)


def audit(
    row_counts: DataFrame, reasons: Iterable[str], fleets: Iterable[str]
) -> DataFrame:
    """Return one audit row per fleet, where raw rows = rejects + duplicates + clean rows."""
    agg_exprs = (
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _audit_count_exprs(reasons).items()
    )
    return fill_spine(
        build_fleet_spine(row_counts.sparkSession, fleets),
        row_counts.groupBy(FLEET).agg(*agg_exprs),
    )


def observe_audit(
    row_counts: DataFrame,
    observation: Observation,
    reasons: Iterable[str],
    fleets: Iterable[str],
) -> DataFrame:
    """Attach `observation` to `row_counts` to collect audit metrics when it is written."""
    count_exprs = _audit_count_exprs(reasons).values()

    def build_fleet_metrics(fleet: str) -> Column:
        sum_exprs = (
            f"coalesce(sum(IF({FLEET} = '{fleet}', {expr}, 0)), 0)"
            for expr in count_exprs
        )
        return F.expr(f"array({', '.join(sum_exprs)})").alias(fleet)

    return row_counts.observe(observation, *map(build_fleet_metrics, fleets))


def build_audit_table(
    spark: SparkSession,
    observation: Observation,
    reasons: Iterable[str],
    fleets: Collection[str],
) -> DataFrame:
    columns = [
        f"{FLEET} string",
        *(f"{name} bigint" for name in _audit_count_exprs(reasons)),
    ]
    return create_local_table(
        spark, [(f, *observation.get[f]) for f in fleets], ", ".join(columns)
    )


def _audit_count_exprs(reasons: Iterable[str]) -> dict[str, str]:
    """Map each audit metric to the SQL expression for one aggregated row's contribution."""
    return {
        "raw_rows": COPIES,
        **{
            reason: f"IF({REJECT_REASON} = '{reason}', {COPIES}, 0)"
            for reason in reasons
        },
        "duplicates": f"IF({IS_VALID}, {COPIES} - 1, 0)",
        "clean_rows": f"IF({IS_VALID}, 1, 0)",
    }


def format_audit_lines(audit_table: DataFrame) -> DataFrame:
    """Unpivot an audit table into numbered, formatted lines, one per fleet and metric."""
    metrics = [name for name in audit_table.columns if name != FLEET]
    counts = F.map_from_arrays(F.lit(metrics), F.array(metrics))
    return audit_table.select(
        FLEET, F.posexplode(counts).alias("index", "metric", "rows")
    ).select(
        F.upper(FLEET).alias("fleet_label"),
        (F.col("index") + 1).alias("line_no"),
        "metric",
        count_label(F.col("rows")).alias("count_label"),
    )
